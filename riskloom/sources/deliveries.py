"""Parsing and validation of delivered application files, and ingestion of history feeds."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_position,
    array_size,
    concat,
    count,
    get,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    size,
    split,
    transform,
    when,
)
from pyspark.sql.types import DataType, IntegralType, NumericType, StructType

from riskloom.functions.sqltext import string_array_literal
from riskloom.operators.joins import join_summary
from riskloom.runtime import broadcast_if_small, checkpoint, parallel_map
from riskloom.sources.catalog import Tables
from riskloom.sources.csv_files import read_csv, nullify_missing_tokens
from riskloom.sources.schemas import (
    APPLICANT,
    DELIVERED_APPLICATION,
    HISTORY_SCHEMAS,
    NON_FEATURE_COLUMNS,
    TARGET,
)
from riskloom.sources.store import Store

ACCEPTED = "ok"
LINEAGE_COLUMNS = ("line_id", "file_name", "line_no")
MAX_BROADCAST_LAYOUTS = 50_000

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_INTEGER = r"\A[+-]?[0-9]++\z"
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def classify_lines(
    lines: DataFrame, schema: StructType = DELIVERED_APPLICATION
) -> DataFrame:
    """Validate each ``line``, adding a ``status`` and, for 'ok' records, the typed fields.

    Headers and empty lines are skipped. Rejected records get the first matching status among
    'bad_shape' (malformed quoting or wrong field count), 'bad_number', 'no_id' and 'bad_target'.
    Only rejected records keep their raw ``line``. Spark's CSV reader is too lenient for this: it
    accepts malformed quoting and parses "1,5" or "1d" as numbers.
    """
    line = F.col("line")
    records = lines.where(
        (line != "") & ~line.startswith(f"{schema.names[0].upper()},")
    )
    tokenized_df = records.select(
        *LINEAGE_COLUMNS, line, _split_fields(line).alias("_fields")
    )
    format_error = when(~array_size("_fields").eqNullSafe(len(schema)), "bad_shape")
    return _validate_fields(tokenized_df, schema, range(len(schema)), format_error)


def classify_forms(lines: DataFrame, schema: StructType) -> DataFrame:
    """Validate like :func:`classify_lines`, matching fields by header name in any order and case.

    Fields not in ``schema`` are ignored. The header may omit the ID and target; if any other
    column or the header itself is missing, the file's records are marked 'bad_header'. A schema
    without a target is treated as a scoring schema, so records don't need an ID either.
    """
    line = F.col("line")
    names = transform(_split_fields(line), lambda name: lower(_unquote(name)))
    headers = (
        lines.where("line_no = 1")
        .groupBy("file_name")
        .agg(F.min(names).alias("_names"))
    )
    positions = transform(
        string_array_literal(schema.names), lambda name: array_position("_names", name)
    )
    required = string_array_literal(
        name for name in schema.names if name not in NON_FEATURE_COLUMNS
    )
    layouts = headers.where(size(array_except(required, "_names")) == 0).select(
        "file_name",
        positions.cast("array<int>").alias("_places"),
        size("_names").alias("_width"),
    )
    records = lines.where((line != "") & (F.col("line_no") > 1))
    records = join_summary(records, layouts, "file_name", MAX_BROADCAST_LAYOUTS)
    format_error = when(F.col("_width").isNull(), "bad_header").when(
        ~array_size("_fields").eqNullSafe(F.col("_width")), "bad_shape"
    )
    indices = [F.col("_places")[i] - 1 for i in range(len(schema))]
    tokenized_df = records.withColumn("_fields", _split_fields(line))
    return _validate_fields(tokenized_df, schema, indices, format_error)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text lines with their :data:`LINEAGE_COLUMNS`. Large files are split across tasks."""
    lines = spark.read.text(path).select(
        monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("start"),
        F.col("value").alias("line"),
    )
    lines = checkpoint(lines)
    keys = ["file_name", "start"]
    blocks = lines.groupBy(keys).agg(
        count("*").alias("n"), F.max("line_id").alias("last_id")
    )
    last_line_no = F.sum("n").over(Window.partitionBy("file_name").orderBy("start"))
    offsets = blocks.select(*keys, (last_line_no - F.col("last_id")).alias("shift"))
    joined_df = lines.join(broadcast_if_small(offsets), keys)
    return joined_df.selectExpr(
        "line_id", "file_name", "line_id + shift AS line_no", "line"
    )


def route_lines(classified_df: DataFrame) -> dict[str, DataFrame]:
    """Split classified lines into typed ``applications`` and ``rejected_lines``."""
    is_accepted = F.col("status") == ACCEPTED
    return {
        "applications": classified_df.where(is_accepted).drop("status", "line"),
        "rejected_lines": classified_df.where(~is_accepted).select(
            *LINEAGE_COLUMNS, F.col("status").alias("reason"), "line"
        ),
    }


def loaded_lines(store: Store) -> DataFrame:
    """Return all accepted and rejected lines loaded into ``store``, with their ``status``."""
    accepted_df = store.table("applications").read().withColumn("status", lit(ACCEPTED))
    rejected_df = (
        store.table("rejected_lines").read().withColumnRenamed("reason", "status")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)


def load_history_feeds(
    feeds: Tables,
    store: Store,
    names: Sequence[str] = tuple(HISTORY_SCHEMAS),
    single_line_feeds: Collection[str] = (),
) -> dict[str, DataFrame]:
    """Load the named CSV feeds into typed tables, replacing earlier loads.

    Nothing is written unless every feed is known and present. A file whose string fields may
    contain line breaks must be read by one task; list feeds without them in ``single_line_feeds``.
    """
    unknown = [
        name for name in (*names, *single_line_feeds) if name not in HISTORY_SCHEMAS
    ]
    if unknown:
        raise ValueError(
            f"Unknown history feeds {unknown}; choose from {list(HISTORY_SCHEMAS)}"
        )
    paths = {name: feeds.locate(name).path for name in names}

    def load_feed(name: str) -> DataFrame:
        schema = HISTORY_SCHEMAS[name]
        has_string_cols = not all(
            isinstance(field.dataType, NumericType) for field in schema
        )
        multi_line = has_string_cols and name not in single_line_feeds
        df = read_csv(feeds.spark, paths[name], schema, multi_line=multi_line)
        return store.table(name).replace(df)

    return dict(zip(names, parallel_map(feeds.spark, load_feed, names), strict=True))


def _validate_fields(
    df: DataFrame,
    schema: StructType,
    indices: Sequence[Column | int],
    format_error: Column,
) -> DataFrame:
    """Cast and validate ``_fields`` at ``indices``. Malformed rows get status ``format_error``."""
    raw_cols = {field.name: f"_text_{field.name}" for field in schema}
    col_indices = zip(raw_cols.values(), indices, strict=True)
    typed_df = (
        df.withColumns(
            {raw: _unquote(get("_fields", index)) for raw, index in col_indices}
        )
        .withColumns(
            {raw: nullify_missing_tokens(F.col(raw)) for raw in raw_cols.values()}
        )
        .withColumns(
            {
                f.name: _try_cast_strict(F.col(raw_cols[f.name]), f.dataType)
                for f in schema
            }
        )
    )
    cast_failed = (
        F.col(raw).isNotNull() & F.col(name).isNull() for name, raw in raw_cols.items()
    )
    status = format_error.when(array_contains(array(*cast_failed), True), "bad_number")
    if TARGET in schema.names:
        status = status.when(F.col(APPLICANT).isNull(), "no_id")
        status = status.when(~F.col(TARGET).isin(0, 1), "bad_target")
    is_accepted = F.col("status") == ACCEPTED
    return typed_df.withColumn("status", status.otherwise(ACCEPTED)).select(
        *LINEAGE_COLUMNS,
        "status",
        when(~is_accepted, F.col("line")).alias("line"),
        *(when(is_accepted, F.col(name)).alias(name) for name in schema.names),
    )


def _split_fields(line: Column) -> Column:
    """Split a CSV line into fields, keeping quotes, or return null if the quoting is malformed.

    Most lines have no quotes and skip the field regex.
    """
    padded = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        padded.rlike(rf"\A(?:{_FIELD},)++\z"),
        regexp_extract_all(padded, lit(f"({_FIELD}),")),
    )


def _unquote(col: Column) -> Column:
    unquoted = replace(col.substr(lit(2), length(col) - 2), lit('""'), lit('"'))
    return when(col.startswith('"'), unquoted).otherwise(col)


def _try_cast_strict(col: Column, data_type: DataType) -> Column:
    if not isinstance(data_type, NumericType):
        return col
    pattern = _INTEGER if isinstance(data_type, IntegralType) else _DECIMAL
    return when(col.rlike(pattern), col.try_cast(data_type))
