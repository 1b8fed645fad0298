"""Reader and writer for CSV files with a header, with schema validation on read."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    lit,
    raise_error,
    regexp_replace,
    when,
)
from pyspark.sql.types import DataType, DoubleType, IntegralType, StringType, StructType

from riskloom.functions.columns import replace_nan_with_null
from riskloom.functions.sqltext import identifier
from riskloom.sources.files import Location

# Tokens that spreadsheets and data tools write to CSV for missing values.
MISSING_TOKENS = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "NaN",
        "nan",
        "-NaN",
        "-nan",
        "null",
        "NULL",
        "None",
        "<NA>",
    ),
    *("#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

# RFC 4180: quotes inside a quoted field are escaped by doubling, and whitespace is preserved.
_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def is_csv(path: str) -> bool:
    """Return whether a file or directory path has a CSV extension."""
    return path.rstrip("/").lower().endswith((".csv", ".csv.gz"))


def nullify_missing_tokens(col: Column) -> Column:
    """Replace values that exactly match one of :data:`MISSING_TOKENS` with null."""
    return when(~col.isin(*MISSING_TOKENS), col)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    optional_cols: Collection[str] = (),
    multi_line: bool = True,
) -> DataFrame:
    """Read a CSV file or directory, matching headers to ``schema`` regardless of order and case.

    The read fails if a declared column is missing and not in ``optional_cols``, or if a value
    can't be cast to its type. Undeclared columns are kept, with types inferred in one pass: double
    if all values are numeric, otherwise string. Disable ``multi_line`` if no field contains a line
    break, so that Spark can split a large file across tasks.
    """
    if not Location(spark, path).exists():
        raise FileNotFoundError(f"No CSV file or folder at {path}")
    reader = spark.read.options(enforceSchema=False, mode="FAILFAST", **_DIALECT)
    df = reader.csv(path, multiLine=multi_line)
    cols = {
        name.lower(): nullify_missing_tokens(F.col(identifier(name)))
        for name in df.columns
    }
    missing_cols = [
        name for name in schema.names if name not in cols and name not in optional_cols
    ]
    if missing_cols:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_cols)}")
    types = {field.name: field.dataType for field in schema if field.name in cols}
    types |= _infer_types(df, {name: cols[name] for name in cols if name not in types})
    return replace_nan_with_null(
        df.select(*(_cast_or_raise(cols[name], name, types[name]) for name in types))
    )


def write_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new CSV directory, with nulls as empty fields, and read it back."""
    df.write.csv(path, **_DIALECT)
    return df.sparkSession.read.csv(path, df.schema, multiLine=True, **_DIALECT)


def _infer_types(df: DataFrame, cols: dict[str, Column]) -> dict[str, DataType]:
    if not cols:
        return {}
    failures = df.agg(
        *(count(c) - count(c.try_cast("double")) for c in cols.values())
    ).first()
    types = (StringType() if n_failures else DoubleType() for n_failures in failures)
    return dict(zip(cols, types, strict=True))


def _cast_or_raise(col: Column, name: str, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return col.alias(name)
    casts = [col.try_cast(data_type)]
    if isinstance(data_type, IntegralType):
        # Tools that store nullable integer columns as floats export 12 as "12.0".
        casts.append(regexp_replace(col, r"\.0*\z", "").try_cast(data_type))
    message = concat(
        lit(f"Column {name} takes {data_type.simpleString()} values, not "), col
    )
    return when(col.isNotNull(), coalesce(*casts, raise_error(message))).alias(name)
