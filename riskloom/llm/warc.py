"""Write web pages to byte-for-byte reproducible WARC archives, and read them back.

Records are range-partitioned into shards and sorted by URL. A task streams each shard into files
with one gzip member per record, using a temporary name until a file is complete. The final name
includes the file's digest, so retried and speculative tasks are idempotent. The manifest is written
last, and readers open only the files it lists.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    col,
    count,
    first,
    left,
    length,
    lit,
    lpad,
    octet_length,
    pmod,
    sha1,
    struct,
    try_element_at,
    when,
    xxhash64,
)

from riskloom.functions.sqltext import string_array_literal
from riskloom.llm.batches import SLICE_SIZE, arrow_schema
from riskloom.llm.expressions import text_or_empty
from riskloom.llm.tables import join_lookup, materialize
from riskloom.llm.warc_records import RECORD_COLUMNS, format_record, parse_records
from riskloom.session import ship_package
from riskloom.sources.store import Store

MANIFEST_COLUMNS = (
    "file string, shard int, part int, n_records long, n_bytes long, sha256 string"
)

HEADER_BYTES = 500
SORTED_URL_CHARS = 200
SAMPLES_PER_SHARD = 24
ROWS_PER_SLICE = 64


@dataclass(frozen=True)
class ArchiveSettings:
    """Sharding and file layout settings for WARC archives.

    A shard holds about ``shard_bytes`` before compression, or more if needed to stay within
    ``max_shards``. Files roll over before exceeding ``max_file_bytes``; only a single-record file
    can be larger. Pages have no capture timestamp, so all records use ``date``.
    """

    max_file_bytes: int = 1_000_000_000
    shard_bytes: int = 32 << 20
    max_shards: int = 16_384
    min_revisit_bytes: int = 1000
    compression_level: int = 3
    date: str = "1970-01-01T00:00:00Z"


def write_archives(
    pages: DataFrame, folder: str, settings: ArchiveSettings = ArchiveSettings()
) -> DataFrame:
    """Write one record per row of (``page_id``, ``url``, ``html``) and return the manifest.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: rows with the largest id become response records, and
    the rest become revisit records. Null ids sort first, and a missing URL is written as
    ``about:blank``. Duplicate rows each produce a record with a unique id. Other columns are
    ignored, and empty input yields an empty manifest. All executors need access to ``folder``.
    """
    store = Store(pages.sparkSession, folder)
    ship_package(store.spark)
    payload = text_or_empty("html").cast("binary")
    page_id = col("page_id").cast("long")
    sort_key_parts = left("url", lit(SORTED_URL_CHARS)), lpad(F.hex(page_id), 16, "0")
    records = pages.select(
        page_id.alias("page_id"),
        "url",
        array_join(array(*sort_key_parts), " ", "").alias("key"),
        sha1(payload).alias("digest"),
        length(payload).cast("long").alias("size"),
        payload.alias("payload"),
    )
    index = materialize(records.drop("payload"), "page-index")
    sharded = _partition_by_shard(
        records, _find_revisits(index, settings), _compute_shard_bounds(index, settings)
    )
    uri = store.folder.uri
    schema = arrow_schema(MANIFEST_COLUMNS)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, rows in groupby(_iter_rows(batches), itemgetter("shard")):
            for entry in _write_shard(uri, shard, rows, settings):
                yield pa.RecordBatch.from_pylist([entry], schema)

    return store.table("manifest").replace(
        sharded.mapInArrow(write_partition, MANIFEST_COLUMNS)
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read records from the files in the manifest. A corrupt or truncated file fails the job."""
    store = Store(spark, folder)
    ship_package(spark)
    uri = store.folder.uri
    schema = arrow_schema(RECORD_COLUMNS)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for entry in _iter_rows(batches):
            for record in _read_file(uri, entry):
                buffer.append(record)
                n_bytes += HEADER_BYTES + record["payload_bytes"]
                if n_bytes >= SLICE_SIZE:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    manifest = store.table("manifest").read()
    n_shards = (manifest.agg(F.max("shard")).first()[0] or 0) + 1
    return manifest.repartitionById(n_shards, "shard").mapInArrow(
        read_partition, RECORD_COLUMNS
    )


def _find_revisits(index: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Return the ``key``, ``digest`` and ``original`` page of each revisit record."""
    eligible = index.where(col("size") >= settings.min_revisit_bytes)
    original = F.max(struct("page_id", "url")).alias("original")
    duplicates = (
        eligible.groupBy("digest").agg(original, count("*").alias("n")).where("n > 1")
    )
    originals = materialize(duplicates.drop("n"), "original-pages")
    original_id = col("original.page_id")
    is_revisit = original_id.isNotNull() & ~original_id.eqNullSafe(col("page_id"))
    joined = join_lookup(eligible, originals, "digest", octet_length("original.url"))
    return joined.where(is_revisit).select("key", "digest", "original")


def _compute_shard_bounds(index: DataFrame, settings: ArchiveSettings) -> list[str]:
    """Return boundary keys that split the records into shards of roughly equal byte size.

    Keys are sampled by hash, with probability proportional to record size. Spark's built-in range
    sampling depends on the input partitioning, so a rerun could produce different files.
    """
    record_bytes = col("size") + HEADER_BYTES
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 0
    n_shards = min(settings.max_shards, math.ceil(total_bytes / settings.shard_bytes))
    if n_shards <= 1:
        return []
    bytes_per_sample = max(1, total_bytes // (SAMPLES_PER_SHARD * n_shards))
    sampled = index.where(pmod(xxhash64("key"), lit(bytes_per_sample)) < record_bytes)
    keys = sorted(row.key for row in sampled.select("key").distinct().collect())
    return sorted({keys[len(keys) * n // n_shards] for n in range(1, n_shards) if keys})


def _shard_index(key: Column, bounds: list[str]) -> Column:
    """Count the sorted ``bounds`` that are less than or equal to ``key``, using binary search."""
    bounds_array = string_array_literal(bounds)
    steps = lit([1 << bit for bit in range(len(bounds).bit_length(), -1, -1)])

    def advance(pos: Column, step: Column) -> Column:
        return when(
            try_element_at(bounds_array, pos + step) <= key, pos + step
        ).otherwise(pos)

    return aggregate(steps, lit(0), advance)


def _partition_by_shard(
    records: DataFrame, revisits: DataFrame, bounds: list[str]
) -> DataFrame:
    """Shard and sort records. Revisits are unioned rather than joined, so payloads shuffle once."""
    df = records.unionByName(revisits, allowMissingColumns=True)
    df = df.withColumn("shard", _shard_index(col("key"), bounds))
    sort_cols = ["shard", "key", "digest", "size", "url"]
    window = Window.partitionBy(sort_cols[:3]).orderBy(sort_cols[3:])
    window = window.rowsBetween(Window.unboundedPreceding, 0)
    annotated = df.repartitionById(len(bounds) + 1, "shard").withColumns(
        {
            "original": first("original").over(window),
            "repeat": count("size").over(window) - 1,
        }
    )
    return annotated.where("size IS NOT NULL").sortWithinPartitions(sort_cols)


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), ROWS_PER_SLICE):
            yield from batch.slice(start, ROWS_PER_SLICE).to_pylist()


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", uri))


def _write_shard(
    uri: str, shard: int, rows: Iterator[dict], settings: ArchiveSettings
) -> Iterator[dict]:
    """Write and commit the files of one shard, yielding a manifest entry for each."""
    fs, folder = _resolve_filesystem(uri)
    fs.create_dir(folder)
    level = settings.compression_level
    members = (
        gzip.compress(format_record(row, settings.date), level, mtime=0) for row in rows
    )
    member, part = next(members, None), 0
    while member:
        tmp_path = f"{folder}/.{uuid4().hex}.open"
        digest = hashlib.sha256()
        n_records = 0
        n_bytes = 0
        with fs.open_output_stream(
            tmp_path, compression=None, buffer_size=SLICE_SIZE
        ) as file:
            while member and (
                not n_records or n_bytes + len(member) <= settings.max_file_bytes
            ):
                n_bytes += file.write(member)
                n_records += 1
                digest.update(member)
                member = next(members, None)
        name = f"pages-{shard:05d}-{part:05d}-{digest.hexdigest()[:16]}.warc.gz"
        fs.move(tmp_path, f"{folder}/{name}")
        sizes = {"n_records": n_records, "n_bytes": n_bytes}
        yield {
            "file": name,
            "shard": shard,
            "part": part,
            **sizes,
            "sha256": digest.hexdigest(),
        }
        part += 1


def _read_file(uri: str, entry: dict) -> Iterator[dict]:
    fs, folder = _resolve_filesystem(uri)
    n_records = 0
    with fs.open_input_stream(f"{folder}/{entry['file']}", compression="gzip") as file:
        for n_records, record in enumerate(
            parse_records(io.BufferedReader(file, SLICE_SIZE)), 1
        ):
            yield record
    if n_records != entry["n_records"]:
        raise ValueError(
            f"{entry['file']} has {n_records} of its {entry['n_records']} records"
        )
