"""File-based streaming sources and exactly-once micro-batch processing."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.columns import replace_nan_with_null
from riskloom.runtime import cached
from riskloom.sources.catalog import Tables
from riskloom.sources.schemas import SCHEMAS
from riskloom.sources.store import Batch, Store, StoredTable


@dataclass(frozen=True)
class Pace:
    """Rate limit and trigger settings for a streaming query.

    Attributes:
        max_files: Maximum number of files per micro-batch. The rest go to later batches.
        every: Trigger interval, such as '1 minute', for a query that runs until stopped. By
            default the query processes all available files and terminates.
    """

    max_files: int = 1_000
    every: str | None = None


def read_table_stream(tables: Tables, name: str, pace: Pace) -> DataFrame:
    """Read a table's Parquet files as a stream, using its declared schema."""
    location = tables.locate(name)
    if StoredTable.is_at(location):
        raise ValueError(
            f"{location.path} is a table that a job stored. Its files get superseded, so "
            "a stream would count rows twice; use a batch job, or stream the delivered files"
        )
    parent_dir, _, basename = location.path.rpartition("/")
    # The file source requires a directory or glob, so wrap a single file name in a glob.
    path = f"{parent_dir}/{{{basename}}}" if location.is_file() else location.path
    reader = tables.spark.readStream.schema(SCHEMAS[name])
    return replace_nan_with_null(
        reader.option("maxFilesPerTrigger", pace.max_files).parquet(path)
    )


def consume_stream(
    stream: DataFrame,
    output_mode: str,
    handler: Callable[[DataFrame, Batch], None],
    store: Store,
    name: str,
    pace: Pace,
) -> None:
    """Pass each micro-batch to ``handler``, checkpointing offsets and state in ``store``.

    On restart, Spark replays the uncommitted batch with the same ID, which stored tables use to
    skip duplicate writes. The batch is still evaluated, because that is what commits its state.
    If the source has never had a file, ``handler`` is called once with an empty DataFrame so that
    its output tables exist.
    """

    def process_batch(df: DataFrame, batch_id: int) -> None:
        # Spark 4.1 can't cache a batch that has a sort order. Coalescing drops the ordering.
        with cached(df.coalesce(max(1, df.rdd.getNumPartitions()))) as cached_df:
            cached_df.count()
            handler(cached_df, Batch(name, batch_id))

    trigger = {"processingTime": pace.every} if pace.every else {"availableNow": True}
    query = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.path(f"progress/{name}"))
        .trigger(**trigger)
        .foreachBatch(process_batch)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not (store.folder / f"progress/{name}/commits").names():
        handler(
            store.spark.createDataFrame([], stream.schema),
            Batch(f"{name} before any file"),
        )
