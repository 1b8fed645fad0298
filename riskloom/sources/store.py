"""Crash-safe job outputs: data is written to a new directory, then committed in a manifest.

Nothing is overwritten or deleted, so readers see either the previous version or the new one, never
a partial write. Each table or document supports one writer at a time.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit
from pyspark.sql.types import StructType

from riskloom.runtime import new_shared_path, parallel_map
from riskloom.sources.files import Location

# Each batch is written as a separate part, so write cost depends only on the batch size.
# Exceeding this many parts triggers compaction.
MAX_PARTS = 16

_VERSION_FILE = re.compile(r"version-(\d+)\.json")


class Batch(NamedTuple):
    """Idempotency key for a write. Batch numbers must increase within each source."""

    source: str
    number: int = 0


class Document:
    """A small JSON value stored as versioned files, where the highest version is current."""

    def __init__(self, folder: Location):
        self._folder = folder
        self._seen = 0

    @property
    def version(self) -> int:
        """The latest version number, or 0 if the document has never been written."""
        if not self._seen:
            matches = filter(None, map(_VERSION_FILE.fullmatch, self._folder.names()))
            self._seen = max((int(match[1]) for match in matches), default=0)
        while self._file(self._seen + 1).exists():
            self._seen += 1
        return self._seen

    def read(self) -> Any:
        """Return the current value, or None if the document has never been written."""
        version = self.version
        return json.loads(self._file(version).read_bytes()) if version else None

    def write(self, value: Any) -> None:
        self._file(self.version + 1).write_bytes(json.dumps(value, indent=1).encode())

    def _file(self, version: int) -> Location:
        return self._folder / f"version-{version:08d}.json"


class StoredTable:
    """A table stored as Parquet directories (parts), with a manifest listing the active ones."""

    def __init__(self, folder: Location):
        self.folder = folder
        self._listing = Document(folder)

    @staticmethod
    def is_at(location: Location) -> bool:
        """Return whether ``location`` contains a table manifest rather than just plain files."""
        return location.has_entry_like("version-*.json")

    def exists(self) -> bool:
        return bool(self._state())

    @property
    def parts(self) -> list[str]:
        """The table's active part directories, oldest first."""
        return self._state().get("parts", [])

    @property
    def notes(self) -> dict:
        """Writer-supplied metadata for the current version."""
        return self._state().get("notes", {})

    def has_applied(self, batch: Batch) -> bool:
        return self._state().get("applied", {}).get(batch.source, -1) >= batch.number

    def read(self) -> DataFrame:
        manifest = self._state()
        if not manifest:
            raise FileNotFoundError(
                f"No complete table is stored at {self.folder.path}"
            )
        return self._combine(manifest, manifest["parts"])

    def replace(
        self,
        rows: DataFrame,
        notes: Mapping | None = None,
        check: Callable[[DataFrame], None] | None = None,
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with ``rows`` and return the stored data.

        ``check`` validates the written data before the commit; if it raises, the table is
        unchanged.
        """
        part = self._write_part(rows, partition_by)
        written_df = self._scan(rows.schema, part)
        if check:
            check(written_df)
        self._listing.write(
            {
                "parts": [part],
                "schema": rows.schema.jsonValue(),
                "notes": dict(notes or {}),
            }
        )
        return written_df

    def append(self, rows: DataFrame, batch: Batch) -> None:
        """Append ``rows``, unless this batch has already been applied."""
        self._add(rows, batch, key=None)

    def upsert(
        self, rows: DataFrame, key: str, batch: Batch, notes: Mapping | None = None
    ) -> None:
        """Upsert one row per non-null ``key``, unless this batch has already been applied.

        ``notes`` are merged into the table's metadata in the same commit.
        """
        self._add(rows, batch, key, notes)

    def compact(self, start: int = 0) -> None:
        """Compact the parts from index ``start`` onward into a single part to speed up reads."""
        manifest = self._state()
        part = self._write_part(
            self._combine(manifest, manifest["parts"][start:]).hint("rebalance")
        )
        self._listing.write({**manifest, "parts": [*manifest["parts"][:start], part]})

    def invalidate(self) -> None:
        """Soft-delete the table by committing an empty manifest."""
        if self.exists():
            self._listing.write({})

    def _add(
        self,
        rows: DataFrame,
        batch: Batch,
        key: str | None,
        notes: Mapping | None = None,
    ) -> None:
        if self.has_applied(batch):
            return
        manifest = self._state()
        parts = [*manifest.get("parts", []), self._write_part(rows)]
        applied = {**manifest.get("applied", {}), batch.source: batch.number}
        notes = {**manifest.get("notes", {}), **(notes or {})}
        table_spec = {"schema": rows.schema.jsonValue(), "key": key}
        self._listing.write(
            table_spec | {"parts": parts, "applied": applied, "notes": notes}
        )
        if len(parts) > MAX_PARTS:
            self.compact(self._first_small_part(parts))

    def _first_small_part(self, parts: Sequence[str]) -> int:
        """Return the index at which compaction starts, falling back to the last two parts.

        A part qualifies once the combined size of all later parts reaches its own. Compaction then
        roughly doubles its size, so each row is rewritten a logarithmic number of times.
        """
        sizes = [(self.folder / part).size() for part in parts]
        candidates = (
            i for i in range(len(parts) - 2) if sizes[i] <= sum(sizes[i + 1 :])
        )
        return next(candidates, len(parts) - 2)

    def _combine(self, manifest: Mapping, parts: Sequence[str]) -> DataFrame:
        schema = StructType.fromJson(manifest["schema"])
        key = manifest.get("key")
        if key is None or len(parts) == 1:
            return self._scan(schema, *parts)
        base_df, *delta_dfs = (self._scan(schema, part) for part in parts)
        updates_df = reduce(
            DataFrame.union,
            (df.withColumn("_order", lit(i)) for i, df in enumerate(delta_dfs)),
        )
        row_number = F.row_number().over(
            Window.partitionBy(key).orderBy(desc("_order"))
        )
        latest_df = (
            updates_df.withColumn("_order", row_number)
            .where("_order = 1")
            .drop("_order")
        )
        return latest_df.unionByName(
            base_df.join(updates_df.select(key), key, "left_anti")
        )

    def _state(self) -> dict:
        return self._listing.read() or {}

    def _write_part(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> str:
        part = f"data-{uuid4().hex}"
        rows.write.parquet(f"{self.folder.path}/{part}", partitionBy=list(partition_by))
        return part

    def _scan(self, schema: StructType, *parts: str) -> DataFrame:
        paths = [f"{self.folder.path}/{part}" for part in parts]
        return self.folder.spark.read.schema(schema).parquet(*paths)


class Store:
    """An output directory of named tables and documents. Defaults to a new shared directory."""

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = Location(spark, folder or new_shared_path(spark, "output"))

    def path(self, name: str) -> str:
        return f"{self.folder.path}/{name}"

    def child(self, name: str) -> Store:
        return Store(self.spark, self.path(name))

    def table(self, name: str) -> StoredTable:
        return StoredTable(self.folder / name)

    def document(self, name: str) -> Document:
        return Document(self.folder / name)

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Replace several tables concurrently and return the stored DataFrames by name."""
        written_dfs = parallel_map(
            self.spark, lambda n: self.table(n).replace(tables[n]), tables
        )
        return dict(zip(tables, written_dfs, strict=True))
