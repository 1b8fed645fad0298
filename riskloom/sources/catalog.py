"""Directory-based catalog that resolves the lender's tables by logical name."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, monotonically_increasing_id
from pyspark.sql.types import StringType, StructField, StructType

from riskloom.functions.columns import replace_nan_with_null
from riskloom.runtime import checkpoint, parallel_map
from riskloom.sources.csv_files import is_csv, read_csv
from riskloom.sources.files import Location
from riskloom.sources.schemas import (
    APPLICANT,
    NON_FEATURE_COLUMNS,
    SCHEMAS,
    SUBMISSION,
    TARGET,
)
from riskloom.sources.store import StoredTable

_FILE_EXTENSIONS = (".parquet", "", ".csv", ".csv.gz")


def read_table(
    spark: SparkSession,
    path: str,
    csv_schema: StructType | None = None,
    optional_cols: Collection[str] = (),
    keep_nan: bool = False,
) -> DataFrame:
    """Read CSV (detected by extension), a :class:`StoredTable` or plain Parquet.

    Column names are lowercased and NaN is replaced with null, as the operators require. Callers
    whose filter already excludes NaN can set ``keep_nan``; otherwise the replacement prevents
    predicate pushdown to the Parquet scan.
    """
    location = Location(spark, path)
    if not location.exists():
        raise FileNotFoundError(f"No table at {path}")
    if is_csv(location.path):
        return read_csv(spark, location.path, csv_schema or StructType(), optional_cols)
    if StoredTable.is_at(location):
        df = StoredTable(location).read()
    else:
        df = spark.read.parquet(location.path)
    if any(name != name.lower() for name in df.columns):
        df = df.toDF(*(name.lower() for name in df.columns))
    return df if keep_nan else replace_nan_with_null(df)


def read_applications(
    spark: SparkSession, path: str, categories: Collection[str] = ()
) -> DataFrame:
    """Read applications for scoring. Only the application form columns are required.

    The target column is dropped. If the applicant ID column is missing, all applicants are treated
    as having no history. If the submission ID column is missing, IDs are generated that increase
    in row order within each file. The ``categories`` columns are read from CSV as strings, even
    if they are entirely numeric or empty.
    """
    schema = SCHEMAS["new_applications"]
    extra = [
        StructField(name, StringType())
        for name in categories
        if name not in schema.names
    ]
    df = read_table(
        spark, path, StructType([*schema, *extra]), NON_FEATURE_COLUMNS
    ).drop(TARGET)
    if APPLICANT not in df.columns:
        df = df.withColumn(APPLICANT, lit(None).cast("long"))
    if SUBMISSION not in df.columns:
        df = checkpoint(df.withColumn(SUBMISSION, monotonically_increasing_id()))
    return df


class Tables:
    """Catalog of a directory: ``tables["bureau"]`` reads ``bureau.parquet`` or ``bureau.csv``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Location(spark, folder)
        self._opened: dict[str, DataFrame] = {}

    def __contains__(self, name: str) -> bool:
        return self._find(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            path = self.locate(name).path
            self._opened[name] = read_table(self.spark, path, SCHEMAS.get(name))
        return self._opened[name]

    def many(self, *names: str) -> dict[str, DataFrame]:
        """Read several tables by name, listing their files concurrently."""
        return dict(
            zip(names, parallel_map(self.spark, self.__getitem__, names), strict=True)
        )

    def applications(
        self, path: str | None = None, categories: Collection[str] = ()
    ) -> DataFrame:
        """Call :func:`read_applications` on ``path`` (default: the ``new_applications`` table)."""
        path = path or self.locate("new_applications").path
        return read_applications(self.spark, path, categories)

    def or_empty(self, name: str) -> DataFrame:
        """Read an optional table, returning an empty DataFrame if it is missing."""
        return (
            self[name]
            if name in self
            else self.spark.createDataFrame([], SCHEMAS[name])
        )

    def locate(self, name: str) -> Location:
        """Resolve a table's file or directory, ignoring the case of the file name."""
        location = self._find(name)
        if location is None:
            raise FileNotFoundError(f"Table '{name}' is absent from {self.folder.path}")
        return location

    def _find(self, name: str) -> Location | None:
        default_location = self.folder / f"{name}{_FILE_EXTENSIONS[0]}"
        if default_location.exists():
            return default_location
        entries = {entry.lower(): entry for entry in self.folder.names()}
        matches = (
            entries[name + ext] for ext in _FILE_EXTENSIONS if name + ext in entries
        )
        return next((self.folder / entry for entry in matches), None)
