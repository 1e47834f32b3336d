"""Versioned Parquet outputs with atomic commits, safe against interrupted jobs.

Each write goes to a new numbered folder and becomes visible once its commit marker exists. Data is
never overwritten or deleted, so readers see either the old or the new state. A write may carry an
idempotency *token*, which lets a restarted job detect that the change is already committed.
Small pointer files locate the latest version and each token's version, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sortroom.folders import Folder

_COMMIT_MARKER = "_COMMITTED"
_VERSION_HINT = "_HIGHEST"
_TOKENS_FOLDER = "_tokens"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def content_token(rows: DataFrame) -> str:
    """Compute an idempotency token from row content, independent of order and partitioning."""
    row_hash = F.xxhash64(*rows.columns).cast("decimal(28,0)")
    count, hash_sum = rows.agg(F.count("*"), F.sum(row_hash)).first()
    return f"{count}x{int(hash_sum or 0) % 2**64:016x}"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Limit file listing to one task per core instead of per folder, unless already configured."""
    is_unset = spark.conf.get(_LISTING_PARALLELISM_KEY, None) is None
    if is_unset:
        spark.conf.set(_LISTING_PARALLELISM_KEY, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_LISTING_PARALLELISM_KEY)


def read_parquet(
    folder: Folder, subfolders: list[str], schema: StructType | str | None
) -> DataFrame:
    """Read subfolders as one DataFrame, which is empty if given a schema but no subfolders."""
    spark = folder.spark
    if not subfolders:
        if schema is None:
            raise FileNotFoundError(f"nothing has been written to {folder.path}")
        return spark.createDataFrame([], schema).limit(0)
    reader = spark.read if schema is None else spark.read.schema(schema)
    with few_listing_tasks(spark):
        return reader.parquet(*(f"{folder.path}/{name}" for name in subfolders))


def write_parquet(
    rows: DataFrame, folder: Folder, partition_by: str | None = None
) -> None:
    """Write to a new folder. Rebalancing gives small partitions one file and skewed ones many."""
    if partition_by:
        rows = rows.hint("rebalance", partition_by)
    rows.write.parquet(folder.path, partitionBy=partition_by)


def _version_name(number: int) -> str:
    return f"v{number:08d}"


class Versions:
    """Manages the numbered version subfolders of one output."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def committed(self) -> list[str]:
        """List the names of all committed versions, oldest first."""
        return [
            path.partition("/")[0]
            for path in self.folder.glob(f"v????????/{_COMMIT_MARKER}")
        ]

    def newest(self, token: str | None = None) -> str | None:
        """Return the name of the latest committed version, or of the one with ``token``.

        Uses pointer files to avoid a directory listing.
        """
        if token is None:
            names = map(_version_name, range(self._highest_number(), 0, -1))
        else:
            names = self.folder.read_note(f"{_TOKENS_FOLDER}/{token}").split()
        return next(
            (name for name in names if self.folder.has(f"{name}/{_COMMIT_MARKER}")),
            None,
        )

    def has(self, token: str | None) -> bool:
        """Return whether a version was committed with this token."""
        return token is not None and self.newest(token) is not None

    def newest_parts(self, pattern: str, token: str | None = None) -> list[str]:
        """List matching subfolder paths in the version returned by ``newest``."""
        version = self.newest(token)
        return self.folder.glob(f"{version}/{pattern}") if version else []

    def all_parts(self, pattern: str, exclude: str | None = None) -> list[str]:
        """List matching subfolder paths in all committed versions, skipping the name ``exclude``."""
        committed = set(self.committed())
        paths = (path.split("/") for path in self.folder.glob(f"v????????/{pattern}"))
        return [
            f"{version}/{name}"
            for version, name in paths
            if version in committed and name != exclude
        ]

    @contextmanager
    def new_version(self, token: str | None = None) -> Iterator[Folder]:
        """Yield a new version folder and commit it if the block exits without an error."""
        number = self._highest_number() + 1
        version = self.folder / _version_name(number)
        yield version
        if token is not None:
            self.folder.write_note(f"{_TOKENS_FOLDER}/{token}", version.name)
        if number > 1:
            self.folder.write_note(_VERSION_HINT, str(number))
        version.touch(_COMMIT_MARKER)

    def _highest_number(self) -> int:
        """Return the highest version number in use. Failed writes may be ahead of the hint."""
        hint = self.folder.read_note(_VERSION_HINT)
        number = int(hint or max(self.folder.glob("v????????"), default="v0")[1:])
        while self.folder.has(_version_name(number + 1)):
            number += 1
        return number

    def write(
        self, rows: DataFrame, token: str | None = None, partition_by: str | None = None
    ) -> None:
        """Write rows as a new version, unless the token is already committed."""
        if not self.has(token):
            with self.new_version(token) as version:
                write_parquet(rows, version, partition_by)

    def read_version(
        self, token: str | None, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the version written with ``token``, or the latest version if it is None."""
        version = self.newest(token)
        return read_parquet(self.folder, [version] if version else [], schema)


class SnapshotTable(Versions):
    """A table where each version is a full snapshot. Supports only one writer at a time."""

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the latest snapshot."""
        return self.read_version(None, schema)

    def replace(
        self, rows: DataFrame, token: str | None = None, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the table, unless the token is already committed, and read it back."""
        self.write(rows, token, partition_by)
        return self.read(rows.schema).select(rows.columns)


class AppendTable(Versions):
    """An append-only table formed by the union of all committed versions."""

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all committed rows."""
        return read_parquet(self.folder, self.committed(), schema)

    def append(self, rows: DataFrame, token: str | None = None) -> None:
        """Append rows, unless the token is already committed."""
        self.write(rows, token)
