"""Read input tables by name from Parquet or any other source."""

from __future__ import annotations

from abc import ABC, abstractmethod
from dataclasses import dataclass
from os import PathLike

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sortroom.folders import Folder
from sortroom.sources.schemas import SCHEMAS


class TableSource(ABC):
    """Base class for input table sources."""

    @abstractmethod
    def has(self, spark: SparkSession, name: str) -> bool:
        """Return whether this source provides the table."""

    @abstractmethod
    def records(self, spark: SparkSession, name: str) -> DataFrame:
        """Read all records of the table. Malformed records have a ``reject_reason``."""

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the table's valid rows with its declared schema."""
        return drop_rejected_rows(self.records(spark, name), name)


@dataclass(frozen=True)
class ParquetFolder(TableSource):
    """A folder that holds each table as ``<table>.parquet``."""

    path: str | PathLike

    def has(self, spark: SparkSession, name: str) -> bool:
        """Return whether the table exists in the folder."""
        return Folder(spark, str(self.path)).has(f"{name}.parquet")

    def records(self, spark: SparkSession, name: str) -> DataFrame:
        """Read the table from Parquet."""
        return spark.read.schema(SCHEMAS[name]).parquet(table_path(self.path, name))


# A job's input: the path of a ``ParquetFolder``, or any ``TableSource``.
TableSourceLike = str | PathLike | TableSource


def is_folder(source: TableSourceLike) -> bool:
    """Return whether the source is a folder path."""
    return isinstance(source, str | PathLike)


def resolve_source(source: TableSourceLike) -> TableSource:
    """Wrap a path in a ``ParquetFolder``, or return a ``TableSource`` unchanged."""
    return ParquetFolder(source) if is_folder(source) else source


def table_path(folder: str | PathLike, name: str) -> str:
    """Return the path of a table's Parquet file or folder."""
    return f"{folder}/{name}.parquet"


def drop_rejected_rows(records: DataFrame, name: str) -> DataFrame:
    """Filter out records that have a ``reject_reason``."""
    if "reject_reason" not in records.columns:
        return records
    return records.filter(F.col("reject_reason").isNull()).select(
        StructType.fromDDL(SCHEMAS[name]).names
    )


def read_table(spark: SparkSession, source: TableSourceLike, name: str) -> DataFrame:
    """Read the named table with its declared schema."""
    return resolve_source(source).read(spark, name)
