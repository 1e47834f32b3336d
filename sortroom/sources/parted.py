"""A table with one folder per partition key (``owner``) and partition-level overwrites.

A key identifies an application, a use case or an hour, and there may be millions. Executors read
and write the data files. A manifest table tracks the active files, and a save takes effect when
its manifest is committed. The driver never processes individual partitions.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sortroom.folders import Folder, materialize
from sortroom.operators.scaling import shuffle_partitions
from sortroom.sources import part_files
from sortroom.sources.versions import Versions, read_parquet, write_parquet

# Ship part_files with the tasks so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(part_files)

_MANIFEST_SCHEMA = "owner bigint, path string, is_pinned boolean, is_newest boolean"
# Spark tracks individual shuffle partition sizes up to this partition count.
_FINE_PARTITIONS = 2000
_AQE_COALESCE_SETTINGS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.adaptive.coalescePartitions.enabled",
)

# Partition keys, as a collection or a single-column DataFrame. None selects all partitions.
Owners = Collection[int] | DataFrame | None


class PartedTable:
    """Stores partitions in ``<root>/<layout>/<version>``, where {} in the layout is the key."""

    def __init__(self, root: Folder, kind: str, layout: str, owner: str, schema: str):
        self.root = root
        self._layout = layout
        self._owner = owner
        self._schema = schema
        self.saves = Versions(root / f"saves/{kind}")

    def save(
        self,
        df: DataFrame,
        token: str | None = None,
        pinned: bool = False,
        notes: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``df``, unless the token is already committed.

        A ``pinned`` version of a partition stays available until the next one is pinned. ``notes``
        maps names to metadata tables committed with the data; each gets a ``version`` column.
        """
        if self.saves.has(token):
            return
        previous_entries = self.manifest() if self.saves.newest() else None
        columns = (
            F.col(f.name).cast(f.dataType) for f in StructType.fromDDL(self._schema)
        )
        rebalanced_df = _rebalance_by_owner(df.select(*columns), self._owner)
        with self.saves.new_version(token) as version:
            location = {
                "root": self.root.uri,
                "layout": f"{self._layout}/{version.name}",
            }
            write_fn = partial(part_files.write_parts, column=self._owner, **location)
            written_files = rebalanced_df.mapInArrow(
                write_fn, "owner bigint, path string"
            )
            flags = {"is_pinned": F.lit(pinned), "is_newest": F.lit(True)}
            write_parquet(written_files.withColumns(flags), version / "files-added")
            if previous_entries is not None:
                added_entries = read_parquet(version, ["files-added"], _MANIFEST_SCHEMA)
                write_parquet(
                    _retained_manifest_entries(previous_entries, added_entries, pinned),
                    version / "files-kept",
                )
            for name, metadata_df in (notes or {}).items():
                write_parquet(
                    metadata_df.withColumn("version", F.lit(version.name)),
                    version / name,
                )

    def manifest(self, token: str | None = None) -> DataFrame:
        """Return the manifest entries for active files, or for the files added with ``token``."""
        paths = self.saves.newest_parts("files-added" if token else "files-*", token)
        return read_parquet(self.saves.folder, paths, _MANIFEST_SCHEMA)

    def load(self, keys: Owners = None, token: str | None = None) -> DataFrame:
        """Load the latest partitions, or those saved with ``token``, optionally filtered by key."""
        return self._read(self.manifest(token).where("is_newest"), keys).drop(
            "load_error"
        )

    def load_pinned(self) -> DataFrame:
        """Load each partition's pinned version, falling back to its latest."""
        is_selected = F.col("is_pinned") == F.bool_or("is_pinned").over(
            Window.partitionBy("owner")
        )
        entries = (
            self.manifest().withColumn("is_chosen", is_selected).where("is_chosen")
        )
        return self._read(entries, None).drop("load_error")

    def try_load(self, keys: Owners) -> tuple[DataFrame, DataFrame]:
        """Load the latest data where readable, plus a ``load_error`` per failed partition."""
        df = self._read(self.manifest().where("is_newest"), keys, strict=False)
        has_failed = F.col("load_error").isNotNull()
        errors = (
            df.where(has_failed)
            .groupBy(self._owner)
            .agg(F.min("load_error").alias("load_error"))
        )
        return df.where(~has_failed).drop("load_error"), errors

    def _read(self, entries: DataFrame, keys: Owners, strict: bool = True) -> DataFrame:
        """Read the small files once and materialise them so the planner has size statistics."""
        spark = self.root.spark
        schema = StructType.fromDDL(f"{self._schema}, load_error string")
        if not self.saves.newest():
            return read_parquet(self.root, [], schema)
        if isinstance(keys, DataFrame):
            entries = entries.join(keys.toDF("owner").distinct(), "owner", "semi")
        elif keys is not None:
            entries = entries.where(F.col("owner").isin(list(keys)))
        options = {
            "schema": to_arrow_schema(schema),
            "column": self._owner,
            "strict": strict,
        }
        repartitioned_df = entries.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        return materialize(
            repartitioned_df.mapInArrow(
                partial(part_files.read_parts, root=self.root.uri, **options), schema
            )
        )


def _rebalance_by_owner(df: DataFrame, owner: str) -> DataFrame:
    """Rebalance rows so that a key with few rows gets one file and a skewed key gets many.

    Splitting an oversized shuffle partition also splits every key in it. To limit this, start
    with many small partitions, provided that AQE is enabled to coalesce them afterwards.
    """
    can_coalesce = all(
        df.sparkSession.conf.get(name).lower() == "true"
        for name in _AQE_COALESCE_SETTINGS
    )
    num_partitions = max(
        shuffle_partitions(df), _FINE_PARTITIONS if can_coalesce else 1
    )
    return df.hint("rebalance", num_partitions, owner).sortWithinPartitions(owner)


def _retained_manifest_entries(
    previous_entries: DataFrame, added_entries: DataFrame, pinned: bool
) -> DataFrame:
    unchanged = previous_entries.join(added_entries, "owner", "anti")
    if pinned:
        return unchanged
    superseded = previous_entries.where("is_pinned").join(
        added_entries, "owner", "semi"
    )
    return unchanged.unionByName(superseded.withColumn("is_newest", F.lit(False)))
