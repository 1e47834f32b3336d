"""Co-locate texts with their models in the same tasks, without shuffling tokens or terms.

Texts are partitioned by their *owner*, a use case or an application. A small owner maps to one
partition. A large one is sharded across consecutive partitions, so the load stays balanced under
skew. Each partition then receives only the model terms or features that occur in its texts, since
vocabulary size grows with the data.

Partition counts are set explicitly because texts are small relative to their processing cost, which
would cause adaptive query execution (AQE) to coalesce too aggressively.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.functions.features import extract_features
from sortroom.functions.text import terms
from sortroom.operators.scaling import (
    broadcast_limit,
    fits_broadcast,
    join_without_broadcast,
    join_summary,
    with_size_stats,
    shuffle_partitions,
)

# Column holding a text's assigned partition ID. A groupBy that includes it needs no shuffle.
PARTITION = "partition"
# Precomputed size of each text, which avoids scanning the text column to measure it.
TEXT_BYTES = "text_bytes"

# Target shard size is the average partition size divided by this value.
_SHARDS_PER_PARTITION = 6
# Each shard needs its own copy of the model, so an owner with n times this many bytes of text is
# capped at sqrt(n) shards, regardless of the partition count.
_MIN_SHARD_BYTES = 16 << 10
# Approximate size of one parameter in a shuffle file.
_PARAMETER_BYTES = 20
# Parameters are packed into arrays, sized by parameter count or by the bytes of text they serve.
_PARAMETERS_PER_PACK = 4096
_TEXT_BYTES_PER_PACK = 32 << 10
_USE_CASE_KEY = "use_case_id"


def _shard_counts(texts: DataFrame, owner_col: str, text_col: str) -> DataFrame:
    text_bytes = (
        F.col(TEXT_BYTES) if TEXT_BYTES in texts.columns else F.octet_length(text_col)
    )
    sizes = texts.groupBy(owner_col).agg(
        F.sum(F.zeroifnull(text_bytes) + 1).alias("owner_bytes")
    )
    share = F.col("owner_bytes") / sizes.agg(F.sum("owner_bytes")).scalar()
    target_shards = F.least(
        share * _SHARDS_PER_PARTITION, F.lit(1)
    ) * shuffle_partitions(texts)
    num_shards = F.ceil(
        F.least(target_shards, F.sqrt(F.col("owner_bytes") / _MIN_SHARD_BYTES))
    )
    return sizes.withColumn("pieces", num_shards.cast("int"))


def _shard_index(*id_cols: str) -> Column:
    return F.pmod(F.hash(*id_cols), F.col("pieces"))


def _assign_shards(
    texts: DataFrame, shard_counts: DataFrame, owner_col: str, id_cols: Sequence[str]
) -> DataFrame:
    """Assign each text a shard. Only multi-shard owners are joined, so the lookup stays small."""
    sharded_owners = shard_counts.filter("pieces > 1").select(owner_col, "pieces")
    joined = join_summary(
        texts.dropna(subset=owner_col),
        sharded_owners,
        owner_col,
        "left",
        spread_by=id_cols,
    )
    return joined.withColumn("piece", F.zeroifnull(_shard_index(*id_cols)))


def _assign_partitions(shards: DataFrame, owner_col: str) -> DataFrame:
    num_partitions = shuffle_partitions(shards)
    partition_id = (
        F.pmod(F.hash(owner_col), F.lit(num_partitions)) + F.col("piece")
    ) % num_partitions
    return shards.withColumn(PARTITION, partition_id).drop("piece", "pieces")


def _repartition_shards(shards: DataFrame, owner_col: str) -> DataFrame:
    return _assign_partitions(shards, owner_col).repartitionById(
        shuffle_partitions(shards), PARTITION
    )


def repartition_by_use_case(texts: DataFrame) -> DataFrame:
    """Repartition texts evenly while keeping each use case within a few partitions."""
    shard_counts = _shard_counts(texts, _USE_CASE_KEY, "sentence")
    sharded = _assign_shards(texts, shard_counts, _USE_CASE_KEY, ["example_id"])
    return (
        _repartition_shards(sharded, _USE_CASE_KEY)
        .sortWithinPartitions(_USE_CASE_KEY)
        .select(*texts.columns)
    )


def _pack_parameters(
    parameters: DataFrame, fields: Sequence[str], *keys: str
) -> DataFrame:
    """Hash-bucket ``parameters`` into ``packs`` arrays per use case and ``keys``.

    One row per parameter would be slow: Spark transfers consecutive null arrays to Python in
    quadratic time.
    """
    pack_id = F.pmod(F.xxhash64("feature"), F.col("packs")).alias("pack")
    grouped = parameters.groupBy(_USE_CASE_KEY, *keys, pack_id)
    return grouped.agg(F.collect_list(F.struct(*fields)).alias("parameters")).drop(
        "pack"
    )


def _build_distribution_plan(texts: DataFrame, parameters: DataFrame) -> DataFrame:
    """Compute ``owner_bytes``, ``pieces`` and the tagger's ``packs`` and ``is_small`` per use case.

    Parameters are counted explicitly because the planner can greatly underestimate their size. A
    use case without texts has no shards and is included only if its tagger needs multiple packs.
    """
    parameter_counts = parameters.groupBy(_USE_CASE_KEY).agg(
        F.count("*").alias("parameter_count")
    )
    num_parameters = F.zeroifnull("parameter_count")
    sizes = _shard_counts(texts, _USE_CASE_KEY, "sentence").join(
        parameter_counts, _USE_CASE_KEY, "full"
    )
    plan = sizes.select(
        _USE_CASE_KEY,
        "owner_bytes",
        F.zeroifnull("pieces").alias("pieces"),
        F.ceil(num_parameters / _PARAMETERS_PER_PACK).alias("packs"),
        (num_parameters <= broadcast_limit(texts) // _PARAMETER_BYTES).alias(
            "is_small"
        ),
    )
    return materialize(plan.filter("pieces > 0 OR packs > 1"))


def _replicate_small_taggers(
    parameters: DataFrame, plan: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Replicate each small tagger to every partition that holds a shard of its use case.

    Most taggers need one partition and one pack. If the plan is too large to broadcast, that is the
    default and only the overrides are joined, which avoids shuffling the parameters for the join.
    """
    num_replicas = F.when(F.col("is_small"), F.col("pieces")).otherwise(0)
    replication_plan = plan.select(_USE_CASE_KEY, num_replicas.alias("pieces"), "packs")
    if fits_broadcast(replication_plan):
        joined = parameters.join(replication_plan, _USE_CASE_KEY)
    else:
        overrides = replication_plan.filter("pieces != 1 OR packs > 1")
        joined = join_summary(
            parameters, overrides, _USE_CASE_KEY, "left", spread_by="feature"
        )
    packed = _pack_parameters(
        joined.fillna(1, ["pieces", "packs"]).filter("pieces > 0"), fields, "pieces"
    )
    return _assign_partitions(
        packed.withColumn(
            "piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))
        ),
        _USE_CASE_KEY,
    )


def _required_features(texts: DataFrame, plan: DataFrame) -> DataFrame:
    """Return each partition's distinct features, which caps rows per key at the shard count."""
    num_packs = F.ceil(F.col("owner_bytes") / F.col("pieces") / _TEXT_BYTES_PER_PACK)
    sizes = plan.filter("pieces > 0").select(
        _USE_CASE_KEY, "pieces", num_packs.alias("packs")
    )
    joined = join_summary(texts, sizes, _USE_CASE_KEY, spread_by="example_id")
    partitioned = _repartition_shards(
        joined.withColumn("piece", _shard_index("example_id")), _USE_CASE_KEY
    )
    feature = F.explode(extract_features(F.col("sentence"))).alias("feature")
    return partitioned.select(PARTITION, _USE_CASE_KEY, "packs", feature).distinct()


def colocate_with_parameters(
    texts: DataFrame,
    parameters: DataFrame,
    fetch_extra: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Union and co-partition the texts with rows that hold a ``parameters`` array and no text.

    Each partition is sorted by use case, with parameter rows before text rows. If a tagger is too
    large to broadcast, a partition receives only the parameters for features in its texts.
    ``fetch_extra`` looks up additional parameters for those features. The texts and parameters are
    read several times, so they should be materialized.
    """
    plan = _build_distribution_plan(texts, parameters)
    fields = parameters.drop(_USE_CASE_KEY).columns
    large_taggers = with_size_stats(plan.filter("pieces > 0 AND NOT is_small"))
    large_parameters = join_summary(
        parameters, large_taggers, _USE_CASE_KEY, "semi", spread_by="feature"
    )
    fetched = join_without_broadcast(
        _required_features(texts, large_taggers),
        large_parameters,
        ["feature", _USE_CASE_KEY],
    )
    if fetch_extra is not None:
        fetched = fetched.unionByName(
            fetch_extra(_required_features(texts, plan)).select(*fetched.columns)
        )
    parameter_rows = _replicate_small_taggers(parameters, plan, fields)
    parameter_rows = parameter_rows.unionByName(
        _pack_parameters(fetched, fields, PARTITION)
    )
    sharded = _assign_shards(texts, plan, _USE_CASE_KEY, ["example_id"])
    text_rows = _assign_partitions(sharded, _USE_CASE_KEY).select(
        *texts.columns, PARTITION
    )
    combined = text_rows.unionByName(parameter_rows, allowMissingColumns=True)
    partitioned = combined.repartitionById(shuffle_partitions(texts), PARTITION)
    return partitioned.sortWithinPartitions(_USE_CASE_KEY, F.col("parameters").isNull())


def look_up_terms(
    texts: DataFrame, text_col: str, vocabulary: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Explode ``text_col`` into one row per term and left join the ``vocabulary``.

    ``keys`` select the vocabulary to use. Vocabulary columns are null for unknown terms and for the
    single row produced by a text without terms. The other columns of ``texts`` must uniquely
    identify a row. The result includes the ``PARTITION`` column.
    """
    id_cols = texts.drop(text_col).columns
    join_keys = [*keys, "term"]

    def explode_terms(df: DataFrame) -> DataFrame:
        return df.select(
            *id_cols, PARTITION, F.explode_outer(terms(F.col(text_col))).alias("term")
        )

    if fits_broadcast(vocabulary):
        # Every task has the broadcast vocabulary, so partition by the text's own ID.
        keyed_by_id = texts.withColumns(
            {"owner": F.xxhash64(*id_cols), "piece": F.lit(0)}
        )
        return explode_terms(_repartition_shards(keyed_by_id, "owner")).join(
            vocabulary, join_keys, "left"
        )

    keyed_by_owner = texts.withColumn("owner", F.xxhash64(*keys))
    sharded = _assign_shards(
        keyed_by_owner,
        _shard_counts(keyed_by_owner, "owner", text_col),
        "owner",
        id_cols,
    )
    text_terms = explode_terms(_repartition_shards(sharded, "owner"))
    # Deduplicate before the join to limit skew: each key has at most one row per partition.
    entries = (
        text_terms.select(PARTITION, *join_keys).distinct().join(vocabulary, join_keys)
    )
    colocated_entries = entries.repartitionById(shuffle_partitions(texts), PARTITION)
    return text_terms.join(colocated_entries, [PARTITION, *join_keys], "left")
