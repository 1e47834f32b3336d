"""Model registry updates. Each update produces a new version of the whole table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from sortroom.operators.scaling import join_lookup, with_running_total, with_computed

MODEL_KEY = ["use_case_id", "model_name"]
# Model paths in the registry are relative to this folder.
MODELS_FOLDER = "modelfiles"
# Fixed description written on every save.
SAVE_DESCRIPTION = "Using the Old Parameters itself"
# Columns copied from a save into its registry row.
SAVED_FIELDS = (
    "threshold",
    "precision_percentage",
    "efficiency",
    "recall_percentage",
    "evaluation_score",
    "model_matrix",
    "model_summary",
    "model_path",
)


def validate_saves(saves: DataFrame) -> DataFrame:
    """Deduplicate saves and add the relative ``model_path``, or a ``reject_reason`` if invalid."""
    path = F.get(F.split("output_dir", MODELS_FOLDER), 1)
    reason = F.when(F.col("output_dir").isNull(), "no_output_dir").when(
        path.isNull(), "bad_folder"
    )
    deduplicated = saves.dropDuplicates(["save_id"])
    return deduplicated.withColumns({"model_path": path, "reject_reason": reason})


def resolve_registry_rows(registry: DataFrame) -> DataFrame:
    """Return each model key's row count (``matches``) and the ID and version a save targets."""
    target_row = F.min(F.struct("model_id", "model_version"))
    return registry.groupBy(*MODEL_KEY).agg(
        F.count("*").alias("matches"),
        *(target_row[name].alias(name) for name in ("model_id", "model_version")),
    )


def look_up_models(saves: DataFrame, registry: DataFrame) -> DataFrame:
    """Look up the registry row, if any, for each model being saved."""
    model_keys = saves.select(*MODEL_KEY).distinct()
    return model_keys.join(resolve_registry_rows(registry), MODEL_KEY, "left").fillna(
        {"matches": 0}
    )


def _save_order() -> Column:
    return F.struct("saved_at", "save_id")


def mark_inserts(saves: DataFrame, registry: DataFrame) -> DataFrame:
    """Add an ``inserts`` flag that is true when the save's model is not in the registry."""
    existing_keys = registry.select(
        *MODEL_KEY, F.lit(False).alias("inserts")
    ).distinct()
    joined = join_lookup(saves, existing_keys, MODEL_KEY, "left", spread_by="save_id")
    return joined.fillna({"inserts": True})


def save_history(applied_saves: DataFrame, previous_history: DataFrame) -> DataFrame:
    """Merge ``applied_saves`` into ``previous_history``.

    Returns, per model, the number of ``saves``, the ``latest`` save and an ``inserted`` flag.
    """
    new_entries = applied_saves.select(
        *MODEL_KEY,
        F.col("inserts").alias("inserted"),
        F.lit(1).alias("saves"),
        _save_order().alias("latest"),
    )
    return (
        previous_history.unionByName(new_entries)
        .groupBy(*MODEL_KEY)
        .agg(
            F.bool_or("inserted").alias("inserted"),
            F.sum("saves").alias("saves"),
            F.max("latest").alias("latest"),
        )
    )


def _aggregate_changes(
    registry: DataFrame, saves: DataFrame, history: DataFrame
) -> DataFrame:
    """Aggregate each model's saves into one ``change``, keyed by an existing or new model_id."""
    latest_values = F.max_by(F.struct(*SAVED_FIELDS), _save_order())
    aggregated = saves.groupBy(*MODEL_KEY).agg(
        F.count("*").alias("saves"),
        F.min(_save_order()).alias("first"),
        F.max(_save_order()).alias("last"),
        *(latest_values[name].alias(name) for name in SAVED_FIELDS),
    )
    changes = (
        aggregated.join(
            resolve_registry_rows(registry).select(*MODEL_KEY, "model_id"),
            MODEL_KEY,
            "left",
        )
        .join(history.drop("saves"), MODEL_KEY, "left")
        .withColumn("is_new", F.col("model_id").isNull())
    )
    max_id = registry.agg(F.zeroifnull(F.max("model_id"))).scalar()
    return with_running_total(changes, ["is_new"], ["first"], F.lit(1)).select(
        F.coalesce("model_id", max_id + F.col("total_before") + 1).alias("model_id"),
        F.struct(*changes.columns).alias("change"),
    )


def _update_where(
    df: DataFrame, condition: Column, values: Mapping[str, Column]
) -> DataFrame:
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in values.items()
        }
    )


def overwrite_columns(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Overwrite registry columns with the values in ``updates``, matching rows on model_id."""
    update_cols = [name for name in updates.columns if name != "model_id"]
    update = F.col("update")
    joined = registry.join(
        updates.select("model_id", F.struct(*update_cols).alias("update")),
        "model_id",
        "left",
    )
    updated = _update_where(
        joined, update.isNotNull(), {name: update[name] for name in update_cols}
    )
    return updated.select(registry.columns)


def rebase_changes(ours: DataFrame, base: DataFrame, theirs: DataFrame) -> DataFrame:
    """Return the rows changed in ``ours`` since ``base``, three-way merged with ``theirs``.

    Our values win only in the columns we changed, and a version never decreases. A model we
    inserted is upserted: it updates their row with the same use case and name if one exists, and
    otherwise gets an ID above their maximum. ``own_id`` is the row's ID in ``ours``, and
    ``was_saved`` indicates that a new tagger was saved.
    """

    def as_struct(df: DataFrame, struct_col: str, id_col: str) -> DataFrame:
        return df.select(
            F.col("model_id").alias(id_col), F.struct(*ours.columns).alias(struct_col)
        )

    def merge_column(name: str) -> Column:
        our_value, their_value, base_value = (
            F.col(side)[name] for side in ("our", "their", "old")
        )
        merge_rules = {
            "model_version": F.greatest(our_value, their_value),
            "created": F.least(our_value, their_value),
        }
        return (
            F.when(our_value.eqNullSafe(base_value), their_value)
            .otherwise(merge_rules.get(name, our_value))
            .alias(name)
        )

    their_max_id, base_max_id = (
        df.agg(F.zeroifnull(F.max("model_id"))).scalar() for df in (theirs, base)
    )
    new_id = F.col("own_id") + F.greatest(their_max_id - base_max_id, F.lit(0))
    their_ids = resolve_registry_rows(theirs).select(
        *MODEL_KEY, F.col("model_id").alias("twin_id")
    )
    is_new = F.col("old").isNull()
    version_stamps = [
        F.struct(f"{side}.model_version", f"{side}.updated") for side in ("our", "old")
    ]
    return (
        as_struct(ours, "our", "own_id")
        .join(as_struct(base, "old", "own_id"), "own_id", "left")
        .filter(~F.col("our").eqNullSafe(F.col("old")))
        .withColumns({name: F.col("our")[name] for name in MODEL_KEY})
        .join(their_ids, MODEL_KEY, "left")
        .withColumn(
            "model_id",
            F.when(is_new, F.coalesce("twin_id", new_id)).otherwise(F.col("own_id")),
        )
        .join(as_struct(theirs, "their", "model_id"), "model_id", "left")
        .filter(is_new | F.col("their").isNotNull())
        .select(
            "model_id",
            *map(merge_column, ours.columns[1:]),
            "own_id",
            (version_stamps[0] != version_stamps[1]).alias("was_saved"),
        )
    )


def explode_matrix_cells(validated: DataFrame) -> DataFrame:
    """Explode each parseable stored matrix into one row per cell."""
    return (
        validated.select(
            "model_id", "use_case_id", F.explode("matrix").alias("row_label", "row")
        )
        .select("*", F.explode("row").alias("column_label", "n"))
        .select("model_id", "row_label", "column_label", "use_case_id", "n")
    )
