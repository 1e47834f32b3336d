"""Workspace storage for intent classifiers and entity taggers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.operators import intents
from sortroom.operators.pretraining import PretrainedModel
from sortroom.operators.registry import MODELS_FOLDER
from sortroom.operators.scaling import join_summary
from sortroom.operators.tagger import Taggers
from sortroom.sources.parted import Owners, PartedTable
from sortroom.sources.versions import Versions, read_parquet, write_parquet
from sortroom.sources.workspace import Workspace

_COUNTS_SCHEMA = (
    "application_id bigint, use_case_id bigint, term string, n bigint, alpha double"
)
_EXAMPLE_KEY = ["application_id", "example_id"]
_COUNTED_EXAMPLES_SCHEMA = (
    "application_id bigint, example_id bigint, is_fresh boolean, version string"
)
_PARAMETERS_SCHEMA = (
    "feature bigint, tag string, n bigint, alpha double, correction double"
)
_PROFILE_TYPE = (
    "struct<labels:array<string>,new_labels:array<string>,"
    "trained_on:bigint,examples_seen:bigint,runs:int,pretrained:boolean>"
)
_TAGGER_ROWS_SCHEMA = (
    f"use_case_id bigint, {_PARAMETERS_SCHEMA}, profile {_PROFILE_TYPE}"
)


class ClassifierStore:
    """Stores each classifier's counts under ``classifiers/app-<id>-classifier.model``.

    Each save also commits the ids of the examples it counted, so that none is merged twice. A
    stream that sees each example only once passes its name as ``stream`` to skip its own ids.
    """

    def __init__(self, workspace: Workspace, stream: str | None = None):
        root = workspace.root / MODELS_FOLDER
        layout = "classifiers/app-{}-classifier.model"
        self._table = PartedTable(
            root, "classifier", layout, "application_id", _COUNTS_SCHEMA
        )
        self.saves = self._table.saves
        self._note = f"examples-{stream or 'batch'}"
        self._counted_by_others = (
            materialize(self._counted(but=self._note)) if stream else None
        )

    def load(self, application_ids: Owners = None) -> DataFrame:
        """Load the counts for the given applications (all by default)."""
        return self._table.load(application_ids)

    def save(
        self, counts: DataFrame, examples: DataFrame, token: str | None = None
    ) -> None:
        """Save classifiers fitted from scratch on ``examples``, unless the token is committed."""
        self._save(counts, examples, token, is_fresh=True)

    def merge(self, examples: DataFrame, token: str | None = None) -> None:
        """Incrementally update the classifiers, skipping examples that were already counted."""
        if not self.saves.has(token):
            counted_ids = (
                self._counted()
                if self._counted_by_others is None
                else self._counted_by_others
            )
            new_examples = materialize(
                examples.join(counted_ids, _EXAMPLE_KEY, "anti").select(
                    *_EXAMPLE_KEY, "use_case_id", "sentence"
                )
            )
            merged = intents.merge(
                self.load(new_examples.select("application_id")),
                intents.fit(new_examples),
            )
            self._save(merged, new_examples, token, is_fresh=False)

    def _save(
        self, counts: DataFrame, examples: DataFrame, token: str | None, is_fresh: bool
    ) -> None:
        ids = examples.select(*_EXAMPLE_KEY, F.lit(is_fresh).alias("is_fresh"))
        self._table.save(counts, token, notes={self._note: ids})

    def _counted(self, but: str | None = None) -> DataFrame:
        """Return the example keys from each classifier's latest full fit and subsequent merges."""
        ids = read_parquet(
            self.saves.folder,
            self.saves.all_parts("examples-*", but),
            _COUNTED_EXAMPLES_SCHEMA,
        )
        latest_fits = (
            ids.filter("is_fresh")
            .groupBy("application_id")
            .agg(F.max("version").alias("fitted"))
        )
        ids = join_summary(
            ids, latest_fits, "application_id", "left", spread_by="example_id"
        )
        return ids.filter("fitted IS NULL OR version >= fitted").select(*_EXAMPLE_KEY)


def taggers_to_rows(taggers: Taggers) -> DataFrame:
    """Serialise taggers to a single DataFrame of parameter rows plus one row per profile."""
    profile_struct = F.struct(*taggers.profiles.drop("use_case_id").columns)
    profiles = taggers.profiles.select("use_case_id", profile_struct.alias("profile"))
    return taggers.parameters.unionByName(profiles, allowMissingColumns=True)


def taggers_from_rows(df: DataFrame, base: PretrainedModel | None = None) -> Taggers:
    """Deserialise taggers from the output of ``taggers_to_rows``."""
    is_profile = F.col("feature").isNull()
    profiles = df.filter(is_profile).select("use_case_id", "profile.*")
    return Taggers(profiles, df.filter(~is_profile).drop("profile"), base)


class TaggerStore:
    """Stores the taggers for one model name under ``usecases/<id>/<name>/usecase_<id>.model``."""

    def __init__(self, workspace: Workspace, model_name: str):
        root = workspace.root / MODELS_FOLDER
        layout = f"usecases/{{}}/{model_name}/usecase_{{}}.model"
        self.table = PartedTable(
            root, model_name, layout, "use_case_id", _TAGGER_ROWS_SCHEMA
        )
        self.model_name = model_name
        self.saves = self.table.saves
        self._bases = Versions(root / f"pretrained/{model_name}")

    def model_path(self) -> Column:
        """Build each use case's tagger path as stored in the registry."""
        use_case_id = F.col("use_case_id").cast("string")
        return F.concat(F.lit("/usecases/"), use_case_id, F.lit(f"/{self.model_name}"))

    def save(
        self, taggers: Taggers, token: str | None = None, released: bool = False
    ) -> None:
        """Save a new version of the given taggers, unless the token is already committed.

        ``released`` marks taggers being registered, which are served until the next release.
        """
        # Spark transfers consecutive null arrays to Python in quadratic time; empty ones avoid this.
        empty_profile = F.from_json(
            F.lit('{"labels": [], "new_labels": []}'), _PROFILE_TYPE
        )
        profile = F.coalesce(F.col("profile").cast(_PROFILE_TYPE), empty_profile)
        self.table.save(
            taggers_to_rows(taggers).withColumn("profile", profile),
            token,
            pinned=released,
        )

    def use_cases(self) -> DataFrame:
        """Return the ids of use cases that have a tagger."""
        return (
            self.table.manifest().select(F.col("owner").alias("use_case_id")).distinct()
        )

    def load(self, use_case_ids: Owners = None, token: str | None = None) -> Taggers:
        """Load the latest taggers, or those saved with ``token``, optionally by use case."""
        return taggers_from_rows(self.table.load(use_case_ids, token), self.load_base())

    def load_served(self) -> Taggers:
        """Load each use case's released (registered) tagger, falling back to its latest."""
        return taggers_from_rows(self.table.load_pinned(), self.load_base())

    def try_load(self, use_case_ids: Owners) -> tuple[Taggers, DataFrame]:
        """Load the latest taggers where readable, plus a ``load_error`` per failed use case."""
        df, errors = self.table.try_load(use_case_ids)
        return taggers_from_rows(df, self.load_base()), errors

    def save_base(self, base: PretrainedModel) -> None:
        """Save the base model shared by pretrained taggers with this model name."""
        with self._bases.new_version() as version:
            for name, df in base._asdict().items():
                write_parquet(df, version / name)

    def load_base(self) -> PretrainedModel | None:
        """Load the pretrained base model, or return None if there is none."""
        if not self._bases.newest():
            return None
        field_paths = map(self._bases.newest_parts, PretrainedModel._fields)
        return PretrainedModel(
            *(read_parquet(self._bases.folder, paths, None) for paths in field_paths)
        )


class TaggerCheckpointStore:
    """Stores training checkpoints of taggers that are not yet served, one table per checkpoint."""

    def __init__(self, workspace: Workspace, run_id: str):
        self._states = Versions(workspace.root / f"{MODELS_FOLDER}/drafts/{run_id}")

    def save(self, taggers: Taggers, token: str) -> None:
        """Save a checkpoint, unless the token is already committed."""
        self._states.write(taggers_to_rows(taggers), token)

    def load(self, token: str) -> Taggers:
        """Load the checkpoint saved with ``token``."""
        return taggers_from_rows(self._states.read_version(token, _TAGGER_ROWS_SCHEMA))
