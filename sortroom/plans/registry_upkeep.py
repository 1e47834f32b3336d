"""Jobs that read and update the model registry.

Updates are applied to the registry copy in ``output_dir``, initialised from the input table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.operators import registry, selection
from sortroom.operators.predictions import registered_models, with_model
from sortroom.operators.scaling import join_summary
from sortroom.plans import inputs
from sortroom.sources.tables import TableSourceLike, read_table
from sortroom.sources.workspace import OutputDir, Workspace

_METRIC_COLUMNS = ("precision_percentage", "efficiency", "recall_percentage")


def registry_lookup(spark: SparkSession, data: TableSourceLike) -> DataFrame:
    """Look up the registry row and current version for each pending model save.

    Models are matched on use case and exact name. If several rows match, the lowest model_id wins.
    """
    return registry.look_up_models(
        read_table(spark, data, "model_saves"),
        read_table(spark, data, "model_registry"),
    )
