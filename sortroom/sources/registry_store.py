"""Storage for a workspace's copy of the model registry."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from sortroom.folders import Folder, materialize
from sortroom.operators import registry
from sortroom.sources.schemas import SCHEMAS
from sortroom.sources.versions import Versions, read_parquet, write_parquet
from sortroom.sources.workspace import Workspace

_APPLIED_SAVES_SCHEMA = """
    save_id bigint, saved_at timestamp, use_case_id bigint, model_name string, inserts boolean
"""
_HISTORY_SCHEMA = """
    use_case_id bigint, model_name string, inserted boolean, saves bigint,
    latest struct<saved_at:timestamp,save_id:bigint>
"""
