"""Test model releases: training, evaluation and registration in a single job."""

import json

import pytest
from sortroom.plans import evaluation, inbox
from sortroom.sources.tables import read_table
from tests.support import (
    group_by_key,
    rows,
    read_table_rows,
    utc,
    values,
)

FIXED_TIME = utc(2025, 2, 3, 4, 5, 6, 700000)


def get_first_model_per_use_case(data_dir, model_name):
    matching_models = [
        row
        for row in read_table_rows(data_dir, "model_registry")
        if row["model_name"] == model_name
    ]
    groups = group_by_key(matching_models, "use_case_id")
    return {
        use_case_id: min(models, key=lambda row: row["model_id"])
        for use_case_id, models in groups.items()
    }


def test_tuned_taggers_cannot_be_served_before_release(spark, awkward_data):
    with pytest.raises(FileNotFoundError, match="Model2"):
        inbox.route_and_extract_mails(spark, awkward_data, model_name="Model2")
