"""Test the CSV and SQL database sources. The file contents are synthetic."""

import csv
import io
import random
import uuid

import pytest
from sortroom.plans import evaluation, exchange
from sortroom.sources.csv_files import CsvSource
from sortroom.sources.csv_scan import scan_records
from sortroom.sources.tables import read_table
from tests.support import rows, utc, values, write_tables
from tests.test_functions import random_texts

DATABASE_TABLES = ("training_examples", "use_cases", "entity_catalog", "model_registry")


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    texts = [
        *random_texts(2_000),
        '"',
        '""',
        '\\"',
        "\\",
        "\r",
        "\r\n",
        "\n\r",
        "#",
        "﻿",
        "null",
    ]
    examples = [(i, text, text[::-1], i) for i, text in enumerate(texts)]
    data_dir = write_tables(tmp_path / "data", training_examples=examples)
    result = exchange.training_csv_round_trip(spark, data_dir, output_dir=tmp_path)
    expected = [
        (i, text or None, literal or None, use_case_id)
        for i, text, literal, use_case_id in examples
    ]
    assert values(result, *result.columns) == expected
    (path,) = tmp_path.glob("exported/training_csv/v*/*.csv")
    with path.open(newline="", encoding="utf-8") as file:
        header, *records = csv.reader(file, strict=True)
    assert header == ["id", "sentence", "entities", "use_case_id"]
    assert sorted(records) == sorted(
        [str(field) for field in example] for example in examples
    )


def test_scan_reads_records_across_file_splits(spark, tmp_path):
    rng, buffer = random.Random(5), io.StringIO()
    fields = [
        ["".join(rng.choices('a,"\n\n\r', k=rng.choice([0, 3, 40]))) for _ in "ab"]
        for _ in range(60)
    ]
    csv.writer(buffer).writerows([["a", "b"], *fields, ["x\n" * 300, "y"]])
    (tmp_path / "one.dat").write_bytes(
        buffer.getvalue().encode() + b'stray " quote\r\nlast,"open'
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 120)
    records_df = scan_records(session, f"{tmp_path}/one.dat")
    *valid_records, stray_quote, truncated = [
        record for _, record in values(records_df, "record_no", "csv_text")
    ]
    assert [next(csv.reader([record])) for record in valid_records] == [
        *fields,
        ["x\n" * 300, "y"],
    ]
    assert (stray_quote, truncated) == ('stray " quote', 'last,"open')


def test_file_listing_does_not_launch_one_task_per_directory(spark, tmp_path):
    sc = spark.sparkContext
    num_dirs = 40 + 4 * sc.defaultParallelism
    for i in range(num_dirs):
        (tmp_path / str(i)).mkdir()
        (tmp_path / f"{i}/part.csv").write_text("sentence,use_case_id\nPay 9,1\n")
    sc.setLocalProperty("spark.jobGroup.id", "many folders")
    try:
        assert scan_records(spark, str(tmp_path)).count() == num_dirs
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("many folders"))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) < num_dirs
