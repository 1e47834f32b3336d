"""Tests that save and load costs do not grow with the number of owners or past micro-batches."""

import itertools
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pytest

from sortroom import folders
from sortroom.folders import Folder
from sortroom.plans import classifiers
from sortroom.sources.parted import PartedTable
from sortroom.sources.schemas import SCHEMAS
from sortroom.sources.versions import Versions
from sortroom.sources.workspace import Workspace
from sortroom.streaming import examples, mail
from tests.support import (
    assert_same_rows,
    rows,
    query_rows,
    read_table_rows,
    utc,
    values,
    write_tables,
)


@pytest.fixture
def file_calls(monkeypatch):
    """Count the paths opened or listed by this process."""
    calls = Counter()
    original_locate = Folder._locate
    original_glob = Folder.glob

    def locate_spy(folder, name):
        calls["opened"] += 1
        return original_locate(folder, name)

    def glob_spy(folder, pattern):
        paths = original_glob(folder, pattern)
        calls["listed"] += len(paths)
        return paths

    monkeypatch.setattr(Folder, "_locate", locate_spy)
    monkeypatch.setattr(Folder, "glob", glob_spy)
    return calls


def create_partitioned_table(spark, path):
    return PartedTable(
        Folder(spark, str(path)), "kind", "of {}/{}.model", "id", "id bigint, n int"
    )


def test_file_calls_do_not_grow_with_owner_count(spark, tmp_path, file_calls):
    call_counts = []
    for num_owners in (3, 600):
        file_calls.clear()
        table = create_partitioned_table(spark, tmp_path / str(num_owners))
        table.save(spark.range(num_owners).selectExpr("id", "1 AS n"))
        table.save(spark.range(1, num_owners).selectExpr("id", "2 AS n"))
        loaded_df = table.load()
        assert values(loaded_df, "id", "n") == [
            (0, 1),
            *((i, 2) for i in range(1, num_owners)),
        ]
        assert len(loaded_df.inputFiles()) <= spark.sparkContext.defaultParallelism
        call_counts.append(dict(file_calls))
    assert (
        call_counts[0] == call_counts[1]
        and (tmp_path / "600/of 599/599.model/v00000002").is_dir()
    )


def test_unpinned_saves_do_not_replace_pinned_partition(spark, tmp_path):
    table = create_partitioned_table(spark, tmp_path)
    snapshots = []
    for n, (num_owners, pinned) in enumerate(
        [(1, True), (2, False), (2, False), (1, True)]
    ):
        table.save(spark.range(num_owners).selectExpr("id", f"{n} AS n"), pinned=pinned)
        snapshots.append([n for _, n in values(table.load_pinned(), "id", "n")])
    assert snapshots == [[0], [0, 1], [0, 2], [3, 2]]


def test_latest_version_lookup_avoids_directory_listing(spark, tmp_path, file_calls):
    versions = Versions(Folder(spark, str(tmp_path)))
    call_counts = []
    for batch_id in range(1, 31):
        file_calls.clear()
        with versions.new_version(f"batch-{batch_id}") as version:
            version.touch("rows")
        assert (versions.newest(), versions.newest("batch-1")) == (
            f"v{batch_id:08d}",
            "v00000001",
        )
        call_counts.append(dict(file_calls))
    assert call_counts[2] == call_counts[-1] and "listed" not in call_counts[-1]
    (tmp_path / "v00000031").mkdir()
    assert versions.newest() == "v00000030" and not versions.has("batch-31")


def test_file_calls_per_micro_batch_stay_constant(
    spark, tmp_path, file_calls, monkeypatch
):
    session = spark.newSession()
    noon = utc(2024, 12, 20, 12)
    num_batches = 30
    session.conf.set("spark.sql.shuffle.partitions", 1)
    data_dir = write_tables(
        tmp_path / "data",
        use_cases=[(1, 1)],
        training_examples=[(1, "pay fee", None, 1)],
    )
    for i in range(num_batches):
        hour = noon + timedelta(hours=i + 1)
        late_and_on_time_mails = [
            (2 * i, 1, "fee", noon, hour),
            (2 * i + 1, 1, "fee", hour, hour),
        ]
        write_tables(tmp_path / f"arrival{i}", inbox_mails=late_and_on_time_mails)
    reader = session.readStream.schema(SCHEMAS["inbox_mails"]).option(
        "maxFilesPerTrigger", 1
    )
    workspace = Workspace(session, tmp_path)
    call_totals = []
    temp_folders = []
    original_save = PartedTable.save
    original_new_folder = folders.new_shared_folder
    classifiers.train_intent_classifiers(session, data_dir, output_dir=tmp_path)

    def save_spy(table, *args):
        call_totals.append(file_calls.total())
        original_save(table, *args)

    def new_folder_spy(*args):
        folder = original_new_folder(*args)
        temp_folders.extend([folder] if call_totals else [])
        return folder

    monkeypatch.setattr(PartedTable, "save", save_spy)
    monkeypatch.setattr(folders, "new_shared_folder", new_folder_spy)
    mails_df = reader.parquet(f"{tmp_path}/arrival*/inbox_mails.parquet")
    mail.start_volume_counts(mails_df, data_dir, workspace).awaitTermination()
    assert (
        len({later - earlier for earlier, later in itertools.pairwise(call_totals[2:])})
        == 1
    )
    assert len(temp_folders) >= num_batches and not any(
        Path(folder.path).exists() for folder in temp_folders
    )
    assert (
        len(list(tmp_path.glob(f"{mail.VOLUME_TABLE}/hours/*/v*"))) == 2 * num_batches
    )
    hourly_counts = values(
        mail.get_volume_table(workspace).load(), "hour_start", "mails"
    )
    assert [count for _, count in hourly_counts] == [num_batches] + [1] * num_batches


@pytest.mark.parametrize(
    ("first", "second"),
    [
        (classifiers.merge_intent_counts, classifiers.merge_intent_counts),
        (classifiers.train_intent_classifiers, classifiers.merge_intent_counts),
        (classifiers.train_intent_classifiers, examples.stream_intent_counts),
    ],
)
def test_new_and_late_examples_are_counted_once(
    spark, awkward_data, tmp_path, first, second
):
    subset = [
        row
        for row in read_table_rows(awkward_data, "training_examples")
        if row["example_id"] % 3
    ]
    use_cases = read_table_rows(awkward_data, "use_cases")
    subset_dir = write_tables(
        tmp_path / "earlier", training_examples=subset, use_cases=use_cases
    )
    if first is not second:
        # Retraining on a subset resets the store's record of which examples were already counted.
        first(spark, awkward_data, output_dir=tmp_path)
    first(spark, subset_dir, output_dir=tmp_path)
    merged_df = second(spark, awkward_data, output_dir=tmp_path)
    assert_same_rows(rows(merged_df), query_rows(awkward_data, second.__name__))


def test_skewed_save_splits_only_the_large_owner_across_files(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "2")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    skewed_df = session.range(0, 40_000, 1, 8).selectExpr(
        "least(id % 100, 50) key", "xxhash64(id) n"
    )
    table = PartedTable(
        Workspace(session, tmp_path).root, "sums", "{}", "key", "key long, n long"
    )
    table.save(skewed_df)
    *small_owner_counts, (_, large_owner_count) = values(
        table.manifest().groupBy("owner").count(), "owner", "count"
    )
    assert (
        small_owner_counts == [(owner, 1) for owner in range(50)]
        and large_owner_count > 1
    )
    assert values(table.load(), "key", "n") == values(skewed_df, "key", "n")
