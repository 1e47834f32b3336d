"""Test query plans and partition balance for large and skewed tables."""

import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.functions.features import extract_features
from sortroom.jobs import discover_jobs
from sortroom.operators import scaling, tagger
from sortroom.operators.placement import (
    PARTITION,
    repartition_by_use_case,
    look_up_terms,
    colocate_with_parameters,
)
from sortroom.operators.pretraining import PretrainedModel, pool_counts
from sortroom.sources.models import TaggerStore
from sortroom.sources.workspace import Workspace
from sortroom.streaming import mail
from tests.support import assert_same_rows, group_by_key, rows, query_rows, values

JOBS = discover_jobs()


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def create_skewed_df(spark, num_rows):
    """Create a DataFrame in which one use case accounts for a third of the rows."""
    use_case_id = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 500)
    return spark.range(num_rows).select(
        F.col("id").alias("example_id"), use_case_id.alias("use_case_id")
    )


def max_partition_fraction(df):
    sizes = [row["count"] for row in rows(df.groupBy(F.spark_partition_id()).count())]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("name", ["clean_sentences", "term_counts"])
def test_row_level_jobs_avoid_shuffles_and_python_udfs(
    spark, awkward_data, plan_of, name
):
    plan = plan_of(JOBS[name](spark, awkward_data))
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


@pytest.mark.parametrize(
    "name",
    ["basic_view", "advanced_view", "span_scores", "intent_holdout_scores"],
)
def test_joins_do_not_force_broadcast(large_scale_spark, awkward_data, plan_of, name):
    plan = plan_of(JOBS[name](large_scale_spark, awkward_data))
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_evaluation_prunes_sentence_column_and_pushes_down_model_filter(
    spark, awkward_data, plan_of
):
    plan = plan_of(JOBS["compare_view"](spark, awkward_data, model_ids=[3]))
    scans = [line for line in plan.splitlines() if line.startswith("ReadSchema")]
    assert scans and not any("sentence" in scan for scan in scans)
    assert "EqualTo(model_id,3)" in plan


def test_salted_join_distributes_hot_key_and_preserves_rows(large_scale_spark):
    skewed_df = large_scale_spark.range(30_000).withColumn("key", F.lit(0))
    summary_df = large_scale_spark.range(3).selectExpr("id AS key", "id + 10 AS value")
    joined = scaling.join_summary(skewed_df, summary_df, "key", "left", spread_by="id")
    assert values(joined.groupBy("value").count(), "value", "count") == [(10, 30_000)]
    assert max_partition_fraction(joined) < 0.4


def test_summary_of_large_table_is_broadcast_based_on_measured_size(spark, plan_of):
    skewed_df = create_skewed_df(spark, 2_000_000)
    summary_df = skewed_df.groupBy("use_case_id").count()
    assert not scaling.fits_broadcast(summary_df)
    plan = plan_of(
        scaling.join_summary(
            skewed_df, summary_df, "use_case_id", spread_by="example_id"
        )
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_repartitions_only_tables_too_small_to_use_all_cores(spark, plan_of):
    large_df = spark.range(10**10)
    assert scaling.repartition_if_small(large_df) is large_df
    is_repartitioned = "hashpartitioning" in plan_of(
        scaling.repartition_if_small(spark.range(200_000))
    )
    assert is_repartitioned == (spark.sparkContext.defaultParallelism > 1)


def test_running_totals_accumulate_across_range_partitions(large_scale_spark):
    input_df = create_skewed_df(large_scale_spark, 3_000)
    amount = F.col("example_id") % 7
    actual = rows(
        scaling.with_running_total(input_df, ["use_case_id"], ["example_id"], amount)
    )
    assert len(actual) == 3_000
    for group in group_by_key(actual, "use_case_id").values():
        group.sort(key=lambda row: row["example_id"])
        *prefix_sums, total = itertools.accumulate(
            (row["example_id"] % 7 for row in group), initial=0
        )
        assert [row["total_before"] for row in group] == prefix_sums
        assert {row["total"] for row in group} == {total}


def test_colocation_balances_texts_and_sorts_them_after_their_parameters(spark):
    texts = create_skewed_df(spark, 12_000).withColumn(
        "sentence", F.lit("a text " * 100)
    )
    use_cases = texts.select("use_case_id").distinct()
    parameters = use_cases.withColumn("feature", F.explode(F.lit(list(range(20)))))
    colocated = colocate_with_parameters(texts, parameters, None).withColumn(
        "task", F.spark_partition_id()
    )
    parameter_counts = Counter()
    texts_per_task = Counter()
    for row in rows(colocated):
        group_key = row["task"], row["use_case_id"]
        parameter_counts[group_key] += len(row["parameters"] or [])
        if row["sentence"]:
            assert parameter_counts[group_key] == 20
            texts_per_task[row["task"]] += 1
    assert (
        texts_per_task.total() == 12_000
        and max(texts_per_task.values()) < 1.3 * 12_000 / 8
    )
    assert len(parameter_counts) <= use_cases.count() + 8


def test_use_cases_above_broadcast_threshold_add_no_extra_shuffle(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "8k")
    use_cases = session.range(4_000).select(F.xxhash64("id").alias("use_case_id"), "id")
    texts = use_cases.filter("id > 1").select(
        F.col("id").alias("example_id"),
        "use_case_id",
        F.repeat(F.lit("a "), F.when(F.col("id") == 2, 20_000).otherwise(1)).alias(
            "sentence"
        ),
    )
    num_features = (
        F.when(F.col("id") == 0, 5_000).when(F.col("id") == 3, 1_000).otherwise(2)
    )
    feature = F.explode(F.sequence(F.lit(0).cast("long"), num_features - 1)).alias(
        "feature"
    )
    texts = materialize(texts)
    parameters = materialize(use_cases.select("use_case_id", feature))
    colocated = colocate_with_parameters(texts, parameters)
    assert "_salt" not in plan_of(colocated) + plan_of(repartition_by_use_case(texts))
    parameter_counts = Counter()
    counts_before_text = []
    for row in rows(colocated):
        group_key = row[PARTITION], row["use_case_id"]
        parameter_counts[group_key] += len(row["parameters"] or [])
        if row["sentence"]:
            counts_before_text.append((row["example_id"], parameter_counts[group_key]))
    # The large tagger's text uses only the prior and the three "no previous word" features.
    assert sorted(counts_before_text) == [
        (i, 4 if i == 3 else 2) for i in range(2, 4_000)
    ]
    assert max(parameter_counts.values()) == 4


def test_partition_receives_only_relevant_parameters(large_scale_spark):
    texts = large_scale_spark.sql(
        "SELECT 1L example_id, 1L use_case_id, 'Pay 9' sentence"
    )
    used_features = texts.select(
        "use_case_id", F.explode(extract_features(F.col("sentence"))).alias("feature")
    )
    unused_features = large_scale_spark.range(8, 50_000).selectExpr(
        "1L use_case_id", "id feature"
    )
    parameters = (
        used_features.distinct()
        .unionByName(unused_features)
        .withColumn("tag", F.lit("O"))
    )
    parameters = parameters.withColumns(
        {"n": F.lit(1), "alpha": F.lit(0.1), "correction": F.lit(0.0)}
    )
    pooled_counts = parameters.select(
        "feature", F.explode(F.lit(["O", "B-Foreign"])).alias("tag"), "n"
    )
    lexicon = parameters.limit(0).selectExpr("feature", "0 word_class", "0 template")
    colocated = colocate_with_parameters(
        texts,
        parameters,
        lambda features: PretrainedModel(pooled_counts, lexicon).lend(
            features, parameters
        ),
    )
    actual = values(colocated.select(F.inline("parameters")), "feature", "tag")
    assert actual == sorted(
        [(f, "O") for (f,) in values(used_features.distinct(), "feature")] * 2
    )


@pytest.mark.parametrize("broadcast_limit", ["-1", "20k", "10m"])
def test_parameters_are_batched_into_few_arrays_of_bounded_size(spark, broadcast_limit):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    input_rows = [(1, 1, " ".join(f"w{i}" for i in range(3_000))), (2, 2, "Pay 9")]
    texts = session.createDataFrame(
        input_rows, "example_id long, use_case_id long, sentence string"
    )
    used_features = texts.select(
        "use_case_id", F.explode(extract_features(F.col("sentence"))).alias("feature")
    )
    parameters = materialize(used_features.distinct())
    groups = group_by_key(
        rows(colocate_with_parameters(texts, parameters)), PARTITION, "use_case_id"
    ).values()
    groups_with_texts = [
        group for group in groups if any(row["sentence"] for row in group)
    ]
    parameter_batches = [
        row for group in groups_with_texts for row in group if row["parameters"]
    ]
    actual = [
        (row["use_case_id"], p["feature"])
        for row in parameter_batches
        for p in row["parameters"]
    ]
    assert sorted(actual) == values(parameters, "use_case_id", "feature")
    assert len(parameter_batches) <= 4
    assert broadcast_limit != "10m" or all(
        len(row["parameters"]) < 5_000 for row in parameter_batches
    )


def test_features_are_counted_in_few_partitions_per_use_case(spark):
    spans = F.array().cast(
        "array<struct<ent_text:string,label:string,start_pos:int,end_pos:int>>"
    )
    documents = create_skewed_df(spark, 6_000).withColumns(
        {"sentence": F.lit("Pay 9"), "entities": spans}
    )
    counts_df = (
        tagger.feature_occurrences(documents)
        .groupBy("use_case_id", F.spark_partition_id())
        .count()
    )
    partition_counts = rows(counts_df)
    assert sum(row["count"] for row in partition_counts) == 6_000 * 2 * 7
    assert len(partition_counts) <= 500 + 8


def test_pretrained_model_avoids_broadcast_joins_on_feature(spark, plan_of):
    counts = spark.range(100).selectExpr(
        "1L use_case_id", "id feature", "string(id % 2) tag", "1L n"
    )
    lexicon = counts.selectExpr("feature", "feature % 3 word_class", "1 template")
    pretrained = PretrainedModel(pool_counts(counts, 1), lexicon)
    plan_nodes = plan_of(
        pretrained.lend(counts.select("use_case_id", "feature"), counts)
    ).split("\n\n")
    assert not any(
        ") BroadcastHashJoin" in node and "feature#" in node for node in plan_nodes
    )


def test_taggers_are_saved_without_runs_of_null_arrays(spark, tmp_path):
    spans_sql = (
        "array(struct('9' ent_text, 'Fee' label, 4 start_pos, 5 end_pos)) entities"
    )
    documents = spark.sql(
        f"SELECT 1L example_id, 1L use_case_id, 'Pay 9' sentence, {spans_sql}"
    )
    store = TaggerStore(Workspace(spark, tmp_path), "Model1")
    store.save(tagger.fit(documents))
    assert store.table.load().filter("profile.labels IS NULL").isEmpty()
    assert values(store.load().profiles, "labels", "trained_on") == [(["Fee"], 1)]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("advanced_view", "predicted_docs"),
        ("basic_view", "predicted_docs"),
        ("route_and_extract_mails", "inbox_mails"),
    ],
)
def test_largest_table_is_scanned_once(
    large_scale_spark, awkward_data, monkeypatch, name, table
):
    writer_cls = type(large_scale_spark.range(0).write)
    scans = []
    original_write = writer_cls.parquet

    def record_scans(df):
        plan = df._jdf.queryExecution().sparkPlan().toString()
        scans.extend(line for line in plan.splitlines() if f"/{table}.parquet" in line)

    def write_spy(self, *args, **kwargs):
        record_scans(self._df)
        original_write(self, *args, **kwargs)

    monkeypatch.setattr(writer_cls, "parquet", write_spy)
    record_scans(JOBS[name](large_scale_spark, awkward_data))
    assert len(scans) == 1


def test_large_vocabulary_lookup_does_not_shuffle_term_occurrences(
    large_scale_spark, plan_of
):
    use_case_id = F.nullif(F.col("use_case_id"), F.lit(1))
    texts = create_skewed_df(large_scale_spark, 3_000).withColumns(
        {"use_case_id": use_case_id, "sentence": F.lit("known strange " * 100)}
    )
    vocabulary = large_scale_spark.range(500).selectExpr(
        "id use_case_id", "'known' term", "7 n"
    )
    joined = look_up_terms(texts, "sentence", vocabulary, ["use_case_id"])
    sums = joined.groupBy(PARTITION, "example_id").agg(F.sum("n").alias("n"))
    shuffles = [node for node in plan_of(sums).split("\n\n") if ") Exchange" in node]
    assert shuffles and not any(
        "term#" in node and "example_id#" in node for node in shuffles
    )
    assert values(sums.groupBy("n").count(), "n", "count") == [(None, 4), (700, 2_996)]
    assert max_partition_fraction(sums) < 0.25


def test_multi_file_table_is_streamed_without_staging(spark, awkward_data, tmp_path):
    mails = spark.read.parquet(f"{awkward_data}/inbox_mails.parquet")
    duplicates = mails.filter("mail_id = 1").withColumn(
        "copy", F.explode(F.lit(list(range(50))))
    )
    input_df = mails.unionByName(duplicates.drop("copy")).repartition(4)
    input_df.write.parquet(f"{tmp_path}/inbox_mails.parquet")
    workspace = Workspace(spark, tmp_path / "work")
    JOBS["train_intent_classifiers"](
        spark, awkward_data, output_dir=workspace.root.path
    )
    routed = mail.stream_route_mails(
        spark, tmp_path, batches=2, output_dir=workspace.root.path
    )
    assert_same_rows(rows(routed), query_rows(awkward_data, "stream_route_mails"))
    assert len(workspace.log(mail.ROUTED_TABLE).committed()) == 2
    assert not workspace.root.glob("landing")
