"""Tests that batched token processing in Spark tasks matches the per-row column functions."""

import random
import sys

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.functions import features, tags, text
from sortroom.operators import gold, tagger
from tests.support import assert_same_rows, rows, values


@pytest.fixture(scope="module")
def documents(spark):
    """Generate random documents with partial-word, duplicate and overlapping spans."""
    rng, examples = random.Random(1), []
    fragments = [
        "ab",
        "Ü",
        "9",
        "_",
        ".",
        "😀",
        "e\u0301",
        " ",
        " ",
        "\r\n",
        "\u3000",
        "\ufeff",
        "\x1c",
    ]
    for example_id in range(600):
        sentence = "".join(rng.choices(fragments, k=rng.randrange(16)))
        num_spans = rng.randrange(4) if sentence else 0
        bounds = (
            sorted(rng.sample(range(len(sentence) + 1), 2)) for _ in range(num_spans)
        )
        spans = [(*pair, rng.choice(["Fee", "Day", ""])) for pair in bounds]
        examples.append(
            (
                example_id,
                example_id % 40,
                sentence,
                repr(spans + spans[: example_id % 2]),
            )
        )
    examples += [
        (600, 40, "", "[]"),
        (601, 41, " \n", "[(0, 1, 'Fee')]"),
        (602, 42, "a", "[]"),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    schema = "example_id long, use_case_id long, sentence string, entities string"
    return materialize(
        gold.to_annotated_documents(session.createDataFrame(examples, schema))
    )


def test_tokenizer_skips_exactly_the_space_code_points(spark):
    code_points_df = spark.range(sys.maxunicode + 1).filter(
        "id NOT BETWEEN 55296 AND 57343"
    )
    character = F.expr("decode(unhex('0000FEFF' || lpad(hex(id), 8, '0')), 'UTF-32')")
    skipped_df = code_points_df.filter(F.size(text.tokens(character)) == 0)
    assert values(skipped_df, "id") == [
        (code_point,) for code_point in text.SPACE_CODE_POINTS
    ]


@pytest.mark.parametrize(
    "chosen", ["true", "use_case_id IN (40, 41)", "use_case_id = 42"]
)
def test_fit_counts_every_feature_occurrence(documents, chosen):
    expected_df = (
        tagger.feature_occurrences(documents.filter(chosen))
        .groupBy(*tagger.PARAMETER_KEY)
        .count()
    )
    actual_df = tagger.fit(documents.filter(chosen)).parameters
    assert values(actual_df, *tagger.PARAMETER_KEY, "n") == values(
        expected_df, *expected_df.columns
    )


def test_fit_does_not_explode_tokens(documents, capsys):
    tagger.fit(documents).parameters.explain()
    assert "explode" not in capsys.readouterr().out


def test_blocks_get_offsets_and_tags_from_one_tokenization_pass(documents, capsys):
    sentence = F.col("sentence")
    expected_df = documents.select(
        "example_id",
        F.transform(text.tokenize_with_whitespace(sentence), F.length).alias(
            "spaced_sizes"
        ),
        tags.bio_tags(F.col("entities"), sentence).alias("tags"),
    )
    columns = expected_df.columns
    actual_df = tagger.apply_to_blocks(
        documents,
        tagger.fit(documents).materialized(),
        lambda block: pa.table(block.texts.select(columns)),
        "example_id long, spaced_sizes array<long>, tags array<string>",
        example_id=F.col("example_id"),
        spans=F.col("entities"),
    )
    actual_df.explain()
    assert (
        capsys.readouterr().out.partition("Exchange")[0].count("regexp_extract_all")
        == 1
    )
    assert_same_rows(rows(actual_df), rows(expected_df))


def test_blocks_receive_all_texts_without_null_parameter_arrays(documents):
    def count_rows_and_nulls(block):
        return pa.table(
            {"n": [len(block.texts)], "nulls": [block.texts["parameters"].null_count]}
        )

    taggers = tagger.fit(documents.filter("use_case_id > 3")).materialized()
    counts_df = tagger.apply_to_blocks(
        documents, taggers, count_rows_and_nulls, "n long, nulls long"
    )
    assert counts_df.agg(F.sum("n"), F.sum("nulls")).first() == (603, 0)


def test_feature_occurrences_use_one_tokenization_pass(documents, capsys):
    features_df = documents.select(
        "example_id",
        tags.bio_tags(F.col("entities"), F.col("sentence")).alias("tags"),
        features.extract_features(F.col("sentence")).alias("features"),
    )
    expected = sorted(
        (row["example_id"], position, tag, feature)
        for row in rows(features_df)
        for position, tag in enumerate(row["tags"])
        for feature in row["features"][position :: len(row["tags"])]
        if tag is not None
    )
    occurrences_df = tagger.feature_occurrences(documents)
    occurrences_df.explain()
    assert capsys.readouterr().out.count("regexp_extract_all") == 1
    assert (
        values(occurrences_df, "example_id", "token_pos", "tag", "feature") == expected
    )
