"""Tests for the pipeline on a synthetic corpus that includes a case for each stage."""

import random
from collections import Counter

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from sortroom.llm.tables import DOCUMENT_COLUMNS, default_tokenizer
from tests.llm.corpus import create_corpus_df, random_words, write_corpus
from tests.support import rows, values


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(14)
    texts = {
        i: "\n".join(" ".join(random_words(rng, 60)) for _ in range(3))
        for i in range(100)
    }
    # Add a synthetic toxic word to the first 20 documents. Only the first 15 of them are labelled.
    texts |= {i: texts[i] + " Vrenth!" for i in range(20)}
    texts[100] = texts[50]
    texts[101] = texts[51].partition("\n")[0] + "\nits own ending"
    texts[102] = texts[52].replace("\n", " edited\n") + " too"
    texts |= {
        103: None,
        104: "",
        105: " ".join(random_words(rng, 30_000)),
        None: "no id",
    }
    input_rows = [
        (i, text, None, ["a", "b", None][(i or 0) % 3], text and len(text) or 0)
        for i, text in texts.items()
    ]
    input_rows.append(input_rows[60])
    labels = [(i, None, int(i < 20)) for i in [*range(15), *range(20, 70)]]
    data_dir = write_corpus(tmp_path, documents=input_rows, labels=labels)
    id_counts_by_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = stage(
            spark, create_corpus_df(spark, "documents", input_rows), data_dir
        )
        assert (
            result_df.dtypes
            == create_corpus_df(spark, "documents", []).select(*DOCUMENT_COLUMNS).dtypes
        )
        input_rows = [tuple(row.values()) for row in rows(result_df)]
        id_counts_by_stage.append(Counter(row[0] for row in input_rows))
        assert all(n_chars == len(text or "") for _, text, *_, n_chars in input_rows)

    non_toxic, line_deduped, near_deduped, mixed = id_counts_by_stage
    assert non_toxic == Counter([*texts, 60]) - Counter(range(20))
    assert (non_toxic - line_deduped, line_deduped - near_deduped) == (
        {100: 1},
        {102: 1},
    )
    assert (
        not mixed - near_deduped - near_deduped - near_deduped
        and max(mixed.values()) == 3
    )
    assert mixed.keys().isdisjoint([103, 104]) and (101, "its own ending") in {
        row[:2] for row in input_rows
    }
    encoded_rows = rows(
        corpus_pipeline.STAGES[-1][1](
            spark, create_corpus_df(spark, "documents", input_rows), data_dir
        )
    )
    encoded_rows.sort(key=lambda row: row["step"])
    expected = Tokenizer.from_file(default_tokenizer()).encode_batch(
        [row[1] for row in input_rows]
    )
    assert [(row["ids"], row["round_trip"]) for row in encoded_rows] == [
        (e.ids, True) for e in expected
    ]


def test_tokenize_preserves_stored_order_when_larger_files_are_read_first(
    spark, tmp_path
):
    rng = random.Random(15)
    input_rows = [
        (40 - step, " ".join(random_words(rng, 1 + 20 * step))) for step in range(40)
    ]
    partitioned_df = create_corpus_df(
        spark, "documents", input_rows
    ).repartitionByRange(4, F.desc("doc_id"))
    partitioned_df.sortWithinPartitions(F.desc("doc_id")).write.parquet(
        f"{tmp_path}/mixed"
    )
    encoded_df = corpus_pipeline.tokenize(
        spark, spark.read.parquet(f"{tmp_path}/mixed"), ""
    )
    assert values(encoded_df, "step", "doc_id") == [
        (step, 40 - step) for step in range(40)
    ]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).count() == 0
