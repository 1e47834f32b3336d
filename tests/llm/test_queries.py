"""Tests for corpus queries against SQL or Python references on sample data, and on empty tables."""

import hashlib
import html
import re
import zlib
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

from sortroom.llm import queries, statements
from sortroom.llm.tables import default_tokenizer
from tests.llm.corpus import query_corpus, write_corpus
from tests.llm.test_curriculum import allocate_budget
from tests.llm.test_neighbours import compute_recall
from tests.support import (
    assert_same_rows,
    group_by_key,
    index_by_key,
    rows,
    read_table_rows,
)

QUERIES = (
    queries.embedding_duplicates,
    queries.toxicity_severity,
    queries.license_scan,
    queries.bpe_round_trip,
    queries.page_texts,
    queries.nearest_neighbours,
    queries.curriculum_mix,
    queries.token_file_contents,
    queries.shingle_components,
    queries.deduplicated_lines,
)


@pytest.fixture(scope="module")
def texts(sample_data):
    return dict(
        sorted(
            (row["doc_id"], row["text"])
            for row in read_table_rows(sample_data, "documents")
        )
    )


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.shingle_components, statements.SHINGLE_COMPONENTS),
        (queries.deduplicated_lines, statements.DEDUPLICATED_LINES),
    ],
    ids=["shingles", "lines"],
)
def test_query_matches_reference_sql(spark, sample_data, query, statement):
    assert_same_rows(
        rows(query(spark, sample_data)), query_corpus(sample_data, statement)
    )


def test_embedding_duplicates_match_reference_sql(spark, tmp_path):
    vectors = [
        *np.random.default_rng(0).standard_normal((300, 3)).tolist(),
        None,
        [0.0] * 3,
        [None] * 3,
    ]
    data_dir = write_corpus(
        tmp_path, embeddings=[(i, v, i % 3 or None) for i, v in enumerate(vectors)]
    )
    result_rows = rows(queries.embedding_duplicates(spark, data_dir))
    assert_same_rows(
        result_rows, query_corpus(data_dir, statements.EMBEDDING_DUPLICATES)
    )
    assert any(row["n_links"] > 1 for row in result_rows)


def test_token_digests(spark, sample_data, texts):
    encodings = Tokenizer.from_file(default_tokenizer()).encode_batch(
        list(texts.values())
    )
    round_trips_by_id = index_by_key(
        rows(queries.bpe_round_trip(spark, sample_data)), "doc_id"
    )
    stored_by_id = index_by_key(
        rows(queries.token_file_contents(spark, sample_data)), "doc_id"
    )
    offset = 0
    for (i, text), encoding in zip(texts.items(), encodings):
        ids = np.array([*encoding.ids, 2], "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids[:-1], text.encode())
        ]
        assert list(round_trips_by_id[i].values()) == [i, len(ids) - 1, *digests]
        assert list(stored_by_id[i].values()) == [i, offset, len(ids), zlib.crc32(ids)]
        offset += len(ids)


def test_page_texts_extracts_article_text(spark, sample_data):
    results_by_id = index_by_key(
        rows(queries.page_texts(spark, sample_data)), "page_id"
    )
    for page in read_table_rows(sample_data, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert list(results_by_id[page["page_id"]].values()) == [
            page["page_id"],
            page["url"],
            text,
            len(text),
        ]


def test_license_scan_flags_exactly_the_documents_with_notices(
    spark, sample_data, texts
):
    for row in rows(queries.license_scan(spark, sample_data)):
        has_notice = bool(
            re.search("(icensed|Released) under|rights reserved", texts[row["doc_id"]])
        )
        assert (row["license"] is not None) == (row["coverage"] > 0) == has_notice


def test_neighbours_have_high_recall(spark, sample_data):
    embedding_rows = sorted(
        read_table_rows(sample_data, "embeddings"), key=lambda row: row["vec_id"]
    )
    result_rows = rows(queries.nearest_neighbours(spark, sample_data))
    assert {row["query_id"] for row in result_rows} == set(
        range(0, len(embedding_rows), 20)
    )
    assert (
        compute_recall(
            result_rows, np.array([row["embedding"] for row in embedding_rows]), 20
        )
        >= 0.99
    )


def test_curriculum_mix_allocates_budget_by_source_weight(spark, sample_data, texts):
    by_source = group_by_key(rows(queries.curriculum_mix(spark, sample_data)), "source")
    sizes = {
        s: [len(texts[row["doc_id"]].encode().split()) for row in source_rows]
        for s, source_rows in by_source.items()
    }
    weights = {source: 1 + i % 3 for i, source in enumerate(sorted(by_source))}
    targets = allocate_budget(
        sum(map(sum, sizes.values())),
        weights,
        {s: 3 * sum(doc_sizes) for s, doc_sizes in sizes.items()},
    )
    for source, source_rows in by_source.items():
        assert [row["size"] for row in source_rows] == sizes[source]
        assert source_rows[0]["target"] == pytest.approx(targets[source])
        assert (
            abs(sum(row["taken"] for row in source_rows) - targets[source])
            <= max(sizes[source]) / 2
        )


def test_empty_tables_give_empty_results(spark, tmp_path):
    data_dir = write_corpus(tmp_path)
    with ThreadPoolExecutor(5) as pool:
        assert list(pool.map(lambda query: rows(query(spark, data_dir)), QUERIES)) == [
            []
        ] * len(QUERIES)
