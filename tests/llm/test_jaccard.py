"""Tests for the Jaccard join against a brute-force pairwise comparison of shingle sets."""

import itertools
import random
import re
from fractions import Fraction

import pytest

from sortroom.llm.jaccard import drop_near_duplicates, jaccard_join
from tests.llm.corpus import create_corpus_df, random_words, smallest_reachable
from tests.support import values


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_similar_pairs(shingle_sets, threshold):
    min_similarity = Fraction(str(threshold))
    pairs = itertools.combinations(
        sorted(i for i in shingle_sets if shingle_sets[i]), 2
    )
    overlaps = ((a, b, len(shingle_sets[a] & shingle_sets[b])) for a, b in pairs)
    return [
        (a, b)
        for a, b, n in overlaps
        if n and n >= min_similarity * (len(shingle_sets[a]) + len(shingle_sets[b]) - n)
    ]


def generate_near_duplicates(seed):
    """Generate clusters of texts that differ by small edits, many sharing a common suffix."""
    rng = random.Random(seed)
    suffix, texts = random_words(rng, 25), []
    for _ in range(25):
        cluster = [
            random_words(rng, rng.choice([2, 6, 30, 90]), 40)
            + suffix * rng.randrange(2)
        ]
        for _ in range(rng.choice([0, 3, 25])):
            words = list(rng.choice(cluster))
            for pos in rng.choices(range(len(words) + 1), k=rng.randrange(3)):
                words[pos : pos + rng.randrange(3)] = random_words(
                    rng, rng.randrange(3), 40
                )
            cluster.append(words)
        texts += [" ".join(words) for words in cluster]
    return dict(zip(rng.sample(range(-500, 500), len(texts)), texts))


@pytest.mark.parametrize(
    ("width", "threshold", "leaders"), [(4, 0.85, (2,)), (2, 0.8, (1, 3))]
)
def test_components_match_brute_force(large_scale_spark, width, threshold, leaders):
    texts = generate_near_duplicates(width)
    documents_df = create_corpus_df(large_scale_spark, "documents", list(texts.items()))
    result_df = jaccard_join(
        documents_df, width=width, threshold=threshold, leaders=leaders
    ).documents
    shingle_sets = {i: shingles(text, width) for i, text in texts.items()}
    component_ids = smallest_reachable(
        shingle_sets, find_similar_pairs(shingle_sets, threshold)
    )
    expected = sorted((i, len(shingle_sets[i]), component_ids[i]) for i in shingle_sets)
    assert values(result_df, "doc_id", "n_shingles", "component_id") == expected


def test_returns_all_links_between_distinct_sets_without_leaders(spark):
    texts = generate_near_duplicates(7)
    result = jaccard_join(
        create_corpus_df(spark, "documents", list(texts.items())),
        width=3,
        threshold=0.6,
        leaders=(),
    )
    min_id_by_set = {
        frozenset(shingles(texts[i], 3)): i for i in sorted(texts, reverse=True)
    }
    shingle_sets = {i: shingle_set for shingle_set, i in min_id_by_set.items()}
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in find_similar_pairs(shingle_sets, 0.6)
    ]
    assert values(result.links, "a", "b", "jaccard") == expected and len(expected) > 500


def test_large_duplicate_cluster_produces_few_links(spark):
    words = random_words(random.Random(8), 200)
    near_duplicates = [
        " ".join([*words[: i % 200], f"edit{i}", *words[i % 200 :]])
        for i in range(1_000)
    ]
    result = jaccard_join(
        create_corpus_df(
            spark,
            "documents",
            list(enumerate(near_duplicates + [" ".join(words)] * 1_000)),
        )
    )
    assert values(
        result.documents.groupBy("component_id").count(), "component_id", "count"
    ) == [(0, 2_000)]
    assert result.links.count() < 20_000


def test_handles_edge_case_rows_and_similarity_at_threshold(spark):
    words = random_words(random.Random(9), 24)
    long_text = random_words(random.Random(10), 60_000)
    input_rows = [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "Two Words"),
        (5, " two\x0bwords\r"),
        (5, "two words"),
    ]
    input_rows += [
        (6, "two\xa0words"),
        (7, "Été"),
        (8, "été"),
        (9, "two words"),
        (9, "other words"),
    ]
    input_rows += [
        (10, " ".join(words)),
        (11, " ".join(words[:20])),
        (12, " ".join(words[5:])),
    ]
    input_rows += [
        (13, " ".join(long_text)),
        (2**63 - 1, " ".join(long_text[900:])),
        (None, "two words"),
    ]
    deduplicated_df = drop_near_duplicates(
        create_corpus_df(spark, "documents", input_rows)
    )
    assert [i for i, _ in values(deduplicated_df, "doc_id", "_duplicate")] == [
        None,
        1,
        2,
        3,
        4,
        6,
        7,
        8,
        9,
        9,
        10,
        12,
        13,
    ]
