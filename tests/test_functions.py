"""Test column expressions against plain Python references. The edge-case texts are synthetic."""

import csv
import io
import itertools
import random
from fractions import Fraction

import pytest
import regex
from pyspark.sql import functions as F

from sortroom.functions import arrays, csv_records, numbers, spans, tags, text
from tests.support import rows, utc

ALPHABET = "aB zİΣß_09٣½²é́\n\r\t  \x85\x1c\x00'\"’,\\:-😀𝒜"
TERM_PATTERN = r"[\p{L}\p{N}_]{2,}"
TOKEN_PATTERN = r"[\p{L}\p{N}\p{M}_]+|\P{White_Space}"


def random_texts(count=400):
    rng = random.Random(0)
    return ["".join(rng.choices(ALPHABET, k=rng.randint(0, 14))) for _ in range(count)]


def apply(spark, column_fn, inputs, data_type="string"):
    df = spark.createDataFrame(list(enumerate(inputs)), f"i int, x {data_type}")
    result_rows = rows(df.select("i", column_fn(F.col("x")).alias("y")))
    return [row["y"] for row in sorted(result_rows, key=lambda row: row["i"])]


def reference_clean_sentence(sentence):
    filtered_chars = (c for c in sentence.lower() if c not in "\n\r'\"")
    normalized = "".join("digit" if c in "0123456789" else c for c in filtered_chars)
    return regex.sub(r"\A\p{White_Space}+|\p{White_Space}+\Z", "", normalized)


def test_cleaning_and_terms(spark):
    texts = random_texts()
    expected = [reference_clean_sentence(sentence) for sentence in texts]
    assert apply(spark, text.clean_text, [*texts, None]) == [*expected, None]
    assert apply(spark, text.clean_text, expected) == expected
    assert apply(spark, text.terms, texts) == [
        regex.findall(TERM_PATTERN, cleaned) for cleaned in expected
    ]


def test_tokens_use_code_point_offsets(spark):
    texts = random_texts()
    matches_per_text = [
        list(regex.finditer(TOKEN_PATTERN, sentence)) for sentence in texts
    ]
    assert apply(spark, text.tokens, texts) == [
        [match[0] for match in matches] for matches in matches_per_text
    ]
    assert apply(spark, text.token_ends, texts) == [
        [m.end() for m in matches] for matches in matches_per_text
    ]


def brute_force_tags(sentence, annotations):
    token_offsets = [match.span() for match in regex.finditer(TOKEN_PATTERN, sentence)]
    starts = {start for start, _ in token_offsets}
    ends = {end for _, end in token_offsets}

    def find_overlaps(start, end):
        return [span for span in set(annotations) if span[0] < end and start < span[1]]

    def tag_token(token_start, token_end):
        for start, end, label in find_overlaps(token_start, token_end):
            if (
                start not in starts
                or end not in ends
                or len(find_overlaps(start, end)) > 1
            ):
                return "-"
            return "ILBU"[2 * (start == token_start) + (end == token_end)] + "-" + label
        return "O"

    return [tag_token(*offsets) for offsets in token_offsets]


def test_tags_match_brute_force(spark):
    rng, documents = random.Random(0), []
    for _ in range(4_000):
        sentence = "".join(rng.choices("aaé𝒜  .", k=rng.randint(1, 16)))
        offsets = (
            sorted(rng.sample(range(len(sentence) + 1), 2))
            for _ in range(rng.randint(0, 4))
        )
        annotations = [
            (a, min(b, a + rng.choice([1, 2, 9])), rng.choice("xy")) for a, b in offsets
        ]
        documents.append((sentence, annotations))
    data_type = "struct<text:string,spans:array<struct<start_pos:int,end_pos:int,label:string>>>"
    expected_biluo = [brute_force_tags(*document) for document in documents]
    assert (
        apply(spark, lambda x: tags.biluo_tags(x.spans, x.text), documents, data_type)
        == expected_biluo
    )
    to_bio = str.maketrans("UL", "BI")
    expected_bio = [
        [None if tag == "-" else tag.translate(to_bio) for tag in doc_tags]
        for doc_tags in expected_biluo
    ]
    assert (
        apply(spark, lambda x: tags.bio_tags(x.spans, x.text), documents, data_type)
        == expected_bio
    )


def test_word_shapes(spark):
    words = ["Monday", "AB123", "größe", "-", "7"]
    assert apply(spark, text.word_shape, words) == ["Xx", "XXddd", "x", "-", "d"]


def test_annotation_literals(spark):
    cases = {
        "[(21, 25, 'Item'), [30, 33, \"ORG\"]]": [(21, 25, "Item"), (30, 33, "ORG")],
        " [ ( 007 ,\n8 , 'a' , ) , ]\n": [(7, 8, "a")],
        "[]": [],
        "[(1,2,\"(3, 4, 'b')\")]": [(1, 2, "(3, 4, 'b')")],
        r"[(1,2,'it\'s \\ \n')]": [(1, 2, "it's \\ n")],
        "[(1,2,'')]": [(1, 2, "")],
        "[(1,99999999999999999999,'a')]": [(1, None, "a")],
        **dict.fromkeys(
            ["", "garbage", "[(1,2)]", "[,]", "[(1,2,'a']]", "[(+1,2,'a')]", "[] []"]
        ),
    }
    for expected, actual in zip(cases.values(), apply(spark, spans.parse_spans, cases)):
        assert (actual and [tuple(span.values()) for span in actual]) == expected


def test_very_long_literals_and_records_are_fully_parsed(spark):
    literal = "[" + "(1, 2, 'a'), " * 50_000 + "(1, 2, '" + "\\'x" * 50_000 + "')]"
    assert apply(spark, lambda x: F.size(spans.parse_spans(x)), [literal]) == [50_001]
    record = '1,"' + 'a""' * 100_000 + '"'
    (fields,) = apply(spark, lambda x: csv_records.parse_record_fields(x, 2), [record])
    assert fields == ["1", 'a"' * 100_000]


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_records_round_trip(spark, quoting):
    texts = random_texts(300)
    fields = [texts[i : i + 3] for i in range(0, len(texts), 3)]
    records = []
    for record in fields:
        buffer = io.StringIO()
        csv.writer(buffer, quoting=quoting).writerow(record)
        records.append(buffer.getvalue().removesuffix("\r\n"))
    actual = apply(spark, lambda x: csv_records.parse_record_fields(x, 3), records)
    assert actual == [[field or None for field in record] for record in fields]


def test_scores_round_by_their_exact_binary_value(spark):
    rng = random.Random(0)
    scores = (
        [i / 2000 for i in range(2001)] + [rng.random() for _ in range(2000)] + [5e-324]
    )
    assert apply(spark, numbers.round_score, scores, "double") == [
        round(s, 2) for s in scores
    ]


def test_fraction_sort_key_orders_beyond_double_precision(spark):
    big = 10**17
    pairs = [
        (big, big + 1),
        (big + 1, big + 2),
        (1, 3),
        (2, 6),
        (0, 5),
        (7, 2),
        (big, 1),
    ]
    keys = apply(
        spark,
        lambda x: numbers.fraction_sort_key(x.a, x.b),
        pairs,
        "struct<a:long,b:long>",
    )
    for (a, key_a), (b, key_b) in itertools.product(zip(pairs, keys), repeat=2):
        assert (key_a < key_b) == (Fraction(*a) < Fraction(*b))


def test_group_consecutive_and_sorted_distinct(spark):
    inputs = [[], [(1,)], [(2,), (2,), (1,), (2,)]]
    data_type = "array<struct<k:int>>"
    sizes = apply(
        spark,
        lambda x: F.transform(arrays.group_consecutive(x, "k"), F.size),
        inputs,
        data_type,
    )
    assert sizes == [[], [1], [2, 1, 1]]
    assert apply(
        spark, lambda x: arrays.sorted_distinct(x)["k"], inputs, data_type
    ) == [[], [1], [1, 2]]


def test_slicing_is_consistent_for_short_and_long_texts(spark):
    """The input texts are synthetic."""
    input_rows = [
        ("\ufeffa😀é\r\n" + "x" * size,) for size in (1, 1_011, 1_012, 1_013, 5_000)
    ]
    bounds = [(0, 1), (0, 7), (2, 3), (3, 6), (4, 4)]
    slices = text.with_slicer(
        F.col("sentence"),
        lambda slicer: F.array(*(slicer(F.lit(a), F.lit(b)) for a, b in bounds)),
    )
    actual = (
        spark.createDataFrame(input_rows, "sentence string").select(slices).collect()
    )
    assert [row[0] for row in actual] == [
        [sentence[a:b] for a, b in bounds] for (sentence,) in input_rows
    ]
