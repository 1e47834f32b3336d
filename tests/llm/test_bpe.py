"""Test the BPE automaton against naive sequential merging and the ``tokenizers`` library."""

import itertools
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sortroom.llm import bpe
from sortroom.llm.bpe_automaton import compile_merges, encode_words
from sortroom.llm.tables import default_tokenizer
from tests.llm.corpus import create_corpus_df
from tests.support import rows

TEXT_FRAGMENTS = [
    *" \n\r\t,.'!-0123aAesté中😀\0\x1c\x85\xa0\u180e  \u3000\u0301\U000323b0",
    *[
        "  ",
        " the",
        "'s",
        "'ll",
        "ing",
        "\n\n",
        "<|endoftext|>",
        "<|end",
        "aaaa",
        "====",
    ],
]


def random_edge_case_texts(count):
    rng = random.Random(1)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]


@pytest.fixture(scope="module")
def codec(spark):
    return bpe.load_codec(spark, default_tokenizer())


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(default_tokenizer())


def random_merges(rng, count):
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    candidate_ids = list(b"abc")
    for _ in range(count):
        left, right = rng.choices(
            candidate_ids[: rng.randint(1, len(candidate_ids))], k=2
        )
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            candidate_ids.append(len(vocab))
            vocab.append(vocab[left] + vocab[right])
    return vocab, merges


def apply_merges_sequentially(word, merges):
    tokens = list(word)
    for left, right, merged in merges:
        for i in range(len(tokens)):
            if tokens[i : i + 2] == [left, right]:
                tokens[i : i + 2] = [merged]
    return tokens


@settings(max_examples=60, deadline=None, database=None, derandomize=True)
@given(seed=st.integers(0, 10**6), count=st.integers(0, 40))
def test_automaton_matches_sequential_merges(seed, count):
    rng = random.Random(seed)
    vocab, merges = random_merges(rng, count)
    words = [
        bytes(rng.choices(b"aaabbc", k=size)) for size in (1, 2, 5, 9, 30, 96, 97, 200)
    ]
    offsets = np.array([0, *itertools.accumulate(map(len, words))])
    data = np.frombuffer(b"".join(words), np.uint8)
    token_ids = encode_words(
        compile_merges(vocab, merges), data, offsets[:-1], offsets[1:]
    )
    assert list(token_ids[token_ids >= 0]) == [
        t for word in words for t in apply_merges_sequentially(word, merges)
    ]


def test_encoding_matches_reference_tokenizer_and_round_trips(spark, codec, library):
    texts = [
        None,
        "",
        "twice",
        "twice",
        "a" * 30_001,
        " " * 5_000 + "x",
        *random_edge_case_texts(6_000),
    ]
    texts.append("A very long text, which goes on.\n" * 5_000)
    encoded_df = bpe.encode_texts(
        create_corpus_df(spark, "documents", list(enumerate(texts))), codec
    )
    actual = sorted(
        rows(bpe.decode_ids(encoded_df, codec)), key=lambda row: row["doc_id"]
    )
    expected = library.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    for row, text, encoding in zip(actual, texts, expected, strict=True):
        assert (row["ids"], row["decoded"], row["round_trip"]) == (
            encoding.ids,
            text or "",
            True,
        )
        assert row["_result"] == row["odd.name"] == "extra"


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark, codec, library):
    rng = random.Random(2)
    id_sequences = [
        rng.choices([*range(256), 50256, 60000, 8582], k=6) for _ in range(500)
    ]
    ids_df = spark.createDataFrame(
        [(ids,) for ids in [*id_sequences, None, [None, -1, 0]]], "ids array<int>"
    )
    for row in rows(bpe.decode_ids(ids_df, codec)):
        non_negative_ids = [i for i in row["ids"] or [] if i is not None and i >= 0]
        assert row["decoded"] == library.decode(
            non_negative_ids, skip_special_tokens=False
        )


def test_invalid_utf8_encodes_as_replacement_character(spark, codec, library):
    (row,) = rows(
        bpe.encode_texts(spark.sql("SELECT string(x'61ff62') AS text"), codec).select(
            "ids"
        )
    )
    assert row["ids"] == library.encode("a\ufffdb").ids


def test_rejects_unsupported_tokenizers_and_out_of_order_merges(spark):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.load_codec(
            spark, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
        )
    vocab = [*(bytes([byte]) for byte in range(256)), b"ab", b"abc"]
    with pytest.raises(ValueError, match="made earlier"):
        compile_merges(vocab, [(256, 99, 257), (97, 98, 256)])
