"""Byte-level BPE encoding and decoding with a compiled tokenization automaton.

Token ids and decoded texts match the ``tokenizers`` library for the same JSON file. The file is
read and compiled once on the driver, and the resulting tables are broadcast.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, normalizers

from sortroom.llm import buffers
from sortroom.llm.bpe_automaton import Automaton, compile_merges, encode_words
from sortroom.llm.columns import (
    nondeterministic_arrow_udf,
    sanitize_text,
    expand_struct,
)
from sortroom.llm.text_chunks import (
    ChunkEncoder,
    read_byte_level_tokenizer,
    token_bytes,
)

# Byte-level pre-tokenizer regex, with placeholders for the letter, number and whitespace classes.
_SPLIT_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)


class BpeCodec(NamedTuple):
    """Serializable functions that convert Arrow batches of texts to token id lists and back."""

    encode: Callable[[pa.Array], pa.ListArray]
    decode: Callable[[pa.Array], pa.Array]


def load_codec(spark: SparkSession, tokenizer_path: str) -> BpeCodec:
    """Compile a ``tokenizers`` file and broadcast its tables, whose size depends on the vocabulary."""
    buffers.set_default_arrow_batch_size(spark)
    tables_bc, vocab_bytes_bc = map(
        spark.sparkContext.broadcast, _compile_tokenizer(tokenizer_path)
    )
    return BpeCodec(
        encode=ChunkEncoder(lambda chunks: _encode_chunks(chunks, *tables_bc.value)),
        decode=lambda ids: _decode_batch(ids, vocab_bytes_bc.value),
    )


def encode_texts(
    df: DataFrame, codec: BpeCodec, *, text_column: str = "text"
) -> DataFrame:
    """Add each full text's token ``ids`` and a ``round_trip`` flag, true if they decode back to it.

    Null and empty texts produce no ids. Special tokens are not inserted, but any that appear in the
    text are mapped to their ids. Runtime is linear in text length, regardless of word length. Rows
    are encoded independently, so duplicates are preserved. Existing ``ids`` and ``round_trip``
    columns are overwritten; all others are kept.
    """

    @nondeterministic_arrow_udf("ids array<int>, round_trip boolean")
    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        fields = [ids, pc.equal(codec.decode(ids), texts)]
        return pa.StructArray.from_arrays(fields, ["ids", "round_trip"])

    return expand_struct(df, encode(sanitize_text(text_column)))


def decode_ids(
    df: DataFrame,
    codec: BpeCodec,
    *,
    ids_column: str = "ids",
    text_column: str = "decoded",
) -> DataFrame:
    """Decode each array of token ids into ``text_column``.

    Special tokens are included in the output. A null array decodes to an empty string, null and
    unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD. An existing ``text_column``
    is overwritten; all other columns are kept.
    """

    @nondeterministic_arrow_udf("string")
    def decode(ids: pa.Array) -> pa.Array:
        return codec.decode(ids)

    return df.withColumn(text_column, decode(ids_column))


@lru_cache(maxsize=1)
def _build_split_pattern() -> str:
    """Build the split regex with character classes from the Unicode version ``tokenizers`` uses."""
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )

    def to_ranges(character_class: str) -> str:
        members = normalizers.Replace(
            Regex(f"[^{character_class}]+"), ""
        ).normalize_str(all_chars)
        code_points = np.frombuffer(members.encode("utf-32-le"), "<i4")
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        return "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)

    return _SPLIT_PATTERN_TEMPLATE.format(
        L=to_ranges(r"\p{L}"), N=to_ranges(r"\p{N}"), S=to_ranges(r"\s")
    )


@lru_cache(maxsize=2)
def _compile_tokenizer(path: str) -> tuple[tuple, pa.Array]:
    """Compile a tokenizer file into plain values for broadcasting.

    Returns the encoding tables (automaton, split pattern, special tokens) and the token bytes by id.
    """
    config = read_byte_level_tokenizer(path)
    vocab = config["model"]["vocab"]
    vocab_bytes = token_bytes(config)
    merges = (
        m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
    )
    automaton = compile_merges(
        vocab_bytes, [(vocab[a], vocab[b], vocab[a + b]) for a, b in merges]
    )
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    tables = tuple(automaton), re.compile(_build_split_pattern()), special_tokens
    return tables, pa.array([*vocab_bytes, b""], pa.large_binary())


def _pretokenize(
    chunks: list[str], pattern: re.Pattern, special_tokens: dict[str, int]
) -> tuple[list[str], dict[int, int]]:
    """Split chunks into words and return them with a map from word index to special token id."""
    longest_first = sorted(special_tokens, key=len, reverse=True)
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
    )
    if not special_pattern.search("".join(chunks)):
        return [word for chunk in chunks for word in pattern.findall(chunk)], {}
    words, special_ids_by_index = [], {}
    for part in (part for chunk in chunks for part in special_pattern.split(chunk)):
        if part in special_tokens:
            special_ids_by_index[len(words)] = special_tokens[part]
        words += [part] if part in special_tokens else pattern.findall(part)
    return words, special_ids_by_index


def _encode_chunks(
    chunks: list[str],
    tables: tuple[np.ndarray, ...],
    pattern: re.Pattern,
    special_tokens: dict[str, int],
) -> pa.ListArray:
    words, special_ids_by_index = _pretokenize(chunks, pattern, special_tokens)
    data, offsets = buffers.flatten_strings(pa.array(words, pa.large_string()))
    starts, ends = (
        np.delete(bounds, list(special_ids_by_index))
        for bounds in (offsets[:-1], offsets[1:])
    )
    ids_by_last_byte = encode_words(Automaton(*tables), data, starts, ends)
    for word_index, token_id in special_ids_by_index.items():
        ids_by_last_byte[offsets[word_index + 1] - 1] = token_id
    token_ends = np.flatnonzero(ids_by_last_byte >= 0)
    _, chunk_offsets = buffers.flatten_strings(pa.array(chunks, pa.large_string()))
    return buffers.unflatten_lists(
        ids_by_last_byte[token_ends], np.searchsorted(token_ends, chunk_offsets)
    )


def _decode_batch(ids: pa.Array, vocab_bytes: pa.Array) -> pa.Array:
    """Decode token id lists to strings. Unknown ids map to the empty last ``vocab_bytes`` entry."""
    flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
    unk_id = len(vocab_bytes) - 1
    tokens = vocab_bytes.take(
        np.where((flat_ids < 0) | (flat_ids > unk_id), unk_id, flat_ids)
    )
    data, offsets = buffers.flatten_strings(tokens)
    token_counts = pc.list_value_length(ids).fill_null(0).to_numpy()
    byte_strings = buffers.unflatten_strings(
        data, offsets[buffers.lengths_to_offsets(token_counts)]
    )
    return pa.array(
        (text.as_py().decode(errors="replace") for text in byte_strings), pa.string()
    )
