"""Chunk-level caching, so that a task tokenises each distinct text chunk only once.

Byte-level BPE never merges across pre-tokenizer word boundaries. A text can therefore be split
wherever the pre-tokenizer is guaranteed to split, and most of the resulting chunks are duplicates.
"""

from __future__ import annotations

import json
import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa

from sortroom.llm import buffers

# Bytes that map to themselves in a vocabulary file. The rest map to code points from U+0100 up.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CHUNK_BATCH_SIZE = 1 << 13
_CHUNKS_PER_TEXT = 64
# Cache limit: this many token ids, together with their chunks, take about 100 MB.
_REMEMBERED_IDS = 1 << 21
_GAPS, _STOPS = b" \n", b",."
_IS_DELIMITER = np.isin(np.arange(256), list(_GAPS + _STOPS))
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


def read_byte_level_tokenizer(path: str) -> dict:
    """Load the config from a ``tokenizers`` JSON file, with truncation and padding disabled.

    It must be plain byte-level BPE, with no space, LF, comma or full stop in any special token.
    """
    with open(path, encoding="utf-8") as file:
        config = json.load(file) | {"truncation": None, "padding": None}
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    is_supported = (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer.get("add_prefix_space") or config.get("normalizer"))
        and not any(model.get(option) for option in unsupported_options)
    )
    for token in config["added_tokens"]:
        has_match_options = token["single_word"] or token["lstrip"] or token["rstrip"]
        has_delimiters = _IS_DELIMITER[list(token["content"].encode())].any()
        is_supported = is_supported and not has_match_options and not has_delimiters
    if not is_supported:
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    return config


def token_bytes(config: dict) -> list[bytes]:
    """Return the bytes of each token, indexed by token id."""
    non_printable = sorted(set(range(256)) - set(_PRINTABLE))
    byte_decoder = {0x100 + i: byte for i, byte in enumerate(non_printable)}
    special_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    bytes_by_id = special_tokens | {
        token_id: token.translate(byte_decoder).encode("latin-1")
        for token, token_id in config["model"]["vocab"].items()
        if token_id not in special_tokens
    }
    return [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]


def merge_chunks(chunks: list[str]) -> tuple[list[str], np.ndarray]:
    """Merge chunks into fewer texts with the same tokens. Also return the chunks' byte offsets."""
    data, offsets = buffers.flatten_strings(pa.array(chunks, pa.large_string()))
    can_merge = _safe_split_mask(data)[offsets]
    can_merge[::_CHUNKS_PER_TEXT] = False
    return (
        buffers.unflatten_strings(data, offsets[~can_merge])
        .view(pa.large_string())
        .to_pylist(),
        offsets,
    )


class ChunkEncoder:
    """Encodes texts chunk by chunk, using a batch encode function and a bounded cache."""

    def __init__(self, encode: Callable[[list[str]], pa.ListArray]) -> None:
        self._encode = encode
        self._numbers: dict[str, int] = {}
        self._ids = _concat_list_arrays([])

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text. Texts must not be null."""
        return _concat_list_arrays(
            [
                self._encode_slice(texts[row_slice])
                for row_slice in buffers.slices_by_bytes(texts)
            ]
        )

    def _encode_slice(self, texts: pa.Array) -> pa.ListArray:
        data, text_offsets = buffers.flatten_strings(texts)
        is_boundary = _safe_split_mask(data)
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = (
            buffers.unflatten_strings(data, chunk_offsets)
            .view(pa.large_string())
            .dictionary_encode()
        )
        cache_indices = self._remember(chunks.dictionary.to_numpy(zero_copy_only=False))
        ids = self._ids.take(cache_indices[chunks.indices.to_numpy()])
        token_offsets = ids.offsets.to_numpy()[
            np.searchsorted(chunk_offsets, text_offsets)
        ]
        return buffers.unflatten_lists(ids.values, token_offsets)

    def _remember(self, chunks: np.ndarray) -> np.ndarray:
        """Encode uncached chunks and return every chunk's cache index. Chunks must be distinct."""
        if len(self._ids.values) > _REMEMBERED_IDS:
            self._numbers, self._ids = {}, _concat_list_arrays([])
        cache = self._numbers
        cache_indices = np.array(
            [cache.setdefault(chunk, len(cache)) for chunk in chunks], np.int64
        )
        uncached = chunks[cache_indices >= len(self._ids)].tolist()
        batches = (
            uncached[i : i + _CHUNK_BATCH_SIZE]
            for i in range(0, len(uncached), _CHUNK_BATCH_SIZE)
        )
        self._ids = _concat_list_arrays([self._ids, *map(self._encode, batches)])
        return cache_indices


def _concat_list_arrays(arrays: list[pa.ListArray]) -> pa.ListArray:
    return pa.chunked_array(arrays, pa.list_(pa.int32())).combine_chunks()


def _white_space_ends() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for encoded in (
        chr(code).encode() for code in range(0x3001) if chr(code).isspace()
    ):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


_ENDS_WHITE_SPACE = _white_space_ends()


def _safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of byte boundaries where the pre-tokenizer splits regardless of context.

    These are at the start of whitespace, between a letter and a comma or full stop, and between
    a lone LF and a letter.
    """
    delimiter_idx = 2 + np.flatnonzero(_IS_DELIMITER[data[2:-1]])
    follows_non_space = ~_ENDS_WHITE_SPACE[
        data[delimiter_idx - 2], data[delimiter_idx - 1]
    ]
    delimiter_idx = delimiter_idx[
        np.where(
            data[delimiter_idx] <= ord(" "),
            follows_non_space,
            _IS_LETTER[data[delimiter_idx - 1]],
        )
    ]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[delimiter_idx] = True
    is_boundary[
        1
        + delimiter_idx[
            (data[delimiter_idx] == ord("\n")) & _IS_LETTER[data[delimiter_idx + 1]]
        ]
    ] = True
    return is_boundary
