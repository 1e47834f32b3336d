"""The word shingles of documents, reduced to what a similarity join needs of them.

A shingle that only one document has is in no intersection. So of each set only its size and its
shared shingles are kept, numbered so that the rarest come first. Texts are read twice but never
shuffled: the first reading sizes the sets, and the second counts every shingle's documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sortroom.folders import materialize
from sortroom.llm import buffers

_POSTINGS_PER_TASK = 1 << 21
# A hash picks the bucket, so only this much of it need travel. Buckets do not grow with the corpus,
# and about one in a hundred has any two shingles that agree in so many bytes.
_SHINGLE_KEY_BYTES = 6
# A shingle in this many documents of one slice is common enough to overload the task that would
# count it. The commonest of those, 4 MB at most, are sent to all tasks in place of that count.
_MIN_SLICE_FREQUENCY = 8
_MAX_COMMON_SHINGLES = 1 << 18
# A token is a shingle's frequency on a logarithmic scale, followed by a serial number.
_SERIAL_BITS = 48
_STEPS_PER_DOUBLING = 64

_STATS_SCHEMA = (
    "id bigint, digest binary, size bigint, shingle bigint, documents bigint"
)

Batches = Iterator[pa.RecordBatch]


class ShingleSets(NamedTuple):
    """The sets of a corpus.

    Attributes:
        members: Each ``id`` with its ``size`` and ``digest``, which is null if it cannot link.
        distinct: Per digest, the smallest ``id``, the ``size`` and the number of ``copies``.
        shared: The distinct sets that have shared shingles, with those as sorted ``tokens``.
    """

    members: DataFrame
    distinct: DataFrame
    shared: DataFrame


class _CommonShingles(NamedTuple):
    shingles: np.ndarray
    documents: np.ndarray


def build_shingle_sets(texts: DataFrame, width: int) -> ShingleSets:
    """The sets of texts (``id``, ``text``), of which none may be null."""
    context = texts.sparkSession.sparkContext
    buffers.set_default_arrow_batch_size(texts.sparkSession)
    census = materialize(
        texts.mapInArrow(
            lambda batches: _compute_shingle_stats(batches, width), _STATS_SCHEMA
        )
    )
    members, distinct = _deduplicate_sets(census)
    common = context.broadcast(_collect_common_shingles(census))
    postings = census.agg(F.sum("size")).first()[0] or 0
    buckets = max(context.defaultParallelism, -(-postings // _POSTINGS_PER_TASK))

    def deal(batches: Batches) -> Batches:
        return _partition_postings(
            batches, width, buckets, _CommonShingles(*common.value)
        )

    def count(batches: Batches) -> Batches:
        if gathered := list(batches):
            yield _pack_shared_tokens(
                pa.Table.from_batches(gathered), buckets, _CommonShingles(*common.value)
            )

    wanted = distinct.select(
        _document_bucket(F.col("id"), buckets).cast("int").alias("bucket"), "id", "size"
    )
    shared = (
        texts.filter(F.col("id").isNotNull())
        .mapInArrow(deal, "bucket int, ids array<bigint>, shingles binary")
        .repartitionById(buckets, "bucket")
        .mapInArrow(count, "bucket int, ids array<bigint>, tokens array<bigint>")
        .unionByName(wanted, allowMissingColumns=True)
        .repartitionById(buckets, "bucket")
        .mapInArrow(_assemble_sets, "id bigint, size bigint, tokens array<bigint>")
    )
    return ShingleSets(members, distinct, shared)


def _deduplicate_sets(census: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_one_set = (F.min("size") > 0) & (F.min("digest") == F.max("digest"))
    digest = F.when(F.col("id").isNotNull() & is_one_set, F.max("digest")).alias(
        "digest"
    )
    size = F.max("size").alias("size")
    members = materialize(
        census.filter(F.col("size").isNotNull()).groupBy("id").agg(size, digest)
    )
    alike = members.filter(F.col("digest").isNotNull()).groupBy("digest")
    distinct = alike.agg(F.min("id").alias("id"), size, F.count("*").alias("copies"))
    return members, materialize(distinct)


def _collect_common_shingles(census: DataFrame) -> list[np.ndarray]:
    counts = (
        census.filter(F.col("shingle").isNotNull()).groupBy("shingle").sum("documents")
    )
    commonest = counts.orderBy(F.desc("sum(documents)"), "shingle").limit(
        _MAX_COMMON_SHINGLES
    )
    return [column.to_numpy() for column in commonest.toArrow().columns]


def token_frequency(token: Column) -> Column:
    """About how many documents have the shingle that a token stands for."""
    return F.pow(F.lit(2.0), F.shiftright(token, _SERIAL_BITS) / _STEPS_PER_DOUBLING)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """The SplitMix64 finaliser: a bijection in which every bit affects every other."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct 64-bit hashes of each text's shingles, sorted, and the offsets between texts."""
    pieces = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.binary_length(pieces.flatten()).to_numpy() > 0
    words = pieces.flatten().dictionary_encode()
    distinct = words.dictionary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
    )
    hashes = hashes[words.indices.to_numpy()[is_word]]
    rows = pc.list_parent_indices(pieces).to_numpy()[is_word]
    counts = np.bincount(rows, minlength=len(texts))
    # Zeros after each text make a single shingle of one that has fewer words than the width.
    padded = np.zeros(len(hashes) + (len(texts) + 1) * width, np.uint64)
    padded[np.arange(len(hashes)) + rows * width] = hashes
    shingles = padded[:-width]
    for step in range(1, width):
        shingles = _splitmix64(shingles) + padded[step : step - width]
    shingles = shingles.view(np.int64)
    starts = buffers.lengths_to_offsets(counts + width)[:-1]
    ends = starts + np.maximum(counts - width + 1, counts > 0)
    return _distinct_per_range(shingles, starts, ends)


def _distinct_per_range(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The sorted distinct values of some ascending ranges, and the offsets between the ranges."""
    is_kept = np.zeros(len(values), bool)
    for start, end in zip(starts.tolist(), ends.tolist()):
        values[start:end].sort()
        is_kept[start:end] = True
    is_kept[1:] &= values[1:] != values[:-1]
    is_kept[starts[starts < ends]] = True
    return values[is_kept], buffers.lengths_to_offsets(is_kept)[[*starts, len(values)]]


def _hashed_slices(batches: Batches, width: int) -> Iterator[tuple]:
    for batch in batches:
        for part in buffers.slices_by_bytes(batch["text"]):
            yield batch["id"][part], *hash_shingles(batch["text"][part], width)


def _compute_shingle_stats(batches: Batches, width: int) -> Batches:
    """Rows of two kinds: each text's set by digest and size, and each slice's common shingles."""
    kinds = {"id": pa.int64(), "digest": pa.binary()}
    kinds |= dict.fromkeys(("size", "shingle", "documents"), pa.int64())

    def rows(count: int, **columns) -> pa.RecordBatch:
        return pa.record_batch(
            {name: pa.nulls(count, kinds[name]) for name in kinds} | columns
        )

    for ids, shingles, offsets in _hashed_slices(batches, width):
        digests = [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in zip(offsets, offsets[1:])
        ]
        yield rows(len(ids), id=ids, digest=pa.array(digests), size=np.diff(offsets))
        distinct, counts = np.unique(_shingle_key(shingles), return_counts=True)
        if len(common := np.flatnonzero(counts >= _MIN_SLICE_FREQUENCY)):
            yield rows(len(common), shingle=distinct[common], documents=counts[common])


def _shingle_key(shingles: np.ndarray) -> np.ndarray:
    """The part of a hash that tells a shingle from the others in its bucket."""
    return (shingles.view(np.uint64) >> 64 - 8 * _SHINGLE_KEY_BYTES).astype("<i8")


def _document_bucket(ids, buckets: int):
    """The bucket of each document, alike for a column and for an array of ids."""
    prime = (1 << 31) - 1
    return (ids % prime + prime) * 1_103_515_245 % prime % buckets


def _lookup_common_index(common: _CommonShingles, names: np.ndarray) -> np.ndarray:
    """Each shingle's index among the common ones, or -1."""
    return (
        pc.index_in(names, value_set=pa.array(common.shingles)).fill_null(-1).to_numpy()
    )


def _group_by_bucket(
    homes: np.ndarray, buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The buckets that get anything, the order that sorts by them, and the offsets between them."""
    homes = homes.astype(np.min_scalar_type(buckets))
    sizes = np.bincount(homes)
    used = np.flatnonzero(sizes).astype(np.int32)
    return (
        used,
        np.argsort(homes, kind="stable"),
        buffers.lengths_to_offsets(sizes[used]),
    )


def _partition_postings(
    batches: Batches, width: int, buckets: int, common: _CommonShingles
) -> Batches:
    """Pack the postings by bucket. A common shingle is salted with its document's id."""
    for ids, shingles, offsets in _hashed_slices(batches, width):
        owners = np.repeat(ids.to_numpy(), np.diff(offsets))
        names = _shingle_key(shingles)
        is_common = _lookup_common_index(common, names) >= 0
        shingles[is_common] += _document_bucket(owners[is_common], buckets)
        used, order, cuts = _group_by_bucket(shingles % buckets, buckets)
        packed = (
            names[order].view(np.uint8).reshape(-1, 8)[:, :_SHINGLE_KEY_BYTES].ravel()
        )
        yield pa.record_batch(
            {
                "bucket": used,
                "ids": buffers.unflatten_lists(owners[order], cuts),
                "shingles": buffers.unflatten_strings(
                    packed, cuts * _SHINGLE_KEY_BYTES
                ).cast(pa.binary()),
            }
        )


def _assign_tokens(
    postings: pa.Table, buckets: int, common: _CommonShingles
) -> np.ndarray:
    """Count one bucket's shingles. Each posting gets its token, or 0 if the shingle is unshared."""
    packed, _ = buffers.flatten_strings(postings["shingles"].combine_chunks())
    names = np.pad(
        packed.reshape(-1, _SHINGLE_KEY_BYTES), ((0, 0), (0, 8 - _SHINGLE_KEY_BYTES))
    )
    names, which, counts = np.unique(
        names.view("<i8")[:, 0], return_inverse=True, return_counts=True
    )
    places = _lookup_common_index(common, names).astype(np.int64)
    counts[places >= 0] = common.documents[places[places >= 0]]
    shared = np.flatnonzero(counts > 1)
    # Each bucket numbers its own shingles, and the common ones are numbered as one more bucket.
    own = np.arange(len(shared)) * (buckets + 1) + postings["bucket"][0].as_py()
    serials = np.where(
        places[shared] >= 0, places[shared] * (buckets + 1) + buckets, own
    )
    frequencies = (np.log2(counts[shared]) * _STEPS_PER_DOUBLING).astype(np.int64)
    tokens = np.zeros(len(names), np.int64)
    tokens[shared] = frequencies << _SERIAL_BITS | serials
    return tokens[which]


def _pack_shared_tokens(
    postings: pa.Table, buckets: int, common: _CommonShingles
) -> pa.RecordBatch:
    """Pack the tokens of one bucket's shared shingles for the buckets of their documents."""
    tokens = _assign_tokens(postings, buckets, common)
    owners, tokens = (
        pc.list_flatten(postings["ids"]).to_numpy()[tokens > 0],
        tokens[tokens > 0],
    )
    used, order, cuts = _group_by_bucket(_document_bucket(owners, buckets), buckets)
    ids, tokens = (
        buffers.unflatten_lists(values[order], cuts) for values in (owners, tokens)
    )
    return pa.record_batch({"bucket": used, "ids": ids, "tokens": tokens})


def _assemble_sets(batches: Batches) -> Batches:
    """Give the wanted sets of one bucket, the rows with an ``id``, the tokens in the other rows."""
    if gathered := list(batches):
        rows = pa.Table.from_batches(gathered)
        wanted = rows.select(["id", "size"]).drop_null().sort_by("id")
        owners, tokens = (
            pc.list_flatten(rows[name]).to_numpy() for name in ("ids", "tokens")
        )
        order = np.argsort(owners, kind="stable")
        owners, tokens, ids = owners[order], tokens[order], wanted["id"].to_numpy()
        starts, ends = (
            np.searchsorted(owners, ids, side) for side in ("left", "right")
        )
        own, offsets = _distinct_per_range(tokens, starts, ends)
        sets = wanted.append_column("tokens", buffers.unflatten_lists(own, offsets))
        yield from sets.filter(starts < ends).to_batches()
