"""Vectorized computation of token offsets, tags and feature counts for Arrow batches.

Spark tokenizes the texts and hashes the features. A batch contains each text's ``slots``, its
``token_sizes``, its fixed-width characters as ``wide`` and, if it is annotated, its ``spans``.
Offsets here are relative to the whole batch, as if its texts were concatenated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sortroom.functions.tags import OUTSIDE
from sortroom.functions.text import SPACE_CODE_POINTS


def _list_lengths(lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy()


class _TokenOffsets:
    """Token offsets in a batch. Assumes tokens cover all non-whitespace characters, in order."""

    def __init__(self, batch: pa.RecordBatch):
        text_lengths = pc.binary_length(batch["wide"]).fill_null(0).to_numpy() // 4
        self.origins = np.cumsum(text_lengths) - text_lengths
        self.counts = _list_lengths(batch["token_sizes"])
        code_points = np.frombuffer(
            b"".join(batch["wide"].drop_null().to_pylist()), ">u4"
        )
        is_non_space = ~np.isin(
            np.arange(max(SPACE_CODE_POINTS) + 2), SPACE_CODE_POINTS
        )
        non_space_pos = np.flatnonzero(is_non_space.take(code_points, mode="clip"))
        sizes = batch["token_sizes"].flatten().to_numpy()
        cum_sizes = np.cumsum(sizes)
        self.starts = non_space_pos[cum_sizes - sizes]
        self.ends = non_space_pos[cum_sizes - 1] + 1

    def tags(self, spans: pa.ListArray) -> pa.DictionaryArray:
        """Return each token's training tag, following the rules of ``tags.bio_tags``."""
        flat_spans = spans.flatten()
        text_starts = self.origins.repeat(_list_lengths(spans))
        labels = flat_spans.field("label").dictionary_encode()
        bounds = (
            text_starts + flat_spans.field(name).to_numpy()
            for name in ("start_pos", "end_pos")
        )
        triples = np.column_stack([*bounds, labels.indices.to_numpy()])
        # Prepend an empty sentinel span so that every token has a span that starts before it.
        starts, ends, label_ids = np.unique(np.vstack([[-1, -1, 0], triples]), axis=0).T
        running_max_end = np.maximum.accumulate(ends)
        is_valid = np.isin(starts, self.starts) & np.isin(ends, self.ends)
        is_valid[1:] &= running_max_end[:-1] <= starts[1:]
        is_valid[:-1] &= ends[:-1] <= starts[1:]

        span_idx = np.searchsorted(starts, self.ends) - 1
        is_covered = running_max_end[span_idx] > self.starts
        codes = is_covered * (
            1 + 2 * label_ids[span_idx] + (self.starts > starts[span_idx])
        )
        tag_names = (
            f"{prefix}-{name}"
            for name in labels.dictionary.to_pylist()
            for prefix in "BI"
        )
        masked_codes = pa.array(codes, mask=is_covered & ~is_valid[span_idx])
        return pa.DictionaryArray.from_arrays(masked_codes, [OUTSIDE, *tag_names])


def learnable_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield batches with one row per token that has a training ``tag`` and a column per feature."""
    for batch in batches:
        tokens = _TokenOffsets(batch)
        counts = tokens.counts
        tags = tokens.tags(batch["spans"]).dictionary_decode()
        text_idx = np.arange(len(batch)).repeat(counts)
        columns = {
            name: batch[name].take(text_idx) for name in ("use_case_id", "example_id")
        }
        positions = np.arange(len(tags)) - (np.cumsum(counts) - counts)[text_idx]
        columns |= {"token_pos": positions.astype(np.int32), "tag": tags}
        for template, slots in enumerate(batch["slots"].flatten()):
            columns[f"feature_{template}"] = slots.flatten().to_numpy() + template
        yield pa.record_batch(columns).filter(tags.is_valid())


def count_features(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch's token counts ``n`` by use case, feature and tag."""
    for batch in batches:
        tokens = _TokenOffsets(batch)
        tags = tokens.tags(batch["spans"])
        codes = tags.indices.fill_null(-1).to_numpy()
        has_tag = codes >= 0
        tag_count = len(tags.dictionary)
        use_cases, use_case_idx = np.unique(
            batch["use_case_id"].to_numpy(), return_inverse=True
        )
        groups = (use_case_idx.repeat(tokens.counts) * tag_count + codes)[has_tag]
        for template, slot_lists in enumerate(batch["slots"].flatten()):
            slots = slot_lists.flatten().filter(has_tag).dictionary_encode()
            slot_count = len(slots.dictionary)
            keys, n = np.unique(
                groups * slot_count + slots.indices.to_numpy(), return_counts=True
            )
            group, slot = np.divmod(keys, slot_count)
            yield pa.record_batch(
                {
                    "use_case_id": use_cases[group // tag_count],
                    "feature": slots.dictionary.to_numpy()[slot] + template,
                    "tag": tags.dictionary.take(group % tag_count),
                    "n": n,
                }
            )


def completed(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Replace ``wide`` with per-token ``spaced_sizes``, and any ``spans`` with per-token ``tags``.

    A spaced size is the token's length including its leading whitespace.
    """
    tokens = _TokenOffsets(batch)
    columns = dict(zip(batch.schema.names, batch.columns))
    offsets = np.append(0, np.cumsum(tokens.counts)).astype(np.int32)
    spaced_starts = np.maximum(
        np.append(0, tokens.ends)[:-1], tokens.origins.repeat(tokens.counts)
    )
    columns["spaced_sizes"] = pa.ListArray.from_arrays(
        offsets, tokens.ends - spaced_starts
    )
    del columns["wide"]
    if "spans" in columns:
        tags = tokens.tags(columns.pop("spans")).dictionary_decode()
        columns["tags"] = pa.ListArray.from_arrays(offsets, tags)
    return pa.record_batch(columns)
