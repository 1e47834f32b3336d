"""Exact k-best decoding of tag sequences, vectorized over a batch of texts within one task.

A sequence is valid if I-x only follows B-x or I-x. Its *gap* is the difference between the best
total score for its text and its own. Scores are integers, so tie-breaking is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

_FORBIDDEN_COST = 1 << 60
# Larger than any gap, but small enough to add to _FORBIDDEN_COST without overflow.
_PRUNED_COST = 1 << 56
# The forward pass splits long texts into chunks of this many tokens, at a cost that is quadratic
# in the number of tags.
_CHUNK_LENGTH = 64
_MAX_TAGS_FOR_CHUNKING = 48


class _TransitionRules:
    """Allowed BIO tag transitions. The first tag is O; index 0 also marks a missing tag."""

    def __init__(self, tags: Sequence[str]):
        tag_to_index = {tag: i for i, tag in enumerate(tags)}
        self.size = len(tags)
        self.opening = np.array([tag_to_index.get("B" + tag[1:], 0) for tag in tags])
        self.inner = np.array([tag_to_index.get("I" + tag[1:], 0) for tag in tags])
        self.is_free = np.array([tag[0] != "I" for tag in tags])
        is_allowed = self.is_free | (self.inner[:, None] == np.arange(self.size))
        self.move_costs = np.where(is_allowed, 0, _FORBIDDEN_COST)
        self._has_opening = self.opening > 0

    def entering(self, probs: np.ndarray, total: np.ndarray | float) -> np.ndarray:
        """Sum ``probs`` over each tag's valid predecessors; ``total`` is the sum over all tags."""
        return np.where(
            self.is_free, total, probs + probs[..., self.opening] * self._has_opening
        )


def find_best_paths(
    scores: np.ndarray,
    lengths: np.ndarray,
    tags: Sequence[str],
    width: int,
    max_gap: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``width`` best sequences for each text, as tags per token and gaps per text.

    ``scores`` has one row per token of the concatenated texts of the given ``lengths``, and one
    column per tag. A gap above ``max_gap`` marks an empty beam slot.
    """
    rules = _TransitionRules(tags)
    text_ids = np.repeat(np.arange(len(lengths)), lengths)
    paths = np.zeros((len(scores), width), np.int64)
    gaps = _initial_gaps(len(lengths), width, max_gap)
    # Tokens that must be O split a text into independent segments, which cannot start with I-x.
    tokens = np.flatnonzero(~_must_be_outside(scores, rules, max_gap))
    is_segment_start = np.diff(tokens + text_ids[tokens], prepend=-2) > 1
    scores = scores[tokens]
    segment_ids = np.cumsum(is_segment_start) - 1
    scores[is_segment_start] -= np.where(rules.is_free, 0, _PRUNED_COST)

    segment_paths, segment_gaps = _search(
        scores, np.bincount(segment_ids), rules, min(width, 2), max_gap
    )
    paths[tokens] = segment_paths[:, :1]
    if width > 1:
        may_vary = _may_vary(
            segment_gaps[:, 1], text_ids[tokens[is_segment_start]], width, max_gap
        )[segment_ids]
        varying_text_ids, reduced_lengths = np.unique(
            text_ids[tokens[may_vary]], return_counts=True
        )
        k_best = _search(scores[may_vary], reduced_lengths, rules, width, max_gap)
        paths[tokens[may_vary]], gaps[varying_text_ids] = k_best
    return paths, gaps


def log_partition_function(
    scores: np.ndarray, lengths: np.ndarray, tags: Sequence[str]
) -> np.ndarray:
    """Compute the log-sum-exp of all valid sequence scores per text with the forward algorithm."""
    rules = _TransitionRules(tags)
    max_scores = scores.max(axis=1)
    # Each token's scale factor is the total weight of the prefixes ending there, given that the
    # forward probabilities at the previous token are normalized to sum to 1.
    weights = np.exp(scores - max_scores[:, None])
    scale_factors = np.ones(len(scores))
    chunk_lengths, forward_probs = _split_into_chunks(weights, lengths, rules)
    length_order, _, steps = _lockstep(chunk_lengths)
    forward_probs = forward_probs[length_order]
    for tokens in steps:
        forward_probs = weights[tokens] * rules.entering(
            forward_probs[: len(tokens)], 1
        )
        scale_factors[tokens] = total = forward_probs.sum(axis=1)
        forward_probs /= total[:, None]
    return np.bincount(
        np.repeat(np.arange(len(lengths)), lengths),
        max_scores + np.log(scale_factors),
        len(lengths),
    )


def _split_into_chunks(
    weights: np.ndarray, lengths: np.ndarray, rules: _TransitionRules
) -> tuple[np.ndarray, np.ndarray]:
    """Split long texts into chunks; return chunk lengths and incoming forward probabilities.

    Each chunk is a linear map from incoming to outgoing probabilities. These transfer matrices are
    computed in one batch, so a long text does not need one loop iteration per token.
    """
    should_split = (lengths > 4 * _CHUNK_LENGTH) & (
        rules.size <= _MAX_TAGS_FOR_CHUNKING
    )
    chunk_counts = np.where(should_split, -(-lengths // _CHUNK_LENGTH), 1)
    chunk_lengths = np.full(chunk_counts.sum(), _CHUNK_LENGTH)
    final_chunks = np.cumsum(chunk_counts) - 1
    chunk_lengths[final_chunks] = lengths - (chunk_counts - 1) * _CHUNK_LENGTH
    incoming_probs = np.tile(np.eye(1, rules.size), (len(chunk_lengths), 1))
    if should_split.any():
        nonfinal_chunks = np.delete(np.arange(len(chunk_lengths)), final_chunks)
        offsets = (np.cumsum(chunk_lengths) - chunk_lengths)[nonfinal_chunks]
        matrices = np.eye(rules.size)
        for pos in range(_CHUNK_LENGTH):
            matrices = weights[offsets + pos, None] * rules.entering(
                matrices, matrices.sum(-1, keepdims=True)
            )
            matrices /= matrices.sum(axis=(1, 2), keepdims=True)
        for chunk, matrix in zip(nonfinal_chunks, matrices):
            outgoing_weights = incoming_probs[chunk] @ matrix
            incoming_probs[chunk + 1] = outgoing_weights / outgoing_weights.sum()
    return chunk_lengths, incoming_probs


def _lockstep(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """Return text indices by descending length, their start offsets and token indices per step.

    In this order, the texts still active at any step form a prefix of the batch.
    """
    length_order = np.argsort(-lengths, kind="stable")
    offsets = (np.cumsum(lengths) - lengths)[length_order]
    batch_sizes = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    return (
        length_order,
        offsets,
        [offsets[:size] + pos for pos, size in enumerate(batch_sizes)],
    )


def _must_be_outside(
    scores: np.ndarray, rules: _TransitionRules, max_gap: int
) -> np.ndarray:
    """Return a mask of tokens where O outscores every other tag by more than ``max_gap``.

    Accounts for the score lost when choosing O forces a following I-x to become B-x.
    """
    continuation_gain = np.maximum(scores[:, rules.inner] - scores[:, rules.opening], 0)
    next_token_gain = np.roll(continuation_gain * (rules.inner > 0), -1, axis=0)
    return ((scores + next_token_gain)[:, 1:] < scores[:, :1] - max_gap).all(axis=1)


def _may_vary(
    second_best_gaps: np.ndarray, text_ids: np.ndarray, width: int, max_gap: int
) -> np.ndarray:
    """Return a mask of segments that can differ among their text's ``width`` best sequences.

    A segment cannot differ if ``width`` - 1 others in the same text have a smaller second-best gap.
    ``text_ids`` must be sorted in ascending order.
    """
    sorted_gaps = second_best_gaps[np.lexsort((second_best_gaps, text_ids))]
    cutoff_indices = np.searchsorted(text_ids, text_ids) + width - 2
    has_enough_segments = cutoff_indices < np.searchsorted(
        text_ids, text_ids, side="right"
    )
    bounds = np.where(
        has_enough_segments, sorted_gaps.take(cutoff_indices, mode="clip"), max_gap
    )
    return second_best_gaps <= np.minimum(bounds, max_gap)


def _initial_gaps(num_texts: int, width: int, max_gap: int) -> np.ndarray:
    """Return the gaps of each text's initial beam, which holds only the empty sequence."""
    return np.tile(np.where(np.arange(width) == 0, 0, max_gap + 1), (num_texts, 1))


def _search(
    scores: np.ndarray,
    lengths: np.ndarray,
    rules: _TransitionRules,
    width: int,
    max_gap: int,
) -> tuple[np.ndarray, np.ndarray]:
    length_order, offsets, steps = _lockstep(lengths)
    suffix_scores = _best_suffix_scores(scores, steps, rules)

    pruned_gap = max_gap + 1
    gaps = _initial_gaps(len(lengths), width, max_gap)
    last_tags = np.zeros_like(gaps)
    # Best remaining score for each prefix. Including it in the ranking makes the beam search exact.
    best_remaining = suffix_scores[offsets][:, rules.is_free].max(axis=1, keepdims=True)
    # A candidate ID encodes a prefix and the tag that extends it. Ties go to the lowest ID.
    candidate_ids = np.arange(width * rules.size)
    backpointers = np.zeros((len(scores), width), np.int64)
    for tokens in steps:
        active = slice(len(tokens))
        candidate_gaps = (gaps[active] + best_remaining[active])[
            :, :, None
        ] - suffix_scores[tokens, None]
        candidate_gaps += rules.move_costs[last_tags[active]]
        candidate_gaps[gaps[active] == pruned_gap] = pruned_gap
        sort_keys = (
            np.minimum(candidate_gaps, pruned_gap).reshape(len(tokens), -1)
            * len(candidate_ids)
            + candidate_ids
        )
        gaps[active], backpointers[tokens] = np.divmod(
            np.sort(sort_keys, axis=1)[:, :width], len(candidate_ids)
        )
        last_tags = backpointers[tokens] % rules.size
        best_remaining = (
            suffix_scores[tokens[:, None], last_tags]
            - scores[tokens[:, None], last_tags]
        )
    return (
        _backtrack(backpointers, steps, len(lengths), rules),
        gaps[np.argsort(length_order)],
    )


def _best_suffix_scores(
    scores: np.ndarray, steps: list[np.ndarray], rules: _TransitionRules
) -> np.ndarray:
    """Compute the best score from each token and tag to the end of the text (backward Viterbi)."""
    suffix_scores = scores.copy()
    for tokens in reversed(steps[1:]):
        next_scores = suffix_scores[tokens]
        best_unconstrained = next_scores[:, rules.is_free].max(axis=1, keepdims=True)
        suffix_scores[tokens - 1] += np.maximum(
            best_unconstrained, next_scores[:, rules.inner]
        )
    return suffix_scores


def _backtrack(
    backpointers: np.ndarray,
    steps: list[np.ndarray],
    num_texts: int,
    rules: _TransitionRules,
) -> np.ndarray:
    """Reconstruct tag sequences by following backpointers from the end of each text."""
    paths = np.zeros_like(backpointers)
    beam_indices = np.tile(np.arange(backpointers.shape[1]), (num_texts, 1))
    for tokens in reversed(steps):
        active = slice(len(tokens))
        candidate_ids = backpointers[tokens[:, None], beam_indices[active]]
        beam_indices[active], paths[tokens] = np.divmod(candidate_ids, rules.size)
    return paths
