"""Per-task numerical routines on a *block*: a batch of texts from one use case and its tagger.

Spark handles tokenisation, feature hashing, counting, co-locating texts with parameters and
aggregating block results. This module does the dense computation: summing weights per tag, applying
the softmax, and converting the best tag sequences to spans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from sortroom.functions.features import PRIOR_FEATURE
from sortroom.functions.tags import OUTSIDE
from sortroom.operators.path_search import find_best_paths, log_partition_function

# A token's features are correlated, so each feature's weight is halved.
TEMPER = 0.5
# Per-token values are rounded to multiples of 1/FIXED_POINT_SCALE so sums are order-independent.
FIXED_POINT_SCALE = 1 << 20

# Number of scores that fit in the CPU cache, and size limits per block.
_CACHED_SCORES = 1 << 16
_BLOCK_SCORES = 1 << 22
_BLOCK_WEIGHTS = 1 << 23
# Lower bound on the best tag sequence's log score, to avoid underflow on very long texts.
_MIN_LOG_SCORE = -600.0
# A term that is smaller by this margin in log space does not change a float32 sum.
_PRUNING_MARGIN = 18


class _Tagger:
    """Tagger parameters, sorted by feature so that a block can look up the subset it uses."""

    def __init__(self, arrays: Sequence[pa.StructArray]):
        self.parameters = pa.Table.from_struct_array(pa.concat_arrays(arrays)).sort_by(
            "feature"
        )
        self._features = self.parameters["feature"].to_numpy()
        self.tag_count = np.count_nonzero(self._features == PRIOR_FEATURE)

    def pick(self, features: np.ndarray) -> pa.Table:
        starts, ends = np.searchsorted(self._features, [features, features + 1])
        sizes = ends - starts
        offsets = np.repeat(ends - np.cumsum(sizes), sizes)
        return self.parameters.take(np.arange(len(offsets)) + offsets)


def _split_by_use_case(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        runs = pc.run_end_encode(batch["use_case_id"])
        ends = runs.run_ends.to_pylist()
        for use_case, start, end in zip(runs.values.to_pylist(), [0, *ends], ends):
            yield use_case, batch[start:end]


def _split_batch(
    texts: pa.RecordBatch, scores_per_token: int
) -> Iterator[pa.RecordBatch]:
    """Split a batch into slices whose token scores fit comfortably in memory."""
    token_counts = (
        pc.list_value_length(texts["token_sizes"]).to_numpy().astype(np.int64)
    )
    _, starts = np.unique(
        np.cumsum(token_counts) * scores_per_token // _BLOCK_SCORES, return_index=True
    )
    return (texts[start:end] for start, end in zip(starts, [*starts[1:], len(texts)]))


def map_blocks(
    batches: Iterable[pa.RecordBatch],
    work: Callable[[Block], pa.Table],
    settings: int = 1,
) -> Iterator[pa.RecordBatch]:
    """Apply ``work`` to a partition of ``placement.colocate_with_parameters``, tagger by tagger.

    ``settings`` is the number of hyperparameter settings under which ``work`` scores each token.
    """
    current_use_case = None
    parameter_arrays = []
    tagger = None
    for use_case, rows in _split_by_use_case(batches):
        if use_case != current_use_case:
            current_use_case = use_case
            parameter_arrays = []
            tagger = None
        if tagger is None:
            parameter_arrays.append(rows["parameters"].flatten())
        num_parameter_rows = np.count_nonzero(
            pc.list_value_length(rows["parameters"]).fill_null(0)
        )
        texts = rows[num_parameter_rows:]
        if len(texts):
            tagger = tagger or _Tagger(parameter_arrays)
            # Each setting has its own weights. Shrink blocks only if the weights exceed the limit.
            split_factor = (
                settings if len(tagger.parameters) * settings > _BLOCK_WEIGHTS else 1
            )
            for chunk in _split_batch(texts, tagger.tag_count * split_factor):
                yield from work(Block(chunk, tagger)).to_batches()


class Block:
    """A batch of texts whose features are indexed into a feature-by-tag matrix."""

    def __init__(self, texts: pa.RecordBatch, tagger: _Tagger):
        self.texts = texts
        self.lengths = pc.list_value_length(texts["token_sizes"]).to_numpy()
        slots = np.stack(
            [lists.flatten().to_numpy() for lists in texts["slots"].flatten()], axis=1
        )
        feature_ids = slots + np.arange(slots.shape[1], dtype=slots.dtype)
        encoded_features = pa.array(feature_ids.ravel()).dictionary_encode()
        self.token_rows = encoded_features.indices.to_numpy().reshape(slots.shape)

        parameters = tagger.pick(encoded_features.dictionary.to_numpy())
        prior_tags = parameters["tag"].filter(
            pc.equal(parameters["feature"], PRIOR_FEATURE)
        )
        self.tags = [OUTSIDE, *sorted(set(prior_tags.to_pylist()) - {OUTSIDE})]
        self.parameters = parameters.filter(
            pc.is_in(parameters["tag"], pa.array(self.tags))
        )
        self.shape = (len(encoded_features.dictionary), len(self.tags))
        self.rows = pc.index_in(
            self.parameters["feature"], encoded_features.dictionary
        ).to_numpy()
        self.columns = pc.index_in(
            self.parameters["tag"], pa.array(self.tags)
        ).to_numpy()
        self._priors = np.flatnonzero(
            self.parameters["feature"].to_numpy() == PRIOR_FEATURE
        )

    def offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's start and end offsets within its text."""
        cumulative_sizes = np.cumsum(
            np.append(0, self.texts["spaced_sizes"].flatten().to_numpy())
        )
        text_starts = cumulative_sizes[np.cumsum(self.lengths) - self.lengths].repeat(
            self.lengths
        )
        ends = (cumulative_sizes[1:] - text_starts).astype(np.int32)
        return ends - self.texts["token_sizes"].flatten().to_numpy(), ends

    def true_tags(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and tag ids of the tokens that have a known gold tag."""
        tag_ids = pc.index_in(self.texts["tags"].flatten(), pa.array(self.tags))
        gold_tags = tag_ids.fill_null(-1).to_numpy()
        return np.flatnonzero(gold_tags >= 0), gold_tags[gold_tags >= 0]

    def scores(self) -> np.ndarray:
        """Return the summed feature weights for each token and tag."""
        n, alpha, correction = (
            self.parameters[c].to_numpy() for c in ("n", "alpha", "correction")
        )
        weights = _smoothed_weights(
            _compute_lifts(n, self.columns, self._priors, len(self.tags)), alpha
        )
        weights[self._priors] = np.log1p(n[self._priors])
        weight_matrix = np.zeros(self.shape)
        np.add.at(weight_matrix, (self.rows, self.columns), weights + correction)
        return _sum_rows(weight_matrix, self.token_rows)

    def labelled(self, columns: dict) -> pa.Table:
        """Build a result table from ``columns`` and the block's ``use_case_id``."""
        num_rows = len(next(iter(columns.values())))
        return pa.table(
            {
                "use_case_id": pa.repeat(self.texts["use_case_id"][0], num_rows),
                **columns,
            }
        )


def _compute_lifts(
    n: np.ndarray, tags: np.ndarray, prior_indices: np.ndarray, tag_count: int
) -> np.ndarray:
    """Divide each count by its tag's relative frequency.

    The first axis of ``n`` indexes parameters with the given ``tags``. The parameters at
    ``prior_indices`` hold the total count for each tag.
    """
    tag_totals = np.ones((tag_count, *n.shape[1:]))
    tag_totals[tags[prior_indices]] += n[prior_indices]
    return n * (tag_totals.sum(axis=0) / tag_totals)[tags]


def _smoothed_weights(lifts: np.ndarray, alpha: np.ndarray) -> np.ndarray:
    """Convert lifts to log weights, smoothed by ``alpha``."""
    return TEMPER * np.log1p(lifts / alpha)


def _sum_rows(table: np.ndarray, token_rows: np.ndarray) -> np.ndarray:
    """Sum the rows of ``table`` indexed by the last axis of ``token_rows``."""
    total = table.take(token_rows[..., 0], axis=0)
    for template in range(1, token_rows.shape[-1]):
        total += table.take(token_rows[..., template], axis=0)
    return total


def _log_partition(scores_by_tag: np.ndarray) -> np.ndarray:
    max_scores = scores_by_tag.max(axis=0)
    shifted = scores_by_tag - max_scores
    return max_scores + np.log(np.exp(shifted, out=shifted).sum(axis=0))


def _round_to_grid(values: np.ndarray) -> np.ndarray:
    return np.rint(values * FIXED_POINT_SCALE) / FIXED_POINT_SCALE


def _losses(scores_by_tag: np.ndarray, gold_tags: np.ndarray) -> np.ndarray:
    losses = (
        _log_partition(scores_by_tag)
        - scores_by_tag[gold_tags, np.arange(len(gold_tags))]
    )
    return _round_to_grid(losses).astype(np.float64)


def _factorize_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique rows of an integer matrix and the inverse indices, without sorting."""
    rows = np.ascontiguousarray(rows)
    packed = pa.Array.from_buffers(
        pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows)]
    )
    inverse = packed.dictionary_encode().indices.to_numpy()
    unique_indices = np.zeros(inverse.max() + 1, np.intp)
    unique_indices[inverse] = np.arange(len(rows))
    return rows[unique_indices], inverse


def _grid_weights(
    block: Block, alphas: Sequence[float]
) -> tuple[np.ndarray, np.ndarray]:
    """Return a weight matrix with one column per setting, and a (tag, feature) to row lookup.

    Columns are ordered by count, then by alpha. Most parameters are rare, so many have the same tag
    and counts and can share a row. The last row is all zeros, for unseen (tag, feature) pairs.
    """
    counts = (
        pc.list_flatten(block.parameters["kept"])
        .to_numpy()
        .reshape(len(block.parameters), -1)
    )
    is_prior = block.parameters["feature"].to_numpy() == PRIOR_FEATURE
    unique_rows, inverse = _factorize_rows(
        np.column_stack([block.columns, is_prior, counts])
    )
    tags = unique_rows[:, 0]
    prior_indices = np.flatnonzero(unique_rows[:, 1])
    n = unique_rows[:, 2:]
    lifts = np.float32(_compute_lifts(n, tags, prior_indices, len(block.tags)))
    lifts = pa.array(lifts.ravel()).dictionary_encode()
    by_alpha = _smoothed_weights(
        lifts.dictionary.to_numpy()[:, None], np.float32(alphas)
    )
    weights = np.zeros((len(unique_rows) + 1, n.shape[1], len(alphas)), np.float32)
    by_alpha.take(
        lifts.indices.to_numpy().reshape(n.shape), axis=0, out=weights[:-1], mode="clip"
    )
    weights[prior_indices] = np.log1p(n[prior_indices])[..., None]
    row_lookup = np.full(block.shape[::-1], len(unique_rows), np.int32)
    row_lookup[block.columns, block.rows] = inverse
    return weights.reshape(len(weights), -1), row_lookup


def _case_losses(
    scores: np.ndarray, score_rows: np.ndarray, gold_tags: np.ndarray
) -> np.ndarray:
    """Compute ``_losses`` with ``score_rows`` mapping each tag and token to a row of ``scores``.

    A tag that scores far below O at every setting contributes too little to change the softmax
    denominator in floating point, so pruning it gives bit-identical results.
    """
    outside_scores = scores.take(score_rows[0], axis=0)
    max_scores = outside_scores.copy()
    cutoff = outside_scores - _PRUNING_MARGIN
    candidates = []
    for rows in score_rows[1:]:
        tag_scores = scores.take(rows, axis=0)
        unpruned = np.flatnonzero((tag_scores > cutoff).any(axis=1))
        candidates.append((unpruned, tag_scores := tag_scores[unpruned]))
        max_scores[unpruned] = np.maximum(max_scores[unpruned], tag_scores)
    sum_exp = np.exp(outside_scores - max_scores)
    for unpruned, tag_scores in candidates:
        sum_exp[unpruned] += np.exp(tag_scores - max_scores[unpruned])
    losses = (
        max_scores
        + np.log(sum_exp)
        - scores[score_rows[gold_tags, np.arange(len(gold_tags))]]
    )
    return _round_to_grid(losses).astype(np.float64)


def grid_losses(block: Block, alphas: Sequence[float]) -> pa.Table:
    """Compute the total loss for each alpha and each of the alternative counts in ``kept``."""
    labelled_indices, gold_tags = block.true_tags()
    if not len(gold_tags):
        return block.labelled({"tokens": [0], "losses": [np.zeros(0)]})
    weights, row_lookup = _grid_weights(block, alphas)
    # Deduplicate tokens by features and tag (e.g. in repeated sentences) to score each case once.
    cases, case_ids = _factorize_rows(
        np.column_stack([block.token_rows[labelled_indices], gold_tags])
    )
    case_counts = np.bincount(case_ids)
    losses = np.zeros(weights.shape[1])
    chunk_size = 1 + min(_CACHED_SCORES, _BLOCK_SCORES // len(block.tags)) // len(
        losses
    )
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(cases), chunk_size)
    ):
        # Each tag occurs with few features, so many tokens sum the same weight rows for that tag.
        weight_rows, inverse = _factorize_rows(
            row_lookup[:, cases[chunk, :-1]].reshape(-1, cases.shape[1] - 1)
        )
        scores = _sum_rows(weights, weight_rows)
        score_rows = inverse.reshape(len(block.tags), -1)
        losses += case_counts[chunk] @ _case_losses(
            scores, score_rows, cases[chunk, -1]
        )
    losses_by_alpha = losses.reshape(-1, len(alphas)).T.ravel()
    return block.labelled({"tokens": [len(gold_tags)], "losses": [losses_by_alpha]})


def _expected_counts(
    block: Block, scores_by_tag: np.ndarray, token_rows: np.ndarray
) -> pa.Table:
    """Compute the model's expected count for each (feature, tag) parameter in the block."""
    probabilities = _round_to_grid(
        np.exp(scores_by_tag - _log_partition(scores_by_tag))
    )
    feature_rows = token_rows.ravel()
    features_per_token = token_rows.shape[1]
    sums = [
        np.bincount(feature_rows, p.repeat(features_per_token), block.shape[0])
        for p in probabilities
    ]
    expected = np.array(sums, np.float64)[block.columns, block.rows]
    keys = {name: block.parameters[name] for name in ("feature", "tag")}
    return block.labelled({**keys, "expected": expected})


def examine(block: Block) -> pa.Table:
    """Return a training pass's loss, expected counts and best tag sequences in one table."""
    scores = block.scores()
    labelled_indices, gold_tags = block.true_tags()
    scores_by_tag = scores[labelled_indices].T.copy()
    results = [
        block.labelled(
            {
                "tokens": [len(gold_tags)],
                "losses": [[_losses(scores_by_tag, gold_tags).sum()]],
            }
        ),
        _expected_counts(block, scores_by_tag, block.token_rows[labelled_indices]),
        block.labelled(
            {"text": block.texts["text"], "hypotheses": _decode_taggings(block, scores)}
        ),
    ]
    return pa.concat_tables(results, promote_options="default").combine_chunks()


def decode(block: Block, width: int, density: float, scored: bool = True) -> pa.Table:
    """Decode each text's best tag sequences as (score, entities), with null scores if not ``scored``.

    Sequences with a probability below ``density`` times that of the best are pruned.
    """
    hypotheses = _decode_taggings(block, block.scores(), width, density, scored)
    return pa.table({"text": block.texts["text"], "hypotheses": hypotheses})


def _tagging_probabilities(
    block: Block, scaled_scores: np.ndarray, best_path: np.ndarray, gaps: np.ndarray
) -> np.ndarray:
    """Return each decoded tag sequence's probability, normalised over all valid sequences."""
    relative_scores = (
        scaled_scores - scaled_scores[np.arange(len(best_path)), best_path, None]
    ) / FIXED_POINT_SCALE
    best_nll = (
        np.ceil(
            log_partition_function(relative_scores, block.lengths, block.tags)
            * FIXED_POINT_SCALE
            - 1e-3
        )
        / FIXED_POINT_SCALE
    )
    return np.exp(
        np.maximum(-best_nll, _MIN_LOG_SCORE)[:, None] - gaps / FIXED_POINT_SCALE
    )


def _decode_taggings(
    block: Block,
    scores: np.ndarray,
    width: int = 1,
    density: float = 1,
    scored: bool = False,
) -> pa.ListArray:
    max_gap = int(-np.log(density) * FIXED_POINT_SCALE) if width > 1 else 0
    scaled_scores = np.rint(scores * FIXED_POINT_SCALE).astype(np.int64)
    paths, gaps = find_best_paths(
        scaled_scores, block.lengths, block.tags, width, max_gap
    )
    in_beam = gaps <= max_gap
    if scored:
        probabilities = _tagging_probabilities(block, scaled_scores, paths[:, 0], gaps)[
            in_beam
        ]
    else:
        probabilities = pa.nulls(in_beam.sum(), pa.float64())

    # Most tokens are O in every sequence, so search for spans only among the rest.
    entity_tokens = np.flatnonzero(paths.any(axis=1))
    text_indices = np.repeat(np.arange(len(gaps)), block.lengths)[entity_tokens]
    paths = paths[entity_tokens] * in_beam[text_indices]
    bio_prefixes = np.array([tag[0] for tag in block.tags])
    next_is_inside = np.roll((bio_prefixes == "I")[paths.T], -1, axis=1)
    beam_indices, first_tokens = np.nonzero((bio_prefixes == "B")[paths.T])
    _, last_tokens = np.nonzero((bio_prefixes != OUTSIDE)[paths.T] & ~next_is_inside)
    hypothesis_ids = text_indices[first_tokens] * width + beam_indices
    starts, ends = block.offsets()
    spans = pa.table(
        {
            "start_pos": starts[entity_tokens[first_tokens]],
            "end_pos": ends[entity_tokens[last_tokens]],
            "label": pa.array([tag[2:] for tag in block.tags]).take(
                paths[first_tokens, beam_indices]
            ),
        }
    ).take(np.argsort(hypothesis_ids, kind="stable"))
    hypotheses = pa.table(
        {
            "score": probabilities,
            "entities": _to_struct_lists(
                spans, np.bincount(hypothesis_ids, minlength=gaps.size)[in_beam.ravel()]
            ),
        }
    )
    return _to_struct_lists(hypotheses, in_beam.sum(axis=1))


def _to_struct_lists(rows: pa.Table, sizes: np.ndarray) -> pa.ListArray:
    columns = [column.combine_chunks() for column in rows.columns]
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, rows.column_names)
    )
