"""Test the block computations against brute-force search and hand-calculated values."""

import itertools
import math
from functools import partial

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sortroom.functions.features import PRIOR_FEATURE
from sortroom.operators import block_math, path_search

TAG_SETS = [
    ["O"],
    ["O", "B-a"],
    ["O", "B-a", "B-b", "I-a"],
    ["O", "B-", "B-b", "I-", "I-b"],
]


def is_valid(path, tags):
    names = ["O", *(tags[i] for i in path)]
    return all(
        b[0] != "I" or (a != "O" and a[1:] == b[1:])
        for a, b in itertools.pairwise(names)
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    tags=st.sampled_from(TAG_SETS),
    lengths=st.lists(st.integers(0, 5), min_size=1, max_size=4),
    width=st.sampled_from([1, 3, 16]),
    max_gap=st.integers(0, 12),
    spread=st.sampled_from([2, 6, 40]),
    seed=st.integers(0, 1000),
)
def test_best_paths_match_brute_force(tags, lengths, width, max_gap, spread, seed):
    scores = np.random.default_rng(seed).integers(
        -spread, spread, (sum(lengths), len(tags))
    )
    paths, gaps = path_search.find_best_paths(
        scores, np.array(lengths), tags, width, max_gap
    )
    top1_paths, _ = path_search.find_best_paths(
        scores, np.array(lengths), tags, 1, max_gap
    )
    assert (paths[:, 0] == top1_paths[:, 0]).all()
    log_partition = path_search.log_partition_function(scores, np.array(lengths), tags)
    for text_idx, (end, length) in enumerate(zip(np.cumsum(lengths), lengths)):
        text_scores = scores[end - length : end]
        all_paths = itertools.product(range(len(tags)), repeat=length)
        valid_paths = (path for path in all_paths if is_valid(path, tags))
        path_scores = {
            path: sum(text_scores[i, tag] for i, tag in enumerate(path))
            for path in valid_paths
        }
        best = max(path_scores.values())
        assert log_partition[text_idx] == pytest.approx(
            np.logaddexp.reduce(np.array([*path_scores.values()], float))
        )
        expected_gaps = sorted(
            best - score for score in path_scores.values() if best - score <= max_gap
        )
        active_beams = np.flatnonzero(gaps[text_idx] <= max_gap)
        actual_paths = [tuple(paths[end - length : end, beam]) for beam in active_beams]
        assert list(gaps[text_idx, active_beams]) == expected_gaps[:width]
        assert [best - path_scores[path] for path in actual_paths] == expected_gaps[
            :width
        ]
        assert len(set(actual_paths)) == len(actual_paths)


@pytest.mark.parametrize(("width", "max_gap"), [(1, 0), (16, 2)])
def test_spans_do_not_cross_outside_only_tokens(width, max_gap):
    scores = np.array([[0, -3, -99], [0, -99, -99], [0, -20, 20]])
    paths, gaps = path_search.find_best_paths(
        scores, np.array([3]), ["O", "B-a", "I-a"], width, max_gap
    )
    assert paths[:, gaps[0] <= max_gap].T.tolist() == [[0, 0, 0]]


def test_log_partition_of_long_texts_matches_reference_in_bounded_steps(monkeypatch):
    tags = TAG_SETS[2]
    lengths = np.array([5, 0, 3_000, 320, 257, 0])
    scores = np.random.default_rng(1).normal(0, 3, (lengths.sum(), len(tags)))
    lockstep, max_lengths = path_search._lockstep, []
    monkeypatch.setattr(
        path_search, "_lockstep", lambda n: max_lengths.append(n.max()) or lockstep(n)
    )
    allowed_transitions = np.array(
        [[b[0] != "I" or a[1:] == b[1:] for b in tags] for a in tags]
    )
    transition_scores = np.where(allowed_transitions, 0, -np.inf)
    expected = []
    for text_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        forward_scores = np.array([0, -np.inf, -np.inf, -np.inf])
        for token_scores in text_scores:
            forward_scores = token_scores + np.logaddexp.reduce(
                forward_scores[:, None] + transition_scores
            )
        expected.append(np.logaddexp.reduce(forward_scores))
    assert path_search.log_partition_function(scores, lengths, tags) == pytest.approx(
        expected, rel=1e-12
    )
    assert max(max_lengths) <= 256


def make_parameter(feature, tag, n, kept):
    return {
        "feature": feature,
        "tag": tag,
        "n": n,
        "kept": kept,
        "alpha": 0.1,
        "correction": 0.0,
    }


PRIOR_PARAMETERS = [
    make_parameter(PRIOR_FEATURE, "O", 5, [5, 5]),
    make_parameter(PRIOR_FEATURE, "B-Day", 1, [1, 1]),
]
DAY_FEATURE = [make_parameter(89, "B-Day", 1, [1, 0])]
# Class sizes 6 and 2 give prior odds of 1/3; word slot 88 multiplies them by sqrt(1 + 1 / (0.1 * 2/8)).
DAY_ODDS = math.sqrt(41) / 3
DAY_SPAN = {"start_pos": 4, "end_pos": 7, "label": "Day"}


def make_text_row(use_case_id):
    return {
        "use_case_id": use_case_id,
        "parameters": None,
        "slots": {"prior": [0, 0], "word": [-16, 88]},
        "token_sizes": [3, 3],
        "spaced_sizes": [3, 4],
        "tags": ["O", "B-Day"],
        "text": "for Mon",
    }


def make_tagger_row(use_case_id, parameters):
    return dict.fromkeys(make_text_row(use_case_id)) | {
        "use_case_id": use_case_id,
        "parameters": parameters,
    }


def run_map_blocks(
    block_fn,
    rows=(make_tagger_row(1, PRIOR_PARAMETERS + DAY_FEATURE), make_text_row(1)),
    batch_size=100,
):
    batches = pa.Table.from_pylist(rows).to_batches(batch_size)
    return [
        row
        for batch in block_math.map_blocks(batches, block_fn)
        for row in batch.to_pylist()
    ]


def test_losses_match_the_hand_calculation():
    loss_with_feature = math.log(1 + 1 / DAY_ODDS) + math.log(4 / 3)
    loss_without_feature = math.log(4) + math.log(4 / 3)
    (grid,) = run_map_blocks(partial(block_math.grid_losses, alphas=[0.1]))
    assert run_map_blocks(block_math.examine)[0]["losses"] == pytest.approx(
        [loss_with_feature], abs=1e-4
    )
    assert grid["losses"] == pytest.approx(
        [loss_with_feature, loss_without_feature], abs=1e-4
    )


def test_expected_counts_sum_token_probabilities_per_feature():
    actual = {
        (r["feature"], r["tag"]): r["expected"]
        for r in run_map_blocks(block_math.examine)
        if r["tag"]
    }
    day_prob = DAY_ODDS / (1 + DAY_ODDS)
    prior_counts = {
        (PRIOR_FEATURE, "B-Day"): 0.25 + day_prob,
        (PRIOR_FEATURE, "O"): 1.75 - day_prob,
    }
    assert actual == pytest.approx({(89, "B-Day"): day_prob, **prior_counts}, abs=1e-4)


@pytest.mark.parametrize("width", [1, 2, 16])
def test_decode_returns_tag_sequence_probability(width):
    (row,) = run_map_blocks(partial(block_math.decode, width=width, density=0.0001))
    best, *others = row["hypotheses"]
    assert (best["entities"], len(others)) == ([DAY_SPAN], min(3, width - 1))
    assert best["score"] == pytest.approx(0.75 * DAY_ODDS / (1 + DAY_ODDS), abs=1e-4)


def test_decode_emits_no_span_for_continuation_word_without_span_start():
    priors = [
        make_parameter(PRIOR_FEATURE, tag, 1, [1, 1]) for tag in ("O", "B-Day", "I-Day")
    ]
    corrections = {(9, "O"): 3.0, (17, "O"): 99.0, (25, "I-Day"): 20.0, (25, "O"): 1.0}
    word_parameters = [
        make_parameter(*key, 0, [0, 0]) | {"correction": c}
        for key, c in corrections.items()
    ]
    text_row = make_text_row(1) | {"token_sizes": [3, 3, 3], "spaced_sizes": [3, 4, 4]}
    text_row["slots"] = {"prior": [0, 0, 0], "word": [8, 16, 24]}
    input_rows = [make_tagger_row(1, priors + word_parameters), text_row]
    (row,) = run_map_blocks(
        partial(block_math.decode, width=1, density=1.0), input_rows
    )
    assert [hypothesis["entities"] for hypothesis in row["hypotheses"]] == [[]]


def test_scores_do_not_underflow_on_long_ambiguous_text():
    long_text = make_text_row(1) | {
        name: make_text_row(1)[name] * 3_000 for name in ("token_sizes", "spaced_sizes")
    }
    long_text["slots"] = {
        name: slots * 3_000 for name, slots in long_text["slots"].items()
    }
    input_rows = [make_tagger_row(1, PRIOR_PARAMETERS + DAY_FEATURE), long_text]
    (row,) = run_map_blocks(
        partial(block_math.decode, width=16, density=0.0001), input_rows
    )
    assert [0 < hypothesis["score"] < 1e-200 for hypothesis in row["hypotheses"]] == [
        True
    ] * 16


@pytest.mark.parametrize("batch_size", [1, 2, 3, 100])
@pytest.mark.parametrize("block_scores", [1, 1000])
def test_texts_use_matching_tagger_for_any_batch_and_block_size(
    monkeypatch, batch_size, block_scores
):
    monkeypatch.setattr(block_math, "_BLOCK_SCORES", block_scores)
    rows = [
        make_tagger_row(1, PRIOR_PARAMETERS),
        make_tagger_row(1, DAY_FEATURE),
        make_text_row(1),
        make_text_row(1),
    ]
    rows += [make_tagger_row(2, PRIOR_PARAMETERS + DAY_FEATURE), make_text_row(3)]
    rows += [
        make_tagger_row(4, PRIOR_PARAMETERS),
        make_text_row(4),
        make_tagger_row(5, DAY_FEATURE + PRIOR_PARAMETERS),
        make_text_row(5),
    ]
    decoded = run_map_blocks(
        partial(block_math.decode, width=1, density=1.0), rows, batch_size
    )
    assert [row["hypotheses"][0]["entities"] for row in decoded] == [
        [DAY_SPAN],
        [DAY_SPAN],
        [],
        [],
        [DAY_SPAN],
    ]


def test_parameters_with_equal_counts_share_grid_weights():
    word_slots = [8 * word for word in range(1, 501)]
    parameters = PRIOR_PARAMETERS + [
        make_parameter(slot + 1, "O", 1, [1, 0]) for slot in word_slots
    ]
    text_row = make_text_row(1) | {
        "slots": {"prior": [0] * 500, "word": word_slots},
        "token_sizes": [1] * 500,
    }

    def count_weight_rows(block):
        return pa.table({"rows": [len(block_math._grid_weights(block, [0.1, 0.2])[0])]})

    assert run_map_blocks(
        count_weight_rows, [make_tagger_row(1, parameters), text_row]
    ) == [{"rows": 4}]


@pytest.mark.parametrize("tag_count", [1, 2, 12])
def test_pruning_negligible_tags_gives_identical_losses(tag_count):
    rng = np.random.default_rng(tag_count)
    scores = np.float32(rng.uniform(0, 50, (300, 1)) + rng.normal(0, 1, (300, 20)))
    score_rows = rng.integers(0, 300, (tag_count, 5_000))
    true_tags = rng.integers(0, tag_count, 5_000)
    actual = block_math._case_losses(scores, score_rows, true_tags)
    assert (actual == block_math._losses(scores[score_rows], true_tags)).all()
