"""Tests for winnowing-based line deduplication against a brute-force reference."""

import random

import pytest

from sortroom.llm.line_dedup import remove_repeated_runs
from tests.llm.corpus import create_corpus_df
from tests.support import values


def remove_duplicate_lines(texts, min_lines, min_words):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        lines, removed = text.split("\n"), set()
        line_numbers = [line_no for line_no, line in enumerate(lines) if line.strip()]
        for first in range(len(line_numbers)):
            for last in range(first, len(line_numbers)):
                run = tuple(
                    lines[line_no].strip() for line_no in line_numbers[first : last + 1]
                )
                meets_min_length = (
                    len(run) >= min_lines
                    or min_words
                    and len(" ".join(run).split()) >= min_words
                )
                if meets_min_length and run in seen:
                    removed.update(
                        range(
                            line_numbers[first],
                            [*line_numbers, line_numbers[-1] + 1][last + 1],
                        )
                    )
                seen.add(run)
        yield doc_id, "\n".join(
            x for n, x in enumerate(lines) if n not in removed
        ), sorted(removed)


@pytest.mark.parametrize(("min_lines", "min_words"), [(1, None), (3, 7), (5, None)])
def test_removes_only_later_occurrences_of_repeated_runs(
    large_scale_spark, min_lines, min_words
):
    rng = random.Random(min_lines)
    line_pool = [
        "",
        " ",
        *(" ".join([f"w{i}"] * (1 + i % 8)) for i in range(12)),
        "w0\r",
        "\tw1 w1",
    ]
    doc_lines = [rng.choices(line_pool, k=12)]
    for _ in range(150):
        copied_lines = rng.choice(doc_lines)[rng.randrange(6) :][: rng.randrange(10)]
        new_lines = rng.choices(line_pool, k=rng.randrange(5)), [
            f"own {len(doc_lines)}"
        ]
        doc_lines.append(new_lines[0] + copied_lines + new_lines[1] * rng.randrange(2))
    texts = dict(
        zip(rng.sample(range(-200, 200), len(doc_lines)), map("\n".join, doc_lines))
    )
    documents_df = create_corpus_df(large_scale_spark, "documents", list(texts.items()))
    result_df = remove_repeated_runs(
        documents_df, min_lines=min_lines, min_words=min_words
    )
    expected = list(remove_duplicate_lines(texts, min_lines, min_words))
    assert values(result_df, "doc_id", "text", "removed_lines") == expected
    assert sum(bool(removed) for *_, removed in expected) > 5


def test_min_words_threshold_is_exact_for_any_whitespace(spark):
    separators = [" ", "  ", "\t", " \r ", "\x0b", "\x0c", " \xa0"]
    lines = [sep.join(["é"] * n_words) for sep in separators for n_words in (49, 50)]
    result_df = remove_repeated_runs(
        create_corpus_df(spark, "documents", list(enumerate(lines * 2)))
    )
    expected_repeats = [line if i % 2 == 0 else "" for i, line in enumerate(lines)]
    assert values(result_df, "doc_id", "text") == list(
        enumerate(lines + expected_repeats)
    )


def test_handles_edge_case_rows_without_python_udfs(spark, capsys):
    run = "a\nb\nc"
    long_text = "\n".join(f"line {i}" for i in range(20_000))
    input_rows = [
        (None, run),
        (1, None),
        (2, ""),
        (3, "\n\n\n\n"),
        (4, run),
        (4, run),
        (5, f"x\n{run}\n"),
    ]
    input_rows += [(6, "same\n" * 9), (7, long_text), (8, f"{long_text}\nend")]
    result_df = remove_repeated_runs(create_corpus_df(spark, "documents", input_rows))
    assert values(result_df, "doc_id", "text") == [
        (None, ""),
        (1, None),
        (2, ""),
        (3, "\n\n\n\n"),
        (4, run),
        (4, run),
        (5, "x\n"),
        (6, "same\n"),
        (7, long_text),
        (8, "end"),
    ]
    result_df.explain()
    plan = capsys.readouterr().out
    assert {"_doc", "_lines", "odd.name"} < set(
        result_df.columns
    ) and "Python" not in plan
