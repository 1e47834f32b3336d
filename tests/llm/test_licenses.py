"""Tests for patience alignment against brute force, and license scanning on synthetic texts."""

import itertools

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sortroom.llm.license_templates import TEMPLATES, LicenseTemplate
from sortroom.llm.licenses import (
    longest_increasing_subsequence,
    patience_alignment,
    scan_licenses,
)
from tests.llm.corpus import create_corpus_df
from tests.support import rows

FILLER = "The ferry and the bus are in the harbour, under the bridge. " * 20
fast_settings = settings(
    max_examples=150, deadline=None, database=None, derandomize=True
)


def detect_licenses(spark, texts):
    result_rows = rows(
        scan_licenses(create_corpus_df(spark, "documents", list(enumerate(texts))))
    )
    return [
        row["licenses"] for row in sorted(result_rows, key=lambda row: row["doc_id"])
    ]


@fast_settings
@given(st.permutations(range(7)))
def test_longest_increasing_subsequence_matches_brute_force(permutation):
    actual = [
        value
        for _, value in longest_increasing_subsequence(list(enumerate(permutation)))
    ]
    subsequences = (
        list(seq)
        for size in range(8)
        for seq in itertools.combinations(permutation, size)
    )
    increasing = [seq for seq in subsequences if seq == sorted(seq)]
    assert actual in increasing and len(actual) == len(increasing[-1])


@fast_settings
@given(st.text("abcdef", max_size=14), st.text("abcdef", max_size=14))
def test_aligned_words_are_equal_and_in_order(text, template):
    pairs = patience_alignment(text, template)
    assert all(text[i] == template[j] for i, j in pairs)
    assert all(a < c and b < d for (a, b), (c, d) in itertools.pairwise(pairs))
    assert len(patience_alignment(text, text)) == len(text)


def test_aligns_repeated_words_between_anchors():
    assert patience_alignment("a X b a Y a".split(), "a X a Y a".split()) == [
        (0, 0),
        (1, 1),
        (3, 2),
        (4, 3),
        (5, 4),
    ]


def test_each_template_matches_only_its_license_with_full_coverage(spark):
    texts = [f"{FILLER}\n{template.text}\n{FILLER}" for template in TEMPLATES]
    for template, notices in zip(TEMPLATES, detect_licenses(spark, texts)):
        assert [(n["license"], n["coverage"]) for n in notices] == [
            (template.license, 1.0)
        ]


def test_edits_reduce_coverage_and_reordered_text_does_not_match(spark):
    full_text = TEMPLATES[0].text
    edited = (
        full_text.replace("any person", "Example Ltd")
        .replace("merge, ", "")
        .replace("\n", "\n * ")
    )
    reversed_words = " ".join(reversed(full_text.split()))
    near_misses = "Ein Haus mit Garten under the license. All seats reserved. The Apache 2.0 rotor."
    (notice,), *other_results = detect_licenses(
        spark, [edited.upper(), reversed_words, full_text[:330], near_misses]
    )
    assert notice["license"] == "MIT" and 0.9 < notice["coverage"] < 1
    assert other_results == [[], [], []]


def test_detects_short_notices_with_inserted_words(spark):
    # Synthetic license notices.
    notices = [
        ("MIT", "Released under the terms of the MIT License"),
        (
            "MIT",
            "Released under the terms and conditions of the MIT open source License",
        ),
        ("Apache-2.0", "Licensed under the terms of the Apache License, Version 2.0"),
        (
            "Apache-2.0",
            "Licensed under the Apache Foundation's Apache License, Version 2.0",
        ),
        (
            "GPL-3.0",
            "licensed under the terms of the GNU General Public License, version 3",
        ),
        ("All-Rights-Reserved", "All rights are hereby expressly reserved"),
    ]
    texts = [
        f"{FILLER}{text} (see part 2 of the license). {FILLER}" for _, text in notices
    ]
    for (name, notice_text), text, matches in zip(
        notices, texts, detect_licenses(spark, texts)
    ):
        actual = [
            (n["license"], n["coverage"], text[n["start_pos"] : n["end_pos"]])
            for n in matches
        ]
        assert actual == [(name, 1.0, notice_text)]


def test_long_template_match_does_not_depend_on_any_single_word(spark):
    # Synthetic test cases: deliberately corrupted license texts.
    cases = [("MIT", TEMPLATES[0].text.replace("sublicense", "sub-license"))]
    for name in ("MIT", "ISC", "BSD-2-Clause", "BSD-3-Clause", "Zlib"):
        words = next(
            template for template in TEMPLATES if template.license == name
        ).text.split()
        cases += [
            (name, " ".join(words[:pos] + words[pos + 1 :]))
            for pos in range(len(words))
        ]
        longest_positions = sorted(range(len(words)), key=lambda pos: -len(words[pos]))[
            : len(words) // 6
        ]
        cases += [
            (
                name,
                " ".join(
                    "x" if pos in longest_positions else w
                    for pos, w in enumerate(words)
                ),
            )
        ]
    actual = detect_licenses(spark, [f"{FILLER}{text} {FILLER}" for _, text in cases])
    assert [[n["license"] for n in notices] for notices in actual] == [
        [name] for name, _ in cases
    ]


def test_gap_tolerance_does_not_match_surrounding_words(spark):
    # Synthetic license notices and one near miss.
    expected = {
        "Released in 2020. All rights reserved. Licensed under the MIT License": [
            "All-Rights-Reserved",
            "MIT",
        ],
        "Licensed under the MIT License rather than Apache License, Version 2.0": [
            "MIT"
        ],
        "SPDX-License-Identifier: MIT\nThis runs on Apache 2.0": ["MIT"],
        "Licensed under CC BY 4.0, not CC BY-SA 4.0": ["CC-BY-4.0"],
        "Given under terms of the MIT License. " * 3: ["MIT"] * 3,
        f"{TEMPLATES[0].text}\n" * 3: ["MIT"] * 3,
        "All members have voting rights and their seats are reserved": [],
    }
    actual = [
        [n["license"] for n in notices]
        for notices in detect_licenses(spark, list(expected))
    ]
    assert actual == list(expected.values())


def test_handles_edge_case_rows_and_multiple_notices(spark):
    multi_notice_text = (
        "😀 İ All rights reserved. All rights reserved.\nLicenced under CC BY-NC 4.0."
    )
    long_text = FILLER * 400 + "Released under the MIT License."
    null_result, empty_result, first_result, duplicate_result, (trailing_notice,) = (
        detect_licenses(
            spark, [None, "", multi_notice_text, multi_notice_text, long_text]
        )
    )
    assert null_result == empty_result == [] and first_result == duplicate_result
    assert [
        (n["license"], multi_notice_text[n["start_pos"] : n["end_pos"]])
        for n in first_result
    ] == [
        *[("All-Rights-Reserved", "All rights reserved")] * 2,
        ("CC-BY-NC-4.0", "Licenced under CC BY-NC 4.0"),
    ]
    assert (trailing_notice["license"], trailing_notice["end_pos"]) == (
        "MIT",
        len(long_text) - 1,
    )


def test_custom_templates_break_ties_by_name_and_are_validated(spark):
    documents_df = create_corpus_df(
        spark, "documents", [(None, "Free for school use.")]
    )
    tied_templates = [
        LicenseTemplate(name, "free for school use", "school") for name in "BA"
    ]
    assert (
        rows(scan_licenses(documents_df, tied_templates))[0]["licenses"][0]["license"]
        == "A"
    )
    with pytest.raises(ValueError, match="key words"):
        scan_licenses(documents_df, [LicenseTemplate("A", "use and use", "use")])


def test_spdx_identifiers_distinguish_similar_licenses(spark):
    names = [
        "MIT",
        "GPL-3.0",
        "LGPL-3.0",
        "BSD-3-Clause",
        "CC-BY-4.0",
        "CC-BY-NC-SA-4.0",
    ]
    texts = [f"// SPDX-License-Identifier: {name}\nint main();" for name in names]
    texts += [
        "SPDX-License-Identifier: MadeUp-1.0",
        "an eclipse may boost sales; fees are waived",
    ]
    actual = [
        [notice["license"] for notice in notices]
        for notices in detect_licenses(spark, texts)
    ]
    assert actual == [*([name] for name in names), [], []]


def test_reports_every_license_in_spdx_expression(spark):
    text = (
        "# SPDX-License-Identifier: (GPL-2.0-or-later OR MIT) AND Apache-2.0\n"
        "# Ask us or MIT for help. All rights reserved."
    )
    (notices,) = detect_licenses(spark, [text])
    assert [(n["license"], text[n["start_pos"] : n["end_pos"]]) for n in notices] == [
        ("GPL-2.0", "SPDX-License-Identifier: (GPL-2.0"),
        ("MIT", "OR MIT"),
        ("Apache-2.0", "AND Apache-2.0"),
        ("All-Rights-Reserved", "All rights reserved"),
    ]
