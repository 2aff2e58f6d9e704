"""Tests for license detection. The modified license texts in this file are synthetic."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm import licenses, queries
from orderlake.llm import published_licenses as published
from orderlake.llm.grams import ngram_hashes, window_minima
from orderlake.llm.license_texts import TEMPLATES
from orderlake.llm.licenses import align, find_licenses
from tests.comparing import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_on_texts,
    generate_text,
    load_sample_texts,
)


def strip_template_markup(template):
    return template.replace("[", "").replace("]", "").strip().rstrip("./")


MIT = strip_template_markup(TEMPLATES[0][1])


def names(matches_per_text):
    return [[match["license"] for match in matches] for matches in matches_per_text]


@given(st.binary(max_size=60), st.integers(1, 12), st.integers(1, 7))
def test_winnowing_selects_leftmost_minimum_hash_per_window(
    content, ngram_size, window_size
):
    data = np.frombuffer(content * 2, np.uint8)
    hashes = ngram_hashes(data, ngram_size)
    assert list(hashes) == [
        ngram_hashes(data[i : i + ngram_size], ngram_size)[0]
        for i in range(len(hashes))
    ]
    expected = [
        i + np.argmin(hashes[i : i + window_size] >> 32)
        for i in range(len(hashes) - window_size + 1)
    ]
    assert list(window_minima(hashes, window_size)) == expected


@given(st.text("abc", max_size=9), st.text("abc", max_size=9))
def test_wide_band_alignment_matches_full_smith_waterman(template, words):
    table = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template), len(words)):
        diagonal_score = table[i, j] + (2 if template[i] == words[j] else -1)
        table[i + 1, j + 1] = max(
            0, diagonal_score, table[i, j + 1] - 1, table[i + 1, j] - 1
        )
    score, pairs = align(template, "-" * 9 + words, band=9)
    assert score == table.max()
    assert all(template[i] == words[j - 9] for i, j in pairs)


def test_detects_every_template_with_correct_span(spark):
    prefix = f"😀 {generate_text(1, 30)}\n"
    texts = [
        f"{prefix}{strip_template_markup(template)}. {generate_text(2, 30)}"
        for _, template in TEMPLATES
    ]
    expected = [
        [
            {
                "license": name,
                "start": len(prefix),
                "end": len(prefix + strip_template_markup(t)),
                "coverage": 1.0,
            }
        ]
        for name, t in TEMPLATES
    ]
    assert evaluate_on_texts(spark, find_licenses("text"), texts) == expected


def test_formatting_is_ignored_and_edits_reduce_coverage(spark):
    words = MIT.split()
    commented = "\n".join(
        f" * {line}" for line in MIT.upper().replace('"', "”").splitlines()
    )
    edited = " ".join(
        [*words[:20], "by Example Widgets Ltd", *words[20:80], *words[90:]]
    )
    actual = evaluate_on_texts(
        spark, find_licenses("text"), [commented, edited, " ".join(words[:60])]
    )
    assert names(actual) == [["MIT"], ["MIT"], []]
    assert actual[0][0]["coverage"] == 1.0
    assert actual[1][0]["coverage"] == pytest.approx(1 - 10 / len(words), abs=0.005)
    assert (actual[1][0]["start"], actual[1][0]["end"]) == (0, len(edited))


def test_matches_license_across_gaps_wider_than_band(spark):
    words = MIT.split()
    with_insertions = " ".join(
        [
            *words[:55],
            generate_text(1, 60),
            *words[55:110],
            generate_text(2, 90),
            *words[110:],
        ]
    )
    with_deletion = " ".join([*words[:60], *words[100:]])
    with_large_gap = " ".join([*words[:80], generate_text(3, 400), *words[80:]])
    swapped = " ".join([*words[80:], generate_text(4, 60), *words[:80]])
    texts = [
        with_insertions,
        with_deletion,
        with_large_gap,
        swapped,
        f"{MIT}\n{with_deletion}\n{with_insertions}",
    ]
    actual = evaluate_on_texts(spark, find_licenses("text"), texts)
    assert names(actual) == [["MIT"], ["MIT"], [], [], ["MIT"] * 3]
    assert actual[0] == [
        {"license": "MIT", "start": 0, "end": len(with_insertions), "coverage": 1.0}
    ]
    assert actual[1][0]["coverage"] == pytest.approx(1 - 40 / len(words), abs=0.005)


def test_full_license_files_match_from_first_to_last_word(spark):
    files = {
        "Apache-2.0": (published.APACHE_2_0, "Apache", "limitations under the License"),
        "CC0-1.0": (published.CC0_1_0, "Creative", "use of the Work"),
        "GPL-2.0-only": (published.GPL_2, "GNU", "instead of this License"),
        "GPL-3.0-only": (published.GPL_3, "GNU", "why-not-lgpl.html"),
        "LGPL-2.1-only": (published.LGPL_2_1, "GNU", "all there is to it"),
        "LGPL-3.0-only": (published.LGPL_3, "GNU", "Library"),
        "MPL-2.0": (published.MPL_2_0, "Mozilla", "v. 2.0"),
        "Unlicense": (published.UNLICENSE, "This", "unlicense.org"),
    }
    actual = evaluate_on_texts(
        spark, find_licenses("text"), [text for text, _, _ in files.values()]
    )
    for matches, (name, (text, first, last)) in zip(actual, files.items(), strict=True):
        start = text.index(first)
        end = text.rindex(last) + len(last)
        assert matches == [
            {"license": name, "start": start, "end": end, "coverage": 1.0}
        ]


def test_reports_span_and_coverage_for_truncated_or_fragmented_licenses(spark):
    terms = published.APACHE_2_0.partition("APPENDIX")[0].strip()
    words = published.GPL_2.strip("\n .").split()
    with_insertions = f" {generate_text(1, 60)} ".join(
        " ".join(words[start : start + 300]) for start in range(0, len(words), 300)
    )
    opening = published.UNLICENSE.partition("In jurisdictions")[0]
    actual = evaluate_on_texts(
        spark, find_licenses("text"), [terms, with_insertions, opening]
    )
    expected_coverage = pytest.approx(
        len(terms.split()) / len(published.APACHE_2_0.split()), abs=0.01
    )
    assert actual == [
        [
            {
                "license": "Apache-2.0",
                "start": 0,
                "end": len(terms),
                "coverage": expected_coverage,
            }
        ],
        [
            {
                "license": "GPL-2.0-only",
                "start": 0,
                "end": len(with_insertions),
                "coverage": 1.0,
            }
        ],
        [],
    ]


def test_full_license_does_not_suppress_adjacent_matches(spark):
    apache, _, appendix = published.APACHE_2_0.partition("APPENDIX")
    gpl = published.GPL_3.partition("How to Apply These")[0]
    cases = {
        apache + apache: ["Apache-2.0", "Apache-2.0"],
        apache + MIT + appendix: ["Apache-2.0", "MIT"],
        gpl + MIT + published.GPL_2: ["GPL-3.0-only", "MIT", "GPL-2.0-only"],
        published.LGPL_3 + published.GPL_3: ["LGPL-3.0-only", "GPL-3.0-only"],
    }
    assert names(evaluate_on_texts(spark, find_licenses("text"), cases)) == list(
        cases.values()
    )


@given(st.text("abc", max_size=12), st.text("abcd", max_size=12))
def test_lcs_length_matches_full_dp_table(template, words):
    table = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template), len(words)):
        diagonal_score = table[i, j] + (template[i] == words[j])
        table[i + 1, j + 1] = max(diagonal_score, table[i, j + 1], table[i + 1, j])
    assert licenses._lcs_length(template, words) == table.max()


def test_batch_alignment_matches_per_offset_alignment():
    template = licenses._TemplateIndex([("MIT", MIT)]).templates[0]
    rng = random.Random(0)
    words = licenses._TokenizedText(" ".join(perturb_text(MIT, rng) for _ in range(3)))
    word_range = range(10, len(words) - 10)
    offsets = list(range(-150, len(words) - 10, 7))
    expected = filter(
        None,
        (licenses._align_at(template, words, word_range, offset) for offset in offsets),
    )
    assert list(licenses._align_batch(template, words, word_range, offsets)) == list(
        expected
    )


def test_notice_without_required_words_does_not_match(spark):
    texts = [
        "Released under the Example License.",
        "This work is licensed under the GNU General Public License, version 9.",
        "All rights",
        "reserved. Some rights reserved.",
    ]
    assert evaluate_on_texts(spark, find_licenses("text"), texts) == [[]] * 4


def test_detects_reworded_notices(spark):
    cases = {
        "Content is available under CC BY-SA 4.0 unless otherwise noted.": (
            "CC-BY-SA-4.0",
            6 / 7,
        ),
        "This article is available under CC BY-NC 4.0.": ("CC-BY-NC-4.0", 6 / 7),
        "Licensed under Apache License 2.0": ("Apache-2.0", 6 / 8),
        "All other rights are reserved": ("LicenseRef-All-Rights-Reserved", 1.0),
    }
    matches_per_text = evaluate_on_texts(spark, find_licenses("text"), cases)
    actual = [
        [(match["license"], match["coverage"]) for match in matches]
        for matches in matches_per_text
    ]
    assert actual == [[expected] for expected in cases.values()]


def perturb_text(template, rng):
    words = strip_template_markup(template).replace("-", " ").split()
    for _ in range(rng.randint(1, 1 + len(words) // 4)):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = rng.choice(
            [[], ["so"], [rng.choice(words)]]
        )
    return " ".join(
        [
            generate_text(1, rng.randint(0, 2)),
            *words,
            generate_text(2, rng.randint(0, 2)),
        ]
    )


def brute_force_matches(index, text, min_coverage):
    words = licenses._TokenizedText(text)
    candidates = [
        (template_id, offset)
        for template_id, template in enumerate(index.templates)
        for offset in range(
            -len(template.words) - template.band, len(words) + template.band
        )
    ]
    matches = index._matches(words, range(len(words)), candidates)
    return [
        (
            index.templates[m.template].license,
            words.starts[m.first],
            words.ends[m.last],
            m.coverage,
        )
        for m in licenses._remove_overlaps(
            [m for m in matches if m.coverage >= min_coverage]
        )
    ]


@pytest.mark.parametrize(("min_coverage", "with_required"), [(0.7, True), (0.5, False)])
def test_notice_scan_matches_brute_force(min_coverage, with_required):
    notices = [
        (name, template) for name, template in TEMPLATES if len(template.split()) < 60
    ]
    notices = (
        notices
        if with_required
        else [(name, strip_template_markup(t)) for name, t in notices[::6]]
    )
    index = licenses._TemplateIndex(notices)
    rng = random.Random(0)
    texts = [perturb_text(template, rng) for _, template in notices]
    expected = [brute_force_matches(index, text, min_coverage) for text in texts]
    assert sum(map(bool, expected)) > len(texts) / 3
    assert index.scan(texts, min_coverage) == expected


def test_spdx_tags_match_exact_license_variant(spark):
    spdx_ids = [
        "MIT",
        "LGPL-3.0-only",
        "GPL-3.0-or-later",
        "CC-BY-NC-SA-4.0",
        "BSD-3-Clause",
    ]
    texts = [
        f"/* SPDX-License-Identifier: {name} */\nint main;"
        for name in [*spdx_ids, "Other-1.0"]
    ]
    assert names(evaluate_on_texts(spark, find_licenses("text"), texts)) == [
        [n] for n in spdx_ids
    ] + [[]]


def test_handles_edge_case_texts_and_many_matches(spark):
    long_text = f"{generate_text(3, 150_000)} Released under the MIT License. Licensed under CC BY-NC 4.0."
    texts = [*EDGE_CASE_TEXTS, long_text, long_text, "All rights reserved. " * 500]
    expected = [["MIT", "CC-BY-NC-4.0"]] * 2 + [
        ["LicenseRef-All-Rights-Reserved"] * 500
    ]
    actual = evaluate_on_texts(spark, find_licenses("text"), texts)
    assert names(actual) == [[]] * len(EDGE_CASE_TEXTS) + expected
    assert evaluate_on_texts(spark, find_licenses("text"), []) == []


def test_custom_templates_support_non_latin_text_and_first_wins_ties(spark):
    templates = [
        ("first", "Все права защищены законом"),
        ("second", "все права защищены законом"),
    ]
    actual = evaluate_on_texts(
        spark, find_licenses("text", templates), ["© ВСЕ ПРАВА ЗАЩИЩЕНЫ ЗАКОНОМ!"]
    )
    assert actual == [[{"license": "first", "start": 2, "end": 28, "coverage": 1.0}]]
    with pytest.raises(ValueError, match="too short"):
        find_licenses("text", [("tiny", "MIT")])


def test_query_matches_substring_search_on_sample(spark, sample_tables):
    notices = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0-only": "This work is licensed under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "Released under the MIT License",
    }
    expected = [
        (doc_id, ",".join(name for name, notice in notices.items() if notice in text))
        for doc_id, text in load_sample_texts(sample_tables).items()
    ]
    matches_df = queries.license_matches(spark, sample_tables)
    assert_same_rows(matches_df.select("doc_id", "licenses"), expected)
