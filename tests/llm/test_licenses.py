"""Test license detection against a brute-force search and on edited license notices."""

import random
import re
from collections import Counter
from itertools import product
from pathlib import Path

import pytest

from kgrank.llm import licenses
from kgrank.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_TEMPLATES,
    LicenseTemplate,
    read_templates,
)
from kgrank.llm.licenses import (
    MatchConfig,
    find_license_spans,
    license_labels,
    summarize_licenses,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    apply_random_edits,
    read_sample_rows,
)

SYSTEM_LICENSES = Path("/usr/share/common-licenses")
PHRASES = {
    "cc-by": "cc by",
    "gpl": "general public license",
    "reserved": "all rights reserved",
}


def expected_base_columns(doc_id, text):
    words = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, label)
        for label, phrase in PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    start_range = min(starts, default=None), max(starts, default=None)
    return doc_id, len(words), len(matches), *start_range, ",".join(labels)


def make_shuffled_phrase_rows():
    rng = random.Random(0)
    words = "CC cc BY by General public LICENSE lİcense all Rights reserved é".split()
    parts = [*words, *PHRASES.values()]
    separators = [" ", " ", "-", "_\n", "\u00a0", ""]
    texts = (
        "".join(rng.choice(parts) + rng.choice(separators) for _ in range(25))
        for _ in range(200)
    )
    return [*enumerate(texts, start=100), (99, f"cc by {LONG_TEXT} cc by cc by")]


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS + make_shuffled_phrase_rows(), []], ids=["odd", "empty"]
)
def test_finds_all_base_phrase_occurrences(documents, rows, either_size):
    actual = summarize_licenses(find_license_spans(documents(rows))).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        expected_base_columns(*row) for row in rows
    )


def test_edited_notice_matches_as_one_span_across_nearby_diagonals(documents):
    # A synthetic notice and deliberately corrupted copies of it.
    notice = [f"term{i}" for i in range(30)]
    texts = [
        ["intro", *notice],
        [*notice[:10], "two", "more", *notice[10:20], *notice[21:]],
        notice[:15],
        [*notice[:15], *["filler"] * 50, *notice[15:]],
        notice + notice,
    ]
    docs = documents(enumerate(map(" ".join, texts)))
    span_rows = find_license_spans(
        docs, [LicenseTemplate("made-up", " ".join(notice))]
    ).collect()
    spans = {
        row.doc_id: [(s.first_word, s.last_word, s.score) for s in row.spans]
        for row in span_rows
    }
    assert spans == {
        0: [(1, 30, 1.0)],
        1: [(0, 30, 29 / 31)],
        2: [],
        3: [],
        4: [(0, 29, 1.0), (30, 59, 1.0)],
    }


def test_notice_labels_extend_base_labels(documents):
    expected = {
        "Licensed under CC BY-NC 4.0.": ("cc-by", "cc-by,cc-by-nc", 1.0),
        "Released under the MIT License. All rights reserved": (
            "reserved",
            "mit,reserved",
            1.0,
        ),
        "Licensed under the Apache License, Version 2.0": ("", "apache-2.0", 1.0),
        "The general public may license all of its rights": ("", "", 0.0),
    }
    summary_df = summarize_licenses(find_license_spans(documents(enumerate(expected))))
    assert [row[5:] for row in summary_df.orderBy("doc_id").collect()] == list(
        expected.values()
    )


def collect_labels(docs, *templates):
    summary_df = summarize_licenses(find_license_spans(docs, *templates))
    return [row.labels for row in summary_df.orderBy("doc_id").collect()]


def test_prefers_most_specific_license_and_ignores_spurious_ngram_matches(documents):
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met"
    )
    expected = {
        bsd + " conditions are met" * 3: "bsd",
        " conditions are met" * 5000 + f" {bsd}": "bsd",
        " ".join(reversed(re.findall(r"(?:\w+\W*){3}", bsd))): "",
        "Creative Commons Attribution-NoDerivatives 4.0 International": "cc-by-nd",
        "CC BY-NC-SA 4.0": "cc-by,cc-by-nc-sa",
        "CC BY-SA or CC BY-NC-ND": "cc-by,cc-by-nc-nd,cc-by-sa",
        "// SPDX-License-Identifier: MIT": "mit",
        "# SPDX-License-Identifier: LGPL-2.1-or-later": "lgpl",
        "GNU General Public License, Version 3, 29 June 2007. Art: CC BY-NC": "cc-by,cc-by-nc,gpl",
    }
    assert collect_labels(documents(enumerate(expected))) == list(expected.values())


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="this system has no license texts"
)
def test_full_license_text_is_not_misclassified_as_licenses_it_mentions(
    documents, tmp_path
):
    expected = {
        "Apache-2.0": "apache-2.0",
        "Artistic": "artistic",
        "BSD": "bsd,reserved",
        "CC0-1.0": "cc0",
        "GPL-2": "gpl",
        "GPL-3": "gpl",
        "LGPL-3": "gpl,lgpl",
        "MPL-2.0": "gpl,mpl",
    }
    texts = {name: (SYSTEM_LICENSES / name).read_text() for name in expected}
    assert collect_labels(documents(enumerate(texts.values()))) == list(
        expected.values()
    )

    for name in ("GPL-3", "MPL-2.0"):
        (tmp_path / f"{name}.txt").write_text(texts[name])
    # Deliberately corrupted for the test.
    corrupted_gpl = " ".join(
        apply_random_edits(random.Random(0), texts["GPL-3"].split(), 100)
    )
    templates = [*BASE_PHRASES, *LICENSE_TEMPLATES, *read_templates(str(tmp_path))]
    actual = collect_labels(
        documents(enumerate([corrupted_gpl, texts["MPL-2.0"]])), templates
    )
    assert actual == ["gpl,gpl-3", "gpl,mpl-2.0"]


def min_edit_distance(notice, words):
    """Return the minimum edit distance between a notice and any span of a text.

    Words only count as equal when they are part of a matching trigram.
    """
    matching_positions = {
        (i + offset, j + offset)
        for i, j in product(range(len(notice) - 2), range(len(words) - 2))
        if notice[i : i + 3] == words[j : j + 3]
        for offset in range(3)
    }
    costs = [0] * (len(words) + 1)
    for i in range(len(notice)):
        prev_costs, costs = costs, [i + 1]
        for j in range(len(words)):
            costs.append(
                min(
                    prev_costs[j] + ((i, j) not in matching_positions),
                    prev_costs[j + 1] + 1,
                    costs[j] + 1,
                )
            )
    return min(costs)


def test_span_edit_distance_matches_full_alignment(documents):
    # A synthetic notice with repeated words and deliberately corrupted copies of it.
    rng = random.Random(3)
    notice = rng.choices("abcde", k=40)
    texts = [
        rng.choices("abcde", k=n % 13)
        + apply_random_edits(rng, notice, n % 17)
        + notice[-(n % 9) :]
        for n in range(150)
    ]
    docs = documents(enumerate(map(" ".join, texts)))
    spans_df = find_license_spans(
        docs, [LicenseTemplate("made-up", " ".join(notice))]
    ).orderBy("doc_id")
    distances = [min_edit_distance(notice, text) for text in texts]
    min_edits = [
        min((span.edits for span in row.spans), default=None)
        for row in spans_df.collect()
    ]
    assert min_edits == [distance if distance <= 10 else None for distance in distances]
    assert {0, 10, None} <= set(min_edits)


def test_ngram_matching_avoids_python_udfs_and_shuffles(spark, small_tables):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    matches_df = licenses._find_ngram_matches(docs, LICENSE_TEMPLATES, MatchConfig())
    plan = matches_df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|hashpartitioning", plan)


def test_rejects_template_without_words(documents):
    with pytest.raises(ValueError, match="no words"):
        find_license_spans(documents([]), [LicenseTemplate("blank", "...")])


def test_query_finds_base_phrases_in_sample_data(spark, medium_tables):
    sample_rows = read_sample_rows(medium_tables, "documents", "doc_id", "text")
    actual = license_labels(spark, medium_tables).collect()
    assert Counter(row[:6] for row in actual) == Counter(
        expected_base_columns(*row) for row in sample_rows
    )
