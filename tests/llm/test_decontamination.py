"""Tests for benchmark contamination detection. All questions are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from kgrank.llm.decontamination import benchmark_leaks, canonicalize, find_contamination
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, random_words, read_sample_rows

ITEMS_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{0} walks {3} to the lake with {1}, and then {2} rides {4} back with {1}. "
    "How far did {2} travel in all?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format("Ann", "Bo", "Ann", "3 miles", "4 miles")
SHORT_QUESTION = "Name the capital of Zembla"


def test_replaces_numbers_names_and_units_with_placeholders():
    texts = canonicalize(
        pa.array(["The cat, “Zoë”, ran 1,200.5 km in two Hours. 7", "miles", ""])
    )
    assert texts.bounds.tolist() == [0, 10, 11, 11]
    assert " ".join(texts.spellings.take(texts.template).to_pylist()) == (
        "the cat <name> ran <number> <unit> in <number> <unit> <number> miles"
    )


def test_detects_verbatim_copies_and_consistent_variants(documents, table, either_size):
    verbatim = (1, False)
    variant = (1, True)
    clean = (None, False)
    expected = {
        ORIGINAL_QUESTION: verbatim,
        ORIGINAL_QUESTION.upper(): verbatim,
        ORIGINAL_QUESTION.lower().replace(" ", " \n").replace(",", " —"): verbatim,
        " ".join(ORIGINAL_QUESTION.split()[:14]): verbatim,
        ORIGINAL_QUESTION.replace("rides", "happily cycles"): verbatim,
        QUESTION_TEMPLATE.format("Kim", "Raj", "Kim", "12.5 km", "nine km"): variant,
        QUESTION_TEMPLATE.format("Kim", "Raj", "Lee", "12.5 km", "nine km"): clean,
        QUESTION_TEMPLATE.format("Kim", "Kim", "Kim", "12.5 km", "nine km"): clean,
        QUESTION_TEMPLATE.format("Kim", "Raj", "Kim", "12.5 km", "nine kg"): clean,
        " ".join(ORIGINAL_QUESTION.split()[:9]): clean,
        " ".join(reversed(ORIGINAL_QUESTION.split())): clean,
        SHORT_QUESTION: (2, False),
        "Name the capital of Peru": clean,
        "Yes": (3, False),
        " ".join(map(str, range(50, 90))): clean,
    }
    rng = random.Random(0)
    texts = [
        " ".join([*random_words(rng, 30), text, *random_words(rng, 30)])
        for text in expected
    ]
    items = [
        (1, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (3, "Yes"),
        (4, " ".join(map(str, range(20)))),
    ]
    result_df = find_contamination(
        documents(enumerate(texts)), table(items, ITEMS_SCHEMA)
    )
    rows = result_df.orderBy("doc_id").collect()
    assert (
        dict(zip(expected, ((row.item_id, row.reparameterised) for row in rows)))
        == expected
    )
    assert all(row.contaminated == (row.item_id is not None) for row in rows)
    assert (rows[0].matched_words, rows[0].coverage) == (
        len(ORIGINAL_QUESTION.split()),
        1.0,
    )


def test_detects_short_cjk_and_placeholder_heavy_items(documents, table):
    weights_template = "{0} has {3} {4}, {1} has 5 {4} and {2} has 7 {4}. {0} gives {1} 2 {4}. Who has most?"
    median_template = "Sort {} and give the median"
    items = [
        "Define photosynthetic phosphorylation.",
        "小明有3个苹果，吃了1个，还剩几个？",
        weights_template.format("Tom", "Ann", "Bob", 3, "kg"),
        median_template.format(" ".join(map(str, range(40)))),
        "Why?",
        "why",
        "?!",
    ]
    expected = {
        "Task: define photosynthetic phosphorylation now": (0, 3, False, 3),
        "第一题：小明有3个苹果,吃了1个,还剩几个?请回答": (1, 15, False, 15),
        "小明有12个苹果。吃了5个。还剩几个": (1, 15, True, 13),
        weights_template.format("Ida", "Max", "Eva", 11, "lb"): (2, 21, True, 8),
        median_template.format(" ".join(map(str, range(100, 140)))): (3, 45, True, 4),
        "Why? Define photosynthetic phosphorylation": (0, 3, False, 3),
        "but why not": (4, 1, False, 1),
        "小明有很多朋友?!": (None, 0, False, 0),
        " ".join(map(str, range(100, 3000))): (None, 0, False, 0),
    }
    result_df = find_contamination(
        documents(enumerate(expected)), table(enumerate(items), ITEMS_SCHEMA)
    )
    columns = ("item_id", "matched_words", "reparameterised", "fixed_words")
    assert (
        dict(zip(expected, result_df.orderBy("doc_id").select(*columns).collect()))
        == expected
    )


def find_matched_positions(text, item):
    """Return item positions matched at any offset. Both inputs are ``(template, word)`` lists."""
    width, positions = min(8, len(item)), set()
    for offset, verbatim in product(range(-len(item), len(text)), (0, 1)):
        aligned = set()
        for start in range(
            max(0, -offset), min(len(item), len(text) - offset) - width + 1
        ):
            window = range(start, start + width)
            has_slot = any(item[n][0] != item[n][1] for n in window)
            if (verbatim or has_slot) and all(
                item[n][verbatim] == text[n + offset][verbatim] for n in window
            ):
                aligned.update(window)
        slots = {
            (*item[n], text[n + offset][1]) for n in aligned if item[n][0] != item[n][1]
        }
        names = [new for kind, _, new in slots if kind == "<name>"]
        n_consistent = len({old for _, old, _ in slots}) - (
            len(names) - len(set(names))
        )
        n_fixed = sum(item[n][0] == item[n][1] for n in aligned)
        if verbatim or (n_fixed >= 4 and n_consistent >= 0.9 * len(slots)):
            positions |= aligned
    return positions


def test_random_rewrites_match_brute_force_reference(documents, table, as_if_huge):
    rng = random.Random(0)
    slot_values = {
        "<name>": [f"Name{c}" for c in "abcdefgh"],
        "<number>": list(map(str, range(8))),
    }

    def sample_tokens(length, slot_rate):
        kinds = (rng.choice(list(slot_values)) for _ in range(length))
        slots = ((kind, rng.choice(slot_values[kind])) for kind in kinds)
        return [
            s if rng.random() < slot_rate else (f"w{rng.randrange(9)}",) * 2
            for s in slots
        ]

    def rewrite(item):
        substitutions = {
            a: b
            for pool in slot_values.values()
            for a, b in zip(pool, rng.sample(pool, 8))
        }
        words = (
            item
            if rng.random() < 0.2
            else [(kind, substitutions.get(w, w)) for kind, w in item]
        )
        pos = rng.randrange(2 * len(words))
        perturbed = (
            words[:pos] + sample_tokens(rng.randrange(3), 0.8) + words[pos + 1 :]
        )
        return sample_tokens(5, 0.5) + perturbed + sample_tokens(5, 0.5)

    def to_rows(texts):
        return enumerate(" ".join(word for _, word in text) for text in texts)

    items = [
        sample_tokens(length, rate)
        for length in (3, 7, 9, 16, 30)
        for rate in (0.2, 0.6, 0.85)
    ]
    texts = [rewrite(item) for item in items for _ in range(8)]
    expected = []
    for text in texts:
        match_counts = [
            (len(find_matched_positions(text, item)), len(item)) for item in items
        ]
        coverages = [
            n / length for n, length in match_counts if n >= 13 or n / length >= 0.6
        ]
        expected.append((len(coverages), max(coverages, default=0.0)))
    result_df = find_contamination(
        documents(to_rows(texts)), table(to_rows(items), ITEMS_SCHEMA)
    )
    rows = result_df.orderBy("doc_id").collect()
    assert [(row.n_items, row.coverage) for row in rows] == expected
    assert sum(row.reparameterised for row in rows) > 20 < expected.count((0, 0.0))


def test_matches_do_not_span_document_boundaries(documents, table):
    words = ORIGINAL_QUESTION.split()
    docs_df = documents(
        enumerate(" ".join(words[n : n + 7]) for n in range(0, 28, 7))
    ).coalesce(1)
    results = find_contamination(
        docs_df, table([(1, ORIGINAL_QUESTION)], ITEMS_SCHEMA)
    ).collect()
    assert [row.contaminated for row in results] == [False] * 4


def test_edge_case_documents_and_items(documents):
    leaks = [
        (None, ORIGINAL_QUESTION),
        (6, f"{LONG_TEXT} {SHORT_QUESTION}"),
        (10, SHORT_QUESTION),
        (10, SHORT_QUESTION),
    ]
    items = [
        (None, ORIGINAL_QUESTION),
        (2, SHORT_QUESTION),
        (2, SHORT_QUESTION),
        (3, None),
        (4, ""),
    ]
    results = find_contamination(
        documents(EDGE_CASE_ROWS + leaks), documents(items, ITEMS_SCHEMA)
    ).collect()
    expected = [(doc_id, False, 0) for doc_id, _ in EDGE_CASE_ROWS] + [
        (doc_id, True, 1) for doc_id, _ in leaks
    ]
    assert Counter(row[:3] for row in results) == Counter(expected)


@pytest.mark.parametrize(
    "rows, items", [([], [(1, ORIGINAL_QUESTION)]), ([(1, ORIGINAL_QUESTION)], [])]
)
def test_empty_tables(documents, table, rows, items):
    results = find_contamination(documents(rows), table(items, ITEMS_SCHEMA)).collect()
    assert [row.contaminated for row in results] == [False] * len(rows)


def test_query_flags_only_documents_with_benchmark_ngram_overlap(spark, medium_tables):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(
            extract_ngrams(*row)
            for row in read_sample_rows(medium_tables, "benchmark", "text")
        )
    )
    doc_rows = read_sample_rows(medium_tables, "documents", "doc_id", "text")
    expected = {
        doc_id: bool(extract_ngrams(text) & benchmark_ngrams)
        for doc_id, text in doc_rows
    }
    assert any(expected.values())
    assert (
        dict(row[:2] for row in benchmark_leaks(spark, medium_tables).collect())
        == expected
    )
