"""Synthetic test data and pure-Python reference implementations of the text operators."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence
from itertools import combinations

import pyarrow.parquet as pq

CONFLICTING_COLUMN_NAMES = (
    *(
        "row_key",
        "text_hash",
        "node",
        "root",
        "content",
        "kept",
        "score",
        "n",
        "lot",
        "bucket",
    ),
    *(
        "record",
        "words",
        "word",
        "hash",
        "label",
        "host",
        "rule",
        "ids",
        "piece",
        "a.b",
    ),
)

LONG_TEXT = " ".join(f"w{i % 9973}x{i % 7}" for i in range(60_000))

# Nulls, blanks, ties, duplicate rows and ids, unusual characters and one very long text.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n"),
    (4, "One two three"),
    (5, "one  TWO\vthree"),
    (6, "One two three"),
    (6, "One two three"),
    (6, "Another text under the same id, with enough words"),
    (None, "A text that has no id at all"),
    (None, "A text that has no id at all"),
    (None, None),
    (-7, "ÉCOLE\u00a0école \u212a İ 世界 🙂 \x00 \x1c end"),
    (8, "12345 !!! 67"),
    (2**62, LONG_TEXT),
]


def random_words(rng: random.Random, n_words: int, vocabulary: int = 5000) -> list[str]:
    """Sample ``n_words`` words from a synthetic vocabulary of the given size."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n_words)]


def apply_random_edits(
    rng: random.Random, words: Sequence[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with up to ``n_edits`` substitutions, insertions or deletions."""
    words = list(words)
    for _ in range(n_edits):
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = random_words(rng, rng.randrange(2))
    return words


def read_sample_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample Parquet table as tuples, without Spark."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def tokenize(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on ASCII whitespace."""
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowered)


def shingles_of(text: str | None, width: int = 5) -> set[tuple[str, ...]]:
    """Return the distinct ``width``-word shingles. A shorter, non-blank text is one shingle."""
    words = tokenize(text)
    starts = range(max(1, len(words) - width + 1)) if words else []
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(
    texts: Sequence[str | None], width: int = 5, percent: int = 80
) -> list[int]:
    """Cluster by all-pairs Jaccard similarity, labelling each component with its lowest index."""
    shingle_sets, labels = [shingles_of(text, width) for text in texts], list(
        range(len(texts))
    )
    for a, b in combinations(range(len(texts)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            min_label, max_label = sorted((labels[a], labels[b]))
            labels = [min_label if label == max_label else label for label in labels]
    return labels
