"""Test the conversation trie against a brute-force list of all prefixes. All turns are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from kgrank.llm import prefix_trie
from kgrank.llm.documents import SCHEMAS
from kgrank.llm.prefix_trie import build_trie, describe_nodes
from tests.comparing import assert_rows
from tests.llm.corpus import LONG_TEXT
from tests.llm.trees import digest, expected_trie_rows

TURNS_SCHEMA = SCHEMAS["conversations"]


def test_trie_matches_hand_computed_example(documents):
    hello = ("user", "héllo")
    hi = ("assistant", "hi")
    bye = ("assistant", "bye")
    rows = [(10, 0, *hello), (10, 1, *hi), (9, 0, *hello), (9, 5, *hi)]
    rows += [(3, 0, *hello), (3, 1, *bye)]
    trie = build_trie(
        documents(rows, TURNS_SCHEMA),
        documents([(7,), (9,), (None,)], "conv_id bigint"),
    )
    expected = [
        (3, 0, None, 4, 1, 2, 12, digest("7")),
        (3, 1, 3, 3, 2, 2, 12, digest("")),
        (3, 2, 3, 1, 0, 1, 0, digest("3")),
        (9, 2, 3, 2, 0, 1, 2, digest("9,10")),
    ]
    assert_rows(describe_nodes(trie), expected)
    terminal_nodes = dict(trie.endings.collect())
    assert terminal_nodes[9] == terminal_nodes[10] != terminal_nodes[3]


@pytest.mark.parametrize("band_height", [3, 64])
def test_branching_conversations_spanning_multiple_bands(
    documents, as_if_huge, monkeypatch, band_height
):
    monkeypatch.setattr(prefix_trie, "_BANDS_PER_STRETCH", 2)
    rng = random.Random(band_height)
    conversations = {0: [("user", "a")] * 27}
    for conv_id in rng.sample(range(-20_000, 20_000), 120):
        base_turns = rng.choice(list(conversations.values()))
        suffix = [
            (rng.choice("ua"), "x" * rng.randrange(3))
            for _ in range(rng.choice([0, 1, 9]))
        ]
        conversations[conv_id] = (
            base_turns[: rng.randint(1, len(base_turns) + 3)] + suffix
        )
    rows = [
        (c, 2 * n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    rng.shuffle(rows)
    trie = build_trie(documents(rows, TURNS_SCHEMA), band_height=band_height)
    assert_rows(describe_nodes(trie), expected_trie_rows(conversations))


def test_handles_edge_case_rows(documents):
    rows = [
        *[
            (1, 0, None, None),
            (1, None, "user", "first"),
            (2, -1, "user", "first"),
            (2, 4, "", ""),
        ],
        *[
            (3, 0, "user", "again"),
            (3, 0, "user", "again"),
            (None, 0, "user", "nobody's"),
        ],
        *[(4, 0, "ab", "c"), (5, 0, "a", "bc")],
        *[
            (6, 0, "user", LONG_TEXT),
            (7, 0, "user", LONG_TEXT),
            (8, 0, "user", LONG_TEXT + "🙂"),
        ],
    ]
    conversations = {
        **dict.fromkeys([1, 2], [("user", "first"), ("", "")]),
        3: [("user", "again")] * 2,
        **{conv_id: [(role, text)] for conv_id, _, role, text in rows[7:]},
    }
    conflicting_columns = dict.fromkeys(
        ["digest", "position", "size", "depth", "n_chars"], F.lit("clash")
    )
    turns = documents(rows, TURNS_SCHEMA).withColumns(conflicting_columns)
    assert_rows(describe_nodes(build_trie(turns)), expected_trie_rows(conversations))


def test_tied_turns_are_ordered_deterministically(documents):
    tied_turns = [("user", "x"), ("user", "y"), ("tool", "x")]
    rows = [(1, 0, *turn) for turn in tied_turns] + [
        (2, 0, *turn) for turn in reversed(tied_turns)
    ]
    nodes = build_trie(documents(rows, TURNS_SCHEMA)).nodes
    assert_rows(nodes.select("depth", "n_convs"), [(depth, 2) for depth in range(4)])


def test_empty_input_produces_no_nodes(documents):
    nodes = describe_nodes(build_trie(documents([], TURNS_SCHEMA)))
    assert nodes.count() == 0
    assert [dtype for _, dtype in nodes.dtypes] == ["bigint"] * 7 + ["string"]


def test_handles_skewed_conversation_and_node(spark):
    depth, n_copies = 5000, 20_000
    long_conv_df = spark.range(depth).select(
        F.lit(-1), "id", F.lit("user"), F.lit("go")
    )
    short_convs_df = spark.range(n_copies).select(
        "id", F.lit(0), F.lit("user"), F.lit("go")
    )
    turns = long_conv_df.union(short_convs_df).toDF("conv_id", "turn", "role", "text")
    shared_stats = (n_copies + 1, 1, 1, 2 * n_copies)
    expected = [
        (-1, 0, None, *shared_stats, digest("")),
        (-1, 1, -1, *shared_stats, digest(",".join(map(str, range(n_copies))))),
        *((-1, d, -1, 1, 1, 1, 0, digest("")) for d in range(2, depth)),
        (-1, depth, -1, 1, 0, 1, 0, digest("-1")),
    ]
    assert_rows(describe_nodes(build_trie(turns)), expected)
