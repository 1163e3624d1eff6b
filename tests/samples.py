"""Small test datasets. All terms, lines and ratings, including malformed ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta, timezone
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kgrank.sources.tables import SCHEMAS, VOCABULARY

TYPE, LABEL = VOCABULARY.type, VOCABULARY.label
SAME_AS = VOCABULARY.same_as
SUBCLASS_OF = VOCABULARY.subclass_of

TWO_TRIPLES = [("<urn:a>", "<urn:p>", '"x"'), ("<urn:a>", "<urn:q>", '"y"')]

SOCIAL_GRAPH_TRIPLES = [
    ("<a>", "<knows>", "<b>"),
    ("<a>", "<knows>", "<c>"),
    ("<b>", "<knows>", "<c>"),
    ("<c>", "<likes>", "<d>"),
    ("<d>", "<name>", '"D"'),
]


def random_triples(seed: int, n: int = 120) -> list[tuple[str, str, str]]:
    """Generate a random graph with hubs, duplicate triples and terms used in several positions."""
    rng = random.Random(seed)

    def random_term(n_terms: int) -> str:
        return f"<t{int(n_terms * rng.random() ** 3)}>"

    return [(random_term(n // 3), random_term(6), random_term(n)) for _ in range(n)]


def feed_timestamp(hours: float) -> datetime:
    """Return the timestamp the given number of hours after the start of the change feed."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


_TRIPLES = [
    *((*triple, "one") for triple in SOCIAL_GRAPH_TRIPLES),
    *[("<a>", "<knows>", "<b>", "two")] * 12,
    ("<a>", "<knows>", "<a>", None),
    ("<knows>", "<knows>", "<knows>", ""),
    ("<A>", "<name>", '"caf\N{LATIN SMALL LETTER E WITH ACUTE}"', "a/b c"),
    ("<A>", "<name>", '"cafe\N{COMBINING ACUTE ACCENT}"', "two"),
    ("<\U0001f600>", "<name>", '"\uffff, (x)"', "two"),
    ('"literal"', "<likes>", "", "two"),
    ("<b> ", "<likes>", '"line\nfeed"', None),
    ("_:n", "<name>", '"\\u0041"', "one"),
    (None, "<knows>", "<b>", "one"),
    ("<ghost>", None, "<b>", "only-broken"),
    ("<ghost>", SAME_AS, None, "one"),
    ("<a>", TYPE, "<Cat>", "one"),
    ("<a>", TYPE, "<Cat>", "two"),
    ("<a>", TYPE, "<Pet>", "one"),
    ("<b>", TYPE, "<Cat>", "one"),
    ("<c>", TYPE, "<Animal>", "one"),
    ("<Cat>", TYPE, "<Cat>", "one"),
    ("<Cat>", TYPE, "<Pet>", "one"),
    ("<Cat>", SUBCLASS_OF, "<Animal>", "one"),
    ("<Cat>", SUBCLASS_OF, "<Pet>", "one"),
    ("<Pet>", SUBCLASS_OF, "<Animal>", "one"),
    ("<Animal>", SUBCLASS_OF, "<Being>", "one"),
    ("<Being>", SUBCLASS_OF, "<Animal>", "one"),
    ("<a>", LABEL, '"Tom"@en', "one"),
    ("<b>", LABEL, '"Tom"@en', "one"),
    ("<A>", LABEL, '"Tom"@en', "one"),
    ("<A>", LABEL, '"Tom"@EN', "one"),
    ("<a>", SAME_AS, "<A>", "two"),
    ("_:n", SAME_AS, "<a>", "two"),
    ("<d>", SAME_AS, "<d>", "two"),
    ("<c>", SAME_AS, '"D"', "two"),
    ("<likes>", SAME_AS, "<knows>", "two"),
]

_LINES = [
    "# comment",
    "",
    " \t\r",
    *(" ".join(triple) + " ." for triple in SOCIAL_GRAPH_TRIPLES),
    "<a>\t<knows>  <b>.\r",
    r"<\u0061><knows><b>. # again",
    r'_:x.y <name> "t\tq\"b\\n\n\u000Az\q\uD800\U00110000" .',
    '<d> <name> "D"^^<http://www.w3.org/2001/XMLSchema#string> .',
    r'<sp\u0020ace> <name> "x . # y"@en-GB .',
    "<a> <knows> <b>",
    '"literal" <knows> <b> .',
    "<a> _:p <b> .",
]

_CHANGES = [
    (1, "delete", "<a>", "<knows>", "<b>", feed_timestamp(1), feed_timestamp(1)),
    (2, "add", "<a>", "<knows>", "<b>", feed_timestamp(1), feed_timestamp(2)),
    (2, "add", "<a>", "<knows>", "<b>", feed_timestamp(1), feed_timestamp(2)),
    (3, "delete", "<d>", "<name>", '"D"', feed_timestamp(5), feed_timestamp(5)),
    (4, "add", "<d>", "<name>", '"D"', feed_timestamp(2), feed_timestamp(90)),
    (5, "add", "<new>", "<knows>", "<new>", feed_timestamp(1.999), feed_timestamp(3)),
    (6, "delete", "<never>", "<knows>", "<a>", feed_timestamp(2), feed_timestamp(2)),
    (7, "delete", "_:n", "<name>", '"\\u0041"', feed_timestamp(7), feed_timestamp(7)),
    (8, "ADD", "<x>", "<knows>", "<a>", feed_timestamp(3), feed_timestamp(3)),
    (9, None, "<x>", "<knows>", "<a>", feed_timestamp(3), feed_timestamp(3)),
    (10, "add", "<x>", None, "<a>", feed_timestamp(3), feed_timestamp(3)),
    (11, "add", "<x>", "<knows>", "<a>", None, feed_timestamp(3)),
]

_EXPORT = {
    "matrices/w": "0,0,0.25 0,0,0.25 0,1,5e-1,extra 1,1,0.5 1,2,0.25 3,4,1 i,j,value 2,1 1,1,1e999",
    "matrices/f": "0,0,1.0 1,0,0.5 1,1,0.5 2,1,1 2,5,0 3,3,0.5 -1,0,1 0,0,NaN 1,,1",
    "entities/entities": "0,<a> 0,<a> 1,b,with,commas 2,y 2,x 3, 9,unused id,label 7",
    "entities/triples": "0,first 1,second 5,fifth 1234567890123456789,long",
}

EDGE_CASE_TABLES = {
    "triples": _TRIPLES,
    "nt_lines": [
        (f"{n % 3:03d} é.nt", n // 3 + 1, line) for n, line in enumerate(_LINES)
    ],
    "triple_changes": _CHANGES,
    "export_lines": [
        (part, line) for part in _EXPORT for line in ["", *_EXPORT[part].split()]
    ],
    "term_dictionary": [
        (1, "<a>"),
        (2, "<b>"),
        (5, "<c>"),
        (7, '"line\nfeed"'),
        (40, "<gone>"),
    ],
    "term_scores": [
        *[(1, 0, 0.1), (2, 0, 0.1), (5, 0, 0.1), (99, 0, 7.0)],
        *[(1, 2, nan), (2, 2, inf), (5, 2, None)],
        *[(1, 3, 0.5), (1, 3, 0.25), (2, 3, -1.0), (7, 3, 4.0)],
        *[
            (1, 6, 2.0),
            (1, 6, nan),
            (2, 6, 2.0),
            (5, 6, 0.0),
            (40, 6, 9.0),
            (99, 6, 1.0),
        ],
    ],
    "matrix_a": [
        *[
            (0, 0, 2.0),
            (0, 0, 2.0),
            (0, 1, -1.0),
            (1, 1, 3.0),
            (1, 1, -3.0),
            (2, 0, 0.0),
        ],
        *[
            (2, 1, 1e-300),
            (4, 2, 0.1),
            (5, 2, inf),
            (6, 0, nan),
            (None, 1, 1.0),
            (9, 9, None),
        ],
    ],
    "matrix_b": [
        (0, 0, 4.0),
        (0, 0, -2.0),
        (0, 3, 0.0),
        (1, 1, 0.0),
        (2, 0, 0.5),
        (8, None, 1.0),
    ],
    "dense_rows": [
        (7, [1.0, None, 0.0]),
        (-2, [2.0]),
        (10**12, [nan, inf]),
        (3, None),
        (4, []),
    ],
    "fact_ratings": [
        (1, "<a>", "<knows>", "<b>", 1, 3, False),
        (2, "<a>", "<knows>", "<b>", 1, 2, False),
        (3, "<a>", "<knows>", "<c>", 2, 0, False),
        (4, "<a>", "<knows>", "<a>", 2, 3, False),
        (5, "<a>", TYPE, "<Cat>", 2, None, False),
        (6, "<A>", "<name>", '"caf\N{LATIN SMALL LETTER E WITH ACUTE}"', 3, 1, True),
        (7, "<A>", "<name>", '"cafe\N{COMBINING ACUTE ACCENT}"', 3, 2, True),
        (8, "<unknown>", "<unseen>", '"z"', 3, 1, True),
    ],
    "topic_terms": [
        *[("cats", "<Cat>", 1.0), ("cats", "<Cat>", 1.0), ("cats", "<d>", 0.5)],
        *[
            ("cats", "<a>", -1.0),
            ("cats", "<b>", nan),
            ("cats", None, 1.0),
            ("cats", "<z>", 9.0),
        ],
        *[("names", "<name>", 3.0), ("names", "<c>", None), ("nothing", "<z>", 1.0)],
    ],
}


def to_arrow_table(rows: Iterable[Sequence], schema: str) -> pa.Table:
    """Convert rows to an Arrow table using a Spark DDL schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def write_tables(tables: Mapping[str, Iterable[Sequence]], data_dir: Path) -> str:
    """Write every input table to ``data_dir`` as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, ()), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)
