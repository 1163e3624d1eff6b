"""Schemas of the Parquet tables in a data folder, and the RDF vocabulary of their graph."""

from __future__ import annotations

from kgrank.functions.terms import Vocabulary

MATRIX_SCHEMA = "i bigint, j bigint, val double"

SCHEMAS = {
    "triples": "s string, p string, o string, dataset string",
    "nt_lines": "file_name string, line_no bigint, line string",
    "triple_changes": (
        "change_id bigint, op string, s string, p string, o string, "
        "changed_at timestamp, published_at timestamp"
    ),
    "export_lines": "folder string, line string",
    "term_dictionary": "term_id bigint, term string",
    "term_scores": "term_id bigint, run_no int, score double",
    "matrix_a": MATRIX_SCHEMA,
    "matrix_b": MATRIX_SCHEMA,
    "dense_rows": "i bigint, vals array<double>",
    "fact_ratings": (
        "rating_id bigint, s string, p string, o string, "
        "rater_id bigint, grade int, held_out boolean"
    ),
    "topic_terms": "topic string, term string, weight double",
}

VOCABULARY = Vocabulary.under("http://vocab.example/")
