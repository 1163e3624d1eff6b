"""Queries on score vectors imported from an external ranker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kgrank.analysis import classes, statistics, summaries
from kgrank.operators.graph import build_graph
from kgrank.operators.scores import (
    filter_above_group_mean,
    get_latest_scores,
    label_scores,
    top_k_per_run,
    clean_scores,
)
from kgrank.queries import shared_sql as sql
from kgrank.sources.tables import SCHEMAS, VOCABULARY


def scores_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the terms that score above their run's mean.

    Returns ``(run_no, term, score, mean_score)``: the mean includes only terms present in the term
    dictionary.
    """
    raw_scores = spark.read.schema(SCHEMAS["term_scores"]).parquet(
        f"{data_dir}/term_scores.parquet"
    )
    terms = spark.read.schema(SCHEMAS["term_dictionary"]).parquet(
        f"{data_dir}/term_dictionary.parquet"
    )
    scores = label_scores(raw_scores, terms)
    return filter_above_group_mean(scores, ["run_no"])


SCORES_ABOVE_MEAN_SQL = f"""
WITH {sql.STORED_SCORES}
SELECT *, avg(score) OVER (PARTITION BY run_no) AS mean_score FROM named
QUALIFY score - mean_score > 1e-12 * abs(mean_score)"""


def top_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 10,000 highest-scoring terms of each run.

    Returns ``(run_no, place, term, score)``: ties are broken by term in ascending order.
    """
    raw_scores = spark.read.schema(SCHEMAS["term_scores"]).parquet(
        f"{data_dir}/term_scores.parquet"
    )
    terms = spark.read.schema(SCHEMAS["term_dictionary"]).parquet(
        f"{data_dir}/term_dictionary.parquet"
    )
    scores = label_scores(raw_scores, terms)
    return top_k_per_run(scores)


TOP_SCORES_SQL = f"""
WITH {sql.STORED_SCORES}
SELECT run_no, row_number() OVER (PARTITION BY run_no ORDER BY score DESC, term)::INT AS place,
       term, score
FROM named QUALIFY place <= 10000"""


def score_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each run's score concentration, to estimate how much a top-k list covers.

    Returns ``(run_no, n_terms, mean_score, gini, top_share)``: only positive scores are included,
    and ``top_share`` is the top 1% of terms' fraction of the total score.
    """
    raw_scores = spark.read.schema(SCHEMAS["term_scores"]).parquet(
        f"{data_dir}/term_scores.parquet"
    )
    return statistics.compute_score_concentration(clean_scores(raw_scores))


CONCENTRATION_SQL = f"""
WITH {sql.STORED_SCORES}
SELECT run_no, n AS n_terms, avg(score) AS mean_score,
       sum((2 * k - n - 1) * score) / sum(score) / n AS gini,
       sum(score) FILTER (100 * (n - k) < n) / sum(score) AS top_share
FROM (SELECT *, row_number() OVER (PARTITION BY run_no ORDER BY score) AS k,
             count(*) OVER (PARTITION BY run_no) AS n FROM vectors WHERE score > 0)
GROUP BY run_no, n"""


def spread_scores_to_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate the latest run's term scores to triples, without iterating.

    Returns ``(s, p, o, score)``: one row per distinct triple. Terms without a score contribute 0.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    graph = build_graph(triples, keep_text=True)
    raw_scores = spark.read.schema(SCHEMAS["term_scores"]).parquet(
        f"{data_dir}/term_scores.parquet"
    )
    terms = spark.read.schema(SCHEMAS["term_dictionary"]).parquet(
        f"{data_dir}/term_dictionary.parquet"
    )
    scores = get_latest_scores(raw_scores, terms)
    return summaries.score_triples_from_terms(graph, scores)


SPREAD_SCORES_SQL = f"""
WITH {sql.STATEMENTS}, {sql.STORED_SCORES}, {sql.weights("statements")}
SELECT s, p, o, sum(f * coalesce(score, 0)) AS score FROM weights LEFT JOIN latest USING (term)
GROUP BY s, p, o"""


def top_terms_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ten highest-scoring members of each class.

    Returns ``(class_term, term, place, score)``: direct members only, ranked by the latest run's
    scores.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    raw_scores = spark.read.schema(SCHEMAS["term_scores"]).parquet(
        f"{data_dir}/term_scores.parquet"
    )
    terms = spark.read.schema(SCHEMAS["term_dictionary"]).parquet(
        f"{data_dir}/term_dictionary.parquet"
    )
    scores = get_latest_scores(raw_scores, terms)
    return classes.top_members_per_class(triples, scores, vocabulary=VOCABULARY)


TOP_MEMBERS_SQL = f"""
WITH {sql.STATEMENTS}, {sql.STORED_SCORES}
SELECT class_term, term,
       row_number() OVER (PARTITION BY class_term ORDER BY score DESC, term)::INT AS place, score
FROM (SELECT DISTINCT s AS term, o AS class_term FROM statements WHERE p = '{VOCABULARY.type}')
JOIN latest USING (term) QUALIFY place <= 10"""


def label_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate terms for each label by score and compute entity linking priors.

    Returns ``(label, term, score, prior, place)``: ``prior`` is the candidate's fraction of the
    label's total score.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    raw_scores = spark.read.schema(SCHEMAS["term_scores"]).parquet(
        f"{data_dir}/term_scores.parquet"
    )
    terms = spark.read.schema(SCHEMAS["term_dictionary"]).parquet(
        f"{data_dir}/term_dictionary.parquet"
    )
    scores = get_latest_scores(raw_scores, terms)
    return classes.compute_label_priors(triples, scores, VOCABULARY)


LABEL_PRIORS_SQL = f"""
WITH {sql.STATEMENTS}, {sql.STORED_SCORES},
candidates AS (
    SELECT DISTINCT o AS label, s AS term, coalesce(score, 0) AS score
    FROM statements LEFT JOIN latest ON latest.term = s WHERE p = '{VOCABULARY.label}')
SELECT *, score / nullif(sum(score) OVER (PARTITION BY label), 0) AS prior,
       row_number() OVER (PARTITION BY label ORDER BY score DESC, term) AS place
FROM candidates"""


def curation_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List high-scoring resources that are missing a class or label, to prioritise curation.

    Returns ``(term, score, n_statements, has_class, has_label)``: only resources scoring above the
    latest run's mean are included.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    raw_scores = spark.read.schema(SCHEMAS["term_scores"]).parquet(
        f"{data_dir}/term_scores.parquet"
    )
    terms = spark.read.schema(SCHEMAS["term_dictionary"]).parquet(
        f"{data_dir}/term_dictionary.parquet"
    )
    scores = get_latest_scores(raw_scores, terms)
    return classes.find_curation_gaps(triples, scores, VOCABULARY)


CURATION_GAPS_SQL = f"""
WITH {sql.STATEMENTS}, {sql.STORED_SCORES}
SELECT term, score, count(s) AS n_statements,
       count(*) FILTER (p = '{VOCABULARY.type}') > 0 AS has_class,
       count(*) FILTER (p = '{VOCABULARY.label}') > 0 AS has_label
FROM latest LEFT JOIN statements ON s = term
WHERE term IN (SELECT unnest([s, o]) FROM statements) AND term[1] <> '"'
  AND score > (SELECT favg(score) + 1e-12 * abs(favg(score)) FROM latest)
GROUP BY term, score HAVING NOT (has_class AND has_label)"""


def class_importance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up member scores through the class hierarchy.

    Returns ``(class_term, n_direct, n_members, total_score)``: a member is counted once per class,
    even if it reaches the class through multiple paths.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    raw_scores = spark.read.schema(SCHEMAS["term_scores"]).parquet(
        f"{data_dir}/term_scores.parquet"
    )
    terms = spark.read.schema(SCHEMAS["term_dictionary"]).parquet(
        f"{data_dir}/term_dictionary.parquet"
    )
    scores = get_latest_scores(raw_scores, terms)
    return classes.roll_up_class_scores(triples, scores, VOCABULARY)


CLASS_TOTALS_SQL = f"""
WITH RECURSIVE {sql.STATEMENTS}, {sql.STORED_SCORES},
members (term, class_term, is_direct) AS (
    SELECT s, o, true FROM statements WHERE p = '{VOCABULARY.type}'
    UNION
    SELECT term, o, false FROM members JOIN statements ON s = class_term
    WHERE p = '{VOCABULARY.subclass_of}')
SELECT class_term, count(*) FILTER (is_direct) AS n_direct, count(*) AS n_members,
       sum(coalesce(score, 0)) AS total_score
FROM (SELECT term, class_term, bool_or(is_direct) AS is_direct FROM members GROUP BY ALL)
LEFT JOIN latest USING (term) GROUP BY class_term"""
