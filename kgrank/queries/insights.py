"""Queries that summarise a graph using its ranking, or evaluate the ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kgrank.analysis import classes, evaluation, summaries
from kgrank.analysis.search import index_keywords, rank_paths
from kgrank.operators.graph import build_graph
from kgrank.operators.pagerank import rank_by_pagerank
from kgrank.operators.walk import rank_by_walk
from kgrank.plans.checkpoints import allocate_scratch_dir
from kgrank.queries import shared_sql as sql
from kgrank.session import run_concurrently
from kgrank.sources.scores import read_per_dataset, write_per_dataset
from kgrank.sources.tables import SCHEMAS, VOCABULARY

# Predicate path from a work to its creator's country of birth.
_BIRTH_COUNTRY_PATH = {
    "creator": "<http://vocab.example/creator>",
    "birthplace": "<http://vocab.example/birthPlace>",
    "country": "<http://vocab.example/country>",
}


def salient_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write triples scoring above the mean, partitioned by source dataset, and read them back.

    Returns ``(s, p, o, dataset)``: one row per selected triple and source dataset.
    """
    source_triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    triples = source_triples
    output_dir = allocate_scratch_dir(spark, "salient")
    graph_triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    ranking = rank_by_walk(build_graph(graph_triples))
    write_per_dataset(summaries.select_above_mean_triples(ranking, triples), output_dir)
    return read_per_dataset(spark, output_dir)


SALIENT_FACTS_SQL = f"""
WITH RECURSIVE {sql.WALK}
SELECT DISTINCT s, p, o, dataset FROM statements JOIN walk_facts USING (s, p, o)
WHERE {sql.IS_SALIENT}"""


def entity_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the five highest-scoring triples for each subject.

    Returns ``(s, p, o, place, score)``: ``place`` is the 1-based rank within the subject.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    ranking = rank_by_walk(build_graph(triples, keep_text=True))
    return summaries.best_facts_per_subject(ranking)


TOP_FACTS_PER_SUBJECT_SQL = f"""
WITH RECURSIVE {sql.WALK}
SELECT s, p, o,
       row_number() OVER (PARTITION BY s ORDER BY {sql.round_score("score")} DESC, p, o)::INT AS place,
       score
FROM walk_facts QUALIFY place <= 5"""


def coverage_subgraph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the smallest set of triples that accounts for half of the total score.

    Returns ``(s, p, o, score, covered)``: ``covered`` is the cumulative fraction of the total
    score, in descending score order.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    ranking = rank_by_walk(build_graph(triples, keep_text=True))
    return summaries.select_triples_by_coverage(ranking.triples())


COVERING_FACTS_SQL = f"""
WITH RECURSIVE {sql.WALK}
SELECT s, p, o, score, held / total AS covered
FROM (SELECT *, sum(score) OVER (ORDER BY {sql.round_score("score")} DESC, s, p, o) AS held,
             sum(score) OVER () AS total FROM walk_facts)
WHERE held - score < total / 2"""


def schema_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate triple counts and scores by subject class, predicate and object class.

    Returns ``(subject_class, p, object_class, n_triples, total_score)``: each term is assigned to
    its class with the fewest members, or to null if it has no class.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    term_classes = classes.assign_most_specific_class(triples, VOCABULARY)
    graph_triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    ranking = rank_by_walk(build_graph(graph_triples))
    return summaries.summarize_schema(ranking, term_classes)


CLASS_LINKS_SQL = f"""
WITH RECURSIVE {sql.WALK},
narrowest AS (
    SELECT s AS term, o AS class_term
    FROM (SELECT *, count(*) OVER (PARTITION BY o) AS n FROM facts WHERE p = '{VOCABULARY.type}')
    QUALIFY row_number() OVER (PARTITION BY s ORDER BY n, o) = 1)
SELECT a.class_term AS subject_class, p, b.class_term AS object_class, count(*) AS n_triples,
       sum(score) AS total_score
FROM walk_facts LEFT JOIN narrowest a ON a.term = s LEFT JOIN narrowest b ON b.term = o
GROUP BY ALL"""


def sample_triples_by_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a deterministic, score-weighted sample of about 10% of the triples.

    Returns ``(s, p, o, probability)``: weighting each sampled triple by its inverse probability
    gives unbiased totals.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    ranking = rank_by_walk(build_graph(triples, keep_text=True))
    mean_score = ranking.total / max(1, ranking.graph.n_triples)
    return summaries.sample_by_score(ranking.triples(), mean_score)


def predicate_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate triple scores and count salient triples for each predicate.

    Returns ``(p, n_triples, total_score, max_score, n_salient)``: salient triples score above the
    graph's mean.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    ranking = rank_by_walk(build_graph(triples))
    return summaries.aggregate_by_predicate(ranking)


PREDICATE_IMPORTANCE_SQL = f"""
WITH RECURSIVE {sql.WALK}
SELECT p, count(*) AS n_triples, sum(score) AS total_score, max(score) AS max_score,
       count(*) FILTER ({sql.IS_SALIENT}) AS n_salient
FROM walk_facts GROUP BY p"""


def explain_term_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the three predicates that contribute most to each term's score.

    Returns ``(term, place, p, received)``: ``received`` is the score that the predicate's triples
    propagate to the term.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    ranking = rank_by_walk(build_graph(triples, keep_text=True))
    return summaries.explain_terms(ranking)


SCORE_SOURCES_SQL = f"""
WITH RECURSIVE {sql.WALK},
sources AS (
    SELECT term, p, sum(score) / 3 AS received
    FROM (SELECT unnest([s, p, o]) AS term, p, score FROM walk_facts) GROUP BY ALL)
SELECT term, row_number() OVER best_first::INT AS place, p, received FROM sources
WINDOW best_first AS (PARTITION BY term ORDER BY {sql.round_score("received")} DESC, p)
QUALIFY place <= 3"""


def dataset_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute the merged graph's triple scores to their source datasets.

    Returns ``(dataset, n_rows, credit, fraction, sole_credit)``: ``sole_credit`` comes from triples
    that are unique to the dataset.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    graph_triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    ranking = rank_by_walk(build_graph(graph_triples))
    return summaries.attribute_scores_to_datasets(ranking, triples)


DATASET_CREDIT_SQL = f"""
WITH RECURSIVE {sql.WALK},
suppliers AS (SELECT s, p, o, count(*) AS n FROM (SELECT DISTINCT * FROM statements) GROUP BY ALL)
SELECT dataset, count(*) AS n_rows, sum(score / copies) AS credit,
       sum(score / copies) / sum(sum(score / copies)) OVER () AS fraction,
       sum(if(n = 1, score / copies, 0)) AS sole_credit
FROM statements JOIN walk_facts USING (s, p, o) JOIN suppliers USING (s, p, o) GROUP BY dataset"""


def compare_rankers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how closely the cheaper random walk ranking agrees with PageRank.

    Returns ``(n_terms, spearman, n_common_top)``: the term count, the rank correlation, and the
    number of terms in the top 10,000 of both rankings.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    graph = build_graph(triples)
    walk_ranking = rank_by_walk(graph)
    rankings = run_concurrently(
        spark, lambda: walk_ranking, lambda: rank_by_pagerank(graph)
    )
    return evaluation.compare_rankings(*(ranking.terms() for ranking in rankings))


RANKER_AGREEMENT_SQL = f"""
WITH RECURSIVE {sql.WALK}, {sql.PAGERANK},
paired AS (
    SELECT term, {sql.round_score("walk.score")} AS a, {sql.round_score("pagerank.score")} AS b
    FROM terms JOIN walk USING (node) JOIN pagerank USING (node)),
ranked AS (
    SELECT rank() OVER (ORDER BY a) + (count(*) OVER (PARTITION BY a) - 1) / 2 AS rank_a,
           rank() OVER (ORDER BY b) + (count(*) OVER (PARTITION BY b) - 1) / 2 AS rank_b,
           greatest(row_number() OVER (ORDER BY a DESC, term),
                    row_number() OVER (ORDER BY b DESC, term)) AS worse_place
    FROM paired)
SELECT count(*) AS n_terms, nullif(corr(rank_a, rank_b), 'nan'::DOUBLE) AS spearman,
       count(*) FILTER (worse_place <= 10000) AS n_common_top
FROM ranked"""


def rating_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the triple ranking against human ratings for each subject.

    Returns ``(s, n_agree, n_disagree, n_tied)``: concordant, discordant and tied counts over the
    subject's pairs of triples with different grades.
    """
    ratings = spark.read.schema(SCHEMAS["fact_ratings"]).parquet(
        f"{data_dir}/fact_ratings.parquet"
    )
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    ranking = rank_by_walk(build_graph(triples))
    return evaluation.compute_rating_agreement(ranking, ratings)


RATING_AGREEMENT_SQL = f"""
WITH RECURSIVE {sql.WALK},
graded AS (
    SELECT s, p, o, {sql.round_score("score")} AS rank_key, sum(grade)::DOUBLE / count(*) AS grade
    FROM walk_facts JOIN fact_ratings USING (s, p, o) WHERE grade IS NOT NULL GROUP BY 1, 2, 3, 4)
SELECT a.s, count(*) FILTER (a.rank_key > b.rank_key) AS n_agree,
       count(*) FILTER (a.rank_key < b.rank_key) AS n_disagree,
       count(*) FILTER (a.rank_key = b.rank_key) AS n_tied
FROM graded a JOIN graded b ON a.s = b.s AND a.grade > b.grade GROUP BY a.s"""


def keyword_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an inverted index of the words in all literals, with top-scoring subjects first.

    Returns ``(word, s, n_facts, score)``: the count and total score of a subject's triples that
    contain the word.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    return index_keywords(triples, allocate_scratch_dir(spark, "index"))


KEYWORD_POSTINGS_SQL = rf"""
WITH RECURSIVE {sql.WALK},
literals AS (
    SELECT *, regexp_replace(regexp_extract(o, '(?s)^"(.*)"', 1), '(?s)\\.', ' ', 'g') AS text
    FROM walk_facts),
mentions AS (
    SELECT DISTINCT s, p, o, score,
           lower(unnest(regexp_extract_all(text, '[\pL\pM\pN]+'))) AS word
    FROM literals)
SELECT word, s, count(*) AS n_facts, sum(score) AS score FROM mentions GROUP BY ALL"""


def rank_pattern_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match works to their creator's country of birth and rank the matches by score.

    Returns ``(work, creator, birthplace, country, score, place)``: ``score`` is the geometric mean
    of the three triple scores, and ``place`` is the 1-based rank within the country.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    ranking = rank_by_walk(build_graph(triples, keep_text=True))
    return rank_paths(ranking.triples(), "work", _BIRTH_COUNTRY_PATH)


WORKS_BY_COUNTRY_SQL = f"""
WITH RECURSIVE {sql.WALK},
answers AS (
    SELECT a.s AS work, b.s AS creator, c.s AS birthplace, c.o AS country,
           cbrt(a.score * b.score * c.score) AS score
    FROM walk_facts a JOIN walk_facts b ON a.o = b.s JOIN walk_facts c ON b.o = c.s
    WHERE a.p = '{_BIRTH_COUNTRY_PATH["creator"]}'
      AND b.p = '{_BIRTH_COUNTRY_PATH["birthplace"]}'
      AND c.p = '{_BIRTH_COUNTRY_PATH["country"]}')
SELECT *, row_number() OVER (
    PARTITION BY country ORDER BY {sql.round_score("score")} DESC, work, creator, birthplace) AS place
FROM answers"""
