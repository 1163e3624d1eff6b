"""Queries that score a graph's terms and triples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.operators import variations, walk
from kgrank.operators.changes import deciding_changes
from kgrank.operators.components import find_alias_groups, merge_aliases
from kgrank.operators.fixed_point import rank_to_limit
from kgrank.operators.graph import build_graph
from kgrank.operators.matrix_graph import import_graph
from kgrank.operators.pagerank import rank_by_pagerank, rank_nodes
from kgrank.operators.ranking import trace_to_dataframe
from kgrank.operators.variations import rank_per_group
from kgrank.plans.checkpoints import materialize, measure, allocate_scratch_dir
from kgrank.queries import shared_sql as sql
from kgrank.sources.exports import parse_export
from kgrank.sources.tables import SCHEMAS, VOCABULARY


def rank_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every term, including predicates and literals, using the damped random walk.

    Returns ``(term, score, normalized)``: ``normalized`` is the term's fraction of the total score.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    ranking = walk.rank_by_walk(build_graph(triples))
    return ranking.terms(normalized=True)


TERM_SCORES_SQL = f"""
WITH RECURSIVE {sql.WALK}
SELECT term, score, score / sum(score) OVER () AS normalized FROM walk_terms"""


def important_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the terms whose random walk score is above the mean.

    Returns ``(term, score)``: the result is empty if all terms tie.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    ranking = walk.rank_by_walk(build_graph(triples))
    salient_terms, _ = ranking.salient_terms()
    return salient_terms


IMPORTANT_TERMS_SQL = f"""
WITH RECURSIVE {sql.WALK}
SELECT term, score FROM walk_terms WHERE score > (SELECT favg(score) FROM walk) * (1 + 1e-12)"""


def rank_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every triple by propagating the random walk's term scores.

    Returns ``(s, p, o, score)``: one row per distinct triple. Triple scores and term scores sum to
    the same total.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    ranking = walk.rank_by_walk(build_graph(triples, keep_text=True))
    return ranking.triples().select("s", "p", "o", "score")


TRIPLE_SCORES_SQL = f"WITH RECURSIVE {sql.WALK} SELECT s, p, o, score FROM walk_facts"


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record per-iteration metrics of the random walk, for tolerance tuning and profiling.

    Returns ``(step, delta, total, converged, seconds)``: ``delta`` is the Euclidean distance
    between consecutive score vectors.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    ranking = walk.rank_by_walk(build_graph(triples))
    return trace_to_dataframe(spark, ranking.trace)


def pagerank_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every term using PageRank on the bipartite graph of triples and terms.

    Returns ``(term, score)``: scores are not normalised.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    return rank_by_pagerank(build_graph(triples)).terms()


PAGERANK_TERMS_SQL = f"""
WITH RECURSIVE {sql.GRAPH}, {sql.PAGERANK}
SELECT term, score FROM pagerank JOIN terms USING (node)"""


def pagerank_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each triple's PageRank node score and the score propagated from its terms.

    Returns ``(s, p, o, node_score, score)``: one row per distinct triple. ``score`` is derived from
    the final term scores.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    graph = build_graph(triples, keep_text=True)
    return (
        rank_by_pagerank(graph)
        .triple_nodes()
        .select("s", "p", "o", "node_score", "score")
    )


PAGERANK_TRIPLES_SQL = f"""
WITH RECURSIVE {sql.GRAPH}, {sql.PAGERANK},
spread AS (
    SELECT fact, sum(share * score) AS score FROM slots JOIN pagerank USING (node) GROUP BY 1)
SELECT s, p, o, pagerank.score AS node_score, spread.score
FROM facts JOIN spread USING (fact) JOIN pagerank ON node = -fact"""


def pagerank_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank on the text export's merged matrix, with triples and terms as nodes.

    Returns ``(kind, id, score)``: one row per node referenced by a matrix entry, labelled or not.
    """
    lines = spark.read.schema(SCHEMAS["export_lines"]).parquet(
        f"{data_dir}/export_lines.parquet"
    )
    export = parse_export(lines)
    nodes, _ = rank_nodes(
        import_graph(export.w, export.f, export.terms, export.triples)
    )
    return nodes.drop("degree")


NODE_SCORES_SQL = f"""
WITH RECURSIVE {sql.RANKED_EXPORT}
SELECT if(node < 0, 'triple', 'term') AS kind, if(node < 0, -1 - node, node) AS id, score
FROM pagerank"""


def power_iteration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run damped power iteration on the weighted adjacency matrix ``matrix_a``.

    Returns ``(i, score, iterations)``: one row per index that occurs in a positive entry. Matrix
    rows are first normalised to sum to 1.
    """
    matrix_a = spark.read.schema(SCHEMAS["matrix_a"]).parquet(
        f"{data_dir}/matrix_a.parquet"
    )
    return walk.power_iteration(matrix_a)


_MATRIX_WALK = sql.iteration_ctes(
    "walk",
    """SELECT 0, node, 1 / count(*) OVER (), 0.15::DOUBLE / count(*) OVER (), 0.85::DOUBLE
       FROM (SELECT DISTINCT unnest([i, j]) AS node FROM kept)""",
    "SELECT i, j, val / sum(val) OVER (PARTITION BY i) FROM kept",
)

LINK_MATRIX_SCORES_SQL = f"""
WITH RECURSIVE kept AS (
    SELECT i, j, sum(val) AS val FROM matrix_a
    WHERE i IS NOT NULL AND j IS NOT NULL AND isfinite(val)
    GROUP BY ALL HAVING sum(val) > 0), {_MATRIX_WALK}
SELECT node AS i, score, k AS iterations FROM walk"""


def rank_terms_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the random walk's stationary distribution, to a relative error of 1e-5 per term.

    Returns ``(term, score)``: scores sum to 1 and are independent of the initial values.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    graph = build_graph(triples)
    return rank_to_limit(graph).require_converged().terms()


def damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the graph with four damping factors to measure sensitivity to damping.

    Returns ``(damping_pct, term, score, iterations)``: convergence is checked per damping factor.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    graph = build_graph(triples)
    scores = variations.sweep_damping(graph, [0.5, 0.7, 0.85, 0.95])
    damping_pct = F.rint(F.col("damping") * 100).cast("int").alias("damping_pct")
    return scores.select(damping_pct, "term", "score", "iterations")


SCORES_PER_DAMPING_SQL = f"""
WITH RECURSIVE {sql.STATEMENTS},
{sql.graph_ctes("SELECT unnest([50, 70, 85, 95]) AS g, s, p, o FROM statements")}, {sql.walk("g / 100")}
SELECT g AS damping_pct, term, score, k AS iterations FROM walk_terms"""


def rank_each_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each dataset as a separate graph in a single run.

    Returns ``(dataset, term, score, iterations)``: rows with a null dataset form their own graph.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    return rank_per_group(triples, "dataset")


SCORES_PER_DATASET_SQL = f"""
WITH RECURSIVE {sql.STATEMENTS},
numbered AS (SELECT dense_rank() OVER (ORDER BY dataset) AS g, * FROM statements),
{sql.graph_ctes("FROM numbered")}, {sql.walk()}
SELECT dataset, term, score, k AS iterations
FROM walk_terms JOIN (SELECT DISTINCT g, dataset FROM numbered) USING (g)"""


def topic_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all terms per topic, using a random walk that restarts at the topic's seed terms.

    Returns ``(topic, term, score)``: each topic's scores sum to 1, and unreachable terms score 0.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    graph = build_graph(triples)
    topic_terms = spark.read.schema(SCHEMAS["topic_terms"]).parquet(
        f"{data_dir}/topic_terms.parquet"
    )
    return variations.rank_topics(graph, topic_terms)


_TOPIC_WALK = sql.iteration_ctes(
    "walk",
    """SELECT g, node, coalesce(b, 0), 0.15 * coalesce(b, 0), 0.85::DOUBLE
       FROM terms LEFT JOIN seeds USING (g, term)""",
    "SELECT * FROM moves",
)

SCORES_PER_TOPIC_SQL = f"""
WITH RECURSIVE {sql.STATEMENTS},
seeds AS (
    SELECT topic AS g, term, sum(weight) / sum(sum(weight)) OVER (PARTITION BY topic) AS b
    FROM topic_terms
    WHERE isfinite(weight) AND weight > 0 AND term IN (SELECT unnest([s, p, o]) FROM statements)
    GROUP BY topic, term),
{sql.graph_ctes("SELECT unnest((SELECT list(DISTINCT g) FROM seeds)) AS g, s, p, o FROM statements")},
{_TOPIC_WALK}
SELECT g AS topic, term, score FROM walk JOIN terms USING (g, node)"""


def duplicate_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each term's score before and after deduplicating the triples.

    Returns ``(term, score_all, score_distinct, ratio)``: a ratio above 1 means that duplicates
    inflate the term's score.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    return variations.compare_duplicate_effect(triples)


DUPLICATE_EFFECT_SQL = f"""
WITH RECURSIVE {sql.STATEMENTS},
sides AS (
    SELECT 0 AS g, s, p, o FROM statements UNION ALL SELECT DISTINCT 1, s, p, o FROM statements),
{sql.graph_ctes("FROM sides")}, {sql.walk()}
SELECT term, max(score) FILTER (g = 0) AS score_all, max(score) FILTER (g = 1) AS score_distinct,
       score_all / score_distinct AS ratio
FROM walk_terms GROUP BY term"""


def rank_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each term's score before and after applying the change feed.

    Returns ``(term, old_score, new_score, ratio)``: a score is null if the term is missing from
    that version of the graph.
    """
    triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    changes = spark.read.schema(SCHEMAS["triple_changes"]).parquet(
        f"{data_dir}/triple_changes.parquet"
    )
    return variations.compute_rank_drift(
        triples, materialize(deciding_changes(changes))
    )


SCORE_DRIFT_SQL = f"""
WITH RECURSIVE {sql.CHANGED_TRIPLES},
{sql.graph_ctes("SELECT 0 AS g, s, p, o FROM statements UNION ALL SELECT 1, s, p, o FROM changed")},
{sql.walk()}
SELECT term, max(score) FILTER (g = 0) AS old_score, max(score) FILTER (g = 1) AS new_score,
       new_score / old_score AS ratio
FROM walk_terms GROUP BY term"""


def merge_aliases_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alias table, then merge aliases and rank so that each entity has one score.

    Returns ``(term, score, n_names)``: the smallest term in an alias group is its canonical term.
    """
    source_triples = spark.read.schema(SCHEMAS["triples"]).parquet(
        f"{data_dir}/triples.parquet"
    )
    triples = source_triples
    output_dir = allocate_scratch_dir(spark, "aliases")
    alias_groups = find_alias_groups(triples, VOCABULARY)
    alias_groups.write.parquet(output_dir)
    aliases = measure(spark.read.schema(alias_groups.schema).parquet(output_dir))
    scores = walk.rank_by_walk(
        build_graph(merge_aliases(triples, aliases, VOCABULARY))
    ).terms()
    group_sizes = aliases.rows.filter(F.col("alias") == F.col("term")).drop("alias")
    return scores.join(group_sizes, "term", "left").fillna({"n_names": 1})
