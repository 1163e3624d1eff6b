"""Evaluate rankings against each other and against ratings, and validate imported graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgrank.functions.numeric import quantize_score
from kgrank.functions.terms import POSITION_IDS, POSITIONS
from kgrank.operators.graph import TripleGraph
from kgrank.operators.matrix_graph import paired_cells
from kgrank.operators.ranking import Ranking
from kgrank.operators.scores import TOP_K, top
from kgrank.plans.checkpoints import SizedFrame, materialize
from kgrank.plans.joins import with_join_hint, lookup
from kgrank.plans.ordering import add_row_numbers, running_totals
from kgrank.session import run_concurrently
from kgrank.sources.exports import TextExport


def compare_rankings(first: DataFrame, second: DataFrame, k: int = TOP_K) -> DataFrame:
    """Compare two ``(term, score)`` DataFrames on the terms they have in common.

    Returns one row: ``n_terms``; ``spearman``, the rank correlation using average ranks for ties,
    null if either side has zero variance; and ``n_common_top``, the size of the top-``k`` overlap.
    """
    left = first.select("term", F.col("score").alias("x"))
    right = second.select("term", F.col("score").alias("y"))
    joined = left.join(right, "term")
    keyed = materialize(
        joined.select(
            "*", quantize_score("x").alias("a"), quantize_score("y").alias("b")
        )
    ).rows
    top_a, top_b = (
        top(keyed.select("term", F.col(c).alias("score")), ["term"], k) for c in "xy"
    )
    ranks_a, ranks_b, n_common_top = run_concurrently(
        keyed.sparkSession,
        lambda: _average_ranks(keyed, "a"),
        lambda: _average_ranks(keyed, "b"),
        top_a.select("term").intersect(top_b.select("term")).count,
    )
    ranked = lookup(
        lookup(keyed, ranks_a, ["a"], keys_from=keyed), ranks_b, ["b"], keys_from=keyed
    )
    stddev_product = F.sqrt(F.var_pop("a_rank") * F.var_pop("b_rank"))
    return ranked.select(
        F.count("*").alias("n_terms"),
        F.try_divide(F.covar_pop("a_rank", "b_rank"), stddev_product).alias("spearman"),
        F.lit(n_common_top).cast("long").alias("n_common_top"),
    )


def _average_ranks(df: DataFrame, column: str) -> SizedFrame:
    value_counts = df.groupBy(column).agg(F.count("*").alias("n"))
    cumulative = running_totals(value_counts, [], [column], last="n")
    return materialize(
        cumulative.select(
            column, (F.col("last") - (F.col("n") - 1) / 2).alias(f"{column}_rank")
        )
    )


def compute_rating_agreement(
    ranking: Ranking[TripleGraph], ratings: DataFrame
) -> DataFrame:
    """Count concordant, discordant and tied pairs of differently graded triples per subject.

    A triple's grade is the mean of its ratings. Returns ``(s, n_agree, n_disagree, n_tied)``.
    """
    ratings_by_triple = ratings.filter(F.col("grade").isNotNull()).groupBy(*POSITIONS)
    grades = materialize(
        ratings_by_triple.agg((F.sum("grade") / F.count("*")).alias("grade"))
    )
    encoded_grades = ranking.graph.encode_known(grades.rows).select(
        "s", "grade", *POSITION_IDS
    )
    scored = ranking.encoded_triples().select(*POSITION_IDS, "score")
    joined = scored.join(
        with_join_hint(materialize(encoded_grades)), list(POSITION_IDS)
    )
    return count_concordant_pairs(
        joined.select("s", "grade", quantize_score("score").alias("score")), "s"
    )


def count_concordant_pairs(df: DataFrame, group_col: str) -> DataFrame:
    """Count concordant, discordant and tied pairs per group without a self-join.

    Only pairs with different ``grade`` values are counted. Grades are indexed in ascending order.
    Two indices have exactly one most significant differing bit, which is 1 for the higher grade.
    For each bit, rows sharing the higher-order bits are therefore counted cumulatively in ``score``
    order, which covers each pair exactly once. The cost is ``O(n log g)`` for ``n`` rows and ``g``
    grades.
    """
    counts = materialize(
        df.groupBy(group_col, "grade", "score").agg(F.count("*").alias("n"))
    ).rows
    grades = add_row_numbers(
        counts.select("grade").distinct(), "number", order_by=["grade"]
    )
    highest_bit = max(1, grades.count - 1).bit_length() - 1

    partition_cols = [group_col, "bit", "prefix"]
    bit_counts = (
        lookup(counts, grades, ["grade"], keys_from=counts)
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(highest_bit))).alias("bit"))
        .select(
            "*",
            F.call_function("shiftright", F.col("number"), F.col("bit") + 1).alias(
                "prefix"
            ),
            F.getbit("number", "bit").alias("side"),
        )
        .groupBy(*partition_cols, "score")
        .agg(
            F.sum(F.col("n") * F.col("side")).alias("better"),
            F.sum(F.col("n") * (1 - F.col("side"))).alias("worse"),
        )
    )
    cumulative = running_totals(
        bit_counts, partition_cols, ["score"], worse_so_far="worse"
    )
    pair_counts = cumulative.groupBy(group_col).agg(
        F.sum(F.col("better") * (F.col("worse_so_far") - F.col("worse"))).alias(
            "n_agree"
        ),
        F.sum(
            F.col("better") * (F.col("worse_so_far_total") - F.col("worse_so_far"))
        ).alias("n_disagree"),
        F.sum(F.col("better") * F.col("worse")).alias("n_tied"),
    )
    return pair_counts.filter(
        F.col("n_agree") + F.col("n_disagree") + F.col("n_tied") > 0
    )


def find_invalid_ids(export: TextExport, tolerance: float = 1e-6) -> DataFrame:
    """Return ``(kind, id, row_sum, n_unmirrored, n_labels)`` for every invalid triple or term id.

    An id is valid if its matrix row sums to one, every cell in that row has a transposed
    counterpart in the other matrix, and it has exactly one label.
    """
    cells = paired_cells(export.w, export.f).select(
        F.stack(
            F.lit(2),
            F.lit("triple"),
            "triple_id",
            "w",
            "f",
            F.lit("term"),
            "term_id",
            "f",
            "w",
        ).alias("kind", "id", "val", "mirror")
    )
    labels = export.triples.select(F.lit("triple").alias("kind"), "id", "label").union(
        export.terms.select(F.lit("term").alias("kind"), "id", "label")
    )
    return (
        cells.unionByName(labels.distinct(), allowMissingColumns=True)
        .groupBy("kind", "id")
        .agg(
            F.coalesce(F.sum("val"), F.lit(0)).alias("row_sum"),
            F.count_if(F.col("val").isNotNull() & F.col("mirror").isNull()).alias(
                "n_unmirrored"
            ),
            F.count("label").alias("n_labels"),
        )
        .filter(
            (F.abs(F.col("row_sum") - 1) > float(tolerance))
            | (F.col("n_unmirrored") > 0)
            | (F.col("n_labels") != 1)
        )
    )
