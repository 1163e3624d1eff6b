"""Score utilities: cleaning stored score vectors, above-mean filtering and top-k selection."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.functions.numeric import exceeds_mean, is_finite, quantize_score
from kgrank.plans.checkpoints import SizedFrame, materialize, measure
from kgrank.plans.joins import fits_broadcast, lookup
from kgrank.plans.ordering import tree_merge_top_k, top_k_per_group

TOP_K = 10_000

_FIELD_GROWTH = 8


def clean_scores(term_scores: DataFrame) -> DataFrame:
    """Drop non-finite scores and sum duplicates into one ``score`` per ``(run_no, term_id)``."""
    finite_scores = term_scores.filter(is_finite("score"))
    return finite_scores.groupBy("run_no", "term_id").agg(F.sum("score").alias("score"))


def to_score_matrix(term_scores: DataFrame) -> DataFrame:
    """Convert the finite stored scores to a matrix with one row per term and one column per run."""
    finite_scores = term_scores.filter(is_finite("score"))
    return finite_scores.select(
        F.col("term_id").alias("i"),
        F.col("run_no").alias("j"),
        F.col("score").alias("val"),
    )


def label_scores(term_scores: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(run_no, term, score)``, dropping ids that are missing from the dictionary."""
    scores = clean_scores(term_scores)
    labelled = lookup(scores, measure(dictionary), ["term_id"], keys_from=term_scores)
    return labelled.select("run_no", "term", "score")


def get_latest_scores(term_scores: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Return ``(term, score)`` for the run with the highest ``run_no``."""
    latest_run_no = term_scores.select(F.coalesce(F.max("run_no"), F.lit(0))).first()[0]
    scores = clean_scores(term_scores.filter(F.col("run_no") == latest_run_no))
    return (
        scores.join(dictionary, "term_id")
        .groupBy("term")
        .agg(F.sum("score").alias("score"))
    )


def checkpoint_with_mean(scores: DataFrame) -> tuple[DataFrame, float]:
    """Checkpoint scored rows and return them with their mean ``score`` (0 for empty input)."""
    checkpoint = materialize(scores, mean=_mean_score())
    return checkpoint.rows, checkpoint.metrics["mean"] or 0.0


def filter_above_mean(scores: DataFrame) -> tuple[DataFrame, float]:
    """Return the rows that score strictly above the mean, along with the mean."""
    df, mean = checkpoint_with_mean(scores)
    return df.filter(exceeds_mean(F.col("score"), F.lit(mean))), mean


def filter_above_mean_with_stats(
    scores: DataFrame, is_stored: bool = False
) -> tuple[SizedFrame, float]:
    """Filter like ``filter_above_mean``, adding size statistics for planning the label join.

    The filtered rows are measured only if the full input is too large to broadcast. With
    ``is_stored``, the scores are read in place instead of being checkpointed.
    """
    sized_scores = (measure if is_stored else materialize)(scores, mean=_mean_score())
    mean = sized_scores.metrics["mean"] or 0.0
    filtered = sized_scores.rows.filter(exceeds_mean(F.col("score"), F.lit(mean)))
    return (
        sized_scores.with_rows(filtered)
        if fits_broadcast(sized_scores)
        else measure(filtered)
    ), mean


def filter_above_group_mean(scores: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Add each group's ``mean_score`` and keep the rows that score strictly above it."""
    df = materialize(scores).rows
    means = materialize(df.groupBy(*group_by).agg(_mean_score().alias("mean_score")))
    return lookup(df, means, group_by).filter(
        exceeds_mean(F.col("score"), F.col("mean_score"))
    )


def order_by_score_desc(*tie_breakers: str) -> list[Column | str]:
    """Return sort keys for descending score, treating floating-point summation noise as a tie."""
    return [quantize_score("score").desc(), *tie_breakers]


def materialize_top_k(
    scores: DataFrame, tie_breakers: Sequence[str], k: int = TOP_K
) -> SizedFrame:
    """Materialize the sorted top ``k`` rows. The ``cut`` metric is their lowest quantized score."""
    keyed = scores.select("*", quantize_score("score").alias("_key"))
    top_rows = tree_merge_top_k(
        keyed, [], [F.desc("_key"), *tie_breakers], k, cut=F.min("_key")
    )
    return top_rows.project(*scores.columns)


def top(scores: DataFrame, tie_breakers: Sequence[str], k: int = TOP_K) -> DataFrame:
    """Return the top ``k`` rows, sorted by descending score."""
    return materialize_top_k(scores, tie_breakers, k).rows


def top_k_with_ties(scores: SizedFrame, k: int) -> SizedFrame:
    """Keep the top ``k`` rows including ties, so no labels are needed for tie-breaking."""
    if scores.count <= k:
        return scores
    cutoff = materialize_top_k(scores.rows.select("score"), [], k).metrics["cut"]
    return materialize(scores.rows.filter(quantize_score("score") >= cutoff))


def top_k_labelled(
    scores: SizedFrame,
    add_labels: Callable[[SizedFrame], DataFrame],
    tie_breakers: Sequence[str],
    k: int = TOP_K,
) -> DataFrame:
    """Return the sorted top ``k`` rows that ``add_labels`` keeps, labelling as few as possible.

    Labels are needed to break ties, but they are long and some ids may have none. Only the
    top-scoring candidates are labelled, and the candidate set grows until ``k`` labelled rows are
    found or the input is exhausted.
    """
    n_candidates = 2 * k
    while True:
        candidates = top_k_with_ties(scores, n_candidates)
        top_rows = materialize_top_k(add_labels(candidates), tie_breakers, k)
        if top_rows.count == k or candidates.count == scores.count:
            return top_rows.rows
        n_candidates = _FIELD_GROWTH * candidates.count


def top_k_per_run(
    scores: DataFrame, k: int = TOP_K, by_label: bool = False
) -> DataFrame:
    """Return ``(run_no, place, term, score)`` for the top ``k`` terms of each run.

    With ``by_label``, rank by ``term`` in descending order and ignore the score.
    """
    sort_keys = [F.desc("term")] if by_label else [F.desc("score"), "term"]
    return top_k_per_group(scores, ["run_no"], sort_keys, k).select(
        "run_no", "place", "term", "score"
    )


def _mean_score() -> Column:
    """Return the mean score, clamped because rounding can put it below the minimum score."""
    return F.greatest(F.avg("score"), F.min("score"))
