"""Ranked keyword and path search over scored triples ``(s, p, o, score)``."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.analysis import blockwise
from kgrank.functions.terms import is_literal
from kgrank.operators.graph import build_graph
from kgrank.operators.ranking import DEFAULT_SETTINGS, Ranking, RankSettings
from kgrank.operators.scores import order_by_score_desc
from kgrank.operators.walk import rank_by_walk
from kgrank.plans.checkpoints import measure, stage, temporary_checkpoints
from kgrank.plans.joins import balanced_join
from kgrank.plans.ordering import running_totals
from kgrank.session import get_shuffle_partitions
from kgrank.sources.files import publishing

# Approximate maximum size of a range partition of postings, so that sorting it does not spill.
_RANGE_BYTES = 128 * 2**20


def keyword_postings(facts: DataFrame | Ranking) -> DataFrame:
    """Return ``(word, s, n_facts, score)`` for every word in the literals of every subject.

    A word is a lowercased sequence of letters, marks and numbers within a literal's outer quotes.
    Escape sequences act as delimiters. A triple counts once per word, even if the word is repeated.

    For a block-partitioned ranking, only the words of very large subjects are shuffled, and the
    postings are checkpointed.
    """
    if blocks := blockwise.get_scored_blocks(facts):
        sums = stage(blockwise.sum_scores_by_word(blocks, _words)).rows
        merged_partials = (
            sums.filter("is_part")
            .groupBy("word", "s")
            .agg(F.sum("n_facts"), F.sum("score"))
        )
        return sums.filter(~F.col("is_part")).drop("is_part").union(merged_partials)
    word = F.explode(_words(F.col("o"))).alias("word")
    literals = blockwise.to_scored_triples_df(facts).filter(is_literal("o"))
    occurrences = literals.select(word, "s", "score").groupBy("word", "s")
    return occurrences.agg(F.count("*").alias("n_facts"), F.sum("score").alias("score"))


def rank_paths(facts: DataFrame, start: str, hops: Mapping[str, str]) -> DataFrame:
    """Find all paths that follow a sequence of predicates, and rank them per end term.

    ``start`` is the column name for a path's first term, and ``hops`` maps each subsequent column
    name to the predicate that leads to it. A path's ``score`` is the geometric mean of its triple
    scores. ``place`` is its 1-based rank, with ties broken by the terms in ascending order.
    """
    hop_triples = stage(
        facts.filter(F.col("p").isin(*hops.values())).select("s", "p", "o", "score")
    ).rows
    path_cols, paths = [start, *hops], None
    for source, (target, predicate) in reversed(list(zip(path_cols, hops.items()))):
        edges = (
            hop_triples.filter(F.col("p") == predicate)
            .drop("p")
            .toDF(source, target, f"_{target}")
        )
        paths = edges if paths is None else balanced_join(edges, stage(paths), [target])

    score = F.exp(sum(F.log(f"_{name}") for name in hops) / len(hops)).alias("score")
    order = order_by_score_desc(*path_cols[:-1])
    ranked = running_totals(
        paths.select(*path_cols, score), path_cols[-1:], order, place=F.lit(1)
    )
    return ranked.drop("place_total")


@temporary_checkpoints()
def index_keywords(
    triples: DataFrame, output: str, settings: RankSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Rank the triples, write an inverted index ``(word, s, n_facts, score)``, and read it back.

    Rows are globally sorted by word and then by descending score, across files in file name order.
    A single-word lookup therefore reads few row groups, while the postings of a very common word
    are still written by multiple tasks.
    """
    spark = triples.sparkSession
    with publishing(spark, output) as staging_path:
        ranking = rank_by_walk(build_graph(triples, keep_text=True), settings)
        postings = keyword_postings(ranking)
        order = ["word", *order_by_score_desc("s")]
        # Postings computed from blocks are already checkpointed.
        staged = (
            measure(postings)
            if blockwise.get_scored_blocks(ranking)
            else stage(postings)
        )
        min_partitions = math.ceil(staged.size_bytes / _RANGE_BYTES)
        partition_args = (
            [min_partitions] if min_partitions > get_shuffle_partitions(spark) else []
        )
        partitioned = staged.rows.repartitionByRange(*partition_args, *order)
        partitioned.sortWithinPartitions(*order).write.parquet(staging_path)
    return spark.read.schema(postings.schema).parquet(output)


def _words(literal: Column) -> Column:
    text = F.regexp_replace(
        F.regexp_extract(literal, '(?s)^"(.*)"', 1), r"(?s)\\.", " "
    )
    tokens = F.regexp_extract_all(text, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return F.array_distinct(F.transform(tokens, F.lower))
