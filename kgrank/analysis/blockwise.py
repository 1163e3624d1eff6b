"""Reports computed block by block on a large ranking, to avoid shuffling its triples."""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.functions.numeric import TIE_DIGITS
from kgrank.functions.terms import POSITIONS
from kgrank.operators.blocks import BlockGraph, ScoredArrays
from kgrank.operators.ranking import Ranking
from kgrank.operators.walk import BlockRanking
from kgrank.plans.parcels import BATCH_ROWS, group_indices_by_block, take_strings

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Subjects with more literals than this are split across multiple rows.
_LITERALS_PER_ROW = 1024


def get_scored_blocks(scored: DataFrame | Ranking) -> BlockGraph | None:
    """Return the blocks of a block-partitioned ranking that retains term text, otherwise None."""
    return (
        scored.blocks
        if isinstance(scored, BlockRanking) and scored.blocks.layout
        else None
    )


def to_scored_triples_df(scored: DataFrame | Ranking) -> DataFrame:
    """Return the scored triples as a DataFrame."""
    return scored.triples() if isinstance(scored, Ranking) else scored


def top_predicates_per_term(blocks: BlockGraph, k: int) -> DataFrame:
    """Return ``(term, p, score, place)``: each term's top ``k`` predicates by contributed score."""
    schema = "term string, p string, score double, place int"
    return blocks.gather(
        _sum_by_term_and_predicate, partial(_merge_top_predicates, k=k), schema
    )


def top_triples_per_subject(blocks: BlockGraph, k: int) -> DataFrame:
    """Return ``(s, p, o, score, place)``: the ``k`` highest-scoring triples of each subject."""
    merge = partial(_top_k_per_term, tie_breakers=["p", "o"], k=k)
    schema = "term string, p string, o string, score double, place int"
    return blocks.gather(
        partial(_select_top_candidates, k=k), merge, schema
    ).withColumnRenamed("term", "s")


def sum_scores_by_word(
    blocks: BlockGraph, tokenize: Callable[[Column], Column]
) -> DataFrame:
    """Return ``(word, s, n_facts, score, is_part)`` for the words in each subject's literals.

    Rows flagged ``is_part`` are partial aggregates over a subset of the subject's triples and must
    be summed by the caller.
    """
    schema = "s string, is_part boolean, literals array<string>, scores array<double>"
    subjects = blocks.derive(_group_literals_by_subject, schema)
    tokenized = subjects.withColumn("words", F.transform("literals", tokenize)).drop(
        "literals"
    )
    schema = "word string, s string, n_facts bigint, score double, is_part boolean"
    return tokenized.mapInArrow(_sum_batches_by_word, schema)


def _group_literals_by_subject(triples: ScoredArrays) -> Iterator[pa.RecordBatch]:
    is_literal = pc.starts_with(triples["term"], '"').to_numpy(zero_copy_only=False)
    s, o, score = (
        triples[name][is_literal[triples["o"]]] for name in ("s", "o", "score")
    )
    is_partial = triples["is_spread"][s] | (np.bincount(s)[s] > _LITERALS_PER_ROW)
    starts = np.flatnonzero(_positions_within_groups(s) % _LITERALS_PER_ROW == 0)
    bounds = np.append(starts, len(s))
    for rows in group_indices_by_block(starts // BATCH_ROWS).values():
        row_starts = starts[rows]
        row_bounds = bounds[rows[0] : rows[-1] + 2]
        batch_slice = slice(row_bounds[0], row_bounds[-1])
        offsets = pa.array(row_bounds - row_bounds[0], pa.int32())
        yield pa.record_batch(
            {
                "s": take_strings(triples["term"], s[row_starts]),
                "is_part": is_partial[row_starts],
                "literals": pa.ListArray.from_arrays(
                    offsets, take_strings(triples["term"], o[batch_slice])
                ),
                "scores": pa.ListArray.from_arrays(
                    offsets, pa.array(score[batch_slice])
                ),
            }
        )


def _sum_batches_by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words_per_triple = batch["words"].flatten()
        triple_idx = pc.list_parent_indices(words_per_triple)
        occurrences = {
            "row": pc.list_parent_indices(batch["words"]).take(triple_idx),
            "word": words_per_triple.flatten(),
            "score": batch["scores"].flatten().take(triple_idx),
        }
        groups = pa.table(occurrences).group_by(["row", "word"], use_threads=False)
        for sums in groups.aggregate([("score", "count"), ("score", "sum")]).to_batches(
            BATCH_ROWS
        ):
            s, is_partial = (batch[name].take(sums["row"]) for name in ("s", "is_part"))
            totals = {"n_facts": sums["score_count"], "score": sums["score_sum"]}
            yield pa.record_batch(
                {"word": sums["word"], "s": s, **totals, "is_part": is_partial}
            )


def _select_top_candidates(triples: ScoredArrays, k: int) -> pa.Table:
    """Select the top ``k`` triples per subject within a block.

    Ties are broken on each term's sort rank, so text is only looked up for the selected triples.
    """
    ranks = {f"{name}_rank": triples["rank"][triples[name]] for name in ("p", "o")}
    columns = {
        "at": triples["s"],
        **{name: triples[name] for name in ("p", "o", "score")},
    }
    top_k = _top_k_per_term(pa.table(columns | ranks), list(ranks), k)
    text = {name: triples["term"].take(top_k[name].to_numpy()) for name in ("p", "o")}
    return pa.table({"at": top_k["at"], **text, "score": top_k["score"]})


def _sum_by_term_and_predicate(triples: ScoredArrays) -> pa.Table:
    n_terms = len(triples["id"])
    keys = [
        triples[name].astype(np.int64) * n_terms + triples["p"] for name in POSITIONS
    ]
    unique_keys, group_idx = np.unique(np.concatenate(keys), return_inverse=True)
    term_idx, predicate_idx = np.divmod(unique_keys, n_terms)
    sums = np.bincount(group_idx, np.tile(triples["score"], len(POSITIONS)))
    return pa.table(
        {"at": term_idx, "p": triples["term"].take(predicate_idx), "score": sums}
    )


def _merge_top_predicates(parts: pa.Table, k: int) -> pa.Table:
    sums = parts.group_by(["at", "p"], use_threads=False).aggregate([("score", "sum")])
    contributions = sums.select(["at", "p"]).append_column(
        "score", pc.divide(sums["score_sum"], 3.0)
    )
    return _top_k_per_term(contributions, ["p"], k)


def _top_k_per_term(rows: pa.Table, tie_breakers: list[str], k: int) -> pa.Table:
    """Return the top ``k`` rows per term, sorted as in ``order_by_score_desc``, with ``place``."""
    keyed = rows.append_column("key", pa.array(-_tie_keys(rows["score"].to_numpy())))
    order = pc.sort_indices(
        keyed, [(name, "ascending") for name in ("at", "key", *tie_breakers)]
    )
    ranks = _positions_within_groups(rows["at"].take(order).to_numpy())
    top_k = rows.take(order.to_numpy()[ranks < k])
    return top_k.append_column("place", pa.array(ranks[ranks < k] + 1, pa.int32()))


def _positions_within_groups(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)


def _tie_keys(scores: np.ndarray) -> np.ndarray:
    """Return sort keys that order non-negative random walk scores like ``quantize_score``."""
    magnitudes = np.maximum(scores, np.finfo(np.float64).tiny)
    exponents = np.floor(np.log10(magnitudes))
    mantissas = np.rint(magnitudes / 10.0**exponents * 10.0 ** (TIE_DIGITS - 1))
    return (exponents * (9 * 10 ** (TIE_DIGITS - 1)) + mantissas).astype(np.int64)
