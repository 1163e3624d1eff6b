"""Block-partitioned ranking iterations for large graphs, shuffling scores without their ids.

Triples are partitioned into blocks by subject. Each term has a master in one of the blocks that
reference it and a mirror in the others (Gonzalez et al., PowerGraph, 2012). In each iteration,
masters send their share (value divided by degree) to their mirrors, and mirrors return partial
sums. Sender and receiver agree on the order of values in a message, so no ids are needed. Terms
referenced by only one block are never shuffled.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kgrank.functions.terms import POSITION_IDS, POSITIONS
from kgrank.operators.graph import LINKS_PER_TRIPLE, Graph, TripleGraph
from kgrank.operators.layout import SPLITS_PER_BLOCK, build_cell_block_result
from kgrank.operators.propagation import create_iteration_session
from kgrank.plans.checkpoints import Checkpoint, SizedFrame, cache, materialize
from kgrank.plans.parcels import (
    BATCH_ROWS,
    Inbox,
    BlockResult,
    iter_batch_indices,
    delivered,
    map_blocks,
    kept,
    block_state_to_dataframe,
    pack_arrays,
    pack_rows,
    pack_values,
    group_indices_by_block,
    take_strings,
    unpack,
    unpack_values,
)
from kgrank.session import MIN_BLOCKED_LINKS, rebind_to_session, get_shuffle_partitions

# Pickle this module by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# States with more vectors than this are partitioned into smaller blocks.
_VECTORS_PER_LINK = 4

# A block's triples: ``s``, ``p`` and ``o`` index into ``id``, alongside ``copies`` and ``score``.
# If text is available, each term also has ``term``, ``rank`` and ``is_spread``, as in
# ``BlockLayout``.
ScoredArrays = Mapping[str, Any]


class Terms(NamedTuple):
    """A block's master terms. See ``Graph.inflow`` for the definition of ``inflow``."""

    id: np.ndarray
    degree: np.ndarray
    inflow: np.ndarray


class StepResult(NamedTuple):
    """A block's next ``state``, the values its terms propagate, and its partial ``sums``.

    ``state`` and ``sent`` are sequences of vectors aligned with the block's ``Terms``.
    """

    state: Sequence[np.ndarray]
    sent: Sequence[np.ndarray]
    sums: Sequence[float] = ()


def should_use_blocks(graph: Graph) -> bool:
    """Return whether the graph is a single triple table large enough to benefit from blocks."""
    if not isinstance(graph, TripleGraph) or graph.variants or graph.ids.by:
        return False
    if graph.layout:
        return True
    return LINKS_PER_TRIPLE * graph.n_triples > MIN_BLOCKED_LINKS.get(
        graph.triples.sparkSession
    )


class BlockGraph:
    """A block-partitioned graph with per-term state that is updated on each iteration."""

    def __init__(self, graph: TripleGraph, n_vectors: int = 1) -> None:
        self._graph = graph
        self._home = graph.triples.sparkSession
        self.layout = graph.layout if n_vectors <= _VECTORS_PER_LINK else None
        if self.layout:
            self.cells = self.layout.cells
            self._n = get_shuffle_partitions(self.cells.rows.sparkSession)
        else:
            n_links = (
                LINKS_PER_TRIPLE
                * graph.n_triples
                * math.ceil(n_vectors / _VECTORS_PER_LINK)
            )
            spark = create_iteration_session(self._home, n_links)
            self._n = get_shuffle_partitions(spark)
            partitioned = pack_rows(rebind_to_session(spark, self._dealt()))
            self.cells = map_blocks(
                partial(_index_terms, n_blocks=self._n), partitioned
            )
        assignments = map_blocks(
            partial(_assign_master_blocks, n_blocks=self._n), delivered(self.cells)
        )
        register = partial(_register_mirrors, n_blocks=self._n)
        registrations = map_blocks(
            register, kept(self.cells, "cells"), delivered(assignments)
        )
        self.routes = map_blocks(
            _route, kept(registrations, "mirrors"), delivered(registrations)
        )
        assignments.release()
        registrations.release()
        self._state: Checkpoint | None = None

    def start(
        self, init_fn: Callable[[Terms], StepResult], n_sums: int = 0
    ) -> list[float]:
        """Initialize the state and return its sums, aggregated across blocks."""

        def init_block(block: int, routes: bytes) -> BlockResult:
            routing = _RoutingTable(routes)
            return routing.outcome(init_fn(routing.terms))

        return self._replace(
            map_blocks(init_block, kept(self.routes, "routes"), n_sums=n_sums)
        )

    def start_from(
        self, init_fn: Callable[[Terms, np.ndarray], StepResult], *columns: Column
    ) -> None:
        """Initialize the state by evaluating named expressions over ``id`` for ``init_fn``."""

        def pack_master_ids(block: int, routes: bytes) -> BlockResult:
            ids = _RoutingTable(routes).terms.id
            return BlockResult(
                pack_arrays(block=np.full(len(ids), block, np.int32), id=ids), {}
            )

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for payload in (
                payload for batch in batches for payload in batch["kept"].to_pylist()
            ):
                yield from pa.table(unpack(payload)).to_batches(BATCH_ROWS)

        def init_block(
            block: int, routes: bytes, packed: list[bytes] | None
        ) -> BlockResult:
            routing = _RoutingTable(routes)
            values = np.empty((n_vectors, len(routing.own)))
            for part in map(unpack, packed or []):
                indices = np.searchsorted(routing.terms.id, part.pop("id"))
                values[:, indices] = list(part.values())
            return routing.outcome(init_fn(routing.terms, values))

        routes = kept(self.routes, "routes")
        n_vectors = len(columns)
        masters = map_blocks(pack_master_ids, routes)
        ids = masters.rows.select("kept").mapInArrow(
            unpack_batches, "block int, id bigint"
        )
        self._replace(
            map_blocks(init_block, routes, pack_rows(ids.select("*", *columns)))
        )
        masters.release()

    def advance(
        self,
        update_fn: Callable[[Terms, np.ndarray, np.ndarray], StepResult],
        n_sums: int = 0,
    ) -> list[float]:
        """Run one iteration, calling ``update_fn`` with the terms, state and incoming values."""

        def update_block(
            block: int, routes: bytes, state: bytes, sums: bytes, inbox: Inbox
        ) -> BlockResult:
            routing = _RoutingTable(routes)
            received = unpack_values(sums)
            for sender, payload in inbox.items():
                received[:, routing.mirrored[sender]] += unpack_values(payload)
            return routing.outcome(
                update_fn(routing.terms, _read_vectors(state, "state"), received / 3)
            )

        propagated = map_blocks(_propagate_values, *self._with_shares(self._state))
        inputs = *self._with_state(), kept(propagated, "sums"), delivered(propagated)
        totals = self._replace(map_blocks(update_block, *inputs, n_sums=n_sums))
        propagated.release()
        return totals

    def triple_squares(
        self, value_fn: Callable[[np.ndarray], np.ndarray], scale: float, shift: float
    ) -> float:
        """Return the sum of ``(shift + scale * score) ** 2`` over all triples.

        Triple scores are propagated from the term values that ``value_fn`` computes from the state.
        """

        def send_values(block: int, routes: bytes, state: bytes) -> BlockResult:
            return _RoutingTable(routes).outcome(
                StepResult([], [value_fn(_read_vectors(state, "state"))])
            )

        def sum_squares(
            block: int, cells: bytes, routes: bytes, state: bytes, inbox: Inbox
        ) -> BlockResult:
            (scores,) = _gather_triple_values(
                unpack(cells), _RoutingTable(routes), state, inbox
            )
            return BlockResult(b"", {}, [np.square(shift + scale * scores).sum()])

        shares = map_blocks(send_values, *self._with_state())
        squares = map_blocks(sum_squares, *self._with_shares(shares), n_sums=1)
        shares.release()
        squares.release()
        return squares.metrics["sum0"]

    def terms(self, **vectors: int) -> SizedFrame:
        """Return ``id``, ``degree`` and the current state vectors selected as ``name=index``."""

        def iter_term_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in (row for batch in batches for row in batch.to_pylist()):
                terms, state = _RoutingTable(row["routes"]).terms, _read_vectors(
                    row["state"], "state"
                )
                values = {name: state[index] for name, index in vectors.items()}
                table = pa.table({"id": terms.id, "degree": terms.degree, **values})
                yield from table.to_batches(BATCH_ROWS)

        routes, state = self._with_state()
        schema = ", ".join(
            ["id bigint, degree bigint", *(f"{name} double" for name in vectors)]
        )
        terms_df = routes.join(state.hint("merge"), "seat").mapInArrow(
            iter_term_batches, schema
        )
        return materialize(rebind_to_session(self._home, terms_df))

    def triples(self) -> DataFrame:
        """Return the graph's triples with the ``score`` propagated from the current term state.

        Only the terms' shares are shuffled. Term text is included if the graph has a layout.
        """
        columns = [f"{name} string" for name in POSITIONS if self.layout]
        columns += [
            *(f"{name} bigint" for name in (*POSITION_IDS, "copies")),
            "score double",
        ]
        return self.derive(_iter_triple_batches, ", ".join(columns))

    def derive(
        self,
        to_batches: Callable[[ScoredArrays], Iterator[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Build a DataFrame from each block's scored triples without shuffling them."""

        def score_block(block: int, **inputs: Any) -> BlockResult:
            return BlockResult(pack_arrays(**_score_block_triples(**inputs)), {})

        return block_state_to_dataframe(
            self._home, map_blocks(score_block, *self._with_text()), to_batches, schema
        )

    def gather(
        self,
        map_fn: Callable[[ScoredArrays], pa.Table],
        reduce_fn: Callable[[pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Aggregate per-term rows across the blocks of a layout.

        ``map_fn`` returns a few rows for some of a block's terms, with the term index in column
        ``at``. Only rows for mirrored terms are shuffled, each to the term's master block.
        ``reduce_fn`` receives all rows collected in a block. In its output, ``at`` is replaced by
        the term text, which becomes the first column.
        """

        def send_partials(block: int, **inputs: Any) -> BlockResult:
            triples = _score_block_triples(**inputs)
            routing = _RoutingTable(inputs["routes"])
            masters, route_indices = np.empty((2, len(triples["id"])), np.int32)
            for master, indices in {block: routing.own, **routing.mirrors}.items():
                masters[indices], route_indices[indices] = master, np.arange(
                    len(indices)
                )
            rows = map_fn(triples)
            indices, rows = rows["at"].to_numpy(), rows.drop_columns("at")
            rows = rows.append_column("at", pa.array(route_indices[indices]))
            by_master = group_indices_by_block(masters[indices])
            local_arrays = _arrays(
                rows.take(by_master.pop(block, np.zeros(0, np.int32)))
            )
            outbox = {
                master: pack_arrays(**_arrays(rows.take(row_indices)))
                for master, row_indices in by_master.items()
            }
            return BlockResult(
                pack_arrays(term=triples["term"].take(routing.own), **local_arrays),
                outbox,
            )

        def merge_partials(
            block: int, proposed: bytes, routes: bytes, inbox: Inbox
        ) -> BlockResult:
            parts = [unpack(proposed)]
            mirrored = _RoutingTable(routes).mirrored
            term_texts = parts[0].pop("term")
            for sender, payload in inbox.items():
                part = unpack(payload)
                parts.append(part | {"at": mirrored[sender][part["at"]]})
            rows = reduce_fn(pa.concat_tables(map(pa.table, parts)).combine_chunks())
            return BlockResult(pack_arrays(term=term_texts, **_arrays(rows)), {})

        partials = map_blocks(send_partials, *self._with_text())
        merge_inputs = (
            kept(partials, "proposed"),
            kept(self.routes, "routes"),
            delivered(partials),
        )
        merged = map_blocks(merge_partials, *merge_inputs)
        partials.release()
        return block_state_to_dataframe(
            self._home, merged, _iter_labelled_batches, schema
        )

    def _dealt(self) -> DataFrame:
        skew_threshold = self._graph.n_occurrences / (SPLITS_PER_BLOCK * self._n)
        hot_keys = self._graph.terms.rows.filter(F.col("degree") > skew_threshold)
        hot_keys = F.broadcast(
            hot_keys.select(F.col("id").alias("s_id"), F.lit(True).alias("is_hot"))
        )
        partition_key = F.when(F.col("is_hot"), F.xxhash64(*POSITION_IDS)).otherwise(
            F.col("s_id")
        )
        flagged = self._graph.triples.join(hot_keys, "s_id", "left")
        block = F.pmod(partition_key, self._n).cast("int").alias("block")
        return flagged.select(block, *POSITION_IDS, "copies")

    def _with_state(self) -> tuple[DataFrame, DataFrame]:
        return kept(self.routes, "routes"), kept(self._state, "state")

    def _with_shares(self, state: Checkpoint) -> tuple[DataFrame, ...]:
        static_inputs = kept(self.cells, "cells"), kept(self.routes, "routes")
        return *static_inputs, kept(state, "state"), delivered(state)

    def _with_text(self) -> tuple[DataFrame, ...]:
        texts = [kept(self.layout.texts, "texts")] if self.layout else []
        return *self._with_shares(self._state), *texts

    def _replace(self, state: Checkpoint) -> list[float]:
        previous, self._state = self._state, state
        if previous:
            previous.release()
        return [state.metrics[f"sum{k}"] for k in range(len(state.metrics))]


@contextmanager
def in_blocks(graph: TripleGraph, n_vectors: int = 1) -> Iterator[BlockGraph]:
    """Partition a graph into blocks and cache them on executors until the context exits."""
    blocks = BlockGraph(graph, n_vectors)
    with ExitStack() as stack:
        stack.callback(cache(blocks.cells))
        stack.callback(cache(blocks.routes))
        yield blocks


class _RoutingTable:
    """A block's master terms and the indices of the values it exchanges with other blocks.

    ``own`` and ``mirrors`` (keyed by master block) index into all terms the block references.
    ``mirrored`` (keyed by mirror block) indexes into the block's master terms.
    """

    def __init__(self, parcel: bytes) -> None:
        arrays = unpack(parcel)
        self.own = arrays["own"]
        self.terms = Terms(arrays["id"], arrays["degree"], arrays["positions"] / 3)
        self.mirrors = _unflatten_routes(arrays, "mirrors")
        self.mirrored = _unflatten_routes(arrays, "mirrored")

    def outcome(self, step: StepResult) -> BlockResult:
        """Serialize a step's state and shares, and route the shares to the mirror blocks."""
        shares = np.array(step.sent) / self.terms.degree
        outbox = {
            block: pack_values(shares[:, indices])
            for block, indices in self.mirrored.items()
        }
        sizes = np.array([len(step.state), len(step.sent)])
        state = pack_arrays(sizes=sizes, values=np.concatenate([*step.state, *shares]))
        return BlockResult(state, outbox, step.sums)


def _read_vectors(state: bytes, section: str) -> np.ndarray:
    """Deserialize a block's stored ``state`` or ``shares`` as a matrix with one vector per row."""
    arrays = unpack(state)
    values = arrays["values"]
    shares_offset = arrays["sizes"][0]
    matrix = values.reshape(arrays["sizes"].sum(), len(values) // arrays["sizes"].sum())
    return matrix[:shares_offset] if section == "state" else matrix[shares_offset:]


def _flatten_routes(
    name: str, indices_by_block: Mapping[int, np.ndarray]
) -> dict[str, np.ndarray]:
    return {
        name: np.concatenate(
            [np.zeros(0, np.int32), *indices_by_block.values()], dtype=np.int32
        ),
        f"{name}_blocks": np.array(list(indices_by_block), np.int32),
        f"{name}_ends": np.cumsum(
            [len(indices) for indices in indices_by_block.values()], dtype=np.int64
        ),
    }


def _unflatten_routes(
    arrays: Mapping[str, np.ndarray], name: str
) -> dict[int, np.ndarray]:
    blocks = arrays[f"{name}_blocks"].tolist()
    end_offsets = arrays[f"{name}_ends"]
    return dict(zip(blocks, np.split(arrays[name], end_offsets[:-1])))


def _index_terms(block: int, packed: list[bytes], n_blocks: int) -> BlockResult:
    """Assign local indices to a block's terms and register each with block ``id % n_blocks``."""
    parts = [unpack(payload) for payload in packed]
    s, p, o, copies = (
        np.concatenate([x[c] for x in parts]) for c in (*POSITION_IDS, "copies")
    )
    ids, indices = np.unique(np.concatenate([s, p, o]), return_inverse=True)
    return build_cell_block_result(ids, indices.reshape(3, -1), copies, n_blocks)


def _assign_master_blocks(block: int, inbox: Inbox, n_blocks: int) -> BlockResult:
    """Assign each term's master to the first block referencing it, in ring order from this one."""
    senders = sorted(inbox, key=lambda sender: (sender - block) % n_blocks)
    requested_ids = [unpack(inbox[sender])["id"] for sender in senders]
    sizes = [len(ids) for ids in requested_ids]
    _, first_indices, inverse = np.unique(
        np.concatenate(requested_ids), return_index=True, return_inverse=True
    )
    masters = np.split(
        np.repeat(np.array(senders, np.int32), sizes)[first_indices][inverse],
        np.cumsum(sizes),
    )
    return BlockResult(
        b"",
        {
            sender: pack_arrays(home=assigned)
            for sender, assigned in zip(senders, masters)
        },
    )


def _register_mirrors(
    block: int, cells: bytes, inbox: Inbox, n_blocks: int
) -> BlockResult:
    """Send each master block the ids and local occurrence counts of the terms mirrored here."""
    triples = unpack(cells)
    ids = triples["id"]
    masters = np.empty(len(ids), np.int32)
    for sender, indices in group_indices_by_block(ids % n_blocks).items():
        masters[indices] = unpack(inbox[sender])["home"]
    degree = _sum_by_term(triples, triples["copies"]).astype(np.int64)
    positions = _sum_by_term(triples, None)

    def get_counts(indices: np.ndarray) -> dict[str, np.ndarray]:
        return {
            "id": ids[indices],
            "degree": degree[indices],
            "positions": positions[indices],
        }

    mirrors = group_indices_by_block(masters)
    own_indices = mirrors.pop(block, np.zeros(0, np.int32))
    outbox = {
        master: pack_arrays(**get_counts(indices))
        for master, indices in mirrors.items()
    }
    return BlockResult(
        pack_arrays(
            own=own_indices,
            **get_counts(own_indices),
            **_flatten_routes("mirrors", mirrors),
        ),
        outbox,
    )


def _route(block: int, mirrors: bytes, inbox: Inbox) -> BlockResult:
    """Record which terms each other block mirrors, and add its counts to those terms' totals."""
    routes = {name: array.copy() for name, array in unpack(mirrors).items()}
    mirrored = {}
    for sender, payload in inbox.items():
        mirror_counts = unpack(payload)
        mirrored[sender] = indices = np.searchsorted(routes["id"], mirror_counts["id"])
        routes["degree"][indices] += mirror_counts["degree"]
        routes["positions"][indices] += mirror_counts["positions"]
    return BlockResult(
        pack_arrays(**routes, **_flatten_routes("mirrored", mirrored)), {}
    )


def _sum_by_term(
    triples: Mapping[str, np.ndarray], values: np.ndarray | None
) -> np.ndarray:
    return sum(
        np.bincount(triples[name], values, len(triples["id"])) for name in POSITIONS
    )


def _gather_triple_values(
    triples: Mapping[str, np.ndarray], routes: _RoutingTable, state: bytes, inbox: Inbox
) -> Iterator[np.ndarray]:
    """For each propagated vector, yield each triple's summed term shares times its ``copies``."""
    local_shares = _read_vectors(state, "shares")
    shares = np.empty((len(local_shares), len(triples["id"])))
    shares[:, routes.own] = local_shares
    for master, indices in routes.mirrors.items():
        shares[:, indices] = unpack_values(inbox[master])
    for share in shares:
        yield triples["copies"] * (
            share[triples["s"]] + share[triples["p"]] + share[triples["o"]]
        )


def _propagate_values(
    block: int, cells: bytes, routes: bytes, state: bytes, inbox: Inbox
) -> BlockResult:
    triples = unpack(cells)
    routing = _RoutingTable(routes)
    sums = np.array(
        [
            _sum_by_term(triples, x)
            for x in _gather_triple_values(triples, routing, state, inbox)
        ]
    )
    outbox = {
        master: pack_values(sums[:, indices])
        for master, indices in routing.mirrors.items()
    }
    return BlockResult(pack_values(sums[:, routing.own]), outbox)


def _score_block_triples(
    cells: bytes, routes: bytes, state: bytes, inbox: Inbox, texts: bytes | None = None
) -> ScoredArrays:
    triples = unpack(cells)
    (triples["score"],) = _gather_triple_values(
        triples, _RoutingTable(routes), state, inbox
    )
    if texts:
        text_arrays = unpack(texts)
        triples["term"] = text_arrays["term"].take(triples["rank"])
        triples["is_spread"] = text_arrays["is_spread"][triples["rank"]]
    return triples


def _arrays(table: pa.Table) -> dict[str, pa.Array]:
    return {name: table[name].combine_chunks() for name in table.column_names}


def _iter_labelled_batches(settled: dict[str, Any]) -> Iterator[pa.RecordBatch]:
    term_texts = settled.pop("term")
    term_indices = settled.pop("at")
    for row_indices in iter_batch_indices(len(term_indices)):
        columns = {
            name: (
                values[row_indices]
                if isinstance(values, np.ndarray)
                else take_strings(values, row_indices)
            )
            for name, values in settled.items()
        }
        yield pa.record_batch(
            {"term": take_strings(term_texts, term_indices[row_indices]), **columns}
        )


def _iter_triple_batches(triples: ScoredArrays) -> Iterator[pa.RecordBatch]:
    for row_indices in iter_batch_indices(len(triples["score"])):
        term_indices = {name: triples[name][row_indices] for name in POSITIONS}
        texts = {
            n: take_strings(triples["term"], indices)
            for n, indices in term_indices.items()
            if "term" in triples
        }
        ids = {
            f"{name}_id": triples["id"][indices]
            for name, indices in term_indices.items()
        }
        values = {name: triples[name][row_indices] for name in ("copies", "score")}
        yield pa.record_batch(texts | ids | values)
