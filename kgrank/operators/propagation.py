"""Iterative sparse matrix-vector multiplication: the inner loop of every ranker.

The links are shuffled once, into cached adjacency lists that are co-partitioned with the scores.
Hubs (high-degree nodes) hold most of a knowledge graph's links, so these are processed from the
other endpoint: a non-hub node pushes to all its neighbours, and pulls hub contributions from a
broadcast of their scores. No task therefore processes all links of a hub, and each iteration
shuffles only its partial sums.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kgrank.plans.checkpoints import (
    Checkpoint,
    SizedFrame,
    with_size_bound,
    cache,
    materialize,
)
from kgrank.plans.joins import lookup
from kgrank.session import (
    MAX_HUBS,
    MAX_LINKS_PER_TASK,
    MIN_HUB_DEGREE,
    rebind_to_session,
    get_broadcast_limit,
    clone_session,
)

_MIN_LINKS_PER_TASK = 100_000
_LIST_LENGTH_BITS = 14

_LOOP_SETTINGS = {
    # AQE hides a checkpoint's partitioning, so every iteration would shuffle the links.
    "spark.sql.adaptive.enabled": "false",
    # Every iteration ends in a checkpoint, after which its shuffle files only waste executor disk.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Links are aggregated in sorted order, which hash aggregation would discard.
    "spark.sql.execution.useObjectHashAggregateExec": "false",
    # The JVM does not JIT-compile longer methods, which wide state schemas would generate.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The hub broadcast is small, but blocks until the whole state is cached.
    "spark.sql.broadcastTimeout": "-1",
    # Every iteration is replanned, and these analyses provide no benefit for its plan.
    "spark.sql.constraintPropagation.enabled": "false",
    "spark.sql.analyzer.failAmbiguousSelfJoin": "false",
}


class Relays(NamedTuple):
    """Virtual nodes that fully connect large groups of nodes without materializing every pair.

    In ``cells (relay, id, inward, outward)``, a relay sums its nodes' shares weighted by
    ``inward``, and redistributes the sum weighted by ``outward``, within the same iteration.
    """

    cells: DataFrame
    count: int


@dataclass(frozen=True)
class TransitionMatrix:
    """Weighted links along which scores propagate.

    Attributes:
        nodes: Each node's ``id``, its ``degree``, which approximates its row count in ``links``,
            and for each weight column ``w`` the divisor ``out_w`` of its outgoing weights.
        links: Rows that link node ``id`` to each of the ``targets`` with each of the ``weights``.
            Every link is listed at both endpoints, and duplicates are summed.
        n_links: An upper bound on the number of links, used to size tasks.
        symmetric: If false, column ``back_w`` holds the weight of the reverse direction.
        stay: The self-loop fraction of its score that every node retains, in addition to its links.
        relays: Additional links, for groups of nodes that are too large to link pairwise.
    """

    nodes: DataFrame
    links: DataFrame
    n_links: int
    targets: Sequence[str] = ("other",)
    weights: Sequence[str] = ("weight",)
    symmetric: bool = True
    stay: float = 0.0
    relays: Relays | None = None

    def back(self, weight: str) -> str:
        """Return the name of the weight column for the reverse direction, from target to ``id``."""
        return weight if self.symmetric else f"back_{weight}"

    def with_values(self, values: DataFrame) -> TransitionMatrix:
        """Left-join a table keyed by ``id`` onto the nodes; unmatched nodes get nulls."""
        return replace(self, nodes=self.nodes.join(values, "id", "left"))


class Message(NamedTuple):
    """A value that every node distributes across its links, in proportion to a weight column."""

    value: Column
    weight: str = "weight"

    @property
    def share(self) -> Column:
        """The value that the node sends per unit of weight."""
        return F.try_divide(self.value, f"out_{self.weight}")


class _MessagePlan:
    """Reusable column expressions that turn node shares into named messages along the links.

    Building a column expression takes several JVM calls. These reference columns by name and are
    not bound to a state, so a loop builds them once and applies them to each iteration's shares.
    """

    def __init__(
        self,
        transition: TransitionMatrix,
        weights: Mapping[str, str],
        hub_degree: int | None,
    ) -> None:
        k, target = F.col("k"), F.col("other")
        contributions = {
            name: F.col(name) * F.col(weight)[k] for name, weight in weights.items()
        }
        self._per_link = F.col("*"), F.posexplode("others").alias("k", "other")
        self._is_hub = None if hub_degree is None else F.col("degree") > hub_degree
        if self._is_hub is not None:
            directions = F.when(F.col("is_hub"), F.lit([True, False])).otherwise(
                F.lit([True])
            )
            self._per_direction = F.col("*"), F.explode(directions).alias("is_sent")
            self._hub_key = F.col("id").alias("other")
            self._hub_values = [F.lit(True).alias("is_hub")]
            target = F.when(F.col("is_sent"), target).otherwise(F.col("id"))
            for name, weight in weights.items():
                self._hub_values.append(F.max(name).alias(f"hub_{name}"))
                hub_contribution = (
                    F.col(f"hub_{name}") * F.col(transition.back(weight))[k]
                )
                contributions[name] = F.when(
                    F.col("is_sent"), contributions[name]
                ).otherwise(hub_contribution)
        self._arrivals = [
            target.alias("id"),
            *(contributions[name].alias(name) for name in weights),
        ]
        self.sums = [F.sum(name).alias(name) for name in weights]

    def send(self, adjacency_lists: DataFrame, shares: DataFrame) -> DataFrame:
        """Expand ``shares (id, degree, ...)`` to one row per link: the target ``id`` and values."""
        links = adjacency_lists.join(shares.hint("merge"), "id").select(*self._per_link)
        if self._is_hub is not None:
            links = links.join(self.hub_shares(shares), "other", "left")
            links = links.select(*self._per_direction)
        return links.select(*self._arrivals)

    def hub_shares(self, shares: DataFrame) -> DataFrame:
        """Return the broadcast table from which non-hub nodes pull hub contributions."""
        # This groupBy needs no shuffle. It tells Spark that the key is unique; otherwise the size
        # estimate that a checkpoint inherits would be squared in every iteration.
        return F.broadcast(
            shares.filter(self._is_hub).groupBy(self._hub_key).agg(*self._hub_values)
        )


class Propagation:
    """Holds the current ``state`` of all nodes and advances it one iteration at a time.

    Every state must pass the ``carried`` columns through unchanged: even ``id AS id`` makes Spark
    lose the partitioning. States belong to the iteration session; ``result`` rebinds one to the
    parent session. Each is cached until the next is written, so an iteration reads shared storage
    only once.
    """

    def __init__(
        self,
        transition: TransitionMatrix,
        adjacency_lists: DataFrame,
        hub_degree: int | None,
        start: Checkpoint,
    ) -> None:
        self._transition = transition
        self._lists = adjacency_lists
        self._hub_degree = hub_degree
        self._routes: dict[tuple[tuple[str, str], ...], _MessagePlan] = {}
        self.carried = _passthrough_columns(transition)
        self.checkpoint = start
        self.state = start.rows
        self.drop_cache = cache(start)

    def receive(self, messages: Mapping[str, Message]) -> DataFrame:
        """Return the state with an extra column per message: the total that each node receives."""
        return self.receiver(messages)()

    def receiver(self, messages: Mapping[str, Message]) -> Callable[[], DataFrame]:
        """Return a reusable ``receive`` for fixed messages; each call reads the latest state."""
        plan = self._route(messages)
        share_cols = [
            F.col("id"),
            F.col("degree"),
            *(m.share.alias(n) for n, m in messages.items()),
        ]
        totals = {
            name: self._transition.stay * message.value + F.coalesce(name, F.lit(0.0))
            for name, message in messages.items()
        }

        def receive() -> DataFrame:
            shares = self.state.select(*share_cols)
            sent = plan.send(self._lists, shares)
            if self._transition.relays:
                relayed = self._relayed(
                    with_size_bound(shares.drop("degree"), self.checkpoint.count)
                )
                sent = sent.union(relayed)
            received = sent.groupBy("id").agg(*plan.sums)
            return self.state.join(
                received.hint("shuffle_hash"), "id", "left"
            ).withColumns(totals)

        return receive

    def advance(
        self, state: DataFrame, drop: Sequence[str] = (), **metrics: Column
    ) -> Mapping[str, Any]:
        """Checkpoint the next state, release the current one, and return the new metrics."""
        previous, self.checkpoint = self.checkpoint, materialize(state, drop, **metrics)
        self.drop_cache()
        self.state, self.drop_cache = self.checkpoint.rows, cache(self.checkpoint)
        previous.release()
        return self.checkpoint.metrics

    def result(self) -> SizedFrame:
        """Return the last checkpointed state, which is readable until the next ``advance``."""
        parent_session = self._transition.nodes.sparkSession
        return self.checkpoint.with_rows(
            rebind_to_session(parent_session, self.checkpoint.rows)
        )

    def _relayed(self, shares: SizedFrame) -> DataFrame:
        cells, n_relays = self._transition.relays
        cells = rebind_to_session(self.state.sparkSession, cells)
        names = shares.rows.columns[1:]
        inbound = lookup(cells, shares, ["id"], keys_from=cells).groupBy("relay")
        sums = inbound.agg(
            *(F.sum(F.col("inward") * F.col(name)).alias(name) for name in names)
        )
        outbound = lookup(
            cells, with_size_bound(sums, n_relays), ["relay"], keys_from=cells
        )
        return outbound.select(
            "id", *(F.col("outward") * F.col(name) for name in names)
        )

    def _route(self, messages: Mapping[str, Message]) -> _MessagePlan:
        weights = tuple((name, message.weight) for name, message in messages.items())
        if weights not in self._routes:
            self._routes[weights] = _MessagePlan(
                self._transition, dict(weights), self._hub_degree
            )
        return self._routes[weights]


@contextmanager
def propagating(
    transition: TransitionMatrix, *columns: Column | str, **metrics: Column
) -> Iterator[Propagation]:
    """Partition and cache the links for iteration, with ``columns`` as the initial node state.

    ``metrics`` are computed on the initial state. The last checkpoint remains available after the
    context exits.
    """
    spark = create_iteration_session(transition.nodes.sparkSession, transition.n_links)
    nodes = rebind_to_session(
        spark, transition.nodes.select(*_passthrough_columns(transition), *columns)
    )
    links = rebind_to_session(spark, transition.links)

    is_hub = F.col("degree") > MIN_HUB_DEGREE.get(spark)
    initial_state = materialize(
        nodes.repartition("id").sortWithinPartitions("id"),
        n_hubs=F.count_if(is_hub),
        hub_rows=F.sum(F.when(is_hub, F.col("degree")).otherwise(0)),
        **metrics,
    )
    hub_degree = _hub_degree(initial_state)
    if hub_degree is not None:
        hubs = initial_state.rows.filter(F.col("degree") > hub_degree).select("id")
        links = _build_hub_to_hub_links(links, transition.targets, F.broadcast(hubs))
    adjacency_lists = materialize(_build_adjacency_lists(links, transition.targets))
    propagation = Propagation(
        transition, adjacency_lists.rows.persist(), hub_degree, initial_state
    )
    try:
        yield propagation
    finally:
        propagation.drop_cache()
        adjacency_lists.rows.unpersist()
        adjacency_lists.release()


def create_iteration_session(
    parent_session: SparkSession, n_links: int
) -> SparkSession:
    """Return a session that preserves checkpoint partitioning and is sized for ``n_links``."""
    n_tasks = _choose_task_count(parent_session, n_links)
    return clone_session(
        parent_session, {**_LOOP_SETTINGS, "spark.sql.shuffle.partitions": str(n_tasks)}
    )


def _passthrough_columns(transition: TransitionMatrix) -> list[str]:
    return ["id", "degree", *(f"out_{name}" for name in transition.weights)]


def _hub_degree(nodes: Checkpoint) -> int | None:
    """Return the degree threshold for hubs, raised until they fit in a broadcast.

    A hub's messages are assumed to be the same size as its state row. Returns None if hubs have
    too few links to justify a broadcast in every iteration.
    """
    spark = nodes.rows.sparkSession
    threshold = MIN_HUB_DEGREE.get(spark)
    n_hubs = nodes.metrics["n_hubs"]
    if not n_hubs or nodes.metrics["hub_rows"] <= threshold**2:
        return None
    bytes_per_hub = nodes.size_bytes / nodes.count
    while n_hubs > MAX_HUBS.get(spark) or n_hubs * bytes_per_hub > get_broadcast_limit(
        spark
    ):
        threshold = 2 * threshold + 1
        n_hubs = nodes.rows.filter(F.col("degree") > threshold).count()
    return threshold if n_hubs else None


def _build_hub_to_hub_links(
    links: DataFrame, targets: Sequence[str], hubs: DataFrame
) -> DataFrame:
    """Reduce each hub's rows to one per adjacent hub, stored in the first target column.

    Hub-to-hub links are both pushed and pulled, so their weights are halved.
    """
    weights = _weight_columns(links, targets)
    hub_links = (
        links.join(hubs, "id", "semi")
        .select("id", F.explode(F.array(*targets)).alias(targets[0]), *weights)
        .join(hubs.toDF(targets[0]), targets[0], "semi")
        .groupBy("id", targets[0])
        .agg(*((F.sum(name) / 2).alias(name) for name in weights))
    )
    return links.join(hubs, "id", "anti").unionByName(
        hub_links, allowMissingColumns=True
    )


def _build_adjacency_lists(links: DataFrame, targets: Sequence[str]) -> DataFrame:
    """Aggregate links into rows of ``id``, ``others`` and one array per weight column."""
    weights = _weight_columns(links, targets)
    # Splitting each sorted partition into chunks bounds the list length, regardless of degree.
    chunk_id = F.shiftright(F.monotonically_increasing_id(), _LIST_LENGTH_BITS).alias(
        "run"
    )
    grouped_links = (
        links.repartition("id")
        .sortWithinPartitions("id")
        .select("*", chunk_id)
        .groupBy("id", "run")
        .agg(F.collect_list(F.struct(*targets, *weights)).alias("links"))
    )

    def concat_link_fields(names: Sequence[str]) -> Column:
        arrays = [F.col("links")[name] for name in names]
        has_one_target = F.col("links")[0][targets[-1]].isNull()
        return F.when(has_one_target, arrays[0]).otherwise(F.concat(*arrays))

    adjacency_lists = grouped_links.select(
        "id",
        concat_link_fields(targets).alias("others"),
        *(concat_link_fields([name] * len(targets)).alias(name) for name in weights),
    )
    return adjacency_lists.sortWithinPartitions("id")


def _weight_columns(links: DataFrame, targets: Sequence[str]) -> list[str]:
    return [name for name in links.columns if name not in ("id", *targets)]


def _choose_task_count(spark: SparkSession, n_links: int) -> int:
    """Use all cores in as few full task waves as memory allows, unless the input is too small."""
    n_cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(n_links / MAX_LINKS_PER_TASK.get(spark))
    max_useful_tasks = math.ceil(n_links / _MIN_LINKS_PER_TASK)
    return max(
        2, min_tasks, min(max_useful_tasks, n_cores * math.ceil(min_tasks / n_cores))
    )
