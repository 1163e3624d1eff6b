"""Streaming jobs that maintain a triple table, its activity and its ranking from a change feed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kgrank.functions.terms import POSITIONS
from kgrank.operators.changes import (
    apply_changes,
    deciding_changes,
    hourly_activity,
    invalid_changes,
    valid_changes,
)
from kgrank.operators.dictionary import lookup_or_assign_ids
from kgrank.operators.graph import build_graph, build_graph_from_ids
from kgrank.operators.ranking import DEFAULT_SETTINGS, RankSettings
from kgrank.operators.scores import TOP_K, top
from kgrank.operators.triples import deduplicate_triples, get_distinct_terms
from kgrank.operators.walk import rank_by_walk
from kgrank.plans.checkpoints import materialize, measure, stage, temporary_checkpoints
from kgrank.plans.joins import with_join_hint, lookup_each
from kgrank.session import run_concurrently
from kgrank.sources.files import VersionStore, exists, read_parquet_or_empty
from kgrank.sources.tables import SCHEMAS
from kgrank.streaming.feeds import (
    UpsertTable,
    start_batch_consumer,
    quarantine_once,
    write_once,
)

_COUNT_COLUMNS = ("n_adds", "n_deletes", "n_late")


class LiveTriples:
    """A stored triple table that tracks the latest change to each triple in the change feed.

    Deletes are kept as tombstones, so a late-arriving older change never overrides a newer one.
    """

    def __init__(
        self, spark: SparkSession, folder: str, term_type: str = "string"
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._terms = ", ".join(f"{position} {term_type}" for position in POSITIONS)
        schema = f"{self._terms}, changed_at timestamp, change_id bigint, op string"
        self.decisions = UpsertTable(
            spark, f"{folder}/decisions", schema, deciding_changes
        )

    def is_initialized(self) -> bool:
        """Return whether the initial snapshot has been written."""
        return exists(self._spark, f"{self._folder}/initial")

    def initialize(self, triples: DataFrame) -> None:
        """Write the initial snapshot, unless it already exists."""
        write_once(deduplicate_triples(triples), f"{self._folder}/initial")

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that applies changes."""
        return start_batch_consumer(changes, self.apply, self._folder, interval)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Store one batch's upserts and deletes, and quarantine its invalid changes."""
        run_concurrently(
            self._spark,
            lambda: quarantine_once(invalid_changes(changes), self._folder, batch_id),
            lambda: self.decisions.upsert(batch_id, lambda: deciding_changes(changes)),
        )

    def read(self) -> DataFrame:
        """Return ``(s, p, o, copies, change_id)`` for the current triples."""
        schema = f"{self._terms}, copies bigint"
        initial = read_parquet_or_empty(self._spark, f"{self._folder}/initial", schema)
        return apply_changes(initial, materialize(self.decisions.read()))


class LiveRanking:
    """The top ``k`` terms of a live triple table, republished after every batch.

    Triples are stored as integer ids, alongside an append-only term dictionary. Each batch encodes
    only its own changes, and only the top terms are decoded back to strings.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: RankSettings = DEFAULT_SETTINGS,
        k: int = TOP_K,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._settings = settings
        self._k = k
        self._lists = VersionStore(spark, f"{folder}/top_terms")
        schema = SCHEMAS["term_dictionary"]
        self._terms = UpsertTable(spark, f"{folder}/terms", schema, _merge_append_only)
        self._graph = LiveTriples(spark, f"{folder}/graph", term_type="bigint")

    def initialize(self, triples: DataFrame) -> None:
        """Encode and write the initial snapshot, unless it already exists."""
        if not self._graph.is_initialized():
            with temporary_checkpoints():
                self._graph.initialize(self._encode_initial(triples))

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that updates the ranking."""
        return start_batch_consumer(changes, self.apply, self._folder, interval)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply one batch to the stored graph, and publish a new version of the top terms."""
        version = batch_id + 1
        encode = partial(self._encode, deciding_changes(changes), version)
        run_concurrently(
            self._spark,
            lambda: quarantine_once(invalid_changes(changes), self._folder, batch_id),
            lambda: self._graph.decisions.upsert(batch_id, encode),
        )
        self._publish(version)

    def read(self) -> DataFrame:
        """Return the current ``(term, score)`` rows. Before any batch, rank the initial graph."""
        if self._lists.latest() is None:
            self._publish(0)
        reader = self._spark.read.schema("term string, score double")
        return reader.parquet(self._lists.current_path())

    def _encode_initial(self, triples: DataFrame) -> DataFrame:
        """Encode the snapshot. An empty dictionary gets computed ids, avoiding a string join."""
        if not self._terms.read().isEmpty():
            return self._encode(deduplicate_triples(triples), version=0)
        graph = build_graph(triples)
        dictionary_df = graph.terms.rows.select(F.col("id").alias("term_id"), "term")
        self._terms.upsert(0, lambda: dictionary_df)
        return graph.triples.toDF(*POSITIONS, "copies")

    def _encode(self, triples: DataFrame, version: int) -> DataFrame:
        """Replace terms with their ids. New ids are persisted first, so retries reuse them."""
        staged_df = stage(triples).rows
        existing_terms, new_terms = lookup_or_assign_ids(
            get_distinct_terms(staged_df), self._terms.read()
        )
        self._terms.upsert(version, lambda: new_terms)
        term_ids = measure(
            existing_terms.unionByName(new_terms).select(
                "term", F.col("term_id").alias("id")
            )
        )
        encoded_df = lookup_each(staged_df, POSITIONS, term_ids, repetitive=["p"])
        return encoded_df.withColumns({c: F.col(f"{c}_id") for c in POSITIONS}).select(
            staged_df.columns
        )

    def _publish(self, version: int) -> None:
        if exists(self._spark, self._lists.path(version)):
            return
        ranking = rank_by_walk(build_graph_from_ids(self._graph.read()), self._settings)
        top_candidates = materialize(ranking.leading_terms(self._k)).project(
            F.col("term").alias("term_id"), "score"
        )
        decoded = materialize(
            self._terms.read()
            .join(with_join_hint(top_candidates), "term_id")
            .drop("term_id")
        )
        write_once(top(decoded.rows, ["term"], self._k), self._lists.path(version))


class HourlyActivity:
    """Counts of adds, deletes and late changes per hour and predicate.

    There is no watermark, so each change is counted exactly once however late it arrives. The ids
    of counted changes are stored alongside the counts, and each batch is deduplicated against them.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._counted = UpsertTable(
            spark, f"{folder}/change_ids", "change_id bigint", _merge_append_only
        )
        count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        schema = f"hour_start timestamp, p string, {count_fields}"
        self.table = UpsertTable(spark, f"{folder}/counts", schema, _merge_counts)

    def start(self, changes: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start or resume the streaming query that counts changes."""
        return start_batch_consumer(changes, self.apply, self._folder, interval)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Count the valid changes that did not appear in an earlier batch."""
        batch = materialize(valid_changes(changes).drop("s", "o").distinct())
        change_ids = batch.project("change_id")
        duplicate_ids = materialize(
            self._counted.read().join(with_join_hint(change_ids), "change_id", "semi")
        )
        new_changes = batch.rows.join(
            with_join_hint(duplicate_ids), "change_id", "anti"
        )
        # Write counts before ids, so a retried batch never drops its own changes as duplicates.
        self.table.upsert(batch_id, lambda: hourly_activity(new_changes))
        self._counted.upsert(batch_id, lambda: new_changes.select("change_id"))


def _merge_append_only(rows: DataFrame) -> DataFrame:
    """Return the rows unchanged, since an append-only table inserts each key only once."""
    return rows


def _merge_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("hour_start", "p").agg(
        *(F.sum(c).alias(c) for c in _COUNT_COLUMNS)
    )
