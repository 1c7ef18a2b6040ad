"""Keep the stored graph, its ranks and its id dictionary up to date."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators.changes import (
    TRIPLE_STATE,
    changed_states,
    invalid_changes,
    last_states,
    merge_actions,
    rank_actions,
    states_after,
    unchanged_states,
)
from linkrank.operators.ids import require_one_to_one
from linkrank.operators.links import link_endpoints
from linkrank.operators.property_graph import (
    PropertyGraph,
    extend_dictionary,
    build_property_graph,
)
from linkrank.operators.triples import POSITIONS
from linkrank.plans.lineage import stage, write_and_read
from linkrank.ranking.pagerank import pagerank
from linkrank.sources.ntriples import open_dump
from linkrank.sources.tables import SCHEMAS
from linkrank.sources.versions import SnapshotTable, UpsertTable, VersionedFolder

RANK_TABLE_SCHEMA = "node string, rank double"


class TripleStore:
    """A set of triples maintained from a change feed.

    The latest change is stored for each triple, with deletes kept as tombstones. Replaying the feed, or applying its
    batches in any order, therefore produces the same state.
    """

    def __init__(self, spark: SparkSession, root: str, n_buckets: int | None = None):
        self._states = UpsertTable(
            spark,
            f"{root}/triples",
            TRIPLE_STATE,
            POSITIONS,
            last_states,
            n_buckets=n_buckets,
        )
        quarantine_schema = f"{SCHEMAS['triple_changes']}, reason string"
        self._rejected = UpsertTable(
            spark,
            f"{root}/quarantine",
            quarantine_schema,
            ["change_id"],
            lambda df: df.distinct(),
        )

    def initialize(self, triples: DataFrame) -> None:
        """Initialize the store with ``triples``. Does nothing if it is already initialized."""
        self._states.initialize(unchanged_states(triples))

    def apply(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert a batch of changes and quarantine the invalid ones. Each ``version`` is applied only once."""
        self._rejected.upsert(invalid_changes(changes), version)
        self._states.upsert(changed_states(changes), version)

    def rewrite(self, changes: DataFrame, initial: DataFrame) -> None:
        """Apply ``changes`` and rewrite the full table. A new store is seeded from ``initial`` in the same pass."""
        if self._states.version() is None:
            self._rejected.initialize(invalid_changes(changes).distinct())
            self._states.initialize(states_after(initial, changes))
        else:
            self.apply(changes)
            self.compact()

    def compact(self) -> None:
        """Rewrite the full table with all updates applied, so that no merge is needed on read."""
        self._states.compact()

    def states_of(self, triples: DataFrame, version: int | None = None) -> DataFrame:
        """Look up the state of distinct ``(s, p, o)`` keys, including tombstones, optionally as of ``version``."""
        return self._states.look_up(triples, version)

    def triples(self) -> DataFrame:
        """Return ``(s, p, o, last_change_id)`` for the current, non-deleted triples."""
        return (
            self._states.read()
            .filter("present")
            .selectExpr(*POSITIONS, "change_id AS last_change_id")
        )

    def quarantine(self) -> DataFrame:
        """Return the distinct invalid changes with their rejection ``reason``."""
        return self._rejected.read()


def merge_dump(store: SnapshotTable, dump_path: str, quarantine_path: str) -> DataFrame:
    """Merge a newer, partial dump into an ``(s, p, o)`` table, replacing all triples of each subject in the dump.

    Return the triples of both sides with their ``action``. The old snapshot stays intact until the new one is complete.
    """
    existing_df = store.read()
    with open_dump(existing_df.sparkSession, dump_path, quarantine_path) as dump:
        actions = stage(merge_actions(existing_df, dump))
    store.publish(actions.filter("action != 'deleted'").select(*POSITIONS))
    return actions


def refresh_ranks(
    store: TripleStore, rank_table: SnapshotTable, predicate: str, iterations: int
) -> DataFrame:
    """Recompute and publish the ranks of the current graph. Return ``(node, old_rank, new_rank, action)``.

    Nearly every rank changes, so the inserts, updates and deletes are published as a single new snapshot.
    """
    actions = stage(
        rank_actions(
            rank_table.read(), pagerank(store.triples(), predicate, iterations)
        )
    )
    rank_table.publish(
        actions.filter("action != 'delete'").selectExpr("node", "new_rank AS rank")
    )
    return actions


def upsert_vertex_ids(
    dictionary: SnapshotTable, triples: DataFrame, predicate: str
) -> DataFrame:
    """Assign ids to link endpoints missing from the ``(vertex_id, node)`` dictionary, then validate and publish it.

    Return all entries with an ``is_new`` flag.
    """
    updated_df = stage(
        extend_dictionary(dictionary.read(), link_endpoints(triples, predicate))
    )
    require_one_to_one(updated_df, "vertex_id", "node")
    dictionary.publish(updated_df.select("vertex_id", "node"))
    return updated_df


def export_property_graph(
    triples: DataFrame, predicate: str, output_dir: str
) -> PropertyGraph:
    """Atomically commit the ``vertices`` and ``edges`` tables as a new version of ``output_dir`` and return them."""
    graph = build_property_graph(triples, predicate)
    with VersionedFolder(triples.sparkSession, output_dir).commit() as version_dir:
        vertices = write_and_read(graph.vertices, f"{version_dir}/vertices")
        return PropertyGraph(
            vertices, write_and_read(graph.edges, f"{version_dir}/edges")
        )
