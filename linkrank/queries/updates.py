"""Jobs that update stored tables. An empty ``output`` is first initialized from the knowledge base's tables."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import maintenance
from linkrank.plans.workspace import new_folder_path
from linkrank.queries import sql
from linkrank.queries.inputs import read_latest_ranks, unpack_dump
from linkrank.queries.settings import ITERATIONS, LINKS_TO
from linkrank.sources.tables import SCHEMAS, read_table
from linkrank.sources.versions import SnapshotTable, VersionedFolder


def apply_triple_changes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed to the stored triples and return each triple with the id of its latest change."""
    store = maintenance.TripleStore(spark, output or new_folder_path(spark, "store"))
    store.rewrite(
        read_table(spark, data_dir, "triple_changes"),
        initial=read_table(spark, data_dir, "triples"),
    )
    return store.triples()


APPLY_TRIPLE_CHANGES_SQL = f"WITH {sql.UPDATED_TRIPLES} SELECT * FROM updated"


def merge_dump_into_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the newer, partial dump into the stored triples and return the merge action for each triple."""
    output = output or new_folder_path(spark, "store")
    store = SnapshotTable(spark, f"{output}/triples", SCHEMAS["triples"])
    store.initialize(read_table(spark, data_dir, "triples"))
    with VersionedFolder(spark, f"{output}/quarantine").commit() as quarantine:
        return maintenance.merge_dump(store, unpack_dump(spark, data_dir), quarantine)


MERGE_DUMP_INTO_STORE_SQL = f"""
WITH {sql.GRAPH}, {sql.DUMP},
dumped AS (SELECT s, p, o FROM dump)
SELECT *, 'inserted' AS action FROM (FROM dumped EXCEPT FROM complete)
UNION ALL
SELECT *, 'kept' FROM (FROM dumped INTERSECT FROM complete)
UNION ALL
SELECT *, if(s IN (SELECT s FROM dumped), 'deleted', 'kept') FROM (FROM complete EXCEPT FROM dumped)"""


def refresh_rank_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the change feed, recompute and publish the ranks, and return the row-level changes to the rank table."""
    output = output or new_folder_path(spark, "refresh")
    store = maintenance.TripleStore(spark, f"{output}/graph")
    store.rewrite(
        read_table(spark, data_dir, "triple_changes"),
        initial=read_table(spark, data_dir, "triples"),
    )
    rank_table = SnapshotTable(spark, f"{output}/ranks", maintenance.RANK_TABLE_SCHEMA)
    rank_table.initialize(read_latest_ranks(spark, data_dir))
    return maintenance.refresh_ranks(store, rank_table, LINKS_TO, ITERATIONS)


REFRESH_RANK_TABLE_SQL = f"""
WITH {sql.UPDATED_TRIPLES}, {sql.graph("updated")}, {sql.STORED_RANKS}
SELECT node, stored.rank AS old_rank, fresh.rank AS new_rank,
       CASE WHEN stored.rank IS NULL THEN 'insert' WHEN fresh.rank IS NULL THEN 'delete' ELSE 'update' END AS action
FROM stored FULL JOIN {sql.CLASSIC} fresh USING (node)"""


def upsert_vertex_ids(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the current link graph's nodes into the vertex id dictionary, preserving existing ids."""
    vertex_table = SnapshotTable(
        spark, output or new_folder_path(spark, "dictionary"), SCHEMAS["vertices"]
    )
    vertex_table.initialize(read_table(spark, data_dir, "vertices"))
    return maintenance.upsert_vertex_ids(
        vertex_table, read_table(spark, data_dir, "triples"), LINKS_TO
    )


DICTIONARY_NODES_SQL = f"""
WITH {sql.GRAPH} SELECT node, vertex_id IS NULL AS is_new FROM vertices FULL JOIN endpoints USING (node)"""
