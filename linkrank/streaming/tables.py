"""Streaming jobs that maintain a graph's triple, degree and rank tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, md5, when

from linkrank.functions.terms import format_iri
from linkrank.jobs.maintenance import RANK_TABLE_SCHEMA, TripleStore
from linkrank.operators.changes import IS_VALID, changed_states, last_states
from linkrank.operators.links import count_degrees, link_pairs
from linkrank.operators.triples import POSITIONS, find_triples
from linkrank.plans.lineage import checkpoint
from linkrank.plans.partitioning import clone_session
from linkrank.ranking.pagerank import pagerank
from linkrank.sources.ntriples import (
    extract_malformed_lines,
    parse_lines,
    extract_triples,
    clear_valid_line_text,
)
from linkrank.sources.versions import SnapshotTable, UpsertTable, VersionedFolder
from linkrank.streaming.job import StreamJob


class TripleLoader(StreamJob):
    """Load a stream of N-Triples lines into a table of distinct triples, with occurrence counts in ``n_seen``."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(root)
        self._spark = spark
        schema = "s string, p string, o string, n_seen bigint"
        self._triples = UpsertTable(
            spark, f"{root}/triples", schema, POSITIONS, _sum_triple_counts
        )
        self._malformed = VersionedFolder(spark, f"{root}/quarantine")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return clear_valid_line_text(parse_lines(stream))

    def write(self, batch_df: DataFrame, version: int) -> None:
        parsed = checkpoint(batch_df)
        if version not in self._malformed.versions():
            with self._malformed.commit(version) as path:
                extract_malformed_lines(parsed).write.parquet(path)
        self._triples.upsert(
            _sum_triple_counts(extract_triples(parsed).withColumn("n_seen", lit(1))),
            version,
        )

    def triples(self) -> DataFrame:
        return self._triples.read()

    def quarantine(self) -> DataFrame:
        """Return the quarantined malformed lines as ``(file_name, line_text, reason)``."""
        reader = self._spark.read.schema(
            "file_name string, line_text string, reason string"
        )
        return reader.parquet(*self._malformed.versions().values())


class LinkDegrees(StreamJob):
    """Incrementally maintain each page's ``in_degree`` and ``out_degree`` from a change feed.

    Each micro-batch updates only the endpoints of links that it actually adds or removes, and reads only the affected
    buckets of the link table. ``n_buckets`` sets the bucket count and defaults to the number of shuffle partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        predicate: str,
        n_buckets: int | None = None,
    ):
        super().__init__(root)
        self._predicate = predicate
        n_buckets = n_buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._links = TripleStore(spark, f"{root}/links", n_buckets)
        schema = "node string, in_degree bigint, out_degree bigint"
        self._degrees = UpsertTable(
            spark, f"{root}/degrees", schema, ["node"], _sum_degrees
        )

    def initialize(self, triples: DataFrame) -> None:
        """Load the graph snapshot that precedes the change feed. No-op if already initialized."""
        self._links.initialize(find_triples(triples, p=format_iri(self._predicate)))
        self._degrees.initialize(
            count_degrees(
                link_pairs(self._links.triples(), self._predicate, distinct=False)
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(col("p") == format_iri(self._predicate))

    def write(self, batch_df: DataFrame, version: int) -> None:
        self._degrees.upsert(
            self._degree_changes(checkpoint(changed_states(batch_df)), version), version
        )
        self._links.apply(batch_df, version)

    def degrees(self) -> DataFrame:
        """Return ``(node, in_degree, out_degree)`` for nodes with at least one link."""
        return self._degrees.read().filter("in_degree > 0 OR out_degree > 0")

    def _degree_changes(self, updates: DataFrame, version: int) -> DataFrame:
        old_states = checkpoint(
            self._links.states_of(updates.select(*POSITIONS), version - 1)
        )
        new_states = last_states(old_states.unionByName(updates))
        unpivot_expr = (
            "stack(2, s, 0, sign, o, sign, 0) AS (node, in_degree, out_degree)"
        )
        signed_states = new_states.withColumn("sign", lit(1)).unionByName(
            old_states.withColumn("sign", lit(-1))
        )
        return _sum_degrees(
            signed_states.filter("present").selectExpr(unpivot_expr)
        ).filter("in_degree != 0 OR out_degree != 0")


class RankRefresh(StreamJob):
    """Recompute classic PageRank and publish a full snapshot after each micro-batch of a change feed.

    A single new link can affect every rank, so each batch requires a full recomputation. Set the trigger interval
    accordingly. The stored graph is updated incrementally. Objects of non-link triples are hashed to save space, since
    only their subjects affect the ranking.
    """

    def __init__(self, spark: SparkSession, root: str, predicate: str, iterations: int):
        super().__init__(root)
        self._predicate = predicate
        self._iterations = iterations
        # Ranking modifies the session config and runs on the streaming thread, so isolate it from the caller's session.
        spark = clone_session(spark)
        self._store = TripleStore(spark, f"{root}/graph")
        self._ranks = SnapshotTable(spark, f"{root}/ranks", RANK_TABLE_SCHEMA)

    def initialize(self, triples: DataFrame) -> None:
        """Load the graph snapshot that precedes the change feed. No-op if already initialized."""
        self._store.initialize(self._narrow(triples, lit(True)))

    def catch_up(self, stream: DataFrame) -> None:
        """Process all available data. If no changes have ever arrived, publish the ranks of the initial graph."""
        super().catch_up(stream)
        self._publish(0)

    def write(self, batch_df: DataFrame, version: int) -> None:
        self._store.apply(self._narrow(batch_df, expr(IS_VALID)), version)
        self._publish(version)

    def ranks(self) -> DataFrame:
        """Return the latest published ``(node, rank)`` snapshot."""
        return self._ranks.read()

    def _publish(self, version: int) -> None:
        published_version = self._ranks.version()
        if published_version is None or published_version < version:
            self._ranks.publish(
                pagerank(self._store.triples(), self._predicate, self._iterations),
                version,
            )

    def _narrow(self, rows: DataFrame, is_valid: Column) -> DataFrame:
        """Hash the objects of valid non-link triples. The hash is enough to match later deletes to their triples."""
        should_hash = is_valid & (col("p") != format_iri(self._predicate))
        return rows.withColumn("o", when(should_hash, md5("o")).otherwise(col("o")))


def _sum_triple_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*POSITIONS).agg(F.sum("n_seen").alias("n_seen"))


def _sum_degrees(rows: DataFrame) -> DataFrame:
    return rows.groupBy("node").agg(
        F.sum("in_degree").alias("in_degree"), F.sum("out_degree").alias("out_degree")
    )
