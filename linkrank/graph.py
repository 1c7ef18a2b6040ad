"""A link graph stored as adjacency lists for iterative jobs.

Terms are encoded as 64-bit ids. Each page's outgoing links are stored in one row, and the rows are partitioned by id
once. Each iteration joins its state to those rows without shuffling them, and its only shuffle carries values already
aggregated map-side per target. The links of hubs (pages with a very high out-degree) are stored in a separate table,
in shards of bounded size. Only the hubs' few state rows are replicated to those shards.
"""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from linkrank.operators.ids import TermIds
from linkrank.operators.links import count_degrees, link_pairs, links_and_subjects
from linkrank.plans.lineage import cached, checkpoint, checkpoint_with_metrics
from linkrank.plans.partitioning import co_partitioned, shuffle_partitions_for_files
from linkrank.plans.skew import HotKeys

IS_LINKED = "n_rows_in > 0 OR out_degree > 0"

# Number of values sent along a link that count as one row when sizing partitions.
_VALUES_PER_ROW = 8
# Number of bytes of page terms that count as one row when sizing partitions.
_TERM_BYTES_PER_ROW = 32


@dataclass(frozen=True)
class Edges:
    """Distinct edges, stored as adjacency lists.

    ``table`` has one row per source ``id`` and is partitioned by it. ``dst`` and the edge attributes in ``values`` are
    parallel arrays. Edges from ``hubs``, if any, are stored in ``hub_table`` instead, with one row per shard.
    """

    table: DataFrame
    hubs: HotKeys
    hub_table: DataFrame | None
    values: tuple[str, ...]

    @classmethod
    def lay_out(
        cls,
        edges: DataFrame,
        hubs: HotKeys | None = None,
        max_degree: int | None = None,
    ) -> "Edges":
        """Build and checkpoint adjacency lists from ``(src, dst, ...)`` rows.

        Edges are counted per source to find those that need sharding, unless the caller passes ``hubs`` (keyed on
        ``id``) or a ``max_degree`` low enough to rule them out.
        """
        if hubs is None:
            hubs = HotKeys.find(edges.selectExpr("src AS id"), "id", at_most=max_degree)
        adjacency = cls.pack(edges, hubs)
        return replace(adjacency, table=checkpoint(adjacency.table))

    @classmethod
    def pack(cls, edges: DataFrame, hubs: HotKeys) -> "Edges":
        """Like ``lay_out``, but leave ``table`` for the caller to checkpoint after adding more data."""
        value_cols = tuple(name for name in edges.columns if name not in ("src", "dst"))
        non_hub_edges, hub_edges = hubs.split(
            (checkpoint(edges) if hubs else edges).withColumnRenamed("src", "id")
        )
        hub_table = (
            checkpoint(_pack_edges(hubs.spread(hub_edges), hubs.join_keys, value_cols))
            if hubs
            else None
        )
        return cls(
            _pack_edges(non_hub_edges, ["id"], value_cols), hubs, hub_table, value_cols
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The edge list, with one ``(src, dst, ...)`` row per edge."""
        non_hub_edges = self._unpack(self.table, [])
        return (
            non_hub_edges.union(self._unpack(self.hub_table, []))
            if self.hubs
            else non_hub_edges
        )

    def send(self, state: DataFrame) -> DataFrame:
        """Join ``state`` on the source ``id``, adding its other columns to each outgoing edge."""
        return self._send(self.table.join(state, "id"), state)

    def send_attached(
        self, joined_df: DataFrame, hub_df: DataFrame | None = None
    ) -> DataFrame:
        """Like ``send``, for state that is already joined with the adjacency arrays of ``table``.

        Pass the hub rows of ``joined_df`` separately as ``hub_df`` to avoid a second full scan to find them.
        """
        return self._send(
            joined_df,
            (joined_df if hub_df is None else hub_df).drop("dst", *self.values),
        )

    def gather(self, state: DataFrame, *aggregates: Column) -> DataFrame:
        """Send ``state`` along the edges and aggregate it by destination ``id``."""
        return self.send(state).groupBy(expr("dst AS id")).agg(*aggregates)

    @contextmanager
    def cached(self) -> Iterator["Edges"]:
        with cached(self.table), cached(self.hub_table) if self.hubs else nullcontext():
            yield self

    def _send(self, joined_df: DataFrame, state: DataFrame) -> DataFrame:
        state_cols = [name for name in state.columns if name != "id"]
        non_hub_messages = self._unpack(joined_df, state_cols)
        if not self.hubs:
            return non_hub_messages
        shards = self.hubs.replicate(state, only_hot=True).join(
            self.hub_table, self.hubs.join_keys
        )
        return non_hub_messages.union(self._unpack(shards, state_cols))

    def _unpack(
        self, adjacency_df: DataFrame, passthrough_cols: list[str]
    ) -> DataFrame:
        explode_expr = (
            f"inline(arrays_zip(dst, {', '.join(self.values)}))"
            if self.values
            else "explode(dst) AS dst"
        )
        return adjacency_df.selectExpr("id AS src", explode_expr, *passthrough_cols)


@dataclass(frozen=True)
class Graph:
    """All pages and their links. Only valid inside the ``open_graph`` block that created it.

    ``table`` and ``hub_table`` follow the ``Edges`` layout, with the arrays ``dst`` and ``weight``. ``table`` has one
    row per page, with its ``node``, ``out_degree``, ``out_weight`` and ``n_rows_in``. ``n_rows_in``, ``n_links`` and
    the two ``max_`` fields include duplicate links, so they are upper bounds on the distinct counts.
    """

    table: DataFrame
    hubs: HotKeys
    hub_table: DataFrame | None
    n_pages: int
    n_subjects: int
    n_links: int
    max_in_degree: int
    max_out_degree: int

    @cached_property
    def vertices(self) -> DataFrame:
        """One row per page, without its links, partitioned by ``id``."""
        return self.table.drop("dst", "weight")

    @cached_property
    def edges(self) -> Edges:
        """The distinct links, without weights."""
        hub_table = self.hub_table.drop("weight") if self.hubs else None
        return Edges(self.table.select("id", "dst"), self.hubs, hub_table, ())

    @cached_property
    def weighted_edges(self) -> Edges:
        return Edges(
            self.table.select("id", "dst", "weight"),
            self.hubs,
            self.hub_table,
            ("weight",),
        )

    def join_pages(self, df: DataFrame) -> DataFrame:
        """Left join ``table`` with ``df``, which must be unique on ``id``. The links are not shuffled."""
        return self.table.join(df, "id", "left")

    def popular_targets(self) -> HotKeys:
        """Return the hot keys for joining the edges on ``dst``."""
        targets = self.vertices.selectExpr("id AS dst", "n_rows_in")
        return HotKeys.from_counts(
            targets, "dst", "n_rows_in", at_most=self.max_in_degree
        )

    def reversed_edges(self) -> Edges:
        """Return the reversed edges, for sending messages from targets to sources."""
        hubs = HotKeys.from_counts(
            self.vertices, "id", "n_rows_in", at_most=self.max_in_degree
        )
        return Edges.lay_out(
            self.edges.rows.selectExpr("dst AS src", "src AS dst"), hubs
        )

    def neighbours(self) -> Edges:
        """Return the edges in both directions, excluding self-loops. ``mutual`` flags reciprocal links."""
        symmetric_edges = (
            self.edges.rows.filter("src != dst")
            .selectExpr("stack(2, src, dst, dst, src) AS (src, dst)")
            .groupBy("src", "dst")
            .agg(expr("count(*) = 2 AS mutual"))
        )
        degrees = self.vertices.selectExpr("id", "n_rows_in + out_degree AS degree")
        hubs = HotKeys.from_counts(
            degrees, "id", "degree", at_most=self.max_in_degree + self.max_out_degree
        )
        return Edges.lay_out(symmetric_edges, hubs)

    def identified(self, df: DataFrame) -> DataFrame:
        """Replace ``node`` with ``id``, dropping nodes that are not in the graph. Assumes few rows per node."""
        return df.join(self.vertices.select("node", "id"), "node").drop("node")

    def labelled(self, df: DataFrame) -> DataFrame:
        """Replace ``id`` with ``node``. Assumes few rows per id. The checkpointed result outlives the graph."""
        return checkpoint(self.vertices.select("id", "node").join(df, "id").drop("id"))

    @contextmanager
    def with_attributes(self, attributes: DataFrame) -> Iterator["Graph"]:
        """Yield the graph with extra vertex ``attributes``, which must be unique on ``id``. Missing values are null."""
        table = checkpoint(self.join_pages(attributes))
        with cached(table):
            yield replace(self, table=table)

    @contextmanager
    def links_only(self, *, weighted: bool) -> Iterator["Graph"]:
        """Yield the graph without isolated pages or terms, for repeated scans. Cached rows are always read in full.

        Weights, and therefore ``weighted_edges``, are only available if ``weighted`` is true. Even then, a page whose
        links all have weight 1 stores no weights, and those edges have a null ``weight``.
        """
        linked_pages = self.table.filter(IS_LINKED).drop("node")
        compact_weights = expr(
            "if(array_min(weight) = 1 AND array_max(weight) = 1, array(), weight)"
        )
        table = checkpoint(
            linked_pages.withColumn("weight", compact_weights)
            if weighted
            else linked_pages.drop("weight", "out_weight")
        )
        with cached(table):
            yield replace(self, table=table)


def open_link_graph(
    triples: DataFrame, predicate: str, *, n_rankings: int = 1
) -> AbstractContextManager[Graph]:
    """Open the link graph of one predicate, with every subject as a page. Edges are weighted by triple count."""
    links = link_pairs(triples, predicate, distinct=False)
    return open_graph(
        links, links_and_subjects(triples, predicate), n_rankings=n_rankings
    )


@contextmanager
def open_graph(
    links: DataFrame, with_pages: DataFrame | None = None, *, n_rankings: int = 1
) -> Iterator[Graph]:
    """Build a graph from ``links`` and keep it cached and co-partitioned for the duration of a ``with`` block.

    ``links`` has the term columns ``src`` and ``dst`` and is scanned twice. A row with a null ``dst`` only declares a
    page. An edge's weight is the sum of its rows' ``weight``, or its row count if that column is absent. If given,
    ``with_pages`` holds the same links plus rows that declare extra pages, and replaces ``links`` in the first scan.

    A task reads one value per link for each of the ``n_rankings`` in a pass, so more rankings get smaller partitions.
    """
    links_and_pages = links if with_pages is None else with_pages
    with shuffle_partitions_for_files(links_and_pages):
        pages, metrics = checkpoint_with_metrics(
            count_degrees(links_and_pages, expr("bool_or(is_source) AS is_subject")),
            {
                "n_pages": expr("count(*)"),
                "n_subjects": expr("count_if(is_subject)"),
                "n_links": expr("coalesce(sum(out_degree), 0)"),
                "max_in_degree": expr("coalesce(max(in_degree), 0)"),
                "max_out_degree": expr("coalesce(max(out_degree), 0)"),
                "term_bytes": expr("coalesce(sum(octet_length(string(node))), 0)"),
            },
        )
    n_rows = max(
        metrics["n_pages"] + metrics["n_links"],
        metrics["n_links"] * n_rankings // _VALUES_PER_ROW,
        metrics.pop("term_bytes") // _TERM_BYTES_PER_ROW,
    )
    with co_partitioned(links.sparkSession, n_rows):
        term_ids = TermIds.number(
            pages.selectExpr(
                "node", "in_degree AS n_rows_in", "out_degree AS n_rows_out"
            )
        )
        hubs = HotKeys.from_counts(
            term_ids.table, "id", "n_rows_out", at_most=metrics["max_out_degree"]
        )
        weight = expr(
            "sum(weight) AS weight"
            if "weight" in links.columns
            else "count(*) AS weight"
        )
        edges = (
            term_ids.encode(links.filter("dst IS NOT NULL"), "src", "dst")
            .groupBy("src", "dst")
            .agg(weight)
        )
        adjacency = Edges.pack(edges, hubs)
        table = checkpoint(
            _join_packed_edges(term_ids.table.drop("n_rows_out"), adjacency)
        )
        with replace(adjacency, table=table).cached():
            yield Graph(table, hubs, adjacency.hub_table, **metrics)


def _pack_edges(
    edges: DataFrame, key_cols: list[str], value_cols: tuple[str, ...]
) -> DataFrame:
    array_cols = ("dst", *value_cols)
    return (
        edges.repartition(*key_cols)
        .sortWithinPartitions(*key_cols)
        .groupBy(*key_cols)
        .agg(expr(f"collect_list(struct({', '.join(array_cols)})) AS edges"))
        .selectExpr(*key_cols, *(f"edges.{name} AS {name}" for name in array_cols))
    )


def _join_packed_edges(pages: DataFrame, adjacency: Edges) -> DataFrame:
    """Add each page's adjacency list, out-degree and total outgoing weight. Hubs get only the two totals."""
    degree_expr = "bigint(array_size(dst))"
    weight_expr = "aggregate(weight, 0d, (total, one) -> total + one)"
    pages = pages.join(adjacency.table, "id", "left")
    if adjacency.hubs:
        hub_totals = expr(f"sum({degree_expr}) AS hub_degree"), expr(
            f"sum({weight_expr}) AS hub_weight"
        )
        pages = pages.join(
            adjacency.hub_table.groupBy("id").agg(*hub_totals), "id", "left"
        )
        degree_expr = f"coalesce(hub_degree, {degree_expr})"
        weight_expr = f"coalesce(hub_weight, {weight_expr})"
    return pages.selectExpr(
        "* EXCEPT (dst)",
        "coalesce(dst, array()) AS dst",
        f"coalesce({degree_expr}, 0) AS out_degree",
        f"coalesce({weight_expr}, 0) AS out_weight",
    ).drop("hub_degree", "hub_weight")
