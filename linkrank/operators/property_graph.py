"""Convert link triples to vertex and edge tables with numeric ids, the input format of graph libraries."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, lit

from linkrank.functions.terms import format_iri
from linkrank.operators.ids import TermIds, assign_unique_ids, require_one_to_one
from linkrank.operators.links import link_endpoints, link_pairs
from linkrank.plans.skew import (
    HotKeys,
    fits_broadcast,
    collapse_duplicates,
    expand_duplicates,
)


@dataclass(frozen=True)
class PropertyGraph:
    """A graph with ``(id, node)`` vertices and one ``(src, dst, predicate)`` edge per link triple, duplicates kept."""

    vertices: DataFrame
    edges: DataFrame

    def labelled_edges(self) -> DataFrame:
        """Return the edges with both ids and terms, as ``(src_id, dst_id, src, dst, predicate)``."""
        edges = self.edges.selectExpr("src AS src_id", "dst AS dst_id", "predicate")
        lookups = {
            f"{endpoint}_id": self.vertices.toDF(f"{endpoint}_id", endpoint)
            for endpoint in ("src", "dst")
        }
        if fits_broadcast(self.vertices):
            labelled = reduce(
                lambda df, key: df.join(broadcast(lookups[key]), key), lookups, edges
            )
        else:
            collapsed = reduce(
                lambda df, key: HotKeys.find(edges, key).join(df, lookups[key]),
                lookups,
                collapse_duplicates(edges),
            )
            labelled = expand_duplicates(collapsed)
        return labelled.select("src_id", "dst_id", "src", "dst", "predicate")


def build_property_graph(triples: DataFrame, predicate: str) -> PropertyGraph:
    """Assign ids to the endpoints of a predicate's links, validate that the ids are unique, and encode the links."""
    ids = TermIds.number(link_endpoints(triples, predicate))
    require_one_to_one(ids.table, "id")
    edges = ids.encode(link_pairs(triples, predicate, distinct=False), "src", "dst")
    return PropertyGraph(
        ids.table.select("id", "node"),
        edges.select("src", "dst", lit(format_iri(predicate)).alias("predicate")),
    )


def label_ranks(ranks_by_id: DataFrame, vertices: DataFrame) -> DataFrame:
    """Join a graph library's ``(id, rank)`` output to ``vertices`` and return ``(id, node, rank)``."""
    return ranks_by_id.join(vertices, "id").select("id", "node", "rank")


def extend_dictionary(dictionary: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add the distinct ``nodes`` that are missing from a ``(vertex_id, node)`` dictionary, flagged as ``is_new``.

    Existing ids are stable and are never reassigned to another node.
    """
    missing_nodes = nodes.join(dictionary, "node", "left_anti")
    new_entries = assign_unique_ids(
        missing_nodes, dictionary.selectExpr("vertex_id AS id")
    )
    existing_entries = dictionary.selectExpr("node", "vertex_id", "false AS is_new")
    return existing_entries.unionByName(
        new_entries.selectExpr("node", "id AS vertex_id", "true AS is_new")
    )
