"""Mutual link and triangle metrics for detecting link farms, where pages inflate each other's rank."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, count, count_if, expr

from linkrank.graph import Edges, Graph, open_link_graph
from linkrank.plans.lineage import checkpoint


def compute_link_farm_metrics(triples: DataFrame, predicate: str) -> DataFrame:
    """Return exact ``(node, n_neighbours, n_mutual, n_triangles, clustering)`` for every page, including hubs."""
    with open_link_graph(triples, predicate) as graph:
        return graph.labelled(compute_neighbourhood_metrics(graph, graph.neighbours()))


def compute_neighbourhood_metrics(
    graph: Graph, neighbours: Edges, *vertex_cols: str
) -> DataFrame:
    """Return the metrics of ``compute_link_farm_metrics`` keyed by ``id``, plus the given vertex columns."""
    degrees = checkpoint(
        neighbours.rows.groupBy(col("src").alias("id")).agg(
            count("*").alias("n_neighbours"), count_if("mutual").alias("n_mutual")
        )
    )
    clustering_expr = "if(n_neighbours < 2, 0d, 2d * n_triangles / (double(n_neighbours) * (n_neighbours - 1)))"
    return (
        graph.vertices.select("id", *vertex_cols)
        .join(degrees, "id", "left")
        .join(_count_triangles(neighbours, degrees), "id", "left")
        .fillna(0, ["n_neighbours", "n_mutual", "n_triangles"])
        .withColumn("clustering", expr(clustering_expr))
    )


def _count_triangles(neighbours: Edges, degrees: DataFrame) -> DataFrame:
    """Count triangles per vertex, enumerating each triangle once from its lowest-degree vertex.

    Adjacency lists hold only higher-degree neighbours, with ties broken by id. With m edges, a list has at most
    sqrt(2m) entries, and the largest hub has none. Two neighbours form a triangle with every vertex in both lists.
    """
    neighbour_degrees = neighbours.send(degrees).selectExpr(
        "dst AS id", "src AS other", "n_neighbours AS other_degree"
    )
    adjacency_lists = checkpoint(
        neighbours.hubs.join(
            neighbour_degrees, degrees.selectExpr("id", "n_neighbours AS degree")
        )
        .filter("degree < other_degree OR (degree = other_degree AND id < other)")
        .groupBy("id")
        .agg(collect_list("other").alias("above"))
    )
    edges = adjacency_lists.filter("size(above) > 1").selectExpr(
        "id AS corner", "above AS above_corner", "explode(above) AS id"
    )
    return (
        neighbours.hubs.join(edges, adjacency_lists)
        .selectExpr(
            "corner", "id", "explode(array_intersect(above_corner, above)) AS apex"
        )
        .selectExpr("explode(array(corner, id, apex)) AS id")
        .groupBy("id")
        .agg(count("*").alias("n_triangles"))
    )
