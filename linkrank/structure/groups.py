"""Shared helpers for jobs that assign pages to groups. A grouping is a table of ``(id, label)``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from linkrank.graph import Graph
from linkrank.plans.lineage import checkpoint
from linkrank.plans.skew import HotKeys, join_skewed


def label_endpoints(edges: DataFrame, labels: DataFrame, max_degree: int) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` to the edges, dropping any edge with an unlabelled endpoint."""
    labelled_edges = edges
    for key in ("src", "dst"):
        hot_keys = HotKeys.find(edges, key, at_most=max_degree)
        labelled_edges = hot_keys.join(
            labelled_edges, labels.selectExpr(f"id AS {key}", f"label AS {key}_label")
        )
    return labelled_edges


def flatten_levels(levels: Sequence[DataFrame], n_ids: int) -> DataFrame:
    """Map each id in the first level to its final label, where each level groups the labels of the previous one.

    Levels are joined in reverse, starting from the smallest, so the large first level is joined only once.
    """
    labels = levels[-1]
    for level in reversed(levels[:-1]):
        joined = join_skewed(
            level,
            labels.selectExpr("id AS label", "label AS outer"),
            "label",
            "left",
            at_most=n_ids,
        )
        labels = joined.selectExpr("id", "coalesce(outer, label) AS label")
    return labels


def assign_pages_to_groups(graph: Graph, labels: DataFrame) -> DataFrame:
    """Return ``(id, node, label)`` for every page. Unlabelled pages become singleton groups."""
    pages = graph.vertices.join(labels, "id", "left")
    return checkpoint(pages.selectExpr("id", "node", "coalesce(label, id) AS label"))


def assign_group_names(
    graph: Graph, members: DataFrame, name_col: str, attributes: DataFrame | None = None
) -> DataFrame:
    """Return each ``node`` with its group's smallest term as ``name_col`` and the group size as ``n_pages``.

    Optional group-level ``attributes`` are left-joined on ``label``.
    """
    groups = members.groupBy("label").agg(
        F.min("node").alias(name_col), count("*").alias("n_pages")
    )
    if attributes is not None:
        groups = groups.join(attributes, "label", "left")
    joined = join_skewed(
        members.select("node", "label"), groups, "label", at_most=graph.n_pages
    )
    return checkpoint(joined.drop("label"))
