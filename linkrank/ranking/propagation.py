"""Delta-based PageRank, whose cost per iteration decreases as fewer pages have a rank change to propagate.

The only loop state is the latest changes, as ``(id, change)``. Changes from all iterations are summed to get the ranks.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkrank.graph import IS_LINKED, Graph
from linkrank.plans.lineage import checkpoint, checkpoint_counting
from linkrank.ranking.methods import ChangePropagation

_CHANGES_PER_SUM = 16


def propagate_changes(
    graph: Graph, method: ChangePropagation, max_iterations: int
) -> tuple[DataFrame, int | None]:
    """Return ``(id, rank)`` for the linked pages, and the iteration count (None if the ranks did not converge)."""
    history = [
        checkpoint(
            graph.vertices.filter(IS_LINKED).selectExpr(
                "id", f"{method.first_rank()} AS change"
            )
        )
    ]
    for iteration in count():
        changes, n_changed = checkpoint_counting(
            propagate_step(graph, method, history[-1])
        )
        if n_changed == 0 or iteration >= max_iterations:
            return _sum_changes(history).toDF("id", "rank"), (
                None if n_changed else iteration
            )
        if len(history) == _CHANGES_PER_SUM:
            history = [checkpoint(_sum_changes(history))]
        history.append(changes)


def propagate_step(
    graph: Graph, method: ChangePropagation, changes: DataFrame
) -> DataFrame:
    """Propagate ``changes`` one hop and return the resulting changes.

    Active pages are on the left side of the join, so a partition with no active pages skips reading its links.
    """
    active_pages = changes.filter(method.is_sent("change")).join(graph.table, "id")
    contributions = active_pages.selectExpr(
        "id", "dst", "weight", "try_divide(change, out_weight) AS share"
    )
    messages = graph.weighted_edges.send_attached(contributions)
    return messages.groupBy(expr("dst AS id")).agg(
        expr(f"{method.damping}d * sum(share * weight) AS change")
    )


def _sum_changes(changes: list[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, changes)
        .groupBy("id")
        .agg(expr("sum(change) AS change"))
    )
