"""Resumable PageRank. Each completed iteration is checkpointed so that a later run can resume from the latest one."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_xor, count, lit, xxhash64

from linkrank.graph import Graph, open_link_graph
from linkrank.operators.ranks import DAMPING
from linkrank.plans.lineage import checkpoint
from linkrank.ranking.iteration import initialize_ranks, update_ranks
from linkrank.ranking.methods import classic
from linkrank.sources.versions import SnapshotTable


class CheckpointMismatchError(RuntimeError):
    """Raised when the work directory contains checkpoints for a different graph or different options."""


def resumable_pagerank(
    triples: DataFrame,
    predicate: str,
    iterations: int,
    work_dir: str,
    *,
    scale_teleport: bool = False,
    damping: float = DAMPING,
    on_saved: Callable[[int], None] | None = None,
) -> DataFrame:
    """Compute classic PageRank, resuming from ``work_dir``, and return ``(node, rank, resumed_after)``.

    ``resumed_after`` is the number of completed iterations found in ``work_dir``. A partially written iteration is
    ignored and recomputed. ``on_saved`` is called with the iteration number after each commit.
    """
    spark = triples.sparkSession
    methods = {"rank": classic(iterations, scale_teleport, damping)}
    ranks_table = SnapshotTable(spark, f"{work_dir}/ranks", "id bigint, rank double")
    with open_link_graph(triples, predicate) as graph:
        options = f"predicate={predicate} iterations={iterations} scale_teleport={scale_teleport} damping={damping}"
        _register_or_validate_run(
            SnapshotTable(spark, f"{work_dir}/signature", "signature string"),
            graph,
            options,
        )
        resumed_after = ranks_table.version() or 0
        pages = (
            graph.join_pages(ranks_table.read())
            if resumed_after
            else initialize_ranks(graph, methods)
        )
        for iteration in range(resumed_after + 1, iterations + 1):
            ranks_table.publish(
                update_ranks(graph, methods, pages).select("id", "rank"), iteration
            )
            if on_saved is not None:
                on_saved(iteration)
            pages = graph.join_pages(ranks_table.read())
        ranks = checkpoint(pages.select("node", "rank"))
    return ranks.withColumn("resumed_after", lit(resumed_after))


def _register_or_validate_run(
    signature_table: SnapshotTable, graph: Graph, options: str
) -> None:
    """Store the run signature on first use, or validate it against the stored signature."""
    pages = graph.vertices.select("id", "node")
    links = graph.edges.rows
    signature = f"{options} pages={_compute_fingerprint(pages)} links={_compute_fingerprint(links)}"
    if signature_table.version() is None:
        signature_table.publish(
            pages.sparkSession.range(1, numPartitions=1).select(
                lit(signature).alias("signature")
            )
        )
    elif (stored_signature := signature_table.read().first().signature) != signature:
        raise CheckpointMismatchError(
            f"The work folder was made for [{stored_signature}], not for [{signature}]."
        )


def _compute_fingerprint(distinct_rows: DataFrame) -> str:
    """Return a digest of a set of distinct rows, independent of row order and partitioning."""
    n_rows, digest = distinct_rows.agg(
        count("*"), bit_xor(xxhash64(*distinct_rows.columns))
    ).first()
    return f"{n_rows}:{digest}"
