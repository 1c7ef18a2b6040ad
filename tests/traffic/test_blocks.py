from dataclasses import replace

import pytest

from linkrank.graph import open_link_graph
from linkrank.plans.partitioning import TASK_ROWS_SETTING, overridden
from linkrank.ranking.iteration import rank_graph
from linkrank.ranking.methods import classic, make_converged_method, normalized
from tests.brute_force import ReferenceGraph, make_random_triples
from tests.support import (
    LINK,
    assert_rows_equal,
    make_df,
    recorded_traffic,
    collect_sorted_rows,
)


def test_large_graph_iteration_shuffles_at_most_one_row_per_block_pair(spark):
    triples = make_random_triples(100, 300)
    with overridden(spark, {TASK_ROWS_SETTING: "200"}), recorded_traffic(
        spark
    ) as recorded:
        with open_link_graph(make_df(spark, triples, "triples"), LINK) as graph:
            n_blocks = int(spark.conf.get("spark.sql.shuffle.partitions"))
            rankings = rank_graph(
                graph,
                {"rank": make_converged_method(1e-9)},
                max_iterations=9,
                must_settle=False,
            )
    assert_rows_equal(
        rankings.ranks("rank"), ReferenceGraph(triples).classic(9).items()
    )
    iteration_metrics = [
        metrics
        for metrics in recorded
        if any(name.endswith("_change") for name in metrics.columns)
    ]
    assert len(iteration_metrics) == 9
    for metrics in iteration_metrics:
        [(_, n_rows)] = metrics.shuffles
        assert n_rows <= n_blocks**2


def test_block_ranking_matches_row_ranking_with_hubs_duplicates_and_restarts(
    spark, salted
):
    methods = {
        "unmoved": classic(0),
        "fixed": classic(1),
        "settled": make_converged_method(0.5),
        "scaled": make_converged_method(1.0, scale_teleport=True, damping=0.5),
        "repeats": normalized(2),
        "restarted": replace(classic(2), start="n_rows_in", restart="out_degree"),
    }
    with open_link_graph(
        make_df(spark, make_random_triples(30, 60), "triples"), LINK
    ) as graph:
        row_rankings = rank_graph(graph, methods)
        with overridden(spark, {TASK_ROWS_SETTING: "1"}):
            block_rankings = rank_graph(graph, methods)
    assert block_rankings.iterations == row_rankings.iterations
    assert_rows_equal(block_rankings.table, collect_sorted_rows(row_rankings.table))
    assert not spark.sparkContext._jsc.getPersistentRDDs()
