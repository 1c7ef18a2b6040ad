from linkrank.ranking import walks
from tests.support import LINK, make_triples_df, recorded_traffic, collect_sorted_rows


def test_later_walk_steps_avoid_full_link_scan_without_changing_results(
    spark, monkeypatch
):
    links = [(src, dst) for src in range(40) for dst in range(40)]
    monkeypatch.setattr(walks, "STEPS_PER_CHECKPOINT", 2)
    with recorded_traffic(spark) as recorded:
        visits = collect_sorted_rows(
            walks.pagerank_by_walks(
                make_triples_df(spark, links), LINK, 20, damping=0.4
            )
        )
    _, *later_step_metrics = [metrics for metrics in recorded if "n" in metrics.columns]
    assert (
        max(n_rows for metrics in later_step_metrics for _, n_rows in metrics.scans)
        < len(links) / 4
    )
    monkeypatch.setattr(walks, "partitions_for", lambda spark, n_rows: n_rows + 1)
    assert visits == collect_sorted_rows(
        walks.pagerank_by_walks(make_triples_df(spark, links), LINK, 20, damping=0.4)
    )
