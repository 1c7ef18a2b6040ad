from linkrank.operators.spellings import canonicalize_iris
from linkrank.plans.lineage import checkpoint
from tests.support import (
    LINK,
    assert_rows_equal,
    make_triples_df,
    link_rows,
    recorded_traffic,
)

BASE_IRI = "http://kb.example/"


def test_triples_with_canonical_iris_are_not_shuffled(spark):
    links = [
        (f"{BASE_IRI}{src}", f"{BASE_IRI}{dst}")
        for src in range(30)
        for dst in range(30)
    ]
    with recorded_traffic(spark) as recorded:
        triples = make_triples_df(
            spark,
            [*links, ("a", f"{BASE_IRI}1"), (f"{BASE_IRI}1", "b#top"), ("a", "b")],
        )
        canonical_triples = checkpoint(
            canonicalize_iris(triples, LINK, BASE_IRI, fold_repeats=False)
        )
    assert_rows_equal(
        canonical_triples,
        link_rows(
            [
                *links,
                *((BASE_IRI + src, BASE_IRI + dst) for src, dst in ("a1", "1b", "ab")),
            ]
        ),
    )
    assert (
        max(
            n_rows
            for metrics in recorded
            for columns, n_rows in metrics.shuffles
            if "p" in columns
        )
        < 10
    )
