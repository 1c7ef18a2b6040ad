import random
from itertools import combinations, permutations

import numpy as np
import pytest
from linkrank.learning.embeddings import page_embeddings
from linkrank.learning.spam import area_under_roc, score_spam
from linkrank.queries.settings import LINKS_TO, TYPE
from linkrank.sources.tables import read_table
from tests.brute_force import EDGE_CASE_TRIPLES, ReferenceGraph, make_random_triples
from tests.support import LINK, collect_by_key, make_df, link_rows, page_iri

PAGES_BY_TOPIC = {name: [f"{name}{number}" for number in range(30)] for name in "abc"}


def make_clustered_triples():
    """Build triples for three topic clusters whose pages link within their topic and to a shared portal."""
    rng = random.Random(1)
    links = [
        (src, dst)
        for topic_pages in PAGES_BY_TOPIC.values()
        for src in topic_pages
        for dst in [*rng.sample(topic_pages, 4), "portal"]
    ]
    return link_rows(links) + EDGE_CASE_TRIPLES


def test_score_spam_detects_unlabelled_link_farms(spark, salted):
    link_farms = [[f"farm{farm}-{number}" for number in range(5)] for farm in range(6)]
    triples = make_random_triples(80, 160) + link_rows(
        pair for farm in link_farms for pair in permutations(farm, 2)
    )
    spam = [(page_iri(page), True) for farm in link_farms for page in farm]
    non_spam = [(page_iri(number), False) for number in range(80)]
    training_df = make_df(
        spark,
        [*spam[:15], *non_spam[:40], ("<gone>", True), ("_:b", None)],
        "node string, is_spam boolean",
    )
    scores = score_spam(make_df(spark, triples, "triples"), LINK, training_df)
    assert collect_by_key(scores).keys() == ReferenceGraph(triples).pages
    assert all(0 <= score <= 1 for score in collect_by_key(scores).values())
    assert (
        area_under_roc(
            scores,
            make_df(spark, spam[15:] + non_spam[40:], "node string, is_spam boolean"),
        )
        > 0.95
    )
    assert area_under_roc(scores, training_df.filter("is_spam")) is None


def test_nearest_embedding_has_same_topic(spark, salted):
    vectors = collect_by_key(
        page_embeddings(make_df(spark, make_clustered_triples(), "triples"), LINK)
    )
    assert vectors.keys() == ReferenceGraph(make_clustered_triples()).pages
    assert np.linalg.norm(list(vectors.values()), axis=1) == pytest.approx(1, abs=1e-4)
    pages = [
        page_iri(page)
        for topic_pages in PAGES_BY_TOPIC.values()
        for page in topic_pages
    ]
    cosine_similarities = {
        (a, b): np.dot(vectors[a], vectors[b]) for a, b in combinations(pages, 2)
    }
    for page in pages:
        a, b = max(
            (pair for pair in cosine_similarities if page in pair),
            key=cosine_similarities.get,
        )
        assert a[1] == b[1]
