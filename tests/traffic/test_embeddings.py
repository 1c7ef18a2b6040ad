from linkrank.learning import embeddings
from tests.brute_force import make_random_triples
from tests.support import LINK, collect_by_key, make_df, recorded_traffic


def test_embeddings_are_shuffled_in_chunks_and_match_single_pass(spark, monkeypatch):
    triples = make_df(spark, make_random_triples(30, 90), "triples")
    with recorded_traffic(spark) as recorded:
        chunked_embeddings = collect_by_key(
            embeddings.page_embeddings(triples, LINK, dimensions=12)
        )
    assert (
        max(len(columns) for metrics in recorded for columns, _ in metrics.shuffles)
        < 12
    )
    monkeypatch.setattr(embeddings, "AXES_PER_PASS", 12)
    assert chunked_embeddings == collect_by_key(
        embeddings.page_embeddings(triples, LINK, dimensions=12)
    )
