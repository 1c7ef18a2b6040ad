from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from linkrank.llm import queries
from linkrank.llm.string_kernel import LandmarkKernel
from linkrank.llm.toxicity import score_toxicity, train_toxicity
from tests.llm.support import (
    make_documents_df,
    preserves_extra_columns,
    make_random_text,
    read_table_rows,
)

# These insults and their obfuscated variants below are synthetic test data.
INSULTS = ["blockhead", "dimwitted", "scoundrel"]
LABELS_SCHEMA = "doc_id bigint, toxic int"


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        f"{make_random_text(n, 8)}. {make_random_text(n + 500, 4)} {INSULTS[n % 3] * (n < 90)} {make_random_text(n + 900, 3)}."
        for n in range(300)
    ]
    labels = [
        *((n, int(n < 90)) for n in range(302)),
        (0, 0),
        (200, None),
        (None, 1),
        (999, 1),
    ]
    return train_toxicity(
        make_documents_df(spark, [*texts, None, ""]),
        spark.createDataFrame(labels, LABELS_SCHEMA),
        n_landmarks=64,
    )


def test_kernel_matches_brute_force_sum_over_subsequences():
    def featurize(word: str) -> dict[str, float]:
        padded, weights = f"^{word}$", Counter()
        for indices in combinations(range(len(padded)), 3):
            if (n_skipped := indices[2] - indices[0] - 2) <= 2:
                weights["".join(padded[i] for i in indices)] += 0.7**n_skipped
        return {
            key: weight / np.linalg.norm(list(weights.values()))
            for key, weight in weights.items()
        }

    words = ["", "a", "aaaaaa", "cart", "cat", "çà", *make_random_text(0, 600).split()]
    landmarks = ["cat", "aaa", "bake"]
    expected = [
        [
            sum(
                weight * landmark_vector.get(key, 0)
                for key, weight in word_vector.items()
            )
            ** 2
            for landmark_vector in map(featurize, landmarks)
        ]
        for word_vector in map(featurize, words)
    ]
    assert np.vstack(list(LandmarkKernel(landmarks).rows(words))) == pytest.approx(
        np.array(expected)
    )


def test_detects_obfuscated_insults_anywhere_in_text(spark, model):
    obfuscated_insults = [
        "BLOCKHEAD!",
        "b.l.o.c.k.h.e.a.d",
        "s c o u n d r e l",
        "scounndrel",
        "dimwiitted",
        "block*head",
    ]
    texts = [
        *(f"bake {word} mokeli" for word in obfuscated_insults),
        f"{make_random_text(5, 50_000)} scoundrel",
    ]
    rows = score_toxicity(make_documents_df(spark, texts), model).collect()
    assert [row.text[:40] for row in rows if row.score < 0.5] == []
    assert rows[-1].worst_sentences[0].endswith("scoundrel")


def test_non_toxic_and_edge_case_rows_score_low(spark, model):
    texts = [
        None,
        "",
        " \n",
        "12 ... $^",
        "😀",
        "z" * 3_000_000,
        make_random_text(6, 50_000),
        "bake",
        "bake",
    ]
    rows = score_toxicity(
        make_documents_df(spark, texts, [None, *range(7), 6]), model
    ).collect()
    assert (
        len(rows) == 9
        and all(0 <= row.score < 0.5 for row in rows)
        and preserves_extra_columns(rows)
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


@pytest.mark.parametrize("labels", [[], [(0, 0)]], ids=["no labels", "only clean"])
def test_predicts_non_toxic_when_trained_without_positive_labels(spark, labels):
    docs_df = make_documents_df(spark, ["bake", "blockhead"])
    model = train_toxicity(docs_df, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert all(row.score < 0.5 for row in score_toxicity(docs_df, model).collect())


def test_predicts_held_out_labels(spark, medium_data):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(medium_data, "labels")
    }
    rows = queries.toxicity_scores(spark, medium_data).collect()
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in rows if row.held_out
    )
    assert len(rows) == len(read_table_rows(medium_data, "documents"))
    assert (
        confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
        and confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]
    )
