from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from linkrank.llm import queries
from linkrank.llm.sharding import (
    assign_shards,
    sample_communication_matrix,
    write_shards,
)
from tests.llm.support import (
    make_documents_df,
    preserves_extra_columns,
    is_jvm_only_plan,
    read_table_rows,
)


def has_balanced_shards(rows: list, n_shards: int) -> bool:
    sizes = Counter(row.shard for row in rows)
    expected_slots = [
        (shard, slot) for shard in range(n_shards) for slot in range(sizes[shard])
    ]
    return (
        sorted((row.shard, row.slot) for row in rows) == expected_slots
        and np.ptp([sizes[shard] for shard in range(n_shards)]) <= 1
    )


def test_communication_matrix_has_exact_marginals_for_large_counts():
    source_sizes = np.array([0, 5, 4 * 10**11, 2 * 10**11 - 5])
    target_sizes = np.full(6, 10**11)
    matrix = sample_communication_matrix(
        source_sizes, target_sizes, np.random.default_rng(0)
    )
    assert (
        (matrix.sum(axis=1) == source_sizes).all()
        and (matrix.sum(axis=0) == target_sizes).all()
        and matrix.min() >= 0
    )


def test_communication_matrix_follows_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    marginals = np.array([3, 3])
    frequencies = (
        np.bincount(
            [
                sample_communication_matrix(marginals, marginals, rng)[0, 0]
                for _ in range(4_000)
            ]
        )
        / 4_000
    )
    assert frequencies == pytest.approx([1 / 20, 9 / 20, 9 / 20, 1 / 20], abs=0.025)


@pytest.mark.parametrize("n_shards", [1, 7, 2_000])
def test_edge_case_rows_are_assigned_unique_slots(spark, n_shards):
    texts = [None, "", "x" * 300_000, *["copy"] * 37]
    doc_ids = [None, None, 1, 2, 2, *range(3, 38)]
    rows = assign_shards(
        make_documents_df(spark, texts, doc_ids).selectExpr("*", "'old' AS shard"),
        n_shards,
    ).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        zip(doc_ids, texts)
    )
    assert has_balanced_shards(rows, n_shards) and preserves_extra_columns(rows)


def test_order_is_randomized_by_seed_and_independent_of_partitioning(spark):
    def get_shuffled_ids(docs_df, seed):
        return [
            row.doc_id
            for row in assign_shards(docs_df, 4, seed)
            .orderBy("shard", "slot")
            .collect()
        ]

    docs_df = spark.range(5_000).toDF("doc_id")
    baseline = get_shuffled_ids(docs_df, 1)
    assert baseline == get_shuffled_ids(docs_df.repartition(5), 1)
    assert (
        abs(
            np.corrcoef(
                [
                    baseline,
                    range(5_000),
                    get_shuffled_ids(docs_df, 2),
                    np.roll(baseline, 1),
                ]
            )[0, 1:]
        ).max()
        < 0.06
    )


def test_sharding_handles_skew_from_null_ids_and_duplicates(spark):
    docs_df = spark.range(90_000).selectExpr(
        "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS doc_id",
        "if(id % 3 = 1, 'copy', string(id)) AS text",
    )
    rows = assign_shards(docs_df, 4).collect()
    assert Counter((row.doc_id, row.text) for row in rows) == Counter(
        docs_df.collect()
    ) and has_balanced_shards(rows, 4)
    hot_key_counts = Counter(
        (row.shard, row.doc_id) for row in rows if row.doc_id in (None, -1)
    )
    assert list(hot_key_counts.values()) == pytest.approx([7_500] * 8, rel=0.05)
    assert set(rows) == set(assign_shards(docs_df.repartition(5), 4).collect())


def test_shard_files_are_sorted_by_slot(spark, tmp_path):
    write_shards(
        assign_shards(spark.range(90).toDF("doc_id"), 3), str(tmp_path / "out")
    )
    files = sorted((tmp_path / "out" / "shard=2").glob("*.parquet"))
    assert [
        slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
    ] == list(range(30))


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), 16).collect() == []


def test_corpus_is_sharded_with_jvm_only_plan(spark, small_data):
    sharded_df = queries.sharded_documents(spark, small_data)
    expected_sizes = {
        doc["doc_id"]: len((doc["text"] or "").encode()) + 1
        for doc in read_table_rows(small_data, "documents")
    }
    rows = sharded_df.collect()
    assert {row.doc_id: row.size for row in rows} == expected_sizes
    assert has_balanced_shards(rows, 16) and is_jvm_only_plan(sharded_df)
