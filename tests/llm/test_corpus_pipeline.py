import pytest

import corpus_pipeline
from linkrank.plans.lineage import stage
from tests.llm.support import (
    make_documents_df,
    preserves_extra_columns,
    make_random_text,
    read_table_rows,
)


def test_each_stage_removes_only_targeted_content(spark, medium_data):
    benchmark_text = max(
        (row["text"] for row in read_table_rows(medium_data, "benchmark")), key=len
    )
    clean_texts = [make_random_text(n, 60) for n in range(12)]
    # The insult is synthetic test data.
    dirty_texts = [
        "You stupid, worthless idiot.",
        f"Share this page\n{clean_texts[0].replace('ba', 'BA')}",
        benchmark_text,
        None,
        "",
    ]
    docs = make_documents_df(
        spark,
        [
            *(f"{text}\nShare this page" for text in clean_texts),
            *dirty_texts,
            clean_texts[1],
        ],
        [*range(17), 1],
    )
    docs, ids_by_stage = (
        docs.selectExpr("*", "bigint(length(text)) AS n_chars", "'own' AS score"),
        [],
    )
    for _, apply_stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, stage(apply_stage(spark, docs, medium_data))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append({row.doc_id for row in docs.collect()})
    assert [set(range(17)) - ids for ids in ids_by_stage] == [
        {12},
        {12},
        {12, 13, 16},
        {12, 13, 14, 16},
    ]

    rows = docs.orderBy("doc_id").collect()
    assert [(row.text, row.n_chars) for row in rows] == [
        *((text, len(text)) for text in clean_texts),
        (None, None),
    ]
    assert preserves_extra_columns(rows) and {row.score for row in rows} == {"own"}
    assert {
        row.doc_id
        for row in corpus_pipeline.pack_documents(spark, docs, medium_data).collect()
    } == ids_by_stage[-1]


@pytest.mark.parametrize("name, apply_stage", corpus_pipeline.STAGES)
def test_empty_input_returns_no_rows(spark, small_data, name, apply_stage):
    assert apply_stage(spark, make_documents_df(spark, []), small_data).collect() == []


def test_pipeline_packs_most_documents_without_duplicates(spark, small_data):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_table_rows(small_data, "documents")
    }
    packed_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, small_data).collect()
    }
    assert (
        0.7 * len(texts)
        < len(packed_ids)
        == len({texts[doc_id] for doc_id in packed_ids})
        < len(texts)
    )
