import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkrank.llm import queries
from linkrank.llm.automaton import Automaton
from linkrank.llm.batches import sizes_to_offsets
from linkrank.llm.decontamination import find_contamination
from tests.llm.support import (
    make_documents_df,
    preserves_extra_columns,
    make_random_text,
    collect_sorted_rows,
    query_duckdb,
)

# Synthetic benchmark data.
QUESTION = "Which of the 14 rivers of Élan runs north in winter and south in summer"
ITEMS = [
    (10, QUESTION, "The Grey Ouse"),
    (9, None, "grey ouse"),
    (9, "?!", "grey ouse"),
    (None, "no id here", ""),
]
SCHEMA = "item_id bigint, question string, answer string"


@settings(max_examples=100, deadline=None)
@given(
    st.lists(st.lists(st.integers(1, 2), min_size=1, max_size=6)),
    st.lists(st.integers(0, 2), max_size=30),
)
def test_automaton_matches_brute_force(patterns, passage):
    text = passage * 25
    lengths = np.array(list(map(len, patterns)), int)
    automaton = Automaton(
        np.concatenate([*patterns, [2]]), sizes_to_offsets(lengths)[:-1], lengths
    )
    expected = [
        [
            i
            for i, pattern in enumerate(patterns)
            if text[: end + 1][-len(pattern) :] == pattern
        ]
        for end in range(len(text))
    ]
    matches = automaton.scan(np.array(text, int))
    assert automaton.lengths(matches).tolist() == [
        lengths[pattern_ids].max(initial=0) for pattern_ids in expected
    ]
    assert set(automaton.patterns(matches)) == set().union(*expected)


@pytest.mark.parametrize(
    "n_other_items", [0, 100], ids=["small benchmark", "large benchmark"]
)
def test_match_spans_map_to_original_text(spark, n_other_items):
    reformatted = QUESTION.upper().replace(" ", " --\n")
    cases = [
        (f"😀 So: {reformatted}?", 17, [reformatted], ["10"], True),
        (QUESTION.lower(), 15, [], [], False),
        (" ".join(QUESTION.split()[:12]), 12, [], [], False),
        (
            "the grey_Ouse, or a grey ouse",
            7,
            ["the grey_Ouse", "grey ouse"],
            ["10", "9"],
            True,
        ),
        ("grey ousel", 2, [], [], False),
        ("grey ouse" + " x" * 38, 40, ["grey ouse"], ["9"], True),
        ("x " * 200_000 + "grey ouse", 200_002, ["grey ouse"], ["9"], False),
        ("No id here.", 3, ["No id here"], [], True),
        (None, 0, [], [], False),
        ("", 0, [], [], False),
        ("", 0, [], [], False),
    ]
    docs = make_documents_df(spark, [case[0] for case in cases], [None, *range(9), 8])
    benchmark = spark.createDataFrame(
        ITEMS + [(100 + n, make_random_text(n, 700), "") for n in range(n_other_items)],
        SCHEMA,
    )
    result = find_contamination(docs, benchmark, columns=["question", "answer"])
    # The corpus must be scanned once, without reading a materialised copy from an earlier scan.
    assert (
        result._jdf.queryExecution().executedPlan().toString().count("EvalPython") == 1
        and not result.inputFiles()
    )
    result = result.orderBy("doc_id").collect()
    actual = [
        (
            row.text,
            row.n_words,
            [row.text[span.start : span.end] for span in row.spans],
            row.item_ids,
            row.contaminated,
        )
        for row in result
    ]
    assert actual == cases and preserves_extra_columns(result)


def test_handles_empty_corpus_or_benchmark(spark):
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id bigint, text string")
    assert find_contamination(make_documents_df(spark, []), benchmark).collect() == []
    assert (
        find_contamination(make_documents_df(spark, [QUESTION]), benchmark.limit(0))
        .first()
        .n_hit
        == 0
    )


def test_contamination_matches_reference_sql(spark, medium_data):
    rows = collect_sorted_rows(queries.benchmark_contamination(spark, medium_data))
    assert rows == query_duckdb(medium_data, queries.BENCHMARK_CONTAMINATION_SQL)
    assert any(row[-1] for row in rows)
