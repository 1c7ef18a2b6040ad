"""Top-N reports for the classic and normalized rankings."""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import explode, expr, lit

from linkrank.graph import open_link_graph
from linkrank.operators.ranks import (
    CLASSIC_RANK_PROPERTY,
    NORMALIZED_RANK_PROPERTY,
    leading_pages,
    rank_triples,
)
from linkrank.plans.lineage import checkpoint
from linkrank.ranking.iteration import MAX_ITERATIONS, Methods, Rankings, rank_graph
from linkrank.ranking.methods import (
    classic,
    make_converged_method,
    incremental,
    normalized,
)

RANK_PROPERTIES = {
    "classic": CLASSIC_RANK_PROPERTY,
    "normalized": NORMALIZED_RANK_PROPERTY,
}
REQUEST_DEFAULTS = {
    "predicate": "",
    "iterations": 0,
    "tolerance": 0.0,
    "scale_teleport": False,
    "row_limit": 0,
}
REQUESTS_PER_PASS = 8


def fixed_methods(iterations: int, scale_teleport: bool = False) -> Methods:
    """Return both methods with a fixed iteration count. ``scale_teleport`` applies only to the classic one."""
    return {
        "classic": classic(iterations, scale_teleport),
        "normalized": normalized(iterations),
    }


def converged_methods(tolerance: float, scale_teleport: bool = False) -> Methods:
    """Return both methods configured to run until convergence. ``scale_teleport`` applies only to the classic one."""
    return {
        "classic": make_converged_method(tolerance, scale_teleport),
        "normalized": incremental(tolerance),
    }


def rank_report(
    triples: DataFrame, predicate: str, methods: Methods, limit: int
) -> DataFrame:
    """Return the top pages for ``fixed_methods`` or ``converged_methods`` as ``(method, position, s, p, o, rank)``."""
    if limit < 0:
        raise ValueError(f"The limit must not be negative, got {limit}.")
    with open_link_graph(triples, predicate) as graph:
        return build_top_rank_report(rank_graph(graph, methods), limit)


def build_top_rank_report(rankings: Rankings, limit: int) -> DataFrame:
    """Build the ``rank_report`` output from precomputed rankings."""
    reports = [
        rank_triples(
            leading_pages(rankings.ranks(name), limit), rank_property
        ).withColumn("method", lit(name))
        for name, rank_property in RANK_PROPERTIES.items()
    ]
    return checkpoint(
        reduce(DataFrame.union, reports).select(
            "method", "position", "s", "p", "o", "rank"
        )
    )


def serve_rank_requests(
    triples: DataFrame, requests: DataFrame, max_iterations: int = MAX_ITERATIONS
) -> DataFrame:
    """Process a table of ranking requests and return ``(run_id, method, position, node, rank)`` rows.

    A request has a ``run_id``, a ``job_kind`` of ``fixed`` or ``converged``, and the options in ``REQUEST_DEFAULTS``,
    with nulls replaced by the defaults. An invalid request produces a single row with the method ``rejected``, and one
    that does not converge within ``max_iterations`` a single row with ``unsettled``. Requests with the same predicate
    are batched to share passes over the graph.
    """
    requests = requests.fillna(REQUEST_DEFAULTS)
    rejected = _build_error_rows(requests.filter(~_is_runnable()), "rejected")
    pending = (
        requests.filter(_is_runnable())
        .filter("row_limit > 0")
        .orderBy("predicate", "run_id")
    )
    results = [
        result
        for predicate, group in groupby(
            checkpoint(pending).toLocalIterator(), lambda request: request.predicate
        )
        for result in _run_requests(triples, predicate, group, max_iterations)
    ]
    return reduce(DataFrame.unionByName, results, rejected)


def _is_runnable() -> Column:
    return expr("""row_limit >= 0 AND CASE job_kind WHEN 'fixed' THEN iterations >= 1
                                            WHEN 'converged' THEN tolerance > 0 AND tolerance < double('inf')
                                            ELSE false END""")


def _build_error_rows(requests: DataFrame, reason: str) -> DataFrame:
    placeholders = "0 AS position", "string(NULL) AS node", "double(NULL) AS rank"
    return requests.selectExpr("run_id", f"'{reason}' AS method", *placeholders)


def _run_requests(
    triples: DataFrame, predicate: str, requests: Iterable[Row], max_iterations: int
) -> Iterator[DataFrame]:
    with open_link_graph(triples, predicate) as graph:
        while batch := list(islice(requests, REQUESTS_PER_PASS)):
            runs = {
                f"{name}_{index}": (request, name, method)
                for index, request in enumerate(batch)
                for name, method in _get_request_methods(request).items()
            }
            methods = {column: method for column, (_, _, method) in runs.items()}
            rankings = rank_graph(graph, methods, max_iterations, must_settle=False)
            unconverged_ids = {
                runs[column][0].run_id
                for column, n_iterations in rankings.iterations.items()
                if n_iterations is None
            }
            reports = [
                leading_pages(rankings.ranks(column), request.row_limit).withColumns(
                    {"run_id": lit(request.run_id).cast("long"), "method": lit(name)}
                )
                for column, (request, name, _) in runs.items()
                if request.run_id not in unconverged_ids
            ]
            run_id_column = explode(
                lit(sorted(unconverged_ids)).cast("array<bigint>")
            ).alias("run_id")
            failures = _build_error_rows(
                triples.sparkSession.range(1, numPartitions=1).select(run_id_column),
                "unsettled",
            )
            yield checkpoint(reduce(DataFrame.unionByName, reports, failures))


def _get_request_methods(request: Row) -> Methods:
    if request.job_kind == "fixed":
        return fixed_methods(request.iterations, request.scale_teleport)
    return converged_methods(request.tolerance, request.scale_teleport)
