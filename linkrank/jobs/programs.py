"""Jobs that validate or rank an N-Triples dump and publish the results.

``output`` is the root of a ``VersionedFolder``. Each run commits a new version, which supersedes the previous one::

    <version>/classic/part-*      rank triples for each method, or ranks/part-* for an export
    <version>/normalized/part-*
    <version>/malformed/          quarantined malformed lines, as Parquet
    <version>/counts/             page, subject and link triple counts for a report, as JSON
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, regexp_replace

from linkrank.functions.terms import iri_text
from linkrank.graph import open_link_graph
from linkrank.operators.ranks import rank_triples
from linkrank.plans.lineage import write_and_read
from linkrank.ranking.iteration import Methods, NotSettledError, rank_graph
from linkrank.ranking.pagerank import pagerank
from linkrank.ranking.reports import (
    converged_methods,
    fixed_methods,
    serve_rank_requests,
    build_top_rank_report,
)
from linkrank.sources.lines import read_numbered_lines
from linkrank.sources.ntriples import (
    extract_malformed_lines,
    open_dump,
    parse_lines,
    read_ntriples,
    write_ntriples,
)
from linkrank.sources.tables import write_metrics
from linkrank.sources.versions import VersionedFolder

log = logging.getLogger(__name__)

_MAX_REPORTED_RUNS = 20


@dataclass(frozen=True)
class Report:
    """Report ``rows`` as ``(method, position, s, p, o, rank)``, graph size ``counts``, and the output ``folder``."""

    rows: DataFrame
    counts: dict[str, int]
    folder: str


def fixed_rank_report(
    spark: SparkSession,
    input_path: str,
    output: str,
    *,
    predicate: str,
    iterations: int,
    limit: int,
    scale_teleport: bool = False,
) -> Report:
    """Report the top ``limit`` pages by classic and normalized rank after a fixed number of iterations."""
    return _publish_report(
        spark,
        input_path,
        output,
        predicate,
        fixed_methods(iterations, scale_teleport),
        limit,
    )


def converged_rank_report(
    spark: SparkSession,
    input_path: str,
    output: str,
    *,
    predicate: str,
    tolerance: float,
    limit: int,
    scale_teleport: bool = False,
) -> Report:
    """Report the top ``limit`` pages by classic and incremental rank after convergence."""
    return _publish_report(
        spark,
        input_path,
        output,
        predicate,
        converged_methods(tolerance, scale_teleport),
        limit,
    )


def export_ranks(
    spark: SparkSession,
    input_path: str,
    output: str,
    *,
    predicate: str,
    iterations: int,
    scale_teleport: bool = False,
) -> str:
    """Publish every page's classic rank and return the output path. Ranks descend across files in name order."""
    with VersionedFolder(spark, output).commit() as version_dir:
        with open_dump(
            spark, input_path, f"{version_dir}/malformed", predicate
        ) as triples:
            ranks = pagerank(
                triples, predicate, iterations, scale_teleport=scale_teleport
            )
        # Many pages tie on the teleport term. Using node as a secondary sort key spreads them across files.
        write_ntriples(
            rank_triples(ranks.orderBy(desc("rank"), "node")), f"{version_dir}/ranks"
        )
    return f"{version_dir}/ranks"


def read_exported_ranks(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest export under ``output`` as ``(s, p, rank)``."""
    return read_ntriples(spark, output).select(
        "s", "p", iri_text(col("o")).cast("double").alias("rank")
    )


def check_dump(spark: SparkSession, input_path: str, output: str) -> DataFrame:
    """Publish and return the malformed lines of a dump as ``(file_name, line_no, line_text, reason)``."""
    malformed = extract_malformed_lines(
        parse_lines(read_numbered_lines(spark, input_path))
    )
    malformed = malformed.withColumn(
        "line_text", regexp_replace("line_text", r"\r\z", "")
    )
    with VersionedFolder(spark, output).commit() as version_dir:
        return write_and_read(malformed, f"{version_dir}/malformed")


def publish_rank_answers(
    triples: DataFrame, requests: DataFrame, output: str, **options: int
) -> DataFrame:
    """Publish and return ``serve_rank_requests`` results. Raise after publishing if any request did not converge."""
    with VersionedFolder(triples.sparkSession, output).commit() as version_dir:
        results = write_and_read(
            serve_rank_requests(triples, requests, **options), version_dir
        )
    if run_ids := [
        row.run_id
        for row in results.filter("method = 'unsettled'")
        .orderBy("run_id")
        .take(_MAX_REPORTED_RUNS)
    ]:
        raise NotSettledError(
            f"The runs {run_ids} have not settled. The other answers are in {version_dir}."
        )
    return results


def _publish_report(
    spark: SparkSession,
    input_path: str,
    output: str,
    predicate: str,
    methods: Methods,
    limit: int,
) -> Report:
    if limit < 0:
        raise ValueError(f"The limit must not be negative, got {limit}.")
    with VersionedFolder(spark, output).commit() as version_dir:
        dump = open_dump(spark, input_path, f"{version_dir}/malformed", predicate)
        with dump as triples, open_link_graph(triples, predicate) as graph:
            counts = {
                "n_pages": graph.n_pages,
                "n_subjects": graph.n_subjects,
                "n_link_triples": graph.n_links,
            }
            log.info(
                "Ranking %(n_pages)d pages: %(n_subjects)d subjects, %(n_link_triples)d link triples",
                counts,
            )
            rankings = rank_graph(graph, methods)
        rows = build_top_rank_report(rankings, limit).withMetadata("rank", counts)
        write_metrics(spark, counts, f"{version_dir}/counts")
        for method_name in methods:
            write_ntriples(
                rows.filter(col("method") == method_name).orderBy("position"),
                f"{version_dir}/{method_name}",
            )
    return Report(rows, counts, version_dir)
