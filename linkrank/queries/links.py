"""Queries over the link graph of the stored triples."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs.maintenance import export_property_graph
from linkrank.operators import links
from linkrank.plans.workspace import new_folder_path
from linkrank.queries import sql
from linkrank.queries.settings import LINKS_TO
from linkrank.sources.tables import read_table

_DEGREES = f"""{sql.GRAPH},
degrees AS (
    SELECT node, (SELECT count(*) FROM links WHERE dst = node) AS in_degree,
           (SELECT count(*) FROM links WHERE src = node) AS out_degree
    FROM pages)"""


def link_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct link with its triple count."""
    return links.count_triples_per_link(
        read_table(spark, data_dir, "triples"), LINKS_TO
    )


LINK_PAIRS_SQL = f"WITH {sql.GRAPH} SELECT src, dst, count(*) AS n_triples FROM link_rows GROUP BY ALL"


def page_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pages scored by classic PageRank."""
    return links.all_pages(read_table(spark, data_dir, "triples"), LINKS_TO)


PAGE_UNIVERSE_SQL = f"""
WITH {sql.GRAPH}
SELECT node, node IN (SELECT s FROM complete) AS is_subject, node IN (SELECT dst FROM links) AS is_target FROM pages"""


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the pages, subjects and link triples in the graph."""
    return links.graph_counts(read_table(spark, data_dir, "triples"), LINKS_TO)


GRAPH_COUNTS_SQL = f"""
WITH {sql.GRAPH}
SELECT (SELECT count(*) FROM pages) AS n_pages, (SELECT count(DISTINCT s) FROM complete) AS n_subjects,
       (SELECT count(*) FROM link_rows) AS n_link_triples"""


def pages_without_outlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dangling pages, which leak rank mass in classic PageRank."""
    return links.pages_without_outlinks(
        read_table(spark, data_dir, "triples"), LINKS_TO
    )


PAGES_WITHOUT_OUTLINKS_SQL = (
    f"WITH {_DEGREES} SELECT node, in_degree FROM degrees WHERE out_degree = 0"
)


def pages_without_inlinks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphan pages, whose rank comes only from the teleport term."""
    return links.pages_without_inlinks(read_table(spark, data_dir, "triples"), LINKS_TO)


PAGES_WITHOUT_INLINKS_SQL = (
    f"WITH {_DEGREES} SELECT node, out_degree FROM degrees WHERE in_degree = 0"
)


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the in-degree and out-degree distributions, to identify hubs and skew before a ranking run."""
    return links.degree_distribution(read_table(spark, data_dir, "triples"), LINKS_TO)


DEGREE_DISTRIBUTION_SQL = f"""
WITH {_DEGREES}
SELECT 'in' AS direction, in_degree AS degree, count(*) AS n_pages FROM degrees GROUP BY in_degree
UNION ALL
SELECT 'out', out_degree, count(*) FROM degrees GROUP BY out_degree"""


def adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted adjacency list of each page with outlinks."""
    return links.adjacency(
        links.link_pairs(
            read_table(spark, data_dir, "triples"), LINKS_TO, distinct=False
        )
    )


ADJACENCY_SQL = f"""
WITH {sql.GRAPH} SELECT src, list(dst ORDER BY dst) AS dsts, count(*) AS out_degree FROM links GROUP BY src"""


def adjacency_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return adjacency lists in blocks of about 1,000 targets, to keep rows small for pages with a high out-degree."""
    return links.adjacency_blocks(
        links.link_pairs(read_table(spark, data_dir, "triples"), LINKS_TO),
        block_size=1_000,
    )


def property_graph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the links as vertex and edge tables with numeric IDs, and return the edges with IDs resolved to terms."""
    output = output or new_folder_path(spark, "property-graph")
    return export_property_graph(
        read_table(spark, data_dir, "triples"), LINKS_TO, output
    ).labelled_edges()


EDGE_TERMS_SQL = (
    f"WITH {sql.GRAPH} SELECT src, dst, '<{LINKS_TO}>' AS predicate FROM link_rows"
)
