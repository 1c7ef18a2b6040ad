"""Approximate queries that are much cheaper than their exact equivalents."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import history, sketches
from linkrank.queries.settings import LINKS_TO
from linkrank.ranking.walks import pagerank_by_walks
from linkrank.sources.tables import read_table
from linkrank.structure import distances


def approx_graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the link graph size for each predicate, to help size a ranking run."""
    return sketches.approx_graph_counts(read_table(spark, data_dir, "triples"))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which pages receive at least 0.1% of all links, to preview the ranking and detect skew."""
    return sketches.approx_heavy_targets(
        read_table(spark, data_dir, "triples"), LINKS_TO, min_share=0.001
    )


def approx_rank_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90, p99 and p99.9 rank scores for each stored run."""
    return history.rank_quantiles(
        read_table(spark, data_dir, "rank_history"), (500, 900, 990, 999)
    )


def approx_pagerank_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate converged classic PageRank using 20 random walks per page."""
    return pagerank_by_walks(
        read_table(spark, data_dir, "triples"), LINKS_TO, walks_per_page=20
    )


def approx_supporters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many pages reach each page within three hops, showing whether its rank has many sources or few."""
    return distances.estimate_supporters(
        read_table(spark, data_dir, "triples"), LINKS_TO, distance=3
    )
