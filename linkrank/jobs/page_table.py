"""Flatten the graph into one typed row per page, for SQL tools without RDF support."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, sort_array, when

from linkrank.functions.terms import (
    format_iri,
    literal_text,
    term_datatype,
    term_language,
)
from linkrank.operators.links import link_pairs
from linkrank.operators.triples import drop_incomplete_triples
from linkrank.plans.lineage import write_and_read
from linkrank.sources.versions import VersionedFolder


@dataclass(frozen=True, kw_only=True)
class PageVocabulary:
    """The bare predicate and datatype IRIs used to populate the columns, and the title language."""

    link: str
    title: str
    type: str
    size: str
    modified: str
    integer: str
    date: str
    language: str = "en"


def build_page_table(
    triples: DataFrame, ranks: DataFrame, vocab: PageVocabulary, output_dir: str
) -> DataFrame:
    """Commit the ``pages`` and ``rejected`` tables as a new version of ``output_dir`` and return ``pages``.

    Its columns are ``(node, rank, title, classes, size, modified, n_rejected)``. Multiple values resolve to the minimum
    title, maximum size and latest date. Sizes and dates that fail to parse are rejected with a ``reason``.
    """
    triples = drop_incomplete_triples(triples)
    o = col("o")
    is_title, is_type, is_size, is_date = (
        col("p") == format_iri(predicate)
        for predicate in (vocab.title, vocab.type, vocab.size, vocab.modified)
    )
    size = _extract_typed_literal(vocab.integer, "[+-]?[0-9]++").try_cast("bigint")
    date = _extract_typed_literal(
        vocab.date, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
    ).try_cast("date")
    reason = when(is_size & size.isNull(), "no 64-bit integer").when(
        is_date & date.isNull(), "no calendar date"
    )
    attributes = triples.select(
        col("s").alias("node"),
        when(is_title & (term_language(o) == vocab.language), literal_text(o)).alias(
            "title"
        ),
        when(is_type, o).alias("class_term"),
        when(is_size, size).alias("size"),
        when(is_date, date).alias("modified"),
    )
    targets = link_pairs(triples, vocab.link, distinct=False).selectExpr("dst AS node")
    pages = (
        attributes.unionByName(targets, allowMissingColumns=True)
        .groupBy("node")
        .agg(
            F.min("title").alias("title"),
            sort_array(collect_set("class_term")).alias("classes"),
            F.max("size").alias("size"),
            F.max("modified").alias("modified"),
        )
    )
    with VersionedFolder(triples.sparkSession, output_dir).commit() as version_dir:
        rejected_df = (
            triples.filter(is_size | is_date)
            .withColumn("reason", reason)
            .filter("reason IS NOT NULL")
        )
        rejected_counts = (
            write_and_read(rejected_df.distinct(), f"{version_dir}/rejected")
            .groupBy(expr("s AS node"))
            .count()
        )
        joined_df = pages.join(ranks, "node", "left").join(
            rejected_counts, "node", "left"
        )
        output_cols = (
            "node",
            "rank",
            "title",
            "classes",
            "size",
            "modified",
            "coalesce(count, 0) AS n_rejected",
        )
        return write_and_read(
            joined_df.selectExpr(*output_cols), f"{version_dir}/pages"
        )


def _extract_typed_literal(datatype: str, pattern: str) -> Column:
    """Return the object's text if it is a ``datatype`` literal that fully matches ``pattern``, otherwise null."""
    text = literal_text(col("o"))
    return when(
        (term_datatype(col("o")) == datatype) & text.rlike(rf"\A{pattern}\z"), text
    )
