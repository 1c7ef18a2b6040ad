"""Detect and canonicalize variants of the same IRI, which would otherwise split a page's rank.

Variants may differ in fragment, scheme and host case, percent-encoding or Unicode normalization form, or may be
relative to a ``base`` IRI.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count

from linkrank.functions.iris import (
    to_absolute_iri,
    composed,
    lower_case_origin,
    percent_decoded,
    strip_fragment,
)
from linkrank.functions.terms import to_iri, iri_text, is_iri
from linkrank.operators.links import link_endpoints, all_pages
from linkrank.operators.triples import POSITIONS, drop_incomplete_triples
from linkrank.plans.lineage import checkpoint, checkpoint_counting
from linkrank.plans.sieve import sift
from linkrank.plans.skew import join_skewed, join_broadcast_or_salted


def canonical_spellings(nodes: DataFrame, base: str) -> DataFrame:
    """Return ``(term, canonical)`` for each ``node`` that is an IRI."""
    iri = col("canonical")
    return (
        nodes.selectExpr("node AS term")
        .filter(is_iri(col("term")))
        .withColumn("canonical", strip_fragment(iri_text(col("term"))))
        .withColumn("canonical", to_absolute_iri(iri, base))
        .withColumn("canonical", lower_case_origin(iri))
        .withColumn("canonical", percent_decoded(iri))
        .withColumn("canonical", to_iri(composed(iri)))
    )


def iri_spelling_groups(triples: DataFrame, predicate: str, base: str) -> DataFrame:
    """Return link endpoints that share a canonical IRI with another, as ``(term, canonical, n_spellings)``."""
    iri_map, n_terms = checkpoint_counting(
        canonical_spellings(link_endpoints(triples, predicate), base)
    )
    duplicates = (
        iri_map.groupBy("canonical")
        .agg(count("*").alias("n_spellings"))
        .filter("n_spellings > 1")
    )
    return join_skewed(iri_map, duplicates, "canonical", at_most=n_terms).select(
        "term", "canonical", "n_spellings"
    )


def canonicalize_iris(
    triples: DataFrame, predicate: str, base: str, fold_repeats: bool = True
) -> DataFrame:
    """Deduplicate the triples, then rewrite every page IRI to its canonical form, which may create new duplicates.

    With ``fold_repeats=False``, only triples that may contain a non-canonical IRI are shuffled and deduplicated.
    """
    triples = drop_incomplete_triples(triples)
    iri_map = checkpoint(canonical_spellings(all_pages(triples, predicate), base))
    variants = checkpoint(iri_map.filter("term != canonical"))
    subject_candidates, remaining = sift(triples, variants.toDF("s", "canonical"), "s")
    object_candidates, unaffected = sift(
        remaining, variants.toDF("o", "canonical"), "o"
    )
    rewritten = candidates = checkpoint(
        subject_candidates.union(object_candidates).distinct()
    )
    for position in ("s", "o"):
        rewritten = join_broadcast_or_salted(
            rewritten,
            variants.toDF(position, "canonical"),
            position,
            "left",
            keys_from=candidates,
        )
        rewritten = rewritten.withColumn(
            position, coalesce("canonical", position)
        ).select(*POSITIONS)
    return checkpoint(rewritten).union(
        unaffected.distinct() if fold_repeats else unaffected
    )
