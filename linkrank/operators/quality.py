"""Profile a graph and detect data quality issues that would distort its ranking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    when,
)

from linkrank.functions.terms import is_iri, is_literal, is_valid_triple
from linkrank.operators.triples import POSITIONS, drop_incomplete_triples
from linkrank.plans.lineage import checkpoint_counting
from linkrank.plans.skew import join_skewed, join_broadcast_or_salted


def predicate_profile(triples: DataFrame) -> DataFrame:
    """Compute exact counts per predicate. A good link predicate has low ``n_literals`` and high ``n_described``."""
    triple_counts = drop_incomplete_triples(triples).groupBy(*POSITIONS).count()
    # Aggregate to one row per (predicate, term), regardless of how frequent the term is.
    term_stats, n_term_stats = checkpoint_counting(
        triple_counts.selectExpr(
            "p",
            "count",
            "s = o AS is_self",
            "inline(array(struct(s AS term, true AS is_subject), struct(o AS term, false AS is_subject)))",
        )
        .groupBy("p", "term")
        .agg(
            expr("sum(if(is_subject, count, 0)) AS n_triples"),
            expr("count_if(is_subject) AS n_pairs"),
            expr("count_if(is_subject AND is_self) AS n_self"),
            expr("bool_or(NOT is_subject) AS is_object"),
        )
    )
    subjects = (
        term_stats.filter("n_pairs > 0")
        .select("term")
        .distinct()
        .withColumn("is_described", lit(True))
    )
    return (
        join_skewed(term_stats, subjects, "term", "left", at_most=n_term_stats)
        .groupBy("p")
        .agg(
            F.sum("n_triples").alias("n_triples"),
            F.sum("n_pairs").alias("n_pairs"),
            expr("count_if(n_pairs > 0) AS n_subjects"),
            count_if("is_object").alias("n_objects"),
            count_if(col("is_object") & col("term").startswith('"')).alias(
                "n_literals"
            ),
            expr("count_if(is_object AND is_described) AS n_described"),
            F.sum("n_self").alias("n_self"),
        )
    )


def validate_triples(triples: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return distinct rows that violate RDF rules or the vocabulary, with their first ``problem`` and ``n_rows``.

    ``vocabulary`` has one row per ``predicate``, with its ``object_kind`` and whether it is ``single_valued``.
    """
    s, p, o = (col(position) for position in POSITIONS)
    kind = col("object_kind")
    row_violation = (
        when(s.isNull() | p.isNull() | o.isNull(), "null_term")
        .when(~is_valid_triple(s, p, o), "bad_term")
        .when(isnull("is_declared"), "unknown_predicate")
        .when(
            ((kind == "iri") & ~is_iri(o)) | ((kind == "literal") & ~is_literal(o)),
            "wrong_kind",
        )
    )
    rules = vocabulary.selectExpr(
        "predicate AS p", "object_kind", "single_valued", "true AS is_declared"
    )
    candidates, n_candidates = checkpoint_counting(
        join_broadcast_or_salted(
            triples.groupBy(*POSITIONS).agg(count("*").alias("n_rows")),
            rules,
            "p",
            "left",
        )
        .select(*POSITIONS, "n_rows", "single_valued", row_violation.alias("problem"))
        .filter("single_valued OR problem IS NOT NULL")
    )
    cardinality_violations = (
        candidates.filter("single_valued AND o IS NOT NULL")
        .groupBy("s", "p")
        .count()
        .filter("count > 1")
        .selectExpr("s", "p", "'several_values' AS shared_problem")
    )
    return (
        join_skewed(
            candidates, cardinality_violations, ["s", "p"], "left", at_most=n_candidates
        )
        .select(
            *POSITIONS, coalesce("problem", "shared_problem").alias("problem"), "n_rows"
        )
        .filter("problem IS NOT NULL")
    )
