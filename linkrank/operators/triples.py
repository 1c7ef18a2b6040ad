"""Query and preview ``(s, p, o)`` triples and parse their terms. Rows with a null term are dropped as incomplete."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, collect_set, explode, lit, when

from linkrank.functions.terms import (
    format_iri,
    term_datatype,
    term_kind,
    term_language,
    term_value,
)
from linkrank.plans.ordering import Order, top_n
from linkrank.plans.skew import (
    HotKeys,
    fits_broadcast,
    collapse_duplicates,
    expand_duplicates,
)

POSITIONS = ("s", "p", "o")


def drop_incomplete_triples(triples: DataFrame) -> DataFrame:
    """Drop rows with a null subject, predicate or object."""
    return triples.filter("s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL").select(
        *POSITIONS
    )


def find_triples(
    triples: DataFrame, s: str | None = None, p: str | None = None, o: str | None = None
) -> DataFrame:
    """Return the triples that match the given terms. None acts as a wildcard."""
    matches = drop_incomplete_triples(triples)
    for position, term in zip(POSITIONS, (s, p, o)):
        if term is not None:
            matches = matches.filter(col(position) == term)
    return matches


def match_patterns(triples: DataFrame, patterns: DataFrame) -> DataFrame:
    """Match ``(pattern_id, s, p, o)`` patterns in one pass over the triples. Null acts as a wildcard.

    A pattern's shape is a bitmask of its bound positions. Each triple is probed once per distinct shape, at most eight
    times, so the cost does not grow with the number of patterns. Duplicate triples are preserved in the result.
    """
    shape = sum(
        col(position).isNotNull().cast("int") * (1 << bit)
        for bit, position in enumerate(POSITIONS)
    )
    patterns_with_shape = patterns.withColumn("shape", shape)
    shapes = sorted(patterns_with_shape.agg(collect_set("shape")).first()[0])
    masked_cols = {
        f"given_{position}": _mask_position(position, bit)
        for bit, position in enumerate(POSITIONS)
    }
    join_keys = ["shape", *masked_cols]
    lookup = patterns_with_shape.withColumns(masked_cols).select(
        "pattern_id", *join_keys
    )

    def explode_by_shape(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "shape", explode(lit(shapes).cast("array<int>"))
        ).withColumns(masked_cols)

    triples = drop_incomplete_triples(triples)
    if fits_broadcast(lookup):
        return (
            explode_by_shape(triples)
            .join(broadcast(lookup), join_keys)
            .select("pattern_id", *POSITIONS)
        )
    matches = HotKeys.find(explode_by_shape(triples), join_keys).join(
        explode_by_shape(collapse_duplicates(triples)), lookup
    )
    return expand_duplicates(matches).select("pattern_id", *POSITIONS)


def _mask_position(position: str, bit: int) -> Column:
    return when(col("shape").bitwiseAND(1 << bit) > 0, col(position)).otherwise("")


def select_triples(
    triples: DataFrame, limit: int, order_by: Order = POSITIONS
) -> DataFrame:
    """Return the equivalent of ``SELECT * WHERE { ?s ?p ?o } LIMIT limit``, ordered for a deterministic result."""
    return top_n(drop_incomplete_triples(triples), order_by, limit).select(*POSITIONS)


def distinct_subjects(triples: DataFrame) -> DataFrame:
    """Return the distinct subjects as ``node``."""
    return drop_incomplete_triples(triples).select(col("s").alias("node")).distinct()


def distinct_objects(triples: DataFrame, predicate: str) -> DataFrame:
    """Return the distinct objects of ``predicate`` (a bare IRI) as ``node``."""
    return (
        find_triples(triples, p=format_iri(predicate))
        .select(col("o").alias("node"))
        .distinct()
    )


def distinct_terms(triples: DataFrame) -> DataFrame:
    """Return the distinct terms across all three positions as ``term``."""
    return (
        drop_incomplete_triples(triples)
        .select(explode(array(*POSITIONS)).alias("term"))
        .distinct()
    )


def add_term_columns(df: DataFrame, column: str) -> DataFrame:
    """Add the ``kind``, ``lexical`` form, ``lang`` and ``datatype`` of the terms in ``column``."""
    term = col(column)
    return df.withColumns(
        {
            "kind": term_kind(term),
            "lexical": term_value(term),
            "lang": term_language(term),
            "datatype": term_datatype(term),
        }
    )
