"""Operations on rank vectors: DataFrames of ``(node, rank)`` with one row per node."""

from itertools import pairwise
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    desc,
    isnull,
    lag,
    lit,
    row_number,
    when,
)

from linkrank.functions.numerals import numeral
from linkrank.functions.terms import as_iri, to_iri, format_iri
from linkrank.operators.links import out_degrees
from linkrank.plans.lineage import checkpoint
from linkrank.plans.ordering import (
    SHORT_LIST_ROWS,
    top_n,
    top_n_per_group,
    add_running_total,
    take_ordered,
)
from linkrank.plans.skew import HotKeys, join_skewed

DAMPING = 0.85

# RDF properties used in published rank triples, for the classic and normalized rankings.
CLASSIC_RANK_PROPERTY = "http://property/pageRank"
NORMALIZED_RANK_PROPERTY = "http://property/graphXPageRank"

XSD_DOUBLE = "http://www.w3.org/2001/XMLSchema#double"

# Computed ranks within this relative tolerance are treated as tied.
TIE_RELATIVE_TOLERANCE = 1e-10


def teleport_probability(damping: float) -> float:
    """Return ``1 - damping``, rounded to avoid floating-point artifacts such as 0.15000000000000002."""
    if not 0 <= damping < 1:
        raise ValueError(
            f"The damping factor must be at least 0 and below 1, got {damping}."
        )
    return round(1.0 - damping, 15)


def fill_missing_ranks(
    pages: DataFrame, ranks: DataFrame, default: float = 1.0
) -> DataFrame:
    """Return ``(node, rank, is_default)`` for each page, filling missing ranks with ``default``."""
    joined = pages.select("node").join(ranks, "node", "left")
    return joined.select(
        "node",
        coalesce("rank", lit(default)).alias("rank"),
        isnull("rank").alias("is_default"),
    )


def rank_contributions(links: DataFrame, ranks: DataFrame) -> DataFrame:
    """Return ``(src, dst, contribution)`` for each distinct link whose source has a rank."""
    hot_keys = HotKeys.find(links, "src")
    links = links.select("src", "dst").distinct()
    src_contributions = (
        out_degrees(links)
        .join(ranks.withColumnRenamed("node", "src"), "src")
        .selectExpr("src", "rank / out_degree AS contribution")
    )
    return hot_keys.join(links, src_contributions)


def damped_sum(
    contributions: DataFrame, base: float | None = None, damping: float = DAMPING
) -> DataFrame:
    """Compute each target's next rank as ``base`` (default ``1 - damping``) plus its damped contributions."""
    base = teleport_probability(damping) if base is None else base
    return contributions.groupBy(col("dst").alias("node")).agg(
        (base + damping * F.sum("contribution")).alias("rank")
    )


def largest_contributions(contributions: DataFrame, limit: int) -> DataFrame:
    """Return each target's top ``limit`` contributions, with their ``share`` of the target's total."""
    incoming = contributions.withColumnRenamed("dst", "node")
    totals = incoming.groupBy("node").agg(F.sum("contribution").alias("total"))
    return (
        top_n_per_group(incoming, "node", [desc("contribution"), "src"], limit)
        .join(totals, "node")
        .selectExpr(
            "node", "position", "src", "contribution", "contribution / total AS share"
        )
    )


def rank_delta(
    old_ranks: DataFrame, new_ranks: DataFrame, tolerance: float
) -> DataFrame:
    """Compute the absolute rank change of each page in ``new_ranks`` and whether it is below ``tolerance``.

    Pages missing from ``old_ranks`` get an old rank of 0.
    """
    return (
        new_ranks.selectExpr("node", "rank AS new_rank")
        .join(old_ranks, "node", "left")
        .select("node", coalesce("rank", lit(0.0)).alias("old_rank"), "new_rank")
        .withColumn("delta", F.abs(col("new_rank") - col("old_rank")))
        .withColumn("settled", col("delta") < tolerance)
    )


def top_ranked(ranks: DataFrame, limit: int | None = None) -> DataFrame:
    """Return the top ``limit`` pages (all if None) as ``(position, node, rank)``, breaking exact ties by node."""
    return top_n(ranks, [desc("rank"), "node"], limit).select(
        "position", "node", "rank"
    )


def leading_pages(ranks: DataFrame, limit: int) -> DataFrame:
    """Return the top pages like ``top_ranked``, treating ranks within ``TIE_RELATIVE_TOLERANCE`` as tied.

    Use this for freshly computed ranks. Floating-point sums depend on the order in which partial sums are merged, so
    without a tolerance, tied pages would swap positions between runs. Ties chain transitively into one tier, ordered
    by node, so a shorter list is always a prefix of a longer one. ``ranks`` is scanned several times.
    """
    if limit > SHORT_LIST_ROWS:
        limit = min(limit, ranks.count())
    if limit > SHORT_LIST_ROWS:
        tiered = join_skewed(ranks, _assign_tiers(ranks), "rank")
        return top_n(tiered, ["tier", "node"], limit).select(
            col("position").cast("int"), "node", "rank"
        )

    rank, (tier_min, tier_max) = col("rank"), _find_last_tier_bounds(ranks, limit)
    level_window = Window.orderBy(desc("level"))
    with_level = ranks.withColumn(
        "level", when(rank.between(tier_min, tier_max), tier_max).otherwise(rank)
    )
    return (
        take_ordered(with_level, [desc("level"), "node"], limit)
        .withColumn(
            "starts_tier", ~_is_tied(lag("level").over(level_window), col("level"))
        )
        .withColumn("tier", count_if("starts_tier").over(level_window))
        .select(
            row_number().over(Window.orderBy("tier", "node")).alias("position"),
            "node",
            "rank",
        )
    )


def _is_tied(higher: Column | float, lower: Column | float) -> Column | bool:
    return higher - lower <= TIE_RELATIVE_TOLERANCE * lower


def _find_last_tier_bounds(ranks: DataFrame, limit: int) -> tuple[float, float]:
    """Return the minimum and maximum rank of the tier that contains the last of the top ``limit`` rows."""
    rank = col("rank")
    top_ranks = sorted(
        row["rank"]
        for row in take_ordered(ranks.select("rank"), [rank.desc()], limit).collect()
    ) or [0.0]
    tier_max = next(
        (lower for lower, higher in pairwise(top_ranks) if not _is_tied(higher, lower)),
        top_ranks[-1],
    )
    tier_min = top_ranks[0]
    while (
        lower := ranks.filter((rank < tier_min) & _is_tied(tier_min, rank))
        .agg(F.min("rank"))
        .first()[0]
    ) is not None:
        tier_min = lower
    return tier_min, tier_max


def _assign_tiers(ranks: DataFrame) -> DataFrame:
    """Compute ``(rank, tier)`` for every distinct rank using a distributed sort."""
    numbered = checkpoint(top_n(ranks.select("rank").distinct(), [desc("rank")]))
    previous = numbered.selectExpr("position + 1 AS position", "rank AS higher")
    starts_tier = when(_is_tied(col("higher"), col("rank")), 0).otherwise(1)
    tiered = add_running_total(
        numbered.join(previous, "position", "left"), [], ["position"], starts_tier
    )
    return tiered.selectExpr("rank", "running AS tier")


def rank_triples(
    ranks: DataFrame,
    rank_property: str = CLASSIC_RANK_PROPERTY,
    *,
    rank_as: Literal["iri", "literal"] = "iri",
    rank_first: bool = False,
) -> DataFrame:
    """Add the triple ``<page> <rank_property> <rank>`` to each row as columns ``s``, ``p`` and ``o``.

    ``rank_as="literal"`` serializes the rank as an ``xsd:double``, which strict RDF parsers accept. ``rank_first``
    swaps subject and object, for consumers that expect the rank as the subject.
    """
    if rank_as not in ("iri", "literal"):
        raise ValueError(f"rank_as must be 'iri' or 'literal', got {rank_as!r}.")
    if rank_first and rank_as == "literal":
        raise ValueError(
            "A literal cannot be a subject, so rank_first needs rank_as='iri'."
        )
    lexical = numeral(col("rank"))
    score = (
        to_iri(lexical)
        if rank_as == "iri"
        else concat(lit('"'), lexical, lit(f'"^^{format_iri(XSD_DOUBLE)}'))
    )
    page = as_iri(col("node"))
    s, o = (score, page) if rank_first else (page, score)
    return ranks.withColumns({"s": s, "p": lit(format_iri(rank_property)), "o": o})
