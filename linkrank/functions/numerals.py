"""Validation and formatting of scores and weights."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    flatten,
    format_string,
    length,
    lit,
    log2,
    regexp_replace,
    replace,
    rint,
    sequence,
    substring_index,
    transform,
    when,
)

# Enough significant digits to round-trip any double.
_MAX_SIGNIFICANT_DIGITS = 17


def is_positive_finite(value: Column) -> Column:
    # Spark orders NaN above infinity, so the upper bound rules out both.
    return (value > 0) & (value < float("inf"))


def numeral(score: Column) -> Column:
    """Format a positive double with the fewest digits that round-trip: ``0.575``, ``2.0``, ``1.25E7``.

    Casting to a string is usually enough, but before Java 19 it emits an extra digit for some very large numbers,
    very small numbers and small powers of two. Only those values fall back to the slower search.
    """
    is_small_power_of_two = (score < 1e-3) & (score == F.pow(2.0, rint(log2(score))))
    needs_fallback = is_positive_finite(score) & (
        (score >= 1e15) | (score < 1e-307) | is_small_power_of_two
    )
    return when(needs_fallback, _format_shortest_scientific(score)).otherwise(
        score.cast("string")
    )


def _format_shortest_scientific(score: Column) -> Column:
    """Round ``score`` at increasing precision and format the first candidate that round-trips."""
    scientific = format_string(f"%.{_MAX_SIGNIFICANT_DIGITS - 1}e", score)
    digits = replace(substring_index(scientific, "e", 1), lit(".")).cast("long")
    exponent = substring_index(scientific, "e", -1).cast("int") - (
        _MAX_SIGNIFICANT_DIGITS - 1
    )

    def get_rounding_candidates(unit: Column) -> Column:
        truncated = digits - digits % unit
        return array(
            when(2 * (digits % unit) < unit, truncated), truncated + unit, truncated
        )

    units = transform(
        sequence(lit(_MAX_SIGNIFICANT_DIGITS - 1), lit(0)),
        lambda power: F.pow(10.0, power).cast("long"),
    )
    candidates = flatten(transform(units, get_rounding_candidates))
    shortest = F.filter(
        candidates, lambda x: concat(x, lit("E"), exponent).cast("double") == score
    )[0]
    mantissa = regexp_replace(shortest.cast("string"), r"^(\d)(\d+?)0*$", "$1.$2")
    return concat(mantissa, lit("E"), exponent + length(shortest) - 1)
