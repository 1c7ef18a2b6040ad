"""IRI host extraction and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    java_method,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract,
    replace,
    substr,
    substring_index,
    try_validate_utf8,
    unhex,
    when,
)

from linkrank.functions.text import ascii_lower, transform_segments


def host_of(term: Column) -> Column:
    """Return the lowercase host of an ``http`` or ``https`` IRI, or null for other terms and empty hosts."""
    return nullif(
        ascii_lower(regexp_extract(term, r"\A<https?://([^/?#>]*+)", 1)), lit("")
    )


def strip_fragment(address: Column) -> Column:
    return substring_index(address, "#", 1)


def to_absolute_iri(address: Column, base: str) -> Column:
    """Prepend ``base`` if the address has no scheme."""
    return when(address.rlike(r"\A[A-Za-z]++://"), address).otherwise(
        concat(lit(base), address)
    )


def lower_case_origin(address: Column) -> Column:
    """Lowercase the scheme and host, preserving the case of the path."""
    origin = substring_index(address, "/", 3)
    return concat(ascii_lower(origin), substr(address, length(origin) + 1))


def percent_decoded(address: Column) -> Column:
    """Decode each run of ``%XX`` escapes once, leaving invalid UTF-8 runs and bare ``%`` signs unchanged."""

    def decode_segment(segment: Column) -> Column:
        decoded = try_validate_utf8(unhex(replace(segment, lit("%"))).cast("string"))
        return coalesce(
            when(segment.startswith("%") & (segment != "%"), decoded), segment
        )

    decoded_address = transform_segments(
        address, r"(?:%[0-9A-Fa-f]{2})++|[^%]++|%", decode_segment
    )
    return when(address.contains("%"), decoded_address).otherwise(address)


def composed(text: Column) -> Column:
    """Normalize text to Unicode NFC using the ICU library that Spark bundles for collations."""
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(False)
    )
    return when(octet_length(text) != length(text), normalized).otherwise(text)
