"""Encode and decode N-Triples escape sequences."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    decode,
    length,
    lit,
    lpad,
    replace,
    substr,
    translate,
    unhex,
    when,
)

from linkrank.functions.terms import to_iri, iri_text, literal_suffix, literal_text
from linkrank.functions.text import transform_segments

_HEX = "[0-9A-Fa-f]"
_NO_SURROGATE = "(?![Dd][89A-Fa-f])"

# Matches one valid escape sequence: a character escape, or a non-surrogate code point up to U+10FFFF.
ESCAPE = (
    r"""\\(?:[tbnrf"'\\]"""
    rf"|u{_NO_SURROGATE}{_HEX}{{4}}"
    rf"|U(?:0000{_NO_SURROGATE}|000[1-9A-Fa-f]|0010){_HEX}{{4}})"
)

# Characters that must be escaped in an IRI, as the body of a regex character class.
_BANNED_IN_IRI = r'\x00-\x20<>"{}|^`\\'

# Characters that must be escaped in a literal. The backslash comes first to avoid double escaping.
_LITERAL_ESCAPES = {"\\": r"\\", '"': r"\"", "\n": r"\n", "\r": r"\r"}


def unescape(term: Column) -> Column:
    """Decode a term's escape sequences in a single left-to-right pass. All of them must be valid."""
    decoded = transform_segments(term, r"[^\\]++|\\u.{4}|\\U.{8}|\\.", _decode_segment)
    return when(term.contains("\\"), decoded).otherwise(term)


def escape(term: Column) -> Column:
    """Escape a valid term for N-Triples serialization."""
    return (
        when(term.startswith("<"), _escape_iri(term))
        .when(term.startswith('"'), _escape_literal(term))
        .otherwise(term)
    )


def _decode_segment(piece: Column) -> Column:
    code_point = unhex(lpad(substr(piece, lit(3)), 8, "0"))
    # The decoder strips a leading byte order mark, so prepend one to preserve an escaped U+FEFF.
    utf32 = concat(lit(b"\x00\x00\xfe\xff"), code_point)
    return (
        when(~piece.startswith("\\"), piece)
        .when(
            length(piece) == 2, translate(substr(piece, lit(2)), "tbnrf", "\t\b\n\r\f")
        )
        .otherwise(decode(utf32, "UTF-32"))
    )


def _escape_iri(term: Column) -> Column:
    def escape_segment(piece: Column) -> Column:
        escaped = concat(lit(r"\u"), lpad(F.hex(F.ascii(piece)), 4, "0"))
        return when(piece.rlike(rf"\A[{_BANNED_IN_IRI}]"), escaped).otherwise(piece)

    escaped_text = transform_segments(
        iri_text(term), rf"[^{_BANNED_IN_IRI}]++|[{_BANNED_IN_IRI}]", escape_segment
    )
    return when(term.rlike(rf"\A<[^{_BANNED_IN_IRI}]*+>\z"), term).otherwise(
        to_iri(escaped_text)
    )


def _escape_literal(term: Column) -> Column:
    text = literal_text(term)
    for char, escape_sequence in _LITERAL_ESCAPES.items():
        text = replace(text, lit(char), lit(escape_sequence))
    suffix = literal_suffix(term)
    datatype = concat(lit("^^"), _escape_iri(substr(suffix, lit(3))))
    return concat(
        lit('"'),
        text,
        lit('"'),
        when(suffix.startswith("^^"), datatype).otherwise(suffix),
    )
