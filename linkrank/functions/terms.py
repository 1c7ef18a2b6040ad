"""Classify RDF terms and extract their components.

A term is stored as a string with its N-Triples delimiters intact and its escapes decoded: ``<iri>``, ``_:label``,
``"text"``, ``"text"@en`` or ``"4"^^<datatype>``. Two terms are equal if and only if their strings are equal.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    length,
    lit,
    substr,
    substring_index,
    when,
)

# Java regular expressions. Possessive quantifiers keep very long terms from overflowing the stack.
BLANK_NODE = r"_:[A-Za-z0-9_-]++(?:\.++[A-Za-z0-9_-]++)*+"
LANGUAGE_TAG = r"@[A-Za-z0-9-]++"
_LITERAL = rf'(?s)\A".*"(?:{LANGUAGE_TAG}|\^\^<[^"]*>)?\z'


def format_iri(iri: str) -> str:
    """Format a bare IRI as an RDF term."""
    return f"<{iri}>"


def to_iri(text: Column) -> Column:
    """Enclose text in angle brackets."""
    return concat(lit("<"), text, lit(">"))


def is_iri(term: Column) -> Column:
    return term.startswith("<") & term.endswith(">")


def is_blank_node(term: Column) -> Column:
    return term.rlike(rf"\A{BLANK_NODE}\z")


def is_literal(term: Column) -> Column:
    return term.rlike(_LITERAL)


def is_valid_triple(s: Column, p: Column, o: Column) -> Column:
    """Check that each term has a type that RDF allows in its position. Return false if any term is null."""
    is_valid = (
        (is_iri(s) | is_blank_node(s))
        & is_iri(p)
        & (is_iri(o) | is_literal(o) | is_blank_node(o))
    )
    return coalesce(is_valid, lit(False))


def term_kind(term: Column) -> Column:
    """Classify a term as ``iri``, ``blank``, ``literal`` or ``invalid``."""
    return (
        when(is_iri(term), "iri")
        .when(is_blank_node(term), "blank")
        .when(is_literal(term), "literal")
        .otherwise("invalid")
    )


def iri_text(term: Column) -> Column:
    """Extract the text between an IRI's angle brackets."""
    return substr(term, lit(2), length(term) - 2)


def literal_suffix(term: Column) -> Column:
    """Extract the suffix after a literal's last double quote: ``@tag``, ``^^<datatype>`` or an empty string."""
    return substring_index(term, '"', -1)


def literal_text(term: Column) -> Column:
    """Extract the text between a literal's first and last double quote."""
    return substr(term, lit(2), length(term) - length(literal_suffix(term)) - 2)


def term_value(term: Column) -> Column:
    """Strip a term's delimiters, language tag and datatype. Return null for an invalid term."""
    return (
        when(is_iri(term), iri_text(term))
        .when(is_blank_node(term), substr(term, lit(3)))
        .when(is_literal(term), literal_text(term))
    )


def term_language(term: Column) -> Column:
    """Return a literal's language tag without the ``@``, or null if there is none."""
    suffix = literal_suffix(term)
    return when(is_literal(term) & suffix.startswith("@"), substr(suffix, lit(2)))


def term_datatype(term: Column) -> Column:
    """Return a literal's datatype as a bare IRI, or null if there is none."""
    suffix = literal_suffix(term)
    return when(
        is_literal(term) & suffix.startswith("^^"), iri_text(substr(suffix, lit(3)))
    )


def as_iri(term: Column) -> Column:
    """Coerce a term to an IRI, using a blank node's label, a literal's text, or otherwise the raw string."""
    return (
        when(is_iri(term), term)
        .when(term.startswith("_:"), to_iri(substr(term, lit(3))))
        .when(is_literal(term), to_iri(literal_text(term)))
        .otherwise(to_iri(term))
    )
