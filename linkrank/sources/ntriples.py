"""Read and write N-Triples using only native column expressions.

The parser is lenient to handle real-world dumps: it accepts relative IRIs, tabs, missing spaces, trailing comments and
CRLF line endings. Blank node labels are shared across files, so a multi-part dump is read as a single graph.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    explode,
    format_string,
    lit,
    raise_error,
    regexp_replace,
    size,
    split,
    when,
)

from linkrank.functions.escapes import ESCAPE, escape, unescape
from linkrank.functions.terms import (
    BLANK_NODE,
    LANGUAGE_TAG,
    format_iri,
    is_valid_triple,
)
from linkrank.plans.lineage import staged
from linkrank.sources.lines import file_name, read_lines_by_uri, with_file_names

STATEMENT = "statement"
SKIPPED = "skipped"
MALFORMED = "malformed"

_WHITESPACE = r"[ \t]*+"
_IRI = rf"<(?:[^>\\]++|{ESCAPE})*+>"
_LITERAL = rf'"(?:[^"\\]++|{ESCAPE})*+"(?:{LANGUAGE_TAG}|\^\^{_IRI})?+'
_TO_SUBJECT = rf"(?s)\A{_WHITESPACE}({_IRI}|{BLANK_NODE})"
_TO_PREDICATE = rf"{_TO_SUBJECT}{_WHITESPACE}({_IRI})"
_TO_OBJECT = rf"{_TO_PREDICATE}{_WHITESPACE}({_IRI}|{BLANK_NODE}|{_LITERAL})"
_TO_DOT = rf"{_TO_OBJECT}{_WHITESPACE}\."
_LINE_END = rf"{_WHITESPACE}(?:#.*+|\r)?\z"
_STATEMENT_LINE = _TO_DOT + _LINE_END
_SKIPPED_LINE = rf"(?s)\A{_LINE_END}"

# Checked in order: the first pattern that a malformed line fails to match determines its error reason.
_SYNTAX_CHECKS = {
    rf"\A(?:[^\\]++|{ESCAPE})*+\z": "a backslash starts no valid escape",
    _TO_SUBJECT: "the subject is no IRI or blank node",
    _TO_PREDICATE: "the predicate is missing or is no IRI",
    _TO_OBJECT: "the object is missing, unclosed or no term",
    _TO_DOT: "the object is not followed by a dot",
}


def read_ntriples(
    spark: SparkSession, path: str, on_error: Literal["fail", "skip"] = "fail"
) -> DataFrame:
    """Read N-Triples from a file, directory tree, glob or job output directory as ``(s, p, o)``, keeping duplicates.

    A malformed line fails the Spark job that evaluates it, unless ``on_error`` is ``"skip"``.
    """
    if on_error not in ("fail", "skip"):
        raise ValueError(f"on_error must be 'fail' or 'skip', got {on_error!r}.")
    parsed = parse_lines(read_lines_by_uri(spark, path))
    if on_error == "fail":
        line = col("line_text")
        message = format_string(
            "Malformed line in %s (%s): %s",
            file_name(col("uri")),
            _parse_error_reason(line),
            line,
        )
        kind = when(col("kind") == MALFORMED, raise_error(message)).otherwise(
            col("kind")
        )
        parsed = parsed.withColumn("kind", kind)
    return extract_triples(parsed)


@contextmanager
def open_dump(
    spark: SparkSession,
    path: str,
    quarantine_path: str,
    link_predicate: str | None = None,
) -> Iterator[DataFrame]:
    """Parse an N-Triples dump once and yield the staged triples for reuse within a ``with`` block.

    Malformed lines are written to ``quarantine_path`` as Parquet, with their file name and error reason. Ranking jobs
    pass ``link_predicate`` to replace the objects of all other predicates with empty literals, since that text accounts
    for most of a dump's size.
    """
    parsed = clear_valid_line_text(parse_lines(read_lines_by_uri(spark, path)))
    if link_predicate is not None:
        parsed = parsed.withColumn(
            "o", when(col("p") == format_iri(link_predicate), col("o")).otherwise('""')
        )
    with staged(parsed) as staged_df:
        with_file_names(extract_malformed_lines(staged_df)).write.parquet(
            quarantine_path
        )
        yield extract_triples(staged_df)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse ``line_text``, adding ``kind`` (statement, skipped or malformed) and nullable ``s``, ``p`` and ``o``."""
    line, terms = col("line_text"), col("_terms")
    # Lines never contain LF, so it can delimit all three terms from a single regex match. Wrapping the result in
    # explode() stops the optimizer from inlining the regex into every filter and projection that uses the terms.
    extracted_terms = split(regexp_replace(line, _STATEMENT_LINE, "$1\n$2\n$3"), "\n")
    is_match = size(terms) == 3
    kind = (
        when(is_match, STATEMENT)
        .when(line.rlike(_SKIPPED_LINE), SKIPPED)
        .otherwise(MALFORMED)
    )
    return lines.withColumn("_terms", explode(array(extracted_terms))).select(
        *lines.columns,
        kind.alias("kind"),
        *(
            when(is_match, unescape(terms[index])).alias(name)
            for index, name in enumerate("spo")
        ),
    )


def extract_triples(parsed: DataFrame) -> DataFrame:
    """Return ``(s, p, o)`` for each successfully parsed statement."""
    return parsed.filter(col("kind") == STATEMENT).select("s", "p", "o")


def extract_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the malformed lines, with the parse error in a ``reason`` column."""
    malformed = parsed.filter(col("kind") == MALFORMED).drop("kind", "s", "p", "o")
    return malformed.withColumn("reason", _parse_error_reason(col("line_text")))


def clear_valid_line_text(parsed: DataFrame) -> DataFrame:
    """Set ``line_text`` to null except on malformed lines, which halves the storage size of a parsed dump."""
    return parsed.withColumn(
        "line_text", when(col("kind") == MALFORMED, col("line_text"))
    )


def write_ntriples(
    triples: DataFrame, path: str, rejects_path: str | None = None
) -> None:
    """Write triples in input order to a new directory of N-Triples files that round-trip to the same rows.

    Invalid RDF triples are written to ``rejects_path`` as Parquet, or fail the job if that path is not set.
    """
    s, p, o = col("s"), col("p"), col("o")
    is_valid = is_valid_triple(s, p, o)
    line = concat_ws(" ", escape(s), escape(p), escape(o), lit("."))
    if rejects_path is None:
        line = when(is_valid, line).otherwise(
            raise_error(format_string("Not a statement: %s %s %s", s, p, o))
        )
    else:
        triples.filter(~is_valid).write.parquet(rejects_path)
        triples = triples.filter(is_valid)
    triples.select(line.alias("value")).write.text(path)


def _parse_error_reason(line: Column) -> Column:
    failures = [
        when(~line.rlike(pattern), reason) for pattern, reason in _SYNTAX_CHECKS.items()
    ]
    return coalesce(*failures, lit("the dot is followed by more than a comment"))
