"""Lookups, previews and data quality checks for the stored triples."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import quality, spellings, triples
from linkrank.queries import sql
from linkrank.queries.settings import LINKS_TO, PAGE_BASE
from linkrank.sources.tables import read_table

PREVIEW_ROWS = 1_000


def find_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the triples that match each saved pattern."""
    patterns = read_table(spark, data_dir, "triple_patterns")
    return triples.match_patterns(read_table(spark, data_dir, "triples"), patterns)


FIND_TRIPLES_SQL = f"""
WITH {sql.GRAPH}
SELECT pattern_id, t.s, t.p, t.o
FROM complete t JOIN triple_patterns q
  ON (q.s IS NULL OR q.s = t.s) AND (q.p IS NULL OR q.p = t.p) AND (q.o IS NULL OR q.o = t.o)"""


def select_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview: the first 1,000 triples sorted by subject, predicate and object."""
    return triples.select_triples(read_table(spark, data_dir, "triples"), PREVIEW_ROWS)


SELECT_TRIPLES_SQL = (
    f"WITH {sql.GRAPH} SELECT * FROM complete ORDER BY s, p, o LIMIT {PREVIEW_ROWS}"
)


def distinct_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct subjects in the graph."""
    return triples.distinct_subjects(read_table(spark, data_dir, "triples"))


DISTINCT_SUBJECTS_SQL = f"WITH {sql.GRAPH} SELECT DISTINCT s AS node FROM complete"


def distinct_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct link targets."""
    return triples.distinct_objects(read_table(spark, data_dir, "triples"), LINKS_TO)


DISTINCT_OBJECTS_SQL = f"WITH {sql.GRAPH} SELECT DISTINCT dst AS node FROM links"


def term_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct term into kind, lexical form, language and datatype for use outside RDF tools."""
    return triples.add_term_columns(
        triples.distinct_terms(read_table(spark, data_dir, "triples")), "term"
    )


TERM_COLUMNS_SQL = rf"""
WITH {sql.GRAPH},
terms AS (
    SELECT DISTINCT term, CASE WHEN {sql.is_iri("term")} THEN 'iri' WHEN {sql.is_blank("term")} THEN 'blank'
                               WHEN {sql.is_literal("term")} THEN 'literal' ELSE 'invalid' END AS kind
    FROM (SELECT unnest([s, p, o]) AS term FROM complete))
SELECT term, kind,
       CASE kind WHEN 'iri' THEN term[2:-2] WHEN 'blank' THEN term[3:]
                 WHEN 'literal' THEN {sql.literal_text("term")} END AS lexical,
       CASE kind WHEN 'literal' THEN nullif(regexp_extract(term, '"@([^"]+)$', 1), '') END AS lang,
       CASE WHEN kind = 'literal' AND term LIKE '%>' THEN regexp_extract(term, '"\^\^<([^"]*)>$', 1) END AS datatype
FROM terms"""


def predicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary counts per predicate to help choose which one to rank by."""
    return quality.predicate_profile(read_table(spark, data_dir, "triples"))


PREDICATE_PROFILE_SQL = f"""
WITH {sql.GRAPH}
SELECT p, count(*) AS n_triples, count(DISTINCT (s, o)) AS n_pairs, count(DISTINCT s) AS n_subjects,
       count(DISTINCT o) AS n_objects, count(DISTINCT o) FILTER (o LIKE '"%') AS n_literals,
       count(DISTINCT o) FILTER (o IN (SELECT s FROM complete)) AS n_described,
       count(DISTINCT s) FILTER (s = o) AS n_self
FROM complete GROUP BY p"""


def validate_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that violate RDF rules or the declared vocabulary."""
    return quality.validate_triples(
        read_table(spark, data_dir, "triples"),
        read_table(spark, data_dir, "predicates"),
    )


VALIDATE_TRIPLES_SQL = f"""
SELECT s, p, o,
       CASE WHEN s IS NULL OR p IS NULL OR o IS NULL THEN 'null_term'
            WHEN NOT ({sql.IS_STATEMENT}) THEN 'bad_term'
            WHEN predicate IS NULL THEN 'unknown_predicate'
            WHEN object_kind = 'iri' AND NOT {sql.is_iri("o")} THEN 'wrong_kind'
            WHEN object_kind = 'literal' AND NOT {sql.is_literal("o")} THEN 'wrong_kind'
            WHEN single_valued AND count(o) OVER (PARTITION BY s, p) > 1 THEN 'several_values' END AS problem,
       n_rows
FROM (SELECT s, p, o, count(*) AS n_rows FROM triples GROUP BY ALL) LEFT JOIN predicates ON p = predicate
QUALIFY problem IS NOT NULL"""


def iri_spelling_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages whose rank is split because links use multiple variants of the same canonical IRI."""
    return spellings.iri_spelling_groups(
        read_table(spark, data_dir, "triples"), LINKS_TO, PAGE_BASE
    )


IRI_SPELLING_GROUPS_SQL = f"""
WITH {sql.GRAPH}, {sql.canonical_iris("endpoints")}
SELECT term, canonical, count(*) OVER (PARTITION BY canonical) AS n_spellings FROM spellings QUALIFY n_spellings > 1"""
