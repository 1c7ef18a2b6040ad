"""Tables derived from the graph and its ranks for reporting, keyword search and point-in-time queries."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import page_table
from linkrank.jobs.search_index import SearchIndex
from linkrank.jobs.triple_history import TripleHistory
from linkrank.plans.workspace import new_folder_path
from linkrank.queries import sql
from linkrank.queries.inputs import read_latest_ranks
from linkrank.queries.settings import (
    DATE,
    INTEGER,
    LINKS_TO,
    MODIFIED,
    SIZE,
    SUMMARY,
    TITLE,
    TYPE,
)
from linkrank.sources.tables import read_table

PAGE_VOCABULARY = page_table.PageVocabulary(
    link=LINKS_TO,
    title=TITLE,
    type=TYPE,
    size=SIZE,
    modified=MODIFIED,
    integer=INTEGER,
    date=DATE,
)


def build_page_table(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build a typed table with one row per page: stored rank, English title, classes, size and modification date."""
    triples = read_table(spark, data_dir, "triples")
    ranks = read_latest_ranks(spark, data_dir)
    return page_table.build_page_table(
        triples, ranks, PAGE_VOCABULARY, output or new_folder_path(spark, "pages")
    )


BUILD_PAGE_TABLE_SQL = rf"""
WITH {sql.GRAPH}, {sql.STORED_RANKS},
parsed AS (
    SELECT DISTINCT s AS node, p, o,
           try_cast(regexp_extract(o, '^"([+-]?[0-9]+)"\^\^<{INTEGER}>$', 1) AS BIGINT) AS number,
           try_cast(regexp_extract(o, '^"([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})"\^\^<{DATE}>$', 1) AS DATE) AS any_day,
           if(year(any_day) >= 1, any_day, NULL) AS day
    FROM complete),
facts AS (
    SELECT node, min(o[2:-5]) FILTER (p = '<{TITLE}>' AND o LIKE '"%"@en') AS title,
           list(o ORDER BY o) FILTER (p = '<{TYPE}>') AS classes,
           max(number) FILTER (p = '<{SIZE}>') AS size, max(day) FILTER (p = '<{MODIFIED}>') AS modified,
           count(*) FILTER (p = '<{SIZE}>' AND number IS NULL OR p = '<{MODIFIED}>' AND day IS NULL) AS n_rejected
    FROM parsed GROUP BY node)
SELECT node, rank, title, coalesce(classes, []) AS classes, size, modified, coalesce(n_rejected, 0) AS n_rejected
FROM pages LEFT JOIN stored USING (node) LEFT JOIN facts USING (node)"""


def build_search_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build an inverted index of titles and summaries, with each word's postings ordered by descending stored rank."""
    index = SearchIndex(spark, output or new_folder_path(spark, "index"))
    index.build(
        read_table(spark, data_dir, "triples"),
        [TITLE, SUMMARY],
        read_latest_ranks(spark, data_dir),
    )
    return index.postings()


# DuckDB lowercases one character at a time, so the dotted capital I and the final sigma need explicit handling.
BUILD_SEARCH_INDEX_SQL = rf"""
WITH {sql.GRAPH}, {sql.STORED_RANKS},
words AS (
    SELECT s AS node,
           unnest(regexp_extract_all(nfc_normalize({sql.literal_text("o")}), '[\pL\pM\p{{Nd}}]+')) AS written
    FROM (SELECT DISTINCT * FROM complete WHERE p IN ('<{TITLE}>', '<{SUMMARY}>') AND {sql.is_literal("o")})),
postings AS (
    SELECT lower(regexp_replace(replace(written, 'İ', 'i' || chr(775)), '(\pL)Σ$', '\1ς')) AS word, node,
           count(*) AS n_occurrences
    FROM words GROUP BY ALL)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY rank DESC NULLS LAST, node) AS position, node, rank,
       n_occurrences
FROM postings LEFT JOIN stored USING (node)"""


def build_triple_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build each triple's validity intervals from the stored graph and its change feed."""
    history = TripleHistory(spark, output or new_folder_path(spark, "history"))
    history.build(
        read_table(spark, data_dir, "triples"),
        read_table(spark, data_dir, "triple_changes"),
    )
    return history.periods()


BUILD_TRIPLE_HISTORY_SQL = f"""
WITH {sql.GRAPH}, {sql.VALID_CHANGES},
outcomes AS (
    SELECT s, p, o, make_timestamp(epoch_us(changed_at)) AS instant, arg_max(op = 'add', change_id) AS present
    FROM valid_changes GROUP BY ALL
    UNION SELECT s, p, o, NULL, true FROM complete),
turns AS (
    SELECT * FROM outcomes
    QUALIFY present != lag(present, 1, false) OVER (PARTITION BY s, p, o ORDER BY instant NULLS FIRST))
SELECT s, p, o, (count(*) FILTER (present) OVER in_time)::INTEGER AS period_no, instant AS valid_from,
       lead(instant) OVER in_time AS valid_to
FROM turns WINDOW in_time AS (PARTITION BY s, p, o ORDER BY instant NULLS FIRST) QUALIFY present"""
