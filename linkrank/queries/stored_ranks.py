"""Queries over the stored ranks that do not require rerunning PageRank."""

from pyspark.sql import DataFrame, SparkSession

from linkrank.operators import excerpts, history, ranks
from linkrank.operators.links import link_pairs, all_pages
from linkrank.plans.workspace import new_folder_path
from linkrank.queries import sql
from linkrank.queries.inputs import read_latest_ranks
from linkrank.queries.settings import LINKS_TO, TITLE, TOLERANCE, TOP_PAGES, TYPE
from linkrank.sources.tables import SCHEMAS, read_table
from linkrank.sources.versions import SnapshotTable

_CONTRIBUTIONS = f"""{sql.GRAPH}, {sql.STORED_RANKS},
contributions AS (
    SELECT src, dst, rank / count(*) OVER (PARTITION BY src) AS contribution FROM links JOIN stored ON src = node)"""


def complete_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored rank of each current page, filling missing ranks with 1."""
    pages = all_pages(read_table(spark, data_dir, "triples"), LINKS_TO)
    return ranks.fill_missing_ranks(pages, read_latest_ranks(spark, data_dir))


COMPLETE_RANKS_SQL = f"""
WITH {sql.GRAPH}, {sql.STORED_RANKS}
SELECT node, coalesce(stored.rank, 1) AS rank, stored.rank IS NULL AS is_default
FROM pages LEFT JOIN stored USING (node)"""


def rank_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each current link's rank contribution from the stored ranks."""
    links = link_pairs(read_table(spark, data_dir, "triples"), LINKS_TO, distinct=False)
    return ranks.rank_contributions(links, read_latest_ranks(spark, data_dir))


RANK_CONTRIBUTIONS_SQL = f"WITH {_CONTRIBUTIONS} SELECT * FROM contributions"


def damped_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply one PageRank iteration to the stored ranks using the current links."""
    return ranks.damped_sum(rank_contributions(spark, data_dir))


DAMPED_SUM_SQL = f"""
WITH {_CONTRIBUTIONS} SELECT dst AS node, 0.15 + 0.85 * sum(contribution) AS rank FROM contributions GROUP BY dst"""


def explain_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three in-links of each page by rank contribution."""
    return ranks.largest_contributions(rank_contributions(spark, data_dir), limit=3)


EXPLAIN_RANK_SQL = f"""
WITH {_CONTRIBUTIONS}
SELECT dst AS node, (row_number() OVER (PARTITION BY dst ORDER BY contribution DESC, src))::INTEGER AS position,
       src, contribution, contribution / sum(contribution) OVER (PARTITION BY dst) AS share
FROM contributions QUALIFY position <= 3"""


def top_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-ranked pages of the latest run."""
    return ranks.top_ranked(read_latest_ranks(spark, data_dir), TOP_PAGES)


TOP_RANKED_SQL = f"""
WITH {sql.STORED_RANKS}
SELECT (row_number() OVER (ORDER BY rank DESC, node))::INTEGER AS position, node, rank
FROM stored QUALIFY position <= {TOP_PAGES}"""


def rank_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's absolute rank change between the last two runs and whether it has converged."""
    rank_history = read_table(spark, data_dir, "rank_history")
    return ranks.rank_delta(
        history.previous_ranks(rank_history),
        history.latest_ranks(rank_history),
        TOLERANCE,
    )


RANK_DELTA_SQL = f"""
WITH {sql.STORED_RANKS},
earlier AS (
    SELECT DISTINCT node, score FROM rank_history
    WHERE run_date = (SELECT DISTINCT run_date FROM rank_history ORDER BY run_date DESC LIMIT 1 OFFSET 1))
SELECT node, coalesce(score, 0) AS old_rank, rank AS new_rank, abs(new_rank - old_rank) AS delta,
       delta < {TOLERANCE}::DOUBLE AS settled
FROM stored LEFT JOIN earlier USING (node)"""


def rank_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's position and percentile per run, with its position change since the previous run."""
    return history.rank_positions(read_table(spark, data_dir, "rank_history"))


RANK_POSITIONS_SQL = """
WITH placed AS (
    SELECT run_date, node, dense_rank() OVER (ORDER BY run_date) AS run_no,
           rank() OVER (PARTITION BY run_date ORDER BY score DESC) AS position,
           cume_dist() OVER (PARTITION BY run_date ORDER BY score) AS percentile
    FROM (SELECT DISTINCT * FROM rank_history WHERE score IS NOT NULL))
SELECT this.run_date, this.node, this.position, this.percentile, earlier.position - this.position AS places_gained
FROM placed this LEFT JOIN placed earlier ON earlier.node = this.node AND earlier.run_no = this.run_no - 1"""


def rank_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest ranks as RDF triples of page, rank property and score."""
    return ranks.rank_triples(read_latest_ranks(spark, data_dir)).drop("rank")


RANK_TRIPLES_SQL = rf"""
WITH {sql.STORED_RANKS},
spelled AS (
    SELECT node, rank, trim(replace(split_part(rank::VARCHAR, 'e', 1), '.', ''), '0') AS digits,
           round(log10(rank) - log10((digits[1] || '.' || digits[2:] || '0')::DOUBLE))::INTEGER AS exponent
    FROM stored)
SELECT node, {sql.as_iri("node")} AS s, '<{ranks.CLASSIC_RANK_PROPERTY}>' AS p,
       '<' || if(rank >= 1e-3 AND rank < 1e7, rank::VARCHAR,
                 digits[1] || '.' || coalesce(nullif(digits[2:], ''), '0') || 'E' || exponent) || '>' AS o
FROM spelled"""


def top_pages_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-ranked pages of each class, with their English titles."""
    triples = read_table(spark, data_dir, "triples")
    classes = excerpts.page_classes(triples, TYPE)
    titles = excerpts.page_titles(triples, TITLE, "en")
    return excerpts.top_pages_per_class(
        classes, read_latest_ranks(spark, data_dir), titles, limit=10
    )


TOP_PAGES_PER_CLASS_SQL = f"""
WITH {sql.GRAPH}, {sql.STORED_RANKS},
members AS (SELECT DISTINCT s AS node, o AS class_term FROM complete WHERE p = '<{TYPE}>'),
titles AS (SELECT s AS node, min(o[2:-5]) AS title FROM complete WHERE p = '<{TITLE}>' AND o LIKE '"%"@en' GROUP BY s)
SELECT class_term, (row_number() OVER (PARTITION BY class_term ORDER BY rank DESC, node))::INTEGER AS position,
       node, rank, title
FROM members JOIN stored USING (node) LEFT JOIN titles USING (node) QUALIFY position <= 10"""


def extract_top_subgraph(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the triples describing the top 10% of pages, keeping only links between those pages."""
    top_pages = excerpts.top_fraction(read_latest_ranks(spark, data_dir), one_in=10)
    output_table = SnapshotTable(
        spark, output or new_folder_path(spark, "extract"), SCHEMAS["triples"]
    )
    output_table.publish(
        excerpts.subgraph(read_table(spark, data_dir, "triples"), LINKS_TO, top_pages)
    )
    return output_table.read()


EXTRACT_TOP_SUBGRAPH_SQL = f"""
WITH {sql.GRAPH}, {sql.STORED_RANKS},
chosen AS (SELECT node FROM stored QUALIFY row_number() OVER (ORDER BY rank DESC, node) <= ceil(count(*) OVER () / 10))
SELECT DISTINCT * FROM complete WHERE s IN (FROM chosen) AND (p != '<{LINKS_TO}>' OR o IN (FROM chosen))"""
