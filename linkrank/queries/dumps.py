"""Jobs that read or write N-Triples files."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from linkrank.jobs import programs
from linkrank.jobs.loading import DumpStore
from linkrank.operators.ranks import CLASSIC_RANK_PROPERTY, NORMALIZED_RANK_PROPERTY
from linkrank.plans.workspace import borrowed_folder, new_folder_path
from linkrank.queries import sql
from linkrank.queries.inputs import unpack_dump
from linkrank.queries.settings import ITERATIONS, LINKS_TO, TOLERANCE, TOP_PAGES
from linkrank.sources import lines, ntriples
from linkrank.sources.tables import read_table
from linkrank.sources.versions import VersionedFolder


def read_ntriples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid triples from the dump files, skipping malformed lines."""
    return ntriples.read_ntriples(spark, unpack_dump(spark, data_dir), on_error="skip")


READ_NTRIPLES_SQL = f"WITH {sql.DUMP} SELECT s, p, o FROM dump"


def find_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump line that is not a valid triple, a comment or blank, with its location and error reason."""
    return ntriples.extract_malformed_lines(
        ntriples.parse_lines(read_table(spark, data_dir, "nt_lines"))
    )


MALFORMED_LINE_PLACES_SQL = f"""
WITH {sql.DUMP} SELECT file_name, line_no, line_text FROM lines WHERE NOT is_statement AND NOT is_skipped"""


def check_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate the dump files and return malformed lines, with line numbers computed from the files alone."""
    with borrowed_folder(spark, "dump") as dump_dir:
        lines.write_numbered_lines(read_table(spark, data_dir, "nt_lines"), dump_dir)
        return programs.check_dump(
            spark, dump_dir, output or new_folder_path(spark, "check")
        )


CHECKED_LINE_PLACES_SQL = f"""
SELECT file_name, line_no, rtrim(line_text, chr(13)) AS line_text FROM ({MALFORMED_LINE_PLACES_SQL})"""


def write_ntriples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the stored triples as N-Triples, quarantine invalid ones, and return the written lines."""
    with VersionedFolder(
        spark, output or new_folder_path(spark, "ntriples")
    ).commit() as folder:
        ntriples.write_ntriples(
            read_table(spark, data_dir, "triples"),
            f"{folder}/triples",
            f"{folder}/rejected",
        )
    return lines.read_lines(spark, f"{folder}/triples").select("line_text")


def _escape_iri_sql(term: str) -> str:
    return rf"""'<' || array_to_string(list_transform(regexp_extract_all(({term})[2:-2], '(?s).'),
        lambda c: if(unicode(c) <= 32 OR contains('<>"{{}}|^`\', c), printf('\u%04X', unicode(c)), c)), '') || '>'"""


WRITE_NTRIPLES_SQL = rf"""
SELECT if(s LIKE '<%', {_escape_iri_sql("s")}, s) || ' ' || {_escape_iri_sql("p")} || ' ' ||
       CASE WHEN o LIKE '<%' THEN {_escape_iri_sql("o")}
            WHEN o LIKE '"%' THEN
                '"' || replace(replace(replace(replace(text, '\', '\\'), '"', '\"'), chr(10), '\n'), chr(13), '\r')
                || '"' || if(suffix LIKE '^^%', '^^' || {_escape_iri_sql("suffix[3:]")}, suffix)
            ELSE o END || ' .' AS line_text
FROM (SELECT *, {sql.literal_text("o")} AS text, regexp_extract(o, '[^"]*$') AS suffix
      FROM triples WHERE {sql.IS_STATEMENT})"""


def load_triple_store(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the dump into a triple table and return per-file line counts for reconciliation."""
    output = output or new_folder_path(spark, "store")
    # The store identifies files by path, so paths must be stable across reruns.
    staging_folder = VersionedFolder(
        spark, f"{output}/dumps/{uuid.uuid5(uuid.NAMESPACE_URL, data_dir)}"
    )
    if not staging_folder.versions():
        with staging_folder.commit() as folder:
            lines.write_lines(read_table(spark, data_dir, "nt_lines"), folder)
    store = DumpStore(spark, output)
    store.load(staging_folder.latest(), LINKS_TO)
    return store.ledger()


LOAD_TRIPLE_STORE_SQL = f"""
WITH {sql.DUMP}
SELECT file_name, count(*) AS n_lines, count(*) FILTER (is_statement) AS n_triples,
       (SELECT count(*) FROM dump WHERE dump.file_name = lines.file_name AND p = '<{LINKS_TO}>') AS n_links,
       count(*) FILTER (is_skipped) AS n_skipped, count(*) FILTER (NOT is_statement AND NOT is_skipped) AS n_malformed
FROM lines GROUP BY file_name"""


def _build_rank_report_sql(classic: str, normalized: str) -> str:
    return f"""
WITH {sql.DUMP}, {sql.graph("dump")}
SELECT 'classic' AS method, position, {sql.as_iri("node")} AS s, '<{CLASSIC_RANK_PROPERTY}>' AS p, rank
FROM {sql.top_ranks(classic, TOP_PAGES)}
UNION ALL
SELECT 'normalized', position, {sql.as_iri("node")}, '<{NORMALIZED_RANK_PROPERTY}>', rank
FROM {sql.top_ranks(normalized, TOP_PAGES)}"""


def fixed_rank_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the dump's top 100 pages by classic and normalized PageRank after 10 iterations, as triples."""
    dump_dir = unpack_dump(spark, data_dir)
    output = output or new_folder_path(spark, "report")
    options = {"predicate": LINKS_TO, "iterations": ITERATIONS, "limit": TOP_PAGES}
    return programs.fixed_rank_report(spark, dump_dir, output, **options).rows


FIXED_REPORT_RANKS_SQL = _build_rank_report_sql(sql.CLASSIC, sql.NORMALIZED)


def converged_rank_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report the dump's top 100 pages by classic and normalized PageRank at convergence, as triples."""
    dump_dir = unpack_dump(spark, data_dir)
    output = output or new_folder_path(spark, "report")
    options = {"predicate": LINKS_TO, "tolerance": TOLERANCE, "limit": TOP_PAGES}
    return programs.converged_rank_report(spark, dump_dir, output, **options).rows


CONVERGED_REPORT_RANKS_SQL = _build_rank_report_sql(sql.CONVERGED, sql.INCREMENTAL)


def export_rank_triples(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the rank of every page in the dump as N-Triples, in descending order, and read the export back."""
    output = output or new_folder_path(spark, "export")
    programs.export_ranks(
        spark,
        unpack_dump(spark, data_dir),
        output,
        predicate=LINKS_TO,
        iterations=ITERATIONS,
    )
    return programs.read_exported_ranks(spark, output)


EXPORT_RANK_TRIPLES_SQL = f"""
WITH {sql.DUMP}, {sql.graph("dump")}
SELECT {sql.as_iri("node")} AS s, '<{CLASSIC_RANK_PROPERTY}>' AS p, rank FROM {sql.CLASSIC}"""
