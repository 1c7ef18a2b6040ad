"""Shared common table expressions (CTEs) for the queries' SQL statements, in DuckDB's dialect."""

from linkrank.queries.settings import (
    ITERATIONS,
    LINKS_TO,
    PAGE_BASE,
    REDIRECTS_TO,
    TOLERANCE,
)

FIXED = f"k < {ITERATIONS}"
NOT_CONVERGED = f"(SELECT max(change) FROM steps) >= {TOLERANCE}"

_HEX = "[0-9A-Fa-f]"
_BASIC_PLANE = f"(?:[0-9A-CEFa-cef]{_HEX}{{3}}|[Dd][0-7]{_HEX}{{2}})"
_ESCAPE = rf"""\\(?:[tbnrf"''\\]|u{_BASIC_PLANE}|U0000{_BASIC_PLANE}|U00(?:0[1-9A-Fa-f]|10){_HEX}{{4}})"""
_IRI = rf"<(?:[^>\\]|{_ESCAPE})*>"
_BLANK = r"_:[A-Za-z0-9_-](?:[A-Za-z0-9_.-]*[A-Za-z0-9_-])?"
_LITERAL = rf'"(?:[^"\\]|{_ESCAPE})*"(?:@[A-Za-z0-9-]+|\^\^{_IRI})?'
_STATEMENT = rf"(?s)^[ \t]*({_IRI}|{_BLANK})[ \t]*({_IRI})[ \t]*({_IRI}|{_BLANK}|{_LITERAL})[ \t]*\.[ \t]*(?:#.*)?\r?$"


def is_iri(term: str) -> str:
    return f"({term} LIKE '<%>')"


def is_blank(term: str) -> str:
    return f"regexp_full_match({term}, '{_BLANK}')"


def is_literal(term: str) -> str:
    return rf"""regexp_full_match({term}, '(?s)".*"(@[A-Za-z0-9-]+|\^\^<[^"]*>)?')"""


def literal_text(term: str) -> str:
    return f"""regexp_extract({term}, '(?s)^"(.*)"', 1)"""


def as_iri(term: str) -> str:
    return f"""CASE WHEN {is_iri(term)} THEN {term}
                    WHEN starts_with({term}, '_:') THEN '<' || {term}[3:] || '>'
                    WHEN {is_literal(term)} THEN '<' || {literal_text(term)} || '>'
                    ELSE '<' || {term} || '>' END"""


def _unescape(term: str) -> str:
    return rf"""array_to_string(list_transform(regexp_extract_all({term}, '\\u.{{4}}|\\U.{{8}}|\\.|[^\\]+'),
        lambda piece: CASE WHEN piece[1] != '\' THEN piece
                           WHEN length(piece) > 2 THEN chr(('0x' || piece[3:])::INTEGER)
                           ELSE translate(piece[2], 'tbnrf', chr(9) || chr(8) || chr(10) || chr(13) || chr(12))
                      END), '')"""


IS_STATEMENT = f"""({is_iri("s")} OR {is_blank("s")}) AND {is_iri("p")}
    AND ({is_iri("o")} OR {is_blank("o")} OR {is_literal("o")})"""

DUMP = rf"""
lines AS (
    SELECT *, regexp_matches(line_text, '{_STATEMENT}') AS is_statement,
           regexp_full_match(line_text, '(?s)[ \t]*(#.*)?\r?') AS is_skipped
    FROM nt_lines),
dump AS (
    SELECT file_name, {_unescape("terms.s")} AS s, {_unescape("terms.p")} AS p, {_unescape("terms.o")} AS o
    FROM (SELECT file_name, regexp_extract(line_text, '{_STATEMENT}', ['s', 'p', 'o']) AS terms
          FROM lines WHERE is_statement))"""

STORED_RANKS = """
stored AS (
    SELECT DISTINCT node, score AS rank FROM rank_history
    WHERE score IS NOT NULL AND run_date = (SELECT max(run_date) FROM rank_history))"""

VALID_CHANGES = """
valid_changes AS (
    SELECT DISTINCT * FROM triple_changes
    WHERE s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL AND op IN ('add', 'delete'))"""

UPDATED_TRIPLES = f"""{VALID_CHANGES},
last_changes AS (
    SELECT * FROM valid_changes
    QUALIFY row_number() OVER (PARTITION BY s, p, o ORDER BY changed_at DESC, change_id DESC) = 1),
updated AS (
    SELECT s, p, o, change_id AS last_change_id FROM last_changes WHERE op = 'add'
    UNION
    SELECT s, p, o, NULL FROM triples ANTI JOIN last_changes USING (s, p, o)
    WHERE s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL)"""

REDIRECT_CHAINS = f"""
redirects AS (
    SELECT s AS node, min(o) AS target FROM triples
    WHERE p = '<{REDIRECTS_TO}>' AND s IS NOT NULL AND o IS NOT NULL GROUP BY s),
aliases(node, final_target, hops) AS (
    SELECT node, target, 1 FROM redirects WHERE target NOT IN (SELECT node FROM redirects)
    UNION ALL
    SELECT redirects.node, final_target, hops + 1 FROM redirects JOIN aliases ON redirects.target = aliases.node)"""


def graph(source: str = "triples") -> str:
    """Build the link graph CTEs for a triples table. ``shares`` holds each link's fraction of its source's rank."""
    return f"""
complete AS (SELECT s, p, o FROM {source} WHERE s IS NOT NULL AND p IS NOT NULL AND o IS NOT NULL),
link_rows AS (SELECT s AS src, o AS dst FROM complete WHERE p = '<{LINKS_TO}>'),
links AS (SELECT DISTINCT src, dst FROM link_rows),
pages AS (SELECT s AS node FROM complete UNION SELECT dst FROM links),
endpoints AS (SELECT src AS node FROM links UNION SELECT dst FROM links),
shares AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM links),
row_shares AS (SELECT src, dst, 1 / count(*) OVER (PARTITION BY src) AS share FROM link_rows)"""


GRAPH = graph()


def canonical_iris(nodes: str) -> str:
    """Build CTEs that map each IRI ``term`` in the ``nodes`` table to its ``canonical`` form."""
    return f"""
cut AS (SELECT node AS term, split_part(node[2:-2], '#', 1) AS text FROM {nodes} WHERE {is_iri("node")}),
based AS (SELECT term, if(regexp_matches(text, '^[A-Za-z]+://'), text, '{PAGE_BASE}' || text) AS text FROM cut),
origins AS (SELECT *, regexp_extract(text, '^[^/]*//[^/]*') AS origin FROM based),
lowered AS (
    SELECT term, translate(origin, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                 || substr(text, length(origin) + 1) AS text
    FROM origins),
spellings AS (
    SELECT term, '<' || nfc_normalize(array_to_string(list_transform(
               regexp_extract_all(text, '(?:%[0-9A-Fa-f]{{2}})+|[^%]+|%'),
               lambda piece: if(piece[1] = '%' AND piece != '%',
                                coalesce(try(decode(unhex(replace(piece, '%', '')))), piece), piece)), ''))
           || '>' AS canonical
    FROM lowered)"""


def power_iteration(
    loop_condition: str = FIXED,
    *,
    nodes: str = "pages",
    shares: str = "shares",
    start: str = "1",
    teleport: str = "0.15",
    damping: float = 0.85,
    keep: str = "k = (SELECT max(k) FROM steps)",
) -> str:
    """Build a PageRank power iteration subquery that returns ``(k, node, rank, change)``.

    ``start`` and ``teleport`` may reference the columns of ``nodes``.
    """
    return f"""(
    WITH RECURSIVE steps(k, node, teleport, rank, change) AS (
        SELECT 0, node, ({teleport})::DOUBLE, ({start})::DOUBLE, 'inf'::DOUBLE FROM {nodes}
        UNION ALL
        SELECT k + 1, node, teleport, teleport + {damping} * coalesce(inflow, 0),
               abs(teleport + {damping} * coalesce(inflow, 0) - rank)
        FROM steps LEFT JOIN (SELECT dst, sum(rank * share) AS inflow
                              FROM steps JOIN {shares} ON node = src GROUP BY dst) ON node = dst
        WHERE {loop_condition})
    SELECT k, node, rank, change FROM steps WHERE {keep})"""


def rescaled(ranks: str) -> str:
    return f"(SELECT node, rank / avg(rank) OVER () AS rank FROM {ranks})"


CLASSIC = power_iteration()
CONVERGED = power_iteration(NOT_CONVERGED)
NORMALIZED = rescaled(power_iteration(nodes="endpoints", shares="row_shares"))
INCREMENTAL = rescaled(f"""(
    WITH RECURSIVE sent(k, node, change) AS (
        SELECT 0, node, 0.15::DOUBLE FROM endpoints
        UNION ALL
        SELECT k + 1, dst, 0.85 * sum(change * share) FROM sent JOIN row_shares ON node = src
        WHERE change - {TOLERANCE} > 1e-12 GROUP BY k, dst)
    SELECT node, sum(change) AS rank FROM sent GROUP BY node)""")


def top_ranks(ranks: str, limit: int) -> str:
    """Build a subquery of the top ``limit`` rows as ``(position, node, rank)``, breaking near-ties by node."""
    return f"""(
    SELECT (row_number() OVER (ORDER BY tier, node))::INTEGER AS position, node, rank
    FROM (SELECT node, rank, count(*) FILTER (gap > 1e-10 * rank) OVER (ORDER BY rank DESC) AS tier
          FROM (SELECT node, rank, lag(rank) OVER (ORDER BY rank DESC) - rank AS gap FROM {ranks}))
    ORDER BY position LIMIT {limit})"""
