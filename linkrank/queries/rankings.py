"""Ranking queries over the stored triples."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession

from linkrank.graph import open_graph
from linkrank.jobs import programs
from linkrank.operators import property_graph
from linkrank.plans.workspace import new_folder_path
from linkrank.queries import sql
from linkrank.queries.inputs import read_latest_ranks
from linkrank.queries.settings import (
    ITERATIONS,
    LINKS_TO,
    PAGE_BASE,
    REDIRECTS_TO,
    TOLERANCE,
    TOP_PAGES,
)
from linkrank.ranking import diagnostics, hits, methods, variants
from linkrank.ranking import pagerank as ranking
from linkrank.ranking.iteration import rank_graph
from linkrank.sources.tables import read_table

DAMPING_SWEEP = {"rank_50": 0.5, "rank_85": 0.85, "rank_95": 0.95}
PROBABILITY_TOLERANCE = 0.001
TRACED_ITERATIONS = 20

_SCALED_TELEPORT = "0.15 / (SELECT count(*) FROM pages)"
_LINK_PREDICATES = """
link_predicates AS (
    SELECT predicate AS p, link_weight FROM predicates WHERE link_weight > 0 AND isfinite(link_weight))"""


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run classic PageRank for 10 iterations."""
    return ranking.pagerank(
        read_table(spark, data_dir, "triples"), LINKS_TO, ITERATIONS
    )


PAGERANK_SQL = f"WITH {sql.GRAPH} SELECT node, rank FROM {sql.CLASSIC}"


def pagerank_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run classic PageRank for 10 iterations, with the teleport term divided by the page count."""
    return ranking.pagerank(
        read_table(spark, data_dir, "triples"),
        LINKS_TO,
        ITERATIONS,
        scale_teleport=True,
    )


PAGERANK_SCALED_SQL = f"WITH {sql.GRAPH} SELECT node, rank FROM {sql.power_iteration(teleport=_SCALED_TELEPORT)}"


def pagerank_converged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run classic PageRank until every rank changes by less than 0.01."""
    return ranking.pagerank_converged(
        read_table(spark, data_dir, "triples"), LINKS_TO, TOLERANCE
    )


PAGERANK_CONVERGED_SQL = (
    f"WITH {sql.GRAPH} SELECT node, rank, k AS rounds FROM {sql.CONVERGED}"
)


def pagerank_converged_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run classic PageRank to convergence, with the teleport term divided by the page count."""
    return ranking.pagerank_converged(
        read_table(spark, data_dir, "triples"), LINKS_TO, TOLERANCE, scale_teleport=True
    )


PAGERANK_CONVERGED_SCALED_SQL = f"""
WITH {sql.GRAPH} SELECT node, rank, k AS rounds FROM {sql.power_iteration(sql.NOT_CONVERGED, teleport=_SCALED_TELEPORT)}"""


def pagerank_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run classic PageRank to convergence, starting from the latest stored ranks."""
    triples = read_table(spark, data_dir, "triples")
    return ranking.pagerank_converged(
        triples, LINKS_TO, TOLERANCE, start=read_latest_ranks(spark, data_dir)
    )


PAGERANK_WARM_START_SQL = f"""
WITH {sql.GRAPH}, {sql.STORED_RANKS}
SELECT node, rank, k AS rounds
FROM {sql.power_iteration(sql.NOT_CONVERGED, nodes="pages LEFT JOIN stored USING (node)", start="coalesce(rank, 1)")}"""


def pagerank_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run PageRank for 10 iterations, counting duplicate links, and normalize ranks to a mean of 1."""
    return ranking.pagerank_normalized(
        read_table(spark, data_dir, "triples"), LINKS_TO, ITERATIONS
    )


PAGERANK_NORMALIZED_SQL = f"WITH {sql.GRAPH} SELECT node, rank FROM {sql.NORMALIZED}"


def pagerank_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run incremental PageRank, propagating only deltas above 0.01, and normalize ranks to a mean of 1."""
    return ranking.pagerank_incremental(
        read_table(spark, data_dir, "triples"), LINKS_TO, TOLERANCE
    )


PAGERANK_INCREMENTAL_SQL = f"WITH {sql.GRAPH} SELECT node, rank FROM {sql.INCREMENTAL}"


def label_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the property graph using only vertex IDs, as a graph tool would, then map the IDs back to RDF terms."""
    indexed_graph = property_graph.build_property_graph(
        read_table(spark, data_dir, "triples"), LINKS_TO
    )
    with open_graph(indexed_graph.edges.select("src", "dst")) as graph:
        ranks_by_id = (
            rank_graph(graph, {"rank": methods.normalized(ITERATIONS)})
            .ranks("rank")
            .toDF("id", "rank")
        )
    return property_graph.label_ranks(ranks_by_id, indexed_graph.vertices)


def pagerank_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank as random-surfer probabilities that sum to 1."""
    return variants.pagerank_probability(
        read_table(spark, data_dir, "triples"), LINKS_TO, PROBABILITY_TOLERANCE
    )


PAGERANK_PROBABILITY_SQL = f"""
WITH RECURSIVE {sql.GRAPH},
steps(k, node, is_dangling, rank, change) AS (
    SELECT 0, node, node NOT IN (SELECT src FROM links), 1 / count(*) OVER (), 1::DOUBLE FROM pages
    UNION ALL
    SELECT k + 1, node, is_dangling, next_rank, abs(next_rank - rank)
    FROM (SELECT *, (0.15 + 0.85 * sum(if(is_dangling, rank, 0)) OVER ()) / count(*) OVER ()
                    + 0.85 * coalesce(inflow, 0) AS next_rank
          FROM steps LEFT JOIN (SELECT dst, sum(rank * share) AS inflow
                                FROM steps JOIN shares ON node = src GROUP BY dst) ON node = dst
          WHERE (SELECT sum(change) FROM steps) >= {PROBABILITY_TOLERANCE}))
SELECT node, rank, k AS rounds FROM steps WHERE k = (SELECT max(k) FROM steps)"""


def pagerank_personalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run personalized PageRank for each topic, using its anchor pages as the teleport set."""
    triples = read_table(spark, data_dir, "triples")
    anchors = read_table(spark, data_dir, "topic_anchors")
    return variants.pagerank_personalized(triples, LINKS_TO, anchors, ITERATIONS)


PAGERANK_PERSONALIZED_SQL = f"""
WITH RECURSIVE {sql.GRAPH},
restarts AS (
    SELECT topic, node, max(weight) / sum(max(weight)) OVER (PARTITION BY topic) AS restart
    FROM topic_anchors SEMI JOIN pages USING (node) WHERE weight > 0 AND isfinite(weight) GROUP BY topic, node),
steps(k, topic, node, rank) AS (
    SELECT 0, topic, node, restart FROM restarts
    UNION ALL
    SELECT k + 1, topic, node, sum(part)
    FROM (SELECT k, topic, dst AS node, 0.85 * rank * share AS part FROM steps JOIN shares ON node = src
          UNION ALL
          SELECT k, topic, node, 0.15 * restart FROM steps JOIN restarts USING (topic, node))
    WHERE {sql.FIXED} GROUP BY k, topic, node)
SELECT topic, node, rank FROM steps WHERE k = {ITERATIONS} AND rank > 0"""


def pagerank_weighted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a single weighted PageRank over all declared link predicates, using each predicate's link weight."""
    triples = read_table(spark, data_dir, "triples")
    predicates = read_table(spark, data_dir, "predicates")
    return variants.pagerank_weighted(triples, predicates, ITERATIONS)


PAGERANK_WEIGHTED_SQL = f"""
WITH {sql.GRAPH}, {_LINK_PREDICATES},
edges AS (
    SELECT s AS src, o AS dst, link_weight / sum(link_weight) OVER (PARTITION BY s) AS share
    FROM (SELECT DISTINCT * FROM complete) JOIN link_predicates USING (p)),
nodes AS (SELECT s AS node FROM complete UNION SELECT dst FROM edges)
SELECT node, rank FROM {sql.power_iteration(nodes="nodes", shares="edges")}"""


def pagerank_per_predicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run classic PageRank separately for each declared link predicate."""
    triples = read_table(spark, data_dir, "triples")
    predicates = read_table(spark, data_dir, "predicates")
    return variants.pagerank_per_predicate(triples, predicates, ITERATIONS)


PAGERANK_PER_PREDICATE_SQL = f"""
WITH {sql.GRAPH}, {_LINK_PREDICATES},
edges AS (
    SELECT [p, s] AS src, [p, o] AS dst, 1 / count(*) OVER (PARTITION BY p, s) AS share
    FROM (SELECT DISTINCT * FROM complete) SEMI JOIN link_predicates USING (p)),
nodes AS (
    SELECT [unnest((SELECT list(p) FROM link_predicates)), s] AS node FROM complete UNION SELECT dst FROM edges)
SELECT node[1] AS predicate, node[2] AS node, rank FROM {sql.power_iteration(nodes="nodes", shares="edges")}"""


def pagerank_damping_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run classic PageRank with damping factors 0.5, 0.85 and 0.95."""
    return variants.pagerank_damping_sweep(
        read_table(spark, data_dir, "triples"), LINKS_TO, DAMPING_SWEEP, ITERATIONS
    )


PAGERANK_DAMPING_SWEEP_SQL = f"""
WITH {sql.GRAPH}
SELECT node, low.rank AS rank_50, usual.rank AS rank_85, high.rank AS rank_95
FROM {sql.power_iteration(teleport="0.5", damping=0.5)} low
JOIN {sql.CLASSIC} usual USING (node)
JOIN {sql.power_iteration(teleport="0.05", damping=0.95)} high USING (node)"""


def pagerank_redirects_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run classic PageRank after resolving redirects to their final targets."""
    triples = read_table(spark, data_dir, "triples")
    return variants.pagerank_redirects_resolved(
        triples, LINKS_TO, REDIRECTS_TO, ITERATIONS
    )


PAGERANK_REDIRECTS_RESOLVED_SQL = f"""
WITH RECURSIVE {sql.REDIRECT_CHAINS},
resolved AS (
    SELECT s, p, coalesce(final_target, o) AS o FROM triples LEFT JOIN aliases ON o = node
    WHERE s NOT IN (SELECT node FROM aliases)),
{sql.graph("resolved")}
SELECT node, rank FROM {sql.CLASSIC}"""


def pagerank_spellings_merged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run classic PageRank after canonicalizing IRIs, so that equivalent IRIs count as one page."""
    return variants.pagerank_spellings_merged(
        read_table(spark, data_dir, "triples"), LINKS_TO, PAGE_BASE, ITERATIONS
    )


PAGERANK_SPELLINGS_MERGED_SQL = f"""
WITH {sql.canonical_iris("(SELECT s AS node FROM triples UNION SELECT o FROM triples)")},
merged AS (
    SELECT coalesce(a.canonical, s) AS s, p, coalesce(b.canonical, o) AS o
    FROM triples LEFT JOIN spellings a ON a.term = s LEFT JOIN spellings b ON b.term = o),
{sql.graph("merged")}
SELECT node, rank FROM {sql.CLASSIC}"""


def trust_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run TrustRank to measure how much of each page's rank originates from pages labeled as non-spam."""
    trusted_pages = read_table(spark, data_dir, "page_labels").filter("NOT is_spam")
    return variants.trust_rank(
        read_table(spark, data_dir, "triples"), LINKS_TO, trusted_pages, ITERATIONS
    )


TRUST_RANK_SQL = f"""
WITH {sql.GRAPH},
trusts AS (SELECT node, (is_spam IS FALSE)::INTEGER AS trust FROM pages LEFT JOIN page_labels USING (node))
SELECT node, plain.rank, vouched.rank AS trusted_rank, vouched.rank / plain.rank AS trusted_share
FROM {sql.CLASSIC} plain
JOIN {sql.power_iteration(nodes="trusts", start="trust", teleport="0.15 * trust")} vouched USING (node)"""


def host_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group pages by host and rank the hosts by their cross-host links."""
    return variants.host_rank(
        read_table(spark, data_dir, "triples"), LINKS_TO, ITERATIONS
    )


HOST_RANK_SQL = f"""
WITH {sql.GRAPH},
hosted AS (
    SELECT node, translate(regexp_extract(node, '^<https?://([^/?#>]*)', 1),
                           'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM pages WHERE host != ''),
hosts AS (SELECT host AS node, count(*) AS n_pages FROM hosted GROUP BY host),
edges AS (
    SELECT a.host AS src, b.host AS dst, count(*) / sum(count(*)) OVER (PARTITION BY a.host) AS share
    FROM links JOIN hosted a ON a.node = links.src JOIN hosted b ON b.node = links.dst
    WHERE a.host != b.host GROUP BY a.host, b.host)
SELECT node AS host, n_pages, rank FROM hosts JOIN {sql.power_iteration(nodes="hosts", shares="edges")} USING (node)"""


def hubs_and_authorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute HITS hub and authority scores for each page."""
    return hits.hubs_and_authorities(
        read_table(spark, data_dir, "triples"), LINKS_TO, ITERATIONS
    )


HUBS_AND_AUTHORITIES_SQL = f"""
WITH RECURSIVE {sql.GRAPH},
moves AS (SELECT 0 AS parity, src, dst FROM links UNION ALL SELECT 1, dst, src FROM links),
steps(k, node, score) AS (
    SELECT 0, node, 1::DOUBLE FROM pages
    UNION ALL
    SELECT k + 1, dst, sum(score) FROM steps JOIN moves ON node = src AND k % 2 = parity
    WHERE k < {2 * ITERATIONS} GROUP BY k, dst),
scaled AS (SELECT k, node, score / sum(score) OVER (PARTITION BY k) AS score FROM steps)
SELECT node, coalesce(max(score) FILTER (k = {2 * ITERATIONS}), 0) AS hub,
       coalesce(max(score) FILTER (k = {2 * ITERATIONS - 1}), 0) AS authority
FROM scaled GROUP BY node"""


def convergence_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report convergence metrics and leaked rank mass over 20 iterations of classic PageRank."""
    return diagnostics.convergence_trace(
        read_table(spark, data_dir, "triples"), LINKS_TO, TRACED_ITERATIONS
    )


CONVERGENCE_TRACE_SQL = f"""
WITH {sql.GRAPH}
SELECT k AS round_no, max(if(change < 1e-9, 0, change)) AS max_change,
       sum(if(change < 1e-9, 0, change)) AS total_change,
       sum(rank) AS rank_sum, sum(if(node IN (SELECT src FROM links), 0, rank)) AS dangling_rank
FROM {sql.power_iteration(f"k < {TRACED_ITERATIONS}", keep="k > 0")} GROUP BY k"""


def compare_rank_methods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement metrics for the four ranking methods."""
    rank_methods = {
        "pagerank": methods.classic(ITERATIONS),
        "pagerank_converged": methods.make_converged_method(TOLERANCE),
        "pagerank_incremental": methods.incremental(TOLERANCE),
        "pagerank_normalized": methods.normalized(ITERATIONS),
    }
    return diagnostics.compare_methods(
        read_table(spark, data_dir, "triples"), LINKS_TO, rank_methods, TOP_PAGES
    )


COMPARE_RANK_METHODS_SQL = f"""
WITH {sql.GRAPH},
pagerank AS {sql.CLASSIC}, pagerank_converged AS {sql.CONVERGED},
pagerank_incremental AS {sql.INCREMENTAL}, pagerank_normalized AS {sql.NORMALIZED}
""" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS method_a, '{b}' AS method_b, count(*) AS n_common,
           if(max(a.rank) / min(a.rank) > 1 + 1e-10 AND max(b.rank) / min(b.rank) > 1 + 1e-10,
              corr(ln(a.rank), ln(b.rank)), NULL) AS log_correlation,
           max(abs(a.rank - b.rank)) AS max_gap,
           (SELECT count(*) FROM {sql.top_ranks(a, TOP_PAGES)} JOIN {sql.top_ranks(b, TOP_PAGES)}
            USING (node)) AS top_overlap
    FROM {a} a JOIN {b} b USING (node)"""
    for a, b in combinations(
        (
            "pagerank",
            "pagerank_converged",
            "pagerank_incremental",
            "pagerank_normalized",
        ),
        2,
    )
)


def configured_rank_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the rankings configured in ``run_configs`` and publish the top-N pages for each."""
    triples = read_table(spark, data_dir, "triples")
    run_configs = read_table(spark, data_dir, "run_configs")
    return programs.publish_rank_answers(
        triples, run_configs, output or new_folder_path(spark, "answers")
    )
