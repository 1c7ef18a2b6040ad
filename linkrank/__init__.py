"""Link analysis on RDF graphs with PySpark.

Exports the four ranking methods and the N-Triples reader and writer. See the README for the other modules.
"""

from linkrank.operators.ranks import leading_pages, rank_triples
from linkrank.plans.workspace import release_scratch
from linkrank.ranking.iteration import NotSettledError
from linkrank.session import build_session
from linkrank.sources.ntriples import read_ntriples, write_ntriples

__all__ = [
    "NotSettledError",
    "build_session",
    "leading_pages",
    "rank_triples",
    "read_ntriples",
    "release_scratch",
    "write_ntriples",
]
