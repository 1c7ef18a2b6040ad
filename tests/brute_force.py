"""Brute-force reference implementations of the graph jobs in pure Python."""

import random
from collections import Counter, defaultdict
from collections.abc import Iterable

from tests.support import LINK, link_rows, page_iri

# Synthetic dirty data: nulls, duplicates, a self-loop, non-IRI targets, a wrong-case predicate and an isolated subject.
EDGE_CASE_TRIPLES = [
    (None, page_iri(LINK), page_iri(0)),
    (page_iri(0), None, page_iri(1)),
    (page_iri("only a null object"), page_iri(LINK), None),
    *link_rows([(0, 1), (0, 1), (0, 1), (2, 2)]),
    (page_iri(1), page_iri(LINK), '"0"'),
    (page_iri(1), page_iri(LINK), ""),
    ("_:b", page_iri(LINK), page_iri("é😀")),
    (page_iri(3), page_iri(LINK.upper()), page_iri("not a page")),
    (page_iri("alone"), page_iri("title"), '"Alone"@en'),
]


def make_random_triples(n_pages: int, n_links: int, seed: int = 1) -> list[tuple]:
    """Generate random links, skewed towards page 0 as source and page 1 as target, plus ``EDGE_CASE_TRIPLES``."""
    rng = random.Random(seed)
    pairs = [(rng.randrange(n_pages), rng.randrange(n_pages)) for _ in range(n_links)]
    pairs += [(0, dst) for dst in range(0, n_pages, 3)] + [
        (src, 1) for src in range(0, n_pages, 4)
    ]
    return link_rows(pairs) + EDGE_CASE_TRIPLES


class ReferenceGraph:
    def __init__(self, triples: Iterable[tuple], predicate: str = LINK):
        triples = [triple for triple in triples if None not in triple]
        self.link_rows = [(s, o) for s, p, o in triples if p == page_iri(predicate)]
        self.links = set(self.link_rows)
        self.endpoints = {endpoint for link in self.links for endpoint in link}
        self.pages = {s for s, _, _ in triples} | self.endpoints
        self.targets = defaultdict(set)
        self.sources = defaultdict(set)
        self.neighbours = defaultdict(set)
        for src, dst in self.links:
            self.targets[src].add(dst)
            self.sources[dst].add(src)
            if src != dst:
                self.neighbours[src].add(dst)
                self.neighbours[dst].add(src)

    def classic(
        self,
        iterations: int = 10_000,
        tolerance: float = 0.0,
        scale_teleport: bool = False,
    ) -> dict:
        teleport = 0.15 / len(self.pages) if scale_teleport else 0.15
        ranks = dict.fromkeys(self.pages, 1.0)
        for _ in range(iterations):
            inflow = _compute_inflow(self.links, ranks)
            previous_ranks, ranks = ranks, {
                node: teleport + 0.85 * inflow[node] for node in self.pages
            }
            if all(
                abs(ranks[node] - previous_ranks[node]) < tolerance for node in ranks
            ):
                break
        return ranks

    def normalized(self, iterations: int) -> dict:
        ranks = dict.fromkeys(self.endpoints, 1.0)
        for _ in range(iterations):
            inflow = _compute_inflow(self.link_rows, ranks)
            ranks = {node: 0.15 + 0.85 * inflow[node] for node in ranks}
        return _normalise_to_unit_mean(ranks)

    def incremental(self, tolerance: float) -> dict:
        deltas = dict.fromkeys(self.endpoints, 0.15)
        ranks = Counter(deltas)
        while deltas:
            active_deltas = {
                node: delta
                for node, delta in deltas.items()
                if delta - tolerance > 1e-12
            }
            deltas = {
                node: 0.85 * inflow
                for node, inflow in _compute_inflow(
                    self.link_rows, active_deltas
                ).items()
            }
            ranks.update(deltas)
        return _normalise_to_unit_mean(ranks)

    def modularity(self, group_by_node: dict) -> float:
        volumes, internal_degree = Counter(), 0
        for node, neighbours in self.neighbours.items():
            volumes[group_by_node[node]] += len(neighbours)
            internal_degree += sum(
                group_by_node[neighbour] == group_by_node[node]
                for neighbour in neighbours
            )
        total_degree = sum(volumes.values())
        return internal_degree / total_degree - sum(
            (volume / total_degree) ** 2 for volume in volumes.values()
        )


def distances(sources: Iterable[str], adjacency: dict) -> dict[str, int]:
    hops = dict.fromkeys(sources, 0)
    queue = list(hops)
    for node in queue:
        for neighbour in adjacency[node] - hops.keys():
            hops[neighbour] = hops[node] + 1
            queue.append(neighbour)
    return hops


def get_top_ranked(ranks: dict, limit: int) -> list[tuple]:
    sorted_nodes = sorted(ranks, key=lambda node: (-float(f"{ranks[node]:.10e}"), node))
    return [
        (position, node, ranks[node])
        for position, node in enumerate(sorted_nodes[:limit], start=1)
    ]


def _compute_inflow(links: Iterable[tuple], scores: dict) -> Counter:
    out_degrees = Counter(src for src, _ in links)
    inflow = Counter()
    for src, dst in links:
        if src in scores:
            inflow[dst] += scores[src] / out_degrees[src]
    return inflow


def _normalise_to_unit_mean(ranks: dict) -> dict:
    total = sum(ranks.values())
    return {node: rank * len(ranks) / total for node, rank in ranks.items()}
