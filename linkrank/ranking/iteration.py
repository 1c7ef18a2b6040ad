"""Run ranking methods over a graph. Power iterations share each pass over the links, with one column of ranks apiece.

Fixed iterations need no old ranks. Their state is the ``inflows``, from which one reading of the graph's table makes
``pages``, with the ranks beside the links. Each mentions the one before only once, so several can be chained into one
job. A stop test compares with the old ranks, so its state, ``ranks``, is the vertices without their links, checkpointed
after every iteration. It takes dozens of those, which repays laying the graph out in ``linkrank.ranking.blocks``,
unless one task could hold it all.
"""

from collections.abc import Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, replace
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr
from pyspark.util import inheritable_thread_target

from linkrank.graph import IS_LINKED, Graph
from linkrank.plans.lineage import checkpoint, checkpoint_with_metrics
from linkrank.plans.partitioning import get_rows_per_task
from linkrank.ranking.blocks import Blocks, open_blocks
from linkrank.ranking.methods import ChangePropagation, Method, PowerIteration
from linkrank.ranking.propagation import propagate_changes

MAX_ITERATIONS = 200
ITERATIONS_PER_CHECKPOINT = 5

Methods = Mapping[str, Method]

# Some methods' ranks, as ``id`` and a column for each, and their number of iterations, or None if they never settled.
_RankResult = tuple[DataFrame, int | None]


class NotSettledError(RuntimeError):
    """The ranks were still moving after the permitted number of iterations."""


@dataclass(frozen=True)
class Rankings:
    """``table`` has ``id``, ``node`` and one column per method, null for pages that the method does not rank."""

    table: DataFrame
    iterations: dict[str, int | None]

    def ranks(self, name: str) -> DataFrame:
        """One method's ``(node, rank)``."""
        return self.table.selectExpr("node", f"{name} AS rank").filter(
            "rank IS NOT NULL"
        )


def rank_graph(
    graph: Graph,
    methods: Methods,
    max_iterations: int = MAX_ITERATIONS,
    *,
    must_settle: bool = True,
) -> Rankings:
    """Run every method to its own end. Their names become column names, and must be plain identifiers.

    A method with a tolerance that needs over ``max_iterations`` raises NotSettledError. Without ``must_settle`` it
    stops there instead, and its ``iterations`` are None.
    """
    shared = {
        name: method
        for name, method in methods.items()
        if isinstance(method, PowerIteration)
    }
    runs = [
        _run_change_propagation(graph, name, method, max_iterations)
        for name, method in methods.items()
        if name not in shared
    ]
    if any(method.iterations is None for method in shared.values()):
        runs.append(_iterate_until_converged(graph, shared, max_iterations))
    elif shared:
        runs.append(_iterate(graph, shared))
    # Late iterations leave most cores idle, so independent loops run side by side.
    with ThreadPoolExecutor(len(runs)) as threads:
        finished = threads.map(
            inheritable_thread_target(graph.table.sparkSession)(lambda run: [*run]),
            runs,
        )
        outcomes = [outcome for run in finished for outcome in run]
    iterations = {
        name: number for ranks, number in outcomes for name in ranks.columns[1:]
    }
    if must_settle and None in iterations.values():
        raise NotSettledError(
            f"The ranks have not settled after {max_iterations} iterations."
        )
    return Rankings(
        _combine_results(graph, methods, [ranks for ranks, _ in outcomes]), iterations
    )


def initialize_ranks(graph: Graph, methods: Methods) -> DataFrame:
    """The ``pages`` before the first iteration."""
    return _with_ranks(graph.table, methods, None, graph.n_pages)


def update_ranks(graph: Graph, methods: Methods, pages: DataFrame) -> DataFrame:
    """The ``pages`` one iteration on."""
    return _with_ranks(
        graph.table,
        methods,
        _compute_next_inflows(graph, methods, pages),
        graph.n_pages,
    )


def drop_link_columns(pages: DataFrame) -> DataFrame:
    """The ``ranks`` of some ``pages``."""
    return pages.drop("node", "dst", "weight")


def update_ranks_with_deltas(
    graph: Graph, methods: Methods, ranks: DataFrame
) -> DataFrame:
    """The ``ranks`` one iteration on, with each method's ``<name>_change``. ``ranks`` is read twice."""
    columns = [name for name in graph.vertices.columns if name != "node"]
    for name, method in methods.items():
        rank = method.next_rank(f"{name}_inflow", graph.n_pages)
        columns += [f"{rank} - {name} AS {name}_change", f"{rank} AS {name}"]
    inflows = _sum_inflows(
        methods, graph.weighted_edges.send(_compute_outflows(methods, ranks))
    )
    return ranks.join(inflows, "id", "left").selectExpr(*columns)


def _with_ranks(
    table: DataFrame, methods: Methods, inflows: DataFrame | None, n_pages: int
) -> DataFrame:
    """Rows of a graph's ``table`` with the ranks that their ``inflows`` give them, or else with their first ranks."""
    if inflows is None:
        return table.selectExpr(
            "*",
            *(f"{method.first_rank()} AS {name}" for name, method in methods.items()),
        )
    formulas = (
        f"{method.next_rank(f'{name}_inflow', n_pages)} AS {name}"
        for name, method in methods.items()
    )
    return table.join(inflows, "id", "left").selectExpr("*", *formulas)


def _compute_next_inflows(
    graph: Graph, methods: Methods, pages: DataFrame, hub_pages: DataFrame | None = None
) -> DataFrame:
    edges = graph.weighted_edges if _any_weighted(methods) else graph.edges
    of_hubs = None if hub_pages is None else _compute_outflows(methods, hub_pages)
    return _sum_inflows(
        methods,
        edges.send_attached(
            _compute_outflows(methods, pages, "dst", *edges.values), of_hubs
        ),
    )


def _any_weighted(methods: Methods) -> bool:
    return any(method.weighted for method in methods.values())


def _compute_outflows(methods: Methods, state: DataFrame, *links: str) -> DataFrame:
    divisors = {
        name: "out_weight" if method.weighted else "out_degree"
        for name, method in methods.items()
    }
    outflows = (
        f"try_divide({name}, {divisor}) AS {name}_outflow"
        for name, divisor in divisors.items()
    )
    return state.selectExpr("id", *links, *outflows)


def _sum_inflows(methods: Methods, sent: DataFrame) -> DataFrame:
    factors = {
        name: "coalesce(weight, 1)" if method.weighted else "1"
        for name, method in methods.items()
    }
    sums = (
        expr(f"sum({name}_outflow * {factor}) AS {name}_inflow")
        for name, factor in factors.items()
    )
    return sent.groupBy(expr("dst AS id")).agg(*sums)


def _iterate(graph: Graph, methods: Methods) -> Iterator[_RankResult]:
    # The hubs read the state a second time, so with them a chain would double in size with each iteration.
    stride = 1 if graph.hubs else ITERATIONS_PER_CHECKPOINT
    with graph.links_only(weighted=_any_weighted(methods)) as linked:
        hubs = checkpoint(graph.hubs.split(linked.vertices)[1]) if graph.hubs else None
        inflows = None
        for iteration in count():
            done = [
                name
                for name, method in methods.items()
                if method.iterations == iteration
            ]
            going_on = {
                name: method for name, method in methods.items() if name not in done
            }
            if iteration and going_on and (done or iteration % stride == 0):
                inflows = checkpoint(inflows.sortWithinPartitions("id"))
            pages = _with_ranks(linked.table, methods, inflows, graph.n_pages)
            if done:
                yield checkpoint(pages.select("id", *done)), iteration
            if not (methods := going_on):
                return
            hub_pages = (
                _with_ranks(hubs, methods, inflows, graph.n_pages)
                if graph.hubs
                else None
            )
            inflows = _compute_next_inflows(linked, methods, pages, hub_pages)


def _iterate_until_converged(
    graph: Graph, methods: Methods, max_iterations: int
) -> Iterator[_RankResult]:
    with _open_ranks(graph, methods) as ranks:
        largest = {}
        for iteration in count():
            done = [
                name
                for name, method in methods.items()
                if method.iterations == iteration
            ]
            done += [
                name
                for name, change in largest.items()
                if change < methods[name].tolerance
            ]
            tested = [
                name
                for name, method in methods.items()
                if method.iterations is None and name not in done
            ]
            if done:
                yield ranks.of(done), iteration
            if tested and iteration >= max_iterations:
                yield ranks.of(tested), None
                done, tested = done + tested, []
            if not (
                methods := {
                    name: method for name, method in methods.items() if name not in done
                }
            ):
                return
            largest = ranks.advance(methods, tested, iteration + 1)


class _RankRows:
    """Ranks in one row per page."""

    def __init__(self, graph: Graph, methods: Methods):
        self._graph = graph
        self._ranks = checkpoint(drop_link_columns(initialize_ranks(graph, methods)))

    def of(self, names: list[str]) -> DataFrame:
        return self._ranks.select("id", *names)

    def advance(
        self, methods: Methods, tested: list[str], iteration: int
    ) -> dict[str, float]:
        """Run an ``iteration``, counted from 1, and return the largest change of each ``tested`` method."""
        # Pages in no link move in the first iteration, which counts for the stop test, and never again.
        advanced = update_ranks_with_deltas(
            self._graph,
            methods,
            self._ranks.filter(IS_LINKED) if iteration == 2 else self._ranks,
        )
        self._ranks, largest = checkpoint_with_metrics(
            advanced, {name: _max_abs_change(name) for name in tested}, iteration
        )
        return largest


class _RankVectors:
    """As ``_RankRows``, in one row per block. ``vector_of`` names the array that holds each method's ranks."""

    def __init__(self, blocks: Blocks, vector_of: Mapping[str, str]):
        self._blocks = blocks
        self._vector_of = vector_of
        self._ranks = blocks.pages.drop("id")

    def of(self, names: list[str]) -> DataFrame:
        return self._blocks.by_page(
            self._ranks, {name: self._vector_of[name] for name in names}
        )

    def advance(
        self, methods: Methods, tested: list[str], iteration: int
    ) -> dict[str, float]:
        vectors = {self._vector_of[name]: method for name, method in methods.items()}
        received = self._blocks.with_inflows(
            self._ranks, {name: method.weighted for name, method in vectors.items()}
        )
        ranks, columns = [], ["block"]
        for name, method in vectors.items():
            rank = f"(teleport, inflow) -> teleport + {method.damping}d * inflow"
            change = f"array_max(zip_with({name}_next, {name}, (next, last) -> abs(next - last)))"
            ranks.append(
                f"zip_with({name}_teleport, {name}_inflow, {rank}) AS {name}_next"
            )
            columns += [
                f"{name}_teleport",
                f"{change} AS {name}_change",
                f"{name}_next AS {name}",
            ]
        advanced = received.selectExpr("*", *ranks).selectExpr(*columns)
        changes = {name: _max_abs_change(self._vector_of[name]) for name in tested}
        self._ranks, largest = checkpoint_with_metrics(advanced, changes, iteration)
        return largest


@contextmanager
def _open_ranks(graph: Graph, methods: Methods) -> Iterator[_RankRows | _RankVectors]:
    if graph.n_pages + graph.n_links <= get_rows_per_task(graph.table.sparkSession):
        yield _RankRows(graph, methods)
        return
    # Methods that differ only in how they end go through the same ranks, and share one vector.
    rules = {
        name: replace(method, iterations=0, tolerance=None, rescaled=False)
        for name, method in methods.items()
    }
    vectors = {
        rule: f"vector_{number}"
        for number, rule in enumerate(dict.fromkeys(rules.values()))
    }
    columns = {vector: rule.first_rank() for rule, vector in vectors.items()}
    columns |= {
        f"{vector}_teleport": rule.next_rank("0d", graph.n_pages)
        for rule, vector in vectors.items()
    }
    with open_blocks(graph, columns) as blocks:
        yield _RankVectors(
            blocks, {name: vectors[rule] for name, rule in rules.items()}
        )


def _max_abs_change(name: str) -> Column:
    # Unlike a sum, a maximum is not thrown off when a lost stage is computed a second time.
    return expr(f"coalesce(max(abs({name}_change)), 0)")


def _run_change_propagation(
    graph: Graph, name: str, method: ChangePropagation, max_iterations: int
) -> Iterator[_RankResult]:
    ranks, iterations = propagate_changes(graph, method, max_iterations)
    yield ranks.toDF("id", name), iterations


def _combine_results(
    graph: Graph, methods: Methods, results: list[DataFrame]
) -> DataFrame:
    """Put the methods side by side, add the pages that are in no link, and scale the rescaled methods to average 1."""
    unlinked = [
        f"{_unlinked_rank(method, graph.n_pages)} AS {name}_unlinked"
        for name, method in methods.items()
    ]
    combined = graph.table.selectExpr(
        "id", "node", f"{IS_LINKED} AS _is_linked", *unlinked
    )
    for result in results:
        combined = combined.join(result, "id", "left")
    ranks = [f"if(_is_linked, {name}, {name}_unlinked) AS {name}" for name in methods]
    table, means = checkpoint_with_metrics(
        combined.selectExpr("id", "node", *ranks),
        {name: avg(name) for name, method in methods.items() if method.rescaled},
    )
    return table.withColumns({name: col(name) / mean for name, mean in means.items()})


def _unlinked_rank(method: Method, n_pages: int) -> str:
    if method.rescaled:
        return "double(NULL)"
    return (
        method.first_rank()
        if method.iterations == 0
        else method.next_rank("0d", n_pages)
    )
