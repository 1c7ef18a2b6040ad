"""Block-partitioned sparse matrix representation of a graph, for rankings that take many iterations.

A block stores one partition's pages in a single row, with one array per column. The routing of partial sums between
blocks is the same in every iteration, so the ids are exchanged only once. Each iteration then shuffles only numeric
arrays instead of a row per page or link.
"""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    inline,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from linkrank.graph import Graph
from linkrank.plans.lineage import cached, checkpoint
from linkrank.ranking import products

_CANDIDATES_PER_KEY = 32

# Pickle by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(products)


@dataclass(frozen=True)
class Blocks:
    """DataFrames with one row per block, partitioned by ``block``. Valid only inside their ``open_blocks`` context.

    ``pages`` holds parallel arrays for ``id`` and the requested columns.
    """

    pages: DataFrame
    senders: DataFrame
    receivers: DataFrame

    def with_inflows(
        self, state: DataFrame, weighted_by_column: Mapping[str, bool]
    ) -> DataFrame:
        """Add ``<name>_inflow`` for each rank array named in ``weighted_by_column``. ``state`` is read twice."""
        send_exprs = []
        receive_aggs = []
        inflow_exprs = []
        for name, is_weighted in weighted_by_column.items():
            total_col = "out_weight" if is_weighted else "out_degree"
            partial_sum = _row_dot_product(
                "slot", f"{name}[col[entry]] / {total_col}[col[entry]]", is_weighted
            )
            send_exprs.append(
                f"transform(sequence(parcel.first, parcel.last), slot -> {partial_sum}) AS {name}"
            )
            receive_aggs.append(
                F.expr(
                    f"flatten(sort_array(collect_list(struct(sender, {name}))).{name}) AS {name}_in"
                )
            )
            inflow = _row_dot_product("page", f"{name}_in[col[entry]]", is_weighted)
            inflow_exprs.append(
                f"transform({name}, (rank, page) -> {inflow}) AS {name}_inflow"
            )
        messages_expr = f"transform(parcels, parcel -> struct(parcel.block AS block, {', '.join(send_exprs)}))"
        messages = _explode_messages(self.senders.join(state, "block"), messages_expr)
        messages_by_block = (
            messages.repartition("block").groupBy("block").agg(*receive_aggs)
        )
        state_with_messages = self.receivers.join(state, "block").join(
            messages_by_block, "block", "left"
        )
        return state_with_messages.selectExpr(*state.columns, *inflow_exprs)

    def by_page(self, state: DataFrame, columns: Mapping[str, str]) -> DataFrame:
        """Explode ``state`` to one row per ``id``. ``columns`` maps each output column name to its source array."""
        array_exprs = (f"{array} AS {name}" for name, array in columns.items())
        page_arrays = (
            self.pages.select("block", "id")
            .join(state, "block")
            .selectExpr("id", *array_exprs)
        )
        return page_arrays.select(inline(arrays_zip("id", *columns)))


@contextmanager
def open_blocks(graph: Graph, columns: Mapping[str, str]) -> Iterator[Blocks]:
    """Partition ``graph`` into blocks and yield them. ``columns`` maps names to numeric per-page SQL expressions."""
    keys = _find_block_keys(graph.table.sparkSession)
    keys_expr = f"array({', '.join(map(str, keys))})"
    block_of_id, block_of_dst = (
        f"{keys_expr}[pmod(hash({id_col}), {len(keys)})]" for id_col in ("id", "dst")
    )
    # Assign hub links to their destination blocks so that a high-degree page does not skew a single block.
    hub_links = (
        (graph.hub_table if graph.hubs else graph.table.limit(0))
        .selectExpr("id", "inline(arrays_zip(dst, weight))")
        .selectExpr(f"{block_of_dst} AS block", "id", "dst", "double(weight) AS weight")
    )
    total_cols = "out_degree", "out_weight"
    pages = graph.join_pages(
        hub_links.groupBy("id").agg(collect_set("block").alias("hub_block"))
    ).selectExpr(
        f"{block_of_id} AS block",
        *("n_rows_in > 0 AS is_target", "id", "dst", "weight", "hub_block"),
        # Replace zero divisors with infinity so that pages with no outgoing weight contribute 0.
        *(
            f"if({total_col} = 0, double('inf'), {total_col}) AS {total_col}"
            for total_col in total_cols
        ),
        *(f"double({expr}) AS {name}" for name, expr in columns.items()),
    )
    link_exprs = (
        f"transform(dst, dst -> {block_of_dst}) AS dst_block",
        "cast(weight AS array<double>) AS weight",
    )
    page_struct = struct(
        "id", *total_cols, "dst", "hub_block", *map(F.expr, link_exprs), *columns
    )
    # Pages with no in-links and the same out-degree send identical values, which compress well when sorted together.
    sorted_pages = pages.repartition("block").sortWithinPartitions(
        "block", "is_target", "out_degree", "id"
    )
    routes = _make_block_udf(products.route, products.ROUTES_SCHEMA)("pages").alias(
        "routes"
    )
    routed_blocks = checkpoint(
        sorted_pages.select("block", page_struct.alias("page"))
        .groupBy("block")
        .agg(collect_list("page").alias("pages"))
        .select(
            "block",
            routes,
            *(
                col(f"pages.{name}").alias(name)
                for name in ("id", *total_cols, *columns)
            ),
        )
    )
    page_arrays = _checkpoint_by_block(routed_blocks.select("block", "id", *columns))
    inbound_routes = _collect_into_blocks(
        page_arrays.select("block", "id"),
        _explode_messages(routed_blocks, "routes.addresses"),
        "addresses",
    )
    matrix = _make_block_udf(products.receiving_matrix, products.MATRIX_SCHEMA)(
        "id", "addresses", "hub_links"
    ).alias("matrix")
    receiver_matrices = _collect_into_blocks(
        inbound_routes, hub_links, "hub_links"
    ).select("block", matrix)
    with (
        cached(
            _checkpoint_by_block(
                routed_blocks.select("block", "routes.sending.*", *total_cols)
            )
        ) as senders,
        cached(
            _checkpoint_by_block(receiver_matrices.select("block", "matrix.*"))
        ) as receivers,
    ):
        yield Blocks(page_arrays, senders, receivers)


def _row_dot_product(row_index: str, value_expr: str, is_weighted: bool) -> str:
    """Build SQL that sums ``value_expr``, optionally weighted, over each ``entry`` of a sparse matrix row."""
    term = f"{value_expr} * weight[entry]" if is_weighted else value_expr
    start = f"start[{row_index}]"
    end = f"start[{row_index} + 1]"
    return f"""CASE {end} - {start} WHEN 1 THEN {term.replace("[entry]", f"[{start}]")} WHEN 0 THEN 0d
               ELSE aggregate(sequence({start}, {end} - 1), 0d, (total, entry) -> total + {term}) END"""


def _checkpoint_by_block(blocks: DataFrame) -> DataFrame:
    return checkpoint(blocks.repartition("block"))


def _find_block_keys(spark: SparkSession) -> list[int]:
    """Find one key that hashes to each shuffle partition. Consecutive keys would collide in some partitions."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    candidates = spark.range(
        _CANDIDATES_PER_KEY * n_partitions, numPartitions=1
    ).selectExpr("int(id) AS key")
    partition = F.expr(f"pmod(hash(key), {n_partitions})")
    return [
        key
        for _, key in sorted(candidates.groupBy(partition).agg(F.min("key")).collect())
    ]


def _explode_messages(blocks: DataFrame, messages_expr: str) -> DataFrame:
    """Explode the struct array ``messages_expr`` into rows, each with its ``sender`` and destination ``block``."""
    return blocks.selectExpr("block AS sender", f"inline({messages_expr})")


def _collect_into_blocks(
    blocks: DataFrame, df: DataFrame, output_col: str
) -> DataFrame:
    """Group ``df`` by ``block`` and join it to ``blocks`` as a sorted array of structs in ``output_col``."""
    sorted_structs = sort_array(
        collect_list(struct(*(column for column in df.columns if column != "block")))
    )
    grouped = (
        df.repartition("block").groupBy("block").agg(sorted_structs.alias(output_col))
    )
    return blocks.join(grouped, "block", "left").withColumn(
        output_col, F.expr(f"coalesce({output_col}, array())")
    )


def _make_block_udf(func: Callable, return_type_ddl: str) -> Callable[..., Column]:
    return_type = DataType.fromDDL(return_type_ddl)
    arrow_type = to_arrow_type(return_type)

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array([func(*row) for row in zip(*columns)], arrow_type)

    return arrow_udf(apply, return_type)
