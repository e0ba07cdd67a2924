"""Distributed connected components for graphs too large for a single task."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ambit.kernels.graphs import local_connected_components
from ambit.operators.skew import lookup_join
from ambit.runtime import materialize

LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges (``a``, ``b``) to ``root``, its component's smallest node.

    Edges are range-partitioned by node, which spreads out even high-degree nodes, and each task
    contracts its own partition. A node assigned several local roots connects those roots, forming
    a smaller graph that is contracted the same way. Each iteration roughly doubles the distance
    an edge spans.
    """
    levels = []
    while True:
        edges = materialize(edges.distinct())
        num_tasks = math.ceil(edges.count() / LINKS_PER_TASK)
        if num_tasks <= 1:
            break
        symmetric = edges.select("a", "b").union(edges.select("b", "a"))
        local_roots = materialize(
            _contract_edges(symmetric.repartitionByRange(num_tasks, "a", "b"))
        )
        parents = materialize(
            local_roots.groupBy("node").agg(F.min("root").alias("parent"))
        )
        root_edges = local_roots.join(parents.hint("merge"), "node").filter(
            "root != parent"
        )
        edges = root_edges.selectExpr("root AS a", "parent AS b")
        levels.append(parents)
    roots = _contract_edges(edges.repartition(1))
    for parents in reversed(levels):
        joined = lookup_join(
            parents, roots.withColumnRenamed("node", "parent"), ["parent"]
        )
        roots = joined.selectExpr("node", "coalesce(root, parent) AS root")
    return roots


def _contract_edges(edges: DataFrame) -> DataFrame:
    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            nodes, roots = local_connected_components(
                table["a"].to_numpy(), table["b"].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "root": roots})

    return edges.mapInArrow(contract_partition, "node bigint, root bigint")
