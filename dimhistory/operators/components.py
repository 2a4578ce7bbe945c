"""Connected components of a graph given as a table of edges.

Large graphs are contracted by alternating large-star and small-star steps (Kiveris et al., 2014).
Each step is an aggregation and a join, and path lengths shrink geometrically. Leaf nodes are pruned
before each iteration and reattached afterwards. Once only a few megabytes of edges remain, they
are resolved with union-find in a single task.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, greatest, least

from dimhistory.operators.keyed import lookup_join
from dimhistory.operators.sizing import is_small
from dimhistory.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge table to ``root``, the smallest node in its component.

    Root nodes are omitted from the result.
    """
    src, dst = edges.columns
    directed_edges = edges.filter(col(src) != col(dst)).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return _resolve_components(materialize(directed_edges))


def _resolve_components(edges: DataFrame) -> DataFrame:
    """Compute components from materialized edges, each directed from a node to a smaller one."""
    if is_small(edges):
        return _union_find(edges)
    endpoints = edges.select(explode(array("node", "root")).alias("node"))
    internal_nodes = materialize(
        endpoints.groupBy("node").count().filter("count > 1").select("node")
    )
    core_edges = materialize(lookup_join(edges, internal_nodes, ["node"], "left_semi"))
    if core_edges.isEmpty():
        return edges
    if not is_small(core_edges):
        core_edges = materialize(_small_star(materialize(_large_star(core_edges))))
    roots = _resolve_components(core_edges)
    leaf_edges = lookup_join(edges, internal_nodes, ["node"], "left_anti")
    leaf_roots = lookup_join(leaf_edges, roots.toDF("root", "final"), ["root"])
    return materialize(
        roots.union(leaf_roots.select("node", coalesce("final", "root")))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that node and its neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    return lookup_join(edges, min_neighbours, ["root"]).select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    neighbours = lookup_join(edges, min_neighbours, ["node"], "inner").filter(
        col("root") != col("least")
    )
    return (
        min_neighbours.union(neighbours.select("root", "least"))
        .toDF("node", "root")
        .distinct()
    )


def _union_find(edges: DataFrame) -> DataFrame:
    def resolve_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent, schema = {}, None

        def find(node):
            while node in parent:
                parent[node] = parent.get(parent[node], parent[node])
                node = parent[node]
            return node

        for batch in batches:
            schema = batch.schema
            for edge in zip(batch["node"].to_pylist(), batch["root"].to_pylist()):
                min_root, max_root = sorted(map(find, edge))
                if min_root != max_root:
                    parent[max_root] = min_root
        if parent:
            yield pa.record_batch(
                [list(parent), [find(node) for node in parent]], schema=schema
            )

    return materialize(edges.repartition(1).mapInArrow(resolve_roots, edges.schema))
