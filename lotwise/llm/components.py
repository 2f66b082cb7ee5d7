"""Connected components of a graph represented as a DataFrame of edges.

Each iteration merges the edges within every partition using union-find, then connects each node's larger neighbours
to its smallest one (the large-star step of Kiveris et al., 2014). The algorithm converges to a star forest in a number
of iterations logarithmic in the component size. No task needs to hold an entire component.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit

from lotwise import scratch
from lotwise.operators.joins import join_lookup

EDGE_SCHEMA = "node long, root long"
LINKS_PER_TASK = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Given (`node`, `root`) edges, return one row per node with its component's smallest node as `root`.

    Root nodes have no row of their own.
    """
    while True:
        edges = scratch.checkpoint(edges.distinct())
        num_partitions = max(1, math.ceil(edges.count() / LINKS_PER_TASK))
        partitioned_edges = (
            edges.repartition(num_partitions, "node")
            if num_partitions > 1
            else edges.coalesce(1)
        )
        edges = scratch.checkpoint(
            partitioned_edges.mapInArrow(_merge_partition_edges, EDGE_SCHEMA)
        )
        if _is_star_forest(edges):
            return edges
        edges = _large_star(edges)


def merge_edges(left: np.ndarray, right: np.ndarray) -> pa.RecordBatch:
    """Run union-find on the edges and return one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _merge_partition_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        yield merge_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots and no root points to another node."""
    endpoints = edges.select("node", lit(1).alias("roots")).union(
        edges.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("roots").alias("roots"), count("*").alias("links")
    )
    return degrees.filter("roots > 0 AND links > 1").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return join_lookup(edges, min_roots, ["root"]).select(
        "node", coalesce("smallest", "root").alias("root")
    )
