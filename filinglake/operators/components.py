"""Connected components for graphs with arbitrarily long paths and high-degree nodes.

Each iteration contracts edges locally within each partition, then applies the large-star and
small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). All
three steps preserve connectivity while linking nodes towards their component's minimum node, so
the number of iterations is logarithmic in the component size.
"""

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from filinglake.operators.skew import salted_join
from filinglake.scratch import materialize

MAX_ITERATIONS = 64

# Approximate limit on the number of edges that a task contracts at a time.
MAX_IN_MEMORY_EDGES = 2_000_000

# Pickle this module by value so that the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_connected_components(
    edges_df: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each ``node`` of an undirected graph to ``root``, the minimum node in its component.

    Node ids must be integers. Roots, including isolated nodes, are omitted from the result.
    """
    edges = (
        edges_df.filter(col(src_col) != col(dst_col))
        .select(
            greatest(src_col, dst_col).cast("bigint").alias("node"),
            least(src_col, dst_col).cast("bigint").alias("root"),
        )
        .distinct()
    )
    for _ in range(MAX_ITERATIONS):
        edges = materialize(
            edges.mapInArrow(_merge_partition_edges, edges.schema), "links"
        )
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges), "links"))
    raise RuntimeError(f"The components did not settle in {MAX_ITERATIONS} passes")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "id"))
    degrees = endpoints.groupBy("id").agg(
        count("*").alias("n"), F.max("points").alias("points")
    )
    return degrees.filter((col("n") > 1) & (col("points") == 1)).isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    joined_df = salted_join(
        edges, min_neighbours.toDF("root", "smallest"), ["root"], "left"
    )
    return joined_df.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    other_edges = salted_join(edges, min_neighbours, ["node"]).filter(
        col("root") != col("smallest")
    )
    return (
        min_neighbours.union(other_edges.select("root", "smallest"))
        .toDF("node", "root")
        .distinct()
    )


def _merge_partition_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, n_edges = [], 0
    for batch in batches:
        buffer.append(np.stack([column.to_numpy() for column in batch.columns]))
        n_edges += batch.num_rows
        if n_edges >= MAX_IN_MEMORY_EDGES:
            yield _contract_edges(np.hstack(buffer))
            buffer, n_edges = [], 0
    if buffer:
        yield _contract_edges(np.hstack(buffer))


def _contract_edges(edges: np.ndarray) -> pa.RecordBatch:
    """Contract a ``(2, n)`` array of edges into one star per connected component."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    parent = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    is_non_root = parent != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[parent[is_non_root]]}
    )
