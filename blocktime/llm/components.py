"""Distributed connected components for graphs of any size.

The algorithm alternates two steps, based on the star operations of Kiveris et al. (2014): each task contracts its
edges into stars, then every edge is redirected to its root's smallest neighbour. The number of iterations is
logarithmic in the component size. Edges are partitioned by their larger endpoint to avoid skew, so the members
of a very large star are never shuffled to a single task.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from blocktime.llm.tasks import Batches, map_batches, partition_count
from blocktime.operators.joins import join_lookup
from blocktime.session import checkpoint

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 500_000


def connected_components(
    edges_df: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its connected component.

    `edges_df` has two integer columns in either order. Self-loops, duplicates and null endpoints are ignored.
    """
    oriented_df = edges_df.select(
        greatest(*edges_df.columns).alias("node"),
        least(*edges_df.columns).alias("root"),
    )
    stars_df = edges_df = checkpoint(
        oriented_df.selectExpr("bigint(node)", "bigint(root)").filter("node > root")
    )
    while True:
        partitioned_df = edges_df.repartition(
            partition_count(stars_df.count(), links_per_task), "node"
        )
        stars_df = checkpoint(
            map_batches(partitioned_df, _contract_partition, EDGE_SCHEMA)
        )
        if _are_stars_disjoint(stars_df):
            return stars_df
        parents_df = (
            stars_df.groupBy("node")
            .agg(F.min("root").alias("next"))
            .withColumnRenamed("node", "root")
        )
        edges_df = join_lookup(stars_df, parents_df, ["root"]).select(
            "node", coalesce("next", "root").alias("root")
        )


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce the edges to a star forest, with one edge from each non-root node to its component's smallest node."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_member = nodes[parent] != nodes
    return pa.record_batch({"node": nodes[is_member], "root": nodes[parent[is_member]]})


def _contract_partition(batches: Batches) -> Batches:
    if record_batches := list(batches):
        edges = pa.Table.from_batches(record_batches)
        yield to_star_edges(edges["node"].to_numpy(), edges["root"].to_numpy())


def _are_stars_disjoint(stars_df: DataFrame) -> bool:
    """Return True if no member of a star is also a member or the root of another star."""
    endpoints_df = stars_df.selectExpr(
        "stack(2, node, 1, root, 0) AS (node, is_member)"
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_member").alias("is_member"), count("*").alias("links")
    )
    return degrees_df.filter("is_member = 1 AND links > 1").count() == 0
