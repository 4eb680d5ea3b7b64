"""Distributed connected components for graphs that are too large for one machine."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.batches import splitmix64
from kerbside.llm.skew import salted_join
from kerbside.storage.scratch import materialize

EDGES_PER_TASK = 1_000_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with its ``component``, given materialized edges from ``a`` to ``b``.

    A component is identified by one of its nodes. Edges are partitioned evenly, regardless of their
    endpoints, and each task contracts its partition into stars. A node that appears in several
    stars connects their centres, and this smaller graph is solved recursively. Centres are chosen
    by hash, so that even long chains shrink by a constant factor.
    """
    num_partitions = max(1, math.ceil(edges.count() / edges_per_task))
    stars = edges.repartition(num_partitions).mapInArrow(
        _contract_edges, "node long, centre long"
    )
    if num_partitions == 1:
        return materialize(stars.withColumnRenamed("centre", "component"))

    # The window cannot be skewed: each node has at most one row per task.
    min_centre = F.min("centre").over(Window.partitionBy("node"))
    stars = materialize(stars.withColumn("chosen", min_centre))
    centre_edges = (
        stars.filter("centre != chosen")
        .selectExpr("centre AS a", "chosen AS b")
        .distinct()
    )
    centre_components = connected_components(materialize(centre_edges), edges_per_task)
    nodes = stars.filter("centre = chosen").distinct()
    joined = salted_join(
        nodes,
        centre_components.withColumnRenamed("node", "centre"),
        "centre",
        "node",
        "left",
    )
    return materialize(
        joined.selectExpr("node", "coalesce(component, centre) AS component")
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.column_stack([batch["a"].to_numpy(), batch["b"].to_numpy()])
        for batch in batches
    ]
    if not endpoints:
        return
    nodes = np.concatenate(endpoints).ravel()
    _, first_indices, dense_ids = np.unique(
        splitmix64(nodes.view(np.uint64)), True, True
    )
    parent = np.arange(len(first_indices))
    a, b = dense_ids[::2], dense_ids[1::2]
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    yield pa.record_batch(
        {"node": nodes[first_indices], "centre": nodes[first_indices[parent]]}
    )
