"""Connected components of a graph stored as a DataFrame of edges."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_min, collect_set, explode, size

from thumbscale.llm.arrays import align_batches_to_groups
from thumbscale.session import materialize_as_parquet

_EDGE_SCHEMA = "node long, root long"
_MAX_BUFFERED_EDGES = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column integer edge list with ``root``, the smallest node in its component.

    Each iteration repartitions the edges by node, contracts each task's edges to stars, and then points every edge at
    its root's root (pointer jumping). Each task reduces a high-degree node to one edge, including before the first
    shuffle, which prevents partition skew. Every iteration is materialized, so losing an executor only reruns tasks
    from the current iteration.
    """
    edges = materialize_as_parquet(
        edges.toDF("node", "root").mapInArrow(_contract_batches, _EDGE_SCHEMA), "links"
    )
    # The shuffle partition count is tuned for the corpus, which is far larger than the graph.
    num_partitions = max(
        edges.sparkSession.sparkContext.defaultParallelism,
        edges.count() // _MAX_BUFFERED_EDGES,
    )
    while True:
        edges_by_node = (
            edges.repartition("node")
            .coalesce(num_partitions)
            .sortWithinPartitions("node")
        )
        endpoints = edges_by_node.mapInArrow(
            _contract_node_groups, _EDGE_SCHEMA
        ).withColumn("node", explode(array("node", "root")))
        candidate_roots = endpoints.groupBy("node").agg(
            collect_set("root").alias("roots")
        )
        candidate_roots = materialize_as_parquet(
            candidate_roots.coalesce(num_partitions), "roots"
        )
        roots = candidate_roots.select("node", array_min("roots").alias("root"))
        if candidate_roots.filter(size("roots") > 1).count() == 0:
            return roots
        edges = candidate_roots.select("node", explode("roots").alias("via"))
        edges = edges.join(roots.toDF("via", "root"), "via").drop("via")


def _contract_node_groups(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return _contract_batches(align_batches_to_groups(batches, "node"))


def _contract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffered_edges = []
    for batch in batches:
        buffered_edges.append(
            np.stack([column.to_numpy() for column in batch.columns], axis=1)
        )
        if sum(map(len, buffered_edges)) >= _MAX_BUFFERED_EDGES:
            yield contract_to_stars(np.concatenate(buffered_edges))
            buffered_edges = []
    if buffered_edges:
        yield contract_to_stars(np.concatenate(buffered_edges))


def contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Return one edge from each non-root node to the smallest node reachable through ``edges``."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(-1, 2)
    while len(endpoints):
        np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
        while not np.array_equal(root, root[root]):
            root = root[root]
        endpoints = root[endpoints]
        endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
    is_non_root = root != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[root[is_non_root]]}
    )
