"""Connected components by iterative graph contraction.

In each iteration, every task contracts its local edges into stars, each node is assigned to the star centre with
the lowest random priority, and the edges between different centres form the next, smaller graph. Random
priorities shrink even a long chain by a constant factor per iteration (Bögeholz, Brand and Todor, "In-database
connected component analysis", 2020), and a high-degree node's edges are contracted locally in each partition.
"""

from collections.abc import Callable, Iterator
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, greatest, least, min_by

from starmart.sources.folders import materialize, scratch_tables

Batches = Iterator[pa.RecordBatch]


def _make_star_contraction_task(
    seed: int, edge_buffer_size: int
) -> Callable[[Batches], Batches]:
    """Build one iteration's `mapInArrow` function as a closure, so executors do not need this package installed."""
    multiplier = np.int64(Random(seed).getrandbits(63) | 1)

    def contract_edges(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = np.concatenate(
            [column.to_numpy() for column in pa.Table.from_batches(batches).columns]
        )
        # Multiplying by an odd number permutes the 64-bit integers, so priorities never tie.
        priority, first_index, inverse = np.unique(
            endpoints * multiplier, return_index=True, return_inverse=True
        )
        nodes, (left, right) = endpoints[first_index], inverse.reshape(2, -1)
        parent = np.arange(len(nodes))
        while not np.array_equal(left, right):
            np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(parent, parent[parent]):
                parent = parent[parent]
            left, right = parent[left], parent[right]
        return pa.record_batch(
            {"node": nodes, "centre": nodes[parent], "priority": priority[parent]}
        )

    def contract_partition(batches: Batches) -> Batches:
        buffer, edge_count = [], 0
        for batch in batches:
            buffer.append(batch)
            edge_count += batch.num_rows
            if edge_count >= edge_buffer_size:
                yield contract_edges(buffer)
                buffer, edge_count = [], 0
        if edge_count:
            yield contract_edges(buffer)

    return contract_partition


def _distinct_edges(df: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = df.select(
        least(src, dst).cast("bigint"), greatest(src, dst).cast("bigint")
    )
    return endpoints.toDF("low", "high").where("low < high").distinct()


def connected_components(
    edges: DataFrame, src: str, dst: str, edge_buffer_size: int = 2_000_000
) -> DataFrame:
    """Return `node` and `component` for each node linked to another. The component ID is an arbitrary member's ID.

    `edge_buffer_size` limits memory use per task and does not affect the result.
    """
    with scratch_tables(edges.sparkSession) as keep:
        mappings: list[DataFrame] = []
        graph = _distinct_edges(edges, src, dst)
        while not mappings or not graph.isEmpty():
            contract_partition = _make_star_contraction_task(
                len(mappings), edge_buffer_size
            )
            stars = keep(
                graph.mapInArrow(
                    contract_partition, "node bigint, centre bigint, priority bigint"
                )
            )
            mapping = keep(
                stars.groupBy("node").agg(
                    min_by("centre", "priority").alias("component")
                )
            )
            relabelled = stars.join(mapping, "node").join(
                mapping.toDF("centre", "centre_component"), "centre"
            )
            graph = keep(_distinct_edges(relabelled, "component", "centre_component"))
            mappings.append(mapping)

        labels = mappings.pop()
        for mapping in reversed(mappings):
            joined = mapping.join(
                labels.toDF("component", "later"), "component", "left"
            )
            labels = joined.select(
                "node", coalesce("later", "component").alias("component")
            )
        return materialize(labels)
