"""Distributed connected components for graphs that need not fit on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.parcels import buffer_records
from gridtally.llm.tables import Materializer
from gridtally.operators.joins import salted_join

# Target number of edges that a task receives and contracts at once.
_LINKS_PER_TASK = 500_000


class UnionFind:
    """Disjoint sets over ``range(size)``. ``roots`` maps each element to the smallest member of its set."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(edges: DataFrame, materializer: Materializer) -> DataFrame:
    """Return each ``node`` with the smallest id reachable from it as its ``component``.

    ``edges`` must be a materialized table of two id columns. Each iteration contracts the edges within every task to
    stars, then redirects each edge from a star's centre to that centre's smallest neighbour, which halves long paths.
    Iteration stops when the stars are disjoint. Edges are repartitioned by their larger endpoint, which occurs once
    per task after contraction, and the join on the smaller endpoint is salted, so large components do not cause skew.
    """
    id_columns = edges.columns
    num_partitions = edges.count() // _LINKS_PER_TASK + 1
    edges = edges.select(
        F.greatest(*id_columns).alias("node"), F.least(*id_columns).alias("root")
    )
    while True:
        stars = materializer(
            edges.coalesce(num_partitions).mapInArrow(
                _contract_edges, "node bigint, root bigint"
            )
        )
        centre_markers = stars.select(
            F.col("root").alias("node"), F.lit(None).cast("long").alias("root")
        )
        root_aggs = F.min("root").alias("lowest"), F.max("root").alias("highest")
        nodes = (
            stars.union(centre_markers)
            .groupBy("node")
            .agg(*root_aggs, F.count_if(F.isnull("root")).alias("records"))
        )
        nodes = materializer(nodes.coalesce(num_partitions))
        if nodes.filter(
            "lowest != highest OR lowest IS NOT NULL AND records > 0"
        ).isEmpty():
            return nodes.select("node", F.coalesce("lowest", "node").alias("component"))
        centres = nodes.filter("records > 0").withColumnRenamed("node", "root")
        joined = salted_join(
            stars,
            centres.select("root", "lowest"),
            ["root"],
            sizes=centres,
            spread_by="node",
        )
        edges = joined.select("node", F.coalesce("lowest", "root").alias("root"))
        edges = edges.repartition("node").sortWithinPartitions("node")


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    edges = (
        np.column_stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    )
    for buffer in buffer_records(edges, 16 * _LINKS_PER_TASK):
        nodes, endpoints = np.unique(buffer.ravel(), return_inverse=True)
        union_find = UnionFind(len(nodes))
        union_find.link(endpoints[::2], endpoints[1::2])
        roots = nodes[union_find.roots]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "root": roots[nodes != roots]}
        )
