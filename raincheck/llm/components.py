"""Distributed connected components."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from raincheck.llm.frames import skew_aware_left_join
from raincheck.runtime.scratch import materialize, materialize_with_metrics

LINK_SCHEMA = "child long, parent long"
MAX_BUFFERED_LINKS = 1 << 20


def connected_components(links: DataFrame) -> DataFrame:
    """Return each `node` with its `root`, the smallest node in its connected component.

    `links` must match `LINK_SCHEMA`. Each iteration contracts the links within each partition to
    stars, then relinks every child to its parent's smallest neighbor. This halves long chains, so
    the number of iterations is logarithmic.
    """
    while True:
        links = materialize(
            links.repartition("child").mapInArrow(_contract_partition, LINK_SCHEMA)
        )
        neighbors = links.selectExpr(
            "stack(2, child, parent, parent, child) AS (node, other)"
        )
        nodes, metrics = materialize_with_metrics(
            neighbors.groupBy("node").agg(
                F.least("node", F.min("other")).alias("root"),
                F.max("other").alias("highest"),
                F.count("*").alias("degree"),
            ),
            unsettled=F.count_if(F.expr("root < node AND highest != root")),
        )
        if not metrics["unsettled"]:
            return nodes.select("node", "root")
        parents = nodes.select(F.col("node").alias("parent"), "root", "degree")
        links = skew_aware_left_join(links, parents, "parent", "degree", F.col("child"))
        links = links.select("child", F.col("root").alias("parent"))


def contract_to_stars(link_batches: Iterable[np.ndarray]) -> pa.RecordBatch:
    """Reduce (2, n) link arrays to one link from each node to the smallest node in its component.

    Links are contracted incrementally, so memory scales with the number of nodes, not links.
    """
    buffered = [np.empty((2, 0), np.int64)]
    num_pending = 0
    for batch in link_batches:
        buffered.append(batch)
        num_pending += batch.shape[1]
        if num_pending > max(MAX_BUFFERED_LINKS, buffered[0].shape[1]):
            buffered = [_contract(np.hstack(buffered))]
            num_pending = 0
    child, parent = _contract(np.hstack(buffered))
    return pa.record_batch({"child": child, "parent": parent})


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    yield contract_to_stars(
        np.array([b["child"].to_numpy(), b["parent"].to_numpy()]) for b in batches
    )


def _contract(links: np.ndarray) -> np.ndarray:
    nodes, endpoints = np.unique(links.ravel(), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
    return np.array([nodes, nodes[root]])[:, nodes != nodes[root]]
