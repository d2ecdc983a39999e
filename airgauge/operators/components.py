"""Connected components by iterative graph contraction.

Based on the randomised contraction of Bögeholz, Brand and Todor, "In-database connected component
analysis" (ICDE 2020): each iteration assigns new random ranks and merges every node into the lowest-ranked
node in its neighbourhood. This takes a logarithmic number of iterations even on long chains, shrinks the graph
on each iteration, and never requires collecting a component in a single task.
"""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from airgauge.operators.skew import lookup_join
from airgauge.sources.schemas import empty_dataframe
from airgauge.sources.scratch import materialize

# Maximum number of Arrow batches (10,000 edges each by default) that a task processes at once.
_MAX_BUFFERED_BATCHES = 100


def min_component_labels(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Label nodes 0, 1, ... with the smallest node index in their component, given edges from ``src`` to ``dst``."""
    labels = np.arange(num_nodes)
    while not np.array_equal(labels[src], labels[dst]):
        np.minimum.at(
            labels,
            np.maximum(labels[src], labels[dst]),
            np.minimum(labels[src], labels[dst]),
        )
        while not np.array_equal(labels, labels[labels]):
            labels = labels[labels]
    return labels


def _local_merge_candidates(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map each node to the lowest-ranked node reachable through the buffered edges.

    Following edges transitively takes fewer iterations than considering only direct neighbours.
    """
    for buffered_batches in batched(batches, _MAX_BUFFERED_BATCHES):
        edges = pd.concat(buffered_batches)
        endpoints = edges[["a", "b"]].to_numpy().ravel()
        ranks = edges[["draw_a", "draw_b"]].to_numpy().ravel()
        nodes = pd.unique(endpoints[np.argsort(ranks)])
        src, dst = pd.Index(nodes).get_indexer(endpoints).reshape(-1, 2).T
        yield pd.DataFrame(
            {"node": nodes, "other": nodes[min_component_labels(src, dst, len(nodes))]}
        )


def _merge_once(edges: DataFrame, seed: int) -> DataFrame:
    def random_rank(node_col: str) -> Column:
        return F.xxhash64(F.lit(seed), node_col)

    ranked_edges = edges.withColumns(
        {"draw_a": random_rank("a"), "draw_b": random_rank("b")}
    )
    candidates = ranked_edges.mapInPandas(
        _local_merge_candidates, "node bigint, other bigint"
    )
    return candidates.groupBy("node").agg(
        F.min_by("other", random_rank("other")).alias("component")
    )


def _normalize_edges(edges: DataFrame, src: str = "a", dst: str = "b") -> DataFrame:
    return (
        edges.where(F.col(src) != F.col(dst))
        .select(F.least(src, dst).alias("a"), F.greatest(src, dst).alias("b"))
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component`` of every ``node`` connected to another by the bigint columns ``a`` and ``b``.

    Each component is labelled with one of its node IDs, so a node absent from the result can use its own ID.
    """
    contractions = []
    edges = materialize(_normalize_edges(edges))
    while num_edges := edges.count():
        contractions.append(materialize(_merge_once(edges, seed=len(contractions))))
        for endpoint in ("a", "b"):
            edges = lookup_join(
                edges,
                contractions[-1].toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                at_most=2 * num_edges,
            )
        edges = materialize(_normalize_edges(edges, "new_a", "new_b"))

    labels = (
        contractions.pop()
        if contractions
        else empty_dataframe(
            edges.sparkSession, {"node": "bigint", "component": "bigint"}
        )
    )
    for contraction in reversed(contractions):
        joined = lookup_join(
            contraction, labels.toDF("component", "final"), ["component"], "left"
        )
        labels = materialize(
            joined.select("node", F.coalesce("final", "component").alias("component"))
        )
    return labels
