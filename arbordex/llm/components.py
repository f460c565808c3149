"""Distributed connected components for graphs too large for a single task.

Uses randomized contraction: each node is mapped to the lowest-ranked of itself and its neighbours
in a pseudo-random order, and nodes with the same label are merged. Each iteration removes a
constant fraction of the nodes regardless of topology (Bögeholz, Brand and Todor, "In-database
Connected Component Analysis"). All nodes connected within a bounded chunk of edges are treated as
neighbours, so a chain or star within one chunk contracts in a single iteration. To handle skew,
high-degree nodes are pre-aggregated before each shuffle and salted in each join.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from arbordex.llm.batches import Batches, rebatch
from arbordex.operators.joins import join_lookup
from arbordex.session import task_count_for
from arbordex.storage.workspace import materialize

EDGES_PER_CHUNK = 500_000


def connected_components(
    pairs: DataFrame, n_partitions: int, run_edges: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return (node, label) rows, where the label is the smallest id in the node's component.

    `pairs` is an edge list with two id columns. Deduplicated edges are materialized in up to
    `n_partitions` partitions, and each iteration scales its partition count to the remaining edges.
    Each task processes `run_edges` edges at a time; this does not affect the result.
    """
    edges = materialize(
        _deduplicate_edges(pairs.toDF("low", "high")).coalesce(n_partitions)
    )
    mappings: list[DataFrame] = []
    while not edges.isEmpty():
        n_tasks = task_count_for(edges)
        mappings.append(
            materialize(
                _compute_contraction_mapping(edges, len(mappings), run_edges).coalesce(
                    n_tasks
                )
            )
        )
        contracted_edges = relabel(
            relabel(edges, "low", mappings[-1]), "high", mappings[-1]
        )
        edges = materialize(_deduplicate_edges(contracted_edges).coalesce(n_tasks))
    if not mappings:
        return edges.toDF("node", "label")
    labels = mappings.pop()
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        labels = materialize(relabel(mapping, "label", labels))
    min_node_ids = labels.groupBy("label").agg(F.min("node").alias("smallest"))
    return materialize(
        relabel(labels, "label", materialize(min_node_ids.coalesce(n_partitions)))
    )


def relabel(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    """Replace values in `column` using an (old, new) mapping, leaving unmatched values as is."""
    joined = join_lookup(df, mapping.toDF(column, "new_label"), [column], "left")
    return joined.withColumn(column, coalesce("new_label", column)).select(*df.columns)


def compute_component_labels(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to `n_nodes` - 1 with the smallest node in its component."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.select(least("low", "high"), greatest("low", "high")).toDF(
        "low", "high"
    )
    return normalized.filter(col("low") < col("high")).distinct()


def _compute_contraction_mapping(
    edges: DataFrame, iteration: int, run_edges: int
) -> DataFrame:
    """Map each node to its representative for one contraction iteration.

    The first iteration ranks by id, which fully contracts a star centred on its smallest node.
    """

    def rank(column: str) -> Column:
        return xxhash64(column, lit(iteration)) if iteration else col(column)

    ranked = edges.withColumns({"low_rank": rank("low"), "high_rank": rank("high")})
    candidates = ranked.mapInArrow(
        partial(_propose_labels, run_edges=run_edges), "node bigint, label bigint"
    )
    return candidates.groupBy("node").agg(min_by("label", rank("label")).alias("label"))


def _propose_labels(edges: Batches, run_edges: int) -> Batches:
    """Yield a candidate label per node and chunk: the lowest-ranked node in its local component."""
    for chunk in rebatch(edges, run_edges):
        endpoints = np.concatenate([chunk["low"], chunk["high"]])
        ranks = np.concatenate([chunk["low_rank"], chunk["high_rank"]])
        nodes, first_indices, node_indices = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        rank_order = np.argsort(ranks[first_indices], kind="stable")
        nodes = nodes[rank_order]
        node_indices = np.argsort(rank_order)[node_indices]
        labels = nodes[
            compute_component_labels(len(nodes), *node_indices.reshape(2, -1))
        ]
        yield pa.record_batch({"node": nodes, "label": labels})
