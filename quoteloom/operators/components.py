"""Compute the connected components of a graph from its edge list."""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.scratch import ScratchTables, materialize

MAX_TASK_EDGES = 1_000_000


def connected_components(
    edges: DataFrame, max_task_edges: int = MAX_TASK_EDGES
) -> DataFrame:
    """Assign a ``component`` label to every ``id`` in the edges ``(id_a, id_b)``.

    Each iteration contracts every node into its lowest-hash neighbour, shrinking the graph by a
    constant factor. Once at most ``max_task_edges`` edges remain, a single task labels them.
    """
    with ScratchTables(edges.sparkSession) as tables:
        edges = tables.store(edges.select("id_a", "id_b"), "edges")
        contractions = []
        while edges.count() > max_task_edges:
            representatives = tables.store(
                _select_representatives(edges, len(contractions)), "leaders"
            )
            contractions.append(representatives)
            prev_edges, edges = edges, tables.store(
                _contract_edges(edges, representatives), "edges"
            )
            tables.release(prev_edges)

        labels = edges.coalesce(1).mapInPandas(
            _label_components, "id long, component long"
        )
        for representatives in reversed(contractions):
            parent_labels = tables.store(
                labels.withColumnRenamed("id", "leader"), "labels"
            )
            component = F.coalesce("component", "leader").alias("component")
            labels = representatives.join(parent_labels, "leader", "left").select(
                "id", component
            )
        return materialize(labels, "labels")


def find_component_roots(
    src: np.ndarray, dst: np.ndarray, num_nodes: int
) -> np.ndarray:
    """Return the smallest node reachable from each zero-indexed node via the edges ``(src, dst)``.

    Uses union-find: attach larger roots to smaller ones and compress paths until convergence.
    """
    root = np.arange(num_nodes)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root


def _select_representatives(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-hash node among itself and its neighbours."""
    endpoints = F.explode(F.array("id_a", "id_b"))
    neighbours = edges.withColumn("id", endpoints).withColumn("neighbour", endpoints)
    representative = F.min_by("neighbour", F.xxhash64("neighbour", F.lit(iteration)))
    return neighbours.groupBy("id").agg(representative.alias("leader"))


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    return (
        edges.join(representatives.toDF("id_a", "a"), "id_a")
        .join(representatives.toDF("id_b", "b"), "id_b")
        .where("a != b")
        .select(F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b"))
        .distinct()
    )


def _label_components(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    edges = np.concatenate(
        [np.empty((0, 2), np.int64), *(batch.to_numpy() for batch in batches)]
    )
    nodes, node_indices = np.unique(edges, return_inverse=True)
    root = find_component_roots(*node_indices.reshape(-1, 2).T, len(nodes))
    yield pd.DataFrame({"id": nodes, "component": nodes[root]})
