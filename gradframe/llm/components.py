"""Connected components of a graph stored as an edge list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gradframe import arrow
from gradframe.llm.stages import map_groups, checkpoint
from gradframe.runtime import no_broadcast

EDGE_SCHEMA = "node bigint, parent bigint"


def contract_to_stars(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component to a star, with an edge from every other node to its minimum id."""
    node_ids, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(node_ids))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := root[root], root):
            root = grandparent
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(node_ids))
    return node_ids[is_leaf], node_ids[root[is_leaf]]


def _contract_edges(
    links: pa.RecordBatch, _: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return contract_to_stars(
        arrow.flatten_values(links["node"]), arrow.flatten_values(links["parent"])
    )


def _find_unconverged_nodes(links: DataFrame) -> DataFrame:
    """Return nodes that have multiple parents, or a parent and a child, with the minimum parent."""
    endpoints = links.select(
        F.col("node").alias("id"), F.col("parent").alias("above")
    ).unionByName(links.select(F.col("parent").alias("id")), allowMissingColumns=True)
    role_count = F.count("above") + F.max(F.col("above").isNull().cast("int"))
    nodes = endpoints.groupBy("id").agg(
        F.min("above").alias("above"), role_count.alias("roles")
    )
    return nodes.filter("roles > 1").select(F.col("id").alias("parent"), "above")


def connected_components(links: DataFrame) -> DataFrame:
    """Reduce ``(node, parent)`` edges to one per node, pointing to its component's minimum id.

    The minimum id itself has no row. Each iteration contracts the edges within each task, then
    repoints them from parent to grandparent, so long chains shrink geometrically. Edges are
    partitioned by their larger endpoint, which keeps a huge component spread across all tasks.
    """
    links = links.select(
        F.greatest("node", "parent").alias("node"),
        F.least("node", "parent").alias("parent"),
    )
    while True:
        links = checkpoint(map_groups(links, ["node"], _contract_edges, EDGE_SCHEMA))
        unconverged = checkpoint(_find_unconverged_nodes(links))
        if not unconverged.count():
            return links
        links = links.join(no_broadcast(unconverged), "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent")
        )


def with_component(df: DataFrame, id_col: str, components: DataFrame) -> DataFrame:
    """Add the ``component_id`` of the node in ``id_col``; isolated nodes use their own id."""
    labels = components.select(
        F.col("node").alias(id_col), F.col("parent").alias("component_id")
    )
    labelled = df.join(no_broadcast(labels), id_col, "left")
    return labelled.withColumn("component_id", F.coalesce("component_id", id_col))
