"""Distributed connected components. The graph does not need to fit in a single task or machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.llm.batches import map_groups
from tablemend.operators.joins import lookup
from tablemend.sources.scratch import materialize

LINK_SCHEMA = "node bigint, parent bigint"


def local_components(
    source: np.ndarray, other: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted nodes of the edges (source, other), and the smallest node in each node's component."""
    nodes, endpoints = np.unique(np.r_[source, other], return_inverse=True)
    source, other, roots = (
        endpoints[: len(source)],
        endpoints[len(source) :],
        np.arange(len(nodes)),
    )
    while (is_unmerged := source != other).any():
        source = source[is_unmerged]
        other = other[is_unmerged]
        np.minimum.at(roots, np.maximum(source, other), np.minimum(source, other))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
        source, other = roots[source], roots[other]
    return nodes, nodes[roots]


def build_spanning_links(source: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
    """Reduce edges to at most one link per node, pointing to a smaller ``parent``, while preserving connectivity."""
    nodes, roots = local_components(source, other)
    return pa.record_batch(
        {"node": nodes[nodes != roots], "parent": roots[nodes != roots]}
    )


def _contract(links: pa.RecordBatch, _bounds: np.ndarray) -> Iterator[pa.RecordBatch]:
    yield build_spanning_links(links["node"].to_numpy(), links["parent"].to_numpy())


def connected_components(links: DataFrame) -> DataFrame:
    """Resolve (node, parent) links to (node, root), where root is the smallest reachable node. Roots get no row.

    Links should come from ``build_spanning_links``, so that each node has few parents regardless of its degree.
    Each iteration contracts the links within a task, then reassigns every node to its parent's smallest neighbour.
    These are the small-star and large-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which converge quickly even on long chains. A high-degree parent is only aggregated or looked up; its
    children are never collected. Every iteration is materialized, so losing an executor costs at most one iteration.
    """
    while True:
        links = materialize(
            map_groups(links.select("node", "parent"), ["node"], _contract, LINK_SCHEMA)
        )
        child_row = F.struct(
            "node", F.col("parent").alias("least"), F.lit(1).alias("parents")
        )
        parent_row = F.struct(
            F.col("parent").alias("node"),
            F.col("parent").alias("least"),
            F.lit(0).alias("parents"),
        )
        # In a converged star, each node is either a root (children, no parent) or a leaf (one parent, no children).
        is_unconverged = (F.sum("parents") > 0) & (F.count("*") > 1)
        rows_by_node = links.select(F.inline(F.array(child_row, parent_row))).groupBy(
            "node"
        )
        unconverged_df = materialize(
            rows_by_node.agg(
                F.min("least").alias("least"), is_unconverged.alias("open")
            ).filter("open")
        )
        if unconverged_df.isEmpty():
            return links.withColumnRenamed("parent", "root")
        joined_df = lookup(
            links, unconverged_df.select("node", "least"), {"parent": "node"}
        )
        links = joined_df.select("node", F.coalesce("least", "parent").alias("parent"))
