"""Traversal of parent-child hierarchies of any depth, including those with cycles.

The operators use pointer jumping: each pass multiplies the distance covered by a node's ancestor pointer, so the number
of passes is logarithmic in the depth. Each pass keeps one row per node, never the full transitive closure, and is
materialized before the next one starts. Resolved nodes are excluded from later passes.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.money import null_to_zero
from tablemend.operators.joins import union_tables, lookup
from tablemend.operators.numbering import with_exclusive_running_sum
from tablemend.sources.scratch import observe_counts, materialize

# Joins against the same table reuse its shuffle, so three jumps quadruple the distance at the cost of one write.
JUMPS_PER_PASS = 3


def find_nearest_marked_ancestor(
    nodes: DataFrame, edge_weight: Column | int = 1
) -> DataFrame:
    """For each node (id, parent_id, mark), find the nearest ancestor with a non-null ``mark``, including itself.

    Returns (id, ancestor_id, depth, mark). Nodes whose path hits a null or unknown parent, or loops without reaching a
    mark, are omitted. ``depth`` is the sum of ``edge_weight`` over the child-to-parent edges on the path.
    """
    is_resolved = F.col("mark").isNotNull()
    frontier = materialize(
        nodes.filter(is_resolved | F.col("parent_id").isNotNull()).select(
            "id",
            F.when(is_resolved, F.col("id"))
            .otherwise(F.col("parent_id"))
            .alias("ancestor_id"),
            F.when(is_resolved, 0).otherwise(edge_weight).cast("bigint").alias("depth"),
            "mark",
        )
    )
    resolved_dfs = []
    while True:
        pointers = union_tables([*resolved_dfs, frontier]).toDF(
            "ancestor_id", "next_id", "steps", "mark"
        )
        resolved_dfs.append(frontier.filter(is_resolved))
        frontier = frontier.filter(~is_resolved)
        for _ in range(JUMPS_PER_PASS):
            frontier = lookup(
                frontier.drop("mark"), pointers, "ancestor_id", "inner"
            ).select(
                "id",
                F.col("next_id").alias("ancestor_id"),
                (F.col("depth") + F.col("steps")).alias("depth"),
                "mark",
            )
        frontier, counts = observe_counts(frontier, arrived=is_resolved)
        frontier = materialize(frontier)
        # Any path that resolves later contains a node resolved in this pass. If there is none, only cycles remain.
        if counts.get["arrived"] in (0, counts.get["rows"]):
            return union_tables([*resolved_dfs, frontier.filter(is_resolved)])


def compute_subtree_sizes(nodes: DataFrame) -> DataFrame:
    """Count the distinct descendants of each node (id, parent_id), including itself. Returns (id, size).

    In pass k, each node points to its 2^k-th ancestor and holds the number of nodes fewer than 2^k levels below it. It
    propagates that count to the ancestor, whose descendant count is the sum of the counts received over all passes.
    """
    initial_pointers = nodes.filter(F.col("parent_id").isNotNull()).select(
        "id",
        F.col("parent_id").alias("up"),
        F.lit(1).cast("bigint").alias("size"),
        F.col("id").alias("lowest"),
    )
    passes = [materialize(initial_pointers)]
    previous_counts = None
    while True:
        pointers, counts = observe_counts(
            _run_pointer_doubling_pass(passes[-1]),
            fed=F.col("fed"),
            relabelled=F.col("relabelled"),
        )
        passes.append(materialize(pointers.drop("fed", "relabelled")))
        current_counts = (counts.get["rows"], counts.get["fed"])
        # Once the numbers of active and receiving nodes converge, only nodes on cycles still receive counts.
        if not counts.get["rows"] or (
            current_counts == previous_counts and not counts.get["relabelled"]
        ):
            break
        previous_counts = current_counts
    descendant_counts = (
        union_tables(passes)
        .groupBy(F.col("up").alias("id"))
        .agg(F.try_sum("size").alias("below"))
    )
    sizes = (
        nodes.select("id")
        .join(descendant_counts, "id", "left")
        .join(_compute_cycle_component_sizes(passes[-1]), "id", "left")
    )
    return sizes.select(
        "id", F.coalesce("cycle_size", null_to_zero("below") + 1).alias("size")
    )


def compute_preorder_positions(
    nodes: DataFrame, sibling_order: Sequence[Column | str]
) -> DataFrame:
    """Return (id, root_id, position) with the 1-based preorder position of each node (id, parent_id) in a rooted tree.

    A node's offset from its parent is 1 plus the subtree sizes of its preceding siblings. Offsets are summed along the
    path to the root, so paths are never materialized and no tree has to fit in a single task.
    """
    is_root = F.col("parent_id").isNull()
    roots = nodes.filter(is_root).select("id", "parent_id", F.lit(True).alias("mark"))
    children = nodes.filter(~is_root)
    rooted_nodes = find_nearest_marked_ancestor(
        roots.unionByName(children, allowMissingColumns=True)
    )
    children = materialize(children.join(rooted_nodes, "id", "semi"))
    with_sizes = materialize(children.join(compute_subtree_sizes(children), "id"))
    with_offsets = with_exclusive_running_sum(
        with_sizes, "parent_id", sibling_order, "size", "earlier"
    )
    root_offsets = find_nearest_marked_ancestor(
        roots.unionByName(with_offsets, allowMissingColumns=True), F.col("earlier") + 1
    )
    return root_offsets.select(
        "id",
        F.col("ancestor_id").alias("root_id"),
        (F.col("depth") + 1).alias("position"),
    )


def _run_pointer_doubling_pass(pointers: DataFrame) -> DataFrame:
    """Run one pointer-doubling pass. ``lowest`` tracks the minimum id on the path and converges to a label per cycle."""
    incoming_counts = pointers.groupBy(F.col("up").alias("id")).agg(
        F.try_sum("size").alias("received")
    )
    ancestors = pointers.select("id", "up", "lowest").toDF(
        "up", "next_up", "next_lowest"
    )
    return (
        lookup(pointers, ancestors, "up", "inner")
        .join(incoming_counts, "id", "left")
        .select(
            "id",
            F.col("next_up").alias("up"),
            F.try_add("size", null_to_zero("received")).alias("size"),
            F.least("lowest", "next_lowest").alias("lowest"),
            F.col("received").isNotNull().alias("fed"),
            (F.col("next_lowest") < F.col("lowest")).alias("relabelled"),
        )
    )


def _compute_cycle_component_sizes(pointers: DataFrame) -> DataFrame:
    """Assign each node on a cycle the size of its connected component, since every node in the component reaches it."""
    in_degrees = pointers.groupBy(F.col("up").alias("id")).count()
    cycle_nodes = pointers.select("id", "lowest").join(in_degrees, "id")
    components = cycle_nodes.groupBy("lowest").agg(F.sum("count").alias("cycle_size"))
    return lookup(cycle_nodes, components, "lowest").select("id", "cycle_size")
