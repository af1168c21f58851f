"""Depth-first ordering of reply trees of any size, using an Euler tour and pointer jumping (Tarjan and Vishkin, 1985).

The tour enters a message, visits its replies and then exits it. Each step points to its predecessor, and pointer
jumping computes the prefix sums of all steps in O(log n) joins. No tree is collected into a single task, join keys
are unique, and each tree is excluded from further iterations once its prefix sums are complete.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from sirena.operators.ordering import add_row_number
from sirena.operators.skew import with_group_stats
from sirena.storage import materialize


def _build_euler_tour(nodes: DataFrame) -> DataFrame:
    """Build the tour as a linked list in which step 2n enters node n and step 2n + 1 exits it.

    ``back`` points to the previous step and is null at the start of a tour. Siblings are numbered consecutively,
    so ``back`` is ``step - 1`` except when entering a first child or exiting a parent.
    """
    child_ranges = nodes.groupBy(
        struct("tree", col("parent").alias("node")).alias("head")
    ).agg(F.min("n").alias("eldest"), F.max("n").alias("youngest"))
    parents = child_ranges.join(
        nodes.select(struct("tree", "node").alias("head"), "n"), "head", "left"
    )
    back_overrides = parents.selectExpr(
        "stack(2, 2 * eldest, 2 * n, 2 * n + 1, 2 * youngest + 1) AS (step, to)",
        "true AS turns",
    )
    steps = nodes.selectExpr(
        "2 * size AS length",
        "stack(2, 2 * n, 1L, 0L, 2 * n + 1, 0L, 1L) AS (step, entered, exited)",
    )
    return steps.join(back_overrides.dropna(subset="step"), "step", "left").selectExpr(
        "step", "length", "if(turns, to, step - 1) AS back", "entered", "exited"
    )


def _pointer_jump(steps: DataFrame) -> DataFrame:
    current = steps.filter("back IS NOT NULL").alias("own")
    predecessors = steps.alias("earlier")
    jumped = current.join(
        predecessors, col("own.back") == col("earlier.step")
    ).selectExpr(
        "own.step",
        "own.length",
        "earlier.back",
        "own.entered + earlier.entered",
        "own.exited + earlier.exited",
    )
    return steps.filter("back IS NULL").union(jumped)


def with_depth_first_order(forest: DataFrame) -> DataFrame:
    """Add each node's zero-based ``position`` and ``depth`` in its tree to rows of ``tree``, ``node`` and ``parent``.

    Nodes must be unique within a tree, each parent must be null or another node of the same tree, and there must
    be no cycles. Siblings and root nodes are ordered by ``node``.
    """
    with_tree_size = with_group_stats(
        forest, ["tree"], {"size": count("*")}, spread_by="node"
    )
    nodes = add_row_number(with_tree_size, ["tree", "parent", "node"], "n")
    max_tour_length = 2 * (nodes.agg(F.max("size")).first()[0] or 0)
    steps = materialize(_build_euler_tour(nodes))
    jump_distance = 1
    completed = []
    while jump_distance < max_tour_length:
        completed.append(steps.filter(col("length") <= jump_distance))
        steps = materialize(_pointer_jump(steps.filter(col("length") > jump_distance)))
        jump_distance = 2 * jump_distance
    entry_steps = reduce(DataFrame.union, completed, steps).filter("(step & 1) = 0")
    positions = entry_steps.selectExpr(
        "step div 2 AS n", "entered - 1 AS position", "entered - exited - 1 AS depth"
    )
    return nodes.join(positions, "n").select(*forest.columns, "position", "depth")
