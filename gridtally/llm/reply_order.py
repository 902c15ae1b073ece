"""Depth-first ordering of arbitrarily large reply trees, using list ranking on their Euler tours.

A tour enters a message, visits its replies in order and then exits it. Each step points to its predecessor, so a tree
becomes a linked list and a message's position is the number of entry steps before its own. Pointer jumping computes
these prefix sums, first within blocks of consecutive messages (resolving trees that fit in one), then across blocks.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridtally.llm.tables import Materializer

# Step 2m enters message m and step 2m + 1 exits it. ``entries`` and ``depth`` are partial sums over (previous, step].
_STEP_SCHEMA = "step long, previous long, entries long, depth long"


def depth_first_order(
    tree: DataFrame, block: int, materializer: Materializer
) -> DataFrame:
    """Return the zero-based ``position`` and ``depth`` of each ``message``, given its ``parent`` (null for a root).

    Messages must be numbered consecutively. Replies to the same message are visited in ascending order.
    """
    by_block = (
        _build_euler_tour(tree, block)
        .withColumn("block", F.expr(f"step div {2 * block}"))
        .groupBy("block")
    )
    steps = materializer(
        by_block.applyInArrow(_pointer_jump_within_block, _STEP_SCHEMA)
    )
    # Iterate only over the steps that another block points to. Each of them is referenced from a single block.
    boundary_steps = (
        steps.filter(F.isnotnull("previous"))
        .select(F.col("previous").alias("step"))
        .distinct()
    )
    boundary_steps = materializer(steps.join(boundary_steps, "step", "left_semi"))
    while not boundary_steps.filter(F.isnotnull("previous")).isEmpty():
        boundary_steps = materializer(_pointer_jump(boundary_steps, boundary_steps))
    entry_steps = _pointer_jump(steps.filter("step % 2 = 0"), boundary_steps)
    return entry_steps.selectExpr(
        "step div 2 AS message", "entries - 1 AS position", "depth - 1 AS depth"
    )


def _build_euler_tour(tree: DataFrame, block: int) -> DataFrame:
    """Link each step to its predecessor. To limit skew, replies are collected per block before the window function."""
    sibling_groups = (
        tree.filter(F.isnotnull("parent"))
        .groupBy("parent", F.expr(f"message div {block} AS block"))
        .agg(
            F.sort_array(F.collect_list("message")).alias("replies"),
            F.max("message").alias("youngest"),
        )
        .withColumn(
            "elder",
            F.lag("youngest").over(Window.partitionBy("parent").orderBy("block")),
        )
    )
    sibling_pairs = F.arrays_zip("replies", F.array_prepend("replies", F.col("elder")))
    reply_entries = (
        sibling_groups.select(
            "parent", F.inline(sibling_pairs).alias("message", "elder")
        )
        .filter(F.isnotnull("message"))
        .selectExpr("2 * message AS step", "nvl(2 * elder + 1, 2 * parent) AS previous")
    )
    root_entries = tree.filter(F.isnull("parent")).selectExpr(
        "2 * message AS step", "parent AS previous"
    )
    last_replies = sibling_groups.groupBy(F.col("parent").alias("message")).agg(
        F.max("youngest").alias("youngest")
    )
    exits = tree.join(last_replies, "message", "left").selectExpr(
        "2 * message + 1 AS step", "nvl(2 * youngest + 1, 2 * message) AS previous"
    )
    return reply_entries.union(root_entries).union(exits)


def _pointer_jump_within_block(block: pa.Table) -> pa.Table:
    block = block.sort_by("step")
    steps = block["step"].to_numpy()
    previous = block["previous"].fill_null(-1).to_numpy().copy()
    entries = 1 - steps % 2
    depths = 2 * entries - 1
    while len(
        pending := np.flatnonzero((previous >= steps[0]) & (previous <= steps[-1]))
    ):
        predecessors = previous[pending] - steps[0]
        entries[pending] += entries[predecessors]
        depths[pending] += depths[predecessors]
        previous[pending] = previous[predecessors]
    pointers = pa.array(previous, mask=previous < 0)
    return pa.table(
        {"step": steps, "previous": pointers, "entries": entries, "depth": depths}
    )


def _pointer_jump(steps: DataFrame, predecessors: DataFrame) -> DataFrame:
    """Run one round of pointer jumping: add each predecessor's partial sums and take over its pointer."""
    joined = steps.join(
        predecessors.toDF("previous", "further", "more_entries", "more_depth"),
        "previous",
    )
    updated = joined.selectExpr(
        "step", "further", "entries + more_entries", "depth + more_depth"
    )
    return steps.filter(F.isnull("previous")).union(updated)
