"""Traverse a long chain of forward links in parallel rather than in a single task.

Nodes are partitioned into blocks, and each block computes the exit node for every possible entry
node. These shortcuts form a much smaller chain that is solved recursively. Each block then knows
its actual entry node and traverses its own segment.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.storage.scratch import checkpoint

# Pickle the block functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Factor by which the block size grows at each recursion level.
FAN_OUT = 8


def traverse_chain(
    links: DataFrame, by: Sequence[str], last_node: int, max_entries: int
) -> DataFrame:
    """Return each ``node`` on the path from node 0, with its zero-based ``step``.

    ``links`` has one row per group and ``node``, where ``next`` is a higher-numbered node. The
    links that cross any given point lead to at most ``max_entries`` distinct nodes, which limits
    each task to ``FAN_OUT * max_entries`` rows.
    """
    single_hops = links.selectExpr(*by, "node", "next", "1L AS hops")
    return _traverse_blocks(
        single_hops, list(by), last_node, FAN_OUT * max_entries
    ).select(*by, "node", "step")


def _traverse_blocks(
    links: DataFrame, by: list[str], last_node: int, block_size: int
) -> DataFrame:
    blocks = links.withColumn("block", F.expr(f"node DIV {block_size}"))
    if last_node < block_size:
        seeded = blocks.withColumn("step", F.expr("if(node = 0, 0L, NULL)"))
    else:
        cross_block_targets = blocks.where(f"next DIV {block_size} > block").selectExpr(
            *by, "next AS node"
        )
        entry_nodes = cross_block_targets.union(
            links.where("node = 0").select(*by, "node")
        ).distinct()
        exits = blocks.groupBy(*by, "block").applyInPandas(
            _find_block_exits, blocks.schema
        )
        shortcuts = checkpoint(
            exits.join(entry_nodes, [*by, "node"], "left_semi").drop("block")
        )
        entry_steps = _traverse_blocks(
            shortcuts, by, last_node, block_size * FAN_OUT
        ).select(*by, "node", "step")
        seeded = blocks.join(entry_steps, [*by, "node"], "left")
    return seeded.groupBy(*by, "block").applyInPandas(_traverse_block, seeded.schema)


def _get_successor_indices(block: pd.DataFrame) -> np.ndarray:
    """Return the row index of each row's next node, or -1 if it is outside the block."""
    return pd.Index(block["node"]).get_indexer(block["next"])


def _find_block_exits(block: pd.DataFrame) -> pd.DataFrame:
    """Use pointer doubling to link every node to the first node it reaches outside the block."""
    target = block["next"].to_numpy(copy=True)
    hops = block["hops"].to_numpy(copy=True)
    successor = _get_successor_indices(block)
    while (active_idx := np.flatnonzero(successor >= 0)).size:
        next_idx = successor[active_idx]
        hops[active_idx] += hops[next_idx]
        target[active_idx] = target[next_idx]
        successor[active_idx] = successor[next_idx]
    return block.assign(next=target, hops=hops)


def _traverse_block(block: pd.DataFrame) -> pd.DataFrame:
    """Return the path from the row with a known ``step``; empty if the chain skips the block."""
    successor = _get_successor_indices(block)
    path = []
    row_idx = next(iter(np.flatnonzero(block["step"].notna())), -1)
    while row_idx >= 0:
        path.append(row_idx)
        row_idx = successor[row_idx]
    visited = block.iloc[path]
    first_step = int(visited["step"].sum())
    return visited.assign(step=first_step + visited["hops"].cumsum() - visited["hops"])
