"""Find which members of a group are connected by a pairwise predicate, without materializing the pairs.

Each task evaluates the predicate within a tile of bounded size and returns a spanning forest, with one edge per
member. A group too large for one tile is split into blocks, and a few anchor nodes are replicated to every block.
The largest component found through the anchors forms the group's core, whose members need no further comparison with
each other. Only the remaining members are then compared against every block. This keeps the cost linear for large
clusters of near-duplicates without losing connectivity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from tieout.functions.columns import holds
from tieout.llm.batches import to_byte_buffers, map_groups
from tieout.operators.skew import lookup_join
from tieout.sources.staging import materialize

# Takes a tile's payloads as bytes and offsets, and returns a function that finds the matches for a given member.
PairPredicate = Callable[[np.ndarray, np.ndarray], Callable[[int], np.ndarray]]

_TILES_PER_BATCH = 1000


@dataclass(frozen=True)
class BlockConfig:
    """Approximate targets for members and payload bytes per block, and for anchors per large group."""

    members: int = 1024
    payload_bytes: int = 4 << 20
    anchors: int = 16

    def needed_for(self, payload_bytes: Column) -> Column:
        """Return an aggregate expression for the number of blocks these payload sizes require, ignoring nulls."""
        load = greatest(payload_bytes / self.payload_bytes, lit(1 / self.members))
        return ceil(F.sum(when(payload_bytes.isNotNull(), load)))


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    test: PairPredicate,
    blocks: BlockConfig = BlockConfig(),
) -> DataFrame:
    """Return (``node``, ``root``) edges spanning the connected components of within-group pairs that satisfy ``test``.

    ``members`` has integer columns ``group``, ``node`` and ``bytes`` (the node's payload size). ``payloads`` has one
    binary ``payload`` per ``node``.
    """
    members = materialize(members)
    group_sizes = members.groupBy("group").agg(
        count("*").alias("size"), blocks.needed_for(col("bytes")).alias("blocks")
    )
    large_groups = materialize(group_sizes.where("blocks > 1"))
    is_anchor = holds(pmod(xxhash64("group", "node"), "size") < blocks.anchors)
    tiles = when(is_anchor, expr("sequence(0, blocks - 1)")).otherwise(
        array(_block_id(expr("nvl(blocks, 1)")))
    )
    members_with_sizes = lookup_join(members, large_groups, ["group"])
    tile_assignments = members_with_sizes.select(
        "group", explode(tiles).alias("tile"), "node", is_anchor.alias("leads")
    )
    edges = materialize(
        _link_tiles(tile_assignments, payloads, test, leaders_are_linked=False)
    )
    if not large_groups.isEmpty():
        tile_assignments = _remaining_tiles(
            lookup_join(members, large_groups, ["group"], "left_semi"), edges, blocks
        )
        edges = edges.unionByName(
            _link_tiles(tile_assignments, payloads, test, leaders_are_linked=True)
        )
    return edges.select("node", "root")


def _block_id(blocks: Column) -> Column:
    return pmod(xxhash64("node"), blocks)


def _remaining_tiles(
    members: DataFrame, edges: DataFrame, blocks: BlockConfig
) -> DataFrame:
    """Build a tile for each pair of blocks in a group, skipping pairs of core blocks. Core blocks are numbered last."""
    edge_counts = edges.groupBy("group", "root").count()
    core_roots = edge_counts.groupBy("group").agg(
        F.max(struct("count", "root"))["root"].alias("root")
    )
    core = lookup_join(edges, core_roots, ["group", "root"], "left_semi")
    core = core.select(
        "group", explode(array("node", "root")).alias("node"), lit(True).alias("leads")
    ).distinct()
    flagged_members = materialize(
        members.join(core, ["group", "node"], "left").fillna(False, ["leads"])
    )
    block_counts = flagged_members.groupBy("group").agg(
        blocks.needed_for(when(~col("leads"), col("bytes"))).alias("open"),
        coalesce(blocks.needed_for(when(col("leads"), col("bytes"))), lit(0)).alias(
            "settled"
        ),
    )
    block = when(col("leads"), col("open") + _block_id(col("settled"))).otherwise(
        _block_id(col("open"))
    )
    block_assignments = lookup_join(
        flagged_members, block_counts.where("open > 0"), ["group"], "inner"
    ).withColumn("block", block)
    block_pairs = block_assignments.withColumn(
        "other", explode(expr("sequence(0, open + if(leads, 0, settled) - 1)"))
    )
    tile = expr("least(block, other) * (open + settled) + greatest(block, other)")
    return block_pairs.where("block != other OR open + settled = 1").select(
        "group", tile.alias("tile"), "node", "leads"
    )


def _link_tiles(
    dealt: DataFrame,
    payloads: DataFrame,
    test: PairPredicate,
    *,
    leaders_are_linked: bool,
) -> DataFrame:
    build_forests = partial(_build_spanning_forests, test, leaders_are_linked)
    sort_order = [desc("leads"), "node"]
    return map_groups(
        dealt.join(payloads, "node"),
        ["group", "tile"],
        build_forests,
        "group long, node long, root long",
        sort_order,
    )


def _build_spanning_forests(
    test: PairPredicate, leaders_are_linked: bool, tiles: Iterator
) -> Iterator[pa.RecordBatch]:
    def build_forest(group: int, batches: list[pa.RecordBatch]) -> np.ndarray:
        tile = (
            batches[0]
            if len(batches) == 1
            else pa.Table.from_batches(batches).combine_chunks().to_batches()[0]
        )
        nodes = tile["node"].to_numpy()
        roots = np.arange(len(tile))
        core_size = tile["leads"].true_count if leaders_are_linked else 0
        roots[:core_size] = 0
        find_matches = test(*to_byte_buffers(tile["payload"]))
        for member in range(len(nodes)):
            # Skip members already in the first member's component: nodes outside it will find any edges to them.
            if member == 0 or roots[member] != 0:
                merge_mask = np.zeros(len(nodes), bool)
                merge_mask[roots[find_matches(member)]] = merge_mask[roots[member]] = (
                    True
                )
                roots[merge_mask[roots]] = merge_mask.argmax()
        is_new_edge = nodes[roots] != nodes
        is_new_edge[:core_size] = False
        return np.array([np.full(len(nodes), group), nodes, nodes[roots]])[
            :, is_new_edge
        ]

    forests = (build_forest(group, list(batches)) for (group, _), batches in tiles)
    while forest_batch := list(islice(forests, _TILES_PER_BATCH)):
        yield pa.record_batch(
            list(np.concatenate(forest_batch, axis=1)), names=["group", "node", "root"]
        )
