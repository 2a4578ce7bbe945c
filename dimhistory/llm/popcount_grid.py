"""Hamming-distance matching of 64-bit fingerprints using a grid range join on their popcounts.

Each fingerprint maps to a point whose 32 coordinates are the popcounts of its 2-bit segments. The
Manhattan distance between two points is a lower bound on the fingerprints' Hamming distance. Wider
segments would make the bound too loose, since their popcounts are nearly all similar.

Probing neighbouring cells is infeasible in 32 dimensions, so the join uses several grids, each over
a subset of the axes. The axes are partitioned into groups. Points within distance d differ in at
most d groups, so they share a cell in the grid that excludes those groups.
"""

from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from dimhistory.llm.batches import map_batches
from dimhistory.operators.components import connected_components
from dimhistory.operators.keyed import lookup_join
from dimhistory.workspace import materialize

SEGMENTS = 32
BLOCK_POINTS = 512

_LOW_BITS = 0x5555555555555555
# Probability that two random segments have the same popcount.
_EQUAL_POPCOUNT_PROBABILITY = 3 / 8
# Target upper bound on the average number of unrelated points that share a point's cell.
_MAX_FALSE_CANDIDATES = 32


def find_spanning_edges(
    nodes_df: DataFrame, max_distance: int, block_points: int = BLOCK_POINTS
) -> DataFrame:
    """Return edges that span each connected component of the distinct ``fingerprint`` values.

    Fingerprints within Hamming distance ``max_distance`` are adjacent, and each task emits only a
    spanning forest of those pairs. A cell with more than ``block_points`` points is split into
    blocks, which are first searched independently. This connects nearly all of a large cluster of
    near duplicates in linear time. Only points left outside their cell's largest component are then
    compared with the other blocks, so connectivity is exact and no task handles more than about two
    blocks at once.
    """
    mask_literals = ", ".join(
        f"{mask}L" for mask in grid_masks(nodes_df.count(), max_distance)
    )
    cells_df = nodes_df.select(
        "fingerprint",
        encode_popcounts(col("fingerprint")).alias("point"),
        explode(expr(f"array({mask_literals})")).alias("axes"),
    ).withColumn("cell", xxhash64("axes", col("point").bitwiseAND(col("axes"))))

    block_counts_df = cells_df.groupBy("cell").agg(
        ceil(F.count("*") / block_points).alias("blocks")
    )
    skewed_cells_df = materialize(block_counts_df.filter("blocks > 1"))
    blocks_df = lookup_join(cells_df, skewed_cells_df, ["cell"]).withColumns(
        {"label": col("fingerprint"), "tile": _block(coalesce("blocks", lit(1)))}
    )
    edges_df = _edges_within_tiles(blocks_df, max_distance)
    if skewed_cells_df.isEmpty():
        return edges_df

    roots_df = connected_components(edges_df).toDF("fingerprint", "root")
    skewed_points_df = lookup_join(
        lookup_join(cells_df, skewed_cells_df, ["cell"], "left_semi"),
        roots_df,
        ["fingerprint"],
    ).select(
        "cell", "fingerprint", "point", coalesce("root", "fingerprint").alias("label")
    )
    tiles_df = assign_tiles(materialize(skewed_points_df), block_points)
    return _edges_within_tiles(tiles_df, max_distance).union(roots_df)


def assign_tiles(points_df: DataFrame, block_points: int) -> DataFrame:
    """Replicate points so that any two in a ``cell`` with different ``label`` values share a tile.

    A ``tile`` is a pair of blocks. Minority points, whose label is not the most common in their
    cell, are assigned to the first blocks. Majority blocks are never paired with each other.
    """
    majority_count = F.max("count")
    cell_stats_df = (
        points_df.groupBy("cell", "label")
        .count()
        .groupBy("cell")
        .agg(
            max_by("label", struct("count", "label")).alias("main_label"),
            ceil(majority_count / block_points).alias("main_blocks"),
            ceil((F.sum("count") - majority_count) / block_points).alias(
                "stray_blocks"
            ),
        )
    )
    majority_blocks = col("main_blocks")
    minority_blocks = col("stray_blocks")
    is_minority = col("label") != col("main_label")
    block_id = when(is_minority, _block(minority_blocks)).otherwise(
        minority_blocks + _block(majority_blocks)
    )
    num_paired_blocks = when(is_minority, minority_blocks + majority_blocks).otherwise(
        minority_blocks
    )
    return (
        lookup_join(
            points_df,
            materialize(cell_stats_df.filter(minority_blocks > 0)),
            ["cell"],
            "inner",
        )
        .withColumn("other", explode(sequence(lit(0), num_paired_blocks - 1)))
        .withColumn(
            "tile", struct(least(block_id, "other"), greatest(block_id, "other"))
        )
        .select(*points_df.columns, "tile")
    )


def encode_popcounts(fingerprint: Column) -> Column:
    """Encode the popcount of each segment in unary (00, 01, 11).

    With this encoding, the Manhattan distance between two points is the popcount of their XOR.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def grid_masks(num_points: int, max_distance: int) -> list[int]:
    """Return the axes of each grid as a signed 64-bit mask.

    Any number of groups finds all pairs. More groups mean more grids with sparser cells, so this
    uses the fewest groups that keep false candidates bounded. At distance 4 that is 15 grids for a
    million points, 70 for 200 million and about a thousand for 100 billion.
    """
    if not 0 <= max_distance < SEGMENTS:
        raise ValueError(f"max_distance must be from 0 to {SEGMENTS - 1}")

    def estimate_false_candidates(num_groups: int) -> float:
        return num_points * _EQUAL_POPCOUNT_PROBABILITY ** (
            SEGMENTS * (num_groups - max_distance) / num_groups
        )

    group_counts = range(max_distance + 1, SEGMENTS)
    num_groups = next(
        (
            n
            for n in group_counts
            if estimate_false_candidates(n) <= _MAX_FALSE_CANDIDATES
        ),
        SEGMENTS,
    )
    group_masks = [
        sum(3 << 2 * axis for axis in range(group, SEGMENTS, num_groups))
        for group in range(num_groups)
    ]
    masks = [
        sum(subset) for subset in combinations(group_masks, num_groups - max_distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _block(num_blocks: Column) -> Column:
    """Assign a block by hash, salted by cell so that one grid's blocks connect those of another."""
    return pmod(xxhash64("cell", "fingerprint"), num_blocks)


def _edges_within_tiles(points_df: DataFrame, max_distance: int) -> DataFrame:
    """Return edges between ``label`` values connected by matches within a ``tile`` of a ``cell``."""
    member = struct("label", "fingerprint", "point")
    tiles_df = (
        points_df.groupBy(xxhash64("cell", "tile"))
        # Sort so that a retried task produces the same forest rather than parts of a different one.
        .agg(sort_array(collect_list(member)).alias("members"))
        .filter(size("members") > 1)
        .select("members")
    )
    return map_batches(
        tiles_df,
        lambda batch: _spanning_forest(batch["members"], max_distance),
        "one long, other long",
    ).distinct()


def _spanning_forest(
    tiles: pa.ListArray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each member's label to the label of the first member in its component."""
    fields = tiles.flatten().flatten()
    labels, fingerprints, points = (
        field.to_numpy().view(np.uint64) for field in fields
    )
    tile_sizes = tiles.value_lengths().to_numpy()
    indices = np.arange(len(points))
    roots = np.arange(len(points))
    members_after = np.cumsum(tile_sizes).repeat(tile_sizes) - indices - 1
    for offset in count(1):
        indices = indices[members_after[indices] >= offset]
        if not len(indices):
            break
        matches = indices[
            np.bitwise_count(points[indices] ^ points[indices + offset]) <= max_distance
        ]
        matches = matches[
            np.bitwise_count(fingerprints[matches] ^ fingerprints[matches + offset])
            <= max_distance
        ]
        roots = _union_sets(roots, matches, matches + offset)
    src_indices = np.flatnonzero(labels[roots] != labels)
    return labels[src_indices].view(np.int64), labels[roots[src_indices]].view(np.int64)


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the sets of each pair and return every element's root, the smallest member of its set."""
    while not np.array_equal(left := roots[left], right := roots[right]):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
