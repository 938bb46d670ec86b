"""Set-similarity matching within candidate groups of any size, without materializing all pairs.

A group, such as the lines sharing a rare word or the documents in one MinHash bucket, is compared in tiles of bounded
weight, each processed by a single task. A tile outputs at most one row per member, holding its cluster assignment.

A group that exceeds the tile weight is split into blocks and processed in two passes. ``assign_initial_tiles``
compares each block with itself and with the group's leader, which resolves large sets of near-duplicates in linear
time. ``assign_remaining_tiles`` then compares the unresolved members with the whole group, so that no pair is missed.
When many remain, as with templated texts, ``apply_positional_filter`` and ``assign_prefix_tiles`` prune the pairs that
cannot meet the similarity threshold.
"""

from collections.abc import Callable
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    ceil,
    col,
    concat,
    explode,
    inline,
    least,
    lit,
    log2,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from thinfile.errors import InvalidInputError
from thinfile.llm.arrays import run_start_mask, ragged_indices, runs
from thinfile.llm.frames import ColumnBatch, map_groups, aggregate_by_key

# Bit flags for a member's side in a tile. Every probe is compared with every target.
PROBE, TARGET = 1, 2

# Takes a batch of tiles and returns a vectorized predicate that tests which pairs of row indices match.
PairPredicateFactory = Callable[
    [pa.RecordBatch], Callable[[np.ndarray, np.ndarray], np.ndarray]
]

CLUSTER_SCHEMA = "member long, side int, first_probe long, first_target long"

_PAIR_BATCH_SIZE = 1 << 13
_MAX_SIZE = (1 << 31) - 1


def threshold_as_fraction(threshold: float) -> Fraction:
    """Convert a Jaccard threshold to a fraction, so that rounding never drops a pair exactly at the threshold."""
    if not 0.01 <= threshold <= 1:
        raise InvalidInputError(
            f"The similarity threshold must lie between 0.01 and 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(10_000)


def meets_jaccard_threshold(
    distance: np.ndarray, total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Check whether two sets meet the threshold, given their symmetric difference size and the sum of their sizes."""
    return threshold.denominator * (total_size - distance) >= threshold.numerator * (
        total_size + distance
    )


def block_count(tile_weight: int, weight: Column | str = "weight") -> Column:
    """Aggregate member weights into a block count.

    The count is rounded up to a power of two so that groups with the same members are partitioned consistently.
    """
    return F.pow(2, ceil(log2(ceil(F.sum(weight) / tile_weight)))).cast("int")


def _member_block_id(blocks: str) -> Column:
    return pmod(xxhash64("member"), col(blocks)).cast("int")


def _tile_assignments(
    blocks: str, tile: Callable[[Column], Column], side: Column
) -> Column:
    """Build an array with one struct of ``tile`` and ``side`` per block."""
    block_ids = sequence(lit(0), col(blocks) - 1)
    return transform(
        block_ids, lambda block: struct(tile(block).alias("tile"), side.alias("side"))
    )


def assign_initial_tiles(members: DataFrame) -> DataFrame:
    """Add ``tile`` and ``side`` to rows of ``group`` and ``member`` with their group's ``blocks`` and ``leader``."""
    member_block = _member_block_id("blocks")
    leader_blocks = when(
        col("member") == col("leader"), sequence(lit(0), col("blocks") - 1)
    )
    side = when(col("block") == member_block, PROBE | TARGET).otherwise(TARGET)
    exploded = members.withColumn(
        "block", explode(leader_blocks.otherwise(array(member_block)))
    )
    return exploded.withColumns(
        {"tile": xxhash64("group", "block"), "side": side}
    ).drop("block")


def probe_block_count(tile_weight: int) -> Column:
    """Aggregate the weights of ``is_probe`` members into a block count, or null if there are no probes."""
    return block_count(tile_weight, when(col("is_probe"), col("weight")))


def assign_remaining_tiles(members: DataFrame, tile_weight: int) -> DataFrame:
    """Like ``assign_initial_tiles``, but pair each ``is_probe`` member with every ``is_target`` member of its group.

    ``members`` must be materialized. If it has no ``is_target`` column, every member is a target.
    """
    if "is_target" not in members.columns:
        members = members.withColumn("is_target", lit(True))
    members = members.drop("blocks")
    target_blocks = block_count(tile_weight, when(col("is_target"), col("weight")))
    block_counts = aggregate_by_key(
        members,
        "group",
        target_blocks.alias("blocks"),
        probe_block_count(tile_weight).alias("probe_blocks"),
    )
    target_tiles = _tile_assignments(
        "probe_blocks",
        lambda block: xxhash64("group", block, _member_block_id("blocks")),
        lit(TARGET),
    )
    probe_tiles = _tile_assignments(
        "blocks",
        lambda block: xxhash64("group", _member_block_id("probe_blocks"), block),
        lit(PROBE),
    )
    tiles_by_role = {"is_target": target_tiles, "is_probe": probe_tiles}
    assignments = concat(
        *(
            when(col(role), tiles).otherwise(array())
            for role, tiles in tiles_by_role.items()
        )
    )
    return members.join(block_counts.dropna(), "group").select(
        *members.columns, inline(assignments)
    )


def max_missing_elements(threshold: Fraction) -> Column:
    """Return the maximum number of elements of a set of ``size`` that can be missing from a similar set."""
    scaled_slack = col("size").cast("long") * (
        threshold.denominator - threshold.numerator
    )
    return call_function("div", scaled_slack, lit(threshold.denominator)).cast("int")


def _passes_positional_filter(candidate_size_col: str, threshold: Fraction) -> Column:
    """Check whether a set of ``size`` can still match a candidate that lacks ``position`` of its elements."""
    size = col("size").cast("long")
    candidate_size = col(candidate_size_col)
    return meets_jaccard_threshold(
        candidate_size - size + 2 * col("position"), candidate_size + size, threshold
    )


def apply_positional_filter(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Apply the positional filter per group to materialized rows of ``group``, ``size`` and ``position``.

    The smaller set of a similar pair must also pass the filter against a set of its own size; such postings form its
    indexing prefix. Sets that share a template but differ too much otherwise have no such posting in the group, so the
    group is pruned without comparing any pairs.
    """
    min_sizes = aggregate_by_key(
        postings.where(_passes_positional_filter("size", threshold)),
        "group",
        F.min("size").alias("smallest"),
    )
    return (
        postings.join(min_sizes, "group")
        .where(_passes_positional_filter("smallest", threshold))
        .drop("smallest")
    )


def assign_prefix_tiles(
    postings: DataFrame, threshold: Fraction, tile_weight: int
) -> DataFrame:
    """Run ``assign_remaining_tiles`` on the materialized output of ``apply_positional_filter``.

    A pair is compared only if at least one of its postings is in the indexing prefix.
    """
    in_index_prefix = _passes_positional_filter("size", threshold)
    is_probe = col("is_probe")
    prefix_to_all = {"is_probe": is_probe & in_index_prefix, "is_target": lit(True)}
    rest_to_prefix = {
        "is_probe": is_probe & ~in_index_prefix,
        "is_target": in_index_prefix,
        "group": xxhash64("group"),
    }
    return assign_remaining_tiles(
        postings.withColumns(prefix_to_all).union(postings.withColumns(rest_to_prefix)),
        tile_weight,
    )


def _union_clusters(parent: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Run vectorized union-find in place, so that ``parent`` maps each row to the lowest row index in its cluster."""
    while (is_disjoint := parent[left] != parent[right]).any():
        left = parent[left[is_disjoint]]
        right = parent[right[is_disjoint]]
        np.minimum.at(parent, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent[:] = grandparent


def tile_clusters(
    rows: pa.RecordBatch, threshold: Fraction, pair_test: PairPredicateFactory
) -> ColumnBatch:
    """Cluster a batch of complete, contiguous tiles within a task, returning matched members as ``CLUSTER_SCHEMA``."""
    tile_offset = np.cumsum(run_start_mask(rows["tile"].to_numpy())) << 31
    rows = rows.take(np.argsort(tile_offset + rows["size"].to_numpy(), kind="stable"))
    member = rows["member"].to_numpy()
    side = rows["side"].to_numpy()
    size = rows["size"].to_numpy().astype(np.int64)
    # Length filter: rows are sorted by size, so each row's candidates within the size bound directly follow it.
    max_candidate_size = np.minimum(
        size * threshold.denominator // threshold.numerator, _MAX_SIZE
    )
    cluster = np.arange(len(rows))
    candidate_counts = (
        np.searchsorted(tile_offset + size, tile_offset + max_candidate_size, "right")
        - cluster
        - 1
    )
    match_predicate = pair_test(rows)
    for batch in runs(candidate_counts, _PAIR_BATCH_SIZE):
        row, offset = ragged_indices(candidate_counts[batch])
        left = batch.start + row
        right = batch.start + row + offset + 1
        is_candidate = (cluster[left] != cluster[right]) & (
            member[left] != member[right]
        )
        is_candidate &= (side[left] | side[right]) == (PROBE | TARGET)
        left = left[is_candidate]
        right = right[is_candidate]
        is_match = match_predicate(left, right)
        _union_clusters(cluster, left[is_match], right[is_match])

    def get_min_member(side_flag: int) -> np.ndarray:
        min_member = np.full(len(rows), member.max())
        is_on_side = side & side_flag > 0
        np.minimum.at(min_member, cluster[is_on_side], member[is_on_side])
        return min_member[cluster]

    has_match = np.bincount(cluster)[cluster] > 1
    columns = {
        "member": member,
        "side": side,
        "first_probe": get_min_member(PROBE),
        "first_target": get_min_member(TARGET),
    }
    return {name: values[has_match] for name, values in columns.items()}


def link_clusters(
    tiles: DataFrame, threshold: Fraction, pair_test: PairPredicateFactory
) -> DataFrame:
    """Return the members that ``pair_test`` matches within their tile, with a cluster representative as ``anchor``.

    ``tiles`` has ``tile``, ``member``, ``side``, the ``size`` of the member's set and any columns the predicate reads.
    The result has new tiles for a stricter predicate. A cluster found through multiple groups becomes a single tile,
    keyed by its first probe and first target so that clusters from different blocks remain separate.
    """
    # Spark sorts by one bigint several times faster than by two columns, so sorting by size is left to NumPy.
    return clusters_to_tiles(
        map_groups(
            tiles,
            "tile",
            [],
            lambda rows: tile_clusters(rows, threshold, pair_test),
            CLUSTER_SCHEMA,
        )
    )


def clusters_to_tiles(clusters: DataFrame) -> DataFrame:
    """Convert ``CLUSTER_SCHEMA`` rows to the output format of ``link_clusters``."""
    merged = clusters.groupBy("first_probe", "first_target", "member").agg(
        bit_or("side").alias("side")
    )
    key_cols = ("first_probe", "first_target")
    return merged.select(
        xxhash64(*key_cols).alias("tile"),
        "member",
        "side",
        least(*key_cols).alias("anchor"),
    )
