"""Link 64-bit fingerprints within a given Hamming distance using a binary trie self-join.

Pairs of trie nodes are traversed together, one bit at a time. A pair's distance grows by one whenever its nodes take
different branches, and the pair is pruned once it exceeds the maximum distance.

To distribute the join, the bits are split into `max_distance + 1` blocks. By the pigeonhole principle, a matching pair
agrees on at least one block, so it falls within a single subtrie of the trie prefixed by that block. Subtries are
joined independently, and any subtrie too large for one task is recursively partitioned in the same way.
"""

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gablemark.storage.scratch import materialize

MAX_SUBTRIE_LEAVES = 1 << 16

_BITS = 64
_MAX_FRONTIER = 1 << 17

# A subtrie contains the fingerprints for which `fingerprint & mask == path`.
_SUBTRIE_KEYS = ["mask", "path"]


def build_hamming_edges(
    nodes: DataFrame, max_distance: int, max_leaves: int = MAX_SUBTRIE_LEAVES
) -> DataFrame:
    """Return edges (`node`, `other`) with the same connected components as the graph of all pairs within `max_distance`.

    `nodes` must have non-null long columns `node` and `fingerprint`, with unique fingerprints. Each subtrie emits a
    spanning forest instead of all matching pairs, so the edge count scales with the number of nodes rather than pairs.
    """
    if not 0 <= max_distance < max_leaves.bit_length():
        raise ValueError(
            f"With {max_leaves} leaves, the distance must be from 0 to {max_leaves.bit_length() - 1}."
        )
    return (
        _partition_into_subtries(
            nodes.select("node", "fingerprint"), max_distance + 1, max_leaves
        )
        .repartition(*_SUBTRIE_KEYS)
        .sortWithinPartitions(*_SUBTRIE_KEYS, "fingerprint")
        .mapInArrow(
            partial(_spanning_edges, max_distance=max_distance), "node long, other long"
        )
    )


def find_near_pairs(
    leaves: np.ndarray, bounds: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for `leaves` that are in the same trie and within `max_distance` of each other.

    Trie i is ``leaves[bounds[i]:bounds[i + 1]]``, which must be unsigned, distinct and ascending. A node is an index
    range, and a node pair is an array column of (left start, left end, right start, right end, distance so far).
    """
    zero_prefix_counts = {}
    roots = np.stack(
        [bounds[:-1], bounds[1:], bounds[:-1], bounds[1:], np.zeros_like(bounds[1:])]
    ).astype(np.int32)
    stack = [(_BITS - 1, roots)]
    while stack:
        bit, pairs = stack.pop()
        left_start, left_end, right_start, right_end, _ = pairs
        # Two single-leaf nodes cannot branch further, so compute their full Hamming distance directly.
        is_leaf_pair = (left_end - left_start == 1) & (right_end - right_start == 1)
        left = left_start[is_leaf_pair]
        right = right_start[is_leaf_pair]
        is_match = (left != right) & (
            np.bitwise_count(leaves[left] ^ leaves[right]) <= max_distance
        )
        if is_match.any():
            yield left[is_match], right[is_match]
        if is_leaf_pair.all():
            continue
        if bit not in zero_prefix_counts:
            zero_prefix_counts[bit] = np.cumulative_sum(
                (leaves >> bit) & 1 == 0, dtype=np.int32, include_initial=True
            )
        children = _expand_child_pairs(
            pairs[:, ~is_leaf_pair], zero_prefix_counts[bit], max_distance
        )
        for offset in range(0, children.shape[1], _MAX_FRONTIER):
            stack.append((bit - 1, children[:, offset : offset + _MAX_FRONTIER]))


def _expand_child_pairs(
    pairs: np.ndarray, zero_prefix_counts: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the non-empty child pairs within `max_distance`. A node paired with itself produces at most three."""
    left_start, left_end, right_start, right_end, distances = pairs
    left_split = (
        left_start + zero_prefix_counts[left_end] - zero_prefix_counts[left_start]
    )
    right_split = (
        right_start + zero_prefix_counts[right_end] - zero_prefix_counts[right_start]
    )
    children = np.hstack(
        [
            [left_start, left_split, right_start, right_split, distances],
            [left_split, left_end, right_split, right_end, distances],
            [left_start, left_split, right_split, right_end, distances + 1],
            np.stack([left_split, left_end, right_start, right_split, distances + 1])[
                :, left_start != right_start
            ],
        ]
    )
    left_start, left_end, right_start, right_end, distances = children
    return children[
        :,
        (left_start < left_end)
        & (right_start < right_end)
        & (distances <= max_distance),
    ]


def _partition_into_subtries(
    nodes: DataFrame, n_blocks: int, max_leaves: int
) -> DataFrame:
    completed, masks, pending = [], {0}, nodes.withColumn("mask", F.lit(0).cast("long"))
    while True:
        refined = {mask: _refine_mask(mask, n_blocks) for mask in masks}
        mask_lookup = F.map_from_arrays(
            F.lit(list(refined)), F.lit(list(refined.values()))
        ).cast("map<long, array<long>>")
        pending = pending.withColumn("mask", F.explode(mask_lookup[F.col("mask")]))
        pending = pending.withColumn(
            "path", F.col("fingerprint").bitwiseAND(F.col("mask"))
        )
        hot_keys = materialize(
            pending.groupBy(*_SUBTRIE_KEYS)
            .count()
            .filter(F.col("count") > max_leaves)
            .hint("rebalance")
        )
        if hot_keys.isEmpty():
            return reduce(DataFrame.unionByName, completed, pending)
        completed.append(pending.join(hot_keys, _SUBTRIE_KEYS, "left_anti"))
        pending, masks = materialize(
            pending.join(hot_keys, _SUBTRIE_KEYS, "left_semi")
        ), set().union(*refined.values())


def _refine_mask(mask: int, n_blocks: int) -> list[int]:
    """Split the unset bits of `mask` evenly into `n_blocks` blocks, and return `mask` plus each block as a signed long."""
    unset_bits = [
        -(1 << bit) if bit == _BITS - 1 else 1 << bit
        for bit in range(_BITS)
        if not (mask >> bit) & 1
    ]
    return [mask + sum(unset_bits[block::n_blocks]) for block in range(n_blocks)]


def _spanning_edges(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    for nodes, fingerprints, bounds in _iter_complete_subtries(batches):
        # Flip the sign bit to convert signed sort order to unsigned order without affecting Hamming distances.
        leaves = fingerprints.view(np.uint64) ^ np.uint64(2 ** (_BITS - 1))
        roots = np.arange(len(nodes))
        for left, right in find_near_pairs(leaves, bounds, max_distance):
            roots = _union_components(roots, left, right)
        min_node_ids = nodes.copy()
        np.minimum.at(min_node_ids, roots, nodes)
        needs_edge = min_node_ids[roots] != nodes
        yield pa.record_batch(
            {"node": nodes[needs_edge], "other": min_node_ids[roots][needs_edge]}
        )


def _iter_complete_subtries(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield nodes, fingerprints and subtrie bounds. Each batch's last subtrie is buffered until it is complete."""
    buffer = np.empty((4, 0), np.int64)
    for batch in batches:
        buffer = np.hstack(
            [
                buffer,
                [
                    batch[name].to_numpy()
                    for name in ("node", "fingerprint", *_SUBTRIE_KEYS)
                ],
            ]
        )
        bounds = np.append(
            0, np.flatnonzero((buffer[2:, 1:] != buffer[2:, :-1]).any(axis=0)) + 1
        )
        yield buffer[0, : bounds[-1]], buffer[1, : bounds[-1]], bounds
        buffer = buffer[:, bounds[-1] :]
    if buffer.size:
        yield buffer[0], buffer[1], np.array([0, buffer.shape[1]])


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each pair in a union-find forest with fully compressed paths."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
