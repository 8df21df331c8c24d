"""Executor-side code for `cooccurrence`: sparse matrix multiplication over one tile.

This module is pickled by value and sent to the executors, so it must not import from the package.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate number of products computed per chunk, which bounds the task's working memory.
STEP = 1 << 19

_BIT_COUNTS = np.array([mask.bit_count() for mask in range(256)])


class SparseBand(NamedTuple):
    """One band of a tile as a CSR matrix: basket b contains the item codes `codes[starts[b]:starts[b + 1]]`."""

    starts: np.ndarray
    codes: np.ndarray


def _encode_tile(tile: pa.Table) -> tuple[pa.StructArray, SparseBand, SparseBand]:
    """Dictionary-encode a tile. Return its distinct entries, sorted by item and indexed by code, and both bands."""
    sides = [tile[side].drop_null().combine_chunks() for side in ("left", "right")]
    entries = pa.concat_arrays([list_array.flatten() for list_array in sides])
    codes = (
        pc.index_in(entries.field("item"), pc.unique(entries.field("item")).sort())
        .to_numpy()
        .astype(np.int64)
    )
    entry_index_by_code = np.zeros(codes.max() + 1, np.int64)
    entry_index_by_code[codes] = np.arange(len(codes))
    left_offsets, right_offsets = (
        np.append(0, np.cumsum(list_array.value_lengths().to_numpy(), dtype=np.int64))
        for list_array in sides
    )
    return (
        entries.take(entry_index_by_code),
        SparseBand(left_offsets, codes[: left_offsets[-1]]),
        SparseBand(right_offsets, codes[left_offsets[-1] :]),
    )


def _multiply_in_chunks(
    left: SparseBand, right: SparseBand, weights: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield the product's non-zero entries as `(left code, right code, count)` arrays, chunked by left item.

    A basket with a weight greater than 1 must contain exactly one pair.
    """
    right_sizes = np.diff(right.starts)
    item_order = np.argsort(left.codes)
    codes = left.codes[item_order]
    basket_indices = np.repeat(np.arange(len(right_sizes)), np.diff(left.starts))[
        item_order
    ]

    cumulative_pairs = np.cumsum(right_sizes[basket_indices])
    boundary_codes = np.unique(
        codes[
            np.searchsorted(
                cumulative_pairs, np.arange(STEP, cumulative_pairs[-1], STEP)
            )
        ]
    )
    boundaries = np.searchsorted(codes, boundary_codes)
    for chunk_codes, chunk_baskets in zip(
        np.split(codes, boundaries), np.split(basket_indices, boundaries)
    ):
        row_lengths = right_sizes[chunk_baskets]
        right_indices = np.arange(row_lengths.sum()) + np.repeat(
            right.starts[chunk_baskets] - row_lengths.cumsum() + row_lengths,
            row_lengths,
        )
        pair_keys = (
            np.repeat(chunk_codes << 32, row_lengths) | right.codes[right_indices]
        )
        weighted_indices = np.flatnonzero(weights[chunk_baskets] > 1)
        weighted_keys = pair_keys[row_lengths.cumsum()[weighted_indices] - 1]
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        np.add.at(
            counts,
            np.searchsorted(pair_keys, weighted_keys),
            weights[chunk_baskets[weighted_indices]] - 1,
        )
        yield pair_keys >> 32, pair_keys & 0xFFFFFFFF, counts


def _top_k_mask(
    a: np.ndarray, b: np.ndarray, similarity: np.ndarray, best: int
) -> np.ndarray:
    """Return a mask of the pairs in the top `best` for either item. Input is sorted, so ties go to the lower partner."""
    mask = np.zeros(len(a), bool)
    similarity_order = np.argsort(-similarity, kind="stable")
    for codes in (a, b):
        order = similarity_order[np.argsort(codes[similarity_order], kind="stable")]
        ranks = np.arange(len(order)) - np.searchsorted(codes[order], codes[order])
        mask[order[ranks < best]] = True
    return mask


def count_tile(tile: pa.Table) -> pa.Table:
    """Count co-occurrences in one tile, keeping pairs that reach `min_count` once held-out baskets are included.

    A basket's `left` and `right` items may arrive in separate rows. If `best` is set, prune to each item's top pairs.
    """
    tile = tile.sort_by("basket")
    entries, left, right = _encode_tile(tile)
    held_out_masks = entries.field("held").to_numpy()
    basket_counts = entries.field("baskets").to_numpy()
    weights = tile["weight"].filter(tile["left"].is_valid()).to_numpy()
    min_count = tile["min_count"][0].as_py()
    best = tile["best"][0].as_py()
    is_diagonal = tile["left_band"][0] == tile["right_band"][0]

    def prune_pairs(
        a: np.ndarray, b: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        total_counts = counts + _BIT_COUNTS[held_out_masks[a] & held_out_masks[b]]
        selected = np.flatnonzero(
            (total_counts >= min_count) & (a < b if is_diagonal else True)
        )
        if best is not None:
            union_sizes = (
                basket_counts[a[selected]]
                + basket_counts[b[selected]]
                - total_counts[selected]
            )
            selected = selected[
                _top_k_mask(
                    a[selected], b[selected], total_counts[selected] / union_sizes, best
                )
            ]
        return a[selected], b[selected], counts[selected]

    pruned_chunks = [
        prune_pairs(*chunk) for chunk in _multiply_in_chunks(left, right, weights)
    ]
    a, b, counts = prune_pairs(*map(np.concatenate, zip(*pruned_chunks)))

    items = entries.field("item")
    lower_items = items.take(np.minimum(a, b))
    higher_items = items.take(np.maximum(a, b))
    return pa.table({"item_a": lower_items, "item_b": higher_items, "counted": counts})
