"""Hamming-distance self-join of 64-bit fingerprints, using the anchor points of a covering code.

Based on Afrati et al., "Fuzzy joins using MapReduce" (2012). The anchors are the codewords of the Hamming code on bits
1 to 63, with bit 0 unconstrained, so every fingerprint is at most one bit from an anchor. On the *build* side, each
fingerprint is indexed under its nearest anchor. On the *probe* side (`visiting` is true), it is replicated to every
anchor within the covering radius plus the threshold, which includes the nearest anchor of every possible match. Build
and probe fingerprints are then compared per anchor.

The code's structure bounds the work: an anchor has at most 64 distinct build fingerprints, regardless of data skew.
At threshold 2, a fingerprint probes about 680 anchors. To reduce shuffle volume, anchors are bucketed into a fixed
number of *cells*; a fingerprint is shuffled once to each cell containing any of its anchors, and replicated to those
anchors after the shuffle. A task holds only one cell's build side in memory and streams the probe side.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import combinations, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallymill.llm.arrays import expand_ranges
from tallymill.llm.batches import Columns, map_batches, slices

BITS = 64
COVERING_RADIUS = 1
_ROUTING_BATCH_SIZE = 1 << 14
_PROBE_BATCH_SIZE = 1 << 16


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return the XOR of each word's set-bit positions: 0 for an anchor, otherwise the position of the bit to flip."""
    syndromes = np.zeros(len(words), np.uint8)
    for parity_bit in range(6):
        parity_mask = np.uint64(
            sum(1 << pos for pos in range(BITS) if pos >> parity_bit & 1)
        )
        syndromes |= (np.bitwise_count(words & parity_mask) & 1) << parity_bit
    return syndromes


def nearest_codewords(words: np.ndarray) -> np.ndarray:
    """Return the nearest anchor (codeword) for each word."""
    syndromes = compute_syndromes(words).astype(np.uint64)
    return words ^ ((syndromes > 0).astype(np.uint64) << syndromes)


def _compute_cell_ids(anchors: np.ndarray, cell_bits: int) -> np.ndarray:
    """XOR-fold each anchor into a cell id. This is linear: a flip mask changes every cell id by the same XOR delta."""
    folded = np.zeros(len(anchors), np.uint64)
    for shift in range(0, BITS, cell_bits):
        folded ^= anchors >> np.uint64(shift)
    return (folded & np.uint64((1 << cell_bits) - 1)).astype(np.int64)


class _RoutingTable(NamedTuple):
    """All bit-flip masks within the search radius, sorted by syndrome and then by cell id delta.

    A mask maps a fingerprint to an anchor if both have the same syndrome. The masks for the key
    `syndrome << cell_bits | delta` are `flips[starts[key]:starts[key + 1]]`.
    """

    flips: np.ndarray
    starts: np.ndarray


@cache
def _build_routing_table(threshold: int, cell_bits: int) -> _RoutingTable:
    distances = range(COVERING_RADIUS + threshold + 1)
    bits = [1 << pos for pos in range(BITS)]
    flips = np.array(
        [
            sum(combo)
            for distance in distances
            for combo in combinations(bits, distance)
        ],
        np.uint64,
    )
    keys = compute_syndromes(flips).astype(np.int64) << cell_bits | _compute_cell_ids(
        flips, cell_bits
    )
    return _RoutingTable(
        flips[np.argsort(keys)],
        np.cumsum(np.bincount(keys + 1, minlength=(BITS << cell_bits) + 1)),
    )


def _group_by_cell(cell_ids: np.ndarray, words: np.ndarray, visiting: bool) -> Columns:
    distinct_cells, counts = np.unique(cell_ids, return_counts=True)
    grouped_words = pa.ListArray.from_arrays(
        np.append(0, counts.cumsum()), words[np.argsort(cell_ids)].view(np.int64)
    )
    return distinct_cells, np.full(len(distinct_cells), visiting), grouped_words


def _route_fingerprints(
    threshold: int, cell_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield `(cell, visiting, fingerprints)`, routing each fingerprint to one build cell and all of its probe cells."""
    delta_table = [
        np.flatnonzero(counts)
        for counts in np.diff(
            _build_routing_table(threshold, cell_bits).starts
        ).reshape(BITS, -1)
    ]
    arrays = (batch.column(0).to_numpy().view(np.uint64) for batch in batches)
    for words in (
        array[i : i + _ROUTING_BATCH_SIZE]
        for array in arrays
        for i in range(0, len(array), _ROUTING_BATCH_SIZE)
    ):
        yield _group_by_cell(
            _compute_cell_ids(nearest_codewords(words), cell_bits),
            words,
            visiting=False,
        )
        deltas = [delta_table[syndrome] for syndrome in compute_syndromes(words)]
        fanout = list(map(len, deltas))
        yield _group_by_cell(
            _compute_cell_ids(words, cell_bits).repeat(fanout) ^ np.concatenate(deltas),
            words.repeat(fanout),
            True,
        )


class _CellIndex:
    """Index of one cell's build-side fingerprints, keyed by nearest anchor."""

    def __init__(
        self, number: int, build_words: np.ndarray, threshold: int, cell_bits: int
    ) -> None:
        self._number = number
        self._threshold = threshold
        self._cell_bits = cell_bits
        self._residents = build_words[np.argsort(nearest_codewords(build_words))]
        self._homes = nearest_codewords(self._residents)
        self._sieve_bits = len(build_words).bit_length() + 5
        self._maybe_inhabited = np.zeros(1 << self._sieve_bits, bool)
        self._maybe_inhabited[self._sieve_slots(self._homes)] = True

    def _sieve_slots(self, anchors: np.ndarray) -> np.ndarray:
        return (
            anchors * np.uint64(0x9E3779B97F4A7C15)
            >> np.uint64(BITS - self._sieve_bits)
        ).view(np.int64)

    def meet(self, probe_words: np.ndarray) -> Columns:
        """Probe this cell's anchors for matches. A pair is emitted only at its larger fingerprint's nearest anchor."""
        flips, starts = _build_routing_table(self._threshold, self._cell_bits)
        deltas = _compute_cell_ids(probe_words, self._cell_bits) ^ self._number
        keys = (
            compute_syndromes(probe_words).astype(np.int64) << self._cell_bits | deltas
        )
        probe_idx, flip_idx = expand_ranges(starts[keys], starts[keys + 1])
        anchors = probe_words[probe_idx] ^ flips[flip_idx]

        candidates = np.flatnonzero(self._maybe_inhabited[self._sieve_slots(anchors)])
        candidate_idx, build_idx = expand_ranges(
            *(
                self._homes.searchsorted(anchors[candidates], side)
                for side in ("left", "right")
            )
        )
        probe = probe_words[probe_idx[candidates[candidate_idx]]]
        build = self._residents[build_idx]
        is_match = (probe < build) & (
            np.bitwise_count(probe ^ build) <= self._threshold
        )
        return (
            [probe[is_match].view(np.int64), build[is_match].view(np.int64)]
            if is_match.any()
            else []
        )


def _coalesce_cell_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, bool, np.ndarray]]:
    """Merge adjacent sorted `(cell, visiting, fingerprints)` rows with the same cell and side, up to a size limit."""
    for batch in slices(batches, "fingerprints", _PROBE_BATCH_SIZE):
        offset = 0
        for (cell, visiting), rows in groupby(
            zip(batch["cell"].to_pylist(), batch["visiting"].to_pylist())
        ):
            count = len(list(rows))
            yield cell, visiting, batch["fingerprints"].slice(
                offset, count
            ).flatten().to_numpy().view(np.uint64)
            offset += count


def _find_pairs_in_cells(
    threshold: int, cell_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for cell_id, cell_batches in groupby(
        _coalesce_cell_batches(batches), itemgetter(0)
    ):
        build_arrays, index = [], None
        for _, is_probe, words in cell_batches:
            if not is_probe:
                build_arrays.append(words)
            elif build_arrays:
                index = index or _CellIndex(
                    cell_id, np.concatenate(build_arrays), threshold, cell_bits
                )
                yield index.meet(words)


def find_hamming_pairs(
    fingerprints: DataFrame, threshold: int = 2, *, cell_bits: int = 11
) -> DataFrame:
    """Return one `(a, b)` row for each pair of fingerprints with a Hamming distance of at most `threshold`.

    The input must be a single column of distinct, non-null 64-bit integers. The threshold must be between 0 and 3;
    above that, each fingerprint would probe over 100,000 anchors. `cell_bits` does not affect the result. With the
    default of 2,048 cells, each fingerprint is shuffled to about 200 cells, and ten billion fingerprints give five
    million build-side fingerprints per cell.
    """
    if not 0 <= threshold <= 3:
        raise ValueError("threshold must be between 0 and 3")
    schema = "cell bigint, visiting boolean, fingerprints array<bigint>"
    routed = map_batches(
        fingerprints, partial(_route_fingerprints, threshold, cell_bits), schema
    )
    partitioned = routed.repartition("cell").sortWithinPartitions("cell", "visiting")
    return map_batches(
        partitioned,
        partial(_find_pairs_in_cells, threshold, cell_bits),
        "a bigint, b bigint",
    )
