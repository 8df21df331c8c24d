"""Build suffix arrays (SA-IS) and permuted longest common prefix (PLCP) arrays for a single shard in NumPy.

Based on Nong, Zhang and Chan, "Linear suffix array construction by almost pure induced-sorting" (2009), and
Kärkkäinen, Manzini and Puglisi, "Permuted longest-common-prefix array" (2009). Every text ends in an implicit sentinel
that is smaller than all symbols.

A suffix is S-type if it is smaller than the next suffix, and L-type otherwise. An LMS (leftmost S-type) suffix is an
S-type suffix preceded by an L-type one.
"""

from __future__ import annotations

import numpy as np

_PENDING = -1
_MIN_VECTORIZED_BLOCK = 48
_BLOCK_BITS = 14
_BLOCK_OFFSETS = np.arange(1 << _BLOCK_BITS)


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order. Symbols are small non-negative integers."""
    if len(symbols) < 2:
        return np.arange(len(symbols), dtype=np.int32)
    is_s_type = _classify_suffix_types(symbols)
    is_lms = np.concatenate([[False], is_s_type[1:] & ~is_s_type[:-1]])
    lms_positions = np.flatnonzero(is_lms).astype(np.int32)
    buckets = _Buckets(symbols, is_s_type)

    # Inducing from the LMS suffixes in any order sorts the LMS substrings.
    initial_order = buckets.induce(
        lms_positions[np.argsort(symbols[lms_positions], kind="stable")]
    )
    if len(lms_positions) < 2:
        return initial_order
    lms_order = (
        np.cumsum(is_lms, dtype=np.int32).take(
            initial_order.compress(is_lms.take(initial_order))
        )
        - 1
    )
    del initial_order
    ranks = _rank_lms_substrings(symbols, lms_positions, lms_order)
    if ranks[lms_order[-1]] + 1 < len(ranks):
        lms_order = suffix_array(ranks)
    return buckets.induce(lms_positions[lms_order])


def _classify_suffix_types(symbols: np.ndarray) -> np.ndarray:
    """Return a mask of the S-type suffixes. A run of equal symbols takes the type of its last position."""
    is_s_type = np.append(symbols[:-1] < symbols[1:], False)
    ties = np.flatnonzero(symbols[:-1] == symbols[1:])
    run_ends = np.flatnonzero(np.diff(ties, append=-1) != 1)
    is_s_type[ties] = np.repeat(
        is_s_type[ties[run_ends] + 1], np.diff(run_ends, prepend=-1)
    )
    return is_s_type


class _Buckets:
    """Bucket layout of the suffix array: one bucket per first symbol, with L-type suffixes before S-type ones."""

    def __init__(self, symbols: np.ndarray, is_s_type: np.ndarray) -> None:
        self._symbols = symbols
        alphabet_size = int(symbols.max()) + 1
        signed = symbols.astype(np.min_scalar_type(-2 * alphabet_size))
        sizes = np.bincount(2 * signed + is_s_type, minlength=2 * alphabet_size)
        self._ends = np.cumsum(sizes)[1::2]
        self._is_smaller_slot = np.repeat(np.tile([False, True], alphabet_size), sizes)
        # The bucket of each suffix's L-type (larger) or S-type (smaller) predecessor, or -1 if it has the other type.
        self._larger_before = np.insert((signed | -is_s_type.view(np.int8))[:-1], 0, -1)
        self._smaller_before = np.insert(
            (signed | -(~is_s_type).view(np.int8))[:-1], 0, -1
        )

    def induce(self, lms_positions: np.ndarray) -> np.ndarray:
        """Induce the order of all suffixes from the LMS suffixes, which must be grouped by bucket."""
        length = len(self._symbols)
        buckets = self._symbols[lms_positions]
        # Unused slots hold suffix 0, which has no predecessor to induce.
        order = self._is_smaller_slot.astype(np.int32) + _PENDING
        offsets = self._ends - np.cumsum(
            np.bincount(buckets, minlength=len(self._ends))
        )
        order[offsets[buckets] + np.arange(len(lms_positions))] = lms_positions

        heads = np.insert(self._ends[:-1], 0, 0)
        order[heads[self._symbols[-1]]] = length - 1
        heads[self._symbols[-1]] += 1
        _scan(order, heads, self._larger_before)

        order[self._is_smaller_slot] = _PENDING
        _scan(order[::-1], length - self._ends, self._smaller_before)
        return order


def _scan(
    order: np.ndarray, heads: np.ndarray, predecessor_buckets: np.ndarray
) -> None:
    """Scan `order` from left to right, appending each suffix's predecessor to its bucket.

    Only pending slots are written to, so a block without any can be processed in one vectorized step.
    The block size is bounded, which keeps the scan linear.
    """
    cursor, lookahead = 0, len(_BLOCK_OFFSETS)
    while cursor < len(order):
        block = order[cursor : cursor + lookahead]
        min_idx = block.argmin()
        if block[min_idx] == _PENDING:
            block = block[:min_idx]
        lookahead = min(2 * len(block) + 512, len(_BLOCK_OFFSETS))
        if len(block) < _MIN_VECTORIZED_BLOCK:
            _induce_scalar(order.data, heads.data, predecessor_buckets.data, cursor)
            cursor += _MIN_VECTORIZED_BLOCK
            continue
        cursor += len(block)

        buckets = predecessor_buckets.take(block)
        positions = (buckets >= 0).nonzero()[0]
        keys = buckets.take(positions).astype(np.int64) << _BLOCK_BITS | positions
        keys.sort()
        buckets = keys >> _BLOCK_BITS
        group_starts = (buckets[1:] != buckets[:-1]).nonzero()[0] + 1
        heads[buckets.take(group_starts)] -= group_starts
        slots = heads.take(buckets) + _BLOCK_OFFSETS[: len(keys)]
        order[slots] = block.take(keys & (len(_BLOCK_OFFSETS) - 1)) - 1
        heads[buckets] = slots + 1


def _induce_scalar(
    order: memoryview, heads: memoryview, predecessor_buckets: memoryview, first: int
) -> None:
    """Scan a few entries one at a time, which is faster when runs of a symbol keep blocks too short to vectorize."""
    for suffix in order[first : first + _MIN_VECTORIZED_BLOCK]:
        if (bucket := predecessor_buckets[suffix]) >= 0:
            order[heads[bucket]] = suffix - 1
            heads[bucket] += 1


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, order: np.ndarray
) -> np.ndarray:
    """Return the dense rank of each LMS substring (from one LMS position to the next), given their sorted `order`."""
    starts = lms_positions[order].astype(np.int64)
    # The last substring includes the sentinel, so it is unique.
    lengths = np.diff(lms_positions, append=lms_positions[-1])[order]
    equals_next = lengths[1:] == lengths[:-1]
    unresolved, depth = np.flatnonzero(equals_next), 0
    while len(unresolved):
        shifted = symbols[depth:]
        matches = shifted[starts[unresolved]] == shifted[starts[1:][unresolved]]
        equals_next[unresolved] = matches
        unresolved = unresolved.compress(matches & (lengths[unresolved] > depth))
        depth += 1
    ranks = np.zeros(len(order), np.int32)
    ranks[order[1:]] = np.cumsum(~equals_next, dtype=np.int32)
    return ranks


def permuted_lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return, for each position, the LCP length of its suffix and the previous suffix in `order`.

    If both suffixes are preceded by the same symbol, the match ends where the previous position's match did. Only the
    remaining (irreducible) positions are compared, eight bytes at a time.
    """
    length = len(symbols)
    symbols_per_chunk = 8 // symbols.itemsize
    if not length:
        return np.zeros(0, np.int32)
    prev_symbols = np.insert(
        symbols[:-1].astype(np.promote_types(symbols.dtype, np.int8)), 0, -1
    ).take(order)
    ranks = np.flatnonzero(prev_symbols[1:] != prev_symbols[:-1])
    positions = order[ranks + 1].astype(np.int64)
    prev_cursors = order[ranks].astype(np.int64)
    uint64_view = np.ndarray(
        length + 1,
        "<u8",
        np.append(symbols, np.zeros(symbols_per_chunk, symbols.dtype)),
        strides=(symbols.itemsize,),
    )

    match_ends = np.arange(length, dtype=np.int32)
    cursors = positions
    while len(cursors):
        diff_bits = uint64_view[cursors] ^ uint64_view[prev_cursors]
        n_equal = np.bitwise_count(~diff_bits & (diff_bits - np.uint64(1))) // (
            8 * symbols.itemsize
        )
        advance = np.minimum(n_equal, length - np.maximum(cursors, prev_cursors))
        match_ends[positions] = cursors + advance
        active = np.flatnonzero(advance == symbols_per_chunk)
        positions = positions[active]
        cursors = cursors[active] + symbols_per_chunk
        prev_cursors = prev_cursors[active] + symbols_per_chunk
    return np.maximum.accumulate(match_ends) - np.arange(length, dtype=np.int32)
