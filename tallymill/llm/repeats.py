"""Remove repeated passages from a corpus (exact substring deduplication) using sharded suffix arrays.

A *window* is a fixed number of *units*, either bytes or words. A suffix array only finds equal windows within one
shard, so shards are partitioned by content: a window's *anchor* is its minimizer (the substring with the lowest
hash), and equal windows have equal anchors.

1. Split each text into overlapping *segments*: runs of consecutive windows with the same anchor.
2. Drop segments whose anchor occurs only once, as they cannot contain a repeat. Deduplicate and count the rest,
   fetching each distinct segment once, so that a million copies of a text cost as much as two.
3. Partition the segments into shards by anchor. Each shard's suffix array and longest common prefix (LCP) array
   identify the repeated windows.
4. Handle skewed anchors, which have too many distinct segments for a shard, by splitting those segments again with
   longer anchors. In the last round the anchor is the whole window, so it cannot be skewed.

A segment is shorter than two windows, so all its windows overlap and the repeated ones form a single span. Each
occurrence of a segment therefore yields one span, no matter how many times the segment was split.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tallymill.llm.arrays import expand_ranges, splitmix64
from tallymill.llm.batches import (
    Columns,
    map_batches,
    map_rows,
    slices,
    rows_to_columns,
)
from tallymill.llm.columns import (
    PASSTHROUGH_COL,
    ID_COLUMNS,
    WHITE_SPACE,
    pack_passthrough,
    row_key,
    text_bytes,
    unpack_passthrough,
)
from tallymill.llm.findings import attach
from tallymill.llm.suffix_array import permuted_lcp_array, suffix_array
from tallymill.operators.joins import join_dimension, apply_bloom_filter
from tallymill.storage.scratch import materialize, materialize_step

Units = bytes | np.ndarray

_SPANS_TYPE = "array<struct<start: int, stop: int>>"
# Anchor length as a fraction of the window length, for the initial split and each re-split of skewed anchors.
_ANCHOR_LENGTH_RATIOS = (0.32, 0.92, 1.0)
_WINDOW_BATCH_SIZE = 1 << 16
_ODD_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(0xFFFFFFFF)
_WORD_BYTE_TABLE = bytes(chr(byte) not in WHITE_SPACE for byte in range(256))
_WHITESPACE_TO_SPACE = bytes.maketrans(WHITE_SPACE.encode(), b" " * len(WHITE_SPACE))


class _WindowConfig(NamedTuple):
    """Window length and unit (bytes or words). All offsets and sizes in a search use this unit."""

    length: int
    of_words: bool = False


class _ConcatenatedTexts:
    """Texts concatenated into one buffer. `bounds` holds each text's start offset in units, then the total length."""

    def __init__(self, texts: Sequence[bytes], window: _WindowConfig) -> None:
        self._of_words = window.of_words
        if self._of_words:
            texts = list(map(_normalize_whitespace, texts))
        self._data = b"".join(texts)
        self.bounds = np.cumsum([0, *map(len, texts)])
        if self._of_words:
            self._word_bounds = np.flatnonzero(
                np.frombuffer(b" " + self._data, np.uint8) == ord(" ")
            )
            self.bounds = np.searchsorted(self._word_bounds, self.bounds)

    def excerpts(self, starts: np.ndarray, sizes: np.ndarray) -> Iterator[bytes]:
        """Return the bytes of each range, given its start and size in units."""
        offsets = np.stack([starts, starts + sizes])
        byte_starts, byte_stops = (
            self._word_bounds[offsets] if self._of_words else offsets
        ).tolist()
        return (self._data[start:stop] for start, stop in zip(byte_starts, byte_stops))

    def units(self) -> Units:
        """Return the raw bytes or, in word mode, one hash per word, computed over 8-byte chunks."""
        if not self._of_words:
            return self._data
        sizes = np.diff(self._word_bounds)
        word_idx, chunk_idx = expand_ranges(np.zeros_like(sizes), (sizes + 7) // 8)
        uint64_view = np.ndarray(
            len(self._data), "<u8", self._data + bytes(8), strides=(1,)
        )
        excess_bits = 8 * np.maximum(8 * chunk_idx + 8 - sizes[word_idx], 0)
        chunks = uint64_view[
            self._word_bounds[word_idx] + 8 * chunk_idx
        ] << excess_bits.view(np.uint64)
        hashes = splitmix64(
            chunks + chunk_idx.view(np.uint64) * np.uint64(_ODD_MULTIPLIER)
        )
        return np.add.reduceat(hashes, np.flatnonzero(chunk_idx == 0))

    def symbols(self) -> np.ndarray:
        """Encode the units as small integers, without collisions."""
        if not self._of_words:
            return np.frombuffer(self._data, np.uint8)
        buffers = [None, pa.py_buffer(self._word_bounds), pa.py_buffer(self._data)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(self._word_bounds) - 1, buffers
        ).dictionary_encode()
        # Permute the ids: first-seen order creates long ascending runs, which are induced one suffix at a time.
        word_ids = (
            np.random.default_rng(0).permutation(len(words.dictionary)).astype(np.int32)
        )
        return word_ids.take(words.indices.to_numpy())


def _normalize_whitespace(text: bytes) -> bytes:
    """Strip leading whitespace and follow every word with exactly one space."""
    text = (text.translate(_WHITESPACE_TO_SPACE) + b" ").lstrip()
    while len(collapsed := text.replace(b"  ", b" ")) < len(text):
        text = collapsed
    return text


def remove_repeats(
    documents: DataFrame,
    *,
    length: int = 400,
    words: int | None = None,
    cut_words: bool = True,
    keep: Sequence[str] = ID_COLUMNS,
    shard_bytes: int = 2 << 20,
    crowd: int = 256,
) -> DataFrame:
    """Remove from `(doc_id, text)` every substring of `length` bytes that occurs more than once in the corpus.

    If `words` is set, also remove every repeated sequence of that many words, from its first word to its last,
    regardless of its byte length or the whitespace between words. Both rules are evaluated on the original input.
    With `cut_words=False`, repeated word sequences are reported but not removed: a final `passages` column lists the
    maximal input ranges they cover, in the same format as `spans`, and the other columns are as if `words` were unset.

    Every occurrence is removed, including repeats within one document. Occurrences may overlap but never cross
    document boundaries. Returns one row per input row, with the `keep` columns and `n_bytes`, `n_removed`, `spans`
    (the maximal removed ranges, as zero-based, end-exclusive byte offsets), `kept_bytes`, and `text` (`kept_bytes`
    decoded, dropping partial UTF-8 characters). `shard_bytes` and `crowd` (the maximum number of segments per anchor
    in a shard) are tuning parameters and never affect the result.

    Null text is treated as empty, and text too short to contain a repeat is unchanged. Duplicate rows count as
    repeats of each other; ids are not considered. Other columns are ignored unless listed in `keep`, and empty input
    returns no rows.
    """
    if length < 1:
        raise ValueError("length must be positive")
    if words is not None and words < 1:
        raise ValueError("words must be positive")
    if words is None and not cut_words:
        raise ValueError("cut_words=False needs words")
    texts = documents.select(
        pack_passthrough(keep), row_key().alias("owner"), text_bytes().alias("data")
    )
    spans = _find_repeats(texts, _WindowConfig(length), shard_bytes, crowd)
    if words is not None:
        passages = _find_repeats(
            texts, _WindowConfig(words, of_words=True), shard_bytes, crowd
        ).toDF("owner", "passages")
        spans = materialize(spans.join(passages, "owner", "full"))

    schema = f"n_bytes bigint, n_removed bigint, spans {_SPANS_TYPE}, kept_bytes binary, text string"
    remove_fn, schema = (
        (_remove_spans, schema)
        if cut_words
        else (_remove_spans_and_mark_passages, f"{schema}, passages {_SPANS_TYPE}")
    )
    texts_with_spans = attach(texts, spans, "owner")
    input_cols = map(F.col, ["data", *spans.drop("owner").columns])
    return unpack_passthrough(
        map_rows(
            texts_with_spans,
            [PASSTHROUGH_COL],
            partial(_remove_spans_batch, remove_fn),
            schema,
            *input_cols,
        ),
        keep,
    )


def _find_repeats(
    texts: DataFrame, window: _WindowConfig, shard_bytes: int, crowd: int
) -> DataFrame:
    """Return `(owner, spans)` for each text `(owner, data)` that contains a repeat. Spans may overlap."""
    eligible_texts = texts.filter(F.length("data") >= window.length)
    strings = eligible_texts.select(
        "owner", "data", F.lit(1).cast("bigint").alias("copies")
    )
    anchor_lengths = sorted(
        {max(1, round(ratio * window.length)) for ratio in _ANCHOR_LENGTH_RATIOS}
    )
    agg_exprs = [F.collect_set(F.struct("start", "stop")).alias("spans")]
    return _find_repeated_spans(
        strings, window, anchor_lengths, shard_bytes, crowd, agg_exprs
    )


def _find_repeated_spans(
    strings: DataFrame,
    window: _WindowConfig,
    anchor_lengths: list[int],
    shard_bytes: int,
    crowd: int,
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Return `owner` and the `agg_exprs` columns for each string `(owner, data, copies)` that contains a repeat.

    `agg_exprs` aggregate the `start` and `stop` of the string's repeated spans, which may overlap.
    """
    spark = strings.sparkSession
    anchor_length, *remaining_lengths = anchor_lengths

    def find_spans() -> DataFrame:
        candidates = materialize_step(
            spark, partial(_find_candidate_segments, strings, window, anchor_length)
        )
        segments = materialize(_deduplicate_segments(strings, candidates, window))
        skewed_anchors = materialize(
            segments.groupBy("anchor")
            .count()
            .filter(F.col("count") > crowd)
            .select("anchor")
        )
        if remaining_lengths and not skewed_anchors.isEmpty():
            skewed_segments = join_dimension(
                segments, skewed_anchors, "anchor", "left_semi"
            ).selectExpr("digest AS owner", "data", "copies")
            spans = _search_shards(
                join_dimension(segments, skewed_anchors, "anchor", "left_anti"),
                window,
                shard_bytes,
            )
            merge_exprs = [F.min("start").alias("start"), F.max("stop").alias("stop")]
            spans = spans.union(
                _find_repeated_spans(
                    skewed_segments,
                    window,
                    remaining_lengths,
                    shard_bytes,
                    crowd,
                    merge_exprs,
                )
            )
        else:
            spans = _search_shards(segments, window, shard_bytes)

        span_cols = (
            (F.col("offset") + F.col(name)).alias(name) for name in ("start", "stop")
        )
        return (
            join_dimension(candidates, spans, "digest")
            .select("owner", *span_cols)
            .groupBy("owner")
            .agg(*agg_exprs)
        )

    return materialize_step(spark, find_spans)


def _find_candidate_segments(
    strings: DataFrame, window: _WindowConfig, anchor_length: int
) -> DataFrame:
    """Return the locations of the segments whose anchor occurs more than once."""

    def split_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches, "data"):
            texts = _ConcatenatedTexts(batch["data"].to_pylist(), window)
            starts, sizes, anchors, recurs = _split_into_segments(
                texts.units(), window.length, anchor_length, texts.bounds
            ).T
            text_idx = np.searchsorted(texts.bounds, starts, "right") - 1
            digests = list(map(xxh3_128_digest, texts.excerpts(starts, sizes)))
            owners = batch["owner"].take(text_idx)
            copies = batch["copies"].take(text_idx)
            yield owners, starts - texts.bounds[
                text_idx
            ], sizes, anchors, digests, copies, recurs > 0

    schema = "owner binary, offset int, size int, anchor bigint, digest binary, copies bigint, recurs boolean"
    locations = materialize(map_batches(strings, split_texts, schema))
    anchors = locations.groupBy("anchor").agg(
        ((F.sum("copies") > 1) | F.bool_or("recurs")).alias("shared")
    )
    return join_dimension(
        locations.drop("recurs"),
        materialize(anchors.filter("shared").select("anchor")),
        "anchor",
        "left_semi",
    )


def _doubling_steps(current_width: int, target_width: int) -> Iterator[int]:
    """Yield the shifts that grow a sliding-window aggregate from `current_width` to `target_width` by doubling."""
    while current_width < target_width:
        yield min(current_width, target_width - current_width)
        current_width *= 2


def _hash_substrings(block: Units, width: int) -> np.ndarray:
    """Hash every substring of `width` units."""
    if isinstance(block, bytes):
        initial_width = 8 if width >= 8 else 1
        hashes = np.ndarray(
            len(block) - initial_width + 1, f"<u{initial_width}", block, strides=(1,)
        ) * np.uint64(_ODD_MULTIPLIER)
        hashes ^= hashes >> np.uint64(32)
    else:
        initial_width, hashes = 1, block
    for step in _doubling_steps(initial_width, width):
        hashes = hashes[:-step] * np.uint64(_ODD_MULTIPLIER + 2 * step) + hashes[step:]
    return hashes


def _minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the argmin of each sliding window of `width` hashes, by upper 32 bits. Ties go to the leftmost."""
    keys = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    for step in _doubling_steps(1, width):
        keys = np.minimum(keys[:-step], keys[step:])
    return (keys & _POSITION_MASK).view(np.int64)


def _split_ranges(
    starts: np.ndarray, stops: np.ndarray, step: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into chunks of at most `step` and return their starts and stops. Empty ranges are dropped."""
    range_idx, chunk_idx = expand_ranges(
        np.zeros_like(starts), np.maximum(stops - starts + step - 1, 0) // step
    )
    chunk_starts = starts[range_idx] + chunk_idx * step
    return chunk_starts, np.minimum(chunk_starts + step, stops[range_idx])


def _split_into_segments(
    data: Units, length: int, anchor_length: int, bounds: np.ndarray | None = None
) -> np.ndarray:
    """Split the data into segments `(offset, size, anchor, recurs)` that contain every window exactly once.

    If the data holds several texts, no window crosses their `bounds`, and each text is split independently.
    `recurs` is set if the anchor was selected at several positions in the segment, as in periodic text. Such text
    would form one unbounded segment, so segments are also split at fixed intervals.
    """
    anchors_per_window = length - anchor_length + 1
    bounds = np.array([0, len(data)]) if bounds is None else bounds
    window_ranges = np.stack(
        _split_ranges(bounds[:-1], bounds[1:] - length + 1, _WINDOW_BATCH_SIZE)
    )
    segments = [np.empty((0, 4), np.int64)]
    for block in np.hsplit(
        window_ranges,
        np.flatnonzero(np.diff(window_ranges[0] // _WINDOW_BATCH_SIZE, prepend=-1)),
    )[1:]:
        base = block[0, 0]
        starts, stops = block - base
        hashes = _hash_substrings(
            data[base : base + stops[-1] + length - 1], anchor_length
        )
        anchor_positions = _minimizer_positions(hashes, anchors_per_window)
        anchors = hashes.view(np.int64).take(anchor_positions)
        split_points = np.sort(
            np.concatenate(
                [(anchors[1:] != anchors[:-1]).nonzero()[0] + 1, starts, stops]
            )
        )
        text_stops = stops[np.searchsorted(starts, split_points[:-1], "right") - 1]
        run_starts, run_stops = _split_ranges(
            split_points[:-1],
            np.minimum(split_points[1:], text_stops),
            anchors_per_window,
        )
        recurs = anchor_positions[run_starts] != anchor_positions[run_stops - 1]
        segments.append(
            np.column_stack(
                [
                    base + run_starts,
                    run_stops - run_starts + length - 1,
                    anchors[run_starts],
                    recurs,
                ]
            )
        )
    return np.concatenate(segments)


def _deduplicate_segments(
    strings: DataFrame, candidates: DataFrame, window: _WindowConfig
) -> DataFrame:
    """Return `(anchor, digest, copies, data)` per distinct candidate, reading `data` from one of its source strings."""
    distinct_segments = candidates.groupBy("anchor", "digest").agg(
        F.sum("copies").alias("copies"),
        F.min(F.struct("owner", "offset", "size")).alias("first"),
    )
    segment_ref = F.struct("anchor", "digest", "copies", "first.offset", "first.size")
    by_owner = distinct_segments.groupBy(F.col("first.owner").alias("owner"))
    segment_refs = materialize(
        by_owner.agg(F.collect_list(segment_ref).alias("wanted"))
    )

    def extract_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in slices(batches, "data"):
            anchors, digests, copies, offsets, sizes = (
                batch["wanted"].flatten().flatten()
            )
            texts = _ConcatenatedTexts(batch["data"].to_pylist(), window)
            starts = (
                np.repeat(texts.bounds[:-1], batch["wanted"].value_lengths())
                + offsets.to_numpy()
            )
            yield anchors, digests, copies, list(
                texts.excerpts(starts, sizes.to_numpy())
            )

    prefiltered = apply_bloom_filter(
        strings.select("owner", "data"), segment_refs.select("owner")
    )
    source_strings = prefiltered.dropDuplicates(["owner"]).join(segment_refs, "owner")
    return map_batches(
        source_strings,
        extract_segments,
        "anchor bigint, digest binary, copies bigint, data binary",
    )


def _search_shards(
    segments: DataFrame, window: _WindowConfig, shard_bytes: int
) -> DataFrame:
    """Return `(digest, start, stop)` for each segment that contains a repeat. An anchor never spans two shards."""

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        shard, size = [], 0
        for _, group in groupby(rows, itemgetter(0)):
            for _, digest, copies, data in group:
                shard.append((digest, copies, data))
                size += len(data)
            if size >= shard_bytes:
                yield _search_shard(*rows_to_columns(shard), window)
                shard, size = [], 0
        if shard:
            yield _search_shard(*rows_to_columns(shard), window)

    partitioned = (
        segments.select("anchor", "digest", "copies", "data")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
    )
    return materialize(
        map_batches(partitioned, search_partition, "digest binary, start int, stop int")
    )


def _search_shard(
    digests: Sequence[bytes],
    copies: Sequence[int],
    segments: Sequence[bytes],
    window: _WindowConfig,
) -> Columns:
    """Return `(digest, start, stop)` for each segment in the shard that contains a repeat.

    Suffixes that start with the same window are adjacent in the suffix array, so copies are summed over each such run.
    """
    length = window.length
    texts = _ConcatenatedTexts(segments, window)
    data = texts.symbols()
    order = suffix_array(data)
    run_starts = np.flatnonzero((permuted_lcp_array(data, order) < length)[order])

    # Windows that cross a segment boundary get weight 0. Copies are capped at 2, which is enough to detect a repeat.
    sizes = np.diff(texts.bounds)
    weight_run_lengths = np.column_stack(
        [sizes - length + 1, np.full_like(sizes, length - 1)]
    ).ravel()
    weights = np.repeat(
        np.outer(np.minimum(copies, 2), [1, 0]).astype(np.int8).ravel(),
        weight_run_lengths,
    )
    occurrences = np.add.reduceat(weights[order], run_starts, dtype=np.int32)
    is_repeated = np.empty(len(data), bool)
    is_repeated[order] = np.repeat(
        occurrences > 1, np.diff(run_starts, append=len(data))
    )
    is_repeated &= weights > 0

    spans, flags = [], is_repeated.tobytes()
    for digest, (begin, end) in zip(digests, pairwise(texts.bounds.tolist())):
        if (first := flags.find(1, begin, end)) >= 0:
            spans.append(
                (digest, first - begin, flags.rfind(1, begin, end) - begin + length)
            )
    return rows_to_columns(spans)


def _word_spans_to_byte_ranges(
    data: bytes, passages: list[dict[str, int]]
) -> list[tuple[int, int]]:
    """Convert spans from word offsets to byte offsets in `data`."""
    in_word = np.frombuffer((b" " + data + b" ").translate(_WORD_BYTE_TABLE), bool)
    starts, stops = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    return [
        (starts.item(passage["start"]), stops.item(passage["stop"] - 1))
        for passage in passages
    ]


def _merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges and return them sorted."""
    merged: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(stop, merged[-1][1])
        else:
            merged.append((start, stop))
    return merged


def _remove_spans(
    data: bytes,
    spans: list[dict[str, int]] | None,
    passages: list[dict[str, int]] | None = None,
) -> tuple:
    ranges = [(span["start"], span["stop"]) for span in spans or ()]
    if passages:
        ranges += _word_spans_to_byte_ranges(data, passages)
    merged = _merged(ranges)
    chunks = [
        data[left[1] : right[0]]
        for left, right in pairwise([(0, 0), *merged, (len(data), len(data))])
    ]
    kept_bytes = b"".join(chunks)
    return (
        len(data),
        len(data) - len(kept_bytes),
        merged,
        kept_bytes,
        "".join(chunk.decode(errors="ignore") for chunk in chunks),
    )


def _remove_spans_and_mark_passages(
    data: bytes,
    spans: list[dict[str, int]] | None,
    passages: list[dict[str, int]] | None,
) -> tuple:
    return *_remove_spans(data, spans), (
        _merged(_word_spans_to_byte_ranges(data, passages)) if passages else []
    )


def _remove_spans_batch(cut: Callable[..., tuple], *columns: pa.Array) -> Columns:
    return rows_to_columns(map(cut, *(column.to_pylist() for column in columns)))
