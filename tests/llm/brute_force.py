"""Brute-force reference implementations of the corpus operators, sharing no code with the real ones."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import xxhash

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def find_repeated_ngrams(
    texts: list[str | None], ngram_size: int
) -> list[list[tuple[int, int]]]:
    """Return, for each text, the byte ranges of word n-grams that occur more than once in the corpus."""
    ngrams_by_text = []
    for text in texts:
        words = list(re.finditer(WORD_PATTERN.pattern.encode(), (text or "").encode()))
        windows = (
            words[i : i + ngram_size] for i in range(len(words) - ngram_size + 1)
        )
        ngrams_by_text.append(
            [
                (
                    b" ".join(word[0] for word in window),
                    window[0].start(),
                    window[-1].end(),
                )
                for window in windows
            ]
        )
    counts = Counter(ngram for ngrams in ngrams_by_text for ngram, _, _ in ngrams)
    return [
        [(start, stop) for ngram, start, stop in ngrams if counts[ngram] > 1]
        for ngrams in ngrams_by_text
    ]


def find_repeated_passages(
    texts: list[str | None], ngram_size: int
) -> list[list[tuple[int, int]]]:
    """Return, for each text, the maximal byte ranges covered by repeated word n-grams."""
    results = []
    for text, spans in zip(texts, find_repeated_ngrams(texts, ngram_size)):
        coverage_mask = bytearray(len((text or "").encode()))
        for start, stop in spans:
            coverage_mask[start:stop] = b"x" * (stop - start)
        results.append([match.span() for match in re.finditer(b"x+", coverage_mask)])
    return results


def remove_repeated_spans(
    texts: list[str | None], window_bytes: int, ngram_size: int | None = None
) -> list[tuple[bytes, list[tuple[int, int]]]]:
    """Return each text's remaining bytes and removed spans, found by counting every sliding window."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        data[i : i + window_bytes]
        for data in encoded
        for i in range(len(data) - window_bytes + 1)
    )
    results = []
    for data, spans in zip(
        encoded,
        find_repeated_ngrams(texts, ngram_size) if ngram_size else [[]] * len(texts),
    ):
        removal_mask = bytearray(len(data))
        for start, stop in spans:
            removal_mask[start:stop] = b"x" * (stop - start)
        for i in range(len(data) - window_bytes + 1):
            if counts[data[i : i + window_bytes]] > 1:
                removal_mask[i : i + window_bytes] = b"x" * window_bytes
        remaining = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (remaining, [match.span() for match in re.finditer(b"x+", removal_mask)])
        )
    return results


def simhash(text: str | None, shingle_size: int = 3) -> int:
    words = WORD_PATTERN.findall(
        re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_components(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, linking fingerprints by Hamming distance."""
    labels: dict[int, int] = {}
    for start in sorted(fingerprints):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in labels:
                labels[node] = start
                fingerprint = fingerprints[node]
                frontier += [
                    key
                    for key, other in fingerprints.items()
                    if (other ^ fingerprint).bit_count() <= max_distance
                ]
    return labels


def compute_quality_metrics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, repeated lines, and words covered by repeated trigrams."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = text.split("\n")
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    covered = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    repeated_lines = sum(
        bool(WORD_PATTERN.search(line)) and line in lines[:i]
        for i, line in enumerate(lines)
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        repeated_lines,
        len(covered),
    )


def find_maximal_segments(
    scores: list[int], offset: int = 0
) -> list[tuple[int, int, int]]:
    """Find the maximum-sum segment, preferring the shortest on ties, then recurse on both sides of it."""
    segments = [
        (start, stop)
        for stop in range(len(scores) + 1)
        for start in range(stop)
        if sum(scores[start:stop]) > 0
    ]
    if not segments:
        return []
    start, stop = max(
        segments,
        key=lambda segment: (
            sum(scores[segment[0] : segment[1]]),
            segment[0] - segment[1],
        ),
    )
    best = offset + start, offset + stop - 1, sum(scores[start:stop])
    return [
        *find_maximal_segments(scores[:start], offset),
        best,
        *find_maximal_segments(scores[stop:], offset + stop),
    ]


def pack_best_fit(pieces: list[tuple], capacity: int, max_per_source: int) -> list[int]:
    """Return the best-fit bin index for each `(size, source, cluster)` piece by scanning every bin."""
    bins: list[list[tuple]] = []
    assignments = []
    for size, source, cluster in pieces:
        candidates = [
            (free_space, bin_index)
            for bin_index, bin_pieces in enumerate(bins)
            if (free_space := capacity - sum(piece[0] for piece in bin_pieces)) >= size
            and (
                source is None
                or sum(piece[1] == source for piece in bin_pieces) < max_per_source
            )
            and (cluster is None or all(piece[2] != cluster for piece in bin_pieces))
        ]
        if not candidates:
            bins.append([])
        assignments.append(min(candidates)[1] if candidates else len(bins) - 1)
        bins[assignments[-1]].append((size, source, cluster))
    return assignments
