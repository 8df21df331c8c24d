"""Vectorized tokenization and token hashing for the classifiers.

A token is a run of ASCII letters, digits and non-ASCII characters, or any other single non-whitespace character.
Latin-1 letters are lowercased. Text in scripts that do not use spaces should be word-segmented beforehand.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallymill.llm.arrays import expand_ranges, splitmix64

_SPACE, _SIGN, _LETTER = range(3)
_BYTE_CLASS_TABLE = bytes(
    (
        _LETTER
        if byte > 0x7F or bytes([byte]).isalnum()
        else _SPACE if bytes([byte]).isspace() else _SIGN
    )
    for byte in range(256)
)
_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Tokens:
    """The tokens of a batch of texts, in order. Text `i` has the tokens in the range `bounds[i]:bounds[i + 1]`."""

    def __init__(self, texts: Sequence[bytes]) -> None:
        joined = bytearray(b" ").join([b"", *texts, b" " * 8]).lower()
        data = np.frombuffer(joined, np.uint8)
        byte_classes = np.frombuffer(joined.translate(_BYTE_CLASS_TABLE), np.uint8)
        accented_idx = np.flatnonzero(data == 0xC3) + 1
        data[accented_idx[data[accented_idx] < 0x9F]] |= 0x20

        is_boundary = (byte_classes[1:] != _LETTER) | (byte_classes[:-1] != _LETTER)
        self._starts = np.flatnonzero(is_boundary & (byte_classes[1:] != _SPACE)) + 1
        self._text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self._words = np.ndarray(len(joined) - 7, "<u8", joined, strides=(1,))
        self.sizes = (
            np.flatnonzero(is_boundary & (byte_classes[:-1] != _SPACE))
            + 1
            - self._starts
        )
        self.is_word = byte_classes[self._starts] == _LETTER
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.owners = np.repeat(np.arange(len(texts)), np.diff(self.bounds))
        self.hashes = self._hash_tokens()

    def _hash_tokens(self) -> np.ndarray:
        """Hash each token as the position-weighted sum of the hashes of its 8-byte chunks."""
        hashes = splitmix64(
            self._words[self._starts] & _BYTE_MASKS[np.minimum(self.sizes, 8)]
        )
        token_idx, chunk_idx = expand_ranges(
            np.ones_like(self.sizes), (self.sizes + 7) // 8
        )
        masks = _BYTE_MASKS[np.minimum(self.sizes[token_idx] - 8 * chunk_idx, 8)]
        tail_hashes = splitmix64(
            self._words[self._starts[token_idx] + 8 * chunk_idx] & masks
        )
        np.add.at(hashes, token_idx, tail_hashes * (2 * chunk_idx + 1).view(np.uint64))
        return hashes

    def stems(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of tokens with at least `prefix_length` bytes, which may be up to 8."""
        token_idx = np.flatnonzero(self.sizes >= prefix_length)
        return token_idx, splitmix64(
            ~(self._words[self._starts[token_idx]] & _BYTE_MASKS[prefix_length])
        )

    def byte_range(self, first: int, last: int) -> tuple[int, int]:
        """Return the start and end byte offsets of tokens `first` through `last`, relative to their text."""
        text_start = self._text_starts[self.owners[first]]
        return int(self._starts[first] - text_start), int(
            self._starts[last] + self.sizes[last] - text_start
        )
