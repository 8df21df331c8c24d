"""Batch byte-pair encoding of words using a prefix trie.

Removing the last token from a word's encoding gives the encoding of the remaining prefix (van Antwerpen and Neubeck,
2024), so the only state needed is the last token of each prefix. It is derived from the last tokens of the shorter
prefixes, and a depth-first traversal computes it once per trie node, no matter how many words share that node.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence

_NO_TOKEN = -1
_MAX_CACHED_PAIRS = 400_000


class TrieEncoder:
    """Trie-based BPE model. As in a trained model, each merge must create a new token from symbols or earlier tokens."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        end_of_word_suffix: str = "",
    ) -> None:
        self._word_end = end_of_word_suffix
        self._stride = max(vocabulary.values()) + 1
        self._symbols = dict(vocabulary)
        self._merged: dict[int, int] = {}
        self._ranks = [-1] * self._stride
        self._lengths = [1] * self._stride
        self._right_parts = [_NO_TOKEN] * self._stride
        self._joins: dict[int, int] = {}

        seen_tokens: set[int] = set()
        for rank, pair in enumerate(merges):
            left, right, token = (vocabulary[text] for text in (*pair, "".join(pair)))
            if token in seen_tokens:
                raise ValueError(
                    f"merge {rank} makes a token that an earlier merge has made or used"
                )
            seen_tokens.update((left, right, token))
            del self._symbols["".join(pair)]
            self._merged[left * self._stride + right] = token
            self._ranks[token], self._right_parts[token] = rank, right
            self._lengths[token] = self._lengths[left] + self._lengths[right]

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each distinct word with its token ids. Words must be non-empty and contain only the model's symbols."""
        if len(self._joins) > _MAX_CACHED_PAIRS:
            self._joins.clear()
        symbols = self._symbols
        lengths = self._lengths
        merge_cache = self._joins
        stride = self._stride
        # last_tokens[d] is the last token of the length-d prefix on the path to the current node.
        last_tokens = [_NO_TOKEN]
        stack = [(0, *branch) for branch in self._trie(words).items()]
        while stack:
            depth, symbol, child = stack.pop()
            if symbol is None:
                ids = []
                while depth:
                    ids.append(last_tokens[depth])
                    depth -= lengths[ids[-1]]
                yield child, ids[::-1]
                continue

            token, start = symbols[symbol], depth
            while start:
                merged = merge_cache.get(last_tokens[start] * stride + token)
                if merged is None:
                    merged = self._join(last_tokens[start], token)
                if merged == _NO_TOKEN:
                    break
                token, start = merged, depth + 1 - lengths[merged]
            depth += 1
            last_tokens[depth:] = (token,)
            for branch in child.items():
                stack.append((depth, *branch))

    def _trie(self, words: Iterable[str]) -> dict:
        """Build nested dicts keyed by symbol. The last symbol gets the end-of-word suffix, and `None` maps to the word."""
        root: dict = {}
        for word in words:
            node = root
            for symbol in word[:-1]:
                node = node.get(symbol) or node.setdefault(symbol, {})
            node.setdefault(word[-1] + self._word_end, {})[None] = word
        return root

    def _join(self, prev_token: int, token: int) -> int:
        """Return what `token` merges into after a prefix whose own encoding ends in `prev_token`, or `_NO_TOKEN`.

        As merges are applied to that prefix, it ends in successively longer right parts of `prev_token`. `token` merges
        with the shortest part for which that merge is ranked ahead of the merge that would otherwise consume the part.
        """
        merged = _NO_TOKEN
        suffix = prev_token
        rank_limit = len(self._merged)
        while suffix != _NO_TOKEN:
            candidate = self._merged.get(suffix * self._stride + token)
            if candidate is not None and self._ranks[candidate] < rank_limit:
                merged = candidate
            suffix, rank_limit = self._right_parts[suffix], self._ranks[suffix]
        self._joins[prev_token * self._stride + token] = merged
        return merged
