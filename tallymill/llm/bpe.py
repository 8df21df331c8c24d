"""Encode and decode text using a byte-level BPE tokenizer file in the `tokenizers` library format.

The library only handles normalization and pre-tokenization, as configured in the file; `TrieEncoder` applies the
merges. Texts are never shuffled. Each task splits a large slice of its texts on spaces and encodes each distinct word
in the slice once.
"""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from functools import cached_property
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallymill.llm.batches import Columns, map_rows
from tallymill.llm.bpe_trie import TrieEncoder
from tallymill.llm.columns import ID_COLUMNS, text_bytes
from tallymill.storage.files import FileSystem

_MAX_FILE_BYTES = 64 << 20
# Larger slices contain more repeated words and prefixes, so more encoding work is reused.
_SLICE_BYTES = 32 << 20
_PRETOKENS_PER_TRIE = 2048
# A space between two visible ASCII characters starts a word, even for tokenizers that encode whitespace.
_WORD_START_PATTERN = re.compile(rb"(?<=[!-~])(?= [!-~])")
# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


def load_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Read and validate a tokenizer JSON file (at most 64 MiB), then broadcast it to the executors."""
    fs = FileSystem(spark)
    if fs.size(path) > _MAX_FILE_BYTES:
        raise ValueError(f"{path} is too large for a tokenizer")
    tokenizer_json = fs.read_text(path)
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    last_step = pre_tokenizer.get("pretokenizers", [pre_tokenizer])[-1]
    if model["type"] != "BPE" or last_step.get("type") != "ByteLevel":
        raise ValueError(f"{path} is not a byte-level BPE tokenizer")

    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for component in [last_step, *config["added_tokens"]]:
        unsupported += filter(
            component.get,
            ("add_prefix_space", "single_word", "lstrip", "rstrip", "normalized"),
        )
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(config["decoder"]["type"])
    if unsupported:
        raise ValueError(f"{path} uses unsupported options: {', '.join(unsupported)}")
    return spark.sparkContext.broadcast(tokenizer_json)


def _split_on_whitespace(texts: pa.Array) -> pa.ListArray:
    return pc.ascii_split_whitespace(texts.view(pa.string())).view(
        pa.list_(pa.binary())
    )


def _split_before_words(texts: pa.Array) -> pa.ListArray:
    return pa.concat_arrays(
        [pa.array([_WORD_START_PATTERN.split(text.as_py())]) for text in texts]
    )


def _deduplicate_pretokens(
    pretokens: pa.ListArray,
) -> tuple[pa.Array, np.ndarray, list[int]]:
    """Return the alphabetically sorted distinct pre-tokens, each occurrence's index into them, and the text offsets."""
    dict_encoded = pretokens.flatten().dictionary_encode()
    order = pc.sort_indices(
        pc.ascii_lower(dict_encoded.dictionary.view(pa.string()))
    ).to_numpy()
    indices = np.argsort(order).astype(np.int32)[dict_encoded.indices.to_numpy()]
    return dict_encoded.dictionary.take(order), indices, pretokens.offsets.to_pylist()


class _Encoder:
    """Per-task encoder. It is serialized without its lookup tables and builds them lazily on first use."""

    def __init__(self, tokenizer: Broadcast[str]) -> None:
        self._tokenizer = tokenizer
        self._trie: TrieEncoder | None = None

    def _load(self) -> None:
        config = json.loads(self._tokenizer.value)
        model = config["model"]
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._trie = TrieEncoder(
            model["vocab"], merges, model.get("end_of_word_suffix") or ""
        )
        self._special = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special, key=len, reverse=True)
        self._around_special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        ).split

        preprocessor_config = config | {
            "model": {"type": "BPE", "vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(json.dumps(preprocessor_config))
        self._normalize = (
            preprocessor.normalizer.normalize_str
            if preprocessor.normalizer is not None
            else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._cut = _split_before_words if self._split(" ") else _split_on_whitespace

    def __call__(self, texts: pa.Array) -> Columns:
        if self._trie is None:
            self._load()
        pretokens, indices, offsets = _deduplicate_pretokens(self._cut(texts))
        # One trie per alphabetical range keeps each trie small while sharing nearly as many prefixes as a single trie.
        batches = (
            pretokens.slice(offset, _PRETOKENS_PER_TRIE)
            for offset in range(0, len(pretokens) + 1, _PRETOKENS_PER_TRIE)
        )
        encoded = pa.concat_arrays(
            [self._encode_pieces(batch.to_pylist()) for batch in batches]
        )
        return [
            [
                encoded.take(indices[start:stop]).flatten().to_numpy()
                for start, stop in pairwise(offsets)
            ]
        ]

    def _encode_pieces(self, pretokens: Sequence[bytes]) -> pa.ListArray:
        """Return the token ids of each pre-token."""
        unit_lists = [
            self._units(pretoken.decode(errors="replace")) for pretoken in pretokens
        ]
        ids = {token_id: [token_id] for token_id in self._special.values()}
        ids.update(
            self._trie.encode(set(chain.from_iterable(unit_lists)).difference(ids))
        )
        return pa.array(
            [
                [token_id for unit in units for token_id in ids[unit]]
                for units in unit_lists
            ],
            pa.list_(pa.int32()),
        )

    def _units(self, pretoken: str) -> list[str | int]:
        """Split a pre-token into words (in the vocabulary's alphabet) and the ids of any special tokens between them."""
        units: list[str | int] = []
        for part in self._around_special(pretoken):
            if part in self._special:
                units.append(self._special[part])
            else:
                units += [word for word, _ in self._split(self._normalize(part))]
        return units


class _Decoder:
    """Per-task decoder."""

    def __init__(self, tokenizer: Broadcast[str]) -> None:
        self._tokenizer = tokenizer

    @cached_property
    def _spellings(self) -> tuple[pa.Array, bytes]:
        """The id-to-bytes lookup table and the token separator. Unused ids, including the last entry, are null."""
        config = json.loads(self._tokenizer.value)
        vocabulary = config["model"]["vocab"]
        if config["decoder"]:
            unicode_to_byte = dict(
                enumerate(sorted(set(range(256)).difference(_VISIBLE_BYTES)), start=256)
            )
            id_to_bytes = {
                token_id: text.translate(unicode_to_byte).encode("latin-1")
                for text, token_id in vocabulary.items()
            }
        else:
            id_to_bytes = {
                token_id: text.encode() for text, token_id in vocabulary.items()
            }
        id_to_bytes |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        table = pa.array(map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary())
        return table, b"" if config["decoder"] else b" "

    def __call__(self, ids: pa.ListArray) -> Columns:
        table, separator = self._spellings
        unsigned_ids = ids.flatten().fill_null(-1).to_numpy().view(np.uint32)
        tokens = table.take(np.minimum(unsigned_ids, len(table) - 1))
        offsets = ids.offsets.to_numpy() - ids.offsets[0].as_py()
        offsets -= np.searchsorted(
            pc.indices_nonzero(tokens.is_null()).to_numpy(), offsets
        ).astype(np.int32)
        joined = pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens.drop_null()), separator
        )
        return [[text.decode(errors="replace") for text in joined.to_pylist()]]


def encode(
    documents: DataFrame, tokenizer: Broadcast[str], *, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return the `keep` columns and the token `ids` of each `text`, without adding tokens, truncating or padding.

    A special token that appears literally in a text is encoded as that token. Null and empty texts produce no ids,
    as do blank texts if the tokenizer drops whitespace. Duplicate rows and rows with null ids are encoded normally.
    Other columns are ignored unless listed in `keep`. Empty input returns no rows.
    """
    return map_rows(
        documents,
        keep,
        _Encoder(tokenizer),
        "ids array<int>",
        text_bytes(),
        slice_items=_SLICE_BYTES,
    )


def decode(
    encoded: DataFrame, tokenizer: Broadcast[str], *, keep: Sequence[str] = ID_COLUMNS
) -> DataFrame:
    """Return the `keep` columns and the `text` decoded from each row's `ids`, including special tokens.

    If the tokenizer has no decoder, the raw vocabulary tokens are joined with spaces. Null and unknown ids are
    skipped, a null array decodes to an empty string, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    ids = F.coalesce(F.col("ids").cast("array<int>"), F.array())
    return map_rows(encoded, keep, _Decoder(tokenizer), "text string", ids)
