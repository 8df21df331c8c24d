"""Test the trie encoder against naive BPE merging, and full-text encoding against the `tokenizers` library."""

from __future__ import annotations

import json
import os
import random
from itertools import pairwise, product
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from tallymill.llm import bpe, queries
from tallymill.llm.bpe_trie import TrieEncoder
from tests.llm.brute_force import sha256
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, sort_rows
from tests.tables import get_physical_plan, read_rows, collect_sorted_rows


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def apply_merges_naively(
    symbols: list[str], merges: list[tuple[str, str]]
) -> list[str]:
    while candidates := [
        (merges.index(pair), i)
        for i, pair in enumerate(pairwise(symbols))
        if pair in merges
    ]:
        i = min(candidates)[1]
        symbols[i : i + 2] = [symbols[i] + symbols[i + 1]]
    return symbols


@pytest.mark.parametrize("word_end", ["", "$"])
@pytest.mark.parametrize("seed", range(10))
def test_trie_encoder_matches_naive_bpe_with_random_merges(seed, word_end):
    rng = random.Random(seed)
    tokens = list(dict.fromkeys(["a", "b", f"a{word_end}", f"b{word_end}"]))
    merges = []
    while len(merges) < 25:
        left, right = (min(rng.sample(tokens, 2), key=len) for _ in range(2))
        if "$" not in left and left + right not in tokens:
            merges.append((left, right))
            tokens.append(left + right)
    words = [
        "".join(letters)
        for size in range(1, 10)
        for letters in product("ab", repeat=size)
    ]
    encoder = TrieEncoder(
        {token: token_id for token_id, token in enumerate(tokens)}, merges, word_end
    )
    actual = {
        word: [tokens[token_id] for token_id in ids]
        for word, ids in encoder.encode(words * 2)
    }
    assert actual == {
        word: apply_merges_naively([*word[:-1], word[-1] + word_end], merges)
        for word in words
    }


# Synthetic inputs: special tokens, unusual Unicode, and words longer than the recursion limit.
EDGE_CASE_TEXTS = [
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "It's I'LL 'sup don’t ''s 12345 ½ x²",
    "ΟΔΟΣ İstanbul ǅ ẞ e\u0301 \u0301e 한 \u1112\u1161\u11ab \u212b \u2000 \u180e \ufeff",
    "  two  spaces \n\n and \t tabs  ",
    "a" * 5001 + " " + "ab" * 3000 + "!" * 777,
]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_reference_tokenizer_on_edge_cases(spark, name):
    rng = random.Random(0)
    alphabet = [
        *" \n'sA1." * 2000,
        *map(chr, range(0x3100)),
        *map(chr, range(0x1F600, 0x1F650)),
    ]
    random_texts = ["".join(rng.choices(alphabet, k=60)) for _ in range(300)]
    rows = [*EDGE_CASE_ROWS, *enumerate(EDGE_CASE_TEXTS + random_texts, 20)]
    tokenizer = bpe.load_tokenizer(spark, tokenizer_path(name))
    reference = Tokenizer.from_file(tokenizer_path(name))

    actual = collect_sorted_rows(
        bpe.decode(
            bpe.encode(make_documents_df(spark, rows), tokenizer),
            tokenizer,
            keep=["doc_id", "ids"],
        )
    )
    expected = [
        (doc_id, reference.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert actual == sort_rows(
        (doc_id, ids, reference.decode(ids, skip_special_tokens=False))
        for doc_id, ids in expected
    )
    if reference.decoder is not None:
        assert sorted(row[2] for row in actual) == sorted(
            text or "" for _, text in rows
        )


def test_encodes_partition_with_only_blank_texts(spark):
    blank_df = make_documents_df(spark, EDGE_CASE_ROWS[:3]).coalesce(1)
    assert collect_sorted_rows(
        bpe.encode(blank_df, bpe.load_tokenizer(spark, tokenizer_path()))
    ) == [(1, []), (2, []), (3, [])]


def test_decode_skips_null_and_unknown_ids(spark):
    encoded = spark.sql(
        "VALUES (1, NULL), (2, array(-1, 320, NULL, 99999, 49407)), (3, array(0)) AS t(doc_id, ids)"
    )
    decoded = bpe.decode(
        encoded.coalesce(1), bpe.load_tokenizer(spark, tokenizer_path())
    )
    assert collect_sorted_rows(decoded) == [
        (1, ""),
        (2, "a</w> <|endoftext|>"),
        (3, "!"),
    ]


def test_empty_input_returns_no_rows(spark):
    tokenizer = bpe.load_tokenizer(spark, tokenizer_path())
    assert bpe.decode(
        bpe.encode(make_documents_df(spark, []), tokenizer), tokenizer
    ).isEmpty()


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(Path(tokenizer_path()).read_text("utf-8"))
    config["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        bpe.load_tokenizer(spark, str(tmp_path / "random.json"))


def test_token_digests_query_matches_reference_without_shuffle(spark, sample_data):
    rows = read_rows(sample_data, "documents")
    reference = Tokenizer.from_file(tokenizer_path())
    encoded = [
        (row["doc_id"], reference.encode(row["text"], add_special_tokens=False).ids)
        for row in rows
    ]
    result = queries.token_digests(spark, sample_data)
    assert "Exchange" not in get_physical_plan(result)
    assert collect_sorted_rows(result) == sorted(
        (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(reference.decode(ids, skip_special_tokens=False)),
        )
        for doc_id, ids in encoded
    )
