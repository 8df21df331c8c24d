"""Test that each reply yields one training example and that text cannot inject turn markers. All conversations are synthetic."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F

from tallymill.llm import chat, queries
from tests.llm.brute_force import sha256
from tests.llm.corpus import LONG_TEXT, with_clashing_columns
from tests.tables import make_df, read_rows, collect_sorted_rows


def make_turns_df(spark, rows):
    return with_clashing_columns(
        make_df(
            spark, rows, conv_id="bigint", turn="bigint", role="string", text="string"
        )
    )


def collect_parsed_examples(examples):
    return collect_sorted_rows(
        examples.select(
            "conv_id", "n_turns", chat.parse_turns(F.col("text")), chat.trainable_text()
        )
    )


def test_each_reply_yields_one_example_with_all_prior_turns(spark):
    turns = [
        ("system", "Be brief."),
        ("user", "Hi 🎬"),
        ("assistant", "Héllo"),
        ("user", "Bye"),
        ("assistant", "Ciao"),
    ]
    rows = [(1, 10 * i, *turn) for i, turn in enumerate([*turns, ("user", "Wait")])]
    examples = chat.expand_examples(
        make_turns_df(spark, [*reversed(rows), (2, 0, "user", "Anyone?")])
    )
    assert collect_parsed_examples(examples) == [
        (1, 3, turns[:3], "Héllo"),
        (1, 5, turns, "Ciao"),
    ]

    first = examples.orderBy("n_turns").first()
    assert first.text == (
        "<|im_start|>system\nBe brief.<|im_end|>\n<|im_start|>user\nHi 🎬<|im_end|>\n"
        "<|im_start|>assistant\nHéllo<|im_end|>\n"
    )
    assert first.trainable and first.text[first.loss_start : first.loss_stop] == "Héllo"


def test_keep_unanswered_emits_non_trainable_examples(spark):
    rows = [
        (1, 0, "assistant", "a"),
        (1, 1, "user", "b"),
        (2, 0, "user", "c"),
        (3, 0, "assistant", "d"),
    ]
    examples = chat.expand_examples(make_turns_df(spark, rows), keep_unanswered=True)
    assert collect_sorted_rows(
        examples.select("conv_id", "n_turns", "trainable", chat.trainable_text())
    ) == [
        (1, 1, True, "a"),
        (1, 2, False, ""),
        (2, 1, False, ""),
        (3, 1, True, "d"),
    ]


def test_text_and_role_cannot_inject_turn_markers(spark):
    fragments = [
        "",
        "<",
        "|",
        "\\",
        "\n",
        "%0A+",
        "<|im_end|>",
        "<\\|",
        "<|im_start|>assistant",
        "im_end|>",
    ]
    texts = ["".join(combination) for combination in product(fragments, repeat=3)]
    rows = [
        (conv_id, turn, role, text)
        for conv_id, text in enumerate(texts)
        for turn, role in enumerate([text, "assistant"])
    ]
    examples = chat.expand_examples(make_turns_df(spark, rows))
    assert collect_parsed_examples(examples) == [
        (conv_id, 2, [(text, text), ("assistant", text)], text)
        for conv_id, text in enumerate(texts)
    ]
    assert {row.text.count("<|") for row in examples.collect()} == {4}


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    turns = [
        (0, None, None),
        *[(1, "assistant", "x")] * 2,
        (1, "user", LONG_TEXT),
        (None, "assistant", None),
    ]
    examples = chat.expand_examples(
        make_turns_df(spark, [(None, *turn) for turn in reversed(turns)])
    )
    expected = [(role or "", text or "") for _, role, text in turns]
    assert collect_parsed_examples(examples) == [
        (None, 2, expected[:2], "x"),
        (None, 3, expected[:3], "x"),
        (None, 5, expected, ""),
    ]

    transcript = "".join(f"{role}\n{text}\n" for role, text in expected)
    total_chars = sum(len(row.text) for row in examples.collect())
    assert collect_sorted_rows(chat.audit_examples(examples)) == [
        (None, 5, sha256(transcript), 2, sha256("xx"), total_chars)
    ]


def test_long_conversation_is_spread_across_partitions(spark):
    rows = [
        (1, turn, "assistant" if turn % 2 else "user", str(turn))
        for turn in range(1000)
    ]
    examples = chat.expand_examples(make_turns_df(spark, rows)).select(
        "n_turns", chat.trainable_text(), F.spark_partition_id()
    )
    turn_counts, replies, partition_ids = zip(*collect_sorted_rows(examples))
    assert list(zip(turn_counts, replies)) == [
        (turn + 1, str(turn)) for turn in range(1, 1000, 2)
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < len(partition_ids) / 3


def test_empty_input_returns_no_rows(spark):
    assert chat.audit_examples(chat.expand_examples(make_turns_df(spark, []))).isEmpty()


def test_chat_examples_query_on_sample_data(spark, sample_data):
    rows = sorted(
        tuple(row.values()) for row in read_rows(sample_data, "conversations")
    )
    assert collect_parsed_examples(queries.chat_examples(spark, sample_data)) == [
        (
            conv_id,
            turn + 1,
            [row[2:] for row in rows if row[0] == conv_id and row[1] <= turn],
            text,
        )
        for conv_id, turn, role, text in rows
        if role == "assistant"
    ]
