"""Convert conversations into training examples, one per assistant turn, using only DataFrame functions.

Each turn is rendered as `<|im_start|>role\\ntext<|im_end|>\\n`. To prevent marker injection, an extra backslash is
inserted wherever a text contains `<`, zero or more backslashes, then `|`. Roles are percent-encoded. Both steps are
lossless and leave ordinary text unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.llm.columns import text_or_empty
from tallymill.settings import SHUFFLE_PARTITIONS

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
ASSISTANT = "assistant"
_EXAMPLES_PER_BLOCK = 16


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(?=\\*+\|)", r"<\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(?=\\*+\|)", "<")


def _render_turn(turn: Column) -> Column:
    return F.concat(
        F.lit(TURN_START),
        F.url_encode(turn["role"]),
        F.lit("\n"),
        escape(turn["text"]),
        F.lit(TURN_END),
    )


def parse_turns(example: Column) -> Column:
    """Parse a formatted example back into the original `(role, text)` of each turn."""

    def parse_turn(turn: Column) -> Column:
        parts = F.split(F.substr(turn, F.lit(len(TURN_START) + 1)), "\n", 2)
        return F.struct(
            F.url_decode(parts[0]).alias("role"), unescape(parts[1]).alias("text")
        )

    return F.transform(
        F.array_remove(F.split(example, re.escape(TURN_END)), ""), parse_turn
    )


def trainable_text() -> Column:
    """Return the unescaped text covered by an example's loss mask."""
    return unescape(
        F.substr(
            "text", F.col("loss_start") + 1, F.col("loss_stop") - F.col("loss_start")
        )
    )


def expand_examples(turns: DataFrame, *, keep_unanswered: bool = False) -> DataFrame:
    """Expand `(conv_id, turn, role, text)` rows into one example per assistant turn: all prior turns plus the reply.

    Returns `conv_id`, `n_turns` (in the example), `text`, `trainable`, and the loss mask `[loss_start, loss_stop)` as
    zero-based code point offsets. The mask covers only the reply text. Turns after the last reply are dropped, unless
    `keep_unanswered` is set: the full conversation then becomes an extra example with an empty mask and `trainable`
    set to false.

    A conversation must fit in a single row, as must its last example. Output size is quadratic in conversation
    length, so examples are generated in blocks distributed across tasks.

    A null text or role is treated as empty, and rows with a null id form one conversation. Turns are ordered by turn
    number (nulls last), then by role and text; duplicate rows become duplicate turns. Other columns are ignored.
    Empty input returns no rows.
    """
    role = text_or_empty("role").alias("role")
    text = text_or_empty().alias("text")
    sorted_turns = F.sort_array(
        F.collect_list(F.struct(F.col("turn").isNull(), "turn", role, text))
    )
    conversations = turns.groupBy("conv_id").agg(sorted_turns.alias("turns"))

    def mark_example_end(turn: Column, index: Column) -> Column:
        is_reply = turn["role"] == ASSISTANT
        is_unanswered_end = F.lit(keep_unanswered) & (index + 1 == F.size("turns"))
        return F.when(
            is_reply | is_unanswered_end,
            F.struct((index + 1).alias("n_turns"), is_reply.alias("trainable")),
        )

    rendered = conversations.select(
        "conv_id",
        F.transform("turns", _render_turn).alias("rendered"),
        F.array_compact(F.transform("turns", mark_example_end)).alias("ends"),
    )
    examples = _split_into_blocks(rendered).select(
        "conv_id", "rendered", F.inline("ends")
    )
    formatted = examples.withColumn(
        "text", F.array_join(F.slice("rendered", 1, F.col("n_turns")), "")
    )

    stop = F.length("text") - len(TURN_END)
    last_turn = F.element_at("rendered", F.col("n_turns"))
    reply_start = (
        F.length("text") - F.length(last_turn) + len(f"{TURN_START}{ASSISTANT}\n")
    )
    start = F.when(F.col("trainable"), reply_start).otherwise(stop)
    return formatted.select(
        "conv_id",
        "n_turns",
        "text",
        "trainable",
        start.alias("loss_start"),
        stop.alias("loss_stop"),
    )


def _split_into_blocks(conversations: DataFrame) -> DataFrame:
    """Split each conversation's `ends` into blocks and repartition, keeping only the `rendered` turns a block needs."""
    num_examples = F.size("ends")
    block_starts = F.when(
        num_examples > 0, F.sequence(F.lit(1), num_examples, F.lit(_EXAMPLES_PER_BLOCK))
    )
    blocks = conversations.withColumn("first", F.explode(block_starts))
    blocks = blocks.withColumn(
        "ends", F.slice("ends", F.col("first"), _EXAMPLES_PER_BLOCK)
    )
    blocks = blocks.withColumn(
        "rendered", F.slice("rendered", 1, F.element_at("ends", -1)["n_turns"])
    )
    return blocks.repartition(
        SHUFFLE_PARTITIONS.of(conversations.sparkSession), "conv_id", "first"
    )


def audit_examples(examples: DataFrame) -> DataFrame:
    """Reconstruct each conversation from only the text and loss masks of its examples, and compute checksums.

    Returns `conv_id`, `n_turns` and `turns_sha256` (of role, newline, text, newline per turn of the longest example),
    `loss_chars` and `loss_sha256` (of all text covered by loss masks, in order) and `formatted_chars` (of all examples).
    """
    text_length = F.length("text")
    aggregated = examples.groupBy("conv_id").agg(
        F.max_by("text", text_length).alias("longest"),
        F.sort_array(
            F.collect_list(F.struct(text_length, trainable_text().alias("reply")))
        ).alias("replies"),
        F.sum(text_length).alias("formatted_chars"),
    )
    parsed = aggregated.withColumns(
        {
            "turns": parse_turns(F.col("longest")),
            "loss": F.array_join("replies.reply", ""),
        }
    )
    lines = F.transform(
        "turns",
        lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n")),
    )
    return parsed.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
