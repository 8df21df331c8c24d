"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.tables import make_df

_SYLLABLES = "ka lo mi nu ré sa to vi ze ba du fe".split()
_STOP_WORDS = "the of and to in".split()

# Output and intermediate column names used by the operators, plus some names that need special handling.
CLASHING_COLUMNS = (
    "_carried anchor c0 cell chunks cluster content copy count data ends fingerprint first hash host ids input0 kept "
    "label length n_tokens n_words node own owner recipe rendered row Score shard size spans turns a.b"
).split()


def generate_text(seed: int, num_words: int = 80) -> str:
    rng = random.Random(seed)

    def generate_word() -> str:
        stem = (
            rng.choice(_STOP_WORDS)
            if rng.random() < 0.3
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        return stem + rng.choices(["", ",", "."], [12, 1, 1])[0]

    return " ".join(generate_word() for _ in range(num_words))


# Exceeds every block and slice size used by the operators.
LONG_TEXT = generate_text(9001, 100_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "One"),
    (5, "É\u00a0e\u0301 🎬 漢字\x00 \x1c\x85 end\u2028"),
    (6, generate_text(6)),
    (6, generate_text(6)),
    (7, generate_text(7)),
    (7, generate_text(8)),
    (None, generate_text(9)),
    (None, None),
    (-(2**63), generate_text(10)),
    (2**63 - 1, LONG_TEXT),
]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CLASHING_COLUMNS
            if name not in df.columns
        ),
    )


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from `(doc_id, text)` rows, with extra columns to expose name collisions."""
    return with_clashing_columns(make_df(spark, rows, doc_id="bigint", text="string"))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in the same order as `collect_sorted_rows`, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
