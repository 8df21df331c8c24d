"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# ASCII whitespace, used as the word delimiter throughout this package.
WHITE_SPACE = " \t\n\x0b\x0c\r"
ID_COLUMNS = ("doc_id",)
PASSTHROUGH_COL = "_carried"


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, so that dots are not parsed as nested field access."""
    return F.col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(quoted_col(name).cast("string"), F.lit(""))


def text_bytes(name: str = "text") -> Column:
    return text_or_empty(name).cast("binary")


def remove_whitespace(text: Column) -> Column:
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITE_SPACE, text)


def row_key() -> Column:
    """Build a binary row key from the text hash and the id, so that ids may be null or duplicated."""
    text_hash = F.unhex(F.lpad(F.hex(F.xxhash64(text_bytes())), 16, "0"))
    return F.concat(text_hash, text_bytes("doc_id"))


def content_key(columns: Sequence[str]) -> Column:
    """Build a SHA-256 key that matches only for rows equal in all `columns`. Null and empty values hash differently."""
    digests = F.array(
        *(F.sha2(quoted_col(name).cast("string"), 256) for name in columns)
    )
    return F.unhex(F.sha2(F.array_join(digests, ",", "null"), 256))


def pack_passthrough(keep: Sequence[str]) -> Column:
    """Pack the passthrough columns into one struct to avoid name collisions with an operator's own columns."""
    return F.struct(
        *(quoted_col(name).alias(f"c{i}") for i, name in enumerate(keep))
    ).alias(PASSTHROUGH_COL)


def unpack_passthrough(df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Reverse `pack_passthrough`. Passthrough columns come first, omitting any replaced by a result column."""
    result_cols = [name for name in df.columns if name != PASSTHROUGH_COL]
    keep_cols = [
        F.col(PASSTHROUGH_COL)[f"c{i}"].alias(name)
        for i, name in enumerate(keep)
        if name.lower() not in result_cols
    ]
    return df.select(*keep_cols, *result_cols)
