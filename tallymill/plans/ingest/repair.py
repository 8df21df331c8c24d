"""Repair title lines that have too many fields because of unquoted commas.

Commas can occur in the title name and the secondary genres. Both fields can be reconstructed because the
content type lies between them and has only a few valid values, and the last six fields never contain commas.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.parsing import (
    integer,
    is_any_of,
    is_blank,
    iso_date,
    small_integer,
    trim,
)
from tallymill.operators.filters import with_pushdown_barrier
from tallymill.sinks.text import write_tsv
from tallymill.sources.layouts import TITLES
from tallymill.sources.lines import read_lines
from tallymill.sources.records import REJECT_COLUMNS, with_fields
from tallymill.sources.schemas import CONTENT_TYPES
from tallymill.storage.files import join

UNREPAIRED_FOLDER = "_unrepaired"

_TRAILING_COLUMNS = list(TITLES.columns)[TITLES.index("runtime_minutes") :]
_FIELDS_BEFORE_TYPE = TITLES.index("content_type")
_FIELDS_AFTER_TYPE = len(TITLES.columns) - _FIELDS_BEFORE_TYPE - 1


def _get_trailing_field(column: str) -> Column:
    return F.element_at("fields", TITLES.index(column) - len(TITLES.columns))


def _rejoin_fields(start: Column, stop: Column) -> Column:
    """Join the fields from index `start` (inclusive) to `stop` (exclusive) with commas."""
    return F.array_join(F.slice("fields", start + 1, stop - start), ",")


def diagnose_lines(lines: DataFrame) -> DataFrame:
    """Return title lines with too many fields, adding the content type index and a `reason` if unrepairable."""
    extra_field_lines = with_fields(lines, TITLES.feed).filter(
        F.size("fields") > len(TITLES.columns)
    )

    def index_if_content_type(value: Column, index: Column) -> Column:
        is_valid_position = index.between(
            _FIELDS_BEFORE_TYPE, F.size("fields") - _FIELDS_AFTER_TYPE - 1
        )
        return F.when(is_valid_position & is_any_of(value, *CONTENT_TYPES), index)

    added_date = _get_trailing_field("added_date")
    reason = (
        F.when(F.isnull(integer(F.get("fields", 0))), "unusable title_id")
        .when(
            ~is_blank(added_date) & F.isnull(iso_date(added_date)),
            "unusable added_date",
        )
        .when(F.isnull("type_at"), "no content type")
    )
    return with_pushdown_barrier(
        extra_field_lines,
        type_at=F.array_min(F.transform("fields", index_if_content_type)),
    ).withColumn("reason", reason)


def repair_lines(diagnosed: DataFrame) -> DataFrame:
    """Return `record_no` and the eleven trimmed string fields for each repairable line."""
    type_index = F.col("type_at")
    field_exprs = {
        "title_id": F.get("fields", 0),
        "title_name": _rejoin_fields(F.lit(1), type_index),
        "content_type": F.get("fields", type_index),
        "main_genre": F.get("fields", type_index + 1),
        "secondary_genres": _rejoin_fields(
            type_index + 2, F.size("fields") - len(_TRAILING_COLUMNS)
        ),
        **{column: _get_trailing_field(column) for column in _TRAILING_COLUMNS},
    }
    return diagnosed.filter(F.isnull("reason")).select(
        "record_no", *(trim(expr).alias(column) for column, expr in field_exprs.items())
    )


def _read_diagnosed_lines(spark: SparkSession, source: str) -> DataFrame:
    return diagnose_lines(
        read_lines(
            spark, source, TITLES.feed.table, kind=TITLES.file_prefix, numbered=True
        )
    )


def repair_title_lines(spark: SparkSession, source: str) -> DataFrame:
    """Recover the catalogue records that other jobs drop because of unquoted commas."""
    return repair_lines(_read_diagnosed_lines(spark, source)).select(
        "record_no",
        integer("title_id").alias("title_id"),
        "title_name",
        "content_type",
        "main_genre",
        "secondary_genres",
        small_integer("runtime_minutes").alias("runtime_minutes"),
    )


def write_repair_title_lines(spark: SparkSession, source: str, target: str) -> None:
    """Write the repaired title lines as quoted CSV, and the unrepairable lines to `_unrepaired`."""
    diagnosed = _read_diagnosed_lines(spark, source)
    repair_lines(diagnosed).orderBy("record_no").drop("record_no").write.csv(
        str(target), quoteAll=True, escape='"'
    )
    write_tsv(
        diagnosed.filter(F.isnotnull("reason")),
        join(target, UNREPAIRED_FOLDER),
        *REJECT_COLUMNS,
    )
