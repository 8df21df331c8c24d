"""Sort the retail records by one field, compared as a string, in descending byte order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.parsing import trim
from tallymill.operators.ordering import with_row_number
from tallymill.sinks.text import write_tsv
from tallymill.sources.layouts import SALES
from tallymill.sources.records import read_records


def _read_keyed_lines(spark: SparkSession, source: str, key: str) -> DataFrame:
    return read_records(spark, source, SALES, numbered=True, **{key: trim}).select(
        key, "record_no", "line"
    )


def sort_by_key_desc(
    spark: SparkSession, source: str, *, key: str = "order_id"
) -> DataFrame:
    """Assign row numbers in descending order of `key`. The sort is stable, and empty keys come last."""
    return with_row_number(
        _read_keyed_lines(spark, source, key), [F.desc(key), "record_no"]
    )


def write_sort_by_key_desc(
    spark: SparkSession, source: str, target: str, *, key: str = "order_id"
) -> None:
    """Write all records as `key<TAB>line`, sorted by key in descending order."""
    write_tsv(
        _read_keyed_lines(spark, source, key).orderBy(F.desc(key), "record_no"),
        target,
        key,
        "line",
    )
