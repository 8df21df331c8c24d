"""Incrementally load a directory of delimited files into a store's typed tables.

A single commit appends valid records to their tables, rejected data lines to `quarantine`, and file
names to `loaded_files`. It is published only if the row counts reconcile. Loads are therefore atomic and
idempotent: an interrupted load changes nothing, and a rerun ingests only new lines. The load fails if
a previously loaded file has changed in a way that cannot be processed incrementally.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.errors import ReconciliationError
from tallymill.functions import parsing
from tallymill.operators.aggregates import union_with_tag
from tallymill.operators.filters import drop_null_rows
from tallymill.sources import layouts
from tallymill.sources.lines import read_new_lines
from tallymill.sources.records import (
    Parser,
    is_data_line,
    parse_records,
    rejects,
    unparseable_reason,
)
from tallymill.storage.store import TableChange, Store

QUARANTINE_TABLE = "quarantine"
LOADED_FILES_TABLE = "loaded_files"


@dataclass(frozen=True)
class TableLoad:
    """Configuration for loading a layout's records into the table of the same name.

    Each column is parsed as its declared type unless `special` overrides its parser; string columns use the
    `text` parser. Unparseable values become null, and a record is rejected only if a `required` column is null.
    """

    layout: layouts.Layout
    required: Sequence[str] = ()
    text: Parser = parsing.non_empty
    special: Mapping[str, Parser] = field(default_factory=dict)
    renamed: Mapping[str, str] = field(default_factory=dict)

    def parser(self, column: str) -> Parser:
        sql_type = self.layout.columns[column]
        parsers_by_type = {
            "string": self.text,
            "bigint": parsing.integer,
            "int": parsing.small_integer,
            "date": parsing.iso_date,
        }
        default_parser = parsers_by_type.get(
            sql_type, lambda text: parsing.number(text).try_cast(sql_type)
        )
        return self.special.get(column, default_parser)

    def accepted(self, lines: DataFrame) -> DataFrame:
        columns = self.layout.columns
        parsed = parse_records(
            lines, self.layout, **{column: self.parser(column) for column in columns}
        )
        return (
            drop_null_rows(parsed, *self.required)
            .select("record_no", *columns)
            .withColumnsRenamed(dict(self.renamed))
        )

    def reason_to_reject(self) -> Column:
        return unparseable_reason(
            self.layout, **{column: self.parser(column) for column in self.required}
        )


def _parse_non_zero_seconds(text: Column) -> Column:
    return F.nullifzero(parsing.number(text).cast("double"))


RETAIL_LOADS = (TableLoad(layouts.SALES, special={"order_date": parsing.short_date}),)

ORDER_LOADS = (
    TableLoad(layouts.CUSTOMERS, required=["c_custkey"]),
    TableLoad(layouts.ORDERS, required=["o_orderkey", "o_custkey"]),
)

VIEWING_LOADS = (
    TableLoad(
        layouts.VIEWINGS,
        required=["title_id", "watch_seconds"],
        special={
            "start_date_id": lambda text: parsing.compact_date(parsing.trim(text)),
            "start_hour_id": parsing.hour_of_day,
            "watch_seconds": _parse_non_zero_seconds,
            "is_complete": parsing.flag,
        },
        renamed={"start_date_id": "start_date", "is_complete": "completed"},
    ),
    TableLoad(layouts.TITLES, text=parsing.cleaned),
    TableLoad(layouts.MEMBERS, text=parsing.cleaned),
    TableLoad(layouts.LOCATIONS, text=parsing.cleaned),
)


def load_files(store: Store, source: str, loads: Sequence[TableLoad]) -> None:
    """Load the source lines that have not yet been ingested into the store."""
    feed = loads[0].layout.feed
    loaded_files = (
        store.read(LOADED_FILES_TABLE) if LOADED_FILES_TABLE in store else None
    )
    lines, checksums = read_new_lines(store.spark, source, feed.table, loaded_files)
    if loaded_files is not None and lines.isEmpty():
        return

    file_stats = lines.groupBy("file_name").agg(
        F.count_if(is_data_line(feed)).alias("data_lines"),
        F.max("record_no").alias("last_record_no"),
    )
    store.commit(
        *(TableChange(load.layout.name, load.accepted(lines)) for load in loads),
        TableChange(
            QUARANTINE_TABLE,
            rejects(lines, feed, *(load.reason_to_reject() for load in loads)),
        ),
        TableChange(
            LOADED_FILES_TABLE, file_stats.join(checksums, "file_name", "left")
        ),
        check=_reconcile_line_counts,
    )


def _reconcile_line_counts(written: Mapping[str, DataFrame]) -> None:
    lines_by_table = {
        table: df.select(
            (F.col("data_lines") if table == LOADED_FILES_TABLE else F.lit(1)).alias(
                "lines"
            )
        )
        for table, df in written.items()
    }
    counts = dict(
        union_with_tag(lines_by_table, "table").groupBy("table").sum("lines").collect()
    )
    expected_count = counts.pop(LOADED_FILES_TABLE, 0)
    if sum(counts.values()) != expected_count:
        raise ReconciliationError(
            f"the input has {expected_count} data lines, but the load wrote {counts}"
        )


def load_retail_files(
    spark: SparkSession, source: str, store_path: str | None = None
) -> DataFrame:
    """Load retail CSV files into the `sales` table, quarantining malformed lines; return the table."""
    store = Store(spark, store_path)
    load_files(store, source, RETAIL_LOADS)
    return store.read(layouts.SALES.name)


def load_order_files(
    spark: SparkSession, source: str, store_path: str | None = None
) -> DataFrame:
    """Load pipe-delimited files into `customers` and `orders`, quarantining invalid keys; return the orders."""
    store = Store(spark, store_path)
    load_files(store, source, ORDER_LOADS)
    return store.read(layouts.ORDERS.name)


def load_viewing_files(
    spark: SparkSession, source: str, store_path: str | None = None
) -> DataFrame:
    """Load an export directory into `viewings`, `titles`, `members` and `locations`; return the viewings.

    A viewing must have a non-zero duration and a title ID, which need not exist in `titles`.
    """
    store = Store(spark, store_path)
    load_files(store, source, VIEWING_LOADS)
    return store.read(layouts.VIEWINGS.name)
