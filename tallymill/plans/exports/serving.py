"""Serving cost of viewings by hour of day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.formatting import exact
from tallymill.functions.parsing import hour_of_day, number
from tallymill.operators.aggregates import cast_decimals_to_double
from tallymill.operators.filters import drop_null_rows
from tallymill.sinks.text import write_tsv
from tallymill.sources.layouts import VIEWINGS
from tallymill.sources.records import read_records


def _compute_hourly_totals(spark: SparkSession, source: str) -> DataFrame:
    records = read_records(
        spark, source, VIEWINGS, start_hour_id=hour_of_day, viewing_cost=number
    )
    by_hour = drop_null_rows(records, "viewing_cost").groupBy("start_hour_id")
    return by_hour.agg(
        F.count("*").alias("viewings"), F.sum("viewing_cost").alias("total_cost")
    )


def viewing_cost_by_hour_of_day(spark: SparkSession, source: str) -> DataFrame:
    """Count viewings and sum their cost per UTC start hour. Invalid hours are grouped under null."""
    return cast_decimals_to_double(_compute_hourly_totals(spark, source))


def write_viewing_cost_by_hour_of_day(
    spark: SparkSession, source: str, target: str
) -> None:
    """Write viewing costs as `hour<TAB>total`, sorted by hour with invalid hours last."""
    sorted_totals = _compute_hourly_totals(spark, source).orderBy(
        F.asc_nulls_last("start_hour_id")
    )
    write_tsv(sorted_totals, target, "start_hour_id", exact("total_cost"))
