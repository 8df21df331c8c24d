"""Concurrent viewing metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.operators.aggregates import sum_by
from tallymill.operators.filters import drop_null_rows
from tallymill.operators.joins import join_dimension
from tallymill.plans.viewing import star
from tallymill.sources.tables import read_table

# Exceeds the number of hours between any two dates, so a viewing this long is treated as open-ended.
_UNBOUNDED_HOURS = 24 * 366 * 10_000


def peak_concurrent_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent viewings per region and day, and the first hour at which the peak occurs.

    Viewings start on the hour, so peaks do too. Each viewing emits +1 at its start and -1 at its end, rounded up
    to the hour. Deltas are pre-aggregated so that each region's running sum covers at most one row per hour.
    """
    columns = (
        "location_id",
        "start_date_id",
        "start_hour_id",
        star.watch_seconds().alias("seconds"),
    )
    latest_versions = star.with_valid_start_time(
        star.get_latest_versions(star.read_viewings(spark, data_dir), *columns).filter(
            F.col("seconds") > 0
        )
    )
    duration_hours = F.col("seconds") / 3600
    start_hour = F.unix_date("start_date") * 24 + F.col("start_hour_id")
    stop_hour = F.when(
        duration_hours < _UNBOUNDED_HOURS,
        start_hour + F.greatest(F.ceil(duration_hours), F.lit(1)),
    )
    intervals = latest_versions.groupBy(
        "location_id", start_hour.alias("start"), stop_hour.alias("stop")
    ).count()
    regions = read_table(spark, data_dir, "locations").select("location_id", "region")

    count = F.col("count")
    midnight = F.col("start") - F.pmod("start", F.lit(24))
    hour_delta_pairs = [
        (F.col("start"), count),
        (F.col("stop"), -count),
        (midnight, F.lit(0)),
    ]
    events = F.inline(
        F.array(
            *(
                F.struct(hour.alias("hour"), delta.alias("change"))
                for hour, delta in hour_delta_pairs
            )
        )
    )
    deltas = drop_null_rows(
        join_dimension(intervals, regions, "location_id", "left", costly=True).select(
            "region", events
        ),
        "hour",
    )
    hourly_deltas = sum_by(
        deltas,
        ["region", "hour"],
        change="change",
        started=F.greatest("change", F.lit(0)),
    )

    concurrency = hourly_deltas.withColumn(
        "running", F.sum("change").over(Window.partitionBy("region").orderBy("hour"))
    )
    daily_peaks = concurrency.groupBy(
        "region",
        F.date_from_unix_date(F.floor(F.col("hour") / 24).cast("int")).alias("day"),
    ).agg(
        F.sum("started").alias("started"),
        F.max("running").alias("peak_viewings"),
        F.pmod(F.min_by("hour", F.struct(-F.col("running"), "hour")), F.lit(24))
        .cast("int")
        .alias("peak_hour"),
    )
    return daily_peaks.filter(F.col("started") > 0)
