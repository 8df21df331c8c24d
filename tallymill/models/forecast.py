"""Forecast daily sales per category as its level times a trend, a month factor and a weekday factor.

The trend and seasonal factors are shared by all categories, which keeps them stable for small ones. They come from
a robust log-linear regression on daily totals; no training day is dropped for being old or an outlier.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.text import lower_unicode
from tallymill.models import METRICS
from tallymill.operators.aggregates import sum_by
from tallymill.plans.retail.sales import read_order_rows
from tallymill.storage.scratch import materialize
from tallymill.storage.store import Store

FORECASTS = "forecasts"
DAYS_PER_YEAR = 365

_IRLS_ITERATIONS = 60
# A day gets a weight of 0.5 when its residual is this multiple of the 90th-percentile residual.
_OUTLIER_SCALE = 4.0


@dataclass(frozen=True)
class Seasonality:
    """Multipliers of a category's level: annual `growth` relative to the cutoff, and month and weekday factors."""

    growth: float
    by_month: list[float]
    by_weekday: list[float]

    def factor(self, date_col: str, cutoff: date) -> Column:
        month_factor = F.get(F.lit(self.by_month), F.month(date_col) - 1)
        weekday_factor = F.get(F.lit(self.by_weekday), F.weekday(date_col))
        return (
            month_factor
            * weekday_factor
            * F.pow(self.growth, F.datediff(date_col, F.lit(cutoff)) / DAYS_PER_YEAR)
        )


def _get_training_days(daily_totals: dict[date, float], cutoff: date) -> list[date]:
    """Return the days from the first sale up to the cutoff. Months with no sales are skipped as missing data."""
    months_with_sales = {(day.year, day.month) for day in daily_totals}
    first_day = min(daily_totals)
    days = (
        first_day + timedelta(offset) for offset in range((cutoff - first_day).days)
    )
    return [day for day in days if (day.year, day.month) in months_with_sales]


def _fit_robust_poisson(
    design_matrix: np.ndarray, sales: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an iteratively reweighted Poisson regression, returning log-scale coefficients and each day's weight.

    Weights decrease smoothly with a day's residual, so one bulk order cannot skew the trend. A ridge penalty worth
    one day of data shrinks unidentified coefficients towards zero; the first one, the intercept, is barely penalized.
    """
    coefficients = np.zeros(design_matrix.shape[1])
    weights = np.ones(len(sales))
    if not sales.any():
        return coefficients, weights
    sales = sales / np.abs(sales).mean()
    ridge = np.diag([1e-3] + [1.0] * (len(coefficients) - 1))
    for _ in range(_IRLS_ITERATIONS):
        expected = np.exp(design_matrix @ coefficients)
        residuals = np.abs(sales - expected) / np.sqrt(expected + 1e-9)
        weights = 1 / (
            1
            + (
                residuals
                / (_OUTLIER_SCALE * np.quantile(residuals[sales != 0], 0.9) + 1e-9)
            )
            ** 2
        )
        gradient = (
            design_matrix.T @ (weights * (sales - expected)) - ridge @ coefficients
        )
        step = np.linalg.solve(
            (design_matrix.T * weights * expected) @ design_matrix + ridge, gradient
        )
        coefficients += step / max(1.0, np.abs(design_matrix @ step).max())
    return coefficients, weights


def fit_seasonality(
    daily_totals: dict[date, float], cutoff: date
) -> tuple[Seasonality, dict[date, float]]:
    """Fit seasonality to daily sales totals, and return it with each day's weight for estimating category levels.

    The weights decay with a one-year half-life, so that levels track changes in the category mix.
    """
    days = _get_training_days(daily_totals, cutoff) if daily_totals else [cutoff]
    year_offsets = np.array([(day - cutoff).days for day in days]) / DAYS_PER_YEAR
    month_one_hot = np.eye(12)[[day.month - 1 for day in days]]
    weekday_one_hot = np.eye(7)[[day.weekday() for day in days]]
    design_matrix = np.column_stack(
        [np.ones(len(days)), year_offsets, month_one_hot, weekday_one_hot]
    )
    coefficients, weights = _fit_robust_poisson(
        design_matrix, np.array([daily_totals.get(day, 0.0) for day in days])
    )

    _, growth, *factors = np.exp(coefficients).tolist()
    weights = weights * 2.0 ** (year_offsets - year_offsets[-1])
    weights /= weights @ np.exp(design_matrix[:, 1:] @ coefficients[1:])
    return Seasonality(growth, factors[:12], factors[12:]), dict(
        zip(days, weights.tolist())
    )


def forecast_category_sales(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    *,
    cutoff: str = "2024-10-01",
    days: int = 92,
) -> DataFrame:
    """Forecast each category's daily sales starting at the cutoff, and return them alongside actual sales.

    Also stores the squared errors of the forecast and of a constant baseline, the trailing year's daily mean.
    """
    cutoff_date = date.fromisoformat(cutoff)
    orders_df = read_order_rows(spark, data_dir, ("order_date", "category", "sales"))
    daily_df = sum_by(
        orders_df,
        [lower_unicode("category").alias("category"), "order_date"],
        sales="sales",
    )
    daily_df = materialize(daily_df.withColumn("sales", F.col("sales").cast("double")))
    history_df = daily_df.withColumn(
        "age", F.datediff(F.lit(cutoff_date), "order_date")
    ).filter(F.col("age") > 0)
    seasonality, weights = fit_seasonality(
        dict(sum_by(history_df, ["order_date"], sales="sales").collect()), cutoff_date
    )
    day_weights_df = spark.createDataFrame(
        pa.table({"order_date": list(weights), "weight": list(weights.values())})
    )
    weighted_df = history_df.join(day_weights_df, "order_date")

    horizon = F.sequence(F.lit(cutoff_date), F.lit(cutoff_date + timedelta(days - 1)))
    last_year_sales = F.when(F.col("age") <= DAYS_PER_YEAR, F.col("sales"))
    levels_df = sum_by(
        weighted_df,
        ["category"],
        last_year=last_year_sales,
        level=F.col("sales") * F.col("weight"),
    )
    grid_df = levels_df.withColumn("order_date", F.explode(horizon)).join(
        daily_df, ["category", "order_date"], "left"
    )
    expected_sales = F.col("level") * seasonality.factor("order_date", cutoff_date)
    forecasts_df = grid_df.select(
        "category",
        "order_date",
        F.zeroifnull("sales").alias("actual_sales"),
        F.greatest(expected_sales, F.lit(0.0)).alias("forecast_sales"),
        (F.col("last_year") / DAYS_PER_YEAR).alias("baseline_sales"),
    )

    squared_errors = {
        f"{name}_squared_error": (F.col(f"{name}_sales") - F.col("actual_sales")) ** 2
        for name in ("forecast", "baseline")
    }
    store = Store(spark, store_path)
    metadata = {
        "seasons": asdict(seasonality),
        METRICS: sum_by(forecasts_df, [], **squared_errors).first().asDict(),
    }
    store.commit(store.replace(FORECASTS, forecasts_df), marks=metadata)
    return store.read(FORECASTS).drop("baseline_sales")
