"""Estimate film production costs and rate films by cost per hour watched.

The catalogue has no budget data, so costs are based on a heuristic: films with lower ids are older and cheaper.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions import ColumnOrName, as_column

MAX_STARS = 5
# Sentinel cost per hour that makes unwatched films rank last.
UNWATCHED_COST_PER_HOUR = sys.float_info.max


@dataclass(frozen=True)
class Tiers:
    """Maps an input to the value of the first `(bound, value)` pair whose bound exceeds it, or to `otherwise`."""

    below: tuple[tuple[float, float], ...]
    otherwise: float

    def of(self, col: ColumnOrName) -> Column:
        branches = [
            F.when(as_column(col) < bound, value) for bound, value in self.below
        ]
        return F.coalesce(*branches, F.lit(self.otherwise))


@dataclass(frozen=True)
class CostModel:
    """Dollar costs by title id: a per-minute rate, plus flat costs for missing runtimes and ids beyond 32 bits."""

    per_minute: Tiers = Tiers(((20, 500_000), (50, 750_000)), 1_000_000)
    without_runtime: Tiers = Tiers(
        ((20, 25_000_000), (50, 50_000_000), (100, 75_000_000)), 100_000_000
    )
    irregular_id: float = 30_000_000


STANDARD_COSTS = CostModel()

# Star rating thresholds, in dollars of production cost per hour watched.
STAR_TIERS = Tiers(((10_000, 5), (50_000, 4), (100_000, 3), (500_000, 2)), 1)


def production_cost(
    title_id: ColumnOrName,
    runtime_minutes: ColumnOrName,
    model: CostModel = STANDARD_COSTS,
) -> Column:
    """Estimate the production cost in dollars. A non-positive runtime yields a non-positive cost."""
    runtime_cost = as_column(runtime_minutes).cast("double") * model.per_minute.of(
        title_id
    )
    estimated_cost = F.coalesce(runtime_cost, model.without_runtime.of(title_id))
    is_int32_id = as_column(title_id).between(-(2**31), 2**31 - 1)
    return F.when(is_int32_id, estimated_cost).otherwise(model.irregular_id)


def star_rating(cost_per_hour: ColumnOrName, tiers: Tiers = STAR_TIERS) -> Column:
    """Map cost per hour to a star rating, from 5 (cheapest) to 1 (most expensive)."""
    return tiers.of(cost_per_hour)


def star_label(stars: ColumnOrName) -> Column:
    """Format a rating as a five-character string, such as `★★★☆☆`."""
    return F.rpad(F.repeat(F.lit("★"), as_column(stars)), MAX_STARS, "☆")
