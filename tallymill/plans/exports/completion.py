"""Viewing completion rates by main genre and member home country."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallymill.concurrency import run_concurrently
from tallymill.functions.measures import sum_or_zero
from tallymill.functions.parsing import cleaned, integer, trim
from tallymill.operators.aggregates import get_latest_records, first_per_key, rate_by
from tallymill.operators.filters import drop_null_rows
from tallymill.operators.joins import Dimension, fits_broadcast, join_star, measured
from tallymill.operators.ordering import with_row_number
from tallymill.plans.exports.rankings import read_titles
from tallymill.sinks.text import write_tsv
from tallymill.sources.layouts import MEMBERS, VIEWINGS
from tallymill.sources.records import read_records
from tallymill.storage.scratch import materialize

GROUP_COLUMNS = ("main_genre", "country")


def read_attempts(spark: SparkSession, source: str) -> DataFrame:
    """Read the viewing records with a non-null `title_id` and `member_id`."""
    parsers = {
        "title_id": integer,
        "member_id": integer,
        "viewing_id": integer,
        "is_complete": trim,
    }
    records = read_records(spark, source, VIEWINGS, **parsers)
    return drop_null_rows(records, "title_id", "member_id").select(*parsers)


def get_first_attempts(attempts: DataFrame) -> DataFrame:
    """Deduplicate by title and member, keeping the lowest `viewing_id` (nulls last), then lowest `is_complete`."""
    return first_per_key(
        attempts,
        ["title_id", "member_id"],
        [F.isnull("viewing_id"), "viewing_id", "is_complete"],
    )


def get_first_outcomes(attempts: DataFrame) -> DataFrame:
    """Return `is_complete` per title and member: "1" if the `get_first_attempts` row has "1", otherwise null.

    Aggregating only numeric values lets Spark use hash aggregation instead of sorting. Each flag is reduced to
    how it compares with "1", and the first viewing is complete if its ID has that flag and no lower one.
    """
    flag = F.col("is_complete")
    viewing_id = F.col("viewing_id")
    flag_cmp = F.when(flag < "1", -1).when(flag == "1", 0).otherwise(1)
    min_id = F.min(viewing_id)
    min_lower_flag_id = F.min(F.when(flag_cmp < 0, viewing_id))
    min_complete_id = F.min(F.when(flag_cmp == 0, viewing_id))
    is_min_id_complete = (min_id == min_complete_id) & ~min_id.eqNullSafe(
        min_lower_flag_id
    )
    is_complete = F.when(min_id.isNull(), F.min(flag_cmp) == 0).otherwise(
        is_min_id_complete
    )
    return attempts.groupBy("title_id", "member_id").agg(
        F.when(is_complete, "1").alias("is_complete")
    )


@dataclass(frozen=True)
class ViewingStarSchema:
    """Viewing facts with two dimensions: the latest non-null genre per title and country per member."""

    viewings: DataFrame
    genres: DataFrame
    countries: DataFrame

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        source: str,
        *,
        per_pair: bool = True,
        counted: bool = False,
    ) -> ViewingStarSchema:
        """Read the schema. Set `counted` to parse the dimensions only once when they are both counted and joined."""
        attempts = read_attempts(spark, source)
        titles = read_titles(spark, source, main_genre=cleaned)
        members = read_records(
            spark, source, MEMBERS, numbered=True, member_id=integer, country=cleaned
        )
        genres = get_latest_records(
            drop_null_rows(titles, "main_genre"), "title_id", "main_genre"
        )
        countries = get_latest_records(
            drop_null_rows(members, "country"), "member_id", "country"
        )
        prepare = materialize if counted else measured
        dimensions = run_concurrently(
            spark, [partial(prepare, genres), partial(prepare, countries)]
        )
        return cls(get_first_outcomes(attempts) if per_pair else attempts, *dimensions)

    def joined(self, how: str = "inner") -> DataFrame:
        dimensions = [
            Dimension(self.genres, "title_id", how),
            Dimension(self.countries, "member_id", how),
        ]
        return join_star(self.viewings, dimensions, costly=True)

    def rates(self, how: str = "inner") -> DataFrame:
        """Compute the completion rate per group. A left join keeps unmatched viewings in groups with a null key."""
        return rate_by(self.joined(how), GROUP_COLUMNS, F.col("is_complete") == "1")

    def coverage(self, all_rates: DataFrame) -> DataFrame:
        """Compute the five `join_coverage` metrics from the result of `rates("left")`."""
        is_matched = F.isnotnull("main_genre") & F.isnotnull("country")
        metrics = all_rates.agg(
            sum_or_zero("total").alias("viewing_pairs"),
            sum_or_zero(F.when(is_matched, F.col("total"))).alias("matched_pairs"),
            F.count_if(is_matched).alias("n_groups"),
        )
        return metrics.select(
            self.genres.agg(F.count("*")).scalar().alias("titles_with_genre"),
            self.countries.agg(F.count("*")).scalar().alias("members_with_country"),
            *metrics.columns,
        )


def rank_by_completion_rate(rates: DataFrame) -> DataFrame:
    """Rank all groups by unrounded completion rate descending, breaking ties by genre and then country.

    There are usually only a few hundred groups, so a distributed sort is used only if they are too large to broadcast.
    """
    rates = measured(rates)
    sort_keys = [F.desc("completion_pct"), *GROUP_COLUMNS]
    if fits_broadcast(rates):
        return rates.select(
            F.row_number().over(Window.orderBy(*sort_keys)).alias("position"), "*"
        )
    ranked = with_row_number(rates, sort_keys)
    return ranked.withColumn("position", F.col("position").cast("int"))


def completion_rate_by_genre_country(
    spark: SparkSession, source: str, *, per_pair: bool = True
) -> DataFrame:
    """Compute the completion rate per main genre and home country, ranked highest first.

    Only a member's first viewing of each title is counted, unless `per_pair` is False.
    """
    return rank_by_completion_rate(
        ViewingStarSchema.read(spark, source, per_pair=per_pair).rates()
    )


def join_coverage(spark: SparkSession, source: str) -> DataFrame:
    """Return five metrics showing how many viewings match both a genre and a home country."""
    star_schema = ViewingStarSchema.read(spark, source, counted=True)
    return star_schema.coverage(star_schema.rates("left"))


def write_completion_rate_by_genre_country(
    spark: SparkSession, source: str, target: str, *, per_pair: bool = True
) -> None:
    """Write the completion rates per genre and country as TSV, highest first."""
    write_tsv(
        completion_rate_by_genre_country(spark, source, per_pair=per_pair).orderBy(
            "position"
        ),
        target,
    )
