"""Score the risk that each member has cancelled, based on their plan and the decline in their viewing activity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.parsing import trim
from tallymill.models import METRICS
from tallymill.models.classifier import Classifier, area_under_roc
from tallymill.plans.viewing import star
from tallymill.storage.scratch import materialize
from tallymill.storage.store import Store

RISKS = "risks"
# Members whose id is divisible by this are held out of training and used for evaluation.
HOLDOUT_MODULUS = 5

_FEATURES = ("plan", "viewings_band", "idle_band", "missed_band")


def _log2_bucket(value: Column) -> Column:
    """Bucket a value into ranges that double in width: 0, 1-2, 3-6 and so on."""
    return F.floor(F.log2(F.greatest(value, F.lit(0)) + 1))


def member_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per member, with features as of the latest load date and the `cancelled` label."""
    viewings_df = star.read_viewings(spark, data_dir)
    as_of_date = viewings_df.agg(F.max("loaded_at").cast("date")).scalar()
    activity_df = (
        star.with_valid_start_date(viewings_df)
        .groupBy("member_id")
        .agg(
            F.count("*").alias("viewings"),
            F.min("start_date").alias("first_date"),
            F.max("start_date").alias("last_date"),
        )
    )
    status = trim("status")
    cancelled = (
        F.when(status == "cancelled", True)
        .when(status == "active", False)
        .alias("cancelled")
    )
    members_df = star.read_current_members(
        spark, data_dir, *star.clean("plan"), "signup_date", cancelled
    )

    idle_days = F.datediff(as_of_date, F.coalesce("last_date", "signup_date"))
    # Expected viewings during the idle period at the member's usual rate, measured over at least 30 days.
    missed_viewings = (
        idle_days * F.col("viewings") / (F.datediff("last_date", "first_date") + 30)
    )
    return members_df.join(activity_df, "member_id", "left").select(
        "member_id",
        (F.col("member_id") % HOLDOUT_MODULUS == 0).alias("held_out"),
        "cancelled",
        "plan",
        _log2_bucket(F.col("viewings")).alias("viewings_band"),
        _log2_bucket(idle_days / 7).alias("idle_band"),
        _log2_bucket(missed_viewings).alias("missed_band"),
    )


def _predict_risks(model: Classifier, members_df: DataFrame) -> DataFrame:
    return model.predict(members_df, "risk").drop(*_FEATURES)


def predict_cancellation(
    spark: SparkSession, data_dir: str, store_path: str | None = None
) -> DataFrame:
    """Train a cancellation classifier and score every member's risk.

    Only active and cancelled members are used for training; the status itself is never a feature.
    """
    store = Store(spark, store_path)
    members_df = materialize(member_features(spark, data_dir))
    model = Classifier.fit(
        members_df.filter(~F.col("held_out") & F.isnotnull("cancelled")),
        _FEATURES,
        "cancelled",
    )
    store.commit(
        store.replace(RISKS, _predict_risks(model, members_df)), marks=model.save(store)
    )
    risks_df = store.read(RISKS)
    store.commit(
        marks={
            METRICS: {
                "area_under_roc": area_under_roc(
                    risks_df.filter("held_out"), "risk", "cancelled"
                )
            }
        }
    )
    return risks_df


def score_cancellation(spark: SparkSession, data_dir: str, *, model: str) -> DataFrame:
    """Score every member's cancellation risk with the model stored at `model`."""
    return _predict_risks(
        Classifier.load(Store(spark, model)), member_features(spark, data_dir)
    )
