"""Predict whether a viewing will be completed, using features available when it starts."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.parsing import is_any_of
from tallymill.models import METRICS
from tallymill.models.classifier import Classifier, area_under_roc
from tallymill.operators.filters import drop_null_rows
from tallymill.operators.joins import Dimension, join_star
from tallymill.plans.viewing import star
from tallymill.sources.schemas import CONTENT_TYPES
from tallymill.storage.scratch import materialize
from tallymill.storage.store import Store

PREDICTIONS = "predictions"
CUTOFF = "2024-10-01"

# Maps each join key to the table that stores its target encoding (the completion rate in the training data).
_TARGET_ENCODING_TABLES = {"member_id": "member_records", "title_id": "title_records"}
_FEATURES = (
    "kind",
    "runtime_band",
    "main_device",
    "age_band",
    "member_id_record",
    "title_id_record",
)
# Completion rates are smoothed with this many pseudo-viewings, half of them completed.
_PRIOR_VIEWINGS = 8
_TARGET_ENCODING_BUCKETS = 12
_FOLDS = 3
# Runtimes are bucketed on a log scale. A runtime of zero or less gets a null bucket.
_BUCKETS_PER_DOUBLING = 3


def _load_labelled_viewings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest version of each viewing, with its `completed` label. Rows need a valid start date."""
    columns = (
        "member_id",
        "title_id",
        "start_date_id",
        star.completed().alias("completed"),
    )
    latest_df = star.get_latest_versions(star.read_viewings(spark, data_dir), *columns)
    return star.with_valid_start_date(latest_df).drop("loaded_at", "start_date_id")


def _fold_id() -> Column:
    return F.pmod(F.hash("viewing_id"), F.lit(_FOLDS))


def _build_target_encoding(training: DataFrame, key: str) -> DataFrame:
    """Bucket each key's smoothed completion rate into an array: one out-of-fold value per fold, then one overall."""

    def rate_bucket(condition: Column) -> Column:
        smoothed_completions = (
            F.count_if(condition & F.col("completed")) + _PRIOR_VIEWINGS / 2
        )
        return F.rint(
            smoothed_completions
            / (F.count_if(condition) + _PRIOR_VIEWINGS)
            * _TARGET_ENCODING_BUCKETS
        ).cast("tinyint")

    buckets = F.array(
        *(
            rate_bucket(F.col("fold") != excluded_fold)
            for excluded_fold in range(_FOLDS + 1)
        )
    )
    return (
        drop_null_rows(training, key)
        .withColumn("fold", _fold_id())
        .groupBy(key)
        .agg(buckets.alias(f"{key}_bands"))
    )


def _load_dimensions(
    spark: SparkSession, data_dir: str, encodings: Mapping[str, DataFrame]
) -> list[Dimension]:
    """Load the title and member dimensions, each with its attributes and target encoding."""
    content_type = F.coalesce(
        *(F.when(is_any_of("content_type", kind), kind) for kind in CONTENT_TYPES)
    )
    runtime_bucket = F.floor(F.log2("runtime_minutes") * _BUCKETS_PER_DOUBLING)
    titles_df = star.current_titles(
        spark,
        data_dir,
        content_type.alias("kind"),
        runtime_bucket.alias("runtime_band"),
    )
    members_df = star.read_current_members(
        spark, data_dir, *star.clean("main_device", "age_band")
    )
    return [
        Dimension(
            materialize(dimension_df.join(encodings[key], key, "full")), key, "left"
        )
        for key, dimension_df in (("title_id", titles_df), ("member_id", members_df))
    ]


def _add_features(
    viewings_df: DataFrame, dimensions: list[Dimension], *, training: bool
) -> DataFrame:
    """Add feature columns to the viewings. Training rows use out-of-fold encodings to prevent target leakage."""
    encoding_index = _fold_id() if training else F.lit(_FOLDS)
    default_bucket = F.lit(_TARGET_ENCODING_BUCKETS // 2)
    encoded_cols = {
        f"{key}_record": F.coalesce(
            F.get(f"{key}_bands", encoding_index), default_bucket
        )
        for key in _TARGET_ENCODING_TABLES
    }
    return join_star(viewings_df, dimensions).withColumns(encoded_cols)


def _predict_completion(
    model: Classifier,
    viewings_df: DataFrame,
    dimensions: list[Dimension],
    *extra_cols: str,
) -> DataFrame:
    scored_df = model.predict(
        _add_features(viewings_df, dimensions, training=False), "probability"
    )
    return scored_df.select("viewing_id", *extra_cols, "probability")


def predict_completion(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    *,
    cutoff: str = CUTOFF,
) -> DataFrame:
    """Train on viewings before the cutoff, and predict the completion probability of those on or after it."""
    store = Store(spark, store_path)
    labelled_df = materialize(_load_labelled_viewings(spark, data_dir))
    is_training = F.col("start_date") < date.fromisoformat(cutoff)
    training_df = labelled_df.filter(is_training)
    encodings = {
        key: _build_target_encoding(training_df, key) for key in _TARGET_ENCODING_TABLES
    }
    dimensions = _load_dimensions(spark, data_dir, encodings)

    model = Classifier.fit(
        _add_features(training_df, dimensions, training=True), _FEATURES, "completed"
    )
    store.commit(
        *(
            store.replace(table, encodings[key])
            for key, table in _TARGET_ENCODING_TABLES.items()
        ),
        store.replace(
            PREDICTIONS,
            _predict_completion(
                model, labelled_df.filter(~is_training), dimensions, "completed"
            ),
        ),
        marks=model.save(store),
    )
    predictions_df = store.read(PREDICTIONS)
    store.commit(
        marks={
            METRICS: {
                "area_under_roc": area_under_roc(
                    predictions_df, "probability", "completed"
                )
            }
        }
    )
    return predictions_df


def apply_trained_model(
    store: Store, data_dir: str, viewings_df: DataFrame
) -> DataFrame:
    """Return `(viewing_id, probability)` using the model in `store` and the titles and members in `data_dir`."""
    dimensions = _load_dimensions(
        store.spark,
        data_dir,
        {key: store.read(table) for key, table in _TARGET_ENCODING_TABLES.items()},
    )
    return _predict_completion(Classifier.load(store), viewings_df, dimensions)
