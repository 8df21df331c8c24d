"""Score every viewing's completion probability with a stored model, without retraining."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.measures import finite
from tallymill.functions.parsing import trim
from tallymill.models.classifier import MODEL
from tallymill.models.completion import apply_trained_model
from tallymill.operators.aggregates import get_latest_records, last_per_key, sum_by
from tallymill.operators.joins import Dimension, join_star, measured
from tallymill.plans.viewing import star
from tallymill.sources.schemas import TABLE_SCHEMAS, to_ddl
from tallymill.sources.tables import PARQUET_SUFFIX, read_table, table_path
from tallymill.storage.files import FileSystem, literal
from tallymill.storage.scratch import materialize
from tallymill.storage.store import Store

WEIGHTS = "completion_model"
SCORES = "completion_scores"


def _log_odds_by_id(
    weights_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    categorical_cols: Sequence[str],
    numeric_weights: Mapping[str, float],
) -> Dimension:
    """Compute each title's or member's log-odds contribution from its id, categorical and numeric features."""

    def get_feature_weights(feature: str, value_col: str) -> DataFrame:
        feature_df = weights_df.filter(F.col("feature") == feature).select(
            "record_no", F.col(value_col).alias(feature), "weight"
        )
        return get_latest_records(
            feature_df, feature, F.col("weight").alias(f"{feature}_weight")
        )

    latest_df = get_latest_records(
        versions_df,
        key,
        *(trim(name).alias(name) for name in categorical_cols),
        *numeric_weights,
    )
    joined_df = join_star(
        latest_df,
        [
            Dimension(measured(get_feature_weights(name, "level")), name, "left")
            for name in categorical_cols
        ],
    )
    terms = [F.col(f"{name}_weight") for name in categorical_cols] + [
        F.col(name) * weight for name, weight in numeric_weights.items()
    ]
    attribute_weights_df = joined_df.select(
        key, sum(map(F.zeroifnull, terms)).alias(f"{key}_weight")
    )
    log_odds_df = sum_by(
        attribute_weights_df.union(get_feature_weights(key, key)),
        [key],
        **{f"{key}_odds": f"{key}_weight"},
    )
    return Dimension(materialize(log_odds_df), key, "left")


def apply_weights(
    viewings_df: DataFrame,
    weights_df: DataFrame,
    titles_df: DataFrame,
    members_df: DataFrame,
) -> DataFrame:
    """Return `(viewing_id, probability)` using logistic weights. Missing terms and non-finite weights count as zero.

    Weights are pre-aggregated per title and per member, so the viewings need only two joins.
    """
    weights_df = weights_df.withColumns(
        {"weight": F.zeroifnull(finite("weight")), "level": trim("level")}
    )
    scalar_weights = dict.fromkeys(["intercept", "runtime_minutes", "age"], 0.0)
    latest_df = last_per_key(
        weights_df.filter(F.col("feature").isin(*scalar_weights)),
        ["feature"],
        "record_no",
    )
    scalar_weights.update(latest_df.select("feature", "weight").collect())

    dimensions = [
        _log_odds_by_id(
            weights_df,
            titles_df,
            "title_id",
            ["main_genre"],
            {"runtime_minutes": scalar_weights["runtime_minutes"]},
        ),
        _log_odds_by_id(
            weights_df,
            members_df,
            "member_id",
            ["country", "main_device"],
            {"age": scalar_weights["age"]},
        ),
    ]
    log_odds = (
        scalar_weights["intercept"]
        + F.zeroifnull("title_id_odds")
        + F.zeroifnull("member_id_odds")
    )
    probability = (1 / (1 + F.exp(-log_odds))).alias("probability")
    return join_star(viewings_df, dimensions, costly=True).select(
        "viewing_id", probability
    )


def score_completion(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    *,
    model: str | None = None,
) -> DataFrame:
    """Compute and store each viewing's completion probability, using a weights table or a trained model.

    `model` is the path to a Parquet table like `completion_model` (the default) or to a `predict_completion` store.
    """
    model = str(model or table_path(data_dir, WEIGHTS)).rstrip("/")
    viewings_df = star.get_latest_versions(
        star.read_viewings(spark, data_dir), "title_id", "member_id"
    ).drop("loaded_at")
    if model.endswith(PARQUET_SUFFIX) and FileSystem(spark).exists(model):
        weights_df = spark.read.schema(to_ddl(TABLE_SCHEMAS[WEIGHTS])).parquet(
            literal(model)
        )
        titles_df, members_df = (
            read_table(spark, data_dir, name) for name in ("titles", "members")
        )
        scores_df = apply_weights(viewings_df, weights_df, titles_df, members_df)
    elif MODEL in (model_store := Store(spark, model)).marks:
        scores_df = apply_trained_model(model_store, data_dir, viewings_df)
    else:
        raise FileNotFoundError(f"there is no completion model at {model}")

    store = Store(spark, store_path)
    store.commit(store.replace(SCORES, scores_df))
    return store.read(SCORES)
