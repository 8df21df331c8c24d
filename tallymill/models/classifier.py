"""A logistic regression over categorical features, shared by the prediction jobs."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.sources.constants import create_literal_df
from tallymill.storage.files import join
from tallymill.storage.scratch import materialize
from tallymill.storage.store import Store

# Key in the store's `marks` metadata that holds the current model's directory, relative to the store root.
MODEL = "model"

_NUM_HASH_FEATURES = 1 << 13


@dataclass(frozen=True)
class Classifier:
    """A fitted binary classifier. Features are hashed, so null and unseen values need no special handling."""

    pipeline: PipelineModel

    @classmethod
    def fit(
        cls, df: DataFrame, feature_cols: Sequence[str], label_col: str
    ) -> Classifier:
        """Fit a model that predicts the probability of a boolean label.

        Rows with the same features and label are aggregated into one weighted row, so each optimizer pass
        scales with the number of feature combinations rather than the row count. One all-null pseudo-example
        per class keeps the model defined when the data is empty or has only one class.
        """
        counts_df = df.groupBy(
            *feature_cols, F.col(label_col).cast("double").alias("label")
        ).count()
        prior_df = create_literal_df(
            df.sparkSession, [(0.0, 1), (1.0, 1)], "label double, count bigint"
        )
        hasher = FeatureHasher(
            inputCols=list(feature_cols),
            categoricalCols=list(feature_cols),
            outputCol="features",
            numFeatures=_NUM_HASH_FEATURES,
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=1e-3,
            maxIter=30,
            tol=1e-4,
            probabilityCol="_odds",
        )
        training_df = materialize(
            counts_df.unionByName(prior_df, allowMissingColumns=True)
        )
        return cls(Pipeline(stages=[hasher, regression]).fit(training_df))

    def predict(self, df: DataFrame, output_col: str) -> DataFrame:
        """Return `df` with the predicted probability appended as `output_col`."""
        return self.pipeline.transform(df).select(
            *df.columns, vector_to_array("_odds")[1].alias(output_col)
        )

    def save(self, store: Store) -> dict[str, str]:
        """Write the model to a new directory in the store. Commit the returned dict as `marks` to make it current."""
        model_dir = join("models", uuid.uuid4().hex)
        self.pipeline.save(join(store.root, model_dir))
        return {MODEL: model_dir}

    @classmethod
    def load(cls, store: Store) -> Classifier:
        return cls(PipelineModel.load(join(store.root, store.marks[MODEL])))


def area_under_roc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the ROC AUC of a score against a boolean label, or None unless both classes are present."""
    labelled_df = df.filter(F.isnotnull(label_col)).select(
        score_col, F.col(label_col).cast("double")
    )
    if labelled_df.select(label_col).distinct().count() < 2:
        return None
    return BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col
    ).evaluate(labelled_df)
