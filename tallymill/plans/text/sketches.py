"""Approximate word statistics in fixed memory, for vocabularies too expensive to count exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators.aggregates import task_group_key
from tallymill.operators.words import tokenize
from tallymill.plans.text.counts import read_corpus

# A frequent-items sketch with m counters has an error bound of 3.5 N / m over N tokens. With
# m = 16 * `one_in`, the error is under a quarter of the frequency threshold N / `one_in`.
_COUNTERS_PER_WORD = 16


def approx_frequent_words(
    spark: SparkSession, source: str, *, one_in: int = 1000
) -> DataFrame:
    """Find heavy hitters: tokens with a relative frequency of at least 1 / `one_in`.

    Every such token is reported, and none below half that threshold. Each task emits one fixed-size
    sketch instead of shuffling its vocabulary.
    """
    num_counters = F.lit(_COUNTERS_PER_WORD * one_in)
    max_results = F.lit(2 * one_in)
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col("word"), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("partial"), num_counters
    )
    # Spark cannot combine zero sketches. Grouping by a constant key makes empty input yield no rows instead.
    corpus_sketch = (
        tokenize(read_corpus(spark, source))
        .groupBy(task_group_key())
        .agg(partial_sketch.alias("partial"), F.count("*").alias("tokens"))
        .groupBy(F.lit("corpus"))
        .agg(merged_sketch.alias("sketch"), F.sum("tokens").alias("total_tokens"))
        .withColumn(
            "leaders",
            F.call_function("approx_top_k_estimate", F.col("sketch"), max_results),
        )
    )
    estimates = corpus_sketch.select(
        F.inline("leaders").alias("word", "approx_count"), "total_tokens"
    )
    return estimates.filter(
        F.col("approx_count") >= F.col("total_tokens") * (0.75 / one_in)
    )
