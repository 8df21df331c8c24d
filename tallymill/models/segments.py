"""Cluster members by their genre viewing distribution."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.operators.joins import join_dimension
from tallymill.operators.ordering import with_row_number
from tallymill.plans.viewing import star
from tallymill.storage.scratch import materialize
from tallymill.storage.store import Store

SEGMENTS = "segments"
CENTRES = "centres"


def compute_genre_shares(viewings: DataFrame) -> DataFrame:
    """Return each member's `viewings` count and `mix`, an array of (genre, share) structs sorted by genre."""
    genre_counts = viewings.groupBy("member_id", "genre").count()
    member_counts = genre_counts.groupBy("member_id").agg(
        F.sum("count").alias("viewings"),
        F.sort_array(F.collect_list(F.struct("genre", "count"))).alias("mix"),
    )

    def to_share(entry: Column) -> Column:
        return F.struct(
            entry["genre"].alias("genre"),
            (entry["count"] / F.col("viewings")).alias("share"),
        )

    return member_counts.withColumn("mix", F.transform("mix", to_share))


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector without a Python UDF. `from_json` is the only built-in that can create one."""
    fields = (
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    vector_json = F.to_json(F.struct(F.struct(*fields).alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _assign_segments(
    genre_shares: DataFrame, num_genres: int, k: int, seed: int
) -> DataFrame:
    features_df = materialize(
        genre_shares.withColumn(
            "features",
            _sparse_vector(num_genres, F.col("mix.genre"), F.col("mix.share")),
        )
    )
    if features_df.isEmpty():
        return features_df.withColumn("segment", F.lit(0))
    return (
        KMeans(k=k, seed=seed, maxIter=40, tol=2e-3, predictionCol="segment")
        .fit(features_df)
        .transform(features_df)
    )


def member_taste_segments(
    spark: SparkSession,
    data_dir: str,
    store_path: str | None = None,
    *,
    k: int = 8,
    seed: int = 1,
) -> DataFrame:
    """Cluster members by genre shares with k-means, and store each segment's size and centroid.

    `distance` is the Euclidean distance from a member's genre shares to their segment's centroid. Shares and
    centroids are sparse, so the query plan does not depend on the number of genres.
    """
    titles = materialize(star.read_title_genres(spark, data_dir))
    numbered_genres = with_row_number(
        titles.select("main_genre").distinct(), ["main_genre"]
    )
    genre_index = numbered_genres.select(
        "main_genre", (F.col("position") - 1).cast("int").alias("genre")
    )
    titles = join_dimension(titles, genre_index, "main_genre").select(
        "title_id", "genre"
    )
    genre_shares = compute_genre_shares(
        join_dimension(
            star.read_member_viewings(spark, data_dir, "title_id"),
            materialize(titles),
            "title_id",
        )
    )
    assignments = _assign_segments(genre_shares, genre_index.count(), k, seed)
    exploded_shares = materialize(
        assignments.select("member_id", "viewings", "segment", F.inline("mix"))
    )

    segment_sizes = assignments.groupBy("segment").agg(F.count("*").alias("members"))
    share_sums = (
        exploded_shares.groupBy("segment", "genre")
        .agg(F.sum("share").alias("sum"))
        .join(segment_sizes, "segment")
    )
    centroids = materialize(
        share_sums.select(
            "segment",
            "genre",
            "members",
            (F.col("sum") / F.col("members")).alias("mean"),
        )
    )
    mean = F.col("mean")
    segments = centroids.groupBy("segment", "members").agg(
        F.sum(mean * mean).alias("squared_length")
    )
    labelled_centroids = centroids.join(genre_index, "genre").select(
        "segment", "main_genre", mean.alias("share")
    )
    store = Store(spark, store_path)
    store.commit(
        store.replace(SEGMENTS, segments), store.replace(CENTRES, labelled_centroids)
    )

    # The squared distance is the centroid's squared norm plus a correction for the member's non-zero genres.
    correction = F.sum(F.col("share") * (F.col("share") - 2 * mean)).alias("correction")
    join_key = (F.col("genre").cast("bigint") * k + F.col("segment")).alias("cell")
    joined = join_dimension(
        exploded_shares.select("*", join_key), centroids.select(join_key, mean), "cell"
    )
    member_corrections = joined.groupBy("member_id", "viewings", "segment").agg(
        correction
    )
    distance = F.sqrt(
        F.greatest(F.col("squared_length") + F.col("correction"), F.lit(0.0))
    ).alias("distance")
    return join_dimension(member_corrections, store.read(SEGMENTS), "segment").select(
        "member_id", "viewings", "segment", distance
    )
