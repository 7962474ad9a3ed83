"""Classify time entries by activity and cluster users by activity profile."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    pmod,
    sqrt,
    when,
    xxhash64,
)

from hourbridge.functions.text import distinct_words
from hourbridge.operators.joins import skew_join
from hourbridge.plans.models import is_held_out
from hourbridge.sources.storage import stage
from hourbridge.sources.tables import Tables

# Words are hashed into this many features, so model size is independent of vocabulary size.
WORD_FEATURES = 2**16
WORD_SMOOTHING = 0.1

CLUSTER_SEED = 1
FIT_PARTITIONS = 16
# The most frequent activities each get a dedicated dimension; the rest are hashed into an equal number of buckets.
OWN_DIMENSIONS = 64
CONVERGENCE_THRESHOLD = 0.02


def predict_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a classifier on the words in comments and predict the activity of every live entry.

    The model is multinomial naive Bayes, which trains in one pass over the data. It suggests an
    activity for unlabelled entries and can be evaluated on rows where ``split`` is test.
    """
    split = (
        when(col("activity_id") == 0, "unlabelled")
        .when(is_held_out("id"), "test")
        .otherwise("train")
    )
    entries = Tables(spark, data_dir).live_entries.select(
        "id",
        "activity_id",
        split.alias("split"),
        distinct_words("comments").alias("words"),
    )
    featurized = HashingTF(
        inputCol="words", outputCol="features", numFeatures=WORD_FEATURES
    ).transform(entries)
    training = featurized.filter("split = 'train'")
    if training.isEmpty():
        return entries.selectExpr(
            "id", "activity_id", "split", "bigint(NULL) AS predicted_activity_id"
        )

    label_indexer = StringIndexer(
        inputCol="activity_id", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(training)
    model = NaiveBayes(smoothing=WORD_SMOOTHING).fit(label_indexer.transform(training))
    activity_ids = lit(label_indexer.labels).cast("array<bigint>")
    predicted = activity_ids[col("prediction").cast("int")]
    return model.transform(featurized).select(
        "id", "activity_id", "split", predicted.alias("predicted_activity_id")
    )


def cluster_work_profiles(
    spark: SparkSession, data_dir: str, *, clusters: int = 5, min_entries: int = 20
) -> DataFrame:
    """Cluster accounts into roles with k-means on their share of hours per activity.

    The model's dimensionality is bounded regardless of the number of activities. Accounts are then reassigned to
    the nearest centroid until convergence. Both reassignment and the reported distances use all activities.
    """
    shares = stage(
        _compute_activity_shares(Tables(spark, data_dir).live_entries, min_entries)
    )
    if shares.isEmpty():
        return shares.selectExpr("user_id", "entries", "0 AS cluster", "0D AS distance")

    profiles = stage(_build_profiles(shares))
    # Initialization samples by partition and row position, so repartition and sort to make it deterministic.
    sorted_profiles = profiles.repartition(
        FIT_PARTITIONS, "user_id"
    ).sortWithinPartitions("user_id")
    # The default block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(
        k=clusters,
        seed=CLUSTER_SEED,
        maxIter=100,
        tol=1e-6,
        solver="row",
        predictionCol="cluster",
    )
    model = k_means.fit(
        sorted_profiles.withColumn("features", array_to_vector("profile"))
    )
    assignments = model.transform(
        profiles.withColumn("features", array_to_vector("profile"))
    )
    while True:
        members = skew_join(
            shares,
            assignments.select("user_id", "cluster"),
            "user_id",
            spread_by="activity_id",
        )
        distances = stage(_compute_centroid_distances(stage(members), clusters))
        if (
            distances.selectExpr("avg(int(cluster != nearest))").first()[0]
            <= CONVERGENCE_THRESHOLD
        ):
            return distances.drop("nearest")
        assignments = distances.selectExpr("user_id", "nearest AS cluster")


def _compute_activity_shares(entries: DataFrame, min_entries: int) -> DataFrame:
    """Compute the ``share`` of hours per activity for each user with at least ``min_entries`` eligible entries."""
    by_user_and_activity = entries.filter("activity_id != 0 AND hours > 0").groupBy(
        "user_id", "activity_id"
    )
    activity_totals = stage(
        by_user_and_activity.agg(
            count("*").alias("logged"), F.sum("hours").alias("hours")
        )
    )
    user_totals = activity_totals.groupBy("user_id").agg(
        F.sum("logged").alias("entries"), F.sum("hours").alias("all_hours")
    )
    joined = skew_join(
        activity_totals,
        user_totals.filter(col("entries") >= min_entries),
        "user_id",
        spread_by="activity_id",
    )
    return joined.withColumn("share", expr("double(hours) / double(all_hours)")).drop(
        "logged"
    )


def _build_profiles(shares: DataFrame) -> DataFrame:
    """Pivot each user's shares into a ``profile`` array of at most 2 * `OWN_DIMENSIONS` features."""
    activity_counts = (
        shares.groupBy("activity_id").count().orderBy(desc("count"), "activity_id")
    )
    top_activity_ids = sorted(
        row.activity_id for row in activity_counts.take(OWN_DIMENSIONS)
    )
    num_dimensions = (
        len(top_activity_ids)
        if len(top_activity_ids) < OWN_DIMENSIONS
        else 2 * OWN_DIMENSIONS
    )
    top_index = (
        array_position(lit(top_activity_ids).cast("array<bigint>"), col("activity_id"))
        - 1
    )
    hashed_index = OWN_DIMENSIONS + pmod(xxhash64("activity_id"), lit(OWN_DIMENSIONS))
    indexed = shares.withColumn(
        "dimension", when(top_index >= 0, top_index).otherwise(hashed_index)
    )
    hours = (
        indexed.groupBy("user_id", "all_hours")
        .pivot("dimension", list(range(num_dimensions)))
        .sum("hours")
    )
    profile = (
        expr(f"double(ifnull(`{dimension}`, 0)) / double(all_hours)")
        for dimension in range(num_dimensions)
    )
    return hours.select("user_id", array(*profile).alias("profile"))


def _compute_centroid_distances(members: DataFrame, clusters: int) -> DataFrame:
    """Compute each account's ``distance`` to its cluster's centroid and find the ``nearest`` cluster.

    Ties keep the current cluster. Distances include activities that the account never logs.
    """
    user_counts = members.groupBy("cluster").agg(
        count_distinct("user_id").alias("users")
    )
    cluster_sizes = dict(user_counts.collect())
    means = (
        expr(f"sum(IF(cluster = {cluster_id}, share, 0)) / {size} AS mean_{cluster_id}")
        for cluster_id, size in cluster_sizes.items()
    )
    centroids = stage(members.groupBy("activity_id").agg(*means))
    # Decimal sums are order-independent, so the unlogged term is exactly zero for an account that logs every activity.
    sum_of_squares = {
        cluster_id: expr(
            f"sum(CAST(mean_{cluster_id} * mean_{cluster_id} AS decimal(26,25)))"
        )
        for cluster_id in cluster_sizes
    }
    squared_norms = dict(
        zip(cluster_sizes, centroids.agg(*sum_of_squares.values()).first())
    )

    def compute_distance(cluster_id: int) -> Column:
        if cluster_id not in cluster_sizes:
            return lit(float("inf"))
        unlogged_term = (
            lit(squared_norms[cluster_id]) - sum_of_squares[cluster_id]
        ).cast("double")
        return sqrt(expr(f"sum(pow(share - mean_{cluster_id}, 2))") + unlogged_term)

    by_user = skew_join(members, centroids, "activity_id", spread_by="user_id").groupBy(
        "user_id", "entries", "cluster"
    )
    return by_user.agg(
        array(*map(compute_distance, range(clusters))).alias("to")
    ).selectExpr(
        "user_id",
        "entries",
        "cluster",
        "to[cluster] AS distance",
        "IF(array_min(to) < to[cluster] - 1e-9, int(array_position(to, array_min(to))) - 1, cluster) AS nearest",
    )
