"""Buyer segmentation by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    datediff,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from layered_mart.functions.values import literal, safe_divide, row_count
from layered_mart.storage.scratch import ScratchSpace, materialize


def segment_buyers(facts: DataFrame, num_segments: int = 4, seed: int = 1) -> DataFrame:
    """Return each buyer's fact count, days since last order, mean order value and k-means segment.

    The three features are log-transformed and standardised. Segments are numbered
    from the least to the most frequent buyers.
    """
    activity = facts.groupBy("buyer_id").agg(
        row_count().alias("fact_rows"),
        F.max("order_dt").alias("last_order"),
        safe_divide(F.sum(F.abs("revenue")), row_count()).alias("mean_value"),
    )
    staged = materialize(activity, last_day=F.max("last_order"))
    idle_days = datediff(literal(staged.figures["last_day"]), "last_order").alias(
        "idle_days"
    )
    buyers = staged.rows.select("buyer_id", "fact_rows", idle_days, "mean_value")
    features = _standardise_features(
        buyers, [log1p(name) for name in ("fact_rows", "idle_days", "mean_value")]
    )
    centroids = (
        _fit_centroids(buyers, features, num_segments, seed)
        if staged.count
        else [[0.0] * len(features)]
    )
    distances = array(
        *(
            sum((x - c) * (x - c) for x, c in zip(features, centroid))
            for centroid in centroids
        )
    )
    return buyers.withColumn(
        "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
    )


def _standardise_features(df: DataFrame, features: Sequence[Column]) -> list[Column]:
    stats = df.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in features
        )
    ).first()
    return [
        (col - mean) / stddev if has_variance else lit(0.0)
        for col, (mean, stddev, has_variance) in zip(features, stats)
    ]


def _fit_centroids(
    df: DataFrame, features: Sequence[Column], k: int, seed: int
) -> list[list[float]]:
    """Fit k-means on the distinct points, weighted by buyer count. With at most ``k`` points, each is a centroid."""
    points = df.groupBy(array(*features).alias("point")).agg(
        row_count().alias("weight")
    )
    with ScratchSpace(df.sparkSession) as scratch:
        staged = scratch.stage(
            points.select(array_to_vector("point").alias("features"), "weight")
        )
        if staged.count <= k:
            return sorted(
                row.features.toArray().tolist() for row in staged.rows.take(k)
            )
        model = KMeans(k=k, seed=seed, weightCol="weight", tol=0.02).fit(staged.rows)
    return sorted(centroid.tolist() for centroid in model.clusterCenters())
