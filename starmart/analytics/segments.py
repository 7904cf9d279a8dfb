"""Segment sellers by pricing behaviour using k-means clustering."""

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    lit,
    stddev_pop,
    struct,
)

from starmart.cube.sales import PRICE_GAP, CubeSource, open_cube
from starmart.functions.money import ratio
from starmart.session import run_concurrently
from starmart.sources.folders import materialize
from starmart.sources.spec import TableSpec
from starmart.sources.store import TableStore

SELLER_SEGMENTS = TableSpec.of(
    "seller_segments",
    "segment int, sellers bigint, gap_ratio double, mean_quantity double, gap_ratio_deviation double, "
    "mean_quantity_deviation double",
)

_FEATURE_COLUMNS = ("gap_ratio", "mean_quantity")
_KMEANS_RUNS = 3

Centroid = tuple[float, ...]


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    """Return a struct with the squared `distance` from `features` to the nearest centroid, and its `segment`."""
    candidates = [
        struct(
            sum(
                (col("features")[axis] - value) ** 2
                for axis, value in enumerate(centroid)
            ).alias("distance"),
            lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(centroids, start=1)
    ]
    return array_min(array(*candidates))


def _fit_centroids(points: DataFrame, k: int) -> list[Centroid]:
    """Run k-means with several seeds and return the centroids of the lowest-cost run in ascending order.

    A run may produce fewer than `k` non-empty clusters. In that case the farthest point is added as a centroid,
    repeating until there are `k` centroids or every point coincides with one.
    """
    vectors = points.select(array_to_vector(col("features")).alias("features"))
    runs = {
        seed: partial(KMeans(k=k, seed=seed, maxIter=100).fit, vectors)
        for seed in range(_KMEANS_RUNS)
    }
    best = min(
        run_concurrently(points.sparkSession, runs).values(),
        key=lambda model: model.summary.trainingCost,
    )
    centroids = [tuple(map(float, centroid)) for centroid in best.clusterCenters()]
    while True:
        clusters = points.withColumn("nearest", _nearest_centroid(centroids)).groupBy(
            "nearest.segment"
        )
        farthest = clusters.agg(
            F.max(struct("nearest.distance", "features")).alias("point")
        ).collect()
        centroids = [centroids[row.segment - 1] for row in farthest]
        distance, features = max(row.point for row in farthest)
        if len(centroids) == k or distance == 0:
            return sorted(centroids)
        centroids.append(tuple(features))


def segment_sellers(sellers: DataFrame, k: int) -> DataFrame:
    """Add a 1-based `segment`, ordered by ascending gap ratio, and each feature's standard deviation across sellers."""
    stddevs = (
        sellers.agg(
            *(stddev_pop(feature).alias(feature) for feature in _FEATURE_COLUMNS)
        )
        .first()
        .asDict()
    )
    features = array(
        *(
            col(feature) / stddev if stddev else lit(0.0)
            for feature, stddev in stddevs.items()
        )
    )
    points = sellers.withColumn("features", features)
    segment = (
        _nearest_centroid(_fit_centroids(points, k))["segment"]
        if any(stddevs.values())
        else lit(1)
    )
    stddev_columns = {
        f"{feature}_deviation": lit(stddev).cast("double")
        for feature, stddev in stddevs.items()
    }
    return points.withColumns({"segment": segment, **stddev_columns}).drop("features")


def seller_pricing_segments(
    spark: SparkSession,
    source: CubeSource,
    location: str | None = None,
    segments: int = 4,
) -> DataFrame:
    """Cluster sellers by relative gap to list price and mean quantity, and store each segment's feature means."""
    lines = (
        open_cube(spark, source)
        .tables.fact(PRICE_GAP)
        .where("list_price > 0 and unit_gap is not null")
    )
    seller_features = lines.groupBy("seller_id").agg(
        ratio(F.sum("unit_gap"), F.sum("list_price")).alias("gap_ratio"),
        avg("quantity").alias("mean_quantity"),
    )
    sellers = segment_sellers(materialize(seller_features), segments)
    means = sellers.groupBy(
        "segment", *(f"{feature}_deviation" for feature in _FEATURE_COLUMNS)
    ).agg(
        count("*").alias("sellers"),
        *(avg(feature).alias(feature) for feature in _FEATURE_COLUMNS),
    )
    TableStore(spark, location).replace(SELLER_SEGMENTS, means)
    return sellers.select("seller_id", *_FEATURE_COLUMNS, "segment")
