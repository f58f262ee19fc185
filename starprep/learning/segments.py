"""Market segmentation with k-means, as an alternative to fixed price and size bands."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starprep.learning.holdout import SEED
from starprep.listings import inputs, rules
from starprep.listings.schema import ID
from starprep.listings.warehouse import Warehouse

NUM_SEGMENTS = 6

_MAX_ITERATIONS = 15
_ROWS_PER_PARTITION = 250_000
_MIN_PARTITIONS = 8
_MAX_PARTITIONS = 100_000


def _nearest_centroid(
    columns: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    """Return a struct of the nearest centroid's squared ``distance`` and index (``segment``)."""

    def distance_struct(index: int, centroid: Sequence[float]) -> Column:
        diffs = [F.col(name) - coord for name, coord in zip(columns, centroid)]
        distance = sum(diff * diff for diff in diffs)
        return F.struct(distance.alias("distance"), F.lit(index).alias("segment"))

    return F.array_min(
        F.array(*[distance_struct(*item) for item in enumerate(centroids)])
    )


def _fit_kmeans(
    df: DataFrame, columns: Sequence[str], rows: int, k: int, seed: int
) -> list[list]:
    # K-means samples initial centroids per partition; partition and sort by value for determinism.
    num_partitions = min(
        max(rows // _ROWS_PER_PARTITION, _MIN_PARTITIONS), _MAX_PARTITIONS
    )
    points_df = (
        df.groupBy(*columns)
        .count()
        .repartition(num_partitions, *columns)
        .sortWithinPartitions(*columns)
        .select(array_to_vector(F.array(*columns)).alias("features"), "count")
    )
    model = KMeans(
        k=k, seed=seed, maxIter=_MAX_ITERATIONS, tol=0.01, weightCol="count"
    ).fit(points_df)
    return sorted(centroid.round(9).tolist() for centroid in model.clusterCenters())


def find_segments(
    df: DataFrame, columns: Sequence[str], k: int, seed: int
) -> tuple[DataFrame, list[dict]]:
    """Standardise ``columns`` and add a ``segment``; also return each segment's size and centroid.

    No segment is empty unless there are fewer than ``k`` distinct feature vectors.
    """
    stddev_exprs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)) for name in columns
    ]
    row_count, means, stddevs = df.agg(
        F.count("*"), F.array(*map(F.avg, columns)), F.array(*stddev_exprs)
    ).first()
    # Round to nine significant digits to remove floating-point noise from the summation order.
    scaled_df = df.withColumns(
        {
            name: (
                (F.col(name) - float(f"{mean:.9g}")) / float(f"{stddev:.9g}")
                if stddev
                else F.lit(0.0)
            )
            for name, mean, stddev in zip(columns, means, stddevs)
        }
    )
    if not row_count:
        return scaled_df.withColumn("segment", F.lit(0)), []

    centroids = [[0.0] * len(columns)]
    if any(stddevs):
        centroids = _fit_kmeans(scaled_df, columns, row_count, k, seed)
    # Reseed empty clusters one at a time with the point farthest from its centroid.
    while True:
        assigned_df = scaled_df.select(
            "*", _nearest_centroid(columns, centroids).alias("nearest")
        )
        summary = (
            assigned_df.groupBy("nearest.segment")
            .agg(
                F.count("*").alias("size"),
                F.array(*map(F.avg, columns)).alias("centre"),
                F.max(F.struct("nearest.distance", *columns)).alias("farthest"),
            )
            .collect()
        )
        distance, *farthest_point = max(row.farthest for row in summary)
        if len(summary) == k or distance == 0:
            break
        centroids = sorted(
            [*[centroids[row.segment] for row in summary], farthest_point]
        )
    segment_stats = [
        {
            "segment": row.segment,
            "size": row.size,
            "centre": dict(zip(columns, row.centre)),
        }
        for row in sorted(summary)
    ]
    return assigned_df.select(*df.columns, "nearest.segment"), segment_stats


def learn_market_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, seed: int = SEED
) -> DataFrame:
    """Cluster the listings for sale into six segments by unit price, area and room counts.

    Logs each segment's size and centroid. The result is deterministic for a given seed. Returns
    each clean listing for sale with a positive price and area, with its ``segment`` from 0 to 5.
    """
    is_valid_sale = (
        (F.col("transaction") == rules.SALE)
        & (F.col("prix") > 0)
        & (F.col("surface") > 0)
    )
    features_df = (
        inputs.clean(spark, data_dir)
        .filter(is_valid_sale)
        .select(
            ID,
            (F.ln("prix") - F.ln("surface")).alias("log_unit_price"),
            F.ln("surface").alias("log_area"),
            "nb_chambres",
            "nb_salles_bain",
        )
    )
    segmented_df, segment_stats = find_segments(
        features_df, features_df.columns[1:], NUM_SEGMENTS, seed
    )
    Warehouse(spark, output_dir).record("segments_found", segments=segment_stats)
    return segmented_df.select(ID, "segment")
