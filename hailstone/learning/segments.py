"""Customer segmentation by trip frequency and time of travel."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    coalesce,
    col,
    count,
    hour,
    lit,
    log,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from hailstone.functions.clock import is_weekend
from hailstone.operators.dedupe import get_customer_trips
from hailstone.schemas import PICKUP
from hailstone.sources.inputs import read_inputs
from hailstone.sources.tables import open_table, store
from hailstone.sources.workspace import (
    checkpoint_rows,
    resolve_output_folder,
    materialize,
)

SEGMENT_FEATURES = ("log_trips", "night_share", "weekend_share")


def build_segment_features(trips: DataFrame, bills: DataFrame) -> DataFrame:
    """Compute each customer's trip count and shares of night (21:00 to 05:00) and weekend trips."""
    customer_trips = get_customer_trips(
        trips.filter(col(PICKUP).isNotNull()), bills, PICKUP
    )
    return customer_trips.groupBy("customer_id").agg(
        count("*").alias("trips"),
        avg((~hour(PICKUP).between(5, 20)).cast("int")).alias("night_share"),
        avg(is_weekend(col(PICKUP)).cast("int")).alias("weekend_share"),
    )


def segment_customers(
    features_df: DataFrame, path: str, n_segments: int = 5, n_init: int = 2
) -> DataFrame:
    """Add each customer's `segment`, using the best of `n_init` k-means runs on z-scored features.

    Writes one row per segment to `path` with its size, centroid and scaling parameters. Customers
    with identical features are clustered as one weighted point, which greatly reduces the input.
    """
    customers = materialize(features_df.withColumn("log_trips", log("trips")))
    stddev_exprs = (
        when(F.min(c) < F.max(c), stddev_pop(c)).otherwise(0.0)
        for c in SEGMENT_FEATURES
    )
    means, stddevs = customers.agg(
        array(*map(avg, SEGMENT_FEATURES)), array(*stddev_exprs)
    ).first()
    scaled_df = customers.withColumn(
        "features", array(*_standardise_features(means, stddevs))
    )

    if any(stddevs):
        points = checkpoint_rows(
            scaled_df.groupBy("features").count().sortWithinPartitions("features")
        )
        kmeans = KMeans(
            k=n_segments,
            weightCol="count",
            predictionCol="segment",
            maxIter=200,
            tol=3e-3,
        )
        models = [kmeans.fit(points, {kmeans.seed: seed}) for seed in range(n_init)]
        segmented_df = min(
            models, key=lambda model: model.summary.trainingCost
        ).transform(scaled_df)
    else:
        segmented_df = scaled_df.withColumn("segment", lit(0))

    centroid = array(
        *(avg(col("features")[index]) for index in range(len(SEGMENT_FEATURES)))
    )
    summary = segmented_df.groupBy("segment").agg(
        count("*").alias("size"), centroid.alias("centre")
    )
    scaling = {
        "habits": list(SEGMENT_FEATURES),
        "means": [mean or 0.0 for mean in means],
        "spreads": stddevs,
    }
    store(
        summary.withColumns({name: lit(values) for name, values in scaling.items()}),
        path,
    )
    return segmented_df.select(*features_df.columns, "segment")


def assign_segments(features_df: DataFrame, path: str) -> DataFrame:
    """Add the `segment` with the nearest stored centroid, without refitting."""
    segments = open_table(features_df.sparkSession, path).read().collect()

    def distance_to(segment: Row) -> Column:
        point = _standardise_features(segment.means, segment.spreads)
        squared_distance = sum((x - c) ** 2 for x, c in zip(point, segment.centre))
        return struct(
            squared_distance.alias("squares"), lit(segment.segment).alias("segment")
        )

    nearest = array_min(array(*map(distance_to, segments)))["segment"].alias("segment")
    return features_df.withColumn("log_trips", log("trips")).select(
        *features_df.columns, nearest
    )


def customer_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster customers into five segments by trip count and shares of night and weekend trips.

    Returns one row per customer with trips, for campaign targeting. Writes the scaling parameters
    and each segment's centroid and size, so that new customers can be assigned later.
    """
    features_df = build_segment_features(
        *read_inputs(spark, data_dir, "taxi_trips", "customer_data")
    )
    return segment_customers(
        features_df, f"{resolve_output_folder(spark, output_dir)}/customer_segments"
    )


def _standardise_features(
    means: Sequence[float], stddevs: Sequence[float]
) -> list[Column]:
    """Return the z-score of each feature, or 0 for a feature with zero variance."""
    return [
        coalesce(try_divide(col(feature) - mean, lit(stddev)), lit(0.0))
        for feature, mean, stddev in zip(SEGMENT_FEATURES, means, stddevs)
    ]
