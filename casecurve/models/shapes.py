"""Cluster counties by the monthly distribution of their cases, independent of county size."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from casecurve.columns import COUNTY_KEY
from casecurve.functions.dates import PUBLICATION_PERIOD, Period
from casecurve.plans.metrics import compute_county_changes
from casecurve.plans.rollups import aggregate_monthly_cases
from casecurve.scratch import materialize
from casecurve.sources.tables import Tables

# Set well above what convergence requires. A fit that reaches this limit raises an error.
MAX_ITERATIONS = 1_000

# K-means has converged once no centroid moves by more than this fraction of a county's cases.
TOLERANCE = 0.002


def compute_curve_shapes(
    changes: DataFrame, period: Period = PUBLICATION_PERIOD, min_cases: int = 100
) -> DataFrame:
    """Return each county's total cases over the period's months and one ``share_`` column per month.

    Counties with fewer than ``min_cases`` are dropped. Monthly totals made negative by corrections are clamped to 0.
    """

    def sum_month_cases(month: date) -> Column:
        return F.greatest(
            F.sum(F.when(F.col("month_start") == month, F.col("new_confirmed"))),
            F.lit(0),
        )

    monthly_cases = {
        f"share_{month:%Y_%m}": sum_month_cases(month) for month in period.months
    }
    total = sum(map(F.col, monthly_cases))
    return (
        aggregate_monthly_cases(changes)
        .groupBy(*COUNTY_KEY)
        .agg(*(cases.alias(name) for name, cases in monthly_cases.items()))
        .withColumn("new_confirmed", total)
        .filter(F.col("new_confirmed") >= min_cases)
        .withColumns(
            {name: F.col(name) / F.col("new_confirmed") for name in monthly_cases}
        )
    )


def cluster_shapes(
    shapes: DataFrame, num_clusters: int = 5, seed: int = 1
) -> DataFrame:
    """Assign each curve shape a k-means ``cluster_id`` and its Euclidean ``distance`` to the cluster mean."""
    shapes = materialize(shapes)
    share_cols = [name for name in shapes.columns if name.startswith("share_")]
    if shapes.isEmpty():
        assigned = shapes.withColumn("cluster_id", F.lit(0))
    else:
        vectors = VectorAssembler(inputCols=share_cols, outputCol="features").transform(
            shapes
        )
        kmeans = KMeans(
            k=num_clusters,
            seed=seed,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            predictionCol="cluster_id",
        )
        model = kmeans.fit(vectors)
        if model.summary.numIter >= MAX_ITERATIONS:
            raise RuntimeError(
                f"The clusters were still moving after {MAX_ITERATIONS} passes"
            )
        assigned = model.transform(vectors)
    # Recompute the means because the model's centroids lag the final assignment by one iteration.
    # There is only one row per cluster, so they are safe to broadcast.
    means = assigned.groupBy("cluster_id").agg(
        *(F.avg(name).alias(f"mean_{name}") for name in share_cols)
    )
    distance = F.sqrt(
        sum((F.col(name) - F.col(f"mean_{name}")) ** 2 for name in share_cols)
    )
    return assigned.join(F.broadcast(means), "cluster_id").select(
        *COUNTY_KEY, "new_confirmed", "cluster_id", distance.alias("distance")
    )


def curve_shape_clusters(
    spark: SparkSession, location: str, period: Period = PUBLICATION_PERIOD
) -> DataFrame:
    """Group counties into five clusters with similar monthly case distributions."""
    return cluster_shapes(
        compute_curve_shapes(
            compute_county_changes(Tables(spark, location).reports), period
        )
    )
