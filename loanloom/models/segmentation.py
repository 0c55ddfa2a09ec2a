"""Unsupervised risk segmentation using k-means on standardized credit profile features."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from loanloom.functions.derived import ELIGIBLE_FOR_DEFAULT_MODEL
from loanloom.functions.sql import double_literal, to_aliased_columns
from loanloom.models.terms import standardized_terms
from loanloom.operators.sizes import repartition_deterministically
from loanloom.schema.fields import CREDIT_PROFILE_FIELDS
from loanloom.session import concurrently
from loanloom.sources.scratch import cached
from loanloom.sources.tables import literal_table
from loanloom.sources.warehouse import Warehouse

RISK_SEGMENTS_TABLE = "risk_segments"

NUM_SEGMENTS = 5

# K-means only finds a local optimum, so fit once per seed and keep the model with the lowest training cost.
SEEDS = (1, 2, 3, 4)

_SCALED_FEATURE_COLUMNS = tuple(f"z_{name}" for name in CREDIT_PROFILE_FIELDS)
_SEGMENT_COLUMNS = {
    "segment": "int",
    "size": "bigint",
    "default_rate": "double",
    **dict.fromkeys(_SCALED_FEATURE_COLUMNS, "double"),
}


def segment_applications(
    warehouse: Warehouse, staged_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Return each application's ``segment`` and its ``squared_distance`` from the segment mean.

    Segments are numbered in ascending order of credit utilization. Their centroids, sizes and observed
    default rates are written to the warehouse.
    """
    terms = standardized_terms(staged_df, CREDIT_PROFILE_FIELDS)
    feature_exprs = {
        column: term.expression for column, term in zip(_SCALED_FEATURE_COLUMNS, terms)
    }
    centroid_distances_expr = f"array({', '.join(map(_squared_distance, _fit_centroids(staged_df, feature_exprs, num_segments)))})"
    assigned_df = (
        staged_df.select("*", *to_aliased_columns(feature_exprs))
        .selectExpr("*", f"{centroid_distances_expr} AS distances")
        .selectExpr("*", "array_position(distances, array_min(distances)) AS cluster")
    )

    aggregations = {
        "size": "count(*)",
        "default_rate": f"avg(IF({ELIGIBLE_FOR_DEFAULT_MODEL}, int(default_90d), NULL))",
    }
    aggregations |= {column: f"avg({column})" for column in _SCALED_FEATURE_COLUMNS}
    clusters = (
        assigned_df.groupBy("cluster").agg(*to_aliased_columns(aggregations)).collect()
    )
    clusters_by_segment = dict(
        enumerate(
            sorted(clusters, key=lambda row: (row.z_credit_utilization, row.cluster)),
            start=1,
        )
    )
    with warehouse.transaction() as transaction:
        rows = [
            {"segment": segment_id, **cluster.asDict()}
            for segment_id, cluster in clusters_by_segment.items()
        ]
        transaction.replace(
            RISK_SEGMENTS_TABLE, literal_table(warehouse.spark, _SEGMENT_COLUMNS, rows)
        )

    segment_expr = "int(NULL)"
    distance_expr = "double(NULL)"
    for segment_id, cluster in clusters_by_segment.items():
        segment_expr = f"IF(cluster = {cluster.cluster}, {segment_id}, {segment_expr})"
        cluster_mean = [cluster[column] for column in _SCALED_FEATURE_COLUMNS]
        distance_expr = f"IF(cluster = {cluster.cluster}, {_squared_distance(cluster_mean)}, {distance_expr})"
    return assigned_df.selectExpr(
        "application_id",
        f"{segment_expr} AS segment",
        f"{distance_expr} AS squared_distance",
    )


def _squared_distance(centre: list[float]) -> str:
    return " + ".join(
        f"({column} - {double_literal(value)}) * ({column} - {double_literal(value)})"
        for column, value in zip(_SCALED_FEATURE_COLUMNS, centre)
    )


def _fit_centroids(
    staged_df: DataFrame, feature_exprs: dict[str, str], num_segments: int
) -> list[list[float]]:
    """Return the lowest-cost centroids across all seeds, or the distinct points if there are at most ``num_segments``."""
    profiles_df = staged_df.groupBy(*CREDIT_PROFILE_FIELDS).agg(
        count("*").alias("weight")
    )
    points_df = repartition_deterministically(
        profiles_df, CREDIT_PROFILE_FIELDS, staged_df.count()
    ).selectExpr(f"array({', '.join(feature_exprs.values())}) AS point", "weight")

    def fit_kmeans(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_segments,
            weightCol="weight",
            seed=seed,
            initSteps=3,
            maxIter=100,
            tol=0.005,
        )
        return estimator.fit(points_df.withColumn("features", array_to_vector("point")))

    with cached(points_df):
        distinct_points = points_df.select("point").distinct().take(num_segments + 1)
        if len(distinct_points) <= num_segments:
            return sorted(row.point for row in distinct_points) or [
                [0.0] * len(feature_exprs)
            ]
        best_model = min(
            concurrently(staged_df.sparkSession, fit_kmeans, SEEDS),
            key=lambda model: model.summary.trainingCost,
        )
        return [centroid.tolist() for centroid in best_model.clusterCenters()]
