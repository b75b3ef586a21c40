"""Cluster job definitions by structure so that each cluster can share a conversion template."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.estate.inventory import read_inventory
from lendflow.sources.catalog import Table
from lendflow.sources.storage import materialize
from lendflow.sources.warehouse import Warehouse

JOB_ARCHETYPES = Table(
    "job_archetypes",
    "archetype int NOT NULL, mean_vector array<double> NOT NULL, size bigint NOT NULL",
)

# A job's feature vector (the ``shape`` column) holds ln(1 + size) of each array, in this order.
_FEATURE_EXPRS = (
    "filter(nodes.component_name, name -> contains(name, 'Input'))",
    "filter(nodes.component_name, name -> contains(name, 'Output'))",
    "filter(nodes.component_name, name -> name = 'tMap')",
    "filter(nodes.component_name, name -> name = 'tDBRow')",
    "flatten(nodes.expressions)",
)
_FEATURE_INDICES = range(len(_FEATURE_EXPRS))
_MOST_ATTEMPTS = 40


def job_archetypes(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    archetypes: int = 8,
    unexplained: float = 0.2,
) -> DataFrame:
    """Return each job file's cluster (archetype) and its distance from the cluster mean.

    Produces ``archetypes`` clusters, or fewer if there are not enough distinct feature vectors, and
    stores their means and sizes. K-means is retried with a new seed while the fraction of variance
    unexplained exceeds ``unexplained``. Raises ``RuntimeError`` if no attempt succeeds.
    """
    warehouse = Warehouse(spark, source, target)
    features_sql = ", ".join(f"log1p(size({expr}))" for expr in _FEATURE_EXPRS)
    jobs = read_inventory(spark, source, "expressions")
    job_features = materialize(
        jobs.selectExpr("path", f"array({features_sql}) AS shape")
    )
    distances_sql = _centroid_distances_sql(
        _fit_centroids(job_features, archetypes, unexplained)
    )
    assigned = job_features.selectExpr(
        "*", f"{distances_sql} AS to_centres"
    ).selectExpr(
        "path",
        "shape",
        "int(array_position(to_centres, array_min(to_centres))) - 1 AS archetype",
    )
    cluster_stats = assigned.groupBy("archetype").agg(
        F.array(*(F.expr(f"avg(shape[{i}])") for i in _FEATURE_INDICES)).alias(
            "mean_vector"
        ),
        F.count("*").alias("size"),
    )
    squared_distance = _squared_distance_sql(
        [f"mean_vector[{i}]" for i in _FEATURE_INDICES]
    )
    broadcast_stats = F.broadcast(warehouse.replace(JOB_ARCHETYPES, cluster_stats))
    return assigned.join(broadcast_stats, "archetype").selectExpr(
        "path", "archetype", f"sqrt({squared_distance}) AS distance"
    )


def _fit_centroids(
    job_features: DataFrame, k: int, unexplained: float
) -> list[list[float]]:
    """Fit k-means on distinct feature vectors weighted by file count, with no empty clusters."""
    vector_counts = materialize(job_features.groupBy("shape").count().orderBy("shape"))
    first_rows = vector_counts.select("shape").take(k + 1)
    if len(first_rows) <= k:
        return sorted(row.shape for row in first_rows)
    points = vector_counts.select(
        array_to_vector(F.col("shape")).alias("features"), "count"
    )
    sum_squares_exprs = (
        f"sum(count * pow(shape[{i}], 2)) - pow(sum(count * shape[{i}]), 2) / sum(count)"
        for i in _FEATURE_INDICES
    )
    max_cost = (
        unexplained * vector_counts.selectExpr(" + ".join(sum_squares_exprs)).first()[0]
    )
    for seed in range(_MOST_ATTEMPTS):
        model = KMeans(k=k, weightCol="count", seed=seed, tol=0.01 / (1 + seed)).fit(
            points
        )
        centroids = sorted(centroid.tolist() for centroid in model.clusterCenters())
        all_clusters_nonempty = len(centroids) == k and all(model.summary.clusterSizes)
        if all_clusters_nonempty and model.summary.trainingCost <= max_cost:
            return centroids
    raise RuntimeError(
        f"{k} archetypes leave over {unexplained:.0%} unexplained; allow more"
    )


def _squared_distance_sql(coordinates: list[str]) -> str:
    return " + ".join(
        f"pow(shape[{i}] - {value}, 2)"
        for i, value in zip(_FEATURE_INDICES, coordinates)
    )


def _centroid_distances_sql(centroids: list[list[float]]) -> str:
    exprs = (
        _squared_distance_sql([f"{value!r}D" for value in centroid])
        for centroid in centroids
    )
    return f"CAST(array({', '.join(exprs)}) AS array<double>)"
