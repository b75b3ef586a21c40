"""Measure the downstream impact of a change or failure in each job.

The transitive closure of the dependency graph is quadratic in size, both for long chains and for
tables with many writers and readers, so job pairs are never materialized as rows. Instead, jobs are
indexed and grouped into blocks. A task computes the distance matrix for a pair of blocks (a tile)
and emits only its aggregates.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.estate.access import build_job_table_edges
from lendflow.estate.inventory import read_inventory
from lendflow.operators.graph import compute_hub_labels
from lendflow.operators.ordering import assign_keys
from lendflow.operators.skew import salted_join, estimate_partition_count
from lendflow.session import run_concurrently, pickle_module_by_value
from lendflow.sources.storage import materialize

pickle_module_by_value(__name__)

# Number of jobs along each axis of a distance matrix. Does not affect the results.
BLOCK_SIZE = 2048

_UNREACHABLE_DISTANCE = np.iinfo(np.int32).max
_TILE_TOTALS_SCHEMA = """origin long, direct_jobs long, downstream_jobs long, max_distance int,
    inner_domains long, first_domain long, last_domain long"""


def compute_downstream_impact(
    inventory: DataFrame, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute downstream job counts, domain count and maximum distance for each job."""
    edges = materialize(build_job_table_edges(inventory))
    # Paths run from one job's output tables to another's input tables. Distance is counted in jobs.
    forward, backward = compute_hub_labels(
        edges=edges.selectExpr("src", "dst", "int(access = 'READ') AS distance"),
        starts=edges.where("access = 'WRITE'").selectExpr(
            "job_id AS origin", "dst AS node"
        ),
        ends=edges.where("access = 'READ'").selectExpr("job_id AS goal", "src AS node"),
    )
    return aggregate_reachability(
        inventory,
        forward.withColumn("distance", F.col("distance") + 1),
        backward,
        block_size,
    )


def analyze_job_impact(
    spark: SparkSession, source: str, *, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Measure how far a change or failure in each job propagates through the dependency graph."""
    return compute_downstream_impact(
        materialize(read_inventory(spark, source, "settings")), block_size
    )


def aggregate_reachability(
    inventory: DataFrame,
    forward_labels: DataFrame,
    backward_labels: DataFrame,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Aggregate, for each job, the other jobs reachable from it through hub labels.

    Forward labels are ``origin, peak, distance`` and backward labels are ``goal, peak, distance``.
    A path exists when a forward and a backward label share a hub (``peak``).
    """
    jobs = assign_keys(
        inventory.select("domain", "job_id").distinct(), "no", ["domain", "job_id"], 0
    )
    domains = jobs.groupBy("domain").agg(F.min("no").alias("domain_no"))
    indexed_jobs = salted_join(jobs, domains, ["domain"]).selectExpr(
        "job_id", "no", "domain_no", f"no div {block_size} AS block"
    )

    def assign_blocks(ways: DataFrame) -> DataFrame:
        labels = ways.toDF("job_id", "peak", "distance")
        return materialize(
            salted_join(labels, indexed_jobs, ["job_id"], "inner").drop("job_id")
        )

    def join_opposite_blocks(ways: DataFrame, opposite_labels: DataFrame) -> DataFrame:
        hub_blocks = opposite_labels.selectExpr("peak", "block AS opposite").distinct()
        return salted_join(ways, hub_blocks, ["peak"], "inner")

    forward, backward = run_concurrently(
        inventory.sparkSession,
        lambda: assign_blocks(forward_labels),
        lambda: assign_blocks(backward_labels),
    )
    label_cols = ["no", "domain_no", "peak", "distance"]
    tile_keys = ["origins", "goals"]
    totals = (
        join_opposite_blocks(forward, backward)
        .selectExpr(
            "block AS origins", "opposite AS goals", "true AS is_up", *label_cols
        )
        .union(
            join_opposite_blocks(backward, forward).selectExpr(
                "opposite", "block", "false", *label_cols
            )
        )
        .repartition(estimate_partition_count(forward), *tile_keys)
        .groupBy(*tile_keys)
        .applyInPandas(_compute_tile_totals, _TILE_TOTALS_SCHEMA)
        .groupBy(F.col("origin").alias("no"))
        .agg(
            F.expr("sum(direct_jobs) AS direct_jobs"),
            F.expr("sum(downstream_jobs) AS downstream_jobs"),
            F.expr(
                "sum(inner_domains) + size(array_union(collect_set(first_domain), "
                "collect_set(last_domain))) AS downstream_domains"
            ),
            F.expr("max(max_distance) AS max_distance"),
        )
    )
    return jobs.join(totals, "no", "left").drop("no", "domain").fillna(0)


def _compute_tile_totals(ways: pd.DataFrame) -> pd.DataFrame:
    """Compute reachability totals from each job in a source block to one target block.

    Jobs are indexed in domain order, so only a block's first and last domains can span other
    blocks. Those two are returned by ID for deduplication, and the domains in between are counted.
    """
    forward = ways[ways.is_up]
    backward = ways[~ways.is_up]
    sources, row_indices = np.unique(forward.no, return_inverse=True)
    targets, first_indices, col_indices = np.unique(
        backward.no, return_index=True, return_inverse=True
    )
    dist_to_hub = forward.distance.to_numpy(np.int32)
    dist_from_hub = backward.distance.to_numpy(np.int32)
    distances = np.full((len(sources), len(targets)), _UNREACHABLE_DISTANCE, np.int32)
    backward_indices_by_hub = backward.groupby("peak").indices
    for hub, forward_indices in forward.groupby("peak").indices.items():
        backward_indices = backward_indices_by_hub[hub]
        cells = np.ix_(row_indices[forward_indices], col_indices[backward_indices])
        distances[cells] = np.minimum(
            distances[cells],
            dist_to_hub[forward_indices, None] + dist_from_hub[backward_indices],
        )

    is_reachable = (distances != _UNREACHABLE_DISTANCE) & (sources[:, None] != targets)
    distances *= is_reachable
    domains, domain_offsets = np.unique(
        backward.domain_no.to_numpy()[first_indices], return_index=True
    )
    reaches_domain = np.logical_or.reduceat(is_reachable, domain_offsets, axis=1)
    return pd.DataFrame(
        {
            "origin": sources,
            "direct_jobs": (distances == 1).sum(axis=1),
            "downstream_jobs": is_reachable.sum(axis=1),
            "max_distance": distances.max(axis=1),
            "inner_domains": reaches_domain[:, 1:-1].sum(axis=1),
            "first_domain": np.where(reaches_domain[:, 0], domains[0], None),
            "last_domain": np.where(reaches_domain[:, -1], domains[-1], None),
        }
    )
