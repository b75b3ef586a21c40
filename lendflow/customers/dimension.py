"""Loading, change detection and repair for the SCD Type 2 customer dimension."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME, build_load_id
from lendflow.customers.extract import (
    FeedProgress,
    feed_progress,
    pending_updates,
    progress_loads,
    stage_customers,
    updates_through,
)
from lendflow.operators import versioning
from lendflow.operators.rows import latest_per_key
from lendflow.operators.skew import salted_join
from lendflow.session import run_concurrently
from lendflow.sources.catalog import CUSTOMER_MASTER, DIM_CUSTOMER
from lendflow.sources.storage import materialize
from lendflow.sources.warehouse import Place, Warehouse

CUSTOMER_DIMENSION = versioning.Dimension(
    key="customer_id",
    surrogate="dim_customer_sk",
    tracked=("full_name", "email", "account_status", "credit_score"),
)

_ATTRIBUTES = ["customer_id", "ssn_masked", *CUSTOMER_DIMENSION.tracked]


def customer_dimension_load(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    effective_date: date | None = None,
    null_safe: bool = False,
    staged: DataFrame | None = None,
) -> DataFrame:
    """Add versions for new or changed customers, expire the old ones and return the dimension.

    ``staged`` holds one row per customer and defaults to the full customer master. The effective
    date defaults to the run date. Changes to or from null are detected only with ``null_safe``.
    """
    warehouse = Warehouse(spark, source, target)
    if staged is None:
        staged = stage_customers(warehouse.read(CUSTOMER_MASTER))
    versions = warehouse.read_or_empty(DIM_CUSTOMER)
    first_key = versioning.next_surrogate_key(versions, CUSTOMER_DIMENSION)
    changes = versioning.detect_changes(
        staged, versions, CUSTOMER_DIMENSION, null_safe=null_safe, with_gone=False
    ).select(
        *_ATTRIBUTES,
        F.lit(effective_date or run_time.date()).alias("eff_start_date"),
        F.lit(None).cast("date").alias("eff_end_date"),
    )
    new_versions = versioning.build_dimension_versions(
        changes, CUSTOMER_DIMENSION, first_key
    )
    merged_versions = versioning.add_versions(
        versions, new_versions, CUSTOMER_DIMENSION
    )
    return warehouse.replace(
        DIM_CUSTOMER, merged_versions, build_load_id(run_time, "from", first_key)
    )


def get_added_versions(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Return the versions added by the first load at ``run_time`` and all later loads.

    The starting surrogate key is parsed from that first load's ID.
    """
    prefix = build_load_id(run_time, "from", "")
    first_load_id = next(
        load_id
        for load_id in warehouse.loads(DIM_CUSTOMER)
        if load_id.startswith(prefix)
    )
    first_key = int(first_load_id.removeprefix(prefix))
    return warehouse.read(DIM_CUSTOMER).filter(F.col("dim_customer_sk") >= first_key)


def scd2_history(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    through: date | None = None,
) -> DataFrame:
    """Incrementally apply the change feed to the customer dimension and return the dimension.

    Each customer gets one version per day with changes. The high-water mark is committed in the
    same write as the versions, so the next run resumes from it. A late-arriving update rebuilds
    the customer's history from its batch date onward; versions whose start date is unchanged keep
    their surrogate keys. ``through`` is the last date to process. Comparisons are null-safe.
    """
    warehouse = Warehouse(spark, source, target)
    versions = warehouse.read_or_empty(DIM_CUSTOMER)
    prev_watermark = feed_progress(warehouse, DIM_CUSTOMER)
    feed_df = updates_through(warehouse, through, prev_watermark)
    pending_df = pending_updates(feed_df, prev_watermark)
    new_watermark, first_key = run_concurrently(
        spark,
        lambda: FeedProgress(
            *pending_df.agg(F.max("batch_date"), F.max("update_id")).first()
        ),
        lambda: versioning.next_surrogate_key(versions, CUSTOMER_DIMENSION),
    )
    if new_watermark.last_day is None:
        return versions

    if prev_watermark:
        new_watermark = FeedProgress(*map(max, prev_watermark, new_watermark))
        replay_starts = materialize(
            pending_df.groupBy("customer_id").agg(F.min("batch_date").alias("since"))
        )
        replay_df = salted_join(
            feed_df, replay_starts, ["customer_id"], "inner"
        ).filter("batch_date >= since")
        first_feed_key = int(
            progress_loads(warehouse, DIM_CUSTOMER)[0].rpartition("_")[2]
        )
        versions, rolled_back_versions = versioning.roll_back_versions(
            versions, replay_starts, CUSTOMER_DIMENSION, first_feed_key
        )
        daily_updates = _get_latest_daily_updates(
            stage_customers(replay_df), rolled_back_versions
        )
    else:
        daily_updates = _get_latest_daily_updates(stage_customers(pending_df))
        rolled_back_versions = None
    changes = versioning.detect_daily_changes(
        daily_updates, versions, CUSTOMER_DIMENSION
    )
    new_versions = versioning.build_dimension_versions(
        changes, CUSTOMER_DIMENSION, first_key, rolled_back_versions
    )
    merged_versions = versioning.add_versions(
        versions, new_versions, CUSTOMER_DIMENSION
    )
    return warehouse.replace(
        DIM_CUSTOMER, merged_versions, f"{new_watermark.load}_{first_key}"
    )


def _get_latest_daily_updates(
    updates: DataFrame, rolled_back_versions: DataFrame | None = None
) -> DataFrame:
    """Return the latest staged row per customer and day.

    Days without an update fall back to the rolled-back version starting that day, if any.
    """
    order_cols = ["last_updated", "update_id"]
    staged = updates.selectExpr(
        *_ATTRIBUTES, *order_cols, "batch_date AS eff_start_date"
    )
    if rolled_back_versions is not None:
        fallback_df = rolled_back_versions.select(*_ATTRIBUTES, "eff_start_date")
        staged = staged.unionByName(fallback_df, allowMissingColumns=True)
    return latest_per_key(staged, ["customer_id", "eff_start_date"], order_cols).drop(
        *order_cols
    )


def detect_customer_changes(spark: SparkSession, source: Place) -> DataFrame:
    """Compare the customer master with the dimension to find new, changed and deleted customers."""
    warehouse = Warehouse(spark, source)
    staged = stage_customers(warehouse.read(CUSTOMER_MASTER)).select(*_ATTRIBUTES)
    return versioning.detect_changes(
        staged, warehouse.read(DIM_CUSTOMER), CUSTOMER_DIMENSION, null_safe=True
    ).select("customer_id", "change_type", "changed_columns", "dim_customer_sk")


def repair_customer_dimension(
    spark: SparkSession, source: Place, target: Place | None = None
) -> DataFrame:
    """Fix effective-date gaps and overlaps, and return all versions with a ``repaired`` flag."""
    warehouse = Warehouse(spark, source, target)
    repaired_df = versioning.repair_periods(
        warehouse.read(DIM_CUSTOMER), CUSTOMER_DIMENSION
    )
    warehouse.replace(DIM_CUSTOMER, repaired_df)
    return repaired_df
