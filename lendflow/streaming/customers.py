"""Streaming jobs on the customer change feed: SCD Type 2 history and validation monitoring."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.customers.dimension import CUSTOMER_DIMENSION
from lendflow.customers.extract import stage_customers
from lendflow.customers.validation import build_contact_rules, validate_active_customers
from lendflow.functions.dates import hour_start
from lendflow.functions.money import share
from lendflow.operators.ordering import with_adjacent_value
from lendflow.operators.rows import filter_changed_since, latest_per_key, split_rows
from lendflow.operators.skew import salted_join
from lendflow.session import run_concurrently
from lendflow.sources.catalog import CUSTOMER_UPDATES, Table, hash_bucket
from lendflow.sources.warehouse import Place, Warehouse
from lendflow.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    run_stream,
    read_table_stream,
)

_TRACKED = CUSTOMER_DIMENSION.tracked
_TRACKED_DDL = "full_name string, email string, account_status string, credit_score int"

# Keep every update: a no-op update may start a new version if a late-arriving one precedes it.
CUSTOMER_CHANGE_LOG = Table(
    "customer_change_log",
    f"""customer_id string NOT NULL, valid_from timestamp_ntz NOT NULL, update_id bigint NOT NULL,
    {_TRACKED_DDL}""",
    partition_by=hash_bucket("customer_id"),
)

CUSTOMER_HISTORY = Table(
    "customer_history",
    f"""customer_id string NOT NULL, valid_from timestamp_ntz NOT NULL, valid_to timestamp_ntz,
    {_TRACKED_DDL}, is_current int NOT NULL""",
    partition_by=CUSTOMER_CHANGE_LOG.partition_by,
)

UPDATE_REJECTS = Table(
    "customer_update_rejects",
    """update_id bigint NOT NULL, customer_id string NOT NULL, last_updated timestamp_ntz NOT NULL,
    validation_errors string NOT NULL""",
)

HOURLY_VALIDATION = Table(
    "hourly_validation",
    """hour_start timestamp_ntz NOT NULL, checked bigint NOT NULL, rejected bigint NOT NULL,
    invalid_ssn bigint NOT NULL, invalid_email bigint NOT NULL, invalid_phone bigint NOT NULL,
    invalid_zip bigint NOT NULL""",
)


def build_customer_versions(changes_df: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions per customer, starting a new one when a tracked column changes."""
    key_cols = ["customer_id"]
    order_cols = ["valid_from"]
    tracked_values = F.struct(*_TRACKED)
    deduped_df = latest_per_key(changes_df, [*key_cols, *order_cols], ["update_id"])
    changed_df = with_adjacent_value(
        deduped_df, "_before", tracked_values, key_cols, order_cols, offset=-1
    ).filter(~tracked_values.eqNullSafe(F.col("_before")))
    versions_df = with_adjacent_value(
        changed_df, "valid_to", F.col("valid_from"), key_cols, order_cols, offset=1
    )
    return versions_df.withColumn("is_current", F.expr("int(valid_to IS NULL)"))


def update_customer_history(
    warehouse: Warehouse, changes_df: DataFrame, load_id: str
) -> None:
    """Log a batch of changes and rebuild each customer's history from their earliest change in it.

    Only the partitions containing those customers are read and rewritten.
    """
    warehouse.append(CUSTOMER_CHANGE_LOG, changes_df, load_id)
    min_valid_from = changes_df.agg(F.min("valid_from")).first()[0]
    if min_valid_from is None:
        return
    partitions = warehouse.partitions_of(CUSTOMER_HISTORY, changes_df)
    cutoffs_df = changes_df.groupBy("customer_id").agg(
        F.min("valid_from").alias("since")
    )
    recent_df = filter_changed_since(
        warehouse.read(CUSTOMER_CHANGE_LOG, partitions), "valid_from", min_valid_from
    )
    replay_df = salted_join(recent_df, cutoffs_df, ["customer_id"], "inner").filter(
        "valid_from >= since"
    )
    existing_df = warehouse.read_or_empty(CUSTOMER_HISTORY, partitions)
    history_df = salted_join(existing_df, cutoffs_df, ["customer_id"])
    affected_df, unchanged_df = split_rows(
        history_df, F.coalesce("valid_to", "since") >= F.col("since")
    )
    # Seed with the version in effect just before the cutoff, so earlier changes need no replay.
    seed_df = affected_df.filter("valid_from < since").drop("valid_to", "is_current")
    rebuilt_df = build_customer_versions(
        replay_df.unionByName(seed_df, allowMissingColumns=True).drop("since")
    )
    updated_df = unchanged_df.drop("since").unionByName(
        rebuilt_df.select(CUSTOMER_HISTORY.columns)
    )
    warehouse.replace_partitions(CUSTOMER_HISTORY, updated_df, partitions, load_id)


def stream_customer_history(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Update and return the SCD Type 2 history from the change feed, handling late arrivals."""
    warehouse = Warehouse(spark, source, target)
    updates_df = stage_customers(
        read_table_stream(warehouse.source, CUSTOMER_UPDATES, pace)
    )
    changes_df = updates_df.selectExpr(
        "customer_id", "last_updated valid_from", "update_id", *_TRACKED
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        update_customer_history(warehouse, batch_df, load_id)

    run_stream(warehouse, "customer_history", changes_df, process_batch, pace)
    return warehouse.read_or_empty(CUSTOMER_HISTORY)


def add_to_hourly_counts(
    warehouse: Warehouse, validated_df: DataFrame, load_id: str
) -> None:
    """Add a batch to the validation counts (one row per hour), unless it was already applied."""
    if load_id in warehouse.loads(HOURLY_VALIDATION):
        return
    increments_df = validated_df.select(
        hour_start(F.col("last_updated")).alias("hour_start"),
        F.lit(1).alias("checked"),
        F.expr("int(validation_errors IS NOT NULL) AS rejected"),
        *(
            F.expr(f"int(NOT {rule.flag}) AS {rule.code.lower()}")
            for rule in build_contact_rules()
        ),
    )
    hour_col, *count_cols = HOURLY_VALIDATION.columns
    totals_df = (
        increments_df.unionByName(warehouse.read_or_empty(HOURLY_VALIDATION))
        .groupBy(hour_col)
        .agg(*(F.expr(f"sum({name}) AS {name}") for name in count_cols))
    )
    warehouse.replace(HOURLY_VALIDATION, totals_df, load_id)


def stream_validation_monitor(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Validate and deduplicate active customers' updates, log rejects and return hourly counts."""
    warehouse = Warehouse(spark, source, target)
    validated_df = (
        validate_active_customers(
            read_table_stream(warehouse.source, CUSTOMER_UPDATES, pace)
        )
        .selectExpr(
            *UPDATE_REJECTS.columns, *(rule.flag for rule in build_contact_rules())
        )
        .dropDuplicates(["update_id"])
    )

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        rejected_df = batch_df.filter("validation_errors IS NOT NULL")
        run_concurrently(
            spark,
            lambda: warehouse.append(UPDATE_REJECTS, rejected_df, load_id),
            lambda: add_to_hourly_counts(warehouse, batch_df, load_id),
        )

    run_stream(warehouse, "validation_monitor", validated_df, process_batch, pace)
    counts_df = warehouse.read_or_empty(HOURLY_VALIDATION)
    return counts_df.withColumn("reject_rate", share("rejected", "checked"))
