"""Entity resolution for customer records, and person-level reporting."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME
from lendflow.customers.duplicates import NAME_THRESHOLD, identity_evidence
from lendflow.customers.extract import stage_customers
from lendflow.customers.validation import build_contact_rules
from lendflow.functions.money import exact_sum
from lendflow.loans.servicing import read_latest_loan_states
from lendflow.operators.graph import connected_components
from lendflow.operators.lookups import lookup
from lendflow.operators.pairs import link_to_smallest
from lendflow.operators.similar_names import similar_names
from lendflow.operators.skew import salted_join
from lendflow.operators.validation import validate
from lendflow.sources.catalog import CUSTOMER_MASTER, Table
from lendflow.sources.warehouse import Place, Warehouse

CUSTOMER_CLUSTERS = Table(
    "customer_clusters",
    "customer_id string NOT NULL, master_id string NOT NULL, cluster_size bigint NOT NULL",
)


def resolve_customer_entities(customers: DataFrame) -> DataFrame:
    """Map each ``customer_id`` to a ``master_id``, the lowest ID in its connected component.

    Edges come from strong matches, without enumerating all matching pairs. Records that share a
    match key are linked to one representative, and each distinct name spelling is compared once,
    represented by its lowest ID.
    """
    records = identity_evidence(customers)
    dob_name_key = F.expr("concat(date_of_birth, ' ', name)")
    exact_edges = link_to_smallest(
        records, "customer_id", ["ssn", "email", dob_name_key]
    )
    distinct_names = records.groupBy("date_of_birth", "name").agg(
        F.min("customer_id").alias("id")
    )
    fuzzy_edges = (
        similar_names(
            distinct_names, ["date_of_birth"], NAME_THRESHOLD, connecting_only=True
        )
        .join(
            distinct_names.toDF("date_of_birth", "name_1", "src"),
            ["date_of_birth", "name_1"],
        )
        .join(
            distinct_names.toDF("date_of_birth", "name_2", "dst"),
            ["date_of_birth", "name_2"],
        )
    )
    components = connected_components(
        exact_edges.union(fuzzy_edges.select("src", "dst"))
    )
    return (
        customers.select("customer_id")
        .join(
            components.withColumnRenamed("node", "customer_id"), "customer_id", "left"
        )
        .selectExpr("customer_id", "coalesce(root, customer_id) AS master_id")
    )


def customer_clusters(
    spark: SparkSession, source: Place, target: Place | None = None
) -> DataFrame:
    """Write and return the mapping from customer ID to master ID, with each cluster's size."""
    warehouse = Warehouse(spark, source, target)
    entity_map = resolve_customer_entities(warehouse.read(CUSTOMER_MASTER))
    duplicate_counts = (
        entity_map.filter("customer_id != master_id").groupBy("master_id").count()
    )
    clusters = lookup(entity_map, duplicate_counts, ["master_id"]).withColumn(
        "cluster_size", F.expr("1 + coalesce(count, 0)")
    )
    return warehouse.replace(CUSTOMER_CLUSTERS, clusters)


def compute_customer_exposure(
    spark: SparkSession, source: Place, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Aggregate loan exposure and delinquency per master ID, as of each loan's latest bill."""
    warehouse = Warehouse(spark, source)
    entity_map = resolve_customer_entities(warehouse.read(CUSTOMER_MASTER))
    loan_totals = (
        salted_join(
            read_latest_loan_states(warehouse, run_time),
            entity_map,
            ["customer_id"],
            "inner",
        )
        .groupBy("master_id")
        .agg(
            F.count("*").alias("loans"),
            exact_sum("outstanding_balance").alias("outstanding"),
            exact_sum("monthly_payment_due").alias("monthly_due"),
            F.expr("count_if(days_past_due > 30) AS delinquent_loans"),
            F.max("days_past_due").alias("worst_days_past_due"),
        )
    )
    return (
        entity_map.groupBy("master_id")
        .agg(F.count("*").alias("records"))
        .join(loan_totals, "master_id", "left")
        .fillna(0, ["loans", "outstanding", "monthly_due", "delinquent_loans"])
    )


def build_golden_records(spark: SparkSession, source: Place) -> DataFrame:
    """Build one golden record per master ID from the latest valid value of each attribute."""
    customers = Warehouse(spark, source).read(CUSTOMER_MASTER)
    validity_conditions = {
        "full_name": "true",
        "ssn_masked": "ssn_valid",
        "date_of_birth": "date_of_birth IS NOT NULL",
        "email": "email_valid",
        "phone_primary": "phone_valid",
        "full_address": "zip_valid",
    }
    latest_valid_exprs = (
        F.expr(
            f"max_by({column}, if({condition}, struct(last_updated, customer_id), NULL)) {column}"
        )
        for column, condition in validity_conditions.items()
    )
    return (
        stage_customers(validate(customers, build_contact_rules()))
        .join(resolve_customer_entities(customers), "customer_id")
        .groupBy("master_id")
        .agg(
            F.expr("count(*) AS records"),
            *latest_valid_exprs,
            F.expr("min(customer_since) customer_since"),
        )
    )
