"""Portfolio reports on volume, risk and delinquency."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME
from lendflow.functions.bands import Bands
from lendflow.functions.dates import fiscal_quarter
from lendflow.functions.money import exact_sum, share
from lendflow.loans.scoring import (
    CURRENT_SCORECARD,
    Scorecard,
    is_rate_missing,
    score_applications,
)
from lendflow.operators.rows import compute_group_rates
from lendflow.sources.catalog import LOAN_APPLICATION, LOAN_BALANCE, LOAN_RISK_SCORES
from lendflow.sources.warehouse import Place, Warehouse

DELINQUENCY_DAYS = (30, 60, 90)
DELINQUENCY_BANDS = Bands(
    DELINQUENCY_DAYS, ("UP_TO_30", "OVER_30", "OVER_60", "OVER_90"), closed="right"
)
CREDIT_BANDS = Bands(
    (650, 700, 750), ("UNDER_650", "650_TO_699", "700_TO_749", "750_AND_UP")
)


def with_days_past_due(
    applications: DataFrame, bills: DataFrame, run_time: datetime
) -> DataFrame:
    """Add ``days_past_due`` from each application's latest bill due by the run date, or null."""
    latest_delinquency = (
        bills.filter(
            F.col("application_id").isNotNull() & (F.col("due_date") <= run_time.date())
        )
        .groupBy("application_id")
        .agg(
            F.expr(
                "max(struct(due_date, days_past_due)).days_past_due AS days_past_due"
            )
        )
    )
    return applications.join(latest_delinquency, "application_id", "left")


def loan_portfolio(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Return all applications with ``stored_score``, ``stored_decision`` and ``days_past_due``."""
    scores = warehouse.read(LOAN_RISK_SCORES).selectExpr(
        "application_id", "risk_score AS stored_score", "decision AS stored_decision"
    )
    scored = warehouse.read(LOAN_APPLICATION).join(scores, "application_id", "left")
    return with_days_past_due(scored, warehouse.read(LOAN_BALANCE), run_time)


def build_outcome_conditions() -> dict[str, Column]:
    """Return the decline and delinquency conditions, keyed by output column name.

    Delinquency thresholds are cumulative: a loan 91 days past due matches all three.
    """
    delinquent = {
        f"delinquent_{days}": F.col("days_past_due") > days for days in DELINQUENCY_DAYS
    }
    return {"declines": F.col("stored_decision") == "AUTO_DECLINE", **delinquent}


def portfolio_summary(
    spark: SparkSession, source: Place, *, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Summarize counts, volume, mean risk and delinquency by fiscal quarter and loan type."""
    return (
        loan_portfolio(Warehouse(spark, source), run_time)
        .groupBy(
            fiscal_quarter("application_date").alias("fiscal_quarter"), "loan_type"
        )
        .agg(
            F.count("*").alias("total_loans"),
            exact_sum("requested_amount").alias("total_volume"),
            F.avg("stored_score").alias("avg_risk"),
            *(
                F.count_if(cond).alias(name)
                for name, cond in build_outcome_conditions().items()
            ),
        )
    )


def credit_band_outcomes(
    spark: SparkSession,
    source: Place,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    bands: Bands = CREDIT_BANDS,
) -> DataFrame:
    """Compute decline and delinquency rates by credit score band to validate the cutoffs."""
    portfolio = loan_portfolio(Warehouse(spark, source), run_time)
    return compute_group_rates(
        portfolio.withColumn("credit_band", bands.of(F.col("credit_score"))),
        keys=["credit_band"],
        size="applications",
        counts={
            "with_bills": F.col("days_past_due").isNotNull(),
            **build_outcome_conditions(),
        },
        rates={"decline_rate": "declines"},
    ).withColumn("delinquency_rate", share("delinquent_30", "with_bills"))


def scorecard_backtest(
    spark: SparkSession,
    source: Place,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    scorecard: Scorecard = CURRENT_SCORECARD,
) -> DataFrame:
    """Rescore all applications, and compare with the stored decisions and later delinquency."""
    rescored = score_applications(
        loan_portfolio(Warehouse(spark, source), run_time), scorecard
    )
    return (
        rescored.groupBy(
            F.expr("coalesce(stored_decision, 'NONE') AS old_decision"),
            F.when(is_rate_missing(), "MISSING_RATE")
            .otherwise(F.col("decision"))
            .alias("new_decision"),
        )
        .agg(
            F.count("*").alias("applications"),
            exact_sum("requested_amount").alias("volume"),
            F.count("days_past_due").alias("with_bills"),
            F.count_if(build_outcome_conditions()["delinquent_30"]).alias("delinquent"),
        )
        .withColumn("delinquency_rate", share("delinquent", "with_bills"))
    )


def delinquency_roll_rates(spark: SparkSession, source: Place) -> DataFrame:
    """Compute monthly roll rates between delinquency bands across consecutive bills."""
    bills = (
        Warehouse(spark, source)
        .read(LOAN_BALANCE)
        .groupBy("loan_id", "due_date")
        .agg(DELINQUENCY_BANDS.of(F.max("days_past_due")).alias("from_band"))
    )
    # Aggregating to one row per loan and due date keeps every window partition small.
    next_band = F.lead("from_band").over(
        Window.partitionBy("loan_id").orderBy("due_date")
    )
    return (
        bills.withColumn("to_band", next_band)
        .filter("to_band IS NOT NULL")
        .groupBy(
            F.trunc("due_date", "month").alias("due_month"), "from_band", "to_band"
        )
        .agg(F.count("*").alias("moves"))
        .withColumn(
            "_all", F.sum("moves").over(Window.partitionBy("due_month", "from_band"))
        )
        .withColumn("roll_rate", share("moves", "_all"))
        .drop("_all")
    )
