"""Score applications with the weighted scorecard and write back the decisions."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME, build_load_id
from lendflow.functions.bands import Bands
from lendflow.functions.dates import timestamp_literal
from lendflow.functions.money import safe_divide
from lendflow.loans.ratios import (
    RATIO_DECIMAL_PLACES,
    loan_to_value,
    annual_debt_service,
)
from lendflow.operators.merge import update_from
from lendflow.operators.rows import filter_trailing_window
from lendflow.operators.scorecard import Factor, apply_scorecard
from lendflow.operators.skew import salted_join
from lendflow.session import run_concurrently
from lendflow.sources.catalog import (
    CUSTOMER_MASTER,
    LOAN_APPLICATION,
    LOAN_RISK_SCORES,
    Table,
)
from lendflow.sources.storage import materialize
from lendflow.sources.warehouse import Place, Warehouse

SCORING_REJECTS = Table(
    "scoring_rejects",
    """application_id string NOT NULL, validation_errors string NOT NULL,
    flagged_at timestamp_ntz NOT NULL""",
)

STATUS_UPDATE_LOG = Table(
    "status_update_log",
    """application_id string NOT NULL, customer_id string NOT NULL, decision string NOT NULL,
    risk_score int NOT NULL, scored_at timestamp_ntz NOT NULL""",
)

MODEL_VERSION = "v3.2"
# Sentinel debt-to-income ratio for applicants with no income.
_DTI_WITHOUT_INCOME = 999.0


@dataclass(frozen=True)
class Scorecard:
    """Weighted scoring factors, risk tiers and decision bands. A higher score means lower risk.

    A factor may reference any application column or ``dti``, the unrounded debt-to-income ratio.
    """

    factors: tuple[Factor, ...] = (
        Factor(
            "credit", "credit_score", Bands((650, 700, 750), (25, 50, 75, 100)), 0.4
        ),
        Factor(
            "employment",
            "employment_years",
            Bands((2, 5), (50, 75, 100), missing=50),
            0.2,
        ),
        Factor("dti", "dti", Bands((0.36, 0.43, 0.50), (100, 75, 50, 25)), 0.4),
    )
    tiers: Bands = Bands((60, 80), ("HIGH", "MEDIUM", "LOW"))
    decisions: Bands = Bands(
        (50, 70), ("AUTO_DECLINE", "MANUAL_REVIEW", "AUTO_APPROVE")
    )


CURRENT_SCORECARD = Scorecard()


def is_rate_missing() -> Column:
    """Check for a positive income with a null interest rate, which leaves DTI undefined."""
    return F.expr("annual_income > 0 AND interest_rate IS NULL")


def score_applications(
    applications: DataFrame,
    scorecard: Scorecard = CURRENT_SCORECARD,
    model_version: str = MODEL_VERSION,
) -> DataFrame:
    """Add each application's risk score, tier, ratios, decision and decision factors.

    Applications matching :func:`is_rate_missing` get a null score and decision.
    """
    debt = annual_debt_service() + F.expr("coalesce(existing_debt, 0)")
    with_dti = applications.withColumn(
        "dti", safe_divide(debt, F.col("annual_income"), _DTI_WITHOUT_INCOME)
    )
    score = F.col("score")
    return apply_scorecard(with_dti, scorecard.factors).withColumns(
        {
            "risk_score": score,
            "risk_tier": scorecard.tiers.of(score),
            "dti_ratio": F.round("dti", RATIO_DECIMAL_PLACES),
            "ltv_ratio": loan_to_value(),
            "decision": scorecard.decisions.of(score),
            "decision_factors": F.concat(
                "score_factors", F.lit(f";model={model_version}")
            ),
        }
    )


def read_pending_applications(warehouse: Warehouse) -> DataFrame:
    """Read applications pending review whose customer exists in the customer master."""
    pending = warehouse.read(LOAN_APPLICATION).filter("status = 'PENDING_REVIEW'")
    customers = warehouse.read(CUSTOMER_MASTER).select("customer_id")
    return salted_join(pending, customers, ["customer_id"], "inner")


def build_scoring_rejects(applications: DataFrame, run_time: datetime) -> DataFrame:
    """Build reject log rows for applications that cannot be scored."""
    return applications.filter(is_rate_missing()).select(
        "application_id",
        F.lit("MISSING_RATE;").alias("validation_errors"),
        timestamp_literal(run_time).alias("flagged_at"),
    )


def read_recent_scores(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Read scores and decisions recorded since the start of the day before the run date."""
    recent = filter_trailing_window(
        warehouse.read(LOAN_RISK_SCORES), "scored_at", run_time, days=1
    )
    return recent.selectExpr(*STATUS_UPDATE_LOG.columns)


def loan_risk_scoring(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    model_version: str = MODEL_VERSION,
    scorecard: Scorecard = CURRENT_SCORECARD,
) -> DataFrame:
    """Score pending applications, upsert the scores and decisions, and return this run's rows."""
    warehouse = Warehouse(spark, source, target)
    # This small DataFrame is reused by both sides of the upsert, the reject log and the caller.
    pending = materialize(read_pending_applications(warehouse))
    scores = (
        score_applications(pending.filter(~is_rate_missing()), scorecard, model_version)
        .withColumn("scored_at", timestamp_literal(run_time))
        .selectExpr(*LOAN_RISK_SCORES.columns)
    )
    load_id = build_load_id(run_time)
    run_concurrently(
        spark,
        lambda: warehouse.upsert(LOAN_RISK_SCORES, scores, load_id),
        lambda: warehouse.append(
            SCORING_REJECTS, build_scoring_rejects(pending, run_time), load_id
        ),
    )
    return scores


def loan_status_update(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    scores: DataFrame | None = None,
) -> DataFrame:
    """Update applications with recent decisions, log the updates and return all applications.

    Pass ``scores`` to reuse an existing result of :func:`read_recent_scores`.
    """
    warehouse = Warehouse(spark, source, target)
    if scores is None:
        scores = read_recent_scores(warehouse, run_time)
    updated = update_from(
        warehouse.read(LOAN_APPLICATION),
        scores,
        keys=["application_id"],
        assignments={
            "status": "decision",
            "risk_score": "risk_score",
            "last_updated": timestamp_literal(run_time),
        },
    )
    load_id = build_load_id(run_time)
    applications, _ = run_concurrently(
        spark,
        lambda: warehouse.replace(LOAN_APPLICATION, updated, load_id),
        lambda: warehouse.append(STATUS_UPDATE_LOG, scores, load_id),
    )
    return applications
