"""Rank unreconciled payments by anomaly score for review before settlement."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.functions.money import share
from lendflow.operators.lookups import lookup
from lendflow.operators.ordering import assign_keys
from lendflow.payments.matching import read_amounts_due, with_bill_due
from lendflow.sources.catalog import INCOMING_PAYMENTS, PAYMENT_REVIEWS
from lendflow.sources.storage import materialize
from lendflow.sources.warehouse import Place, Warehouse

REVIEW_THRESHOLD = 3.0

# Per-loan prior, weighted as this many pseudo-observations: payments center on the billed amount
# (standard deviation about 15 percent) and the due date (standard deviation 5 days).
_PRIOR_PAYMENTS = 2
_PRIOR_SPREAD = {"amount": 0.15, "timing": 5.0}
# Prior probability of each payment method the loan has not used, with the same prior weight.
_PRIOR_METHOD_SHARE = 0.2
_NO_BILL_ANOMALY_SCORE = 3.0


def score_payments(payments: DataFrame, bills: DataFrame) -> DataFrame:
    """Add amount, timing and method anomaly scores, the overall score and the main ``reason``.

    Uses per-loan leave-one-out statistics so that a payment cannot bias its own baseline. Each
    payment is subtracted from its loan's aggregate sums, which avoids collecting payment histories.
    """
    billed = with_bill_due(payments, bills)
    # Treat a payment near the end of a billing cycle as an early payment of the next bill.
    features = materialize(
        billed.selectExpr(
            "*",
            "asinh(payment_amount) - asinh(amount_due) AS amount",
            "double(pmod(datediff(payment_date, due_date) + 7, 30) - 7) AS timing",
        )
    )
    loan_stats = features.groupBy("loan_id").agg(
        F.expr("count(*) - 1 AS others"),
        F.expr(f"count(amount) - 1 + {_PRIOR_PAYMENTS} AS weight"),
        *(F.expr(f"sum({name}) AS {name}_sum") for name in _PRIOR_SPREAD),
        *(F.expr(f"sum({name} * {name}) AS {name}_squares") for name in _PRIOR_SPREAD),
    )
    method_keys = ["loan_id", "payment_method"]
    method_counts = features.groupBy(method_keys).agg(
        F.expr("count(*) - 1 AS others_alike")
    )
    method_share = f"""(others_alike + {_PRIOR_PAYMENTS * _PRIOR_METHOD_SHARE}D)
        / (others + {_PRIOR_PAYMENTS * _PRIOR_METHOD_SHARE}D)"""
    return lookup(
        features, lookup(method_counts, loan_stats, ["loan_id"]), method_keys
    ).selectExpr(
        *billed.columns,
        *(f"{_surprise(name)} AS {name}_surprise" for name in _PRIOR_SPREAD),
        f"abs(ln({method_share})) AS method_surprise",
        f"""amount_surprise + timing_surprise + method_surprise
            + if(due_date IS NULL, {_NO_BILL_ANOMALY_SCORE}D, 0) AS anomaly_score""",
        """CASE WHEN due_date IS NULL THEN 'NO_BILL'
                WHEN amount_surprise >= greatest(timing_surprise, method_surprise) THEN 'AMOUNT'
                WHEN timing_surprise >= method_surprise THEN 'TIMING'
                ELSE 'METHOD' END AS reason""",
    )


def payment_anomalies(
    spark: SparkSession, source: Place, *, review_above: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Rank unreconciled payments by descending anomaly score and flag those needing review."""
    warehouse = Warehouse(spark, source)
    detail_cols = ["loan_id", "payment_date", "payment_amount", "payment_method"]
    payments = warehouse.read(INCOMING_PAYMENTS).select(
        "payment_id", *detail_cols, "reconciled"
    )
    score_cols = [
        "amount_surprise",
        "timing_surprise",
        "method_surprise",
        "anomaly_score",
    ]
    scored = (
        score_payments(payments, read_amounts_due(warehouse))
        .filter("reconciled = 'N'")
        .selectExpr(
            "payment_id",
            *detail_cols,
            "amount_due",
            *(f"round({column}, 4) AS {column}" for column in score_cols),
            "reason",
        )
    )
    ranked = assign_keys(scored, "review_rank", [F.desc("anomaly_score"), "payment_id"])
    return ranked.withColumn("needs_review", F.col("anomaly_score") >= review_above)


def anomaly_hit_rates(
    spark: SparkSession, source: Place, *, review_above: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Compute the confirmed error or fraud rate for flagged and unflagged unreconciled payments.

    Uses each payment's latest completed review. Use the results to tune ``review_above``.
    """
    reviews = (
        Warehouse(spark, source).read(PAYMENT_REVIEWS).filter("outcome IS NOT NULL")
    )
    scored = payment_anomalies(spark, source, review_above=review_above)
    with_outcomes = lookup(
        scored, reviews, ["payment_id"], order_by=["reviewed_at", "review_id"]
    )
    return (
        with_outcomes.groupBy("needs_review", "reason")
        .agg(
            F.count("*").alias("payments"),
            F.count("outcome").alias("reviewed"),
            F.count_if(F.col("outcome").isin("ERROR", "FRAUD")).alias("found_bad"),
        )
        .withColumn("hit_rate", share("found_bad", "reviewed"))
    )


def _surprise(name: str) -> str:
    """Build SQL for ln(1 + z^2), where z is the feature's leave-one-out z-score within its loan.

    The log transform accounts for the feature's heavy-tailed distribution.
    """
    mean = f"({name}_sum - {name}) / weight"
    prior_sum_squares = _PRIOR_PAYMENTS * _PRIOR_SPREAD[name] ** 2
    mean_square = f"({name}_squares - {name} * {name} + {prior_sum_squares}D) / weight"
    return f"nvl(log1p(try_divide(pow({name} - {mean}, 2), {mean_square} - pow({mean}, 2))), 0)"
