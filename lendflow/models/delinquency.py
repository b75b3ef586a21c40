"""Delinquency probability model, used as a challenger to the manually weighted scorecard."""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME
from lendflow.functions.money import monthly_payment, safe_divide
from lendflow.functions.text import clean_upper
from lendflow.loans.portfolio import with_days_past_due
from lendflow.loans.ratios import loan_to_value
from lendflow.models import logistic
from lendflow.sources.catalog import LOAN_APPLICATION, LOAN_BALANCE
from lendflow.sources.storage import materialize
from lendflow.sources.warehouse import Place, Warehouse

MODEL_NAME = "delinquency"
# One-hot encoded loan types. Car loans and any other unlisted type form the reference category.
_LOAN_TYPES = ("PERSONAL", "LEASE", "REFINANCE", "MORTGAGE", "COMMERCIAL")


def application_features() -> dict[str, Column]:
    """Build non-null features from application columns only, clipped to limit outlier influence."""
    amount = F.col("requested_amount")
    income = F.col("annual_income")
    payments = 12 * monthly_payment(
        amount, F.expr("nvl(interest_rate, 0)"), F.col("term_months")
    )
    dti = safe_divide(
        payments + F.expr("greatest(existing_debt, 0)"), income, fallback=1.0
    )
    loan_type = clean_upper("loan_type")
    return {
        "credit": F.expr("least(greatest(credit_score, 300), 850) / 100"),
        "debt_to_income": F.least(dti, F.lit(1.0)),
        "loan_to_value": F.least(F.greatest(loan_to_value(), F.lit(0.0)), F.lit(2.0)),
        "years_employed": F.expr("least(greatest(employment_years, 0), 10)"),
        "employment_unknown": F.expr("int(employment_years IS NULL)"),
        "rate": F.expr("least(greatest(interest_rate, 0), 40)"),
        "log_amount": F.expr("log1p(greatest(requested_amount, 0))"),
        "log_income": F.expr("log1p(greatest(annual_income, 0))"),
        **{
            f"is_{name.lower()}": (loan_type == name).cast("int")
            for name in _LOAN_TYPES
        },
    }


def compute_ranking_metrics(scored: DataFrame) -> dict[str, float | None]:
    """Compute the row count, delinquency rate and ROC AUC from ``label`` and ``probability``."""
    # Rounding caps the unpartitioned window at 100,001 rows, with negligible effect on AUC.
    buckets = scored.groupBy(F.round("probability", 5).alias("level")).agg(
        F.expr("double(count_if(label = 1)) AS bad"),
        F.expr("double(count_if(label = 0)) AS good"),
    )
    cumulative = buckets.withColumn(
        "good_so_far", F.sum("good").over(Window.orderBy("level"))
    )
    metrics = cumulative.selectExpr(
        "nvl(sum(bad + good), 0) AS rows",
        "try_divide(sum(bad), sum(bad + good)) AS delinquency_rate",
        "try_divide(sum(bad * (good_so_far - good / 2)), sum(bad) * sum(good)) AS area_under_roc",
    )
    return metrics.first().asDict()


def delinquency_model(
    spark: SparkSession,
    source: Place,
    target: Place | None = None,
    *,
    run_time: datetime = DEFAULT_RUN_TIME,
    test_from: date = date(2023, 1, 1),
    version: str = "v1",
) -> DataFrame:
    """Predict the probability that each application's loan becomes over 30 days past due.

    If ``version`` has no stored weights, train it on billed applications from before ``test_from``.
    Scoring always uses the stored weights. The remaining billed applications form the test set.
    """
    warehouse = Warehouse(spark, source, target)
    features = application_features()
    split = (
        F.when(F.col("days_past_due").isNull(), "UNLABELLED")
        .when(F.col("application_date") < test_from, "TRAIN")
        .otherwise("TEST")
    )
    applications = warehouse.read(LOAN_APPLICATION)
    bills = warehouse.read(LOAN_BALANCE)
    with_delinquency = with_days_past_due(applications, bills, run_time)
    examples = materialize(
        with_delinquency.select(
            "application_id",
            split.alias("data_split"),
            F.expr("int(days_past_due > 30) AS label"),
            *(expr.alias(name) for name, expr in features.items()),
        )
    )
    if logistic.load_weights(warehouse, MODEL_NAME, version) is None:
        training = examples.filter("data_split = 'TRAIN'")
        weights = logistic.fit_logistic(training, list(features), shrinkage=0.005)
        logistic.save_model_values(
            warehouse, logistic.MODEL_WEIGHTS, MODEL_NAME, version, weights
        )

    probability = logistic.probability(
        logistic.load_weights(warehouse, MODEL_NAME, version)
    )
    scored = examples.select(
        "application_id", "data_split", "label", probability.alias("probability")
    )
    metrics = compute_ranking_metrics(scored.filter("data_split = 'TEST'"))
    logistic.save_model_values(
        warehouse, logistic.MODEL_QUALITY, MODEL_NAME, version, metrics
    )
    return scored
