"""Fit logistic regression models with Spark ML and store their weights in auditable tables."""

import math
from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.sources.catalog import Table
from lendflow.sources.warehouse import Warehouse

MODEL_WEIGHTS = Table(
    "model_weights",
    "model string NOT NULL, version string NOT NULL, name string NOT NULL, value double",
)
MODEL_QUALITY = Table("model_quality", MODEL_WEIGHTS.ddl)

INTERCEPT = "intercept"
Weights = Mapping[str, float]


def fit_logistic(
    examples: DataFrame, features: Sequence[str], shrinkage: float
) -> Weights:
    """Fit an L2-regularized logistic regression of the 0/1 ``label`` on non-null feature columns.

    If either class is missing, return an intercept-only model of the smoothed positive rate.
    """
    positives, negatives = examples.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)"
    ).first()
    if not positives or not negatives:
        return {INTERCEPT: math.log((positives + 0.5) / (negatives + 0.5))}
    vector = array_to_vector(F.array(*features).cast("array<double>"))
    estimator = LogisticRegression(regParam=shrinkage, tol=1e-3)
    model = estimator.fit(examples.select("label", vector.alias("features")))
    return {
        INTERCEPT: model.intercept,
        **dict(zip(features, map(float, model.coefficients))),
    }


def probability(weights: Weights) -> Column:
    """Return the predicted probability as a native Spark expression over the feature columns."""
    terms = (
        f"{value!r}D * {1 if name == INTERCEPT else name}"
        for name, value in weights.items()
    )
    return F.expr(f"1 / (1 + exp(-({' + '.join(terms)})))")


def save_model_values(
    warehouse: Warehouse,
    table: Table,
    model: str,
    version: str,
    model_values: Mapping[str, float | None],
) -> None:
    """Save a model version's weights or evaluation metrics. Saved values are never overwritten."""
    columns = {
        "name": list(model_values),
        "value": pa.array(model_values.values(), pa.float64()),
    }
    values_df = warehouse.spark.createDataFrame(pa.table(columns)).coalesce(1)
    versioned_df = values_df.withColumns(
        {"model": F.lit(model), "version": F.lit(version)}
    )
    warehouse.append(table, versioned_df, f"{model}_{version}")


def load_weights(warehouse: Warehouse, model: str, version: str) -> Weights | None:
    """Load a model version's weights, or return None if it has not been trained."""
    load_id = f"{model}_{version}"
    if load_id not in warehouse.loads(MODEL_WEIGHTS):
        return None
    return dict(
        warehouse.read_load(MODEL_WEIGHTS, load_id).select("name", "value").collect()
    )
