"""Weighted scorecards over banded factors."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.functions.bands import Bands


@dataclass(frozen=True)
class Factor:
    """A scorecard factor: its input column, points per band, and weight."""

    name: str
    column: str
    points: Bands
    weight: float


def apply_scorecard(df: DataFrame, factors: Sequence[Factor]) -> DataFrame:
    """Add ``score`` and its breakdown ``score_factors``, such as ``credit=100;dti=50``.

    The score is the weighted sum of the points, truncated to an integer. The sum uses decimals so
    that floating-point error cannot truncate a score of exactly 70 to 69.
    """
    points_cols = [f"_points_{i}" for i in range(len(factors))]
    with_points = df.withColumns(
        {
            column: f.points.of(F.col(f.column))
            for column, f in zip(points_cols, factors)
        }
    )
    weighted_sum = sum(
        F.col(column) * Decimal(str(f.weight))
        for column, f in zip(points_cols, factors)
    )
    breakdown = [
        F.concat(F.lit(f"{f.name}="), column) for column, f in zip(points_cols, factors)
    ]
    return with_points.withColumns(
        {
            "score": weighted_sum.cast("int"),
            "score_factors": F.concat_ws(";", *breakdown),
        }
    ).drop(*points_cols)
