"""Threshold-based binning of numeric values into labels or scores."""

from dataclasses import dataclass
from itertools import pairwise
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Bands:
    """Bins defined by ascending ``cuts``, with ``labels`` for the ranges below, between and above.

    A value equal to a cut falls in the upper band, or in the lower band if ``closed="right"``.
    Null values get the ``missing`` label.
    """

    cuts: tuple[float, ...]
    labels: tuple[str, ...] | tuple[float, ...]
    missing: str | float | None = None
    closed: Literal["left", "right"] = "left"

    def __post_init__(self) -> None:
        if len(self.labels) != len(self.cuts) + 1:
            raise ValueError("bands need exactly one more label than cuts")
        if any(lower >= upper for lower, upper in pairwise(self.cuts)):
            raise ValueError("cuts must be strictly ascending")

    def of(self, value: Column) -> Column:
        """Return the label of the band containing ``value``."""
        band_expr = F.when(value.isNull(), self.missing)
        for cut, label in zip(self.cuts, self.labels):
            band_expr = band_expr.when(
                value < cut if self.closed == "left" else value <= cut, label
            )
        return band_expr.otherwise(self.labels[-1])
