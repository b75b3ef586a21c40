"""Reconciliation of actual payments against expected amounts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.functions.money import to_minor_units

_DECIMAL_PLACES = 4


def match_status(difference: Column, tolerance: Decimal | int) -> Column:
    """Classify the exact difference (paid minus expected); null means no payment was expected."""
    return (
        F.when(difference.isNull(), "UNMATCHED")
        .when(difference > tolerance, "OVERPAYMENT")
        .when(difference < -tolerance, "UNDERPAYMENT")
        .otherwise("MATCHED")
    )


def reconcile(
    df: DataFrame, actual_col: str, expected_col: str, tolerance: float
) -> DataFrame:
    """Add ``match_status`` and the absolute ``variance``, then round all three amounts to cents.

    Amounts are compared exactly, in ten-thousandths of a dollar, to avoid floating-point error:
    as doubles, 100.01 and 100.00 differ by more than a cent.
    """
    minor_units = {
        name: to_minor_units(F.col(name), _DECIMAL_PLACES)
        for name in (actual_col, expected_col)
    }
    difference_sql = f"({actual_col} - {expected_col})"
    tolerance_units = int(Decimal(str(tolerance)).scaleb(_DECIMAL_PLACES))
    amount_exprs = {
        actual_col: actual_col,
        expected_col: expected_col,
        "variance": f"abs{difference_sql}",
    }
    rounded = {
        name: F.expr(f"(({units} + if({units} < 0, -50, 50)) div 100) / 100")
        for name, units in amount_exprs.items()
    }
    status = match_status(F.expr(difference_sql), tolerance_units)
    return df.withColumns(minor_units).withColumns({**rounded, "match_status": status})
