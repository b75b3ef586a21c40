"""Column expressions for loan application payments and ratios."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lendflow.functions.money import monthly_payment, safe_divide

RATIO_DECIMAL_PLACES = 4


def level_payment() -> Column:
    """Return the monthly payment on the requested loan."""
    return monthly_payment(
        F.col("requested_amount"), F.col("interest_rate"), F.col("term_months")
    )


def annual_debt_service() -> Column:
    """Return the annualized payment on the requested loan."""
    return level_payment() * 12


def loan_to_value() -> Column:
    """Return the ratio of requested amount to collateral value, or null for an unsecured loan."""
    return F.round(
        safe_divide(F.col("requested_amount"), F.col("collateral_value")),
        RATIO_DECIMAL_PLACES,
    )
