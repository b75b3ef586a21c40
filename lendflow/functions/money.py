"""Money arithmetic.

Amounts are decimals in the source database but arrive as doubles. Like ``round``, casting a double
to a decimal uses its shortest decimal representation, which recovers the source value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cap the compound growth factor to keep the payment formula finite for any term. The payment
# converges to interest-only well before this limit.
_MAX_GROWTH_FACTOR = 1e200


def to_decimal(amount: Column) -> Column:
    """Cast an amount to a decimal with scale 4 to avoid floating-point error in comparisons."""
    return amount.cast("decimal(24,4)")


def exact_sum(amount: str) -> Column:
    """Sum a column of doubles as decimals so that the total does not depend on row order."""
    return F.sum(F.col(amount).cast("decimal(38,12)")).cast("double")


def to_minor_units(amount: Column, scale: int) -> Column:
    """Convert an amount to integer units of ``10**-scale``, rounding half away from zero.

    Returns null if the result is not representable. Only amounts that are near a rounding tie or
    very large use the slower decimal path.
    """
    scaled = amount * 10**scale
    use_fast_path = (F.abs(scaled - F.rint(scaled)) < 0.25) & (F.abs(scaled) < 1e14)
    scaled_decimal = amount.try_cast(f"decimal(20,{scale})") * 10**scale
    return F.when(use_fast_path, F.rint(scaled).cast("bigint")).otherwise(
        scaled_decimal.try_cast("bigint")
    )


def to_cents(amount: Column) -> Column:
    """Convert dollars to integer cents."""
    return to_minor_units(amount, 2)


def from_cents(cents: Column) -> Column:
    """Convert integer cents to dollars."""
    return F.round(cents / 100.0, 2)


def currency_text(amount: Column) -> Column:
    """Format an amount as US currency, e.g. ``-$1,234.50``, rounding its exact value half-even."""
    prefix = F.when(amount < 0, "-$").otherwise("$")
    return F.concat(prefix, F.format_number(F.abs(amount), 2))


def is_valid_amount(amount: Column, limit: float) -> Column:
    """Check whether an amount is finite, positive and at most ``limit``."""
    return (
        amount.isNotNull() & (amount > 0) & (amount <= limit) & (amount < float("inf"))
    )


def safe_divide(
    numerator: Column, denominator: Column, fallback: float | None = None
) -> Column:
    """Divide if the denominator is positive; otherwise return ``fallback``."""
    return F.when(denominator > 0, numerator / denominator).otherwise(fallback)


def share(count_col: str, total_col: str, scale: int = 4) -> Column:
    """Return the rounded ratio of a count to a total, or 0 if the total is 0."""
    return F.round(safe_divide(F.col(count_col), F.col(total_col), 0.0), scale)


def monthly_payment(amount: Column, annual_percent: Column, months: Column) -> Column:
    """Calculate the fixed monthly payment for an amortizing loan, rounded to cents.

    Returns null if the rate or term is null, and 0 if the principal or term is not positive. An
    interest-free loan is split evenly and left unrounded.
    """
    monthly_rate = annual_percent / 100 / 12
    growth_factor = F.least(F.pow(1 + monthly_rate, months), F.lit(_MAX_GROWTH_FACTOR))
    return (
        F.when(annual_percent.isNull() | months.isNull(), None)
        .when((amount <= 0) | (months <= 0), 0.0)
        .when(1 + monthly_rate <= 1, amount / months)
        .otherwise(
            F.round(amount * (monthly_rate * growth_factor) / (growth_factor - 1), 2)
        )
    )
