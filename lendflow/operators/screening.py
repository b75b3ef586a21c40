"""DataFrame-level validation and formatting of identifiers, amounts and date strings.

Each operator takes a DataFrame and the names of its input columns, and adds its result columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendflow.functions import dates, identifiers, money
from lendflow.functions.text import strip_padding
from lendflow.operators.validation import OnError


def screen_ssns(df: DataFrame, ssn_col: str, show_last: int = 4) -> DataFrame:
    """Add ``ssn_valid``, ``ssn_formatted`` and ``ssn_masked``."""
    ssn = F.col(ssn_col)
    return df.withColumns(
        {
            "ssn_valid": identifiers.is_valid_ssn(ssn),
            "ssn_formatted": identifiers.format_ssn(ssn),
        }
    ).withColumn(
        "ssn_masked", identifiers.mask_digits(F.col("ssn_formatted"), show_last)
    )


def screen_account_numbers(
    df: DataFrame, account_col: str, show_last: int = 4
) -> DataFrame:
    """Add ``account_valid``, ``luhn_valid`` and ``reference_masked`` for an account or card."""
    account_number = F.col(account_col)
    return df.withColumns(
        {
            "account_valid": identifiers.is_valid_account(account_number),
            "luhn_valid": identifiers.passes_luhn(account_number),
            "reference_masked": identifiers.mask_digits(account_number, show_last),
        }
    )


def screen_amounts(
    df: DataFrame,
    amount_col: str,
    *,
    limit: float,
    places: int = 2,
    in_cents: bool = False,
    rate: str | None = None,
    term: str | None = None,
) -> DataFrame:
    """Add ``amount_rounded``, ``amount_cents``, ``amount_text`` and ``amount_valid``.

    The amount is in dollars, or whole cents if ``in_cents`` is set; ``limit`` is always in dollars.
    Given columns for an annual ``rate`` and a ``term`` in months, also add ``monthly_payment``.
    """
    if (rate is None) != (term is None):
        raise ValueError("a monthly payment needs both a rate column and a term column")
    dollars = money.from_cents(F.col(amount_col)) if in_cents else F.col(amount_col)
    output_cols = {
        "amount_rounded": F.round(dollars, places),
        "amount_cents": money.to_cents(dollars),
        "amount_text": money.currency_text(dollars),
        "amount_valid": money.is_valid_amount(dollars, limit),
    }
    if rate and term:
        output_cols["monthly_payment"] = money.monthly_payment(
            dollars, F.col(rate), F.col(term)
        )
    return df.withColumns(output_cols)


def screen_dates(
    df: DataFrame,
    date_col: str,
    from_pattern: str,
    to_pattern: str,
    on_error: OnError = "fail",
) -> DataFrame:
    """Add ``parse_status``, ``parsed_date``, ``converted_text`` and ``fiscal_quarter``.

    Null or blank input is marked ``BLANK`` and converts to an empty string. Any other input that
    is not a valid date in ``from_pattern`` fails the job, or is marked ``INVALID`` with
    ``on_error="reject"``.
    """
    if on_error not in ("fail", "reject"):
        raise ValueError(f"on_error is 'fail' or 'reject', not {on_error!r}")
    error_message = F.concat(
        F.lit(f"not a date in the form {from_pattern}: "), date_col
    )
    status = (
        F.when(F.col("parsed_date").isNotNull(), "OK")
        .when(F.col(date_col).isNull() | (strip_padding(date_col) == ""), "BLANK")
        .otherwise("INVALID")
    )
    is_valid_or_blank = F.col("parse_status") != "INVALID"
    parsed = df.withColumn("parsed_date", dates.parse_date(date_col, from_pattern))
    parsed = parsed.withColumn("parse_status", status)
    if on_error == "fail":
        parsed = parsed.filter(
            F.when(is_valid_or_blank, True).otherwise(F.raise_error(error_message))
        )
    return parsed.select(
        *df.columns,
        "parse_status",
        "parsed_date",
        F.when(is_valid_or_blank, dates.format_date("parsed_date", to_pattern)).alias(
            "converted_text"
        ),
        dates.fiscal_quarter("parsed_date").alias("fiscal_quarter"),
    )
