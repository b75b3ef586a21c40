"""Boundary-value tests for the column functions. Identity and card numbers are synthetic."""

import random
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from lendflow.clock import get_calendar_quarter
from lendflow.functions import dates, identifiers, money, text
from lendflow.functions.bands import Bands
from tests.support.tables import create_df, collect_rows


@pytest.fixture
def check(spark):
    """Return a helper asserting that a column function maps each key of ``cases`` to its value.

    For multi-column functions, each key is a tuple with one input per column.
    """

    def assert_cases(column_fn, input_types: str, cases: dict) -> None:
        column_names = [f"x{i}" for i, _ in enumerate(input_types.split())]
        rows = [key if len(column_names) > 1 else (key,) for key in cases]
        df = create_df(
            spark,
            ", ".join(map(" ".join, zip(column_names, input_types.split()))),
            rows,
        )
        results = collect_rows(df.select(column_fn(*map(F.col, column_names))))
        assert {key: result for key, (result,) in zip(cases, results)} == cases

    return assert_cases


def build_expected_results(valid_values: list, invalid_values: list) -> dict:
    return dict.fromkeys(valid_values, True) | dict.fromkeys(
        [*invalid_values, None], False
    )


def test_ssn_validation(check):
    never_issued = [
        "000-12-3456",
        "666-12-3456",
        "900-12-3456",
        "123-00-4567",
        "123-45-0000",
    ]
    malformed = [
        " 123-45-6789",
        "123-45-6789\n",
        "123 45 6789",
        "12345678",
        "١٢٣٤٥٦٧٨٩",
        "",
    ]
    cases = build_expected_results(
        ["123-45-6789", "123456789", "12-345-6789-"], never_issued + malformed
    )
    check(identifiers.is_valid_ssn, "string", cases)


def test_ssn_formatting(check):
    cases = {
        "123 45 6789": "123-45-6789",
        "x000000000": "000-00-0000",
        "1-2": "1-2",
        None: None,
    }
    check(identifiers.format_ssn, "string", cases)


def test_digit_masking(check):
    check(
        identifiers.mask_digits,
        "string",
        {"123-45-6789": "***-**-6789", "123": "123", "": ""},
    )
    check(
        lambda x: identifiers.mask_digits(x, 2),
        "string",
        {"AB1234": "AB**34", None: None},
    )
    check(lambda x: identifiers.mask_digits(x, 0), "string", {"AB1234": "AB****"})


def test_account_number_validation(check):
    cases = build_expected_results(
        [" ab0123456789\t"], ["A01234567890", "AB012345678", "ÄB0123456789"]
    )
    check(identifiers.is_valid_account, "string", cases)


def test_luhn_checksum(check):
    cases = build_expected_results(
        ["79927398713", "7992-7398-713", "0", "91"], ["79927398710", "abc", ""]
    )
    check(identifiers.passes_luhn, "string", cases)


def test_email_phone_and_zip_validation(check):
    check(
        identifiers.is_valid_email, "string", build_expected_results(["@"], ["a at b"])
    )
    check(
        identifiers.is_valid_phone,
        "string",
        build_expected_results(["(555)\n010-0000"], ["1 555 010 0000"]),
    )
    zip_cases = build_expected_results(
        ["12345", "12345-6789"], ["12345\n", "123456789", "12345-"]
    )
    check(identifiers.is_valid_zip, "string", zip_cases)


def test_text_cleaning(check):
    check(
        text.clean_upper,
        "string",
        {"\0\t straße é\r\n": "STRASSE É", " ": "", "\xa0": "\xa0"},
    )
    cases = {"ST STREETER STREET_ ÉSTREET STREET.": "ST STREETER STREET_ ÉSTREET $1."}
    check(lambda x: text.replace_words(x, {"STREET": "$1"}), "string", cases)
    cases = {("a", None): "a", (None, None): None, ("", "b"): "-b"}
    check(lambda a, b: text.concat_non_null("-", a, b), "string string", cases)


def test_currency_text_rounds_exact_value_half_even(check):
    cases = {
        45000.5: "$45,000.50",
        0.125: "$0.12",
        2.675: "$2.67",
        -1234.5: "-$1,234.50",
    }
    half_cent_cases = {
        thousandths / 1000: f"${thousandths / 1000:,.2f}"
        for thousandths in range(5, 3000, 10)
    }
    check(
        money.currency_text,
        "double",
        {**cases, **half_cent_cases, -0.0: "$0.00", None: None},
    )


def test_to_cents_rounds_shortest_decimal_repr_half_up(check):
    rng = random.Random(1)
    amounts = [1.005, 2.675, -2.505, 0.00499, 123456789012.345, 1e15]
    amounts += [rng.randrange(-(10**9), 10**9) / 1000 for _ in range(500)]
    cases = {
        x: int(Decimal(repr(x)).scaleb(2).quantize(1, ROUND_HALF_UP)) for x in amounts
    }
    check(money.to_cents, "double", {**cases, float("inf"): None, 1e300: None})
    check(money.from_cents, "bigint", {12345: 123.45, -1: -0.01})


def test_monthly_payment(check):
    cases = {
        (20000.0, 6.0, 60): 386.66,
        (1000.0, 0.0, 3): 1000 / 3,
        (1000.0, 1e-20, 4): 250.0,
        (0.0, 6.0, 60): 0.0,
        (1000.0, 6.0, 0): 0.0,
        (0.0, None, 60): None,
        (1200.0, 12.0, 2**31 - 1): 12.0,
    }
    check(money.monthly_payment, "double double int", cases)


def test_amount_validation(check):
    cases = build_expected_results(
        [100.0, 0.001], [0.0, 100.001, float("nan"), float("inf")]
    )
    check(lambda x: money.is_valid_amount(x, 100), "double", cases)


def test_date_parsing_is_strict(check):
    invalid_dates = [
        "2024-02-30",
        "2024-01-15x",
        "2024-1-15",
        "+12024-01-15",
        "0000-01-01",
        " ",
        None,
    ]
    cases = {"\t2024-02-29 ": date(2024, 2, 29), **dict.fromkeys(invalid_dates)}
    check(lambda x: dates.parse_date(x, dates.ISO_DATE), "string", cases)


def test_date_formatting_and_quarter_labels(check):
    cases = {date(2024, 1, 15): "01/15/2024", None: ""}
    check(lambda x: dates.format_date(x, dates.US_DATE), "date", cases)
    quarter_cases = {
        date(2023, 10, 1): "Q1-FY2024",
        date(2024, 1, 1): "Q2-FY2024",
        date(2024, 4, 1): "Q3-FY2024",
        date(2024, 9, 30): "Q4-FY2024",
        None: None,
    }
    check(dates.fiscal_quarter, "date", quarter_cases)
    year_end = date(2023, 12, 31)
    assert get_calendar_quarter(year_end) == ("Q4-2023", date(2023, 10, 1), year_end)


def test_hour_start_ignores_daylight_saving_time(check):
    cases = {datetime(2024, 3, 10, 2, 30): datetime(2024, 3, 10, 2)}
    check(dates.hour_start, "timestamp_ntz", cases)


def test_band_boundaries_and_validation(check):
    cases = {0.99: "a", 1.0: "b", 2.0: "c", None: "?"}
    check(Bands((1, 2), ("a", "b", "c"), missing="?").of, "double", cases)
    check(
        Bands((1,), (5, 7), closed="right").of, "double", {1.0: 5, 1.01: 7, None: None}
    )
    with pytest.raises(ValueError, match="ascending"):
        Bands((2, 1), ("a", "b", "c"))
    with pytest.raises(ValueError, match="label"):
        Bands((1,), ("a",))
