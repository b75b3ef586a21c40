from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendflow.functions.bands import Bands
from lendflow.operators.merge import delete_matching, update_from, upsert
from lendflow.operators.rows import latest_per_key, split_rows, filter_trailing_window
from lendflow.operators.scorecard import Factor, apply_scorecard
from lendflow.operators.screening import screen_amounts, screen_dates
from lendflow.operators.validation import Rule, enforce_schema, validate
from tests.support.tables import assert_same_rows, create_df, collect_rows


def test_split_rows_routes_each_row_to_exactly_one_output(spark):
    matched_df, unmatched_df = split_rows(
        create_df(spark, "x int", [(1,), (2,), (None,)]), F.col("x") > 1
    )
    assert (collect_rows(matched_df), collect_rows(unmatched_df)) == (
        [(2,)],
        [(1,), (None,)],
    )


def test_trailing_window_starts_at_midnight_and_clamps_to_month_end(spark):
    in_window = [(datetime(2024, 2, 29),), (datetime(2030, 1, 1),)]
    df = create_df(
        spark,
        "at timestamp_ntz",
        [(datetime(2024, 2, 28, 23, 59),), (None,), *in_window],
    )
    assert_same_rows(
        filter_trailing_window(df, "at", datetime(2024, 3, 31, 18), months=1), in_window
    )


def test_latest_per_key_keeps_entire_row_and_ranks_nulls_lowest(spark):
    df = create_df(
        spark,
        "v string, k int, at int",
        [("a", 1, 1), (None, 1, 2), ("c", 1, None)] * 2,
    )
    assert_same_rows(latest_per_key(df, ["k"], ["at"]), [(None, 1, 2)])


def test_upsert_replaces_and_inserts_and_is_idempotent(spark):
    target_df = create_df(spark, "v string, k int", [("old", 1), ("kept", 2)])
    source_df = create_df(
        spark, "k int, v string, at int", [(1, "early", 1), (1, None, 2), (3, "new", 1)]
    )
    upserted_df = upsert(target_df, source_df, ["k"], ["at"])
    assert_same_rows(upserted_df, [(None, 1), ("kept", 2), ("new", 3)])
    assert_same_rows(upsert(upserted_df, source_df, ["k"], ["at"]), upserted_df)


def test_update_sets_nulls_on_every_matching_row_and_never_inserts(spark):
    target_df = create_df(
        spark, "k int, v string, w int", [(1, "a", 1), (1, "b", 2), (None, "c", 3)]
    )
    source_df = create_df(spark, "k int, v string", [(1, None), (2, "x"), (None, "y")])
    updated_df = update_from(target_df, source_df, ["k"], {"v": "v"})
    assert_same_rows(updated_df, [(1, None, 1), (1, None, 2), (None, "c", 3)])
    with pytest.raises(ValueError, match="typo"):
        update_from(target_df, source_df, ["k"], {"typo": "v"})


def test_delete_removes_all_rows_of_a_hot_key(spark, large_data_plans):
    target_df = create_df(
        spark, "k int, v int", [*((1, v) for v in range(50)), (2, 0), (None, 0)]
    )
    source_df = create_df(spark, "k int", [(1,), (1,), (9,), (None,)])
    assert_same_rows(delete_matching(target_df, source_df, ["k"]), [(2, 0), (None, 0)])


def test_validation_fails_on_null_and_reports_errors_in_rule_order(spark):
    rules = [
        Rule("big", "SMALL", F.col("x") > 1),
        Rule("even", "ODD", F.col("x") % 2 == 0),
    ]
    assert_same_rows(
        validate(create_df(spark, "x int", [(2,), (3,), (None,)]), rules),
        [
            (2, True, True, None),
            (3, True, False, "ODD;"),
            (None, False, False, "SMALL;ODD;"),
        ],
    )


def test_enforce_schema_rejects_invalid_rows_or_raises(spark):
    schema = StructType.fromDDL("id int NOT NULL, day date")
    df = create_df(
        spark, "ID double, day string", [(1.0, " 2024-01-15"), (1.5, None), (None, "x")]
    )
    valid_df, rejected_df = enforce_schema(df, schema, "reject")
    assert_same_rows(valid_df, [(1, date(2024, 1, 15))])
    expected_rejects = [
        ("BAD_TYPE", "id", '{"ID":1.5}'),
        ("MISSING_VALUE", "id", '{"day":"x"}'),
    ]
    assert_same_rows(rejected_df, expected_rejects)
    with pytest.raises(PySparkException, match="BAD_TYPE id|MISSING_VALUE id"):
        enforce_schema(df, schema, "fail")[0].count()
    with pytest.raises(ValueError, match="absent"):
        enforce_schema(df.drop("day"), schema)


def test_scorecard_sums_exactly_before_truncating(spark):
    factors = [Factor("only", "x", Bands((0,), (50, 100)), 0.29)]
    scored_df = apply_scorecard(create_df(spark, "x int", [(1,), (-1,)]), factors)
    assert_same_rows(scored_df, [(1, 29, "only=100"), (-1, 14, "only=50")])


def test_screen_amounts_accepts_cents(spark):
    cents_df = create_df(spark, "cents bigint", [(12345,)])
    screened_df = screen_amounts(cents_df, "cents", limit=100, places=1, in_cents=True)
    assert_same_rows(screened_df, [(12345, 123.5, 12345, "$123.45", False)])


def test_screen_dates_flags_invalid_dates_or_raises(spark):
    df = create_df(spark, "text string", [("01.10.2023",), (" ",), ("31.02.2024",)])
    assert_same_rows(
        screen_dates(df, "text", "dd.MM.yyyy", "yyyyMMdd", "reject").drop("text"),
        [
            ("OK", date(2023, 10, 1), "20231001", "Q1-FY2024"),
            ("BLANK", None, "", None),
            ("INVALID", None, None, None),
        ],
    )
    with pytest.raises(PySparkException, match="31.02.2024"):
        screen_dates(df, "text", "dd.MM.yyyy", "yyyyMMdd", "fail").count()
