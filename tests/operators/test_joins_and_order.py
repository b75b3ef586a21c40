"""Test lookups and ordering against brute-force results, with a third of the rows on one key."""

import random
import re
from datetime import date, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lendflow.operators.lookups import lookup, lookup_as_of, lookup_effective_version
from lendflow.operators.ordering import assign_keys, with_adjacent_value
from lendflow.operators.skew import (
    HOT_KEY_ROWS_SETTING,
    build_hot_key_predicate,
    salted_join,
)
from lendflow.session import session_settings
from tests.support.tables import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("large_data_plans")


def generate_skewed_rows(count: int, seed: int) -> list[tuple]:
    """Generate ``(key, day, row_number)`` tuples with hot key 0 and some null keys."""
    rng = random.Random(seed)
    keys = [0] * 10 + [None, *range(1, 20)]
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(25)]
    return [(rng.choice(keys), rng.choice(days), i) for i in range(count)]


@pytest.mark.parametrize("how", ["left", "inner"])
def test_salted_join_matches_unsalted_join(spark, how):
    skewed_df = create_df(
        spark, "k int, day date, no int", generate_skewed_rows(600, 1) * 2
    )
    lookup_df = create_df(
        spark, "k bigint, v int", [(0, 1), (0, 2), (1, 3), (None, 4), (2**40, 5)]
    )
    joined_df = salted_join(skewed_df, lookup_df, ["k"], how)
    assert "_salt" in get_executed_plan(joined_df)
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "k", how))


def test_salted_join_distributes_hot_key_across_partitions(spark):
    skewed_df = spark.range(300_000).selectExpr(
        "if(id % 3 = 0, -1, id) AS k", "sha2(string(id), 256) v"
    )
    joined_df = salted_join(skewed_df, spark.range(-1, 300_000).toDF("k"), ["k"])
    hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).filter("k = -1")
    partition_stats = collect_rows(
        hot_key_df.groupBy("task").agg(F.count("v"), F.max("v"))
    )
    assert max(row_count for _, row_count, _ in partition_stats) <= 100_000 / 2


@pytest.mark.parametrize("count", [20_000, 2_000_000])
def test_detects_hot_keys_by_row_fraction_at_any_table_size(spark, count):
    df = spark.range(count).selectExpr("id", "if(id % 20 = 0, -1, id) AS k")
    conf_overrides = {
        "spark.sql.shuffle.partitions": "400",
        HOT_KEY_ROWS_SETTING: str(count),
    }
    with session_settings(spark, conf_overrides):
        is_hot = build_hot_key_predicate(df, ["k"])
        assert build_hot_key_predicate(df, ["id"]) is None
        assert build_hot_key_predicate(df.filter("id < 0"), ["k"]) is None
    assert_same_rows(df.filter(is_hot).select("k").distinct(), [(-1,)])


def test_lookup_does_not_drop_or_duplicate_rows(spark):
    rows = generate_skewed_rows(300, 2)
    lookup_rows = generate_skewed_rows(30, 3) * 2
    result_df = lookup(
        create_df(spark, "k int, day date, no int", rows),
        create_df(spark, "k int, since date, v int", lookup_rows),
        ["k"],
        order_by=["since", "v"],
    )
    latest_by_key = {
        key: (day, value)
        for key, day, value in sorted(r for r in lookup_rows if r[0] is not None)
    }
    assert_same_rows(
        result_df, [(*row, *latest_by_key.get(row[0], (None, None))) for row in rows]
    )


def test_lookup_as_of(spark):
    rows = [*generate_skewed_rows(900, 4), (0, None, -1)]
    lookup_rows = generate_skewed_rows(120, 5)
    result_df = lookup_as_of(
        create_df(spark, "k int, day date, no int", rows),
        create_df(spark, "k int, since date, v int", lookup_rows),
        ["k"],
        on="day",
        since="since",
        value="v",
    )

    def get_latest_as_of(key, day):
        candidates = [
            r[1:]
            for r in lookup_rows
            if None not in (key, day) and r[0] == key and r[1] <= day
        ]
        return max(candidates, default=(None, None))

    assert_same_rows(result_df, [(*row, *get_latest_as_of(*row[:2])) for row in rows])


def test_lookup_effective_version_handles_overlaps_and_gaps(spark):
    rows = generate_skewed_rows(600, 6)
    durations = [None, -1, 0, 1, 1, 2, 2, 3, 5, 9, 1]
    versions = [
        (
            key,
            day,
            None if durations[i % 11] is None else day + timedelta(durations[i % 11]),
            i,
        )
        for key, day, i in generate_skewed_rows(250, 7)
    ]
    result_df = lookup_effective_version(
        create_df(spark, "k int, day date, no int", rows),
        create_df(spark, "k int, first date, past date, sk int", versions),
        ["k"],
        "day",
        start="first",
        end="past",
        tie_break="sk",
    )

    def get_effective_sk(key, day):
        key_versions = [v for v in versions if key is not None and v[0] == key]
        effective = [
            (start, sk)
            for _, start, end, sk in key_versions
            if start <= day < (end or date.max)
        ]
        return max(effective, default=(None, None))[1]

    assert_same_rows(result_df, [(*row, get_effective_sk(*row[:2])) for row in rows])
    assert re.search(
        r"Join \[k#\d+, _salt#\d+\], .*Inner", get_executed_plan(result_df)
    )


def test_assigned_keys_have_no_gaps_across_range_partitions(spark):
    df = spark.range(200_000, numPartitions=5).selectExpr(
        "id", "sha2(string(id), 256) AS filler"
    )
    keyed_df = assign_keys(df, "key", [F.desc("id")], start=10, step=3)
    assert len(keyed_df.inputFiles()) > 1
    assert keyed_df.filter("key = 10 + 3 * (199999 - id)").count() == 200_000


def test_assign_keys_handles_empty_input(spark):
    assert assign_keys(spark.range(5).filter("id < 0"), "key", ["id"]).isEmpty()


@pytest.mark.parametrize("offset", [1, -1])
def test_adjacent_value_matches_window_lead_and_lag(spark, offset):
    df = create_df(
        spark,
        "k int, day date, no int",
        generate_skewed_rows(500, 8) + [(None, None, -1)],
    )
    window = Window.partitionBy("k").orderBy("day", "no")
    result_df = with_adjacent_value(
        df, "beside", F.col("no"), ["k"], ["day", "no"], offset
    )
    assert "_place" in get_executed_plan(result_df)
    assert_same_rows(
        result_df, df.withColumn("beside", F.lead("no", offset).over(window))
    )
