"""Row filtering, splitting, deduplication and aggregation."""

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.functions.dates import timestamp_literal
from lendflow.functions.money import share


def filter_changed_since(
    df: DataFrame, timestamp_col: str, since: date | datetime
) -> DataFrame:
    """Return rows with a timestamp at or after ``since``. Null timestamps are excluded."""
    return df.filter(F.col(timestamp_col) >= timestamp_literal(since))


def filter_trailing_window(
    df: DataFrame,
    timestamp_col: str,
    run_time: datetime,
    *,
    days: int = 0,
    months: int = 0,
) -> DataFrame:
    """Return rows in a lookback window that has no upper bound.

    The window starts at midnight (inclusive), ``months`` and ``days`` before ``run_time``.
    """
    start_date = F.date_sub(
        F.add_months(timestamp_literal(run_time).cast("date"), -months), days
    )
    return df.filter(F.col(timestamp_col) >= start_date.cast("timestamp_ntz"))


def split_rows(df: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split into matching and non-matching rows, treating a null condition as non-matching."""
    # Only the unwrapped predicate is pushed down to the scan, where it prunes files and row groups.
    return df.filter(condition), df.filter(~F.coalesce(condition, F.lit(False)))


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate to the greatest row per key by ``order_by``, with nulls sorting lowest.

    Uses an aggregate instead of a window, so every task reduces a hot key to one row before the
    shuffle. Rows that tie on ``order_by`` should be exact duplicates.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest_row = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_winner")
    return (
        df.groupBy(*keys)
        .agg(latest_row)
        .select(*keys, "_winner.*")
        .selectExpr(*df.columns)
    )


def compute_group_rates(
    df: DataFrame,
    keys: Sequence[str],
    size: str,
    counts: Mapping[str, Column],
    rates: Mapping[str, str],
    also: Sequence[Column] = (),
) -> DataFrame:
    """Compute each group's row count (``size``), conditional counts, and their rates.

    ``counts`` maps an output column to its condition, and ``rates`` maps an output column to the
    count it divides by ``size``. ``also`` lists extra aggregates to compute in the same pass.
    """
    aggregated = df.groupBy(*keys).agg(
        F.count("*").alias(size),
        *also,
        *(F.count_if(condition).alias(name) for name, condition in counts.items()),
    )
    return aggregated.withColumns(
        {name: share(count, size) for name, count in rates.items()}
    )


def explode_with_position(
    df: DataFrame, keep_cols: Sequence[str], array_col: str, position_col: str
) -> DataFrame:
    """Explode a struct array into rows of ``keep_cols``, a 1-based position and struct fields."""
    # A non-outer explode makes Spark evaluate the array twice more to filter out empty arrays.
    exploded = df.selectExpr(
        *keep_cols, f"posexplode_outer({array_col}) AS (_place, _element)"
    )
    non_empty = exploded.filter("_place IS NOT NULL")
    return non_empty.selectExpr(
        *keep_cols, f"_place + 1 AS {position_col}", "_element.*"
    )


def with_column_no_pushdown(df: DataFrame, output_col: str, value: Column) -> DataFrame:
    """Add a column that is evaluated once per row, however many downstream filters use it.

    Spark pushes a filter below a projection by inlining the column's expression. Producing the
    column from a generator prevents this pushdown.
    """
    return df.withColumn(output_col, F.explode(F.array(value)))
