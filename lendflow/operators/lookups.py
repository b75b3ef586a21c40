"""Lookups: left joins with at most one match per row, so rows are never dropped or duplicated."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lendflow.operators.rows import latest_per_key
from lendflow.operators.skew import build_hot_key_predicate, salted_join

# Ten years of daily rows. A key with more is worth pre-aggregating to one row per date.
_TIMELINE_SKEW_THRESHOLD = 3650


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Left join ``lookup_df`` on ``keys``, leaving its columns null for unmatched rows.

    ``lookup_df`` is deduplicated to the greatest row per key by ``order_by``. Omit ``order_by``
    only if its keys are already unique.
    """
    deduplicated = latest_per_key(lookup_df, keys, order_by) if order_by else lookup_df
    return salted_join(df, deduplicated, keys)


def lookup_all(df: DataFrame, tables_by_key: Mapping[str, DataFrame]) -> DataFrame:
    """Apply :func:`lookup` to several tables, each mapped from its unique join key in ``df``."""
    enriched = df
    for key, lookup_df in tables_by_key.items():
        enriched = salted_join(enriched, lookup_df, [key], sample_from=df)
    return enriched


def lookup_as_of(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    on: str,
    since: str,
    value: str,
) -> DataFrame:
    """As-of join: add the latest ``since`` date at or before each row's ``on``, and its ``value``.

    Ties on that date resolve to the greatest value. To look up several columns, pass a struct.
    """
    key_dates = df.select(*keys, on).distinct()
    as_of_values = forward_fill(
        key_dates, lookup_df, keys, on=on, since=since, value=value
    )
    return salted_join(df, as_of_values, [*keys, on])


def forward_fill(
    days: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    on: str,
    since: str,
    value: str,
    with_entries: bool = False,
) -> DataFrame:
    """Like :func:`lookup_as_of`, for input that already has one row per key and date.

    Both sides are unioned into one timeline per key, whose size is bounded by the number of dates
    regardless of the key's row count. ``with_entries`` returns the timeline itself: the lookup
    rows, each with its ``_entry``, with each date's entries followed by the days they match.
    """
    if with_entries:
        # Null keys never match, so drop them from the side whose rows need not be preserved.
        days = days.dropna(subset=list(keys))
    else:
        lookup_df = lookup_df.dropna(subset=[*keys, since])
    # The window already sorts each date's greatest value last, so pre-aggregating only shortens a
    # hot key's timeline. With ``with_entries``, skip that shuffle unless there are hot keys.
    if (
        not with_entries
        or build_hot_key_predicate(lookup_df, keys, _TIMELINE_SKEW_THRESHOLD)
        is not None
    ):
        lookup_df = lookup_df.groupBy(*keys, since).agg(F.max(value).alias(value))
    entries = lookup_df.selectExpr(
        *keys, f"{since} AS {on}", f"struct({since}, {value}) AS _entry"
    )
    timeline = days.unionByName(entries, allowMissingColumns=True)
    running_window = _timeline_window(keys, on).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = timeline.withColumn(
        "_latest", F.last("_entry", ignorenulls=True).over(running_window)
    )
    if with_entries:
        entries_and_matches = filled.filter(
            f"_entry IS NOT NULL OR _latest.{since} IS NOT NULL"
        )
        return entries_and_matches.select(*days.columns, "_entry", "_latest.*")
    return filled.filter("_entry IS NULL").select(*days.columns, "_latest.*")


def sum_per_period(
    days: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    on: str,
    since: str,
    value: str,
) -> DataFrame:
    """Return each key and ``since`` date in ``lookup_df`` with its ``value`` and period totals.

    A period contains the days that :func:`forward_fill` matches to its date. All other columns of
    ``days`` are summed and must be integers or decimals. An empty period sums to 0.
    """
    amount_cols = [name for name in days.columns if name not in (*keys, on)]
    timeline = forward_fill(
        days, lookup_df, keys, on=on, since=since, value=value, with_entries=True
    )
    # A period's sum is its final running total minus the previous period's. This reuses the
    # timeline's sort order, whereas grouping by period would hold all a task's periods in memory.
    window = _timeline_window(keys, on)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running_totals = {
        name: F.coalesce(F.sum(name).over(running_window), F.lit(0))
        for name in amount_cols
    }
    period_continues = F.lead(F.struct(since)).over(window).eqNullSafe(F.struct(since))
    period_ends = timeline.withColumns(
        {**running_totals, "_goes_on": period_continues}
    ).filter("NOT _goes_on")
    sums = (
        (F.col(name) - F.lag(name, default=0).over(window)).alias(name)
        for name in amount_cols
    )
    return period_ends.select(*keys, since, value, *sums)


def _timeline_window(keys: Sequence[str], on: str) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy(on, F.asc_nulls_last("_entry"))


def lookup_effective_version(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    on: str,
    *,
    start: str,
    end: str,
    tie_break: str,
) -> DataFrame:
    """Join each row to the version where ``start <= on < end``; a null ``end`` is open-ended.

    Periods may overlap or leave gaps. Overlaps resolve to the latest ``start``, then the greatest
    ``tie_break``. Each side is first deduplicated by date, so the work per key is bounded by the
    number of dates rather than rows, and a hot key's dates are distributed across tasks.
    """
    value_cols = [name for name in versions.columns if name not in (*keys, start, end)]
    periods = latest_per_key(versions, [*keys, start, end], [tie_break]).withColumn(
        "_until", F.coalesce(F.unix_date(end).cast("double"), F.lit(float("inf")))
    )
    # A version can only match if it ends after all higher-priority versions with the same start.
    higher_priority_window = (
        Window.partitionBy(*keys, start)
        .orderBy(F.desc(tie_break))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    candidates = periods.withColumn(
        "_covered", F.max("_until").over(higher_priority_window)
    ).filter("_covered IS NULL OR _until > _covered")
    key_dates = df.select(*keys, on).distinct()
    effective_versions = (
        salted_join(key_dates, candidates, keys, "inner", sample_from=df)
        .filter((F.col(start) <= F.col(on)) & (F.unix_date(on) < F.col("_until")))
        .select(*keys, on, start, *value_cols)
    )
    return lookup(
        df, effective_versions, [*keys, on], order_by=[start, tie_break]
    ).drop(start)
