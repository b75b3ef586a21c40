"""SCD Type 2 dimensions: change detection, version inserts and effective date repair."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.operators.merge import update_from
from lendflow.operators.ordering import assign_keys, with_adjacent_value
from lendflow.operators.rows import latest_per_key, split_rows
from lendflow.operators.skew import salted_join
from lendflow.sources.storage import materialize


@dataclass(frozen=True)
class Dimension:
    """Column configuration for an SCD Type 2 dimension.

    A change in a ``tracked`` column creates a new version, effective from ``start`` (inclusive)
    to ``end`` (exclusive). The ``current`` flag is 1 or 0.
    """

    key: str
    surrogate: str
    tracked: tuple[str, ...]
    start: str = "eff_start_date"
    end: str = "eff_end_date"
    current: str = "is_current"


def get_current_versions(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the keys and tracked columns of the latest current version per business key."""
    current = versions.filter(F.col(dimension.current) == 1)
    projected = current.select(dimension.key, dimension.surrogate, *dimension.tracked)
    return latest_per_key(projected, [dimension.key], [dimension.surrogate])


def detect_changes(
    staged: DataFrame,
    versions: DataFrame,
    dimension: Dimension,
    *,
    null_safe: bool,
    with_gone: bool = True,
) -> DataFrame:
    """Compare staged rows (one per business key) with the current versions and return the changes.

    Adds ``change_type`` (``NEW``, ``CHANGED`` or ``GONE``), ``changed_columns`` and the current
    version's surrogate key. Changes to or from null are detected only when ``null_safe`` is set.
    """

    def has_changed(name: str) -> Column:
        new, old = F.col(name), F.col(f"_current.{name}")
        return ~new.eqNullSafe(old) if null_safe else new != old

    current = get_current_versions(versions, dimension).select(
        dimension.key,
        dimension.surrogate,
        F.struct(*dimension.tracked).alias("_current"),
    )
    changed_columns = F.concat_ws(
        ",", *(F.when(has_changed(name), name) for name in dimension.tracked)
    )
    return (
        staged.withColumn("_staged", F.lit(True))
        .join(current, dimension.key, "full" if with_gone else "left")
        .withColumn("_differing", changed_columns)
        .selectExpr(
            *staged.columns,
            """CASE WHEN _staged IS NULL THEN 'GONE' WHEN _current IS NULL THEN 'NEW'
                    WHEN _differing != '' THEN 'CHANGED' END AS change_type""",
            "if(change_type = 'CHANGED', _differing, NULL) AS changed_columns",
            dimension.surrogate,
        )
        .filter("change_type IS NOT NULL")
    )


def detect_daily_changes(
    daily: DataFrame, versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return staged rows whose tracked values differ from the previous row for their business key.

    Expects one row per business key and start date. Each key's first row is compared with its
    current version, and comparisons are null-safe. This is equivalent to one load per day, but
    runs in a single pass with one row per day in each window partition.
    """
    current = get_current_versions(versions, dimension).drop(dimension.surrogate)
    values = F.struct(*dimension.tracked)
    window = Window.partitionBy(dimension.key).orderBy(
        F.asc_nulls_first(dimension.start)
    )
    return (
        daily.unionByName(current, allowMissingColumns=True)
        .withColumn("_before", F.lag(values).over(window))
        .filter(
            F.col(dimension.start).isNotNull() & ~values.eqNullSafe(F.col("_before"))
        )
        .drop("_before")
    )


def next_surrogate_key(versions: DataFrame, dimension: Dimension) -> int:
    """Return the highest surrogate key plus one, or 1 for an empty dimension."""
    return (versions.agg(F.max(dimension.surrogate)).first()[0] or 0) + 1


def build_dimension_versions(
    changes: DataFrame,
    dimension: Dimension,
    first_key: int,
    rolled_back: DataFrame | None = None,
) -> DataFrame:
    """Build consecutive versions from changes, given one per business key and start date.

    End dates are derived unless ``changes`` already has that column. A version reuses the surrogate
    key of a ``rolled_back`` version with the same business key and start date.
    """
    version_key = [dimension.start, dimension.key]
    if dimension.end not in changes.columns:
        window = Window.partitionBy(dimension.key).orderBy(dimension.start)
        changes = changes.withColumn(
            dimension.end, F.lead(dimension.start).over(window)
        )
    flagged = changes.withColumn(
        dimension.current, F.col(dimension.end).isNull().cast("int")
    )
    if rolled_back is None:
        return assign_keys(flagged, dimension.surrogate, version_key, first_key)
    reusable_keys = rolled_back.groupBy(version_key).agg(
        F.max(dimension.surrogate).alias(dimension.surrogate)
    )
    joined = materialize(flagged.join(reusable_keys, version_key, "left"))
    reused, new = split_rows(joined, F.col(dimension.surrogate).isNotNull())
    new = assign_keys(
        new.drop(dimension.surrogate), dimension.surrogate, version_key, first_key
    )
    return reused.unionByName(new)


def roll_back_versions(
    versions: DataFrame, cutoffs: DataFrame, dimension: Dimension, first_key: int
) -> tuple[DataFrame, DataFrame]:
    """Roll back each business key in ``cutoffs`` to its state before its ``since`` date.

    Only versions with a surrogate key of at least ``first_key`` are removed, and the versions they
    expired are reopened. Returns the restored dimension and the removed versions.
    """
    should_roll_back = F.expr(
        f"{dimension.start} >= since AND {dimension.surrogate} >= {first_key}"
    )
    rolled_back, retained = split_rows(
        salted_join(versions, cutoffs, [dimension.key]), should_roll_back
    )
    rolled_back = materialize(rolled_back.drop("since"))
    end_dates = rolled_back.groupBy(dimension.key).agg(
        F.min(dimension.start).alias(dimension.end)
    )
    reopen_updates = {dimension.end: "NULL", dimension.current: "1"}
    affected, unaffected = split_rows(retained, F.col("since").isNotNull())
    reopened = update_from(
        affected, end_dates, [dimension.key, dimension.end], reopen_updates
    )
    return (
        materialize(unaffected.unionByName(reopened).select(versions.columns)),
        rolled_back,
    )


def add_versions(
    versions: DataFrame, new_versions: DataFrame, dimension: Dimension
) -> DataFrame:
    """Add new versions and expire all previously current rows for their business keys."""
    successors = new_versions.groupBy(dimension.key).agg(
        F.min(dimension.start).alias("_successor")
    )
    current, historical = split_rows(versions, F.col(dimension.current) == 1)
    expire_updates = {dimension.end: "_successor", dimension.current: "0"}
    updated = update_from(current, successors, [dimension.key], expire_updates)
    return historical.unionByName(updated).unionByName(
        new_versions.selectExpr(*versions.columns)
    )


def repair_periods(versions: DataFrame, dimension: Dimension) -> DataFrame:
    """Set each version's end date to the next start date, leaving only the latest one current.

    Adds a ``repaired`` column that flags the rows that changed.
    """
    with_next_start = with_adjacent_value(
        versions,
        "_next_start",
        F.col(dimension.start),
        [dimension.key],
        [dimension.start, dimension.surrogate],
        offset=1,
    )
    end = F.col("_next_start")
    current = end.isNull().cast("int")
    is_valid = end.eqNullSafe(F.col(dimension.end)) & current.eqNullSafe(
        F.col(dimension.current)
    )
    return with_next_start.withColumns(
        {dimension.end: end, dimension.current: current, "repaired": ~is_valid}
    ).drop("_next_start")
