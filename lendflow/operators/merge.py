"""Set-based upsert, update and delete. Each returns the new content of the target table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.operators.rows import latest_per_key
from lendflow.operators.skew import salted_join


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Replace each matched target row with its source row, and insert unmatched source rows.

    ``keys`` is the target's unique key. The source is deduplicated to the greatest row per key by
    ``order_by``; omit it only if the source keys are already unique.
    """
    updates = latest_per_key(source, keys, order_by) if order_by else source
    unchanged = target.join(updates.select(*keys), list(keys), "left_anti")
    return updates.selectExpr(*target.columns).unionByName(unchanged)


def upsert_newer(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Like :func:`upsert`, but keep the target row if the source version is older or null."""
    if not version_cols:
        return upsert(target, source, keys)
    target_versions = target.select(
        *keys, F.struct(*version_cols).alias("_stamp")
    ).alias("held")
    keys_match = " AND ".join(f"offered.{key} = held.{key}" for key in keys)
    is_stale = (
        f"{version_cols[0]} IS NULL OR struct({', '.join(version_cols)}) < _stamp"
    )
    updates = source.alias("offered").join(
        target_versions, F.expr(f"{keys_match} AND ({is_stale})"), "anti"
    )
    return upsert(target, updates, keys)


def update_from(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    assignments: Mapping[str, Column | str],
    order_by: Sequence[str] = (),
) -> DataFrame:
    """Update columns on target rows that match a source row, without inserting new rows.

    ``assignments`` maps a target column to an expression over the source. A null result overwrites
    the existing value. ``order_by`` deduplicates the source as in :func:`upsert`.
    """
    unknown_cols = set(assignments) - set(target.columns)
    if unknown_cols:
        raise ValueError(
            f"cannot assign to columns the target lacks: {sorted(unknown_cols)}"
        )
    updates = latest_per_key(source, keys, order_by) if order_by else source
    new_values = [
        (F.expr(value) if isinstance(value, str) else value).alias(name)
        for name, value in assignments.items()
    ]
    joined = salted_join(
        target, updates.select(*keys, F.struct(*new_values).alias("_new")), keys
    )
    return joined.selectExpr(
        *(
            (
                f"if(_new IS NULL, {name}, _new.{name}) AS {name}"
                if name in assignments
                else name
            )
            for name in target.columns
        )
    )


def delete_matching(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove every target row whose keys occur in the source."""
    delete_keys = source.select(*keys).distinct().withColumn("_listed", F.lit(True))
    return (
        salted_join(target, delete_keys, keys)
        .filter("_listed IS NULL")
        .selectExpr(*target.columns)
    )
