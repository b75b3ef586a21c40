"""Data skew handling: hot key detection and salted joins that balance work across tasks."""

import re
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.session import session_settings

# Session setting for the row count above which a key is always considered hot.
HOT_KEY_ROWS_SETTING = "spark.lendflow.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 100_000
# Below that threshold, a key is hot if it exceeds this multiple of the average rows per task.
_HOT_KEY_SHARES = 2
_SAMPLED_ROWS_PER_HOT_KEY = 50
_SAMPLED_BYTES_PER_TASK = 16 << 10
# Any key outside the top 1,000 has under 0.1% of the rows and is joined without salting.
_MAX_HOT_KEYS = 1000
_MAX_REPARTITION_BYTES_PER_CORE = 32 << 20

_BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_SETTING = "spark.sql.adaptive.autoBroadcastJoinThreshold"
_TRUSTED_ESTIMATE_BYTES = 256 << 10


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate, capped at the total input size.

    The cap is needed because Spark estimates a join's size as the product of its sides.
    """
    plan = df._jdf.queryExecution().optimizedPlan()
    leaves = plan.collectLeaves()
    input_size = sum(
        leaves.apply(i).stats().sizeInBytes() for i in range(leaves.size())
    )
    return min(plan.stats().sizeInBytes(), input_size)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold


def limit_broadcast_size(
    spark: SparkSession, num_jobs: int = 1
) -> AbstractContextManager[None]:
    """Return a context manager that limits broadcast memory for ``num_jobs`` concurrent jobs.

    Spark estimates table size from compressed files, which can expand 70-fold on the driver, so
    only very small estimates are trusted. AQE broadcasts any other join side if its shuffle
    statistics show that it fits within one job's share of the session's threshold.
    """
    static_threshold = spark.conf.get(_BROADCAST_THRESHOLD_SETTING)
    aqe_threshold = spark.conf.get(_AQE_BROADCAST_THRESHOLD_SETTING, static_threshold)
    limits = {
        _BROADCAST_THRESHOLD_SETTING: min(
            _parse_byte_size(static_threshold), _TRUSTED_ESTIMATE_BYTES
        ),
        _AQE_BROADCAST_THRESHOLD_SETTING: _parse_byte_size(aqe_threshold)
        // max(num_jobs, 1),
    }
    return session_settings(spark, {name: str(limit) for name, limit in limits.items()})


def _parse_byte_size(size: str) -> int:
    """Parse a size setting such as ``10MB``, ``256k`` or ``-1`` into bytes."""
    number, unit = re.match(r"\s*(-?\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) << 10 * "bkmgtp".index(unit)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan of a few small files for CPU-heavy work. Larger scans are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(df) < cores * _MAX_REPARTITION_BYTES_PER_CORE
    if is_small and len(df.inputFiles()) < cores:
        return df.repartition(cores)
    return df


def estimate_partition_count(df: DataFrame) -> int:
    """Return a partition count for ``df``: one per core, or more for large data."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        cores
        if shuffle_partitions <= cores or is_broadcastable(df)
        else shuffle_partitions
    )


def build_hot_key_predicate(
    df: DataFrame, keys: Sequence[str], max_key_rows: int | None = None
) -> Column | None:
    """Return a predicate matching the hot keys of ``df``, or None if there are none.

    A key is hot based on its row count or its share of all rows. Keys are detected from a sample;
    sampling error affects only load balance, never results. For work that is quadratic in a key's
    row count, pass ``max_key_rows``: only the count is then considered, and a key that exceeds it
    is hot even in a small table.
    """
    if max_key_rows is None and is_broadcastable(df):
        return None
    row_threshold = int(
        df.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS))
    )
    row_threshold = min(row_threshold, max_key_rows or row_threshold)
    num_tasks = estimate_partition_count(df)
    min_fraction = (
        0
        if max_key_rows
        else num_tasks * _SAMPLED_BYTES_PER_TASK / max(estimate_size_bytes(df), 1)
    )
    fraction = min(1.0, max(_SAMPLED_ROWS_PER_HOT_KEY / row_threshold, min_fraction))
    # Cast so that the predicate also matches on a table whose key types are wider or narrower.
    key_hash = F.xxhash64(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    sampled = df.select(key_hash.alias("key_hash")).sample(fraction, seed=0)
    key_frequencies = (
        sampled.rollup("key_hash").count().orderBy(F.desc("count"), "key_hash")
    )
    counts = dict(key_frequencies.take(_MAX_HOT_KEYS + 1))
    sample_size, sample_threshold = counts.pop(None, 0), row_threshold * fraction
    if max_key_rows is None:
        # Spreading a key over more tasks than it has rows would cost more than it saves.
        min_count = max(_SAMPLED_ROWS_PER_HOT_KEY, num_tasks * fraction)
        sample_threshold = min(
            sample_threshold, max(_HOT_KEY_SHARES * sample_size / num_tasks, min_count)
        )
    hot_key_hashes = [
        value for value, count in counts.items() if count > sample_threshold
    ]
    return key_hash.isin(hot_key_hashes) if hot_key_hashes else None


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Perform a left or inner equi-join that tolerates skewed join keys in ``left``.

    If ``right`` is small, Spark broadcasts it and skew is harmless. Otherwise each hot key's rows
    are salted across all tasks, and only that key's rows in ``right`` are replicated per salt.
    The salt hashes the row and its partition ID, so it is stable across task retries and still
    spreads exact duplicates. ``sample_from`` has the same keys as ``left`` but is cheaper to scan.
    """
    if how not in ("left", "inner"):
        raise ValueError(f"a salted join is 'left' or 'inner', not {how!r}")
    is_hot = (
        None
        if is_broadcastable(right)
        else build_hot_key_predicate(sample_from or left, keys)
    )
    if is_hot is None:
        return left.join(right, list(keys), how)

    num_salts = F.when(is_hot, estimate_partition_count(left)).otherwise(1)
    hashable_cols = [name for name, type_name in left.dtypes if "map<" not in type_name]
    salted = left.withColumn(
        "_salt", F.pmod(F.hash(F.spark_partition_id(), *hashable_cols), num_salts)
    )
    replicated = right.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_group_size(
    df: DataFrame, keys: Sequence[str], size_col: str, at_least: int = 1
) -> DataFrame:
    """Add each row's group size, dropping groups with null keys or fewer than ``at_least`` rows."""
    sizes = (
        df.groupBy(*keys)
        .agg(F.count("*").alias(size_col))
        .filter(F.col(size_col) >= at_least)
    )
    return salted_join(df, sizes, keys, "inner")
