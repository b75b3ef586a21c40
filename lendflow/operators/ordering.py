"""Order-dependent operations that avoid sorting a whole table or a hot key in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.operators.skew import build_hot_key_predicate
from lendflow.sources.storage import materialize

# monotonically_increasing_id stores the row offset in these low bits and the partition ID above.
_ROW_OFFSET_BITS = 33


def assign_keys(
    df: DataFrame,
    key_col: str,
    order_by: Sequence[Column | str],
    start: int = 1,
    step: int = 1,
) -> DataFrame:
    """Assign gapless keys ``start``, ``start + step``, ... in the total order ``order_by``.

    Each task numbers one range partition, offset by the row counts of the preceding partitions.
    Range boundaries are sampled, so the partitions are materialized before they are counted.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_OFFSET_BITS).cast("int")
    sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    row_index = partition_offset + F.col("_id") % (1 << _ROW_OFFSET_BITS)
    return partitioned.select((start + row_index * step).alias(key_col), *df.columns)


def with_adjacent_value(
    df: DataFrame,
    output_col: str,
    value: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    offset: int,
) -> DataFrame:
    """Add ``value`` from the next (``offset`` 1) or previous (-1) row with the same key.

    This is a skew-aware ``lead`` and ``lag``. Non-skewed keys use a window. Rows with hot keys are
    numbered across many tasks and self-joined on the shifted row number.
    """
    adjacent_value = F.lead(value, offset).over(
        Window.partitionBy(*keys).orderBy(*order_by)
    )
    is_hot = build_hot_key_predicate(df, keys)
    if is_hot is None:
        return df.withColumn(output_col, adjacent_value)

    numbered = assign_keys(df.filter(is_hot), "_place", [*keys, *order_by])
    numbered = numbered.withColumn("_key", F.struct(*keys))
    shifted = numbered.select(
        "_key", (F.col("_place") - offset).alias("_place"), value.alias(output_col)
    )
    hot_rows = numbered.join(shifted, ["_key", "_place"], "left").drop("_key", "_place")
    return (
        df.filter(~is_hot).withColumn(output_col, adjacent_value).unionByName(hot_rows)
    )
