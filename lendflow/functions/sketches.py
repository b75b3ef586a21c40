"""Approximate distinct counts in bounded memory."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of 0.8 percent in at most 16 KB.
_HLL_PRECISION = 14


def build_hll_sketch(column: str) -> Column:
    """Aggregate the non-null values of a column of any type into a HyperLogLog sketch."""
    hash_expr = f"if(`{column}` IS NULL, NULL, xxhash64(`{column}`))"
    return F.expr(f"hll_sketch_agg({hash_expr}, {_HLL_PRECISION})")
