"""Capture the file scans that Spark plans during table writes."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from lendflow.session import session_settings


@contextmanager
def planned_scans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that collects the file scans of the block's writes, with paths and filters."""
    scans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        scans.extend(line for line in plan.splitlines() if "FileScan" in line)
        original_parquet(writer, path)

    untruncated_metadata = session_settings(
        spark, {"spark.sql.maxMetadataStringLength": "2000"}
    )
    with untruncated_metadata, pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", parquet_spy)
        yield scans
