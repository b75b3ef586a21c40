"""Capture the broadcast joins that Spark plans during table writes."""

import pytest
from pyspark.sql import DataFrameWriter


def record_planned_broadcasts(monkeypatch: pytest.MonkeyPatch) -> list[str]:
    """Return a list that collects Parquet write plans containing a broadcast hash join.

    Plans are captured before execution, so these broadcasts are chosen without runtime statistics.
    """
    plans = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str) -> None:
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        if "BroadcastHashJoin" in plan:
            plans.append(plan)
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return plans
