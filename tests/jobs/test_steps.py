"""Tests for broadcast join limits on concurrent steps that share memory."""

from lendflow.plans.steps import RunLog, Step, run_steps
from lendflow.sources.storage import materialize
from lendflow.sources.warehouse import Warehouse
from tests.support.tables import get_executed_plan


def test_steps_broadcast_only_tables_with_small_in_memory_size(
    spark, small_source, target
):
    large_df = materialize(spark.range(300_000).selectExpr("lpad(id, 60, '0') AS key"))
    small_df = materialize(large_df.limit(10))
    original_conf, plans = spark.conf.getAll, {}

    def make_join_step(name, right_df) -> Step:
        def run() -> int:
            plans[name] = get_executed_plan(
                large_df.join(right_df, "key").groupBy().count()
            )
            return 1

        return Step(name, run)

    log = RunLog(Warehouse(spark, small_source, target), "run")
    run_steps([make_join_step("many", large_df), make_join_step("few", small_df)], log)
    assert (
        "BroadcastHashJoin" in plans["few"] and "BroadcastHashJoin" not in plans["many"]
    )
    assert spark.conf.getAll == original_conf
