"""Tests for the physical plan properties that determine job scalability."""

import re

import pytest

from lendflow.loans.scoring import read_recent_scores
from lendflow.registry import JOBS
from lendflow.sources.warehouse import Warehouse
from tests.support.records import NOON
from tests.support.tables import get_executed_plan

pytestmark = pytest.mark.usefixtures("large_data_plans")


@pytest.mark.parametrize(
    "job", ["customer_rejects", "screen_identifiers", "enrich_amounts"]
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, small_source, job):
    assert not re.search(
        "Exchange|Python|Pandas", get_executed_plan(JOBS[job](spark, small_source))
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_source):
    plan = get_executed_plan(read_recent_scores(Warehouse(spark, small_source), NOON))
    assert "GreaterThanOrEqual(scored_at,2024-01-14T00:00)" in plan
    assert "decision_factors" not in plan


@pytest.mark.parametrize("job", ["application_customer_as_of", "unique_lookup"])
def test_joins_avoid_cartesian_products_and_forced_broadcasts(spark, small_source, job):
    assert not re.search(
        "Broadcast|Cartesian", get_executed_plan(JOBS[job](spark, small_source))
    )


def test_xml_is_parsed_once_with_pruned_schema(spark, small_source):
    plan = get_executed_plan(JOBS["table_access"](spark, small_source))
    assert plan.count("from_xml(") == 1
    assert "mapperTableEntries" not in plan
