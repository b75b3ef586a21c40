"""Run jobs in dependency order, with a run log for resuming interrupted runs."""

import json
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from lendflow.operators.rows import latest_per_key
from lendflow.operators.skew import limit_broadcast_size
from lendflow.session import submit
from lendflow.sources.warehouse import Warehouse

_EVENT_DDL = """job_name string, status string, started_at timestamp, ended_at timestamp,
    rows_out bigint, error string"""


class Step(NamedTuple):
    """An idempotent job that returns its row count and depends on the jobs in ``after``."""

    name: str
    run: Callable[[], int]
    after: tuple[str, ...] = ()


class RunFailed(RuntimeError):
    """One or more jobs in a run failed. Jobs that do not depend on them were still run."""


class RunLog:
    """Job start and end events for one run, stored as one small JSON file per event."""

    def __init__(self, warehouse: Warehouse, run_id: str):
        self.folder = warehouse.target / "run_log" / run_id

    def events(self) -> DataFrame:
        """Return all logged events, skipping files left incomplete by an interrupted run."""
        events = self.folder.spark.read.json(self.folder.path, schema=_EVENT_DDL)
        return events.filter("status IS NOT NULL")

    def latest(self) -> DataFrame:
        """Return the latest event for each job."""
        return latest_per_key(self.events(), ["job_name"], ["started_at", "ended_at"])

    def finished(self) -> set[str]:
        """Return the names of the jobs that have succeeded."""
        if not self.folder.exists():
            return set()
        return {
            event.job_name
            for event in self.events().filter("status = 'SUCCESS'").collect()
        }

    def run(self, step: Step) -> None:
        """Run a step, logging a RUNNING event before it and a SUCCESS or FAILED event after."""
        attempt = {"job_name": step.name, "started_at": _now()}
        self._record(**attempt, status="RUNNING")
        try:
            rows_out = step.run()
        except Exception as error:
            self._record(
                **attempt, status="FAILED", ended_at=_now(), error=type(error).__name__
            )
            raise
        self._record(**attempt, status="SUCCESS", ended_at=_now(), rows_out=rows_out)

    def _record(self, **event: str | int) -> None:
        self.folder.write_text(f"{uuid.uuid4().hex}.json", json.dumps(event) + "\n")


def run_steps(steps: Sequence[Step], run_log: RunLog, only: str | None = None) -> None:
    """Run each pending step as soon as its dependencies have succeeded.

    ``steps`` must be in topological order. ``only`` restricts the run to one step and its pending
    upstream dependencies. The steps share one driver, and therefore one broadcast threshold.
    """
    succeeded = run_log.finished()
    pending = [
        step
        for step in _select_required_steps(steps, only)
        if step.name not in succeeded
    ]
    futures: dict[str, Future] = {}

    def run_when_ready(step: Step) -> None:
        for dependency in set(step.after) - succeeded:
            futures[dependency].result()
        run_log.run(step)

    spark = run_log.folder.spark
    with limit_broadcast_size(spark, len(pending)), ThreadPoolExecutor(
        len(steps)
    ) as pool:
        for step in pending:
            futures[step.name] = submit(pool, spark, run_when_ready, step)
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    if errors:
        first_error = next(iter(errors.values()))
        raise RunFailed(f"failed or not started: {', '.join(errors)}") from first_error


def _select_required_steps(steps: Sequence[Step], only: str | None) -> list[Step]:
    if only is None:
        return list(steps)
    if only not in (step.name for step in steps):
        raise ValueError(f"no job is called {only!r}")
    required = {only}
    for step in reversed(steps):
        if step.name in required:
            required.update(step.after)
    return [step for step in steps if step.name in required]


def _now() -> str:
    return datetime.now(UTC).isoformat()
