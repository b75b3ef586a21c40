"""Idempotently ingest a feed's files into a staging table and quarantine invalid lines."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.clock import build_load_id
from lendflow.operators.skew import salted_join
from lendflow.operators.validation import OnError
from lendflow.session import run_concurrently
from lendflow.sources.catalog import Table
from lendflow.sources.delimited import (
    Feed,
    list_feed_files,
    read_feed_lines,
    route_lines,
)
from lendflow.sources.files import LINE_KEY
from lendflow.sources.storage import materialize
from lendflow.sources.warehouse import Warehouse

FILE_COUNTS = ("lines_rejected", "rows_inserted", "rows_updated")


def delivery_of_file() -> Column:
    """Return a file's delivery: its top-level directory, or ``file_name`` if it has none."""
    return F.substring_index("file_name", "/", 1)


@dataclass(frozen=True)
class FeedIngestion:
    """A pipeline that loads a feed into ``table``, upserting if the table has a key.

    ``parse`` parses and validates the lines, and ``stage`` maps valid records to the table's rows.
    """

    feed: Feed
    parse: Callable[[DataFrame], DataFrame]
    stage: Callable[[DataFrame, datetime], DataFrame]
    table: Table
    quarantine: Table

    @property
    def ledger(self) -> Table:
        """The audit table of ingested files, with their rejected, inserted and updated counts."""
        counts_ddl = ", ".join(f"{name} bigint NOT NULL" for name in FILE_COUNTS)
        return Table(
            f"{self.feed.name}_files", f"file_name string NOT NULL, {counts_ddl}"
        )

    def load_new_files(
        self,
        warehouse: Warehouse,
        run_time: datetime,
        delivery: str | None = None,
        on_error: OnError = "reject",
    ) -> None:
        """Resume any interrupted loads, then load the files not yet recorded in the ledger."""
        started_loads = warehouse.loads(self.ledger)
        completed_loads = set(warehouse.loads(self.table)) & set(
            warehouse.loads(self.quarantine)
        )
        for load_id in (
            load_id for load_id in started_loads if load_id not in completed_loads
        ):
            lines_df = self._lines_of(
                warehouse, warehouse.read_load(self.ledger, load_id)
            )
            if lines_df is not None:
                self.store(warehouse, lines_df, run_time, load_id)

        if started_loads or delivery is not None:
            files_df = list_feed_files(warehouse.source, self.feed)
            if delivery is not None:
                has_delivery_prefix = F.col("file_name").startswith(delivery)
                files_df = files_df.filter(
                    has_delivery_prefix & (delivery_of_file() == delivery)
                )
            new_files_df = files_df.join(
                warehouse.read_or_empty(self.ledger), "file_name", "left_anti"
            )
            lines_df = self._lines_of(warehouse, new_files_df)
        else:
            lines_df = read_feed_lines(warehouse.source, self.feed)
        if lines_df is not None:
            self.store(
                warehouse,
                lines_df,
                run_time,
                build_load_id(run_time, len(started_loads)),
                on_error,
            )

    def store(
        self,
        warehouse: Warehouse,
        lines_df: DataFrame,
        run_time: datetime,
        load_id: str,
        on_error: OnError = "reject",
    ) -> None:
        """Record the source files in the ledger, then stage or quarantine each line."""
        parsed_df = materialize(self.parse(lines_df))
        valid_df, rejected_df = route_lines(parsed_df, on_error)
        staged_df = self.stage(valid_df, run_time)
        outcomes_df, partitions = staged_df.withColumn("is_stored", F.lit(False)), None
        if key_cols := list(self.table.key):
            partitions = warehouse.partitions_to_merge(self.table, valid_df)
            existing_df = warehouse.read_or_empty(self.table, partitions)
            outcomes_df = staged_df.join(
                existing_df.selectExpr(*key_cols, "true AS is_stored"), key_cols, "left"
            )
        warehouse.append(
            self.ledger, _counts_by_file(lines_df, rejected_df, outcomes_df), load_id
        )

        def write_staged() -> None:
            if key_cols:
                warehouse.upsert(self.table, staged_df, load_id, partitions)
            else:
                warehouse.append(self.table, staged_df, load_id)

        run_concurrently(
            warehouse.spark,
            write_staged,
            lambda: self.set_aside(warehouse, rejected_df, load_id),
        )

    def set_aside(
        self, warehouse: Warehouse, rejected_df: DataFrame, load_id: str
    ) -> None:
        """Append rejected lines to the quarantine table, skipping any another job already added."""
        files_df = rejected_df.select("file_name").distinct()
        existing_df = warehouse.read_or_empty(self.quarantine).join(
            files_df, "file_name", "left_semi"
        )
        warehouse.append(
            self.quarantine,
            rejected_df.join(existing_df, LINE_KEY, "left_anti"),
            load_id,
        )

    def _lines_of(self, warehouse: Warehouse, files_df: DataFrame) -> DataFrame | None:
        """Read the lines of the given files, or return ``None`` if there are no files.

        Files outside the min/max ``file_name`` range are pruned without being opened.
        """
        min_name, max_name = files_df.agg(
            F.min("file_name"), F.max("file_name")
        ).first()
        if min_name is None:
            return None
        lines_df = read_feed_lines(
            warehouse.source, self.feed, F.col("file_name").between(min_name, max_name)
        )
        return salted_join(
            lines_df, files_df.select("file_name"), ["file_name"], "inner"
        )


def _counts_by_file(
    lines_df: DataFrame, rejected_df: DataFrame, outcomes_df: DataFrame
) -> DataFrame:
    labeled_df = (
        lines_df.selectExpr("file_name", "'' AS count")
        .union(rejected_df.selectExpr("file_name", "'lines_rejected'"))
        .union(
            outcomes_df.selectExpr(
                "file_name", "if(is_stored, 'rows_updated', 'rows_inserted')"
            )
        )
    )
    count_exprs = (
        F.count_if(F.col("count") == name).alias(name) for name in FILE_COUNTS
    )
    return labeled_df.groupBy("file_name").agg(*count_exprs)
