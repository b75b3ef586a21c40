"""Conversion rule coverage and progress tracking for an ETL estate."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.estate.access import extract_table_accesses
from lendflow.estate.declarations import BUILTIN_ROUTINES, custom_routines
from lendflow.estate.impact import aggregate_reachability
from lendflow.estate.inventory import read_inventory
from lendflow.estate.manifest import percent_complete
from lendflow.functions.dates import timestamp_literal
from lendflow.operators.lookups import lookup
from lendflow.sources.storage import materialize


@dataclass(frozen=True)
class ConversionRules:
    """Rules defining which components and routines can be converted automatically.

    ``components`` are always convertible. ``readers`` must specify a query or table, and
    ``writers`` must use one of ``actions``. ``routines`` lists custom routines with a replacement.
    """

    components: Sequence[str] = (
        "tMap",
        "tDBRow",
        "tFileInputDelimited",
        "tFileOutputDelimited",
        "tLogRow",
        "tPrejob",
        "tPostjob",
    )
    readers: Sequence[str] = ("tDBInput",)
    writers: Sequence[str] = ("tDBOutput",)
    actions: Sequence[str] = ("INSERT", "UPDATE", "INSERT_OR_UPDATE", "DELETE")
    routines: Sequence[str] = ("AccountValidator", "AmountUtils", "DateFormatUtils")

    def cover(self, node: Column) -> Column:
        """Return a boolean column indicating whether a conversion rule applies to ``node``."""
        component_name = node.component_name
        has_source = F.concat_ws("", node.query_text, node.table_text).rlike('[^"]')
        has_supported_action = F.coalesce(
            node.data_action.isin(*self.actions), F.lit(False)
        )
        return (
            component_name.isin(*self.components)
            | (component_name.isin(*self.readers) & has_source)
            | (component_name.isin(*self.writers) & has_supported_action)
        )


def check_conversion_coverage(
    spark: SparkSession,
    source: str,
    *,
    rules: ConversionRules = ConversionRules(),
    stock_routines: Sequence[str] = BUILTIN_ROUTINES,
) -> DataFrame:
    """Check every job file against the conversion rules, and list what needs manual conversion."""
    coverage_df = read_inventory(spark, source, "routines", "settings").withColumns(
        {
            "open_nodes": F.filter(
                "nodes", lambda node: ~rules.cover(node)
            ).component_name,
            "open_routines": custom_routines([*stock_routines, *rules.routines]),
        }
    )
    return coverage_df.selectExpr(
        "path",
        "job_id",
        "size(nodes) - size(open_nodes) AS covered_nodes",
        "size(open_nodes) AS uncovered_nodes",
        "array_join(array_sort(array_distinct(open_nodes)), ',') AS uncovered_components",
        "array_join(array_sort(array_distinct(open_routines)), ',') AS uncovered_routines",
        "size(open_nodes) + size(open_routines) = 0 AS convertible",
    )


def compute_conversion_progress(
    job_files: DataFrame, manifest: DataFrame, run_time: datetime
) -> DataFrame:
    """Return each job file's conversion status and its count of incomplete direct upstream jobs."""
    manifest_entries = manifest.join(job_files.select("path", "job_id"), "path")
    incomplete_jobs = (
        manifest_entries.filter("conversion_status != 'COMPLETE'")
        .select("job_id")
        .distinct()
    )
    accesses = materialize(extract_table_accesses(job_files))
    reads = accesses.filter("access = 'READ'").selectExpr("job_id", "table_name", "1")
    writes = accesses.filter("access = 'WRITE'").join(
        incomplete_jobs, "job_id", "left_semi"
    )
    upstream_counts = aggregate_reachability(
        job_files, reads, writes.selectExpr("job_id", "table_name", "0")
    )
    return lookup(manifest_entries, upstream_counts, ["job_id"]).select(
        "path",
        "job_id",
        "conversion_status",
        "converted_file",
        "test_file",
        F.col("direct_jobs").alias("waiting_on"),
        manifest.agg(percent_complete()).scalar().alias("percent_complete"),
        timestamp_literal(run_time).alias("generated_at"),
    )
