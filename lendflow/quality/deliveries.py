"""Report line counts by outcome for each delivered file, for follow-up with its sender."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.customers.addresses import ADDRESS_CORRECTIONS, parse_corrections
from lendflow.functions.money import share
from lendflow.loans.ingest import DAILY_APPLICATIONS, parse_applications
from lendflow.sources.delimited import read_feed_lines
from lendflow.sources.warehouse import Place, Warehouse

_PARSERS = {
    ADDRESS_CORRECTIONS: parse_corrections,
    DAILY_APPLICATIONS: parse_applications,
}


def count_line_outcomes(lines: DataFrame, parsed_records: DataFrame) -> DataFrame:
    """Count the skipped, accepted and rejected lines in each file."""
    record_counts = parsed_records.groupBy("file_name").agg(
        F.count("*").alias("records"), F.count("reason").alias("rejected")
    )
    return (
        lines.groupBy("file_name")
        .agg(F.count("*").alias("lines"))
        .join(record_counts, "file_name", "left")
        .fillna(0)
        .select(
            "file_name",
            "lines",
            F.expr("lines - records AS skipped"),
            F.expr("records - rejected AS accepted"),
            "rejected",
            share("rejected", "records").alias("reject_rate"),
        )
    )


def delivery_report(spark: SparkSession, source: Place) -> DataFrame:
    """Count the skipped, accepted and rejected lines per file for both feeds."""
    reports = []
    for feed, parse in _PARSERS.items():
        lines = read_feed_lines(Warehouse(spark, source).source, feed)
        counts = count_line_outcomes(lines, parse(lines))
        reports.append(counts.select(F.lit(feed.name).alias("feed"), "*"))
    return reduce(DataFrame.unionByName, reports)
