"""Read inbound delimited feeds line by line and write outbound delimited reports."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lendflow.operators.rows import with_column_no_pushdown
from lendflow.operators.skew import repartition_small_scan
from lendflow.operators.validation import (
    OnError,
    check_schema,
    enforce_schema,
    route_rejects,
)
from lendflow.sources.catalog import Table
from lendflow.sources.files import LINE_DDL, LINE_KEY, list_files, read_lines
from lendflow.sources.storage import Folder, publishing

QUARANTINE_DDL = """file_name string NOT NULL, line_no bigint NOT NULL, reason string NOT NULL,
    column_name string, line_text string NOT NULL"""

# RFC 4180 quoting. Spark's defaults escape with backslashes, trim whitespace and can drop NULs.
_LOSSLESS_CSV = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class Feed:
    """A delimited feed with one ``record`` per line. Quotes (``"``) are escaped by doubling."""

    record: Table
    separator: str = ","
    header_lines: int = 1
    encoding: str = "UTF-8"

    @property
    def name(self) -> str:
        return self.record.name

    @property
    def lines(self) -> Table:
        """The landing table used when the feed is stored as one row per raw line."""
        return Table(self.name, LINE_DDL)


def read_delimited(
    spark: SparkSession,
    folder: str,
    feed: Feed,
    *,
    on_error: OnError = "reject",
    limit: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read all files under ``folder`` and return the typed records and the rejected lines.

    ``limit`` caps the lines read after each file's header, which is useful for testing a new feed.
    """
    lines_df = read_lines(Folder(spark, folder), feed.encoding)
    if limit is not None:
        lines_df = lines_df.filter(F.col("line_no") <= feed.header_lines + limit)
    return route_lines(parse_lines(lines_df, feed), on_error)


def read_feed_lines(
    source: Folder, feed: Feed, file_filter: Column | str = "true"
) -> DataFrame:
    """Read a feed's lines from ``<name>.parquet``, falling back to raw files under ``<name>``.

    ``file_filter`` is a predicate on ``file_name``. Files that do not match are not read.
    """
    landing_dir = source / feed.lines.file_name
    if landing_dir.exists():
        return (
            source.spark.read.schema(LINE_DDL)
            .parquet(landing_dir.path)
            .filter(file_filter)
        )
    return read_lines(source / feed.name, feed.encoding, file_filter)


def list_feed_files(source: Folder, feed: Feed) -> DataFrame:
    """Return the ``file_name`` of each file in a feed."""
    if (source / feed.lines.file_name).exists():
        return read_feed_lines(source, feed).select("file_name").distinct()
    return list_files(source / feed.name)


def split_fields(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Skip headers and blank lines, then add ``well_formed`` and one string column per field.

    A line is well formed if its quoting is valid and it has the declared number of fields. Empty
    fields become null, quoted or not. Spark's CSV parser is not used here because it silently
    repairs malformed quoting.
    """
    column_names = feed.record.columns
    line_text = F.col("line_text")
    separator = f"\\x{{{ord(feed.separator):x}}}"
    field = rf'(?:"(?:[^"]+|"")*+"|[^"{separator}]*)'
    has_valid_quoting = line_text.rlike(rf"\A(?:{field}{separator})*+{field}\z")
    terminated_line = F.concat(line_text, F.lit(feed.separator))
    raw_fields = F.regexp_extract_all(terminated_line, F.lit(f"({field}){separator}"))
    fields = F.when(
        ~line_text.contains('"'), F.split(line_text, re.escape(feed.separator))
    ).when(has_valid_quoting, F.transform(raw_fields, _unquote_field))
    records_df = lines_df.filter(
        (F.col("line_no") > feed.header_lines) & line_text.rlike(r"(?U)\S")
    )
    return with_column_no_pushdown(
        repartition_small_scan(records_df), "_fields", fields
    ).selectExpr(
        *lines_df.columns,
        f"array_size(_fields) <=> {len(column_names)} AS well_formed",
        *(
            f"nullif(get(_fields, {i}), '') AS {name}"
            for i, name in enumerate(column_names)
        ),
    )


def parse_lines(lines_df: DataFrame, feed: Feed) -> DataFrame:
    """Parse lines into typed fields, setting ``reason`` and ``column_name`` on invalid lines."""
    passthrough_cols = [*lines_df.columns, "well_formed"]
    validated_df = check_schema(
        split_fields(lines_df, feed), feed.record.schema, passthrough_cols
    ).selectExpr(
        "* EXCEPT (well_formed, reason, column_name)",
        "if(well_formed, reason, 'MALFORMED') AS reason",
        "if(well_formed, column_name, NULL) AS column_name",
    )
    return with_column_no_pushdown(validated_df, "_line", F.struct("*")).select(
        "_line.*"
    )


def route_lines(
    parsed_df: DataFrame, on_error: OnError = "reject"
) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines into valid records and quarantine rows, or fail fast per ``on_error``."""
    valid_df, rejected_df = route_rejects(parsed_df, on_error, identify_by=LINE_KEY)
    quarantine_df = rejected_df.select(*LINE_KEY, "reason", "column_name", "line_text")
    return valid_df.drop("line_text"), quarantine_df


def write_delimited(
    df: DataFrame,
    folder: Folder,
    name: str,
    *,
    separator: str = ",",
    quote_all: bool = False,
    order_by: Sequence[Column | str] = (),
) -> str:
    """Publish ``df`` as the UTF-8 report ``folder/name``, replacing any previous version.

    The report is a directory of part files, each with a header. Reading them in file name order
    yields rows sorted by ``order_by``. Returns the report's path.
    """
    sorted_df = df.orderBy(*order_by) if order_by else df
    with publishing(folder, name) as staging_dir:
        sorted_df.write.options(sep=separator, quoteAll=quote_all, **_LOSSLESS_CSV).csv(
            staging_dir.path
        )
    return (folder / name).path


def read_report(
    spark: SparkSession, path: str, table: Table, separator: str = ","
) -> DataFrame:
    """Read a report written by :func:`write_delimited`, failing on any malformed record.

    Records may span multiple lines. Empty fields become empty strings in non-nullable string
    columns and null elsewhere.
    """
    options = {"sep": separator, "multiLine": True, "mode": "FAILFAST", **_LOSSLESS_CSV}
    df = spark.read.schema(table.ddl).options(enforceSchema=False, **options).csv(path)
    required_cols = [
        f.name for f in table.schema if f.dataType == StringType() and not f.nullable
    ]
    return enforce_schema(df.fillna("", required_cols), table.schema, "fail")[0]


def _unquote_field(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"'), unquoted).otherwise(field)
