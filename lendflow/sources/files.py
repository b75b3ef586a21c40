"""Read directory trees of raw text files as DataFrames of whole files or numbered lines."""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendflow.sources.storage import Folder

LINE_DDL = (
    "file_name string NOT NULL, line_no bigint NOT NULL, line_text string NOT NULL"
)
LINE_KEY = ["file_name", "line_no"]


def relative_file_path(folder: Folder, uri_col: str = "_metadata.file_path") -> Column:
    """Convert a file URI (by default the row's source file) to a path relative to ``folder``."""
    path = F.url_decode(F.replace(F.col(uri_col), F.lit("+"), F.lit("%2B")))
    prefix = folder.uri.split(":", 1)[1].lstrip("/")
    return F.substr(F.regexp_replace(path, "^[^:]+:/+", ""), F.lit(len(prefix) + 2))


def read_whole_files(folder: Folder, glob: str) -> DataFrame:
    """Return ``file_name, text`` for every file under ``folder`` whose name matches ``glob``."""
    options = {"recursiveFileLookup": True, "pathGlobFilter": glob}
    scan_df = folder.spark.read.text(folder.path, wholetext=True, **options)
    non_empty_df = scan_df.select(
        relative_file_path(folder).alias("file_name"), F.col("value").alias("text")
    )
    return non_empty_df.union(
        _find_empty_files(scan_df).select(relative_file_path(folder, "uri"), F.lit(""))
    )


def list_files(folder: Folder) -> DataFrame:
    """Return the ``file_name`` of every non-empty file under ``folder`` without opening any."""
    files_df = folder.spark.read.load(
        folder.path, "binaryFile", recursiveFileLookup=True
    )
    return files_df.select(relative_file_path(folder).alias("file_name"))


def read_lines(
    folder: Folder, encoding: str = "UTF-8", file_filter: Column | str = "true"
) -> DataFrame:
    """Read files under ``folder`` matching ``file_filter`` as ``file_name, line_no, line_text``."""
    scan_df = folder.spark.read.text(folder.path, recursiveFileLookup=True)
    return number_lines(
        with_file_metadata(scan_df, folder, encoding).filter(file_filter)
    )


def with_file_metadata(
    scan_df: DataFrame, folder: Folder, encoding: str = "UTF-8"
) -> DataFrame:
    """Decode each line of a text scan or stream and add its file name and input split offset."""
    raw = F.col("value")
    text = (
        F.make_valid_utf8(raw)
        if encoding == "UTF-8"
        else F.decode(raw.cast("binary"), encoding)
    )
    return scan_df.select(
        relative_file_path(folder).alias("file_name"),
        F.col("_metadata.file_block_start").alias("_split"),
        text.alias("line_text"),
    )


def number_lines(located: DataFrame) -> DataFrame:
    """Number each file's lines from 1, windowing by input split so no task needs a whole file."""
    offset_window = Window.partitionBy("file_name").orderBy("_split")
    offsets_df = (
        located.groupBy("file_name", "_split")
        .count()
        .withColumn("_before", F.sum("count").over(offset_window) - F.col("count"))
    )
    split_window = Window.partitionBy("file_name", "_split").orderBy("_read_order")
    return (
        located.withColumn("_read_order", F.monotonically_increasing_id())
        .withColumn("_place", F.row_number().over(split_window))
        .join(offsets_df, ["file_name", "_split"])
        .selectExpr("file_name", "_before + _place AS line_no", "line_text")
    )


def _find_empty_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each zero-byte file, since a scan produces no rows for them.

    Spark has already listed all files for the scan. Applying its file pruning to that listing in
    the JVM avoids listing the tree again, and only the empty files' URIs are returned to Python.
    """
    jvm = scan_df.sparkSession._jvm
    datasources = jvm.org.apache.spark.sql.execution.datasources
    plan = scan_df.filter("_metadata.file_size = 0")._jdf.queryExecution().sparkPlan()
    scan_node = plan.collectLeaves().head()
    status_class = jvm.java.lang.Class.forName("org.apache.hadoop.fs.FileStatus")
    statuses = scan_node.relation().location().allFiles()
    status_array = statuses.toArray(jvm.scala.reflect.ClassTag.apply(status_class))
    pruner = datasources.FilePruningRunner(scan_node.dataFilters())
    empty_files = pruner.prune(
        datasources.PartitionDirectory.apply(None, status_array)
    ).files()
    uris = [
        empty_files.apply(i).getPath().toUri().toString()
        for i in range(empty_files.size())
    ]
    return scan_df.sparkSession.createDataFrame(
        pa.table({"uri": pa.array(uris, pa.string())})
    )
