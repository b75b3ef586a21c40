"""Incrementally update the job dependency graph as new job files and versions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.estate.access import extract_table_accesses, build_dependency_edges
from lendflow.estate.inventory import JOB_FILE_SUFFIX, parse_job_files, split_malformed
from lendflow.operators.rows import latest_per_key
from lendflow.session import run_concurrently
from lendflow.sources.catalog import JOB_DOCUMENTS, Table, hash_bucket
from lendflow.sources.files import relative_file_path
from lendflow.sources.storage import Folder, materialize
from lendflow.sources.warehouse import Warehouse
from lendflow.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    create_stream_reader,
    run_stream,
    read_table_stream,
)

MALFORMED_JOB_FILES = Table("malformed_job_files", "path string NOT NULL")

# Table accesses from each job's latest file, plus one row with a null table_name to record the file.
CURRENT_JOB_ACCESS = Table(
    "current_job_access",
    """job_id string NOT NULL, version decimal(38,0) NOT NULL, path string NOT NULL,
    table_name string, access string""",
    key=("job_id",),
    newest_by=("version", "path"),
    partition_by=hash_bucket("job_id"),
)

# The same accesses, partitioned for lookup by table name.
CURRENT_TABLE_USERS = Table(
    "current_table_users",
    "table_name string NOT NULL, job_id string NOT NULL, access string NOT NULL",
    partition_by=hash_bucket("table_name"),
)

CURRENT_JOB_DEPENDENCIES = Table(
    "current_job_dependencies",
    "from_job string NOT NULL, to_job string NOT NULL, via_table string NOT NULL",
    partition_by=hash_bucket("via_table"),
)


def update_dependency_graph(
    warehouse: Warehouse, job_files: DataFrame, load_id: str
) -> None:
    """Ingest parsed job files and recompute dependency edges for the affected jobs only.

    Only the partitions for those jobs and their current or previous tables are updated. Job access
    rows are written last so that a retry after a failure can still identify the previous tables.
    """
    file_columns = ["job_id", "version", "path"]
    incoming = job_files.select(file_columns).unionByName(
        extract_table_accesses(job_files, file_columns), allowMissingColumns=True
    )
    affected_jobs = job_files.select("job_id")
    job_partitions = warehouse.partitions_of(CURRENT_JOB_ACCESS, affected_jobs)
    existing = warehouse.read_or_empty(CURRENT_JOB_ACCESS, job_partitions).join(
        affected_jobs, "job_id", "semi"
    )
    candidates = materialize(incoming.unionByName(existing).distinct())
    latest_files = latest_per_key(
        candidates.select(file_columns), ["job_id"], ["version", "path"]
    )
    latest_accesses = materialize(candidates.join(latest_files, "path", "left_semi"))
    affected_tables = candidates.filter("table_name IS NOT NULL")
    table_partitions = warehouse.partitions_of(CURRENT_TABLE_USERS, affected_tables)

    accesses = warehouse.read_or_empty(CURRENT_TABLE_USERS, table_partitions)
    unchanged = accesses.join(affected_jobs, "job_id", "left_anti")
    accesses = unchanged.unionByName(
        latest_accesses.filter("table_name IS NOT NULL").select(unchanged.columns)
    )
    edges = warehouse.read_or_empty(CURRENT_JOB_DEPENDENCIES, table_partitions)
    for join_key in ("from_job", "to_job"):
        edges = edges.join(affected_jobs.toDF(join_key), join_key, "left_anti")
    edges = edges.unionByName(
        build_dependency_edges(latest_accesses, accesses).union(
            build_dependency_edges(unchanged, latest_accesses)
        )
    )
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.replace_partitions(
            CURRENT_TABLE_USERS, accesses, table_partitions, load_id
        ),
        lambda: warehouse.replace_partitions(
            CURRENT_JOB_DEPENDENCIES, edges, table_partitions, load_id
        ),
    )
    warehouse.upsert(CURRENT_JOB_ACCESS, latest_accesses, load_id, job_partitions)


def stream_job_dependencies(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain and return the dependency graph built from each job's latest well-formed file."""
    warehouse = Warehouse(spark, source, target)

    def process_batch(batch_df: DataFrame, load_id: str) -> None:
        job_files, malformed = split_malformed(materialize(_parse_versions(batch_df)))
        run_concurrently(
            spark,
            lambda: warehouse.append(MALFORMED_JOB_FILES, malformed, load_id),
            lambda: update_dependency_graph(warehouse, job_files, load_id),
        )

    documents = _read_document_stream(warehouse.source, pace)
    run_stream(warehouse, "job_dependencies", documents, process_batch, pace)
    return warehouse.read_or_empty(CURRENT_JOB_DEPENDENCIES)


def _read_document_stream(source: Folder, pace: TriggerConfig) -> DataFrame:
    if (source / JOB_DOCUMENTS.file_name).exists():
        return read_table_stream(source, JOB_DOCUMENTS, pace)
    files = create_stream_reader(source, pace).text(
        source.path,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter=f"*{JOB_FILE_SUFFIX}",
    )
    return files.select(
        relative_file_path(source).alias("path"), F.col("value").alias("xml")
    )


def _parse_versions(documents: DataFrame) -> DataFrame:
    version_text = F.regexp_extract("path", rf"_0\.([0-9]+)\Q{JOB_FILE_SUFFIX}\E\z", 1)
    version = F.coalesce(version_text.try_cast("decimal(38,0)"), F.lit(0)).alias(
        "version"
    )
    return parse_job_files(documents, ["settings"]).select("*", version).drop("xml")
