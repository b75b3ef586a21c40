"""Parse job files into the nested inventory used by all other estate jobs."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.estate.job_xml import ALL_SECTIONS, with_job_content
from lendflow.operators.skew import repartition_small_scan
from lendflow.sources.catalog import JOB_DOCUMENTS, Table
from lendflow.sources.files import read_whole_files
from lendflow.sources.json_reports import write_json_report
from lendflow.sources.storage import Folder, materialize
from lendflow.sources.warehouse import Warehouse

JOB_FILE_SUFFIX = ".item"
INVENTORY_REPORT = "job_inventory.json"

INVENTORY = Table(
    "jobs",
    """path string, job_id string, domain string, job_name string,
    contexts array<struct<context_name string, parameters array<struct<parameter_name string,
        parameter_type string, parameter_value string, parameter_comment string>>>>,
    routines array<string>,
    nodes array<struct<component_name string, unique_name string, label string, query_text string,
        table_text string, file_text string, data_action string, db_version string,
        schemas array<struct<connector string, schema_name string, columns array<struct<
            column_name string, column_type string, column_length string, is_nullable boolean,
            is_key boolean, source_type string>>>>,
        expressions array<struct<output_name string, column_name string, expression string,
            is_variable boolean>>>>,
    connections array<struct<source_node string, target_node string, label string,
        connector string>>""",
)

MALFORMED = Table("malformed", "path string")


def read_job_files(source: Folder) -> DataFrame:
    """Read ``path, xml`` from the ``job_documents`` table, falling back to files in ``source``."""
    table = source / JOB_DOCUMENTS.file_name
    if table.exists():
        return source.spark.read.schema(JOB_DOCUMENTS.ddl).parquet(table.path)
    return read_whole_files(source, f"*{JOB_FILE_SUFFIX}").toDF("path", "xml")


def parse_job_files(
    documents: DataFrame, sections: Collection[str] = ALL_SECTIONS
) -> DataFrame:
    """Filter documents to job files and add job identifiers, ``well_formed`` and parsed content.

    The domain is the parent folder. The job name is the file name without its suffix and version.
    """
    files = repartition_small_scan(
        documents.filter(F.col("path").endswith(JOB_FILE_SUFFIX))
    )
    stem_expr = rf"regexp_extract(substring_index(path, '/', -1), r'(?s)(.*)\Q{JOB_FILE_SUFFIX}\E')"
    files_with_ids = files.selectExpr(
        "*",
        "split_part(path, '/', -2) AS domain",
        rf"regexp_replace({stem_expr}, r'(?s)\A(.*)_0\..*', '$1') AS job_name",
        "concat(domain, '/', job_name) AS job_id",
    )
    return with_job_content(files_with_ids, sections)


def split_malformed(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed files into the well-formed inventory and the paths of malformed XML files."""
    malformed = parsed.filter("NOT well_formed").select("path")
    return parsed.filter("well_formed").drop("well_formed"), malformed


def read_inventory(spark: SparkSession, source: str, *sections: str) -> DataFrame:
    """Read the well-formed job files in ``source`` with their nodes and the given ``sections``."""
    parsed = parse_job_files(read_job_files(Folder(spark, source)), sections)
    return split_malformed(parsed.drop("xml"))[0]


def publish_inventory(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Parse all job files once; publish and return the inventory and the malformed paths."""
    parsed = parse_job_files(read_job_files(warehouse.source)).drop("xml")
    jobs, malformed = split_malformed(materialize(parsed))
    sections = {INVENTORY.name: jobs, MALFORMED.name: malformed}
    write_json_report(warehouse.reports, INVENTORY_REPORT, sections)
    return jobs, malformed


def job_inventory(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish the nested inventory and the malformed paths; return element counts per job file."""
    jobs, _ = publish_inventory(Warehouse(spark, source, target))
    return jobs.selectExpr(
        "path",
        "job_id",
        "domain",
        "job_name",
        "size(nodes) AS component_count",
        "size(connections) AS connection_count",
        "size(flatten(contexts.parameters)) AS parameter_count",
        "size(routines) AS routine_count",
        "size(flatten(flatten(nodes.schemas).columns)) AS column_count",
        "size(flatten(nodes.expressions)) AS expression_count",
    )
