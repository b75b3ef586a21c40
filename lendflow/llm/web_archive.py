"""A content-addressed archive of WARC records.

An archive is a directory with two Parquet tables. ``payloads`` stores deduplicated payloads keyed
by SHA-256, and ``headers`` stores each record's exact header bytes with the content address of its
payload. Joining them restores the original records byte for byte. Payloads are bucketed by
address, so the join shuffles only headers.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.clock import DEFAULT_RUN_TIME
from lendflow.llm.corpus import SHUFFLE_CLEANUP_CONF, stored
from lendflow.llm.warc import get_header_field, sha1_base32
from lendflow.operators.skew import (
    salted_join,
    estimate_partition_count,
    repartition_small_scan,
)
from lendflow.session import session_settings
from lendflow.sources.storage import Folder

_PAGE_ID_FIELD = "WARC-Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# Percent-encodings for characters that would break a header line.
_URI_ESCAPES = {"\r": "%0D", "\n": "%0A", "\t": "%09", " ": "%20"}


def archive_records(records: DataFrame, path: str) -> None:
    """Write WARC records, e.g. from ``read_warc_files``, to a new archive at ``path``."""
    payload = F.coalesce("payload", F.lit(b""))
    address = _compute_content_address(payload).alias("address")
    headers = records.select("warc_header", "http_header", address)
    _write_archive(headers, records.select(address, payload.alias("payload")), path)


def archive_pages(
    pages: DataFrame, path: str, fetched_at: datetime = DEFAULT_RUN_TIME
) -> None:
    """Write one record per ``page_id, url, html`` row to a new archive at ``path``.

    The payload is the UTF-8 encoded HTML, or empty if it is null. Among pages with identical
    payloads, the one with the lowest ID becomes a response record and the rest become revisit
    records that refer to it; null IDs sort last. Rows are deduplicated on all three columns, and a
    null URL becomes ``about:blank``. ``fetched_at`` is in UTC.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    page_payloads = repartition_small_scan(
        pages.select("page_id", "url", payload.alias("payload"))
    )
    page_payloads = page_payloads.withColumn(
        "address", _compute_content_address(F.col("payload"))
    )
    captures = stored(
        page_payloads.select(
            "address",
            _build_capture_metadata().alias("capture"),
            F.length("payload").alias("n_bytes"),
            sha1_base32(F.col("payload")).alias("sha1"),
        ).distinct()
    )
    originals = (
        captures.groupBy("address")
        .agg(F.min("capture").alias("original"), F.count("*").alias("captures"))
        .filter("captures > 1")
    )
    headers = _build_page_headers(
        salted_join(captures, originals, ["address"]), fetched_at
    )
    _write_archive(headers, page_payloads.select("address", "payload"), path)


def restore_records(spark: SparkSession, path: str) -> DataFrame:
    """Rebuild an archive's records. A missing payload or digest mismatch raises on evaluation."""
    headers = spark.read.parquet(f"{path}/headers")
    headers_with_address = headers.filter("address IS NOT NULL")
    joined = salted_join(headers_with_address, read_payloads(spark, path), ["address"])
    error_message = F.concat(
        F.lit("the archive has no intact payload for "), F.hex("address")
    )
    digest_matches = _compute_content_address(F.col("payload")) == F.col("address")
    payload = F.when(digest_matches, F.col("payload")).otherwise(
        F.raise_error(error_message)
    )
    header_only = headers.filter("address IS NULL").select(
        "warc_header", "http_header", F.lit(b"")
    )
    return joined.select("warc_header", "http_header", payload.alias("payload")).union(
        header_only
    )


def read_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's distinct payloads as ``address, payload``, partitioned by address."""
    num_buckets = spark.read.parquet(f"{path}/layout").first().buckets
    with _temp_table_name(spark) as table:
        spark.sql(
            f"CREATE TABLE {table} (address binary, payload binary) USING parquet "
            f"CLUSTERED BY (address) INTO {num_buckets} BUCKETS LOCATION :folder",
            {"folder": _resolve_payload_path(spark, path)},
        )
        return spark.table(table)


def build_page_index(records: DataFrame) -> DataFrame:
    """Return ``page_id, payload_bytes, payload_digest, record_type, refers_to, url`` per page.

    Sizes and digests are computed from the payloads; a revisit uses the payload of the response it
    refers to. A digest that does not match the record's header raises on evaluation.
    """
    response_id = F.coalesce(
        get_header_field("WARC-Refers-To"), get_header_field("WARC-Record-ID")
    )
    entries = stored(
        records.select(
            get_header_field(_PAGE_ID_FIELD).cast("long").alias("page_id"),
            get_header_field("WARC-Type").alias("record_type"),
            get_header_field("WARC-Target-URI").alias("url"),
            get_header_field("WARC-Payload-Digest").alias("declared"),
            response_id.alias("holder"),
            F.length("payload").cast("long").alias("n_bytes"),
            sha1_base32(F.col("payload")).alias("sha1"),
        )
    )
    responses = entries.filter("record_type = 'response'").selectExpr(
        "holder",
        "page_id AS holder_page",
        "n_bytes AS payload_bytes",
        "sha1 AS measured",
    )
    return salted_join(entries, responses, ["holder"]).selectExpr(
        "page_id",
        "payload_bytes",
        "if(declared = 'sha1:' || measured, measured, "
        "raise_error('no payload matches the digest of ' || holder)) AS payload_digest",
        "record_type",
        "if(record_type = 'revisit', holder_page, NULL) AS refers_to",
        "url",
    )


def _write_archive(headers: DataFrame, payloads: DataFrame, path: str) -> None:
    """Write both tables, then the layout metadata that makes the archive readable.

    Payloads are deduplicated per address with ``collect_set``. Map-side aggregation means a very
    common payload is shuffled only once per task. A set with more than one element indicates a
    hash collision.
    """
    spark = headers.sparkSession
    num_buckets = estimate_partition_count(payloads)
    if Folder(spark, path).find("*"):
        raise FileExistsError(f"{path} is not empty")
    collision_error = (
        "raise_error('different payloads have the address ' || hex(address))"
    )
    verified_payloads = (
        payloads.groupBy("address")
        .agg(F.collect_set("payload").alias("variants"))
        .selectExpr(
            "address",
            f"if(size(variants) = 1, variants[0], {collision_error}) AS payload",
        )
    )
    # Match the partition count to the bucket count so bucketing reuses the aggregation's shuffle.
    bucketing_conf = {
        "spark.sql.shuffle.partitions": str(num_buckets),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, SHUFFLE_CLEANUP_CONF):
        headers.write.parquet(f"{path}/headers", compression="zstd")
        with session_settings(spark, bucketing_conf), _temp_table_name(spark) as table:
            verified_payloads.write.bucketBy(num_buckets, "address").saveAsTable(
                table,
                "parquet",
                path=_resolve_payload_path(spark, path),
                compression="zstd",
            )
    layout = spark.range(1, numPartitions=1).select(F.lit(num_buckets).alias("buckets"))
    layout.write.parquet(f"{path}/layout")


def _resolve_payload_path(spark: SparkSession, path: str) -> str:
    """Return an absolute URI, since the catalog resolves relative paths against its warehouse."""
    return (Folder(spark, path) / "payloads").uri


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary table name, since Spark only supports bucketing for catalog tables."""
    name = f"lendflow_payloads_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(
            f"DROP TABLE IF EXISTS {name}"
        )  # The table is external, so its files are kept.


def _compute_content_address(payload: Column) -> Column:
    return F.unhex(F.sha2(payload, 256))


def _build_capture_metadata() -> Column:
    """Build a page capture struct that sorts by page ID. The record ID is a name-based UUID."""
    uri = F.coalesce(F.nullif(F.col("url"), F.lit("")), F.lit("about:blank"))
    for character, escape in _URI_ESCAPES.items():
        uri = F.replace(uri, F.lit(character), F.lit(escape))
    capture_hash = F.md5(F.to_json(F.struct("page_id", "url", "address")))
    record_id = F.regexp_replace(
        capture_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return F.struct(
        F.isnull("page_id").alias("unnamed"),
        "page_id",
        uri.alias("uri"),
        record_id.alias("id"),
    )


def _build_page_headers(captures: DataFrame, fetched_at: datetime) -> DataFrame:
    is_revisit = F.coalesce(F.col("capture") != F.col("original"), F.lit(False))
    date = F.lit(f"{fetched_at:%Y-%m-%dT%H:%M:%SZ}")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("n_bytes"),
    }
    http_header = _encode_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("capture.id"),
        "WARC-Date": date,
        "WARC-Target-URI": F.col("capture.uri"),
        _PAGE_ID_FIELD: F.col("capture.page_id"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("n_bytes")),
    }
    return captures.select(
        _encode_header("WARC/1.1", warc_fields).alias("warc_header"),
        http_header.alias("http_header"),
        F.when(~is_revisit, F.col("address")).alias("address"),
    )


def _encode_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Encode a header as bytes, including its terminating blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n")).cast("binary")
