import base64
import gzip
import hashlib
import zlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lendflow.llm.queries import archive_and_index_pages
from lendflow.llm.warc import read_warc_files, write_warc_files
from lendflow.llm.web_archive import archive_records, read_payloads, restore_records
from tests.support.tables import (
    assert_same_rows,
    get_executed_plan,
    create_df,
    read_records,
)


def record(warc_type: str, content_type: str, block: bytes) -> bytes:
    headers = f"WARC-Type:  {warc_type}\r\ncontent-type: {content_type}\r\nCONTENT-LENGTH: {len(block)}"
    return f"WARC/1.0\r\n{headers}\r\n\r\n".encode() + block + b"\r\n\r\n"


# Synthetic crawl with non-canonical headers and a non-UTF-8 payload containing WARC delimiters.
BINARY = bytes(range(256)) + b"\r\n\r\nWARC/1.0\r\n"
CRAWL = [
    record("warcinfo", "application/warc-fields", b"software: none\r\n"),
    record(
        "response", "application/http", b"HTTP/1.1 200 OK\r\nx-a:1\r\n\r\n" + BINARY
    ),
    record("response", "application/http", b"HTTP/1.0 404 Gone\r\n\r\n" + BINARY),
    record("resource", "image/png", BINARY),
    record("metadata", "text/plain", b""),
]


def read_gzip_members(folder: Path) -> list[bytes]:
    members = []
    for path in folder.glob("*.warc.gz"):
        data = path.read_bytes()
        while data:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(data))
            assert decompressor.eof
            data = decompressor.unused_data
    return members


@pytest.fixture
def archive(spark, tmp_path) -> Path:
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl" / "plain.warc").write_bytes(b"".join(CRAWL[:2]))
    (tmp_path / "crawl" / "packed.warc.gz").write_bytes(
        b"".join(map(gzip.compress, CRAWL[2:]))
    )
    archive_records(
        read_warc_files(spark, str(tmp_path / "crawl")), str(tmp_path / "archive")
    )
    return tmp_path / "archive"


def test_records_round_trip_exactly_without_shuffling_payloads(
    spark, archive, large_data_plans
):
    assert read_payloads(spark, str(archive)).count() == 3
    restored_df = restore_records(spark, str(archive))
    assert get_executed_plan(restored_df).count("Exchange hashpartitioning") == 1
    write_warc_files(restored_df, str(archive.parent / "export"))
    assert sorted(read_gzip_members(archive.parent / "export")) == sorted(CRAWL)
    assert not [
        table for table in spark.catalog.listTables() if "payloads" in table.name
    ]
    with pytest.raises(FileExistsError):
        archive_records(restored_df, str(archive))


def test_restore_fails_on_corrupted_payload(spark, archive):
    # Write a deliberately corrupted copy alongside each stored payload file.
    for path in list((archive / "payloads").glob("*.parquet")):
        original = pq.read_table(path)
        corrupted = original.set_column(
            1, "payload", pa.array([b"rot"] * len(original), pa.binary())
        )
        pq.write_table(corrupted, path.with_name(f"copy-{path.name}"))
    with pytest.raises(Exception, match="no intact payload"):
        restore_records(spark, str(archive)).collect()


def test_truncated_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(CRAWL[1][:-9])
    with pytest.raises(Exception, match="cut.warc is not a whole WARC file"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_pages_round_trip_with_revisits(
    spark, small_source, tmp_path, large_data_plans
):
    pages = [tuple(page.values()) for page in read_records(small_source, "pages")]
    pages += [(i, f"http://example.com/{i}", "<p>é hot</p>") for i in range(1000, 1060)]
    pages += [
        (900, None, None),
        (901, "", ""),
        (None, "http://example.com/", "<p>é hot</p>"),
    ]
    pages += [(902, "http://example.com/\r\nWARC-Type: forged", "x" * 17_000_000)]
    pages_df = create_df(
        spark, "page_id long, url string, html string", [*pages, pages[0]]
    )
    conflicting_columns = {name: F.lit(0) for name in ("payload", "address", "capture")}
    pages_df.withColumns(conflicting_columns).write.parquet(
        str(tmp_path / "pages.parquet")
    )

    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        first_id = min(
            i
            for i, _, other_html in pages
            if (other_html or "") == (html or "") and i is not None
        )
        type_and_ref = (
            ("response", None) if page_id == first_id else ("revisit", first_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page_id, len(payload), digest, *type_and_ref))
    index_df = archive_and_index_pages(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(index_df.drop("url"), expected)
    members = read_gzip_members(tmp_path / "out" / "warc")
    members.remove(
        b""
    )  # An empty gzip member follows the only record larger than 16 MB.
    assert len(members) == len(pages)
    assert sum("é hot".encode() in member for member in members) == 1


def test_empty_pages_table(spark, tmp_path):
    pages_df = create_df(spark, "page_id long, url string, html string", [])
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert archive_and_index_pages(spark, str(tmp_path)).isEmpty()
