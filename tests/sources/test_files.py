"""Test reading and writing files on disk. The malformed lines and records are synthetic."""

import csv
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from lendflow.regulatory.compliance import archive_restore, regulatory_archive
from lendflow.sources.catalog import Table
from lendflow.sources.delimited import Feed, read_delimited, write_delimited
from lendflow.sources.files import read_lines, read_whole_files
from lendflow.sources.storage import Folder
from tests.support.tables import (
    assert_same_rows,
    create_df,
    read_report_records,
    collect_rows,
)

FEED = Feed(
    Table("things", "id int NOT NULL, note string, day date"),
    "|",
    encoding="ISO-8859-1",
)


@pytest.fixture
def delivery(tmp_path) -> str:
    folder = tmp_path / "in box" / "a+b 100%"
    folder.mkdir(parents=True)
    lines = [
        "id|note|day",
        '1|"é|""x"""|2024-01-15',
        "",
        "2||",
        "x||",
        '3|"open|',
        "4|",
    ]
    (folder / "things.csv").write_bytes("\r\n".join(lines).encode("latin-1"))
    return str(folder.parent)


def test_read_delimited_casts_types_and_rejects_invalid_lines(spark, delivery):
    valid_df, rejected_df = read_delimited(spark, delivery, FEED)
    file_name = "a+b 100%/things.csv"
    assert_same_rows(
        valid_df,
        [(file_name, 2, 1, 'é|"x"', date(2024, 1, 15)), (file_name, 4, 2, None, None)],
    )
    assert_same_rows(
        rejected_df.drop("file_name"),
        [
            (5, "BAD_TYPE", "id", "x||"),
            (6, "MALFORMED", None, '3|"open|'),
            (7, "MALFORMED", None, "4|"),
        ],
    )


def test_invalid_line_raises_in_fail_mode(spark, delivery):
    assert (
        read_delimited(spark, delivery, FEED, on_error="fail", limit=3)[0].count() == 2
    )
    with pytest.raises(PySparkException, match="things.csv 5"):
        read_delimited(spark, delivery, FEED, on_error="fail", limit=4)[0].count()


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "large.txt").write_text("".join(f"{i}\n" for i in range(1, 20_001)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    lines_df = read_lines(Folder(session, str(tmp_path)))
    assert collect_rows(
        lines_df.selectExpr("count(*)", "every(line_no = line_text)")
    ) == [(20_000, True)]


def test_read_whole_files_includes_empty_files(spark, tmp_path):
    (tmp_path / "a b").mkdir()
    for name, text in {
        "a b/x.item": "1\n2",
        "a b/empty.item": "",
        "y.txt": "3",
    }.items():
        (tmp_path / name).write_text(text)
    files_df = read_whole_files(Folder(spark, str(tmp_path)), "*.item")
    assert_same_rows(files_df, [("a b/x.item", "1\n2"), ("a b/empty.item", "")])


def test_overwriting_report_retains_previous_version(spark, tmp_path):
    for text in ("first", 'say "when"'):
        df = create_df(spark, "note string", [(text,)])
        path = write_delimited(
            df, Folder(spark, str(tmp_path)), "notes.csv", quote_all=True
        )
    assert [part.read_text() for part in Path(path).glob("*.csv")] == [
        '"note"\n"say ""when"""\n'
    ]
    assert read_report_records(next(tmp_path.glob("_superseded/notes.csv.*"))) == [
        {"note": "first"}
    ]


def test_archive_is_sorted_newest_first_and_readable_as_csv(spark, source, target):
    reports = regulatory_archive(spark, source, target).collect()
    reports.sort(key=lambda report: report.report_id)
    reports.sort(key=lambda report: report.generated_at, reverse=True)
    archived = read_report_records(
        Path(target, "reports", "regulatory_archive_20240115.csv"), "|"
    )
    assert [(row["report_id"], row["report_data"]) for row in archived] == [
        (report.report_id, report.report_data) for report in reports
    ]


def test_restore_fails_on_malformed_archive(spark, tmp_path, target):
    header = ["report_id", "report_type", "quarter", "generated_at", "report_data"]
    with open(tmp_path / "archive.csv", "w", newline="") as file:
        writer = csv.writer(file, delimiter="|", lineterminator="\n")
        writer.writerows([header, ["R1", "CALL", "Q1-2024", "yesterday", "text"]])
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        archive_restore(
            spark, str(tmp_path), target, archive=str(tmp_path / "archive.csv")
        )
    assert not list(Path(target).glob("*/*/_SUCCESS"))
