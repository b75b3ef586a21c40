from unittest.mock import MagicMock

import pytest
from pyspark.errors import PySparkException

from lendflow.loans.applications import DEFAULT_PARAMETERS, parameterized_query
from lendflow.quality.copies import CopyMismatch, copy_table
from lendflow.sources.audit import log_rows
from lendflow.sources.catalog import Table
from lendflow.sources.connectors import CatalogTable, DatabaseTable, FolderTable
from lendflow.sources.warehouse import Warehouse
from tests.support.records import NOON
from tests.support.tables import assert_same_rows, create_df

THINGS_TABLE = Table("things", "id bigint NOT NULL, note string")


def test_copy_round_trips_between_folder_and_catalog(spark, tmp_path):
    source_table = FolderTable(str(tmp_path / "origin"), "orc")
    rejects_table = FolderTable(str(tmp_path / "rejects"))
    source_table.append(
        create_df(
            spark, "note string, id int", [("a", 1), ("a", 1), (None, 2), ("b", None)]
        )
    )
    spark.sql(
        f"CREATE TABLE copied (id bigint, note string) USING parquet LOCATION '{tmp_path}/t'"
    )
    copy_table(
        spark,
        THINGS_TABLE,
        "id",
        source_table,
        CatalogTable("default.copied"),
        rejects_table,
    )
    target_table = FolderTable(str(tmp_path / "back"))
    target_table.append(create_df(spark, THINGS_TABLE.ddl, [(7, "there before")]))
    assert copy_table(
        spark, THINGS_TABLE, "id", CatalogTable("copied"), target_table
    ) == ("things", 4, 3, 1, 11)
    assert_same_rows(
        target_table.read(spark), [(1, "a"), (1, "a"), (2, None), (7, "there before")]
    )
    assert_same_rows(
        rejects_table.read(spark), [("MISSING_VALUE", "id", '{"note":"b"}')]
    )
    with pytest.raises(PySparkException, match="MISSING_VALUE id"):
        copy_table(
            spark,
            THINGS_TABLE,
            "id",
            source_table,
            FolderTable(str(tmp_path / "strict")),
        )


def test_copy_fails_on_row_count_mismatch(spark, tmp_path):
    class DeduplicatingTable(FolderTable):
        def append(self, df):
            super().append(df.distinct())

    source_table = FolderTable(str(tmp_path / "origin"))
    source_table.append(create_df(spark, THINGS_TABLE.ddl, [(1, "a"), (1, "a")]))
    with pytest.raises(CopyMismatch, match="row_count of things is 1, not 2"):
        copy_table(
            spark,
            THINGS_TABLE,
            "id",
            source_table,
            DeduplicatingTable(str(tmp_path / "copy")),
        )


def test_database_table_uses_partitioned_reads_and_hides_credentials():
    # The JDBC URL and password are dummy values; no database connection is made.
    credentials = {"password": "made-up"}
    table = DatabaseTable(
        "jdbc:example://db", "loans", credentials, split_on="id", connections=4
    )
    mock_spark, mock_df = MagicMock(), MagicMock()
    mock_spark.read.load.return_value.first.return_value = (5, 90)
    table.read(mock_spark)
    table.append(mock_df)
    jdbc_options = {
        "format": "jdbc",
        "dbtable": "loans",
        "password": "made-up",
        "numPartitions": "4",
    }
    partition_options = {"partitionColumn": "id", "lowerBound": "5", "upperBound": "90"}
    assert (
        mock_spark.read.load.call_args.kwargs.items()
        >= {**jdbc_options, **partition_options}.items()
    )
    assert (
        mock_df.write.save.call_args.kwargs.items()
        >= {**jdbc_options, "mode": "append"}.items()
    )
    assert "made-up" not in repr(table)


@pytest.mark.parametrize(
    "name_start, expected",
    [("O'Hara%", [("Y4",)]), ("%", []), ("x') OR ('1' = '1", []), ("{a}", [])],
)
def test_query_parameters_are_treated_as_literals(spark, source, name_start, expected):
    parameters = {**DEFAULT_PARAMETERS, "name_start": name_start}
    result_df = parameterized_query(spark, source, parameters=parameters)
    assert_same_rows(result_df.select("application_id"), expected)


def test_audit_log_rejects_ssn_columns(spark, tmp_path, target):
    with pytest.raises(ValueError, match="SSN"):
        log_rows(
            Warehouse(spark, tmp_path, target),
            "x",
            spark.range(1).toDF("SSN"),
            "SSN",
            NOON,
        )
