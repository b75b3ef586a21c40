import pytest
from lendflow.sources.catalog import Table
from lendflow.sources.connectors import CatalogTable, FolderTable
from lendflow.sources.named_tables import NamedTables
from lendflow.sources.warehouse import Warehouse
from tests.support.tables import assert_same_rows, create_df, write_table

ITEMS_TABLE = Table("items", "k int, v string", key=("k",))


def test_retry_completes_partial_append_exactly_once(spark, tmp_path, target):
    class PartialWriteTable(FolderTable):
        def append(self, df):
            super().append(df.limit(1))
            raise OSError("stopped by the test")

    def make_warehouse(table_cls: type) -> Warehouse:
        return Warehouse(
            spark, source, NamedTables(target, {"items": table_cls(path, "orc")})
        )

    source = write_table(tmp_path, ITEMS_TABLE, [{"k": 0, "v": "given"}])
    path = str(tmp_path / "own")
    batch_df = create_df(
        spark, ITEMS_TABLE.ddl, [(1, "twice"), (1, "twice"), (2, "once")]
    )
    with pytest.raises(OSError):
        make_warehouse(PartialWriteTable).append(ITEMS_TABLE, batch_df, "load")
    make_warehouse(FolderTable).append(ITEMS_TABLE, batch_df, "load")
    make_warehouse(FolderTable).upsert(
        ITEMS_TABLE, create_df(spark, ITEMS_TABLE.ddl, [(2, "new")]), "change"
    )
    assert_same_rows(
        spark.read.orc(path), [(0, "given"), (1, "twice"), (1, "twice"), (2, "new")]
    )


def test_replace_fails_on_catalog_table_schema_mismatch(spark, tmp_path, target):
    spark.sql(
        f"CREATE TABLE wider (k int, v string, w int) USING parquet LOCATION '{tmp_path}/w'"
    )
    tables = NamedTables(target, {"items": CatalogTable("default.wider")})
    with pytest.raises(ValueError, match="declared columns"):
        Warehouse(spark, tables, tables).replace(
            ITEMS_TABLE, create_df(spark, ITEMS_TABLE.ddl, [(1, "a")])
        )
