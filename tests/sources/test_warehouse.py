from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from lendflow.session import run_concurrently, session_settings
from lendflow.sources.catalog import Table, hash_bucket
from lendflow.sources.storage import (
    Folder,
    materialize,
    new_shared_folder,
    scratch_space,
)
from lendflow.sources.warehouse import HASH_BUCKETS_SETTING, Warehouse
from tests.support.tables import assert_same_rows, create_df, write_table

ITEMS_TABLE = Table("items", "k int, v string", key=("k",))
VERSIONED_TABLE = Table("ranked", ITEMS_TABLE.ddl, key=("k",), newest_by=("v",))
HASH_PARTITIONED_TABLE = Table(
    "spread", ITEMS_TABLE.ddl, ("k",), ("v",), partition_by=hash_bucket("k")
)
DATE_PARTITIONED_TABLE = Table("daily", "day date, v string", partition_by="day")
INITIAL_ROWS = [(i, f"given {i}") for i in range(20)]
MONDAY = date(2024, 1, 15)
TUESDAY = date(2024, 1, 16)


@pytest.fixture
def warehouse(spark, tmp_path, target) -> Warehouse:
    for table in (ITEMS_TABLE, VERSIONED_TABLE):
        write_table(tmp_path, table, [{"k": k, "v": v} for k, v in INITIAL_ROWS])
    return Warehouse(spark, str(tmp_path), target)


@pytest.fixture
def items(spark):
    return lambda *rows: create_df(spark, ITEMS_TABLE.ddl, rows).coalesce(1)


def test_append_is_idempotent_per_load(warehouse, items):
    warehouse.append(ITEMS_TABLE, items((-1, "a")), "first")
    assert_same_rows(
        warehouse.append(ITEMS_TABLE, items((-2, "again")), "first"), [(-1, "a")]
    )
    warehouse.append(ITEMS_TABLE, items((-1, "a")), "second")
    assert_same_rows(warehouse.read(ITEMS_TABLE), [*INITIAL_ROWS, (-1, "a"), (-1, "a")])


def test_replace_from_same_table_preserves_reader_snapshots(warehouse):
    snapshot_df = warehouse.read(ITEMS_TABLE)
    warehouse.replace(ITEMS_TABLE, snapshot_df.filter("k < 2"))
    warehouse.replace(ITEMS_TABLE, warehouse.read(ITEMS_TABLE).filter("k > 0"))
    assert_same_rows(warehouse.read(ITEMS_TABLE), INITIAL_ROWS[1:2])
    assert_same_rows(snapshot_df, INITIAL_ROWS)


def test_uncommitted_writes_are_ignored(warehouse, items, target):
    with pytest.raises(PySparkException):
        warehouse.replace(
            ITEMS_TABLE,
            warehouse.read(ITEMS_TABLE).selectExpr("k div (k - 7) AS k", "v"),
        )
    uncommitted_dir = Path(target, "items", "00000009.append.lost")
    uncommitted_dir.mkdir(parents=True)
    write_table(uncommitted_dir, ITEMS_TABLE, [{"k": -9}])
    assert_same_rows(warehouse.read(ITEMS_TABLE), INITIAL_ROWS)
    warehouse.append(ITEMS_TABLE, items((-1, "a")), "lost")
    assert_same_rows(warehouse.read(ITEMS_TABLE), [*INITIAL_ROWS, (-1, "a")])


def test_upsert_writes_full_snapshot_readable_as_plain_parquet(spark, warehouse, items):
    warehouse.upsert(
        ITEMS_TABLE, items((0, "a"), (1, "b"), (-1, "c"), (-1, "c")), "one"
    )
    warehouse.upsert(ITEMS_TABLE, items((0, None)), "two")
    expected = [(0, None), (1, "b"), (-1, "c"), (-1, "c"), *INITIAL_ROWS[2:]]
    assert_same_rows(warehouse.read(ITEMS_TABLE), expected)
    (snapshot_folder,) = warehouse.live_folders(ITEMS_TABLE)
    assert_same_rows(spark.read.parquet(snapshot_folder.path), expected)


def test_read_after_upsert_includes_new_and_updated_source_rows(
    warehouse, items, tmp_path
):
    warehouse.upsert(VERSIONED_TABLE, items((0, "newer"), (1, "newer")), "one")
    source_rows = [(0, "newest"), *INITIAL_ROWS[1:], (-5, None)]
    write_table(tmp_path, VERSIONED_TABLE, [{"k": k, "v": v} for k, v in source_rows])
    assert_same_rows(
        warehouse.read(VERSIONED_TABLE), [(0, "newest"), (1, "newer"), *source_rows[2:]]
    )


def test_upsert_rewrites_only_affected_partitions_and_ignores_stale_rows(
    spark, warehouse, items
):
    warehouse.upsert(HASH_PARTITIONED_TABLE, items(*INITIAL_ROWS), "all")
    initial_files = set(warehouse.read(HASH_PARTITIONED_TABLE).inputFiles())
    warehouse.upsert(HASH_PARTITIONED_TABLE, items((0, "newer"), (1, "earlier")), "one")
    warehouse.upsert(
        HASH_PARTITIONED_TABLE, items((0, "middling"), (2, "given 2")), "two"
    )
    live_paths = [
        folder.path for folder in warehouse.live_folders(HASH_PARTITIONED_TABLE)
    ]
    assert_same_rows(spark.read.parquet(*live_paths), [(0, "newer"), *INITIAL_ROWS[1:]])
    assert (
        len(initial_files - set(warehouse.read(HASH_PARTITIONED_TABLE).inputFiles()))
        <= 3
        < len(initial_files)
    )


def test_reopened_warehouse_keeps_initial_bucket_count(spark, warehouse, items):
    with session_settings(spark, {HASH_BUCKETS_SETTING: "100000"}):
        warehouse.upsert(HASH_PARTITIONED_TABLE, items(*INITIAL_ROWS), "all")
    assert len(warehouse.live_folders(HASH_PARTITIONED_TABLE)) == len(INITIAL_ROWS)
    reopened = Warehouse(*warehouse.places)
    reopened.upsert(HASH_PARTITIONED_TABLE, items((0, "newer")), "one")
    assert_same_rows(
        reopened.read(HASH_PARTITIONED_TABLE), [(0, "newer"), *INITIAL_ROWS[1:]]
    )
    assert_same_rows(
        spark.read.parquet(*reopened.superseded_files(HASH_PARTITIONED_TABLE)),
        INITIAL_ROWS[:1],
    )


def test_rejects_bucket_count_below_one(spark, warehouse, items):
    with session_settings(spark, {HASH_BUCKETS_SETTING: "0"}):
        with pytest.raises(ValueError, match="at least 1"):
            warehouse.upsert(HASH_PARTITIONED_TABLE, items(*INITIAL_ROWS), "all")


def test_replace_partitions_overwrites_only_specified_partitions(spark, warehouse):
    two_days_df = create_df(
        spark, DATE_PARTITIONED_TABLE.ddl, [(MONDAY, "a"), (TUESDAY, "b")]
    )
    warehouse.append(DATE_PARTITIONED_TABLE, two_days_df, "one")
    warehouse.append(DATE_PARTITIONED_TABLE, two_days_df, "two")
    warehouse.replace_partitions(
        DATE_PARTITIONED_TABLE,
        create_df(spark, DATE_PARTITIONED_TABLE.ddl, [(MONDAY, "c")]),
        [MONDAY],
        "redo",
    )
    assert_same_rows(
        warehouse.read(DATE_PARTITIONED_TABLE),
        [(MONDAY, "c"), (TUESDAY, "b"), (TUESDAY, "b")],
    )
    assert len(warehouse.read(DATE_PARTITIONED_TABLE, [MONDAY]).inputFiles()) == 1
    warehouse.replace_partitions(
        DATE_PARTITIONED_TABLE, two_days_df.limit(0), [TUESDAY], "clear"
    )
    assert_same_rows(warehouse.read(DATE_PARTITIONED_TABLE), [(MONDAY, "c")])
    superseded_df = spark.read.parquet(
        *warehouse.superseded_files(DATE_PARTITIONED_TABLE)
    )
    assert_same_rows(superseded_df, [(MONDAY, "a"), (TUESDAY, "b")] * 2)


def test_missing_table_raises_except_with_read_or_empty(warehouse):
    with pytest.raises(FileNotFoundError, match="daily"):
        warehouse.read(DATE_PARTITIONED_TABLE)
    assert warehouse.read_or_empty(DATE_PARTITIONED_TABLE).dtypes == [
        ("day", "date"),
        ("v", "string"),
    ]


def test_rejects_path_traversal_in_load_name(warehouse, items):
    with pytest.raises(ValueError, match="load name"):
        warehouse.append(ITEMS_TABLE, items(), "../elsewhere")


def test_scratch_space_removes_only_files_created_in_its_scope(spark):
    outside_df = materialize(spark.range(1))
    with scratch_space():
        (inside_df,) = run_concurrently(spark, lambda: materialize(spark.range(1)))
    assert Folder(spark, outside_df.inputFiles()[0]).exists()
    assert not Folder(spark, inside_df.inputFiles()[0]).exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_shared_folder(SimpleNamespace(conf={}, sparkContext=context), "scratch")
    cluster_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert new_shared_folder(cluster_session, "scratch").path.startswith(
        "hdfs:///shared/"
    )
