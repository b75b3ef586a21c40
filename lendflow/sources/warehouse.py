"""Fault-tolerant Parquet tables for job inputs and outputs.

Plain Parquet cannot be updated in place, and an interrupted append leaves partial data behind.
Every write therefore goes to a new numbered subdirectory of the table, and is committed only once
Spark has written its ``_SUCCESS`` marker there::

    stg_customer/00000001.append.20240115T120000_2024-01-15/
    loan_risk_scores/00000001.replace.20240115T120000/
    customer_history/00000002.partitions.customer_history-1/part=7/

Tables are copy-on-write: directories contain only table rows, and changes are merged at write time
into a full snapshot or fully rewritten partitions. Writes are atomic for readers, and a job may
replace a table it is reading. Nothing is overwritten or deleted. Appends to a table may run
concurrently; any other write requires exclusive access to the table.
"""

import re
from collections.abc import Collection
from datetime import date
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendflow.operators.merge import upsert, upsert_newer
from lendflow.operators.skew import is_broadcastable, estimate_partition_count
from lendflow.sources.catalog import BUCKET_COUNT, Table
from lendflow.sources.named_tables import NamedTables, Place, publish_write
from lendflow.sources.storage import Folder, new_shared_folder

Partitions = Collection[date | int]

# Spark config key for the number of hash buckets in a new warehouse.
HASH_BUCKETS_SETTING = "spark.lendflow.hashBuckets"
_DEFAULT_HASH_BUCKETS = 16
_BUCKETS_MARKER = "_BUCKETS_"


class _CompletedWrite(NamedTuple):
    """A committed write: ``append`` adds rows; ``partitions`` and ``replace`` supersede rows."""

    folder: Folder
    kind: str
    load: str


class Warehouse:
    """The output tables at ``target``, layered over the read-only input tables at ``source``.

    Each is a directory path, or :class:`NamedTables` if some tables are external. An input table is
    the Parquet file or directory ``<source>/<name>.parquet``. If ``target`` is omitted, output goes
    to a new directory in the cluster's shared scratch space, which is useful for trial runs.
    """

    def __init__(self, spark: SparkSession, source: Place, target: Place | None = None):
        self.spark = spark
        self._inputs = NamedTables.at(source)
        self._outputs = NamedTables.at(
            target or new_shared_folder(spark, "warehouse").path
        )
        self.source = Folder(spark, self._inputs.folder)
        self.target = Folder(spark, self._outputs.folder)
        self._editions_read: dict[str, str] = {}

    @property
    def places(self) -> tuple[SparkSession, Place, Place]:
        """The ``(spark, source, target)`` arguments for running another job on the same tables."""
        return self.spark, self._inputs, self._outputs

    @property
    def reports(self) -> Folder:
        """The directory where reports for users and downstream systems are published."""
        return self.target / "reports"

    @cached_property
    def hash_buckets(self) -> int:
        """The bucket count for hash-partitioned tables, persisted and fixed on first use."""
        if markers := self.target.find(f"{_BUCKETS_MARKER}*"):
            return int(markers[0].removeprefix(_BUCKETS_MARKER))
        num_buckets = int(
            self.spark.conf.get(HASH_BUCKETS_SETTING, str(_DEFAULT_HASH_BUCKETS))
        )
        if num_buckets < 1:
            raise ValueError(f"{HASH_BUCKETS_SETTING} is at least 1, not {num_buckets}")
        (self.target / f"{_BUCKETS_MARKER}{num_buckets}").create()
        return num_buckets

    def partitions_of(self, table: Table, df: DataFrame) -> list[date | int]:
        """Collect the distinct partition values in ``df``, bounded by the date or bucket count."""
        return [
            part for (part,) in df.select(self._partition(table)).distinct().collect()
        ]

    def partitions_to_merge(self, table: Table, df: DataFrame) -> list[date | int]:
        """Return the partitions an upsert of ``df`` must read, or an empty list for a new table."""
        is_new = not self._is_named(table) and not self._writes(table)
        return [] if is_new else self.partitions_of(table, df)

    def read(self, table: Table, partitions: Partitions | None = None) -> DataFrame:
        """Read a table's current rows with its declared schema, optionally only ``partitions``."""
        df = self._current(table, partitions)
        if df is None:
            raise FileNotFoundError(
                f"table {table.name} is in neither {self.source.path} nor {self.target.path}"
            )
        return df

    def read_or_empty(
        self, table: Table, partitions: Partitions | None = None
    ) -> DataFrame:
        """Like :meth:`read`, but return an empty DataFrame if the table does not exist yet."""
        df = self._current(table, partitions)
        return self._scan(table, []) if df is None else df

    def read_load(self, table: Table, load_id: str) -> DataFrame:
        """Read the rows appended under ``load_id``."""
        return self._scan(table, self._appended(table, load_id))

    def loads(self, table: Table) -> list[str]:
        """Return the load IDs of a table's committed writes, oldest first."""
        return [write.load for write in self._writes(table)]

    def live_folders(
        self, table: Table, partitions: Partitions | None = None
    ) -> list[Folder]:
        """Return the target directories that hold a table's current rows as plain Parquet."""
        requested = (
            None if partitions is None else {f"part={part}" for part in partitions}
        )
        folders, superseded = [], set()
        for write in reversed(self._live_writes(table)):
            if not table.partition_by:
                folders.append(write.folder)
            elif requested is None or not requested <= superseded:
                names = [
                    name
                    for name in write.folder.find("part=*")
                    if name not in superseded
                ]
                folders += [
                    write.folder / n
                    for n in names
                    if requested is None or n in requested
                ]
                superseded.update(names if write.kind == "partitions" else ())
        return folders

    def superseded_files(self, table: Table) -> list[str]:
        """Return the data files a table no longer references, for a retention job to expire.

        Their directories and markers must be kept, as the names record which loads have completed.
        """
        files_per_write = (
            self._scan(table, [write.folder]).inputFiles()
            for write in self._writes(table)
        )
        return sorted(
            set().union(*files_per_write) - set(self.read_or_empty(table).inputFiles())
        )

    def append(self, table: Table, df: DataFrame, load_id: str) -> DataFrame:
        """Append ``df`` unless ``load_id`` is already committed; return that load's stored rows."""
        self._hand_over(table)
        if load_dirs := self._appended(table, load_id):
            return self._scan(table, load_dirs)
        location = self._outputs.locations.get(table.name)
        if (
            location
            and not location.exists(self.spark)
            and (source_df := self._given(table)) is not None
        ):
            self.replace(table, source_df)
        return self._write(table, df, "append", load_id)

    def replace(self, table: Table, df: DataFrame, load_id: str = "state") -> DataFrame:
        """Replace the table's entire contents with ``df`` and return the stored rows."""
        return self._write(table, df, "replace", load_id)

    def replace_partitions(
        self, table: Table, df: DataFrame, partitions: Partitions, load_id: str
    ) -> None:
        """Replace the contents of ``partitions`` with ``df``, leaving the others unchanged."""
        if self._is_named(table):
            unchanged_df = self.read_or_empty(table).filter(
                ~self._lies_in(table, partitions)
            )
            self.replace(table, unchanged_df.union(_cast_to_schema(table, df)), load_id)
        else:
            self._write(table, df, "partitions", load_id, partitions)

    def upsert(
        self,
        table: Table,
        df: DataFrame,
        load_id: str,
        partitions: Partitions | None = None,
    ) -> None:
        """Upsert ``df`` on the table's key and write the merged result.

        For a partitioned table, only ``partitions`` (by default, those present in ``df``) are read
        and rewritten, and an existing row is kept if it is newer than the incoming one.
        """
        if not table.key:
            raise ValueError(f"table {table.name} declares no key to upsert on")
        df = _cast_to_schema(table, df)
        if not table.partition_by:
            self.replace(
                table, upsert(self.read_or_empty(table), df, table.key), load_id
            )
            return
        partitions = (
            self.partitions_to_merge(table, df) if partitions is None else partitions
        )
        existing_df = self.read_or_empty(table, partitions)
        merged_df = upsert_newer(existing_df, df, table.key, table.newest_by)
        self.replace_partitions(table, merged_df, partitions, load_id)

    def _is_named(self, table: Table) -> bool:
        return table.name in {*self._inputs.locations, *self._outputs.locations}

    def _partition(self, table: Table) -> Column:
        if BUCKET_COUNT in table.partition_by:
            return F.expr(
                table.partition_by.replace(BUCKET_COUNT, str(self.hash_buckets))
            )
        return F.expr(table.partition_by)

    def _lies_in(self, table: Table, partitions: Partitions | None) -> Column:
        return (
            F.lit(True)
            if partitions is None
            else self._partition(table).isin(list(partitions))
        )

    def _current(self, table: Table, partitions: Partitions | None) -> DataFrame | None:
        """Resolve a table's current rows from source and target, or ``None`` if it is in neither.

        A full snapshot supersedes the input table, except for rows since updated in the input.
        """
        self._hand_over(table)
        writes = self._live_writes(table)
        snapshot_dir = (
            writes[0].folder if writes and writes[0].kind == "replace" else None
        )
        location = self._outputs.locations.get(table.name)
        if is_external := bool(location and location.exists(self.spark)):
            target_df = _cast_to_schema(table, location.read(self.spark)).filter(
                self._lies_in(table, partitions)
            )
        else:
            target_df = (
                self._scan(table, self.live_folders(table, partitions))
                if writes
                else None
            )

        version_marker = self._input_edition(table)
        if snapshot_dir or is_external:
            target_is_source = is_external and location == self._inputs.locations.get(
                table.name
            )
            is_up_to_date = (
                snapshot_dir
                and version_marker
                and (snapshot_dir / version_marker).exists()
            )
            if not table.newest_by or target_is_source or is_up_to_date:
                return target_df
        source_df = self._given(table, partitions)
        if source_df is None or target_df is None:
            return target_df if source_df is None else source_df
        if snapshot_dir or is_external:
            return upsert_newer(source_df, target_df, table.key, table.newest_by)
        return source_df.unionByName(target_df)

    def _given(
        self, table: Table, partitions: Partitions | None = None
    ) -> DataFrame | None:
        if location := self._inputs.locations.get(table.name):
            if location.exists(self.spark):
                return _cast_to_schema(table, location.read(self.spark)).filter(
                    self._lies_in(table, partitions)
                )
        elif (
            not table.partition_by
            and (folder := self.source / table.file_name).exists()
        ):
            return self._scan(table, [folder])
        return None

    def _input_edition(self, table: Table) -> str | None:
        """Return the marker name for a snapshot built from the input table's current version."""
        if not table.newest_by or table.name in self._inputs.locations:
            return None
        version_marker = f"_INPUT_{(self.source / table.file_name).fingerprint()}"
        self._editions_read.setdefault(table.name, version_marker)
        return version_marker

    def _writes(self, table: Table) -> list[_CompletedWrite]:
        table_dir = self.target / table.name
        names = [marker.split("/")[0] for marker in table_dir.find("*/_SUCCESS")]
        return [
            _CompletedWrite(table_dir / name, *name.split(".", 2)[1:]) for name in names
        ]

    def _appended(self, table: Table, load_id: str) -> list[Folder]:
        table_dir = self.target / table.name
        return [
            table_dir / m.split("/")[0]
            for m in table_dir.find(f"*.append.{_validate_load_id(load_id)}/_SUCCESS")
        ]

    def _live_writes(self, table: Table) -> list[_CompletedWrite]:
        """Return the table's latest full snapshot, if any, and all subsequent writes."""
        writes = self._writes(table)
        snapshot_indices = [
            i for i, write in enumerate(writes) if write.kind == "replace"
        ]
        return writes[max(snapshot_indices, default=0) :]

    def _scan(self, table: Table, folders: list[Folder]) -> DataFrame:
        if not folders:
            null_row_df = self.spark.range(1).selectExpr(
                *(f"NULL AS {name}" for name in table.columns)
            )
            return _cast_to_schema(table, null_row_df).limit(0)
        return (
            self.spark.read.schema(table.ddl)
            .parquet(*(f.path for f in folders))
            .drop("part")
        )

    def _write(
        self,
        table: Table,
        df: DataFrame,
        kind: str,
        load_id: str,
        partitions: Partitions = (),
    ) -> DataFrame:
        table_dir = self.target / table.name
        last_version = max(
            (int(name.split(".")[0]) for name in table_dir.find("[0-9]*")), default=0
        )
        write_dir = (
            table_dir / f"{last_version + 1:08d}.{kind}.{_validate_load_id(load_id)}"
        )
        df = _cast_to_schema(table, df)
        writer = df.write
        if table.partition_by and table.name not in self._outputs.locations:
            partitioned_df = _repartition_for_write(
                df.withColumn("part", self._partition(table))
            )
            writer = partitioned_df.write.partitionBy("part").mode("append")
        # A partition that ends up empty must still supersede its previous contents.
        for partition in partitions:
            (write_dir / f"part={partition}").create()
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True).parquet(
            write_dir.path
        )
        if kind == "replace" and table.name in self._editions_read:
            write_dir.write_text(self._editions_read[table.name], "")
        self._hand_over(table)
        return self._scan(table, [write_dir])

    def _hand_over(self, table: Table) -> None:
        if location := self._outputs.locations.get(table.name):
            for write in self._live_writes(table):
                publish_write(
                    write.folder, table, location, replaces=write.kind == "replace"
                )


def _repartition_for_write(df: DataFrame) -> DataFrame:
    """Repartition by ``part`` to minimize the number of output files per partition.

    The rebalance hint splits large partitions, but would coalesce a small write into a single task.
    """
    if is_broadcastable(df):
        return df.repartition(estimate_partition_count(df), "part")
    return df.hint("rebalance", "part")


def _cast_to_schema(table: Table, df: DataFrame) -> DataFrame:
    return df.selectExpr(
        *(
            f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
            for f in table.schema
        )
    )


def _validate_load_id(load_id: str) -> str:
    if not re.fullmatch(r"[\w.-]+", load_id):
        raise ValueError(
            f"a load name may hold only letters, digits and _ . -, not {load_id!r}"
        )
    return load_id
