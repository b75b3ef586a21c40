"""Connectors for tables outside the warehouse: files, the session catalog and JDBC databases."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any, Protocol

from pyspark.sql import DataFrame, SparkSession

from lendflow.operators.validation import OnError, enforce_schema
from lendflow.sources.catalog import Table
from lendflow.sources.storage import Folder, publishing


class Location(Protocol):
    """Interface for a readable and writable table location."""

    def exists(self, spark: SparkSession) -> bool: ...

    def read(self, spark: SparkSession) -> DataFrame: ...

    def append(self, df: DataFrame) -> None: ...

    def replace(self, df: DataFrame, data_folder: Folder) -> None:
        """Overwrite the table with ``df``, already stored durably as Parquet in ``data_folder``."""


@dataclass(frozen=True)
class FolderTable:
    """A table stored as files in a self-describing format, such as Parquet or ORC."""

    path: str
    format: str = "parquet"

    def exists(self, spark: SparkSession) -> bool:
        return Folder(spark, self.path).exists()

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.read.load(self.path, format=self.format)

    def append(self, df: DataFrame) -> None:
        df.write.save(self.path, format=self.format, mode="append")

    def replace(self, df: DataFrame, data_folder: Folder) -> None:
        """Stage a copy and swap it in. Old files are kept in a sibling ``_superseded`` folder."""
        parent, _, name = Folder(data_folder.spark, self.path).uri.rpartition("/")
        with publishing(Folder(data_folder.spark, parent), name) as staging_folder:
            df.write.save(staging_folder.path, format=self.format)


@dataclass(frozen=True)
class CatalogTable:
    """A table or view in the session catalog, identified by a qualified or unqualified name."""

    name: str

    def exists(self, spark: SparkSession) -> bool:
        return spark.catalog.tableExists(self.name)

    def read(self, spark: SparkSession) -> DataFrame:
        return spark.table(self.name)

    def append(self, df: DataFrame) -> None:
        df.write.saveAsTable(self.name, mode="append")

    def replace(self, df: DataFrame, data_folder: Folder) -> None:
        """Atomically set the table location to ``data_folder``. Old files are left in place."""
        spark = data_folder.spark
        sql_args = {"folder": data_folder.uri}
        if not self.exists(spark):
            spark.catalog.createTable(self.name, data_folder.uri, "parquet", df.schema)
            return
        columns = spark.catalog.listColumns(self.name)
        dtypes = {
            c.name.lower(): c.dataType
            for c in columns
            if not (c.isPartition or c.isBucket)
        }
        details = {
            row[0]: row[1]
            for row in spark.sql(f"DESCRIBE EXTENDED {self.name}").collect()
        }
        is_compatible = dtypes == dict(df.dtypes) and len(dtypes) == len(columns)
        if not is_compatible or details.get("Provider", "").lower() != "parquet":
            raise ValueError(
                f"{self.name} must be a plain Parquet table of the declared columns"
            )
        spark.sql(f"ALTER TABLE {self.name} SET LOCATION :folder", sql_args)


@dataclass(frozen=True)
class DatabaseTable:
    """A JDBC table. ``options`` holds credentials and other JDBC options, and is omitted from repr.

    Set ``split_on`` to an indexed numeric or date column to read a large table in parallel over
    multiple ``connections``, with one range partition per connection.
    """

    url: str = field(repr=False)
    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    split_on: str | None = None
    connections: int = 16

    def exists(self, spark: SparkSession) -> bool:
        """Return True: database tables are created externally, and reading a missing one fails."""
        return True

    def read(self, spark: SparkSession) -> DataFrame:
        partitioning = {}
        if self.split_on:
            bounds_sql = f"SELECT MIN({self.split_on}) lo, MAX({self.split_on}) hi FROM {self.name}"
            lower_bound, upper_bound = spark.read.load(
                **self._options(query=bounds_sql)
            ).first()
            if lower_bound is not None:
                partitioning = {
                    "partitionColumn": self.split_on,
                    "lowerBound": str(lower_bound),
                    "upperBound": str(upper_bound),
                }
        return spark.read.load(
            **self._options(dbtable=self.name, fetchsize="10000", **partitioning)
        )

    def append(self, df: DataFrame) -> None:
        df.write.save(
            mode="append", **self._options(dbtable=self.name, batchsize="10000")
        )

    def replace(self, df: DataFrame, data_folder: Folder) -> None:
        """Truncate and reload the table, preserving its definition, indexes and grants."""
        options = self._options(dbtable=self.name, batchsize="10000", truncate="true")
        df.write.save(mode="overwrite", **options)

    def _options(self, **extra_options: str) -> dict[str, str]:
        base_options = {
            "format": "jdbc",
            "url": self.url,
            "numPartitions": str(self.connections),
        }
        return {**base_options, **extra_options, **self.options}


def read_table(
    spark: SparkSession, location: Location, table: Table, on_error: OnError = "fail"
) -> tuple[DataFrame, DataFrame]:
    """Read from a location, enforce the table's schema, and return the valid and rejected rows."""
    return enforce_schema(location.read(spark), table.schema, on_error)


def read_query(
    spark: SparkSession,
    sql: str,
    parameters: Mapping[str, Any],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Run a SQL query that references ``tables`` as ``{table}`` and parameters as ``:name``.

    Parameters are bound as typed values and are never interpolated into the SQL string.
    """
    return spark.sql(sql, args=dict(parameters), **tables)
