"""Support for running jobs on external tables in a catalog, database or separate directory."""

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass, field
from threading import Lock

from pyspark.sql import DataFrame

from lendflow.sources.catalog import Table
from lendflow.sources.connectors import Location
from lendflow.sources.storage import Folder, materialize

_HANDED_OVER = "_HANDED_OVER"
_ROWS_BEFORE_MARKER = "_ROWS_BEFORE_"
_write_locks: dict[str, Lock] = defaultdict(Lock)


@dataclass(frozen=True)
class NamedTables:
    """A job's source or target. Tables outside ``folder`` are mapped by name in ``locations``.

    A target's folder also stages each write until it is published to the external table, so a
    restarted job must use the same folder.
    """

    folder: str
    locations: Mapping[str, Location] = field(default_factory=dict)

    @classmethod
    def at(cls, path_or_tables: "Place") -> "NamedTables":
        return (
            path_or_tables if isinstance(path_or_tables, cls) else cls(path_or_tables)
        )


Place = str | NamedTables


def publish_write(
    write_dir: Folder, table: Table, location: Location, *, replaces: bool
) -> None:
    """Publish a committed write to an external table exactly once, despite failures or retries."""
    with _write_locks[table.name]:
        if (write_dir / _HANDED_OVER).exists():
            return
        df = write_dir.spark.read.schema(table.ddl).parquet(write_dir.path)
        if replaces:
            location.replace(df, write_dir)
        else:
            location.append(_get_unpublished_rows(df, write_dir, location))
        write_dir.write_text(_HANDED_OVER, "")


def _get_unpublished_rows(
    df: DataFrame, write_dir: Folder, location: Location
) -> DataFrame:
    """Return the rows not appended by a previous attempt.

    The first attempt records the table's row count so that retries can detect a partial append.
    """
    spark = write_dir.spark
    row_count = location.read(spark).count() if location.exists(spark) else 0
    markers = write_dir.find(f"{_ROWS_BEFORE_MARKER}*")
    if not markers:
        write_dir.write_text(f"{_ROWS_BEFORE_MARKER}{row_count}", "")
    elif markers != [f"{_ROWS_BEFORE_MARKER}{row_count}"]:
        return materialize(df.exceptAll(location.read(spark).select(df.columns)))
    return df
