"""Directory and scratch space utilities for any file system Spark is configured to use."""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession


class Folder:
    """A path on a Hadoop file system: a local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @cached_property
    def _handle(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._handle.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified path, including its scheme."""
        return self._file_system.makeQualified(self._handle).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._handle)

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths under this folder that match a glob pattern."""
        matches = self._file_system.globStatus((self / pattern)._handle) or []
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(m.getPath().toString().split("/")[-depth:]) for m in matches
        )

    def fingerprint(self) -> str:
        """Return a fingerprint that changes when files are added, removed or rewritten."""
        if not self.exists():
            return "absent"
        summary = self._file_system.getContentSummary(self._handle)
        modified_at = self._file_system.getFileStatus(
            self._handle
        ).getModificationTime()
        return f"{summary.getFileCount()}-{summary.getLength()}-{modified_at}"

    def create(self) -> None:
        self._file_system.mkdirs(self._handle)

    def write_text(self, name: str, text: str) -> None:
        """Create a small text file in this folder, failing if it already exists."""
        stream = self._file_system.create((self / name)._handle, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()

    def move_to(self, destination: "Folder") -> None:
        self._file_system.mkdirs(destination._handle.getParent())
        if not self._file_system.rename(self._handle, destination._handle):
            raise OSError(f"could not move {self.path} to {destination.path}")


_scratch_tables: ContextVar[list[Folder] | None] = ContextVar(
    "scratch_tables", default=None
)


@cache
def _local_scratch() -> tempfile.TemporaryDirectory:
    """Return the scratch directory for local mode. It is removed when the process exits."""
    return tempfile.TemporaryDirectory(prefix="lendflow-", ignore_cleanup_errors=True)


def new_shared_folder(spark: SparkSession, purpose: str) -> Folder:
    """An unused folder that every executor can reach, below ``spark.checkpoint.dir``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root is None:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_scratch().name
    return Folder(spark, root) / f"lendflow-{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table on shared storage and read it back.

    This truncates lineage, survives executor loss and gives the optimizer accurate size statistics.
    ``spark`` is the session to read with, and defaults to the DataFrame's own.
    """
    spark = spark or rows.sparkSession
    scratch_dir = new_shared_folder(spark, "scratch")
    rows.write.parquet(scratch_dir.path)
    if (scratch_dirs := _scratch_tables.get()) is not None:
        scratch_dirs.append(scratch_dir)
    return spark.read.schema(rows.schema).parquet(scratch_dir.path)


@contextmanager
def scratch_space() -> Iterator[None]:
    """On exit, delete the scratch tables that :func:`materialize` created within the block."""
    scratch_dirs: list[Folder] = []
    token = _scratch_tables.set(scratch_dirs)
    try:
        yield
    finally:
        _scratch_tables.reset(token)
        for scratch_dir in scratch_dirs:
            scratch_dir._file_system.delete(scratch_dir._handle, True)


@contextmanager
def publishing(folder: Folder, name: str) -> Iterator[Folder]:
    """Yield a staging directory and move it to ``folder/name`` once the write succeeds.

    Any previous output with that name is archived under ``_superseded``: it may already have been
    distributed, and a lender needs an audit trail of what was sent.
    """
    versioned_name = f"{name}.{uuid.uuid4().hex}"
    staging_dir = folder / "_drafts" / versioned_name
    published_dir = folder / name
    yield staging_dir
    if published_dir.exists():
        published_dir.move_to(folder / "_superseded" / versioned_name)
    staging_dir.move_to(published_dir)
