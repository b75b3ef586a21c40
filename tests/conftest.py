import os
from collections.abc import Iterator
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import SparkSession

from lendflow.operators.skew import HOT_KEY_ROWS_SETTING
from lendflow.session import build_session
from lendflow.sources import storage
from tests.support.odd_rows import write_tables_with_edge_cases


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            # The tests run many tiny jobs, which the JVM's optimizing compiler only slows down.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=1g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.log.level": "ERROR",
            # Use a zone with daylight saving time to expose implicit time zone dependencies.
            "spark.sql.session.timeZone": "America/New_York",
        }
    )


@pytest.fixture(scope="session")
def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_source(data_dir: Path) -> str:
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="session")
def source(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return a directory of generated tables, each extended with handwritten edge cases."""
    source_dir = tmp_path_factory.mktemp("source")
    write_tables_with_edge_cases(data_dir / "sf0.01", source_dir)
    return str(source_dir)


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def scratch(tmp_path: Path, monkeypatch: pytest.MonkeyPatch) -> Path:
    """Redirect the test's intermediate tables to a temporary directory and return its path."""

    def create_temp_folder(spark: SparkSession, purpose: str) -> storage.Folder:
        return storage.Folder(spark, str(tmp_path / purpose / uuid4().hex))

    monkeypatch.setattr(storage, "new_shared_folder", create_temp_folder)
    return tmp_path / "scratch"


@pytest.fixture
def large_data_plans(spark: SparkSession) -> Iterator[None]:
    """Force large-table query plans: disable auto-broadcast and set the hot key threshold to 20 rows."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        HOT_KEY_ROWS_SETTING: "20",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
