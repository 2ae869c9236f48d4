"""Shared fixtures: a local Spark session and the sample datasets under ``TEST_DATA_DIR``."""

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tillroll.runtime.checkpoints import BROADCAST_LIMIT_SETTING
from tillroll.runtime.session import build_session
from tillroll.sinks import snapshots


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    settings = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "8",
        # A time zone with daylight saving exposes unintended timestamp conversions.
        "spark.sql.session.timeZone": "America/New_York",
        # Test inputs are too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.driver.memory": "3g",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.showConsoleProgress": "false",
    }
    # Retry failed tasks, as a cluster would.
    session = build_session("local[*,2]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root: Path) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(data_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture(scope="session")
def empty_dir(data_root: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    folder = tmp_path_factory.mktemp("empty")
    write_empty_tables(data_root / "sf0.001", folder)
    return str(folder)


@pytest.fixture
def land(tmp_path: Path) -> Callable[[Mapping[str, str]], str]:
    """Provide a function that writes text files to a landing directory and returns its path.

    The directory name deliberately contains a space and glob characters.
    """
    landing_dir = tmp_path / "landing [1]"

    def write_files(files: Mapping[str, str]) -> str:
        landing_dir.mkdir(exist_ok=True)
        for name, text in files.items():
            (landing_dir / name).parent.mkdir(parents=True, exist_ok=True)
            (landing_dir / name).write_bytes(text.encode())
        return str(landing_dir)

    return write_files


@pytest.fixture
def output(tmp_path: Path) -> str:
    """Return a job output path that does not exist yet."""
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override session settings for the duration of the test."""
    original_settings = {}

    def override_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure: Callable[[dict], None]) -> None:
    """Force the large-input code paths by disabling broadcasts and partition coalescing."""
    configure(
        {
            BROADCAST_LIMIT_SETTING: "-1",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture(params=["small", "large"])
def any_size(request: pytest.FixtureRequest) -> None:
    """Run a test on both the small-input and large-input code paths."""
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.fixture
def merging_early(monkeypatch: pytest.MonkeyPatch) -> None:
    """Compact table parts two at a time, so that a few batches simulate a long history."""
    monkeypatch.setattr(snapshots, "PARTS_PER_MERGE", 2)
