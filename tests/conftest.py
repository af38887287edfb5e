import os
from collections.abc import Callable, Iterator
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rxloom import build_session
from rxloom.sources.files import SharedPath
from tests.support import SimulatedCrash, write_tables

# Test jobs are too short to benefit from the JVM's optimizing compiler.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "4g",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            # Use a zone with midnight DST transitions to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/Sao_Paulo",
        },
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def tables(tmp_path: Path) -> Callable[..., str]:
    """Return a factory that writes rows, keyed by table name, to a new data directory."""
    counter = count()
    return lambda **rows: write_tables(tmp_path / f"data{next(counter)}", **rows)


@pytest.fixture
def output_dir(tmp_path: Path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[dict], None]]:
    """Override Spark session settings for the duration of one test."""
    original_settings = {}

    def apply_settings(settings: dict) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, str(value))

    yield apply_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_at(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Inject a one-time crash just before or after creating the marker file with a given suffix."""

    def inject_crash(suffix: str, after: bool = False) -> None:
        original_create_json = SharedPath.create_json

        def create_or_crash(path: SharedPath, value: object) -> None:
            if not str(path).endswith(suffix):
                return original_create_json(path, value)
            monkeypatch.setattr(SharedPath, "create_json", original_create_json)
            if after:
                original_create_json(path, value)
            raise SimulatedCrash(f"stopped at {suffix}")

        monkeypatch.setattr(SharedPath, "create_json", create_or_crash)

    return inject_crash
