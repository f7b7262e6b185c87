"""Shared fixtures for the Spark session and test data."""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from tests.landing import SCHEMAS, Landing
from tests.odd_rows import EDGE_CASE_ROWS
from tierflow.session import build_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    """Create a Spark session in a non-UTC time zone to expose results that depend on the session time zone."""
    spark_conf = {
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def configure(spark: SparkSession) -> Iterator[Callable[[str, object], None]]:
    """Override Spark config values for one test and restore them afterwards."""
    original_conf: dict[str, str | None] = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def many_partitions(configure: Callable[[str, object], None]) -> None:
    """Disable AQE partition coalescing so that small inputs stay spread across shuffle partitions."""
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)


@pytest.fixture
def as_if_large(configure: Callable[[str, object], None]) -> None:
    """Disable automatic broadcast joins to exercise the code paths for large inputs."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)


@pytest.fixture
def plan_of(
    capsys: pytest.CaptureFixture, configure: Callable[[str, object], None]
) -> Callable[[DataFrame], str]:
    """Provide a function that returns a DataFrame's physical plan as a string."""
    configure("spark.sql.maxMetadataStringLength", 1000)

    def capture_plan(df: DataFrame) -> str:
        df.explain()
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def shuffles_into(
    monkeypatch: pytest.MonkeyPatch, plan_of: Callable[[DataFrame], str]
) -> Callable[[str], list[str]]:
    """Provide a function that lists shuffle types, last first, for the latest write to a path containing a string."""
    writes: list[tuple[str, DataFrame]] = []
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer: DataFrameWriter, path: str, **options: object) -> None:
        writes.append((path, writer._df))
        original_parquet(writer, path, **options)

    def get_shuffle_types(path_substring: str) -> list[str]:
        latest_df = next(df for path, df in reversed(writes) if path_substring in path)
        return re.findall(r"Exchange (\w+)partition", plan_of(latest_df), re.IGNORECASE)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return get_shuffle_types


@pytest.fixture(scope="session")
def data_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def sample(data_dir: Path) -> str:
    """Return the path to a dataset large enough for training: two months of data for 100 franchises."""
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def awkward(data_dir: Path, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Return the path to a copy of the smallest sample dataset with edge-case rows appended."""
    landing = Landing(tmp_path_factory.mktemp("awkward"))
    for table_name in SCHEMAS:
        landing.add(
            table_name, pq.read_table(data_dir / "sf0.001" / f"{table_name}.parquet")
        )
    return landing.deliver(*EDGE_CASE_ROWS)


@pytest.fixture
def landing(tmp_path: Path) -> Landing:
    """Create a landing zone with empty source tables."""
    return Landing(tmp_path / "landing")


@pytest.fixture
def target(tmp_path: Path) -> str:
    """Return a fresh output path for a job's tables."""
    return str(tmp_path / "target")
