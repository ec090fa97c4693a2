from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from bidsift.plans import build
from bidsift.session import get_session
from bidsift.sources.layouts import SHARDS_SETTING
from tests.builders import write_snapshot
from tests.odd_rows import generate_edge_case_rows
from tests.releases import copy_release


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.default.parallelism": "3",
        # The suite runs thousands of tiny jobs, so compilation and UI tracking overhead would otherwise dominate.
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "5",
        # Use a time zone with daylight saving to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = get_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """A realistic raw snapshot of 5,000 scraped award records."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("set TEST_DATA_DIR to the folder that holds sf0.01", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def sample_release(spark, sample_dir, tmp_path_factory) -> str:
    """The release built from ``sample_dir``. Tests must not change it."""
    release_dir = str(tmp_path_factory.mktemp("sample-release"))
    build.build_release(spark, sample_dir, release_dir)
    return release_dir


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """A small raw snapshot made of edge cases."""
    return write_snapshot(tmp_path_factory.mktemp("odd"), **generate_edge_case_rows())


@pytest.fixture(scope="session")
def odd_release(spark, odd_dir, tmp_path_factory) -> str:
    """The release built from ``odd_dir``. Tests must not change it."""
    release_dir = str(tmp_path_factory.mktemp("odd-release"))
    build.build_release(spark, odd_dir, release_dir)
    return release_dir


@pytest.fixture(scope="session")
def plain_release(spark, odd_release, tmp_path_factory) -> str:
    """``odd_release`` without its serving tables. Tests must not change it."""
    return copy_release(
        spark,
        odd_release,
        tmp_path_factory.mktemp("plain") / "release",
        build.DRILLDOWN.tables,
    )


@pytest.fixture(scope="session")
def indexed_release(spark, sample_dir, tmp_path_factory) -> str:
    """The release built from ``sample_dir`` with 16 shards and both indexes. Tests must not change it."""
    release_dir = str(tmp_path_factory.mktemp("indexed-release"))
    session = spark.newSession()
    session.conf.set(SHARDS_SETTING, "16")
    with build.building(session, sample_dir, release_dir) as job:
        job.rebuild(
            [
                *build.DATA_STAGES[1:-1],
                build.DRILLDOWN,
                build.INCREMENTAL_STATE,
                build.SEARCH,
                build.RISK,
            ]
        )
    return release_dir
