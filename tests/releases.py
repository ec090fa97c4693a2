"""Helpers for creating releases that tests can modify."""

from __future__ import annotations

import shutil
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from bidsift.plans.build import building
from bidsift.sources.release import Release


def publish(
    spark: SparkSession,
    release_dir: str | Path,
    without: Iterable[str] = (),
    **tables: DataFrame,
) -> str:
    """Publish a new release version, writing ``tables`` and dropping the tables named in ``without``."""
    with Release(spark, release_dir).next_version() as draft:
        for name, df in tables.items():
            draft.write(name, df)
        for name in without:
            del draft.manifest.tables[name]
    return str(release_dir)


def copy_release(
    spark: SparkSession, release_dir: str, target_dir: Path, without: Iterable[str] = ()
) -> str:
    return publish(spark, shutil.copytree(release_dir, target_dir), without)


def rederive_release(spark: SparkSession, release_dir: str, target_dir: Path) -> str:
    """Copy a release and recompute its flags and all downstream tables from the facts and dimensions."""
    with building(
        spark, str(target_dir), copy_release(spark, release_dir, target_dir)
    ) as build:
        build.publish(["flag_award"])
        build.follow(["fact_award"])
    return str(target_dir)


def count_newly_written_files(release_dir: str) -> dict[str, int]:
    """Count the files written by the current version for each table, excluding files reused from earlier versions."""
    version_dir = Path(
        release_dir, "versions", Path(release_dir, "CURRENT").read_text().strip()
    )
    return {
        table_dir.name: len(list(table_dir.rglob("part-*")))
        for table_dir in version_dir.iterdir()
        if table_dir.is_dir()
    }
