"""Tests for scratch directories and concurrent jobs."""

from __future__ import annotations

from unittest.mock import Mock

import pytest

from bidsift.session import materialize, scratch_dir, run_concurrently


def mock_cluster_session(conf: dict[str, str]) -> Mock:
    sc = Mock(
        master="yarn", applicationId="app-1", **{"getCheckpointDir.return_value": None}
    )
    return Mock(conf=conf, sparkContext=sc)


def test_scratch_dir_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs://shared/scratch/"})
    assert scratch_dir(session, "edges").startswith(
        "hdfs://shared/scratch/bidsift-app-1/edges-"
    )
    assert scratch_dir(session, "edges") != scratch_dir(session, "edges")
    session.sparkContext.setCheckpointDir.assert_not_called()


def test_scratch_dir_has_no_local_fallback_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_dir(mock_cluster_session({}), "edges")


def test_materialized_dataframe_is_read_from_files(spark):
    materialized_df = materialize(spark.range(5), "numbers")
    assert materialized_df.inputFiles()
    assert sorted(row.id for row in materialized_df.collect()) == [0, 1, 2, 3, 4]


def test_concurrent_jobs_preserve_order_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("owner", "caller")
    try:
        results = run_concurrently(
            spark, lambda i: (i, sc.getLocalProperty("owner")), range(3)
        )
    finally:
        sc.setLocalProperty("owner", None)
    assert results == [(0, "caller"), (1, "caller"), (2, "caller")]
