from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from bidsift.llm.corpus import BROADCAST_SETTING


@pytest.fixture
def shuffling(spark) -> SparkSession:
    """A session with broadcasting disabled, forcing the shuffle joins used on a very large corpus."""
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "-1")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


@pytest.fixture(params=["spark", "shuffling"])
def either_plan(request) -> SparkSession:
    return request.getfixturevalue(request.param)
