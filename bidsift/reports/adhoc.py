"""Helpers for ad hoc queries not covered by the built-in reports."""

from __future__ import annotations

import re
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from bidsift.plans.tables import Tables


def create_views(spark: SparkSession, data_dir: str, names: Iterable[str]) -> None:
    """Register release or snapshot tables as temporary views of the same names for use in ``spark.sql``."""
    tables = Tables.open(spark, data_dir)
    for name in names:
        getattr(tables, name).createOrReplaceTempView(name)


def run_sql(spark: SparkSession, data_dir: str, statement: str) -> DataFrame:
    """Run a Spark SQL statement against the dataset's tables, such as ``fact_award`` and ``dim_org``."""
    create_views(
        spark,
        data_dir,
        set(re.findall(r"\w+", statement.lower())) & set(Tables.names()),
    )
    return spark.sql(statement)


def to_pandas(result: DataFrame, max_rows: int = 100_000) -> pd.DataFrame:
    """Convert a small result to pandas for plotting. Raises ``ValueError`` above ``max_rows`` instead of truncating."""
    pandas_df = result.limit(max_rows + 1).toPandas()
    if len(pandas_df) > max_rows:
        raise ValueError(
            f"the result has more than {max_rows} rows; export it as CSV instead"
        )
    return pandas_df
