"""Counting and union helpers for building reports."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count_if, inline, lit, struct


def count_conditions(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Count the rows matching each named condition in one scan, as ``metric`` and ``v``. Empty input yields zeros."""
    counts = (
        struct(lit(name).alias("metric"), count_if(cond).alias("v"))
        for name, cond in conditions.items()
    )
    return df.agg(array(*counts).alias("counts")).select(inline("counts"))


def always_true() -> Column:
    """Return a condition that matches every row."""
    return lit(True)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_labels(label_column: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union named DataFrames, prepending a column with the name of each row's source."""
    return union_by_name(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def names(spark: SparkSession, column: str, values: Iterable[str]) -> DataFrame:
    """Return one row per name. Union this with the data before grouping to include empty groups in the result."""
    return spark.sql("SELECT explode(:names)", {"names": list(values)}).toDF(column)


def row_counts(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return each DataFrame's name (``metric``) and row count (``v``), counted in a single stage."""
    spark = next(iter(dfs.values())).sparkSession
    zeros = names(spark, "metric", dfs).withColumn("v", lit(0))
    ones = (df.select(lit(name), lit(1)) for name, df in dfs.items())
    return (
        reduce(lambda acc, df: acc.union(df), ones, zeros)
        .groupBy("metric")
        .agg(F.sum("v").alias("v"))
    )
