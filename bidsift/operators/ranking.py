"""Top-N rows overall and per group, without shuffling an entire group to one task.

Spark turns a filter on ``row_number`` into a group limit before the shuffle, so each task emits only its local top
rows per group, regardless of group size. Limits above 1,000 need the threshold in ``SESSION_SETTINGS``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    desc_nulls_last,
    inline,
    lit,
    spark_partition_id,
    struct,
)

SortOrder = Sequence[Column | str]

RANKING_SALT_BUCKETS = 256


def _rank_and_limit(
    df: DataFrame,
    group_columns: Sequence[str],
    order: SortOrder,
    limit: int,
    rank_column: str,
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*group_columns).orderBy(*order))
    return df.withColumn(rank_column, row_number).where(col(rank_column) <= limit)


def first_per_group(
    df: DataFrame, group_columns: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group. ``order`` should end in a unique column to break ties."""
    return _rank_and_limit(df, group_columns, order, 1, "_position").drop("_position")


def top_n_per_group(
    df: DataFrame, group_columns: Sequence[str], order: SortOrder, limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with ``rank_no`` starting at 1.

    On a large cluster even ``limit`` rows per task can overload one reducer, so ranking has two stages:
    first within each salt bucket (``_lane``), then across the buckets' top rows. The salt assignment
    does not affect the result.
    """
    salted_df = df.withColumn("_lane", spark_partition_id() % RANKING_SALT_BUCKETS)
    candidates = _rank_and_limit(
        salted_df, [*group_columns, "_lane"], order, limit, "rank_no"
    ).drop("_lane", "rank_no")
    return _rank_and_limit(candidates, group_columns, order, limit, "rank_no")


def top_n(df: DataFrame, order: SortOrder, limit: int) -> DataFrame:
    """Return the first ``limit`` rows overall, with ``rank_no`` starting at 1."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("rank_no", F.row_number().over(Window.orderBy(*order)))
    )


def rank_by_measures(
    df: DataFrame, measures: Sequence[str], tiebreaker: str, limit: int | None
) -> DataFrame:
    """Build one descending ranking per measure, labelled by ``rank_by``, in a single pass over the input.

    Nulls rank last. Without a ``limit``, each ranking runs in a single task, which only suits small inputs.
    """
    measure_structs = [
        struct(
            lit(name).alias("rank_by"),
            col(name).cast("decimal(38,2)").alias("ranked_value"),
        )
        for name in measures
    ]
    unpivoted_df = df.select("*", inline(array(*measure_structs)))
    order = [desc_nulls_last("ranked_value"), asc_nulls_last(tiebreaker)]
    if limit is None:
        return unpivoted_df.withColumn(
            "rank_no",
            F.row_number().over(Window.partitionBy("rank_by").orderBy(*order)),
        )
    return top_n_per_group(unpivoted_df, ["rank_by"], order, limit)
