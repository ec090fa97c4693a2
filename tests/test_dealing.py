"""Tests that string columns packed for a shuffle are unpacked unchanged."""

from __future__ import annotations

from itertools import product

from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

from bidsift.operators.dealing import NULL_MARK, SEPARATOR, repartition_packed

# Synthetic values, including the separator, the null sentinel and deliberately invalid UTF-8.
TEXTS = [
    None,
    b"\xff\xe0",
    *map(
        str.encode, ["", " ", "₹ 4,82,000\n\0", SEPARATOR, NULL_MARK, f"a{SEPARATOR}b"]
    ),
]


def test_repartition_packed_preserves_rows_and_matches_hash_partitioning(spark):
    rows = [
        (left, i % 9 or None, right)
        for i, (left, right) in enumerate(product(TEXTS, repeat=2))
    ]
    input_df = spark.createDataFrame(
        rows * 2, "a binary, id long, b binary"
    ).selectExpr("string(a)", "id", "string(b)")

    def collect_with_partition_ids(df) -> list[str]:
        return sorted(
            map(
                str,
                df.select(spark_partition_id(), F.hex("a"), "id", F.hex("b")).collect(),
            )
        )

    repartitioned_df = repartition_packed(input_df, 4, "id", ["a", "b"])
    assert repartitioned_df.dtypes == input_df.dtypes
    assert collect_with_partition_ids(repartitioned_df) == collect_with_partition_ids(
        input_df.repartition(4, "id")
    )
