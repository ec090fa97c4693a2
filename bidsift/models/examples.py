"""Feature hashing and a deterministic train/test split for the award models.

Feature hashing needs no vocabulary or join on buyer or vendor, handles unseen values, and keeps the
model size independent of the data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from bidsift.session import materialize

N_FEATURES = 2**16
TEST_SPLIT_MODULUS = 5


def words(*columns: str) -> Column:
    """Tokenize the concatenated columns into lowercase words in any Unicode script."""
    return regexp_extract_all(lower(concat_ws(" ", *columns)), lit(r"[\p{L}\p{M}]+"), 0)


def categorical_tokens(**features: Column | str) -> Column:
    """Build a "name=value" token for each feature. Null is treated as its own category."""
    return array(
        *(concat_ws("=", lit(name), value) for name, value in features.items())
    )


def make_examples(
    awards: DataFrame, label: Column, tokens: Column, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Materialize ``internal_id``, ``label``, ``split``, ``features`` and any ``extra_columns`` for every award.

    One in five labelled awards is held out as ``test`` and excluded from training.
    """
    is_test = col("internal_id") % TEST_SPLIT_MODULUS == 0
    split = when(isnull("label"), "unlabelled").when(is_test, "test").otherwise("train")
    tokenized = awards.select(
        "internal_id", *extra_columns, label.alias("label"), tokens.alias("tokens")
    )
    hashing_tf = HashingTF(
        numFeatures=N_FEATURES, binary=True, inputCol="tokens", outputCol="features"
    )
    return materialize(
        hashing_tf.transform(tokenized.withColumn("split", split)).drop("tokens"),
        "examples",
    )


def select_training_data(examples: DataFrame, target: Column) -> DataFrame:
    """Select ``features`` and ``target`` from the train split."""
    return examples.where(col("split") == "train").select(
        "features", target.alias("target")
    )


def with_prediction(
    scored: DataFrame, output_col: str, prediction: Column
) -> DataFrame:
    """Return each example's ID, label, split and prediction."""
    return scored.select("internal_id", "label", "split", prediction.alias(output_col))
