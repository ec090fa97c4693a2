"""Build training sequences from raw documents: quality filtering, exact and near deduplication, then packing.

Each stage takes the SparkSession, the previous stage's full output, and the corpus directory. The first three
return a subset of their input rows unchanged. Null text is treated as empty, rows with a null id are processed
like any other row, identical rows count as duplicates, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bidsift.llm.block_naming import exact_duplicates
from bidsift.llm.corpus import filter_kept_documents, read_table
from bidsift.llm.jaccard_join import JaccardJoin
from bidsift.llm.queries import predict_quality, pack_with_checksums
from bidsift.session import get_session, materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the ``labels`` table. Keep all if there are no labels."""
    predictions = predict_quality(docs, read_table(spark, sf_dir, "labels"))
    return filter_kept_documents(
        docs, predictions.withColumn("kept", col("predicted") == 1)
    )


def drop_exact_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return filter_kept_documents(docs, exact_duplicates(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id per connected component (5-word shingles, Jaccard threshold 0.8)."""
    return filter_kept_documents(
        docs, JaccardJoin(docs, width=5, threshold=0.8).components()
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the chunks of all documents into 2,048-token sequences, each with the same source mixture."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_duplicates),
    ("jaccard_join", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on the ``documents`` table, materializing each stage's output to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "corpus_dir", help="the folder of documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(get_session(), arguments.corpus_dir).write.parquet(arguments.output_dir)
