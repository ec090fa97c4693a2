"""Queries that run each operator with its production settings over the full tables in a corpus directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from bidsift.llm.block_naming import exact_duplicates
from bidsift.llm.corpus import doc_key, in_fold, read_table
from bidsift.llm.divergence import SourceDivergence
from bidsift.llm.extraction import extract_main_text
from bidsift.llm.jaccard_join import JaccardJoin
from bidsift.llm.language_model import score_documents
from bidsift.llm.packing import pack_documents
from bidsift.llm.pieces import encode_pieces
from bidsift.llm.quality import fit_quality_model, score_quality
from bidsift.llm.ranked_search import search_documents
from bidsift.llm.secret_scan import BASE_RULES, INFERRED, find_secrets, learn_formats
from bidsift.llm.token_counts import count_tokens
from bidsift.llm.url_filter import classify_urls, create_rules_df
from bidsift.operators.tallies import union_with_labels

URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
QUALITY_TEST_FOLD, LANGUAGE_TEST_FOLD = 0, 1
# Set below 0.5 because dropping a good document costs more than keeping a borderline one.
QUALITY_THRESHOLD = 0.3
PACKING_TOKENIZER, END_ID = "word_bpe_49k.json", 1
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents into connected components at 85% Jaccard similarity over four-word shingles."""
    return (
        JaccardJoin(read_table(spark, corpus_dir, "documents"), width=4, threshold=0.85)
        .components()
        .drop("doc_key")
    )


def url_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Classify each page's URL using ``URL_RULES``. URLs that match no rule are allowed."""
    return classify_urls(
        read_table(spark, corpus_dir, "pages"), create_rules_df(spark, URL_RULES)
    ).drop("url")


def language_model_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's likelihood under a hidden Markov model trained on 80% of the corpus."""
    return score_documents(
        read_table(spark, corpus_dir, "documents"), held_out=in_fold(LANGUAGE_TEST_FOLD)
    )


def exact_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Group documents that are identical apart from whitespace, and identify the one to keep per group."""
    return exact_duplicates(read_table(spark, corpus_dir, "documents")).drop(
        "identity", "doc_key"
    )


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labels from 80% of the corpus."""
    docs, labels = (
        read_table(spark, corpus_dir, table) for table in ("documents", "labels")
    )
    return predict_quality(docs, labels).drop("doc_key")


def main_texts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Extract each page's main content as plain text."""
    return extract_main_text(read_table(spark, corpus_dir, "pages"))


def packed_pieces(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document piece's position in 2,048-token sequences that preserve the corpus's source mix."""
    return pack_with_checksums(read_table(spark, corpus_dir, "documents")).drop("ids")


def token_counts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Count each document's tokens and report how much of it fits in a 512-token budget."""
    return count_tokens(
        read_table(spark, corpus_dir, "documents"), COUNTING_TOKENIZER, budget=512
    )


def piece_encodings(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Encode each document as SentencePiece ids, validate them against the reference library, and decode them."""
    return encode_pieces(read_table(spark, corpus_dir, "documents"), PIECE_MODEL)


def benchmark_matches(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the top ten documents per benchmark item, which are the likeliest sources of contamination."""
    return search_documents(
        *(read_table(spark, corpus_dir, table) for table in ("documents", "benchmark"))
    )


def source_differences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return pairwise source distances and each source's ten most overrepresented terms, per language."""
    divergence = SourceDivergence(read_table(spark, corpus_dir, "documents"))
    parts = union_with_labels(
        "part", {"pair": divergence.pairs(), "term": divergence.terms()}
    )
    return parts.select("lang", "source", "part", "item", "value", "rank")


def secret_spans(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, ``kind:start:end`` spans, and a digest of the base-rule spans.

    A rule's span covers its full match, so the span of an assignment starts at the keyword.
    """
    docs = read_table(spark, corpus_dir, "documents")

    def count_secrets(kind: str) -> Column:
        return (
            size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(secrets: Column | str) -> Column:
        return array_join(
            transform(
                secrets, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = sha2(
        format_spans(F.filter("secrets", lambda secret: secret["kind"] != INFERRED)),
        256,
    )
    return find_secrets(docs, learn_formats(docs), whole_matches=True).select(
        "doc_id",
        *map(count_secrets, BASE_RULES),
        digest.alias("base_sha256"),
        format_spans("secrets").alias("spans"),
        count_secrets(INFERRED),
    )


def predict_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each row's ``score`` and ``predicted`` label from a model trained without the ``held_out`` labels."""
    held_out = in_fold(QUALITY_TEST_FOLD)
    model = fit_quality_model(docs, labels.where(~held_out))
    scored = score_quality(
        docs,
        model,
        keep=["doc_id", held_out.alias("held_out"), doc_key().alias("doc_key")],
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", "held_out", "score", predicted, "n_passages", "key_passage", "doc_key"
    )


def pack_with_checksums(docs: DataFrame) -> DataFrame:
    """Pack documents into 2,048-token sequences and add the CRC-32 of each piece's ``ids``."""
    pieces = pack_documents(docs, PACKING_TOKENIZER, END_ID, window=2048)
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "source",
        "ids",
    )
