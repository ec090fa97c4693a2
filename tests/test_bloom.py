"""Tests for the Bloom filter applied before joining awards to notices."""

from __future__ import annotations

from pyspark.sql.functions import concat, lit

from bidsift.operators.bloom import BloomFilter
from bidsift.plans.tables import Tables
from tests.compare import to_multiset


def make_tenders(spark, start, end):
    return spark.range(start, end).select(
        concat(lit("2021_PWD_"), "id").alias("tender_id")
    )


def test_has_no_false_negatives_and_few_false_positives(spark):
    bloom_filter = BloomFilter.of(make_tenders(spark, 0, 20_000), "tender_id")
    assert bloom_filter.sift(make_tenders(spark, 0, 20_000)).count() == 20_000
    assert bloom_filter.sift(make_tenders(spark, 20_000, 80_000)).count() < 600


def test_filter_respects_size_limit_or_is_skipped(spark):
    capped_filter = BloomFilter.of(
        make_tenders(spark, 0, 1_000), "tender_id", max_words=64
    )
    assert (
        capped_filter.words.count(),
        capped_filter.sift(make_tenders(spark, 0, 1_000)).count(),
    ) == (64, 1_000)
    assert (
        BloomFilter.of(make_tenders(spark, 0, 2_000), "tender_id", max_words=64) is None
    )
    assert (
        BloomFilter.of(make_tenders(spark, 0, 0), "tender_id")
        .sift(make_tenders(spark, 0, 9))
        .isEmpty()
    )


def test_flags_are_unchanged_without_bloom_filter(spark, odd_release, monkeypatch):
    monkeypatch.setattr(BloomFilter, "of", lambda *args: None)
    tables = Tables.open(spark, odd_release)
    assert to_multiset(tables.derive("flag_award")) == to_multiset(tables.flag_award)
