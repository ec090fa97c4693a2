"""Test rolling windows of low-value awards against an all-pairs reference. The awards are synthetic."""

from __future__ import annotations

import random
from datetime import date, timedelta

from bidsift.reports.purchases import split_purchase_candidates
from tests.builders import award, write_snapshot
from tests.compare import expected


def format_timestamp(day_offset: int, time_of_day: str = "10:00 AM") -> str:
    return f"{date(2021, 1, 1) + timedelta(day_offset):%d-%b-%Y} {time_of_day}"


def test_dense_windows_with_repeated_tender_ids_match_reference(spark, tmp_path):
    rng = random.Random(1)
    awards = [
        award(
            i,
            title=f"Lot {i}",
            tender_id=rng.choice(["", *(f"2021_PWD_{tender}" for tender in range(6))]),
            ref_no=None,
            unit=rng.choice(["North", None]),
            winner=rng.choice(["Alpha", "Beta"]),
            value=rng.choice(["150000", "1000000", "1000000.01", "50"]),
            dated=format_timestamp(
                rng.randrange(400), rng.choice(["12:00 AM", "11:59 PM"])
            ),
        )
        for i in range(600)
    ]
    source = write_snapshot(tmp_path, awards=awards)
    expected(source).check(
        "split_purchase_candidates", split_purchase_candidates(spark, source)
    )


def test_value_limit_and_window_days_are_configurable(spark, tmp_path):
    source = write_snapshot(
        tmp_path,
        awards=[
            award(day, value="600", dated=format_timestamp(day)) for day in (0, 6, 13)
        ],
    )
    result_df = split_purchase_candidates(
        spark, source, limit_inr=1_000, days=7
    ).orderBy("internal_id")
    assert [row[4:] for row in result_df.collect()] == [
        (1, 600, 1, False),
        (2, 1_200, 2, True),
        (1, 600, 1, False),
    ]


def test_release_without_store_matches_reference(spark, odd_dir, plain_release):
    expected(odd_dir).check(
        "split_purchase_candidates", split_purchase_candidates(spark, plain_release)
    )
