"""Table-driven tests for the column expressions. The malformed inputs are synthetic."""

from __future__ import annotations

from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, explode, lit, sequence

from bidsift.functions import keys, labels, numbers, parsing, text, values
from tests.compare import evaluate


def tier(raw):
    return values.value_quality(raw, parsing.amount(raw))


TEXT_CASES = {
    text.clean_text: {
        "AT&amp;T  x &ampamp#x0d y": "AT T x y",
        " a\t\r\n\fb ": "a b",
        "a\x0bb\xa0": "a\x0bb\xa0",
        "&AMP; &lt;": "&AMP; &lt;",
        "&ampface": None,
        "a" + " " * 60_000 + "b": "a b",
        "a\tb": "a b",
        "a\fb": "a b",
        "a\rb": "a b",
        "a\nb": "a b",
        " \n": None,
        "": None,
        None: None,
    },
    text.repair_url: {"xA13h1yA13h1": "x/y/", "a13h1 ": "a13h1 ", None: None},
    parsing.amount: {
        "₹ 4,82,000.5": Decimal("482000.50"),
        "5.": Decimal(5),
        "Rs. 500": Decimal("0.50"),
        "-10": Decimal(10),
        "2.345": Decimal("2.35"),
        "0" * 60 + "7": Decimal(7),
        "1." + "9" * 60: Decimal(2),
        "1.2.3": None,
        ".": None,
        "५०००": None,
        "1" + "0" * 16: None,
        "9" * 16 + ".995": None,
        "": None,
        None: None,
    },
    parsing.whole_number: {
        "3.0": 30,
        "-1": 1,
        "0" * 20 + "4": 4,
        "2147483647": 2147483647,
        "2147483648": None,
        "abc": None,
        None: None,
    },
    parsing.portal_time: {
        "01-Jan-2021 09:05 AM": datetime(2021, 1, 1, 9, 5),
        " 1-jAN-2021 9:05 pm ": datetime(2021, 1, 1, 21, 5),
        "01-Jan-2021 12:05 AM": datetime(2021, 1, 1, 0, 5),
        "14-Mar-2021 02:30 AM": datetime(2021, 3, 14, 2, 30),
        "10-Oct-1582 12:00 PM": datetime(1582, 10, 10, 12),
        "31-Feb-2021 09:05 AM": None,
        "01-Jan-2021 13:05 PM": None,
        "01-Jan-2021 00:05 AM": None,
        "001-Jan-2021 09:05 AM": None,
        "01-January-2021 09:05 AM": None,
        "01-Jan-21 09:05 AM": None,
        "01-Jan-2021 09:05 AM\n": None,
        "01-Jan-2021": None,
        None: None,
    },
    parsing.register_date: {
        "18-08-2004": date(2004, 8, 18),
        "29-02-2003": None,
        "8-8-2004": None,
        "18-08-2004 ": None,
        "2004-08-18": None,
    },
    parsing.plain_number: {
        "100000.0": 1e5,
        "7": 7.0,
        "7.": None,
        "1e5": None,
        " 7": None,
        "7\n": None,
        "-7": None,
    },
    keys.org_key: {
        "Orissa ||Dept": "odisha",
        "GRID Ltd||a||b": "grid ltd",
        "||Zone": "",
        "ÖL": "öl",
        None: None,
    },
    keys.vendor_key: {
        "M/s. The Alpha Constructions (India) Pvt.Ltd": "alpha",
        "M. S. Alpha": "m s alpha",
        "Beta and Co": "beta",
        "Beta and Company": "beta and",
        "Coco Incline": "coco incline",
        "m ltd s": "m s",
        "Café": "caf",
        "ठेकेदार": None,
        "M/s": None,
        None: None,
    },
    keys.company_key: {
        " M / S. Alpha Constructions (P) Ltd": "alpha constructions",
        "Ms Beta Corp": "beta",
        "M/s.Beta": "m s beta",
        "Beta M/s Gamma": "beta m s gamma",
        "Private Limited": None,
        None: None,
    },
    keys.is_standard_tender_id: {
        "2021_PWD_1_1": True,
        "1821_PWD": False,
        " 2021_PWD": False,
        "2021_1": False,
        None: False,
    },
    labels.award_tender_type: {
        " wORKS ": "Works",
        "Open/Advertised": "Open/Advertised",
        " 12 ": None,
        "1\n": "1\n",
        "": None,
    },
    labels.notice_tender_type: {
        "open/advertised ": "Open",
        "12": "12",
        " ": None,
        None: None,
    },
    labels.org_type: {" STATUTORY BOS": "Statutory Body", " Guild ": "Guild", "": None},
    labels.state_name: {" ORISSA ": "Odisha", " odisha ": " odisha ", None: None},
    labels.region_name: {"NCT of Delhi": "Delhi", "nct of delhi": "nct of delhi"},
    tier: {
        **dict(values.TIER_TRUTH_TABLE),
        "1,23,45,678": "clean",
        "100": "clean",
        "99.995": "clean",
        "000000": "too_small",
        "10000000000": "clean",
        "100000000000": "review",
        "100000000000.01": "junk_magnitude",
        "0123456": "clean",
        "₹ 1,23,456.78": "suspect_placeholder",
        "99999": "clean",
        "999999.5": "suspect_placeholder",
        "9999990": "clean",
    },
}


@pytest.mark.parametrize("function", TEXT_CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    cases = TEXT_CASES[function]
    assert dict(zip(cases, evaluate(spark, function, list(cases)))) == cases


def test_crore_avoids_double_rounding(spark):
    rupees = [Decimal("49999.99"), Decimal("50000.00"), Decimal("10050000.00"), None]
    assert evaluate(spark, numbers.crore, rupees, pa.decimal128(38, 2)) == [
        0.0,
        0.01,
        1.01,
        None,
    ]


def test_rupee_labels(spark):
    cases = {
        Decimal("12345050000"): "₹1,234.51 Cr",
        Decimal("999999999999.99"): "₹100,000.00 Cr",
        Decimal("1245000000000"): "₹1.25 lakh Cr",
        None: "-",
    }
    assert evaluate(
        spark, numbers.rupee_label, list(cases), pa.decimal128(38, 2)
    ) == list(cases.values())


def test_percentages_round_half_up(spark):
    shares_df = spark.range(1, 401).select(
        col("id").alias("whole"), explode(sequence(lit(0), "id")).alias("part")
    )
    for whole, part, pct in shares_df.withColumn(
        "pct", numbers.percentage(col("part"), col("whole"))
    ).collect():
        assert pct == float(
            (Decimal(100 * part) / whole).quantize(Decimal("0.1"), ROUND_HALF_UP)
        )


def test_concentration_bands(spark):
    bands = evaluate(
        spark,
        labels.concentration_band,
        [1499.9, 1500.0, 2500.0, 2500.1, None],
        pa.float64(),
    )
    assert bands == ["Low", "Moderate", "Moderate", "High", None]


def test_keywords_match_literally_unless_wildcards_are_enabled(spark):
    titles = ["100% Ghee", "1000 ghee", "a\\b", None]

    def match_titles(keyword, **options):
        return evaluate(
            spark,
            lambda title: text.contains_keyword(title, keyword, **options),
            titles,
        )

    assert match_titles("0% g") == [True, False, False, None]
    assert match_titles("0_ G", wildcards=True) == [True, True, False, None]
    assert match_titles("a\\b", wildcards=True) == [False, False, True, None]


def test_digest_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    pairs = [(None, "a"), ("a", None), ("", "a"), ("a", ""), ('a","y":"', None)]
    df = spark.createDataFrame(pairs, "x string, y string")
    assert df.select(keys.digest("x", "y")).distinct().count() == 5
