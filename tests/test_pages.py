"""Test JSON parsing of detail pages. The malformed blobs are synthetic."""

from __future__ import annotations

import json
import random

import pyarrow as pa

from bidsift.operators.pages import parse_json_fields
from bidsift.operators.staging import parse_award_pages

KEY = "Ref. No. (s)"


def read(spark, blobs):
    parsed_df = parse_json_fields(
        spark.createDataFrame(pa.table({"details_json": pa.array(blobs, pa.string())})),
        {"field": KEY},
    )
    return {row.details_json: (row.is_valid, row.field) for row in parsed_df.collect()}


def test_extracts_fields_from_valid_json(spark):
    cases = {
        '{"Ref. No. (s)": "\\u20b9 \\"5\\""}': '₹ "5"',
        ' {"x": {"Ref. No. (s)": "inner"}, "Ref. No. (s)": 12}\n': "12",
        '{"Ref. No. (s)": true}': "true",
        '{"Ref. No. (s)": 12345678.0}': "12345678.0",
        '{"a": 1.5, "Ref. No. (s)": -1.50e+400 }': "-1.50e+400",
        '{"Ref. No. (s)": [12345678.0, "2.50", {"b": 3}]}': '[12345678.0,"2.50",{"b":3}]',
        '{"Ref. No. (s)": "5000 RUPEES", "x": {"Ref. No. (s)": 1.5}}': "5000 RUPEES",
        '{"Ref. No. (s)": "\\": 1.5,"}': '": 1.5,',
        '{"Ref. No. (s)": null}': None,
        '{"ref. no. (s)": "other case", "broken": "x", "items": []}': None,
        "{}": None,
    }
    assert read(spark, list(cases)) == {
        blob: (True, field) for blob, field in cases.items()
    }


def test_input_is_invalid_unless_single_well_formed_json_object(spark):
    valid = '{"Ref. No. (s)": "5"}'
    blobs = [
        None,
        "",
        " ",
        "null",
        "5",
        '"text"',
        "[]",
        f"[{valid}]",
        "<html>",
        valid[:-1],
        valid[:-1] + ', "b":',
        valid[:-1] + ",}",
        valid + " x",
        valid + "}",
        valid + "]}",
        valid + valid,
        f"{valid},{valid}",
        valid + ",null]} trailing",
        valid + '],"x":[0',
        "{1.5: 2}",
        '{"a": 01.5}',
        '{"a": 1.}',
        '{"a": 1.5.5}',
        valid.replace('"', "'"),
        '{"Ref. No. (s)": NaN}',
        '{"Ref. No. (s)": "a\tb"}',
    ]
    assert read(spark, blobs) == dict.fromkeys(blobs, (False, None))


def test_parsing_fuzzed_json_matches_strict_parser(spark):
    rng = random.Random(3)
    values = ('R/"1" E', 12345678.0, -2.5e-9, 17)
    valid_blobs = [
        json.dumps(
            {"a": {KEY: 1.5}, KEY: value, "b": [1, 0.25, {"c": None}], "d": "x, y"}
        )
        for value in values
    ]

    def generate_fuzzed_blob():
        blob = rng.choice(valid_blobs)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(blob))
            blob = (
                blob[:pos]
                + rng.choice(["", *'{}[]",:\\ \tx10.e-'])
                + blob[pos + rng.randint(0, 1) :]
            )
        return blob

    def parse_strict(blob):
        try:
            return True, json.loads(blob, parse_float=str, parse_int=str).get(KEY)
        except (ValueError, AttributeError):
            return False, None

    blobs = [generate_fuzzed_blob() for _ in range(20_000)]
    assert read(spark, blobs) == {blob: parse_strict(blob) for blob in blobs}


def test_large_json_numbers_are_preserved_verbatim(spark):
    blobs = ['{"Contract Value": 12500000.5}', '{"Contract Value": "1.25E7"}']
    parsed_df = parse_award_pages(
        spark.createDataFrame(pa.table({"details_json": blobs}))
    )
    assert [row.contract_value_raw for row in parsed_df.collect()] == [
        "12500000.5",
        "1.25E7",
    ]
