"""Tests for CSV import and export and for region boundary files. The edge-case values are synthetic."""

from __future__ import annotations

import csv
import json
import random
from datetime import date, datetime
from decimal import Decimal
from itertools import product

import pytest

from bidsift.plans import ingest
from bidsift.reports import anomalies, states
from bidsift.sources.csv_files import export_csv, read_export, read_register_csv
from bidsift.sources.csv_records import fixed_splits, read_records
from bidsift.sources.schemas import RAW_SCHEMAS, SourceError
from bidsift.sources.storage import write_table
from tests.builders import company
from tests.compare import to_multiset, expected, read_exported_rows
from tests.odd_rows import generate_edge_case_rows
from tests.releases import copy_release

TEXT_FRAGMENTS = [
    "",
    " ",
    ",",
    '"',
    "\\",
    "\n",
    "\r",
    "\r\n",
    "\t",
    "#",
    "₹",
    "null",
    "\\N",
]
CSV_EDGE_CASE_TEXTS = [
    None,
    *sorted({"".join(fragments) for fragments in product(TEXT_FRAGMENTS, repeat=3)}),
]
REGISTER_COLUMNS = RAW_SCHEMAS["company_register"].names


def write_register(
    path, companies, header=REGISTER_COLUMNS, line_end="\r\n", encoding="utf-8"
):
    with path.open("w", newline="", encoding=encoding) as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(name.upper() for name in header)
        writer.writerows([row.get(name) for name in header] for row in companies)
    return str(path)


@pytest.mark.parametrize("line_ends", [("\r\n", "\n"), ("\n", "\r\n"), ("\r", "\n")])
def test_files_with_different_line_endings_load_unchanged_in_either_order(
    spark, tmp_path, line_ends
):
    names = ["X\r\nY", "X\nY", "plain"]
    for i, line_end in enumerate(line_ends):
        write_register(
            tmp_path / f"{i}.csv",
            [company("U1", name) for name in names],
            line_end=line_end,
        )
    register_df = read_register_csv(spark, str(tmp_path)).select(
        "company_name", REGISTER_COLUMNS[-1]
    )
    assert to_multiset(register_df) == {(name, None): 2 for name in names}


def test_export_round_trips_edge_case_strings(spark, tmp_path):
    df = spark.createDataFrame(
        [(text, i, text) for i, text in enumerate(CSV_EDGE_CASE_TEXTS)],
        "a string, n int, z string",
    )
    export_csv(df, str(tmp_path))
    assert to_multiset(read_export(spark, str(tmp_path), df.schema)) == to_multiset(df)


def test_export_round_trips_typed_values_and_overwrites_previous_export(
    spark, tmp_path
):
    numbers = (2**63 - 1, Decimal("9999999999999999.99"), 0.1 + 0.2, True)
    times = (date(1900, 1, 1), datetime(2021, 3, 14, 2, 30, 0, 1))
    schema = "a long, b decimal(18,2), c double, d boolean, e date, f timestamp_ntz"
    df = spark.createDataFrame([(*numbers, *times), (None,) * 6], schema)
    export_csv(spark.range(100), str(tmp_path))
    export_csv(df, str(tmp_path))
    assert to_multiset(read_export(spark, str(tmp_path), df.schema)) == to_multiset(df)


def test_directory_with_unrelated_files_is_not_overwritten(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("keep me")
    for write in (export_csv, write_table):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(tmp_path))
    assert [file.name for file in tmp_path.iterdir()] == ["notes.csv"]


def test_exported_anomalies_are_sorted_across_part_files(
    spark, odd_dir, odd_release, tmp_path
):
    no_aqe_session = spark.newSession()
    no_aqe_session.conf.set("spark.sql.adaptive.enabled", "false")
    anomalies.export_anomalies_csv(no_aqe_session, odd_release, str(tmp_path))

    part_files = sorted(tmp_path.glob("part-*.csv"))
    exported_ids = [int(row["internal_id"]) for row in read_exported_rows(tmp_path)]
    expected_rows = expected(odd_dir).rows("sum_value_anomaly")
    expected_rows.sort(
        key=lambda row: (
            row["value_quality"],
            -row["contract_value_inr"],
            row["internal_id"],
        )
    )
    assert len(part_files) > 1
    assert exported_ids == [row["internal_id"] for row in expected_rows]


def test_empty_export_returns_empty_dataframe(spark, odd_release):
    assert anomalies.export_anomalies_csv(
        spark, odd_release, tiers=["review"], only_sequence=True
    ).isEmpty()


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig"])
def test_register_is_cast_to_expected_types(spark, odd_dir, tmp_path, encoding):
    csv_path = write_register(
        tmp_path / "register.csv",
        generate_edge_case_rows()["companies"],
        encoding=encoding,
    )
    expected(odd_dir).check(
        "typed_register", ingest.load_register(spark, csv_path, str(tmp_path / "table"))
    )
    assert "email_addr" not in read_register_csv(spark, csv_path).columns


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_special_characters_in_register_do_not_shift_columns_or_split_rows(
    spark, tmp_path, line_end
):
    companies = [
        company(f"U{i}", text, registered_office_address=text)
        for i, text in enumerate(CSV_EDGE_CASE_TEXTS)
    ]
    register_df = read_register_csv(
        spark, write_register(tmp_path / "register.csv", companies, line_end=line_end)
    )
    assert to_multiset(
        register_df.select(
            "corporate_identification_number", "company_name", "paidup_capital"
        )
    ) == {
        (f"U{i}", text or None, "100000.0"): 1
        for i, text in enumerate(CSV_EDGE_CASE_TEXTS)
    }


@pytest.mark.parametrize(
    "header",
    [
        REGISTER_COLUMNS[:-1],
        [*REGISTER_COLUMNS[:-1], "renamed"],
        REGISTER_COLUMNS[::-1],
    ],
)
def test_header_mismatch_in_one_register_file_is_rejected(spark, tmp_path, header):
    write_register(tmp_path / "a.csv", [company("U1", "ALPHA")])
    write_register(tmp_path / "b.csv", [company("U2", "BETA")], header)
    with pytest.raises(SourceError, match="CSV header"):
        read_register_csv(spark, str(tmp_path)).select("company_name").collect()


def session_with_split_size(spark, n_bytes: int):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", n_bytes)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 40)
    return session


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_single_file_loads_unchanged_across_input_splits(spark, tmp_path, line_end):
    names = [
        *random.Random(1).sample(CSV_EDGE_CASE_TEXTS, 400),
        f'looks,"like",rows{line_end}' * 400,
        "x" * 7_000,
        "last",
    ]
    companies = [
        company(f"U{i}", name, registered_office_address=f"a{line_end}" * 9)
        for i, name in enumerate(names)
    ]
    csv_path = write_register(tmp_path / "register.csv", companies, line_end=line_end)
    register_df = read_register_csv(session_with_split_size(spark, 3_001), csv_path)
    assert len(register_df.inputFiles()) > 10
    assert to_multiset(
        register_df.select(
            "corporate_identification_number",
            "company_name",
            "registered_office_address",
        )
    ) == {
        (f"U{i}", name or None, f"a{line_end}" * 9): 1 for i, name in enumerate(names)
    }


def test_record_boundaries_handle_stray_quotes_blank_lines_and_unterminated_field(
    spark, tmp_path
):
    templates = ['5" pipe,{}', '"two\nlines"x",{}', '{},"\n\n""\n"', 'a"b"c",""{}']
    records = [
        *(random.Random(i).choice(templates).format(i) for i in range(300)),
        '"never\nclosed',
    ]
    (tmp_path / "odd.csv").write_text("\n".join(["head", "", *records]))
    session = session_with_split_size(spark, 499)
    with fixed_splits(session):
        headers, records_df = read_records(session, [str(tmp_path / "odd.csv")], "\n")
        assert (list(headers.values()), to_multiset(records_df)) == (
            ["head"],
            {(record,): 1 for record in records},
        )
    assert session.conf.get("spark.sql.files.minPartitionNum", None) is None


def test_missing_register_error_includes_file_name(spark, tmp_path):
    with pytest.raises(SourceError, match="absent.csv"):
        read_register_csv(spark, str(tmp_path / "absent.csv"))


def test_regions_load_from_geojson_file(spark, odd_dir, odd_release, tmp_path):
    features = [
        {"type": "Feature", "properties": {"ST_NM": name}}
        for name in generate_edge_case_rows()["regions"]
    ]
    geojson_path = tmp_path / "states.geojson"
    geojson_path.write_text(
        json.dumps({"type": "FeatureCollection", "features": features}, indent=1)
    )
    expected(odd_dir).check(
        "region_rollup",
        states.region_rollup(spark, odd_release, boundary_file=str(geojson_path)),
    )


def test_all_states_are_unmapped_when_boundaries_are_missing(
    spark, odd_dir, odd_release, tmp_path
):
    expected_regions = {
        (row["region"], False) for row in expected(odd_dir).rows("state_regions")
    }
    release_without_regions = copy_release(
        spark, odd_release, tmp_path / "release", ["regions"]
    )
    for release_dir, boundary_file in (
        (release_without_regions, None),
        (odd_release, str(tmp_path / "absent.geojson")),
    ):
        regions_df = states.region_rollup(
            spark, release_dir, boundary_file=boundary_file
        )
        assert (
            set(to_multiset(regions_df.select("region", "on_map"))) == expected_regions
        )
