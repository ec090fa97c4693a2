"""Tests for the command-line interface."""

from __future__ import annotations

import pytest

from bidsift.cli import discover_commands, main
from tests.compare import read_exported_rows

pytestmark = pytest.mark.usefixtures("spark")


def test_report_accepts_options_and_exports_in_rank_order(odd_release, tmp_path):
    options = [
        "--years",
        "2021",
        "2021",
        "--flags",
        "--min-score",
        "2",
        "--limit",
        "12",
    ]
    assert (
        main(["red_flag_explorer", odd_release, *options, "--csv", str(tmp_path)]) == 0
    )
    rows = read_exported_rows(tmp_path)
    assert [(row["rank_no"], row["award_year"]) for row in rows] == [
        (str(rank), "2021") for rank in range(1, 13)
    ]


def test_order_by_option_sorts_output(odd_release, capsys):
    main(["sum_year", odd_release, "--order-by", "award_year:desc", "--show", "1"])
    assert "2027|" in capsys.readouterr().out


def test_audit_result_sets_exit_code(odd_release, tmp_path):
    assert main(["audit_release", odd_release]) == 0
    assert main(["audit_release", str(tmp_path)]) == 1


def test_missing_source_is_reported_on_stderr(tmp_path, capsys):
    with pytest.raises(SystemExit, match="2"):
        main(["sum_year", str(tmp_path)])
    assert "table award_listings is missing" in capsys.readouterr().err


def test_help_lists_every_command(capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in discover_commands())
