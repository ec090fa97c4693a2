"""Tests that every query with a SQL specification returns exactly the specified result."""

from __future__ import annotations

import inspect
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from bidsift.cli import discover_commands
from bidsift.specifications import Specifications
from tests.compare import expected

COMMANDS_WITH_SPECS = {
    name: function
    for name, function in discover_commands().items()
    if name in Specifications()
}
RELEASE_COMMANDS = [
    name
    for name, function in COMMANDS_WITH_SPECS.items()
    if "data_dir" in inspect.signature(function).parameters
]
CASES = [
    *((name, "odd_snapshot") for name in COMMANDS_WITH_SPECS),
    *((name, "sample_release") for name in RELEASE_COMMANDS),
]


@pytest.fixture(scope="module")
def comparisons(
    request, spark, odd_dir, sample_dir, sample_release
) -> dict[tuple, Future]:
    """Return a future for each selected case. Cases run concurrently because each uses only one core."""
    inputs = {
        "odd_snapshot": (expected(odd_dir), odd_dir),
        "sample_release": (expected(sample_dir), sample_release),
    }

    def check_against_spec(name: str, dataset: str) -> None:
        expected_results, data_dir = inputs[dataset]
        expected_results.check(name, COMMANDS_WITH_SPECS[name](spark, data_dir))

    selected_cases = [
        test.callspec.params["case"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        return {case: pool.submit(check_against_spec, *case) for case in selected_cases}


@pytest.mark.parametrize("case", CASES, ids="-".join)
def test_query_matches_spec(comparisons, case):
    comparisons[case].result()


def test_edge_case_rows_exercise_every_query(odd_dir):
    assert [
        name for name in COMMANDS_WITH_SPECS if not expected(odd_dir).rows(name)
    ] == []


def test_spec_statement_is_self_contained(odd_dir):
    expected_results = expected(odd_dir)
    standalone_rows = expected_results.database.sql(
        Specifications().statement("sum_risk")
    ).fetchall()
    assert sorted(standalone_rows) == sorted(
        expected_results.result("sum_risk").fetchall()
    )
