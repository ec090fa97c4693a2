"""Run any job or report by name.

A function's positional parameters become command arguments, and its keyword-only parameters become options.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc

from bidsift.linkage import clusters, entities, notices, similar
from bidsift.models import awards
from bidsift.plans import (
    audit,
    build,
    changes,
    corrections,
    extension,
    ingest,
    maintenance,
    model,
    serving,
)
from bidsift.reports import (
    adhoc,
    anomalies,
    central,
    organisations,
    overview,
    purchases,
    reliability,
    search,
    states,
    units,
    vendors,
    watchlist,
)
from bidsift.session import get_session
from bidsift.sources.csv_files import export_csv
from bidsift.streaming import follow

_MODULES = (
    ingest,
    build,
    serving,
    maintenance,
    extension,
    changes,
    corrections,
    audit,
    follow,
    model,
    overview,
    search,
    vendors,
    organisations,
    states,
    central,
    units,
    purchases,
    anomalies,
    reliability,
    adhoc,
    clusters,
    similar,
    entities,
    notices,
    awards,
    watchlist,
)
_AUDITS = (audit.audit_release, audit.release_checks)
_NUMBER_TYPES = {"int": int, "float": float, "tuple[int, int]": int}


def discover_commands() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions that take a SparkSession first and return a DataFrame, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if "spark" in function.__annotations__
        and function.__annotations__["return"] == "DataFrame"
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command. The exit status is 1 if an audit check fails and 2 for invalid input."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    function, csv_dir, n_rows, order_by = (
        args.pop(name) for name in ("function", "csv", "show", "order_by")
    )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("bidsift").setLevel(logging.INFO)
    try:
        result = function(get_session(), **args)
    except (ValueError, FileExistsError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")

    result = _sort_result(result, order_by)
    if csv_dir:
        export_csv(result, csv_dir)
    else:
        result.show(n_rows, truncate=60)
    return int(function in _AUDITS and not result.where(~col("ok")).isEmpty())


def _sort_result(result: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort by ``order_by``. Rankings default to their leading group columns followed by ``rank_no``."""
    if not order_by and "rank_no" in result.columns:
        order_by = result.columns[: result.columns.index("rank_no") + 1]
    keys = [
        (
            desc(key.removesuffix(":desc"))
            if key.endswith(":desc")
            else asc_nulls_last(key)
        )
        for key in order_by
    ]
    return result.orderBy(*keys) if keys else result


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="bidsift", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, function in discover_commands().items():
        doc = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=doc.partition("\n")[0].replace("%", "%%"), description=doc
        )
        command.set_defaults(function=function)
        for parameter in list(inspect.signature(function).parameters.values())[1:]:
            _add_parameter(command, parameter)
        output = command.add_argument_group("output")
        output.add_argument(
            "--csv",
            metavar="DIR",
            help="write the whole result as CSV, replacing an earlier export",
        )
        output.add_argument(
            "--show",
            metavar="N",
            type=int,
            default=40,
            help="rows to print (default: 40)",
        )
        output.add_argument(
            "--order-by", metavar="COLUMN[:desc]", nargs="+", default=[]
        )
    return parser


def _add_parameter(
    command: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    required = parameter.default is parameter.empty
    kwargs = {"type": _NUMBER_TYPES.get(parameter.annotation, str)}
    if not required:
        kwargs.update(default=parameter.default, help="default: %(default)s")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        command.add_argument(parameter.name, nargs=None if required else "?", **kwargs)
    elif parameter.annotation == "bool":
        command.add_argument(_option_flag(parameter), action="store_true")
    else:
        nargs = (
            "*"
            if "Sequence" in parameter.annotation
            else 2 if "tuple" in parameter.annotation else None
        )
        command.add_argument(
            _option_flag(parameter), nargs=nargs, required=required, **kwargs
        )


def _option_flag(parameter: inspect.Parameter) -> str:
    return "--" + parameter.name.replace("_", "-")
