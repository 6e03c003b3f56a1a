"""The command line: make the weekly report from a tree of XLSX files, or run a query over Parquet tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import date

from cartonledger.jobs.weekly_report import run_weekly_report
from cartonledger.operators.report import build_labelled_block
from cartonledger.plans.balance.queries import allocation_balance
from cartonledger.plans.catalog import AREAS, get_all_queries, get_area_queries
from cartonledger.rules import LOCATIONS, DEFAULT_RULES, Rules
from cartonledger.session import build_session
from cartonledger.sources.tables import DataFolder
from cartonledger.sources.uploads import (
    KIND_PATTERNS,
    read_named_workbooks,
    read_workbook_folder,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: the process arguments) and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cartonledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    rules_parser = argparse.ArgumentParser(add_help=False)
    rules_parser.add_argument(
        "--sku-prefixes", nargs="+", default=DEFAULT_RULES.sku_prefixes
    )
    rules_parser.add_argument(
        "--bars-per-carton", type=int, default=DEFAULT_RULES.bars_per_carton
    )
    rules_parser.add_argument(
        "--first-sheet",
        type=int,
        default=DEFAULT_RULES.first_sheet,
        help="counted from 0",
    )
    rules_parser.add_argument(
        "--last-sheet", type=int, default=DEFAULT_RULES.last_sheet
    )
    data_parser = argparse.ArgumentParser(add_help=False, parents=[rules_parser])
    data_parser.add_argument(
        "--data", required=True, help="the folder with the input tables"
    )

    report_parser = subparsers.add_parser(
        "weekly-report",
        parents=[rules_parser],
        help="write one workbook per folder and leader",
    )
    report_parser.set_defaults(command=_handle_weekly_report)
    report_parser.add_argument(
        "--input", help="a folder with five XLSX files, or a tree of such folders"
    )
    report_parser.add_argument(
        "--output", required=True, help="where the workbooks and their ledger are kept"
    )
    report_parser.add_argument("--leaders", required=True, nargs="+", type=str.lower)
    report_parser.add_argument(
        "--resume",
        action="store_true",
        help="skip folders whose files have not changed",
    )
    for kind, pattern in KIND_PATTERNS.items():
        report_parser.add_argument(
            f"--{kind}",
            metavar="FILE",
            help=f"the {kind} file; name all five instead of --input",
        )
        report_parser.add_argument(
            f"--{kind}-name",
            default=pattern,
            metavar="REGEX",
            help=f"finds the {kind} file by name",
        )

    run_parser = subparsers.add_parser(
        "run",
        parents=[data_parser],
        help="run one query over a folder of Parquet tables",
    )
    run_parser.set_defaults(command=_handle_run)
    run_parser.add_argument("query", choices=get_all_queries(), metavar="query")
    run_parser.add_argument(
        "--leaders",
        nargs="+",
        type=str.lower,
        help="use these instead of the leaders table",
    )
    run_parser.add_argument(
        "--output", help="where a query that writes files or tables keeps them"
    )
    run_parser.add_argument(
        "--save",
        help="write the result to this new Parquet table instead of showing its first rows",
    )

    block_parser = subparsers.add_parser(
        "block",
        parents=[data_parser],
        help="show one location's block of a leader's report sheet",
    )
    block_parser.set_defaults(command=_handle_block)
    block_parser.add_argument("--leader", required=True, type=str.lower)
    block_parser.add_argument(
        "--location", required=True, type=str.lower, choices=LOCATIONS
    )
    block_parser.add_argument(
        "--week",
        required=True,
        type=date.fromisoformat,
        help="the Sunday that opens it",
    )
    block_parser.add_argument("--product-line", required=True)
    block_parser.add_argument(
        "--hide-skus", action="store_true", help="show only the five measures"
    )

    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_handle_list
    )
    return parser


def _build_rules(options: argparse.Namespace) -> Rules:
    return Rules(
        tuple(options.sku_prefixes),
        options.bars_per_carton,
        options.first_sheet,
        options.last_sheet,
    )


def _handle_weekly_report(options: argparse.Namespace) -> None:
    paths_by_kind = {
        kind: path for kind in KIND_PATTERNS if (path := getattr(options, kind))
    }
    if len(paths_by_kind) != (0 if options.input else len(KIND_PATTERNS)):
        raise SystemExit(
            f"Give either --input or all of {', '.join(f'--{kind}' for kind in KIND_PATTERNS)}"
        )
    patterns_by_kind = {
        kind: getattr(options, f"{kind}_name") for kind in KIND_PATTERNS
    }
    spark = build_session()
    workbooks = (
        read_named_workbooks(spark, paths_by_kind)
        if paths_by_kind
        else read_workbook_folder(spark, options.input, patterns_by_kind)
    )
    leaders = list(dict.fromkeys(options.leaders))
    report = run_weekly_report(
        workbooks, leaders, options.output, options.resume, _build_rules(options)
    )
    rejected_files = report.refusals(workbooks)
    if rejected_count := rejected_files.count():
        rejected_files.show(truncate=False)
        raise SystemExit(
            f"{rejected_count} faulty or missing file(s); their folders have no workbooks"
        )


def _handle_run(options: argparse.Namespace) -> None:
    query = get_all_queries()[options.query]
    if options.output and "output" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.query} writes nothing of its own; use --save to keep its result"
        )
    data = DataFolder(
        options.data,
        options.leaders and list(dict.fromkeys(options.leaders)),
        _build_rules(options),
    )
    result = query(
        build_session(), data, **({"output": options.output} if options.output else {})
    )
    if options.save:
        result.write.parquet(options.save)
    else:
        result.show()


def _handle_block(options: argparse.Namespace) -> None:
    balance = allocation_balance(
        build_session(),
        DataFolder(options.data, [options.leader], _build_rules(options)),
    )
    sheet_rows = balance.filter(
        (balance.week_start == options.week)
        & (balance.product_line == options.product_line)
    )
    block = build_labelled_block(
        sheet_rows, options.leader, options.location, show_skus=not options.hide_skus
    )
    print(*block.columns, sep="\t")
    for row in block.toLocalIterator():
        print(*("" if value is None else value for value in row), sep="\t")


def _handle_list(_: argparse.Namespace) -> None:
    for area in AREAS:
        print(area)
        for name, query in get_area_queries(area).items():
            print(f"  {name:28}{inspect.getdoc(query).splitlines()[0]}")
