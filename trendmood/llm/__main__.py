"""Runs a corpus report on a folder of tables, and stores its result."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from trendmood.llm import queries
from trendmood.session import build_session
from trendmood.sources.outputs import write_result

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m trendmood.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name}\n    {report.__doc__}" for name, report in REPORTS.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "report", choices=REPORTS, metavar="REPORT", help="one of those below"
    )
    parser.add_argument(
        "--data", required=True, help="folder with each table as NAME.parquet"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the numbered results"
    )
    args = parser.parse_args(argv)
    write_result(REPORTS[args.report](build_session(), args.data), args.output)


if __name__ == "__main__":
    main()
