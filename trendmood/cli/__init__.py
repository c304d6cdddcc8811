"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

import trendmood
from trendmood.cli import batch, streams
from trendmood.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the parser, using each handler's name and docstring as its subcommand name and help."""
    parser = argparse.ArgumentParser(prog="trendmood", description=trendmood.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, *options in (*batch.COMMANDS, *streams.COMMANDS):
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_option in options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    args.run(build_session(), args)
