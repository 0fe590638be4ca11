"""Command-line interface. A command exits with 1 if it reports a failure, and with 0 otherwise."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from quakehouse.cli.commands import COMMANDS
from quakehouse.session import build_session


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("quakehouse").setLevel(logging.INFO)
    passed = args.command(spark or build_session(), args)
    return 1 if passed is False else 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quakehouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (command, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag, kwargs in options:
            subparser.add_argument(flag, **kwargs)
    return parser
