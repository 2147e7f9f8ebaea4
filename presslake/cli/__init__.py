"""Command-line interface: one subcommand per job, with all data locations passed as options."""

import argparse
import logging
from collections.abc import Sequence

from presslake.cli import batch, reports, streams
from presslake.cli.arguments import add_command
from presslake.session import open_session


def setting(text: str) -> tuple[str, str]:
    """Parse ``KEY=VALUE`` into a (key, value) pair."""
    key, value = text.split("=", 1)
    return key, value


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser and register all subcommands."""
    parser = argparse.ArgumentParser(
        "presslake", description="News analytics on Apache Spark."
    )
    parser.add_argument(
        "--conf",
        action="append",
        type=setting,
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*batch.COMMANDS, *streams.COMMANDS, *reports.COMMANDS):
        add_command(subparsers, command)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the process's exit status."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("presslake").setLevel(logging.INFO)
    spark = open_session(f"presslake {options['command']}", dict(options["conf"] or []))
    return options["run"](spark, options) or 0
