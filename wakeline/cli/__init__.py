"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from types import ModuleType

from wakeline.cli import batch, models, queries, streams
from wakeline.cli.options import Command
from wakeline.session import build_session

logger = logging.getLogger(__name__)


def build_command_parser(
    program: str, description: str, *modules: ModuleType
) -> argparse.ArgumentParser:
    """Build an argument parser for all subcommands declared in ``modules``."""
    parser = argparse.ArgumentParser(prog=program, description=description)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for module in modules:
        for command in vars(module).values():
            if isinstance(command, Command):
                command.add_to(subparsers)
    return parser


def dispatch(parser: argparse.ArgumentParser, argv: Sequence[str] | None) -> int:
    """Parse ``argv``, run the selected subcommand in a Spark session and return the exit status."""
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wakeline").setLevel(logging.INFO)
    try:
        return args.run(build_session(f"{parser.prog} {args.command}"), args) or 0
    except (FileExistsError, FileNotFoundError) as error:
        logger.error("%s", error)
        return 1
    except KeyboardInterrupt:
        logger.info("Interrupted")
        return 130


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand and return the exit status."""
    description = "Vessel position reports (AIS) on Apache Spark."
    return dispatch(
        build_command_parser("wakeline", description, batch, streams, queries, models),
        argv,
    )
