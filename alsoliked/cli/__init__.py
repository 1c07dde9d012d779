"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Sequence

from alsoliked.cli import loading, recommending, upkeep
from alsoliked.plans.all_users import PhaseError
from alsoliked.session import build_session
from alsoliked.sources.store import MissingTableError


def build_parser() -> argparse.ArgumentParser:
    """Build the CLI parser. Each subcommand sets a ``run(spark, arguments)`` handler."""
    parser = argparse.ArgumentParser(
        prog="alsoliked", description="Item-based collaborative filtering on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for module in (loading, recommending, upkeep):
        module.register(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one subcommand, exiting with a non-zero status on failure."""
    parser = build_parser()
    arguments = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("alsoliked").setLevel(logging.INFO)
    try:
        arguments.run(build_session(f"alsoliked {arguments.command}"), arguments)
    except (ValueError, FileExistsError, PhaseError, MissingTableError) as error:
        parser.exit(2, f"alsoliked {arguments.command}: error: {error}\n")
