"""Command-line arguments shared by several subcommands."""

import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable
from dataclasses import fields, replace

from pyspark.sql import DataFrame, SparkSession

from alsoliked.functions.measures import BUILT_IN_MEASURES, MeasureLike, sql_measure
from alsoliked.plans.options import Options
from alsoliked.sources.ratings import Layout
from alsoliked.sources.rule_files import RuleFiles
from alsoliked.sources.sinks import write_table
from alsoliked.sources.store import TableStore

_MAX_DISPLAY_ROWS = 100


def add_command(
    subparsers,
    name: str,
    handler: Callable[[SparkSession, Namespace], None],
    **path_options: str,
) -> ArgumentParser:
    """Add a subcommand with required path options, using the handler's docstring as help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__
    )
    parser.set_defaults(run=handler)
    for option, help_text in path_options.items():
        parser.add_argument(
            f"--{option}", required=True, metavar="PATH", help=help_text
        )
    return parser


def add_quarantine_option(parser: ArgumentParser) -> None:
    """Add ``--quarantine``, which stores invalid lines instead of failing the job."""
    parser.add_argument(
        "--quarantine",
        metavar="PATH",
        help="store for invalid lines; without it they fail the job",
    )


def quarantine(spark: SparkSession, arguments: Namespace) -> TableStore | None:
    """Return the store at ``--quarantine``, or None if the option is not set."""
    return TableStore(spark, arguments.quarantine) if arguments.quarantine else None


def add_crlf_option(parser: ArgumentParser) -> None:
    """Add ``--crlf``, which accepts Windows line endings and byte order marks."""
    parser.add_argument(
        "--crlf",
        action="store_true",
        help="accept Windows line ends and byte order marks",
    )


def layout(base_layout: Layout, arguments: Namespace) -> Layout:
    """Return a copy of ``base_layout`` with the ``--crlf`` setting applied."""
    return replace(base_layout, crlf=arguments.crlf)


def add_options(parser: ArgumentParser, **defaults: str) -> None:
    """Add one option per ``Options`` field, with ``defaults`` overriding the field defaults."""
    group = parser.add_argument_group("model")
    group.add_argument(
        "--measure",
        required=True,
        type=measure,
        help=f"{', '.join(BUILT_IN_MEASURES)}, 'sql:<expression>' or '<module>:<function>'",
    )
    group.add_argument(
        "--boolean", action="store_true", help="ignore preference values"
    )
    for name, arg_type, help_text in (
        ("min_preferences", int, "drop users with fewer items"),
        (
            "sample_size",
            limit,
            "sample users and items down to this for similarities, or 'all'",
        ),
        ("seed", int, "decides that sample"),
        ("threshold", float, "discard item pairs less similar than this"),
        ("min_support", int, "discard item pairs with fewer common users"),
        ("n_neighbors", int, "similar items to keep per item"),
        (
            "max_preferences",
            limit,
            "strongest ratings per user that nominate items, or 'all'",
        ),
        ("min_evidence", int, "nominations that an item needs"),
        ("n_recommendations", int, "length of each user's list"),
    ):
        group.add_argument(
            "--" + name.replace("_", "-"),
            type=arg_type,
            default=defaults.get(name, getattr(Options, name)),
            metavar="N",
            help=f"{help_text} (default: %(default)s)",
        )


def options(arguments: Namespace) -> Options:
    """Build ``Options`` from the arguments defined by ``add_options``."""
    return Options(
        **{field.name: getattr(arguments, field.name) for field in fields(Options)}
    )


def add_rule_file_options(parser: ArgumentParser) -> None:
    """Add one path option per rule file."""
    group = parser.add_argument_group("rules")
    group.add_argument("--users", metavar="PATH", help="recommend only to these users")
    group.add_argument("--items", metavar="PATH", help="recommend only these items")
    group.add_argument(
        "--denied", metavar="PATH", help="never recommend these user,item pairs"
    )
    group.add_argument(
        "--allowed", metavar="PATH", help="recommend only these user,item pairs"
    )


def rule_files(arguments: Namespace) -> RuleFiles:
    """Build ``RuleFiles`` from the arguments defined by ``add_rule_file_options``."""
    return RuleFiles(
        arguments.users, arguments.items, arguments.denied, arguments.allowed
    )


def add_output_option(parser: ArgumentParser) -> None:
    """Add ``--output``, which writes the result as Parquet instead of printing a preview."""
    parser.add_argument(
        "--output", metavar="PATH", help="write Parquet here instead of printing"
    )


def write_or_show(df: DataFrame, arguments: Namespace) -> None:
    """Write a result to ``--output``, or print its first rows."""
    if arguments.output:
        write_table(df, arguments.output)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)


def limit(text: str) -> int | None:
    """Parse an integer limit, returning None (no limit) for "all"."""
    return None if text == "all" else int(text)


def measure(text: str) -> MeasureLike:
    """Parse a measure given as a built-in name, ``sql:<expression>`` or ``<module>:<function>``."""
    if text.startswith("sql:"):
        return sql_measure(text.removeprefix("sql:"))
    try:
        return pkgutil.resolve_name(text) if ":" in text else text
    except (ImportError, AttributeError) as error:
        raise ValueError(text) from error
