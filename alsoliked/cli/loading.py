"""Subcommands that validate, clean and load rating files."""

from argparse import Namespace

from pyspark.sql import SparkSession

from alsoliked.cli import arguments as shared
from alsoliked.functions.fields import escape_regex
from alsoliked.operators.prepare import clean_ratings
from alsoliked.operators.profile import line_status_counts
from alsoliked.operators.splits import split_holdout
from alsoliked.plans import loading
from alsoliked.sources.lines import read_lines
from alsoliked.sources.ratings import CSV, PREFERENCES, parse_lines, read_ratings
from alsoliked.sources.store import TableStore

_RATINGS_HELP = "user,item,rating files"
_PREFERENCES_HELP = "user,item[,rating] files"
_FOLDER_HELP = "new folder"
_STORE_HELP = "table store for the results and the invalid lines"


def register(subparsers) -> None:
    """Register this module's subcommands."""
    parser = shared.add_command(
        subparsers, "format", _format, input="raw exports", output=_FOLDER_HELP
    )
    parser.add_argument(
        "--delimiter", help="a regular expression (default: by file name)"
    )
    parser.add_argument(
        "--literal", action="store_true", help="take the delimiter literally"
    )

    parser = shared.add_command(subparsers, "audit", _audit, input=_RATINGS_HELP)
    shared.add_crlf_option(parser)
    shared.add_output_option(parser)

    parser = shared.add_command(
        subparsers, "load", _load, input=_RATINGS_HELP, store=_STORE_HELP
    )
    parser.add_argument("--repeats", choices=("max", "mean", "error"), default="max")
    parser.add_argument(
        "--strict", action="store_true", help="fail on any invalid line"
    )
    shared.add_crlf_option(parser)

    parser = shared.add_command(
        subparsers, "index", _index, input="rating files", store=_STORE_HELP
    )
    parser.add_argument(
        "--separator", default="|", help="a literal string (default: |)"
    )
    shared.add_crlf_option(parser)

    parser = shared.add_command(
        subparsers, "prepare", _prepare, input=_PREFERENCES_HELP, store=_STORE_HELP
    )
    parser.add_argument("--min-preferences", type=int, default=1, metavar="N")
    shared.add_crlf_option(parser)

    parser = shared.add_command(
        subparsers, "split", _split, input=_PREFERENCES_HELP, output=_FOLDER_HELP
    )
    parser.add_argument("--test-share", type=float, default=0.2)
    shared.add_crlf_option(parser)
    shared.add_quarantine_option(parser)


def _format(spark: SparkSession, arguments: Namespace) -> None:
    """Rewrite raw exports as tab-separated files without headers."""
    delimiter = arguments.delimiter
    if delimiter and arguments.literal:
        delimiter = escape_regex(delimiter)
    loading.reformat_exports(spark, arguments.input, arguments.output, delimiter)


def _audit(spark: SparkSession, arguments: Namespace) -> None:
    """Count each rating file's lines by what is wrong with them."""
    parsed = parse_lines(
        read_lines(spark, arguments.input), shared.layout(CSV, arguments)
    )
    shared.write_or_show(
        line_status_counts(parsed).orderBy("file_name", "status"), arguments
    )


def _load(spark: SparkSession, arguments: Namespace) -> None:
    """Load rating files into a validated table."""
    loading.load_ratings(
        arguments.input,
        TableStore(spark, arguments.store),
        shared.layout(CSV, arguments),
        repeats=arguments.repeats,
        strict=arguments.strict,
    )


def _index(spark: SparkSession, arguments: Namespace) -> None:
    """Give the string ids of rating files dense integer indexes."""
    store = TableStore(spark, arguments.store)
    loading.index_ratings(
        arguments.input, store, arguments.separator, crlf=arguments.crlf
    )


def _prepare(spark: SparkSession, arguments: Namespace) -> None:
    """Store preference files as user vectors, item vectors and an item dictionary."""
    store = TableStore(spark, arguments.store)
    layout = shared.layout(PREFERENCES, arguments)
    loading.prepare_matrix(arguments.input, store, arguments.min_preferences, layout)


def _split(spark: SparkSession, arguments: Namespace) -> None:
    """Split ratings into the training and test files that evaluate reads."""
    layout = shared.layout(PREFERENCES, arguments)
    ratings = read_ratings(
        spark, arguments.input, layout, shared.quarantine(spark, arguments)
    )
    split = split_holdout(clean_ratings(ratings), arguments.test_share)
    loading.write_split_files(split, arguments.output)
