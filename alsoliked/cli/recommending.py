"""Subcommands for training, recommendation and evaluation."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from alsoliked.cli import arguments as shared
from alsoliked.operators.prepare import binarize, clean_ratings
from alsoliked.operators.sampling import DEFAULT_LIMIT
from alsoliked.plans.all_users import PHASES, AllUsersJob
from alsoliked.plans.holdout import evaluate_files
from alsoliked.plans.neighbor_model import NeighborModel
from alsoliked.plans.one_user import run_cosine_job
from alsoliked.plans.serving_table import publish_lists
from alsoliked.queries.catalog import named_queries
from alsoliked.sources.ratings import CSV, PIPE, PREFERENCES, read_ratings
from alsoliked.sources.scratch import materialize
from alsoliked.sources.sinks import LIST_WRITERS, format_score_lines
from alsoliked.sources.store import TableStore

_PREFERENCES_HELP = "user,item[,rating] files"
_LAYOUTS = {"preferences": PREFERENCES, "pipe": PIPE}
_EVALUATION_OPTIONS = (
    "sample_size",
    "seed",
    "min_support",
    "n_neighbors",
    "n_predictions",
)


def register(subparsers) -> None:
    """Register this module's subcommands."""
    parser = shared.add_command(subparsers, "recommend", _recommend)
    parser.add_argument("--input", metavar="PATH", help=_PREFERENCES_HELP)
    parser.add_argument(
        "--layout",
        choices=_LAYOUTS,
        default="preferences",
        help="pipe: user|item|rating, any ids",
    )
    parser.add_argument(
        "--raw-exports", action="store_true", help="reformat the input first"
    )
    parser.add_argument(
        "--output", metavar="PATH", help="new folder for one record per user"
    )
    parser.add_argument("--output-format", choices=LIST_WRITERS, default="text")
    parser.add_argument(
        "--similarity-output", metavar="PATH", help="new folder for the matrix"
    )
    parser.add_argument(
        "--work", metavar="PATH", help="folder that keeps each phase's output"
    )
    parser.add_argument("--first-phase", choices=PHASES, default=PHASES[0])
    parser.add_argument("--last-phase", choices=PHASES, default=PHASES[-1])
    shared.add_crlf_option(parser)
    shared.add_quarantine_option(parser)
    shared.add_options(parser)
    shared.add_rule_file_options(parser)

    parser = shared.add_command(
        subparsers,
        "cosine",
        _cosine,
        input="user,item,rating files",
        output="new folder",
    )
    parser.add_argument("--user", type=int, help="recommend to this user")
    parser.add_argument("--max-history", type=int, default=DEFAULT_LIMIT, metavar="N")
    shared.add_crlf_option(parser)
    shared.add_quarantine_option(parser)

    pipe_help = "user|item|rating files"
    parser = shared.add_command(
        subparsers, "evaluate", _evaluate, train=pipe_help, test=pipe_help
    )
    for name in _EVALUATION_OPTIONS:
        parser.add_argument("--" + name.replace("_", "-"), type=int, metavar="N")
    shared.add_crlf_option(parser)
    shared.add_quarantine_option(parser)

    parser = shared.add_command(
        subparsers, "train", _train, input=_PREFERENCES_HELP, model="table store"
    )
    shared.add_crlf_option(parser)
    shared.add_quarantine_option(parser)
    shared.add_options(parser, sample_size="all", max_preferences="all")

    parser = shared.add_command(
        subparsers,
        "publish",
        _publish,
        model="what train saved",
        store="table store of the lists",
    )
    parser.add_argument(
        "--input", metavar="PATH", help="histories to score (default: the model's)"
    )
    shared.add_crlf_option(parser)
    shared.add_quarantine_option(parser)
    shared.add_rule_file_options(parser)

    parser = shared.add_command(
        subparsers, "query", _query, data="folder of Parquet tables"
    )
    parser.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="one of %(choices)s"
    )
    shared.add_output_option(parser)


def _recommend(spark: SparkSession, arguments: Namespace) -> None:
    """Recommend items to every user."""
    if not (arguments.output or arguments.similarity_output or arguments.work):
        raise ValueError(
            "give --output, --similarity-output or --work, or nothing would be kept"
        )
    job = AllUsersJob(
        shared.options(arguments),
        arguments.input,
        arguments.output,
        layout=shared.layout(_LAYOUTS[arguments.layout], arguments),
        raw_exports=arguments.raw_exports,
        output_format=arguments.output_format,
        similarity_output=arguments.similarity_output,
        rule_files=shared.rule_files(arguments),
        quarantine=shared.quarantine(spark, arguments),
        work=arguments.work,
    )
    job.run(spark, arguments.first_phase, arguments.last_phase)


def _cosine(spark: SparkSession, arguments: Namespace) -> None:
    """Compute all co-rated cosine similarities or, given a user, that user's ten best items."""
    result = run_cosine_job(
        spark,
        arguments.input,
        arguments.output,
        arguments.user,
        layout=shared.layout(CSV, arguments),
        quarantine=shared.quarantine(spark, arguments),
        max_history=arguments.max_history,
    )
    if arguments.user is not None:
        for row in format_score_lines(result).collect():
            print(row.line)


def _evaluate(spark: SparkSession, arguments: Namespace) -> None:
    """Train on one set of files and report the mean absolute error on another."""
    option_values = {name: getattr(arguments, name) for name in _EVALUATION_OPTIONS}
    overrides = {
        name: value for name, value in option_values.items() if value is not None
    }
    mae, n_matched = evaluate_files(
        spark,
        arguments.train,
        arguments.test,
        layout=shared.layout(PIPE, arguments),
        quarantine=shared.quarantine(spark, arguments),
        **overrides,
    ).first()
    print(f"mae={mae} n_matched={n_matched}")


def _train(spark: SparkSession, arguments: Namespace) -> None:
    """Train a neighbor model and save it with its settings."""
    options = shared.options(arguments)
    ratings = _read_preferences(spark, arguments, options.boolean)
    NeighborModel.train(ratings, options, TableStore(spark, arguments.model))


def _publish(spark: SparkSession, arguments: Namespace) -> None:
    """Score users with a saved model and publish the changes to a serving table."""
    model = NeighborModel.load(TableStore(spark, arguments.model))
    rules = shared.rule_files(arguments).read(
        spark, shared.quarantine(spark, arguments)
    )
    history = None
    if arguments.input:
        ratings = _read_preferences(spark, arguments, model.boolean)
        history = materialize(
            binarize(ratings) if model.boolean else clean_ratings(ratings)
        )
    publish_lists(TableStore(spark, arguments.store), model.recommend(history, rules))


def _query(spark: SparkSession, arguments: Namespace) -> None:
    """Run one of the ready-made queries on a data folder."""
    shared.write_or_show(
        named_queries()[arguments.name](spark, arguments.data), arguments
    )


def _read_preferences(
    spark: SparkSession, arguments: Namespace, boolean: bool
) -> DataFrame:
    layout = shared.layout(
        PREFERENCES.without_ratings() if boolean else PREFERENCES, arguments
    )
    return read_ratings(
        spark, arguments.input, layout, shared.quarantine(spark, arguments)
    )
