"""Subcommands for batch and streaming maintenance of stored tables."""

from argparse import Namespace

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from alsoliked.cli import arguments as shared
from alsoliked.operators.prepare import clean_ratings
from alsoliked.plans import rating_table, similarity_table
from alsoliked.plans.neighbor_model import NeighborModel
from alsoliked.sources.lines import stream_lines
from alsoliked.sources.ratings import PREFERENCES, read_ratings
from alsoliked.sources.rule_files import RuleFiles
from alsoliked.sources.store import TableStore
from alsoliked.sources.tables import FEED_SCHEMA, stream_feed
from alsoliked.streaming.batches import await_all
from alsoliked.streaming.monitoring import monitor_prediction_error
from alsoliked.streaming.preferences import ingest_preferences
from alsoliked.streaming.ratings import track_ratings, track_similarities
from alsoliked.streaming.recommendations import refresh_recommendations
from alsoliked.streaming.trending import track_trending_items

_STORE_HELP = "table store"
_EVENTS_HELP = "Parquet files of rating events"
_STREAMS = (
    "preferences",
    "ratings",
    "similarities",
    "trending",
    "recommendations",
    "error",
)


def register(subparsers) -> None:
    """Register this module's subcommands."""
    parser = shared.add_command(
        subparsers, "seed", _seed, input="preference files", store=_STORE_HELP
    )
    parser.add_argument(
        "--similarities", action="store_true", help="maintain similarities too"
    )
    shared.add_crlf_option(parser)

    shared.add_command(
        subparsers, "merge", _merge, input=_EVENTS_HELP, store=_STORE_HELP
    )
    shared.add_command(
        subparsers, "erase", _erase, users="one user id per line", store=_STORE_HELP
    )

    parser = shared.add_command(
        subparsers, "stream", _stream, input="folder to watch", store=_STORE_HELP
    )
    parser.add_argument(
        "job", choices=_STREAMS, help=f"all but preferences read {_EVENTS_HELP}"
    )
    parser.add_argument("--model", metavar="PATH", help="for recommendations and error")
    parser.add_argument(
        "--interval", help="keep running, with batches e.g. '1 minute' apart"
    )
    parser.add_argument(
        "--watermark", help="for trending and error: bound state, e.g. '14 days'"
    )
    shared.add_crlf_option(parser)

    parser = shared.add_command(subparsers, "show", _show, store=_STORE_HELP)
    parser.add_argument("table")
    shared.add_output_option(parser)

    shared.add_command(subparsers, "compact", _compact, store=_STORE_HELP)


def _seed(spark: SparkSession, arguments: Namespace) -> None:
    """Start a rating table that merge and stream keep current."""
    store = _open_store(spark, arguments)
    layout = shared.layout(PREFERENCES, arguments)
    ratings = clean_ratings(read_ratings(spark, arguments.input, layout, store))
    with store.transaction() as txn:
        if arguments.similarities or similarity_table.SIMILARITIES in txn:
            similarity_table.build_similarity_table(txn, ratings)
        else:
            rating_table.start_rating_table(txn, ratings)


def _merge(spark: SparkSession, arguments: Namespace) -> None:
    """Apply rating events to a store's ratings, and to its similarities if it has them."""
    events = spark.read.schema(FEED_SCHEMA).parquet(arguments.input)
    with _open_store(spark, arguments).transaction() as txn:
        similarity_table.apply_events(txn, events)


def _erase(spark: SparkSession, arguments: Namespace) -> None:
    """Rewrite stored ratings and similarities without some users, and list the stale folders."""
    users = RuleFiles(users=arguments.users).read(spark).users
    store = _open_store(spark, arguments)
    with store.transaction() as txn:
        similarity_table.erase_users(txn, users)
    print(*store.unused_folders(), sep="\n")


def _stream(spark: SparkSession, arguments: Namespace) -> None:
    """Keep a store current from the files that arrive in a folder."""
    await_all(_start_stream(spark, arguments))


def _show(spark: SparkSession, arguments: Namespace) -> None:
    """Print or export the latest version of a stored table."""
    shared.write_or_show(_open_store(spark, arguments).read(arguments.table), arguments)


def _compact(spark: SparkSession, arguments: Namespace) -> None:
    """Rewrite each table of a store as one folder, and list the folders no longer needed."""
    store = _open_store(spark, arguments)
    store.compact()
    print(*store.unused_folders(), sep="\n")


def _open_store(spark: SparkSession, arguments: Namespace) -> TableStore:
    return TableStore(spark, arguments.store)


def _start_stream(spark: SparkSession, arguments: Namespace) -> list[StreamingQuery]:
    store = _open_store(spark, arguments)
    interval = arguments.interval
    watermark = arguments.watermark
    if arguments.job == "preferences":
        layout = shared.layout(PREFERENCES, arguments)
        return [
            ingest_preferences(
                stream_lines(spark, arguments.input), store, interval, layout
            )
        ]

    events = stream_feed(spark, arguments.input)
    if arguments.job == "ratings":
        return [track_ratings(events, store, interval)]
    if arguments.job == "similarities":
        return [track_similarities(events, store, interval)]
    if arguments.job == "trending":
        late_events_path = f"{store.path}/late_events"
        return track_trending_items(
            events, store, late_events_path, interval, watermark=watermark
        )

    if not arguments.model:
        raise ValueError(f"the {arguments.job} stream needs --model")
    model = NeighborModel.load(TableStore(spark, arguments.model))
    if arguments.job == "recommendations":
        return [refresh_recommendations(events, store, model, interval)]
    return [
        monitor_prediction_error(events, store, model, interval, watermark=watermark)
    ]
