"""Command-line interface with one subcommand per job, each taking input and output locations."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from aircheck.analytics import index_questions
from aircheck.analytics.documents import matching
from aircheck.jobs import (
    broadcasts,
    collect,
    dashboard,
    episodes,
    history,
    search_index,
)
from aircheck.plans import get_query_registry
from aircheck.session import build_session
from aircheck.sources import kafka
from aircheck.sources.inputs import read_path, stream_path
from aircheck.streaming import trends
from aircheck.streaming.dashboard import LiveDashboard
from aircheck.streaming.ingest import Indexer, Publisher, SnapshotLog, read_index
from aircheck.streaming.lateness import LatenessAudit
from aircheck.streaming.offline import OfflineAlerts
from aircheck.streaming.realtime import RealtimeAnalytics
from aircheck.streaming.sightings import FirstSightings, NowPlaying
from aircheck.streaming.watermarked import ClosedWindowMetrics
from aircheck.streaming.windows import PARTITION_TRANSFORMS


def instant(text: str) -> datetime:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def boolean(text: str) -> bool:
    """Parse ``true`` or ``false`` as a boolean."""
    if text not in ("true", "false"):
        raise ValueError(text)
    return text == "true"


def broker(url: str) -> Callable[[DataFrame], None]:
    """Return a function that publishes messages to the topic at a ``kafka://`` URL."""
    servers, topic = kafka.parse_url(url)
    return partial(kafka.publish, servers=servers, topic=topic)


def _maintain_daily_store(
    snapshots: DataFrame, output: str, today: date, **options: int
) -> DataFrame:
    """Append new rows to the daily store, drop expired days and remove superseded rows from the remaining days."""
    return history.apply_retention(
        history.append_to_daily_store(snapshots, f"{output}/daily_store"),
        today,
        **options,
    )


def _load_broadcasts(snapshots: DataFrame, output: str, today: date) -> DataFrame:
    """Incrementally merge snapshots from each completed ingestion day into the broadcast table."""
    return broadcasts.BroadcastLoader(snapshots, output).run(
        until=today - timedelta(days=1)
    )


def _query_index(
    spark: SparkSession,
    output: str,
    station_id: str | None = None,
    brand: str | None = None,
    content_type: str | None = None,
    theme: str | None = None,
    **options: object,
) -> DataFrame:
    """Query an existing live index for the match count, top facet values and recent documents."""
    filters = {
        "station_id": station_id,
        "station_brand": brand,
        "content_type": content_type,
    }
    matched_documents = matching(read_index(spark, output), theme, **filters)
    return index_questions.summary(matched_documents, **options).orderBy(
        "question", "place"
    )


@dataclass(frozen=True)
class Command:
    """A job called with its input ``tables``, the output location and ``options``.

    Streaming jobs read their first table as a stream.
    """

    job: Callable
    tables: Sequence[str]
    options: Sequence[str] = ()


BATCH_COMMANDS = {
    "collect": Command(collect.collect_snapshots, ["grid_responses", "stations"]),
    "brand-airtime": Command(
        collect.report_brand_airtime, ["grid_responses", "stations", "brand_rules"]
    ),
    "export-samples": Command(
        collect.export_samples, ["grid_responses", "stations"], ["count"]
    ),
    "merge": Command(history.merge_messages, ["snapshots", "topic_messages"]),
    "combine": Command(history.combine_sources, ["snapshots", "topic_messages"]),
    "reindex": Command(history.reindex, ["snapshots", "brand_rules"]),
    "retention": Command(_maintain_daily_store, ["snapshots"], ["today", "days"]),
    "build-broadcasts": Command(broadcasts.build_broadcasts, ["snapshots"]),
    "load-broadcasts": Command(_load_broadcasts, ["snapshots"], ["today"]),
    "dashboard": Command(
        dashboard.refresh_dashboard,
        ["snapshots"],
        ["now", "minutes", "station_id", "content_type", "theme"],
    ),
    "term-index": Command(episodes.build_term_index, ["snapshots", "lexicon"]),
    "register-podcasts": Command(
        episodes.register_podcasts, ["snapshots", "known_episodes"]
    ),
    "weekly-report": Command(broadcasts.report_weekly_shows, ["catalog_responses"]),
    "index-notes": Command(
        search_index.index_notes, ["episode_notes", "lexicon"], ["compact"]
    ),
}

# These commands only read existing job output, and take the SparkSession instead of input tables.
LOOKUP_COMMANDS = {
    "query-index": Command(
        _query_index,
        [],
        [
            "now",
            "minutes",
            "facets",
            "count",
            "station_id",
            "brand",
            "content_type",
            "theme",
        ],
    ),
    "search": Command(search_index.search_notes, [], ["text", "count"]),
}

STREAM_COMMANDS = {
    "publish": Command(
        Publisher, ["grid_responses", "stations"], ["forward", "backdate"]
    ),
    "index": Command(
        Indexer,
        ["topic_messages", "brand_rules"],
        ["keep_every_step", "retention_days", "debug"],
    ),
    "log-snapshots": Command(SnapshotLog, ["topic_messages"]),
    "realtime": Command(RealtimeAnalytics, ["topic_messages"], ["split"]),
    "live-dashboard": Command(
        LiveDashboard, ["snapshots"], ["split", "station_id", "content_type", "theme"]
    ),
    "late-data": Command(LatenessAudit, ["snapshots"], ["split"]),
    "station-activity": Command(trends.station_activity, ["snapshots"], ["split"]),
    "music-talk": Command(trends.music_talk_balance, ["snapshots"], ["split"]),
    "on-air-metrics": Command(trends.on_air_metrics, ["snapshots"], ["split"]),
    "podcasts-on-air": Command(trends.podcasts_on_air, ["snapshots"], ["split"]),
    "theme-trends": Command(trends.theme_trends, ["snapshots"], ["split", "count"]),
    "theme-pairs": Command(trends.theme_pairs, ["snapshots"], ["split"]),
    "geo-patterns": Command(trends.geo_patterns, ["snapshots"], ["split"]),
    "popular-episodes": Command(
        trends.popular_episodes, ["snapshots"], ["split", "min_stations"]
    ),
    "closed-windows": Command(ClosedWindowMetrics, ["snapshots"]),
    "first-sightings": Command(FirstSightings, ["snapshots"]),
    "now-playing": Command(NowPlaying, ["snapshots"]),
    "offline-alerts": Command(
        OfflineAlerts, ["snapshots", "stations"], ["silence_seconds"]
    ),
}

_MAX_LOOKUP_ROWS = 10_000
_QUERY_ARGUMENT_TYPES = {datetime: instant, date: date.fromisoformat, bool: boolean}


def _build_option_specs() -> dict[str, dict]:
    """Return the argparse settings for each job option. Options without a default here use the job's default."""
    now = datetime.now(UTC)
    return {
        "count": {"type": int, "help": "rows to keep per group"},
        "today": {
            "type": date.fromisoformat,
            "default": now.date(),
            "help": "the current UTC day",
        },
        "days": {"type": int, "help": "days to keep, counting today"},
        "retention_days": {
            "type": int,
            "help": "days to keep, counting the day of arrival",
        },
        "now": {"type": instant, "default": now, "help": "the time to look back from"},
        "minutes": {"type": int, "help": "length of the view"},
        "station_id": {"help": "show only this station"},
        "content_type": {"help": "show only this content type"},
        "theme": {"help": "show only documents that list this theme"},
        "forward": {
            "type": broker,
            "metavar": "kafka://SERVERS/TOPIC",
            "help": "also send the messages to a broker",
        },
        "keep_every_step": {
            "action": "store_true",
            "help": "key documents by step as well as by station and poll",
        },
        "debug": {
            "action": "store_true",
            "help": "print every enriched event in the executors' output",
        },
        "backdate": {
            "action": "store_true",
            "help": "let messages arrive at their poll time, as for old history",
        },
        "brand": {"help": "show only this brand"},
        "facets": {
            "nargs": "+",
            "metavar": "FIELD",
            "help": "the fields whose values are ranked",
        },
        "text": {"required": True, "help": "the words to search for"},
        "compact": {
            "action": "store_true",
            "help": "clear replaced texts out of the index afterwards",
        },
        "split": {
            "choices": list(PARTITION_TRANSFORMS),
            "help": "how the tables are partitioned",
        },
        "min_stations": {
            "type": int,
            "help": "stations that it takes to raise an alert",
        },
        "silence_seconds": {
            "type": int,
            "help": "silence that it takes to raise an alert",
        },
    }


def _format_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"


def _add_subcommand(
    subparsers, name: str, handler: Callable
) -> argparse.ArgumentParser:
    text = inspect.getdoc(handler).replace("``", "")
    return subparsers.add_parser(name, help=text.partition("\n")[0], description=text)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="aircheck", description="Radio schedule monitoring on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of tables."
    )
    query_subparsers = query_parser.add_subparsers(
        dest="name", required=True, metavar="NAME"
    )
    for name, query in get_query_registry().items():
        subparser = _add_subcommand(query_subparsers, name, query)
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--output",
            help="a new folder for the result; without it the first rows are printed",
        )
        subparser.add_argument(
            "--format",
            choices=["parquet", "json", "csv"],
            default="parquet",
            help="of the result",
        )
        for parameter in list(inspect.signature(query).parameters.values())[2:]:
            arg_type = _QUERY_ARGUMENT_TYPES.get(
                parameter.annotation, parameter.annotation
            )
            subparser.add_argument(
                _format_flag(parameter.name),
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )

    options = _build_option_specs()
    for name, command in (BATCH_COMMANDS | LOOKUP_COMMANDS | STREAM_COMMANDS).items():
        subparser = _add_subcommand(subparsers, name, command.job)
        for table in command.tables:
            subparser.add_argument(
                _format_flag(table), required=True, metavar="LOCATION"
            )
        subparser.add_argument("--output", required=True, metavar="LOCATION")
        subparser.add_argument(
            "--format",
            choices=["parquet", "json"],
            default="parquet",
            help="of the first input",
        )
        for option in command.options:
            subparser.add_argument(
                _format_flag(option),
                **{"default": argparse.SUPPRESS, **options[option]},
            )
        if name in STREAM_COMMANDS:
            subparser.add_argument(
                "--interval",
                type=int,
                help="seconds per cycle: 300, or 60 for the dashboard",
            )
            subparser.add_argument(
                "--once", action="store_true", help="catch up with the input and stop"
            )
    return parser


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    query = get_query_registry()[args.name]
    parameters = list(inspect.signature(query).parameters)[2:]
    result = query(
        spark, args.data, **{name: getattr(args, name) for name in parameters}
    )
    if args.output:
        result.write.save(args.output, format=args.format, header=True)
    else:
        result.show(truncate=40)


def _open_source(
    spark: SparkSession, args: argparse.Namespace, table: str
) -> DataFrame:
    location = getattr(args, table)
    if args.command in BATCH_COMMANDS:
        return read_path(spark, location, table, args.format)
    if table == "topic_messages" and location.startswith(kafka.SCHEME):
        return kafka.subscribe(spark, *kafka.parse_url(location))
    return stream_path(spark, location, table, args.format)


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    command = (BATCH_COMMANDS | LOOKUP_COMMANDS | STREAM_COMMANDS)[args.command]
    options = {name: getattr(args, name) for name in command.options if name in args}
    if args.command in LOOKUP_COMMANDS:
        command.job(spark, args.output, **options).show(
            _MAX_LOOKUP_ROWS, truncate=False
        )
        return
    source_table, *lookup_tables = command.tables
    inputs = [
        _open_source(spark, args, source_table),
        *(read_path(spark, getattr(args, name), name) for name in lookup_tables),
    ]
    result = command.job(*inputs, args.output, **options)
    if args.command in BATCH_COMMANDS:
        result.show(truncate=40)
    elif args.once:
        result.drain().show(truncate=40)
    else:
        result.start(args.interval).awaitTermination()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("aircheck").setLevel(logging.INFO)
    run = _run_query if args.command == "query" else _run_job
    try:
        run(SparkSession.getActiveSession() or build_session(), args)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "PATH_ALREADY_EXISTS"):
            raise
        parser.exit(1, f"{parser.prog}: error: {error}\n")
