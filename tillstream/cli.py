"""CLI for ingestion jobs, table maintenance and batch plans over an archive: ``python -m tillstream --help``."""

import argparse
import inspect
from collections.abc import Callable, Iterable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream import schemas
from tillstream.jobs import erasure, file_loads, upkeep
from tillstream.jobs.merges import EventTable
from tillstream.jobs.writers import Destination
from tillstream.operators import pixel, shipments
from tillstream.plans.catalogue import discover_plans, build_time_kwargs
from tillstream.plans.entities import EVENT_TABLE_CONF_KEY
from tillstream.session import build_session
from tillstream.sources.archive import Archive
from tillstream.sources.topics import KafkaTopic, ParquetTopic, TextTopic, Topic
from tillstream.streaming import ingest
from tillstream.streaming.runner import StreamSettings
from tillstream.tables.named import Location, TableName, open_table

_Command = Callable[[SparkSession, argparse.Namespace], StreamingQuery | None]
_TOPIC_KINDS = {"parquet": ParquetTopic, "text": TextTopic, "kafka": KafkaTopic}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command. If it starts a streaming query, block until the query terminates."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in discover_plans().items():
            print(f"{name}: {inspect.getdoc(plan).splitlines()[0]}")
        return
    query = args.run(spark or build_session(f"tillstream {args.command}"), args)
    if isinstance(query, StreamingQuery):
        query.awaitTermination()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillstream", description="Turn a web shop's raw feeds into tables."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the runs over an archive.")

    def add_command(
        name: str, handler: _Command, *required: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in required:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        if name != "reload-day" and {"table", "tables"} & set(required):
            subparser.add_argument(
                "--named",
                metavar="FORMAT",
                help="--table is NAMESPACE.NAME, or --tables a namespace",
            )
        return subparser

    def add_stream_command(
        name: str, handler: _Command, output_option: str
    ) -> argparse.ArgumentParser:
        subparser = add_command(
            name, handler, output_option, "quarantine", "checkpoint"
        )
        _add_topic_args(subparser, "source", required=True)
        subparser.add_argument(
            "--interval",
            help="like '30 seconds'; without it the job stops once it has caught up",
        )
        subparser.add_argument(
            "--by-day",
            action="store_true",
            help="divide the tables by the UTC day of publication",
        )
        return subparser

    run_parser = add_command("run", _run_plan, "archive")
    run_parser.add_argument("plan", choices=discover_plans(), metavar="PLAN")
    run_parser.add_argument(
        "--at",
        type=_parse_timestamp,
        metavar="TIME",
        help="for runs that need a cut-off, check time or day",
    )
    run_parser.add_argument(
        "--events",
        metavar="PATH",
        help="a table from merge-events, to read in place of the pixel log",
    )
    run_parser.add_argument(
        "--output",
        metavar="PATH",
        help="a new Parquet folder; without it a few rows are shown",
    )
    add_command("merge-events", _merge_events, "archive", "events").add_argument(
        "load", help="a name for this load"
    )

    pixels_parser = add_stream_command("stream-pixels", _stream_pixels, "tables")
    shipments_parser = add_stream_command(
        "stream-shipments", _stream_shipments, "tables"
    )
    shipments_parser.add_argument("--namespace", default=shipments.NAMESPACE)
    _add_topic_args(shipments_parser, "feed")
    _add_topic_args(
        add_stream_command("stream-manifests", _stream_manifests, "table"), "feed"
    )
    add_stream_command("stream-tracking", _stream_tracking, "table")
    add_stream_command("stream-navigation", _stream_navigation, "table")

    categories_parser = add_command(
        "load-categories", _load_categories, "input", "table", "quarantine"
    )
    categories_parser.add_argument("--delimiter", default=";")
    publish_parser = add_command("publish-bookings", _publish_bookings, "input")
    publish_parser.add_argument("--form", choices=["text", "xml"], default="text")
    _add_topic_args(publish_parser, "target", required=True)
    tracking_parser = add_command(
        "load-tracking", _load_tracking, "input", "table", "quarantine"
    )
    for subparser in (categories_parser, publish_parser, tracking_parser):
        subparser.add_argument(
            "--load", help="a name for this load, which makes running it again harmless"
        )

    replay_parser = add_command(
        "replay-rejects", _replay_rejects, "tables", "quarantine"
    )
    for subparser in (pixels_parser, replay_parser):
        _add_pixel_rule_args(subparser)
        subparser.add_argument(
            "--retained",
            action="store_true",
            help="the tables store publish_time, as erasure needs",
        )
    erase_parser = add_command(
        "erase-visitors", _erase_visitors, "tables", "quarantine"
    )
    erase_parser.add_argument("cutoff", type=_parse_timestamp)
    for subparser in (tracking_parser, replay_parser, erase_parser):
        subparser.add_argument(
            "--by-day", action="store_true", help="the tables are divided by day"
        )
    add_command("reload-day", _reload_day, "archive", "table").add_argument(
        "day", type=date.fromisoformat
    )
    add_command("compact", _compact, "table")
    return parser


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp to UTC, assuming UTC if it has no time zone."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC) if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
    )


def _add_pixel_rule_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--host-labels",
        nargs="+",
        default=pixel.DEFAULT_RULES.host_labels,
        metavar="LABEL",
    )
    parser.add_argument("--extra-templates", action="store_true")


def _build_pixel_rules(args: argparse.Namespace) -> pixel.PixelRules:
    return pixel.PixelRules(tuple(args.host_labels), args.extra_templates)


def _add_topic_args(
    parser: argparse.ArgumentParser, role: str, required: bool = False
) -> None:
    parser.add_argument(
        f"--{role}", required=required, help="a folder or a Kafka topic"
    )
    parser.add_argument(f"--{role}-format", choices=_TOPIC_KINDS, default="parquet")
    parser.add_argument(
        f"--{role}-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
    )


def _build_topic(args: argparse.Namespace, role: str) -> Topic | None:
    location, topic_format, options = (
        getattr(args, role + suffix) for suffix in ("", "_format", "_option")
    )
    return _TOPIC_KINDS[topic_format](location, dict(options)) if location else None


def _resolve_location(args: argparse.Namespace) -> Location:
    return (
        TableName(*args.table.partition(".")[::2], args.named)
        if args.named
        else args.table
    )


def _resolve_locations(
    args: argparse.Namespace, table_names: Iterable[str]
) -> dict[str, Location]:
    return {
        name: (
            TableName(args.tables, name, args.named)
            if args.named
            else f"{args.tables}/{name}"
        )
        for name in table_names
    }


def _build_stream_settings(args: argparse.Namespace) -> StreamSettings:
    return StreamSettings(args.checkpoint, args.interval)


def _run_plan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job, report or model over an archive of raw feeds."""
    plan = discover_plans()[args.plan]
    if args.events:
        spark = spark.newSession()
        spark.conf.set(EVENT_TABLE_CONF_KEY, args.events)
    result_df = plan(
        spark, args.archive, **(build_time_kwargs(plan, args.at) if args.at else {})
    )
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _merge_events(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge an archive's pixel log into the event table, so that many reports can share one decoding."""
    EventTable(spark, args.events).backfill(
        {args.load: Archive(spark, args.archive).read("pixel_log")}
    )


def _stream_pixels(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Stream pixel request logs into five clickstream tables under one folder."""
    source = _build_topic(args, "source")
    tables = _resolve_locations(args, schemas.PIXEL_TABLE_SCHEMAS)
    rules = _build_pixel_rules(args)
    settings = _build_stream_settings(args)
    return ingest.ingest_pixels(
        spark,
        source,
        tables,
        args.quarantine,
        settings,
        rules,
        args.by_day,
        args.retained,
    )


def _stream_shipments(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Stream booking responses into four tables under one folder."""
    tables = _resolve_locations(args, schemas.SHIPMENT_TABLE_SCHEMAS)
    source = _build_topic(args, "source")
    feed = _build_topic(args, "feed")
    return ingest.ingest_shipments(
        spark,
        source,
        tables,
        args.quarantine,
        _build_stream_settings(args),
        feed,
        args.namespace,
        by_day=args.by_day,
    )


def _stream_manifests(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Stream carrier manifest lines into their table."""
    source = _build_topic(args, "source")
    feed = _build_topic(args, "feed")
    return ingest.ingest_manifests(
        spark,
        source,
        _resolve_location(args),
        args.quarantine,
        _build_stream_settings(args),
        feed,
        args.by_day,
    )


def _stream_tracking(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Stream parcel-tracking messages into the tracking table."""
    source = _build_topic(args, "source")
    return ingest.ingest_tracking(
        spark,
        source,
        _resolve_location(args),
        args.quarantine,
        _build_stream_settings(args),
        args.by_day,
    )


def _stream_navigation(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    """Stream navigation events into their table."""
    source = _build_topic(args, "source")
    return ingest.ingest_navigation(
        spark,
        source,
        _resolve_location(args),
        args.quarantine,
        _build_stream_settings(args),
        args.by_day,
    )


def _load_tracking(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load XML export files into the tracking table."""
    file_loads.load_tracking_files(
        spark,
        args.input,
        _resolve_location(args),
        args.quarantine,
        args.load,
        args.by_day,
    )


def _load_categories(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load category export files into the categories table."""
    file_loads.load_categories(
        spark,
        args.input,
        _resolve_location(args),
        args.quarantine,
        args.delimiter,
        load=args.load,
    )


def _publish_bookings(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish every booking of XML export files as a message."""
    file_loads.publish_bookings(
        spark, args.input, _build_topic(args, "target"), args.form, args.load
    )


def _replay_rejects(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recover the quarantined pixel messages that pass under wider rules."""
    tables = _resolve_locations(args, schemas.PIXEL_TABLE_SCHEMAS)
    table_schemas = (
        schemas.RETAINED_PIXEL_TABLE_SCHEMAS
        if args.retained
        else schemas.PIXEL_TABLE_SCHEMAS
    )
    destination = Destination.at(
        spark, table_schemas, tables, args.quarantine, args.by_day
    )
    upkeep.replay_quarantined_pixels(destination, _build_pixel_rules(args))


def _erase_visitors(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase lapsed visitors and old rejects, and print the folders of replaced files, which must then be removed."""
    tables = _resolve_locations(args, schemas.PIXEL_TABLE_SCHEMAS)
    destination = Destination.at(
        spark,
        schemas.RETAINED_PIXEL_TABLE_SCHEMAS,
        tables,
        args.quarantine,
        args.by_day,
    )
    print(*erasure.anonymise_expired_visitors(destination, args.cutoff), sep="\n")


def _reload_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace one day of the product-view table from the archived pixel log."""
    table = upkeep.product_views_table(spark, args.table)
    upkeep.reload_product_views(
        Archive(spark, args.archive).read("pixel_log"), table, args.day
    )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the small files of a table or quarantine into few."""
    table_df = spark.table(args.table) if args.named else spark.read.parquet(args.table)
    upkeep.compact(
        open_table(
            spark,
            _resolve_location(args),
            table_df.drop("day", "load").schema,
            "day" in table_df.columns,
        )
    )
