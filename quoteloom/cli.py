"""Run the market-data jobs and reports. Paths may be on any file system that Spark reads."""

import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quoteloom import schemas
from quoteloom.functions.times import utc_now
from quoteloom.operators.bars import priced_bars
from quoteloom.operators.rules import validate_rules
from quoteloom.operators.summaries import latest_indicators
from quoteloom.plans import digest, end_of_day, ingest, maintenance, screener, technical
from quoteloom.queries.catalog import all_queries
from quoteloom.session import build_session
from quoteloom.settings import (
    AlertSettings,
    BurstSettings,
    DigestSettings,
    IngestSettings,
    ScreenerSettings,
)
from quoteloom.sources import feed
from quoteloom.sources.bars import read_bar_stream
from quoteloom.sources.rules import screen_from_settings, read_rule_file
from quoteloom.sources.snapshots import SnapshotFolders, SnapshotSource, SnapshotTable
from quoteloom.sources.tables import Table
from quoteloom.sources.warehouse import Warehouse
from quoteloom.streaming import bursts, landing, live_tables, monitoring, price_alerts
from quoteloom.streaming.delivery import ChatReceiver
from quoteloom.streaming.indicators import IndicatorJob
from quoteloom.streaming.job import StreamJob, follow, running
from quoteloom.streaming.replay import replay_messages
from quoteloom.streaming.sinks import Outlet

_TABLE_JOBS = {
    "ticks": landing.TickLandingJob,
    "dead-letters": landing.DeadLetterJob,
    "unique-ticks": landing.DeduplicationJob,
    "live-bars": live_tables.LiveBarJob,
    "latest-quotes": live_tables.LatestQuoteJob,
    "silences": monitoring.SilenceJob,
}
_WATERMARKED_JOBS = {
    "hourly-movers": live_tables.HourlyMoverJob,
    "feed-health": monitoring.FeedHealthJob,
    "late-messages": landing.LateMessageJob,
}
_RULE_JOBS = ("price-alerts", "watch-alerts", "confirmed-bursts")
_ALERT_JOBS = (*_RULE_JOBS, "bursts", "event-time-bursts", "band-breaches")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "stream" and not args.rules and set(args.jobs) & set(_RULE_JOBS):
        parser.error(f"{', '.join(_RULE_JOBS)} need --rules")
    if (
        args.command == "screener"
        and not ScreenerSettings.load(args.settings).thresholds
    ):
        parser.error(
            "screener needs --settings with thresholds, or every company would match"
        )
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("quoteloom").setLevel(logging.INFO)
    args.run(build_session(f"quoteloom {args.command}", dict(args.conf)), args)


def _run_ingest(spark: SparkSession, args: Namespace) -> None:
    """Aggregate one day of raw snapshots into daily bars."""
    settings = IngestSettings.load(args.settings)
    source = _build_snapshot_source(spark, args)
    warehouse = Warehouse(spark, args.warehouse)
    ingest.ingest_day(source, warehouse, args.date, settings)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the bars of every day that has raw snapshots."""
    ingest.ingest_snapshots(
        _build_snapshot_source(spark, args).read(), Warehouse(spark, args.warehouse)
    )


def _run_catch_up(spark: SparkSession, args: Namespace) -> None:
    """Ingest days that were never marked complete or have since received new snapshots."""
    ingest.catch_up(
        _build_snapshot_source(spark, args),
        Warehouse(spark, args.warehouse),
        args.run_id,
    )


def _reprocess_late_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Reprocess completed days with late-arriving snapshots and count the changed bars."""
    changes = ingest.rerun_late_days(
        _build_snapshot_source(spark, args), Warehouse(spark, args.warehouse)
    )
    for day, change, bar_count in sorted(
        changes.groupBy("folder_date", "change").count().collect()
    ):
        print(f"{day}: {bar_count} {change}")


def _compact_snapshots(spark: SparkSession, args: Namespace) -> None:
    """Write a deduplicated copy of the raw snapshots."""
    maintenance.compact_snapshots(
        _build_snapshot_source(spark, args).read(), Warehouse(spark, args.warehouse)
    )


def _merge_bars(spark: SparkSession, args: Namespace) -> None:
    """Merge a table of precomputed bars, such as historical data, into the bar store."""
    incoming_bars = Table(spark, args.table, schemas.STORED_BAR).required().read()
    maintenance.merge_bars(incoming_bars, Warehouse(spark, args.warehouse))


def _quarantine_invalid_bars(spark: SparkSession, args: Namespace) -> None:
    """Copy the bar store into separate tables of valid and invalid bars."""
    warehouse = Warehouse(spark, args.warehouse)
    maintenance.quarantine_bars(warehouse.bars.read(), warehouse)


def _update_technical_indicators(spark: SparkSession, args: Namespace) -> None:
    """Update the latest indicators from the checkpoint and the newer bars."""
    warehouse = Warehouse(spark, args.warehouse)
    technical.run_technical(warehouse.bars, warehouse, args.date, args.full_recompute)


def _update_indicator_state(spark: SparkSession, args: Namespace) -> None:
    """Update the exact indicator state, repairing series with late-arriving bars."""
    warehouse = Warehouse(spark, args.warehouse)
    technical.update_indicator_state(warehouse.bars, warehouse)


def _digest(spark: SparkSession, args: Namespace) -> None:
    """Publish the top gainers, losers and volume leaders."""
    warehouse = Warehouse(spark, args.warehouse)
    settings = DigestSettings.load(args.settings)
    if args.all_days:
        digest.backfill_digests(warehouse.bars, warehouse, settings)
    else:
        digest.run_digest(warehouse.bars, warehouse, args.date, settings)


def _run_screener(spark: SparkSession, args: Namespace) -> None:
    """Store the companies whose ratios pass the configured thresholds in the given date's week."""
    settings = ScreenerSettings.load(args.settings)
    ratio_sheets = Table(spark, args.sheets, schemas.RATIO_SHEET).required().read()
    screen = screen_from_settings(settings)
    warehouse = Warehouse(spark, args.warehouse)
    screener.run_screener(ratio_sheets, screen, warehouse, args.date, settings.symbols)


def _run_end_of_day(spark: SparkSession, args: Namespace) -> None:
    """Run ingest, indicators and digest in order."""
    day = args.date or utc_now().date()
    end_of_day.run_end_of_day(
        _build_snapshot_source(spark, args).read([day]),
        Warehouse(spark, args.warehouse),
        day,
        args.jobs,
        args.full_recompute,
        DigestSettings.load(args.settings),
    )


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run streaming jobs concurrently, routing malformed and late messages to separate tables."""
    job_names = dict.fromkeys([*args.jobs, "dead-letters"])
    jobs = [_build_stream_job(spark, name, args) for name in job_names]
    if args.replay:
        replay_messages(
            Table(spark, args.replay, schemas.MESSAGE).required().read(), *jobs
        )
        return
    may_drop_late_data = not args.wall_clock and any(
        job.waits_for_clock for job in jobs
    )
    if may_drop_late_data and "late-messages" not in job_names:
        jobs.append(_build_stream_job(spark, "late-messages", args))
    _run_streaming_jobs(jobs, _read_message_stream(spark, args), args)


def _stream_bar_indicators(spark: SparkSession, args: Namespace) -> None:
    """Update each series' indicators as new bar files arrive in a directory."""
    job = IndicatorJob(spark, f"{args.warehouse}/streams/indicators")
    _run_streaming_jobs([job], read_bar_stream(spark, args.folder), args)


def _check_rules(spark: SparkSession, args: Namespace) -> None:
    """List the rules in JSON rule files that are rejected or share another rule's cooldown."""
    validated_rules = validate_rules(
        {path: read_rule_file(spark, path) for path in args.files}
    )
    flagged_rules = validated_rules.filter(
        "status != 'valid' OR shares_with IS NOT NULL"
    )
    for rule in flagged_rules.orderBy("rule_set", "rule_id").toLocalIterator():
        warning = f"shares a cooldown with rule {rule.shares_with}"
        print(
            f"{rule.rule_set}, rule {rule.rule_id}:",
            warning if rule.shares_with else rule.status,
        )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the listed queries on a directory of input tables."""
    result = all_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_snapshot_source(spark: SparkSession, args: Namespace) -> SnapshotSource:
    if args.raw:
        return SnapshotFolders(spark, args.raw, args.format, args.zoned_times)
    return SnapshotTable(Table(spark, args.snapshots, schemas.SNAPSHOT).required())


def _run_streaming_jobs(
    jobs: Sequence[StreamJob], source_df: DataFrame, args: Namespace
) -> None:
    trigger = {"availableNow": True} if args.once else {"processingTime": args.every}
    with running(jobs, source_df, **trigger) as queries:
        follow(queries)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.brokers:
        messages = feed.read_kafka_stream(spark, args.brokers, args.topics)
    else:
        messages = feed.read_message_file_stream(spark, args.follow)
    return (
        feed.with_processing_time(feed.with_heartbeats(messages))
        if args.wall_clock
        else messages
    )


def _build_stream_job(spark: SparkSession, name: str, args: Namespace) -> StreamJob:
    job_dir = f"{args.warehouse}/streams/{name}"
    if name in _TABLE_JOBS:
        return _TABLE_JOBS[name](spark, job_dir)
    watermark_kwargs = {"lateness_s": args.lateness} if args.lateness else {}
    if name in _WATERMARKED_JOBS:
        return _WATERMARKED_JOBS[name](spark, job_dir, **watermark_kwargs)
    url = os.environ.get("ALERT_CHAT_URL")
    chat_id = os.environ.get("ALERT_CHAT_ID")
    destination = Outlet(
        ChatReceiver(url, chat_id) if url and chat_id else None, args.echo
    )
    alert_settings = AlertSettings.load(args.alert_settings)
    burst_settings = replace(
        BurstSettings.load(args.burst_settings), **watermark_kwargs
    )
    if name == "bursts":
        return bursts.BurstJob(spark, job_dir, burst_settings, destination)
    if name == "event-time-bursts":
        return bursts.EventTimeBurstJob(spark, job_dir, burst_settings, destination)
    if name == "band-breaches":
        indicators = latest_indicators(
            priced_bars(Warehouse(spark, args.warehouse).bars.read())
        )
        return price_alerts.BandBreachJob(
            spark, job_dir, indicators, alert_settings, destination
        )
    rules = read_rule_file(spark, args.rules)
    if name == "confirmed-bursts":
        return bursts.ConfirmedBurstJob(
            spark, job_dir, rules, burst_settings, alert_settings, destination
        )
    if name == "watch-alerts":
        return price_alerts.WatchListJob(
            spark, job_dir, rules, alert_settings, destination
        )
    return price_alerts.PriceAlertJob(
        spark, job_dir, rules, alert_settings, destination
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="quoteloom", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=lambda text: text.partition("=")[::2],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *option_groups: Callable
    ) -> ArgumentParser:
        options = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        options.set_defaults(run=handler)
        for add_group in option_groups:
            add_group(options)
        return options

    add_command(
        "ingest",
        _run_ingest,
        _add_raw_options,
        _add_warehouse_option,
        _add_date_option,
        _add_settings_option,
    )
    add_command("backfill", _run_backfill, _add_raw_options, _add_warehouse_option)
    options = add_command(
        "catch-up", _run_catch_up, _add_raw_options, _add_warehouse_option
    )
    options.add_argument(
        "--run-id", default=str(utc_now().date()), help="label in the ledger"
    )
    add_command(
        "rerun-late", _reprocess_late_snapshots, _add_raw_options, _add_warehouse_option
    )
    add_command("compact", _compact_snapshots, _add_raw_options, _add_warehouse_option)
    add_command("merge-bars", _merge_bars, _add_warehouse_option).add_argument(
        "table", metavar="TABLE"
    )
    add_command("quarantine", _quarantine_invalid_bars, _add_warehouse_option)
    add_command(
        "technical",
        _update_technical_indicators,
        _add_warehouse_option,
        _add_date_option,
        _add_recompute_option,
    )
    add_command("indicator-state", _update_indicator_state, _add_warehouse_option)
    options = add_command(
        "digest", _digest, _add_warehouse_option, _add_date_option, _add_settings_option
    )
    options.add_argument(
        "--all-days", action="store_true", help="rebuild every day that has bars"
    )
    options = add_command(
        "screener",
        _run_screener,
        _add_warehouse_option,
        _add_date_option,
        _add_settings_option,
    )
    options.add_argument(
        "--sheets", required=True, help="table of downloaded ratio sheets"
    )
    eod_option_groups = (
        _add_raw_options,
        _add_warehouse_option,
        _add_date_option,
        _add_settings_option,
        _add_recompute_option,
    )
    options = add_command("end-of-day", _run_end_of_day, *eod_option_groups)
    options.add_argument(
        "--jobs", nargs="+", choices=end_of_day.JOBS, default=end_of_day.JOBS
    )
    add_command(
        "stream",
        _run_stream,
        _add_warehouse_option,
        _add_stream_options,
        _add_trigger_options,
    )
    options = add_command(
        "follow-bars",
        _stream_bar_indicators,
        _add_warehouse_option,
        _add_trigger_options,
    )
    options.add_argument("folder", metavar="FOLDER")
    add_command("check-rules", _check_rules).add_argument(
        "files", nargs="+", metavar="FILE"
    )
    options = add_command("query", _run_query)
    options.add_argument("name", choices=all_queries(), metavar="NAME")
    options.add_argument("--data", required=True, help="folder of input tables")
    options.add_argument(
        "--output", help="new folder for the result (default: show some rows)"
    )
    subparsers.add_parser("list", help="List the queries.")
    return parser


def _add_warehouse_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--warehouse", required=True, help="root folder of the output tables"
    )


def _add_date_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--date", type=date.fromisoformat, help="YYYY-MM-DD (default: today, UTC)"
    )


def _add_settings_option(options: ArgumentParser) -> None:
    options.add_argument("--settings", help="JSON file with the job's settings")


def _add_recompute_option(options: ArgumentParser) -> None:
    options.add_argument(
        "--full-recompute", action="store_true", help="ignore the checkpoint"
    )


def _add_raw_options(options: ArgumentParser) -> None:
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--raw", help="root of the raw snapshot folders")
    source.add_argument("--snapshots", help="snapshot table with a folder_date column")
    options.add_argument("--format", default="parquet", help="format of the raw files")
    options.add_argument(
        "--zoned-times", action="store_true", help="raw times are instants"
    )


def _add_trigger_options(options: ArgumentParser) -> None:
    options.add_argument(
        "--every", default="5 seconds", help="interval between micro-batches"
    )
    options.add_argument(
        "--once", action="store_true", help="process what is waiting, then stop"
    )


def _add_stream_options(options: ArgumentParser) -> None:
    names = [*_ALERT_JOBS, *_TABLE_JOBS, *_WATERMARKED_JOBS]
    options.add_argument(
        "jobs", nargs="+", choices=names, metavar="JOB", help=", ".join(names)
    )
    source = options.add_mutually_exclusive_group(required=True)
    source.add_argument("--brokers", help="Kafka bootstrap servers")
    source.add_argument("--follow", help="folder into which message files are dropped")
    source.add_argument("--replay", help="archived message table; the jobs end with it")
    options.add_argument(
        "--topics", nargs="+", default=feed.TOPICS, help="Kafka topics"
    )
    options.add_argument(
        "--wall-clock", action="store_true", help="time by this machine's clock"
    )
    options.add_argument(
        "--lateness", type=int, help="seconds that windows wait for messages"
    )
    options.add_argument("--rules", help="JSON list of alert rules")
    options.add_argument(
        "--alert-settings", help="JSON file with the price alerts' settings"
    )
    options.add_argument("--burst-settings", help="JSON file with the burst settings")
    options.add_argument("--echo", action="store_true", help="print every alert")
