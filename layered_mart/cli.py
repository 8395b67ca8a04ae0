"""The command line: load a warehouse, look after it, and run the ready-made jobs."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from layered_mart.jobs.catalog import discover_jobs
from layered_mart.plans.full_load import (
    LoadRules,
    build_correction_rules,
    load_csv_lines,
    load_mart,
    reset_watermarks,
)
from layered_mart.plans.logs import FAILED
from layered_mart.plans.maintenance import compact, find_unreferenced_folders
from layered_mart.plans.mart_facts import backfill_quarters, repair_mart_facts
from layered_mart.plans.recent import refresh_recent_facts
from layered_mart.plans.warehouse import Run, Warehouse
from layered_mart.quality.runs import get_latest_entries
from layered_mart.quality.warehouse import summarise_quarantine, run_quality_checks
from layered_mart.schemas import LAYOUTS
from layered_mart.session import build_session
from layered_mart.sources.csv_files import read_lines, read_sales
from layered_mart.sources.feeds import FEEDS, Feed
from layered_mart.streaming.streams import process_available, read_csv_stream

# A command returns true if it found something wrong.
Command = Callable[[SparkSession, argparse.Namespace], bool | None]


def load(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Carry CSV files through all layers. The exit code is 1 if a file was refused or a step failed."""
    warehouse = Warehouse(spark, options.warehouse)
    failures = []
    rules = (
        _get_load_rules(options).strictly()
        if options.strict
        else _get_load_rules(options)
    )
    rules, paths = (
        rules.within_limits() if options.text_limits else rules
    ), _get_feed_paths(options)
    if not paths:
        raise SystemExit(
            "name the files of at least one feed, with --local or --global"
        )
    latest_load = warehouse.table("mart_fact").watermark()
    if options.run_time and latest_load and options.run_time < latest_load:
        raise SystemExit(
            f"facts loaded as of a time before {latest_load} would never reach the mart"
        )

    def load_lines(run: Run, lines: DataFrame) -> None:
        for table, rows in load_csv_lines(run, lines, rules).items():
            print(f"{table:<16}{rows:>16,}")
        failures.extend(_get_logged_failures(run))

    def load_new_files(run: Run, lines: DataFrame) -> None:
        # The load is safe to repeat by itself, so a repeated batch is loaded again rather than skipped.
        load_lines(replace(run, mark=None), lines)

    if options.new_files_only:
        process_available(warehouse, read_csv_stream(spark, paths), load_new_files)
    else:
        load_lines(warehouse.start_run(options.run_time), read_lines(spark, paths))
    for failure in failures:
        print(failure, file=sys.stderr)
    return bool(failures)


def _get_logged_failures(run: Run) -> Iterator[str]:
    """What went wrong without stopping the load."""
    if refused := run.recorded("csv_files").filter(f"status = '{FAILED}'").count():
        yield f"{refused:,} files were refused; the table csv_files has their first errors"
    for feed in FEEDS:
        state = run.warehouse.load_log.state(feed.clean_table)
        if state.status == FAILED:
            yield f"{state.table_name} was not loaded: {state.error_message}"


def status(spark: SparkSession, options: argparse.Namespace) -> None:
    """Show the watermarks, the latest outcome of every step, and what is in quarantine."""
    warehouse = Warehouse(spark, options.warehouse)
    _show(
        warehouse.load_log.current()
        .drop("table_version", "read_version")
        .orderBy("table_name")
    )
    _show(
        get_latest_entries(warehouse.run_log.read(), count=1)
        .drop("recency")
        .orderBy("log_id", ascending=False)
    )
    _show(summarise_quarantine(warehouse).orderBy("table_name", "reason"))


def check(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Check constraints, product history and the mart against the core. The exit code is 1 if anything is found."""
    findings = run_quality_checks(
        Warehouse(spark, options.warehouse), _get_load_rules(options).facts.key
    )
    counts = {name: rows.count() for name, rows in findings.items()}
    for name, count in counts.items():
        print(f"{name}: {count:,}")
        if count:
            _show(findings[name], limit=10)
    return any(counts.values())


def sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a Spark SQL query over the warehouse's tables and logs, and over CSV files as local_files or global_files."""
    Warehouse(spark, options.warehouse).create_views()
    for feed, path in _get_feed_paths(options).items():
        read_sales(spark, feed, path).createOrReplaceTempView(f"{feed.name}_files")
    _write_or_show(spark.sql(options.query), options.output)


def backfill(spark: SparkSession, options: argparse.Namespace) -> None:
    """Rebuild whole quarters of the mart facts from the core."""
    run = Warehouse(spark, options.warehouse).start_run()
    rules = _get_load_rules(options)
    load_mart(run, rules)
    core_facts = run.table("core_fact").read_dated(options.first, options.last)
    print(
        f"rebuilt {backfill_quarters(run, core_facts, options.first, options.last):,} facts"
    )
    refresh_recent_facts(run, "mart", rules.mart.key)


def repair(spark: SparkSession, options: argparse.Namespace) -> None:
    """Put every difference between the mart's facts and the core's right."""
    run = Warehouse(spark, options.warehouse).start_run()
    rules = _get_load_rules(options)
    load_mart(run, rules)
    print(
        f"repaired {repair_mart_facts(run, run.table('core_fact').read(), rules.facts.key):,} facts"
    )
    refresh_recent_facts(run, "mart", rules.mart.key)


def reset(spark: SparkSession, options: argparse.Namespace) -> None:
    """Set a feed's logged watermarks back, so that the next load also takes what came too late."""
    feed = next(feed for feed in FEEDS if feed.name == options.feed)
    reset_watermarks(Warehouse(spark, options.warehouse), feed)


def tidy(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact scattered tables, and list the folders that no table uses any more."""
    run = Warehouse(spark, options.warehouse).start_run()
    for name in LAYOUTS:
        compact(run, name)
        for folder in find_unreferenced_folders(run.table(name)):
            print(folder)


def job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a ready-made job over a folder of Parquet tables."""
    _write_or_show(
        discover_jobs()[options.name](spark, options.data_dir), options.output
    )


def _get_load_rules(options: argparse.Namespace) -> LoadRules:
    return build_correction_rules() if options.corrections else LoadRules()


def _get_feed_paths(options: argparse.Namespace) -> dict[Feed, str]:
    return {feed: path for feed in FEEDS if (path := getattr(options, feed.name))}


def _show(rows: DataFrame, limit: int = 100) -> None:
    rows.show(limit, truncate=80)


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        _show(rows)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="layered-mart", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        options.set_defaults(command=command)
        if command is not job:
            options.add_argument("warehouse", help="the warehouse's folder")
        if command in (load, check, backfill, repair):
            options.add_argument(
                "--corrections",
                action="store_true",
                help="the warehouse takes every late and amended order, and keeps one fact per order",
            )
        for feed in FEEDS if command in (load, sql) else ():
            options.add_argument(
                f"--{feed.name}",
                metavar="PATH",
                help=f"file, folder or pattern of {feed.name} sales",
            )
        if command in (sql, job):
            options.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
        return options

    options = add(load)
    options.add_argument(
        "--text-limits",
        action="store_true",
        help="quarantine orders with too long a text",
    )
    options.add_argument(
        "--strict",
        action="store_true",
        help="refuse faulty files and deliveries as a whole",
    )
    timing = options.add_mutually_exclusive_group()
    timing.add_argument(
        "--run-time",
        type=datetime.fromisoformat,
        help="load as of this time instead of now",
    )
    timing.add_argument(
        "--new-files-only",
        action="store_true",
        help="skip files that such a load has seen before",
    )
    for command in (status, check, repair, tidy):
        add(command)
    add(sql).add_argument("query")
    add(reset).add_argument("feed", choices=[feed.name for feed in FEEDS])
    options = add(backfill)
    options.add_argument(
        "first", type=date.fromisoformat, help="first day of the first quarter"
    )
    options.add_argument(
        "last", type=date.fromisoformat, help="last day of the last quarter"
    )
    options = add(job)
    options.add_argument(
        "name",
        choices=sorted(discover_jobs()),
        metavar="name",
        help="one of %(choices)s",
    )
    options.add_argument(
        "data_dir", help="a folder of <table>.parquet files or folders"
    )
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(arguments)
    return 1 if options.command(spark or build_session(), options) else 0
