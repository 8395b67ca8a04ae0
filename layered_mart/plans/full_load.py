"""End-to-end load orchestration across the source, clean, core and mart layers.

Each step reads persisted state and commits one change. If a load is interrupted at any point, retrying
the same function with the same delivery completes it without losing or duplicating rows.
Landed and quarantined rows are stored per run, so retry with the same run time to avoid duplicating them.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from layered_mart.functions.dates import start_of_day
from layered_mart.operators.lookup import join_lookup
from layered_mart.plans.core_dimensions import (
    load_branches,
    load_buyers,
    load_days,
    load_places,
    load_suppliers,
    extract_dimension_members,
)
from layered_mart.plans.core_facts import FactRules, load_core_facts
from layered_mart.plans.increments import (
    CleanRules,
    SourceRules,
    load_clean,
    load_source,
    source_rules,
)
from layered_mart.plans.landing import land_lines, land_valid_files
from layered_mart.plans.logs import FULL_LOAD, SUCCESS, LoadState
from layered_mart.plans.mart_dimensions import load_mart_dimensions
from layered_mart.plans.mart_facts import MartRules, load_mart_facts
from layered_mart.plans.products import PRODUCT_NATURAL_KEY, load_latest_products
from layered_mart.plans.quarters import record_quarters
from layered_mart.plans.recent import refresh_recent_facts
from layered_mart.plans.repairs import apply_corrections
from layered_mart.plans.upsert import read_changes_since
from layered_mart.plans.warehouse import Run, Warehouse
from layered_mart.schemas import FACT_KEY, MEASURE_COLUMNS, sales_columns
from layered_mart.session import run_concurrently
from layered_mart.sources.csv_files import select_feed_rows
from layered_mart.sources.feeds import (
    FEEDS,
    Feed,
    iter_daily_deliveries,
    dimension_input,
)
from layered_mart.storage.scratch import ScratchSpace
from layered_mart.storage.table import Table


@dataclass(frozen=True)
class LoadRules:
    """Rules for every layer of a load.

    whole_files: reject an entire CSV file if any line is malformed, rather than only that line.
    correct_facts: update existing core facts with corrected order dates and amounts; otherwise they never change.
    """

    whole_files: bool = False
    source: Mapping[Feed, SourceRules] = field(default_factory=source_rules)
    clean: CleanRules = CleanRules()
    facts: FactRules = field(default_factory=FactRules)
    correct_facts: bool = False
    mart: MartRules = MartRules()

    def with_source(self, **overrides) -> LoadRules:
        """Return a copy with ``overrides`` applied to every feed's source rules."""
        return replace(
            self,
            source={
                feed: replace(rules, **overrides) for feed, rules in self.source.items()
            },
        )

    def within_limits(self) -> LoadRules:
        """Return a copy that quarantines orders exceeding the core's text length limits before the clean layer."""
        return replace(self, clean=replace(self.clean, text_limits=True))

    def strictly(self) -> LoadRules:
        """Return a copy that enforces text length limits and rejects an invalid file or increment in its entirety."""
        clean = replace(self.clean, strict=True)
        facts = replace(self.facts, strict=True)
        return replace(
            self.with_source(strict=True), whole_files=True, clean=clean, facts=facts
        ).within_limits()


def build_correction_rules() -> LoadRules:
    """Build rules that propagate late-arriving, amended and redated orders to the mart, with one fact per order.

    Order-date watermarks are ignored, and a later line overwrites its order's values, so it can fill in a missing
    id. A fact takes the date and amounts of the latest complete line and keeps its other dimension keys.
    """
    feed_columns = sorted(
        {name for feed in FEEDS for name in sales_columns(*feed.stored_places)}
    )
    return LoadRules(
        source=source_rules(lookback_days=None, overwrite=feed_columns),
        clean=CleanRules(lookback_days=None, overwrite=feed_columns),
        facts=FactRules(key=("source_entity", *FACT_KEY)),
        correct_facts=True,
        mart=MartRules(
            key=("source_entity", "order_id"),
            refreshed=("order_dt", "time_id", *MEASURE_COLUMNS),
        ),
    )


def load_warehouse(
    run: Run, deliveries: Mapping[Feed, DataFrame], rules: LoadRules = LoadRules()
) -> dict[str, int]:
    """Load each feed's delivery through all layers and return the inserted row count per loaded table.

    With no deliveries, this propagates pending changes, such as edits to the clean tables.
    """

    def load_feed(feed: Feed) -> list[LoadState]:
        source_states = (
            [load_source(run, feed, deliveries[feed], rules.source[feed])]
            if feed in deliveries
            else []
        )
        return [*source_states, load_clean(run, feed, rules.clean)]

    with run.step(FULL_LOAD):
        states = run_concurrently(
            run.spark, *(partial(load_feed, feed) for feed in FEEDS)
        )
        core_counts = load_core(run, rules)
        refresh_recent = partial(refresh_recent_facts, run, "core", rules.facts.key)
        mart_counts, _ = run_concurrently(
            run.spark, partial(load_mart, run, rules), refresh_recent
        )
    return (
        {
            state.table_name: state.inserted_rows
            for feed_states in states
            for state in feed_states
        }
        | core_counts
        | mart_counts
    )


def load_core(run: Run, rules: LoadRules = LoadRules()) -> dict[str, int]:
    """Load the six core dimensions and then the facts from unprocessed clean orders.

    The load records the last processed version of each clean table and reads all rows written since,
    including in-place edits. Change detection does not depend on order dates or load times.
    """
    log = run.warehouse.load_log
    clean_tables = {feed: run.table(feed.clean_table) for feed in FEEDS}
    states = {feed: log.state(feed.core_watermark) for feed in FEEDS}
    if all(
        (state.status, state.read_version) == (SUCCESS, clean_tables[feed].version)
        for feed, state in states.items()
    ):
        return {}
    with ScratchSpace(run.spark) as scratch:
        orders = dimension_input(
            {
                feed: _read_changed_rows(
                    scratch, clean_tables[feed], states[feed].read_version
                )
                for feed in FEEDS
            }
        )
        earliest, sales = date.min, orders
        if any(state.read_version for state in states.values()):
            min_order_dates = dict(
                orders.groupBy("source_entity").agg(F.min("order_dt")).collect()
            )
            earliest = min(min_order_dates.values(), default=date.max)
            if any(
                min_order_dates.get(feed.entity, date.max) <= state.last_order_date
                for feed, state in states.items()
            ):
                sales = _with_later_sales(run, scratch, orders, earliest)
        inserted_counts = _load_core_dimensions(run, scratch, orders, sales)
        if rules.correct_facts:
            apply_corrections(run, orders)
        inserted_counts["core_fact"] = load_core_facts(
            run, orders, rules.facts, earliest
        )
    for feed, table in clean_tables.items():
        watermark = max(states[feed].last_order_date, table.watermark() or date.min)
        log.save(
            LoadState(
                feed.core_watermark,
                SUCCESS,
                watermark,
                run.time,
                read_version=table.version,
            )
        )
    return inserted_counts


def _read_changed_rows(
    scratch: ScratchSpace, table: Table, read_version: int
) -> DataFrame:
    """Read rows changed since ``read_version``, staging them to avoid rescanning a write of mostly unchanged rows."""
    changed_rows = read_changes_since(table, read_version)
    if table.version == read_version + 1 and table.last_write_mostly_kept():
        return scratch.stage(changed_rows, compact=True).rows
    return changed_rows


def _with_later_sales(
    run: Run, scratch: ScratchSpace, orders: DataFrame, earliest: date
) -> DataFrame:
    """Return all clean orders dated on or after ``earliest`` for the products in ``orders``.

    This prevents a late-arriving sale from being treated as a product's latest.
    """
    sales = dimension_input(
        {feed: run.table(feed.clean_table).read(since=earliest) for feed in FEEDS}
    )
    return join_lookup(
        sales,
        scratch.stage(orders.select(PRODUCT_NATURAL_KEY).distinct()).rows,
        [PRODUCT_NATURAL_KEY],
        "left_semi",
    )


def _load_core_dimensions(
    run: Run, scratch: ScratchSpace, orders: DataFrame, product_sales: DataFrame
) -> dict[str, int]:
    quarters = [
        quarter
        for feed in FEEDS
        for quarter in run.table(feed.clean_table).partitions()
    ]
    members = extract_dimension_members(scratch, orders)
    results = run_concurrently(
        run.spark,
        lambda: {
            "core_supplier": load_suppliers(run, members["supplier"]),
            "core_product": load_latest_products(
                run, product_sales, tie_break=("order_src_id", "source_entity")
            ),
        },
        lambda: {"core_geo": load_places(run, members["geo"])},
        lambda: {"core_buyer": load_buyers(run, orders)},
        lambda: {"core_branch": load_branches(run, members["branch"])},
        lambda: {"core_time": load_days(run, members["time"])},
        lambda: {"core_quarters": record_quarters(run, "core", quarters)},
    )
    return {name: count for result in results for name, count in result.items()}


def load_mart(run: Run, rules: LoadRules = LoadRules()) -> dict[str, int]:
    """Bring the mart's dimensions, facts and recent facts up to date with the core."""
    inserted_counts = load_mart_dimensions(run) | {
        "mart_fact": load_mart_facts(run, rules.mart)
    }
    # Always refresh, in case an earlier run was interrupted between its merge and the refresh.
    refresh_recent_facts(run, "mart", rules.mart.key)
    return inserted_counts


def load_csv_lines(
    run: Run, lines: DataFrame, rules: LoadRules = LoadRules()
) -> dict[str, int]:
    """Land raw CSV lines and load all layers, keeping each order's last line by file name and line number."""
    landed = (
        land_valid_files(run, lines) if rules.whole_files else land_lines(run, lines)
    )
    deliveries = {feed: select_feed_rows(feed, landed) for feed in FEEDS}
    return load_warehouse(
        run, deliveries, rules.with_source(arrival=("file_name", "line_no"))
    )


def replay_deliveries(
    warehouse: Warehouse,
    feeds: Mapping[Feed, DataFrame],
    rules: LoadRules = LoadRules(),
) -> None:
    """Replay archived lines with one end-to-end load per delivery date, run as of that date."""
    for delivery_date, deliveries in iter_daily_deliveries(feeds):
        load_warehouse(
            warehouse.start_run(start_of_day(delivery_date)), deliveries, rules
        )


def reset_watermarks(warehouse: Warehouse, feed: Feed) -> None:
    """Reset a feed's logged watermarks in all layers so the next load includes late-arriving orders.

    Table data is not modified. Source loads that derive their watermark from the table itself are unaffected.
    """
    for name in (feed.core_watermark, feed.clean_table, feed.source_table):
        warehouse.load_log.reset(name)
