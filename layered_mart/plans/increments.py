"""Incremental loads for the source and clean layers (one row per order), driven by an order-date watermark.

Each load writes its table before saving the watermark. If it is interrupted in between, the next
run reprocesses the same rows, which is safe because the upsert is idempotent.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, expr, lit

from layered_mart.functions.dates import subtract_days
from layered_mart.functions.values import (
    all_not_null,
    first_null_reason,
    row_count,
    sql_literal,
)
from layered_mart.operators.sieve import KeyBloomFilter
from layered_mart.operators.skew import has_small_inputs
from layered_mart.plans.logs import SUCCESS, LoadState
from layered_mart.plans.upsert import (
    UpsertBatch,
    read_changes_since,
    upsert_batch,
    upsert_into,
)
from layered_mart.plans.warehouse import LoadError, Run, format_error
from layered_mart.schemas import LOW_DATE, REQUIRED_IDS, SOURCE_SYSTEM
from layered_mart.session import run_concurrently
from layered_mart.sources.feeds import (
    FEEDS,
    GLOBAL,
    LOCAL,
    ORDER_KEY_COLUMNS,
    Feed,
    to_source_schema,
    get_latest_orders,
    find_overlong_columns,
)
from layered_mart.storage.scratch import ScratchSpace
from layered_mart.storage.table import Table

ORDER_KEY = ("order_src_id",)
AMENDABLE = ("order_dt", "revenue", "product_cost", "profit")
TOO_EARLY = f"dated {LOW_DATE} or before"
TOO_LONG = "too long: "
# If less than this fraction of a delivery's orders is in the load window, staging their lines is cheaper than a rescan.
FEW_DUE = 0.2


@dataclass(frozen=True)
class SourceRules:
    """Rules for loading a delivery into the source layer.

    watermark_from: read the watermark from the load log or from the table's latest order date.
    lookback_days: how many days before the watermark to accept late-arriving rows; None accepts all.
    overwrite: the columns that a later line updates on an existing order; None updates all.
    strict: reject the entire delivery on a missing or conflicting key, instead of quarantining or deduplicating.
    arrival: the ordering columns that determine an order's latest line.
    """

    watermark_from: Literal["log", "table"] = "log"
    lookback_days: int | None = 0
    overwrite: Sequence[str] | None = AMENDABLE
    strict: bool = False
    arrival: Sequence[str] = ("line_id",)


@dataclass(frozen=True)
class CleanRules:
    """Rules for loading source orders into the clean layer.

    lookback_days: 1 includes the watermark date itself; larger values include earlier dates.
        None reads all source inserts and updates since the last load, regardless of the watermark.
    overwrite: the columns to update on existing orders; include amounts to propagate corrections.
    text_limits: reject orders that exceed the core's text length limits.
    strict: reject the entire increment if an order lacks a required id or violates ``text_limits``.
    """

    lookback_days: int | None = 0
    overwrite: Sequence[str] = ("order_dt",)
    text_limits: bool = False
    strict: bool = False


def source_rules(**changes) -> dict[Feed, SourceRules]:
    """Return the default source rules for both feeds, with ``changes`` applied to each."""
    defaults = {LOCAL: SourceRules(), GLOBAL: SourceRules(watermark_from="table")}
    return {feed: replace(rules, **changes) for feed, rules in defaults.items()}


def load_source(
    run: Run, feed: Feed, delivery: DataFrame, rules: SourceRules | None = None
) -> LoadState:
    """Upsert a delivery's orders dated on or after the watermark into the feed's source table.

    The watermark date is reprocessed because a delivery may end partway through a day.
    Lines without an order id or date are quarantined. Failures are logged and re-raised.
    """
    merge = partial(_merge_delivery, run, feed, delivery, rules or source_rules()[feed])
    return _run_logged_load(run, feed.source_table, merge)


def load_sources(
    run: Run,
    deliveries: Mapping[Feed, DataFrame],
    rules: Mapping[Feed, SourceRules] | None = None,
) -> list[LoadState]:
    """Load the local and then the international delivery, skipping any that are not provided."""
    rules = rules or source_rules()
    return [
        load_source(run, feed, deliveries[feed], rules[feed])
        for feed in FEEDS
        if feed in deliveries
    ]


def load_clean(run: Run, feed: Feed, rules: CleanRules = CleanRules()) -> LoadState:
    """Upsert source orders dated after the clean watermark into the clean table, adding lineage columns.

    Invalid orders are quarantined. In strict mode, a validation failure is logged and returned rather than
    raised, so the other feed and downstream layers can continue; the watermark does not advance, and the
    next run retries the same orders. Any other failure is logged and re-raised.
    """
    try:
        return _run_logged_load(
            run, feed.clean_table, partial(_merge_source_orders, run, feed, rules)
        )
    except LoadError:
        return run.warehouse.load_log.state(feed.clean_table)


def _orders_after(table: Table, watermark: date, lookback_days: int) -> DataFrame:
    """Read orders dated strictly after the watermark minus the lookback, excluding dates on or before 1900-01-01."""
    cutoff_date = max(subtract_days(watermark, lookback_days), LOW_DATE)
    if (table.watermark() or LOW_DATE) <= cutoff_date:
        return table.read(partitions=())
    return table.read(since=cutoff_date).filter(
        f"order_dt > {sql_literal(cutoff_date)}"
    )


class _LoadOutcome(NamedTuple):
    counts: Counter[str]
    rejected_rows: int
    skipped_rows: int = 0
    read_version: int = 0


class _PrefilteredLines(NamedTuple):
    """Lines to merge or quarantine, a Bloom filter of duplicate or existing keys, and the delivery's order count."""

    lines: DataFrame
    contested: KeyBloomFilter
    orders: int


def _merge_delivery(
    run: Run, feed: Feed, delivery: DataFrame, rules: SourceRules, before: LoadState
) -> _LoadOutcome:
    table, lines = run.table(feed.source_table), to_source_schema(feed, delivery)
    watermark = (
        table.watermark() if rules.watermark_from == "table" else before.watermark
    )
    is_unbounded = watermark is None or rules.lookback_days is None
    start_date = None if is_unbounded else subtract_days(watermark, rules.lookback_days)
    date_filter = (
        f"order_dt >= {sql_literal(start_date)}"
        if start_date
        else "order_dt IS NOT NULL"
    )
    if rules.strict:
        _validate_merge_keys(
            delivery.filter(date_filter).selectExpr(*feed.file_columns)
        )
    # Strict mode only validates lines in the load window, so they take precedence over later lines outside it.
    order_by = ("is_due", *rules.arrival) if rules.strict else rules.arrival
    lines = lines.withColumn("is_due", expr(date_filter))
    # Rows that pass the watermark filter span only a few quarterly partitions.
    upsert = partial(
        upsert_batch,
        overwrite=_get_update_columns(table, rules.overwrite),
        clustered=not is_unbounded,
    )

    def merge_all(scratch: ScratchSpace) -> tuple[Counter[str], int]:
        orders = get_latest_orders(lines, order_by, scratch).withColumn(
            "insert_dt", run.stamp
        )
        if is_unbounded and table.is_empty():
            return table.append(orders), 0
        batch = UpsertBatch.stage(scratch, orders, ORDER_KEY, date_filter)
        return upsert(scratch, table, batch), batch.left_out

    def merge_prefiltered(
        scratch: ScratchSpace, prefiltered: _PrefilteredLines
    ) -> tuple[Counter[str], int]:
        orders = get_latest_orders(
            prefiltered.contested.passing(prefiltered.lines), order_by
        ).withColumn("insert_dt", run.stamp)
        batch = UpsertBatch.stage(scratch, orders, ORDER_KEY, date_filter)
        eligible_lines = (
            prefiltered.lines.filter(date_filter)
            .filter(all_not_null(ORDER_KEY))
            .withColumn("insert_dt", run.stamp)
        )
        counts = upsert(
            scratch,
            table,
            batch,
            known=prefiltered.contested,
            new=prefiltered.contested.others(eligible_lines),
        )
        return counts, prefiltered.orders - counts.total()

    with ScratchSpace(run.spark) as scratch:
        # Without a lookback, most orders in the load window are new and can be written directly without a shuffle.
        if is_unbounded or rules.lookback_days or has_small_inputs(lines):
            merge, pending_lines = partial(merge_all, scratch), lines
        else:
            prefiltered = _prefilter_lines(scratch, lines, table)
            merge, pending_lines = (
                partial(merge_prefiltered, scratch, prefiltered),
                prefiltered.lines,
            )
        checked_lines = pending_lines.withColumn(
            "reason", first_null_reason(ORDER_KEY_COLUMNS)
        )
        (counts, skipped), rejected = run_concurrently(
            run.spark, merge, partial(run.quarantine, feed.source_table, checked_lines)
        )
    return _LoadOutcome(counts, rejected, skipped)


def _prefilter_lines(
    scratch: ScratchSpace, lines: DataFrame, table: Table
) -> _PrefilteredLines:
    """Use only ids and dates to find orders in the load window (``is_due``) that are duplicated or already loaded."""
    has_key = all_not_null(ORDER_KEY_COLUMNS)
    eligible_id = expr("IF(is_due, order_src_id, NULL)")
    orders = (
        lines.filter(has_key)
        .groupBy(*ORDER_KEY)
        .agg(row_count().alias("lines"), F.max("is_due").alias("is_due"))
    )
    metrics = {
        "lowest": F.min(eligible_id),
        "highest": F.max(eligible_id),
        "due": count(eligible_id),
    }
    staged = scratch.stage(orders, only="is_due AND lines > 1", **metrics)
    duplicate_keys = staged.rows.select(*ORDER_KEY)
    if staged.figures["due"] < FEW_DUE * staged.count:
        # Also keep an eligible order's lines dated before the load window, as one may be its latest arrival.
        required_lines = KeyBloomFilter.of_keys(
            scratch, lines, duplicate_keys
        ).passing_or(lines, col("is_due") | ~has_key)
        lines = scratch.stage(required_lines, compact=True).rows
    existing = table.read().filter(
        col("order_src_id").between(staged.figures["lowest"], staged.figures["highest"])
    )
    duplicate_filter = KeyBloomFilter.of_shared(
        scratch,
        lines.filter("is_due"),
        existing.select(*ORDER_KEY).union(duplicate_keys),
        ORDER_KEY,
    )
    return _PrefilteredLines(lines, duplicate_filter, staged.count)


def _get_update_columns(
    table: Table, requested_columns: Sequence[str] | None
) -> list[str]:
    updatable_columns = [
        name for name in table.columns if name not in (*ORDER_KEY, "insert_dt")
    ]
    return [
        name
        for name in updatable_columns
        if requested_columns is None or name in requested_columns
    ]


def _validate_merge_keys(df: DataFrame) -> None:
    distinct_counts = df.distinct().groupBy(*ORDER_KEY).count()
    null_key_count, conflict_count = distinct_counts.selectExpr(
        "coalesce(sum(count) FILTER (WHERE order_src_id IS NULL), 0)",
        "coalesce(sum(count) FILTER (WHERE order_src_id IS NOT NULL AND count > 1), 0)",
    ).first()
    if null_key_count or conflict_count:
        message = f"{null_key_count} rows lack an order id and {conflict_count} rows conflict with another of their order"
        raise LoadError(message, null_key_count + conflict_count)


def _merge_source_orders(
    run: Run, feed: Feed, rules: CleanRules, before: LoadState
) -> _LoadOutcome:
    source = run.table(feed.source_table)
    target = run.table(feed.clean_table)
    if rules.lookback_days is None:
        pending_orders = read_changes_since(source, before.read_version).filter(
            f"order_dt > {sql_literal(LOW_DATE)}"
        )
    else:
        pending_orders = _orders_after(
            source, before.last_order_date, rules.lookback_days
        )
    pending_orders = pending_orders.withColumn(
        "reason", _build_quarantine_reason(feed, rules)
    )
    if rules.strict and (
        invalid_count := pending_orders.filter("reason IS NOT NULL").count()
    ):
        message_suffix = " or have too long a text" if rules.text_limits else ""
        raise LoadError(
            f"{invalid_count} orders lack a product, buyer or branch id{message_suffix}",
            invalid_count,
        )
    lineage = {
        "source_system": lit(SOURCE_SYSTEM),
        "source_entity": lit(feed.entity),
        "insert_dt": run.stamp,
    }
    valid_orders = pending_orders.filter("reason IS NULL").withColumns(lineage)
    counts, rejected = run_concurrently(
        run.spark,
        lambda: upsert_into(
            target,
            valid_orders,
            ORDER_KEY,
            _get_update_columns(target, rules.overwrite),
            clustered=True,
            stored=True,
        ),
        lambda: run.quarantine(
            feed.clean_table,
            pending_orders.unionByName(_find_new_pre_watermark_orders(run, feed)),
        ),
    )
    return _LoadOutcome(counts, rejected, read_version=source.version)


def _build_quarantine_reason(feed: Feed, rules: CleanRules) -> Column:
    missing_reason = first_null_reason(REQUIRED_IDS)
    return (
        coalesce(missing_reason, concat(lit(TOO_LONG), find_overlong_columns(feed)))
        if rules.text_limits
        else missing_reason
    )


def _find_new_pre_watermark_orders(run: Run, feed: Feed) -> DataFrame:
    """Return source orders dated on or before the initial watermark and not yet quarantined for that reason."""
    source = run.table(feed.source_table)
    quarantined = run.table(f"rejected_{feed.clean_table}").read()
    early_orders = source.read_dated(last=LOW_DATE).select(
        *source.columns, lit(TOO_EARLY).alias("reason")
    )
    return early_orders.join(quarantined, [*ORDER_KEY_COLUMNS, "reason"], "left_anti")


def _run_logged_load(
    run: Run, table_name: str, load_fn: Callable[[LoadState], _LoadOutcome]
) -> LoadState:
    """Run a load from the table's logged state and log the new state on both success and failure."""
    log = run.warehouse.load_log
    table = run.table(table_name)
    before = log.state(table_name)
    with run.step(f"load_{table_name}") as step:
        try:
            existing_count = (
                before.table_rows
                if before.table_version == table.version
                else table.read().count()
            )
            counts, rejected, skipped, read_version = load_fn(before)
        except Exception as error:
            log.save(
                before.failed(
                    run.time, format_error(error), getattr(error, "bad_rows", 0)
                )
            )
            raise
        after = LoadState(
            table_name,
            SUCCESS,
            # A backdated order must not move the logged watermark backwards.
            last_order_date=max(
                filter(None, (before.watermark, table.watermark())), default=LOW_DATE
            ),
            run_time=run.time,
            inserted_rows=counts["inserted"],
            updated_rows=counts["updated"] + counts["unchanged"],
            skipped_rows=skipped,
            rejected_rows=rejected,
            table_rows=existing_count + counts["inserted"],
            table_version=table.version,
            read_version=read_version,
        )
        step.rows = after.loaded_rows
        step.details.update(
            updated=after.updated_rows, skipped=skipped, rejected=rejected
        )
        return log.save(after)
