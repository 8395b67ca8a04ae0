"""Incrementally load mart facts from the core, using load time as the watermark."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from layered_mart.functions.dates import start_of_day, quarter_start, collect_quarters
from layered_mart.functions.values import any_column_differs, literal, row_count
from layered_mart.operators.dedupe import latest_per_key
from layered_mart.operators.lookup import (
    Lookup,
    build_surrogate_key_lookup,
    join_lookup,
    join_lookups,
)
from layered_mart.operators.merge import upsert
from layered_mart.operators.sieve import KeyBloomFilter
from layered_mart.plans.logs import SUCCESS, LoadState
from layered_mart.plans.quarters import record_quarters
from layered_mart.plans.recent import refresh_recent_facts
from layered_mart.plans.upsert import UpsertBatch, OutdatedRows, read_changes_since
from layered_mart.plans.warehouse import Run
from layered_mart.quality.facts import preview_merge_by_quarter
from layered_mart.schemas import (
    DIMENSION_KEYS,
    FACT_KEY,
    LINEAGE_COLUMNS,
    LOW_DATE,
    MEASURE_COLUMNS,
)
from layered_mart.session import run_concurrently
from layered_mart.storage.scratch import ScratchSpace, StagedRows
from layered_mart.storage.table import Table, cluster_by_quarter

MART_FROM_CORE = "mart_from_core"


@dataclass(frozen=True)
class MartRules:
    """Configuration for merging core facts into the mart.

    key: the merge key used to match core facts to mart rows.
    refreshed: the columns updated from the core fact when any of them differs.
    """

    key: Sequence[str] = FACT_KEY
    refreshed: Sequence[str] = MEASURE_COLUMNS

    @property
    def compared(self) -> list[str]:
        """The mart columns needed for change detection."""
        return list(dict.fromkeys(("fact_id", "order_dt", *self.key, *self.refreshed)))


def load_mart_facts(run: Run, rules: MartRules = MartRules()) -> int:
    """Merge ``core_fact`` into the mart, reading only the folders written since the last merge.

    The load log tracks the last processed core version. Filtering on load time alone would make
    every merge reprocess the entire previous load.
    """
    core = run.table("core_fact")
    log = run.warehouse.load_log
    merged_version = log.state(MART_FROM_CORE).read_version
    facts = (
        read_changes_since(core, merged_version)
        if merged_version
        else core.read(since=_get_last_load_time(run.table("mart_fact")))
    )
    merged_count = merge_core_facts(run, facts, rules, clustered=True)
    log.save(
        LoadState(MART_FROM_CORE, SUCCESS, run_time=run.time, read_version=core.version)
    )
    return merged_count


def merge_core_facts(
    run: Run,
    core_facts: DataFrame,
    rules: MartRules = MartRules(),
    clustered: bool = False,
) -> int:
    """Upsert core facts loaded at or after the mart's watermark; return the number of rows inserted or updated.

    Only quarters with changed rows are rewritten. New facts whose date or product is missing from the
    mart are quarantined. The mart's recent facts are refreshed if anything changed. Set ``clustered``
    when the core facts are stored by quarter, so new rows can be written without a shuffle.
    """
    mart = run.table("mart_fact")
    candidates = core_facts.filter(
        col("insert_dt") >= literal(_get_last_load_time(mart))
    )

    def recluster(df: DataFrame) -> DataFrame:
        return cluster_by_quarter(df) if clustered and not mart.is_empty() else df

    with run.step("load_mart_fact") as step:
        metrics = {
            "quarters": collect_quarters(),
            "first_day": F.min("order_dt"),
            "unusable": count("reason"),
        }
        orphans = _stage_orphan_facts(run, step.scratch, candidates, **metrics)
        quarters, min_order_date, orphan_count = (
            orphans.figures[name] for name in metrics
        )
        if "order_dt" in rules.key or mart.is_empty():
            existing = mart.read(quarters).filter(
                col("order_dt") >= literal(min_order_date)
            )
            bloom = KeyBloomFilter.of_shared(
                step.scratch, candidates, existing, rules.key
            )
            existing = bloom.passing(existing)
        else:
            existing = _stage_matching_mart_rows(step.scratch, mart, candidates, rules)
            bloom = KeyBloomFilter.of_keys(
                step.scratch, candidates, existing.select(*rules.key)
            )
        existing_keys = existing.selectExpr(*rules.key).distinct()
        possible_matches = bloom.passing(candidates)
        new_facts = bloom.route(
            candidates,
            lambda facts: recluster(
                join_lookup(facts, existing_keys, rules.key, "left_anti")
            ),
        )
        reasons = orphans.rows.drop("order_dt")
        new_facts = new_facts.join(
            reasons if orphan_count else reasons.limit(0), "transaction_id", "left"
        )
        # Quarantine first, because the merge advances the watermark past the rejected rows.
        outdated, rejected_count, _ = run_concurrently(
            run.spark,
            lambda: OutdatedRows.stage(
                step.scratch,
                mart,
                ["fact_id"],
                _find_changed_rows(existing, possible_matches, rules),
            ),
            lambda: run.quarantine("mart_fact", new_facts) if orphan_count else 0,
            lambda: record_quarters(run, "mart", [*quarters, *mart.partitions()]),
        )
        updates = {name: col(f"core_{name}") for name in rules.refreshed} | {
            "insert_dt": run.stamp
        }
        inserted = mart.with_defaults(
            _to_mart_facts(run, new_facts.filter("reason IS NULL"))
        )
        updated = mart.with_defaults(
            recluster(outdated.rows().withColumns(updates)), action="updated"
        )
        # An empty mart needs no comparison, so rows stay clustered as read from the core's quarterly files.
        counts = outdated.replace(
            inserted.union(updated), clustered=clustered or mart.is_empty()
        )
        step.rows = counts["inserted"] + counts["updated"]
        step.details.update(
            updated=counts["updated"],
            rejected=rejected_count,
            rewritten_quarters=len(outdated.partitions),
        )
    if step.rows:
        refresh_recent_facts(run, "mart", rules.key)
    return step.rows


def _get_last_load_time(mart: Table) -> datetime:
    return mart.watermark() or start_of_day(LOW_DATE)


def _build_date_lookup(run: Run) -> Lookup:
    dates = run.table("mart_time").read().withColumnRenamed("order_date", "order_dt")
    return build_surrogate_key_lookup(dates, ["order_dt"], "time_id")


def _stage_matching_mart_rows(
    scratch: ScratchSpace, mart: Table, candidates: DataFrame, rules: MartRules
) -> DataFrame:
    """Stage the mart rows that match a candidate's key, excluding all others from the merge."""
    keys = UpsertBatch.stage(
        scratch, candidates.selectExpr(*rules.key).distinct(), rules.key
    )
    existing = keys.candidates_in(mart).select(*rules.compared)
    bloom = KeyBloomFilter.of_shared(scratch, keys.rows, existing, rules.key)
    return scratch.stage(
        join_lookup(
            bloom.passing(existing), bloom.passing(keys.rows), rules.key, "left_semi"
        )
    ).rows


def _join_dimensions(
    run: Run, facts: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Add the order date's key as ``day_id``, ``has_product``, and a rejection ``reason`` if either lookup fails."""
    dates = Lookup(
        _build_date_lookup(run).table.withColumnRenamed("time_id", "day_id"),
        ["order_dt"],
    )
    products = Lookup(
        run.table("mart_product")
        .read()
        .selectExpr("product_id", "true AS has_product"),
        ["product_id"],
    )
    reason = "CASE WHEN day_id IS NULL THEN 'unknown order_dt' WHEN has_product IS NULL THEN 'unknown product_id' END"
    return join_lookups(facts, [dates, products], origin=origin).withColumn(
        "reason", expr(reason)
    )


def _stage_orphan_facts(
    run: Run, scratch: ScratchSpace, facts: DataFrame, **metrics: Column
) -> StagedRows:
    """Stage core facts whose date or product is missing from the mart, with the rejection reason.

    ``metrics`` are computed over all input facts. Only three columns are joined to the dimensions.
    """
    validated = _join_dimensions(
        run, facts.selectExpr("transaction_id", "order_dt", "product_id")
    )
    return scratch.stage(
        validated.select("transaction_id", "order_dt", "reason"),
        only="reason IS NOT NULL",
        **metrics,
    )


def _find_changed_rows(
    held: DataFrame, candidates: DataFrame, rules: MartRules
) -> DataFrame:
    """Return mart rows that differ from their latest core fact, with the new values as ``core_<name>``."""
    core = latest_per_key(candidates, rules.key, ["transaction_id"])
    core = core.selectExpr(
        *rules.key, *(f"{name} AS core_{name}" for name in rules.refreshed)
    )
    changed = join_lookup(
        held.select(*rules.compared), core, rules.key, "inner"
    ).filter(any_column_differs(rules.refreshed, "core_"))
    return changed.selectExpr(
        "fact_id", "order_dt", *(f"core_{name}" for name in rules.refreshed)
    )


def _to_mart_facts(run: Run, facts: DataFrame) -> DataFrame:
    return _add_audit_columns(
        run, join_lookup(facts.drop("time_id"), *_build_date_lookup(run))
    )


def _add_audit_columns(run: Run, facts: DataFrame) -> DataFrame:
    return facts.withColumns(
        {"insert_dt": run.stamp, "source_id": expr("CAST(order_id AS STRING)")}
    )


def backfill_quarters(run: Run, core_facts: DataFrame, first: date, last: date) -> int:
    """Rebuild mart facts dated ``first`` through ``last`` from the core; no other quarter is read or written.

    Rebuilt rows get the run time as ``insert_dt``, which advances the mart's watermark, so merge pending facts first.
    """
    end_exclusive = last + timedelta(days=1)
    if first != quarter_start(first) or end_exclusive != quarter_start(end_exclusive):
        raise ValueError(f"{first} to {last} is not a range of whole quarters")
    mart = run.table("mart_fact")
    with run.step("backfill_mart_fact") as step:
        partitions = [
            quarter
            for quarter in mart.partitions()
            if str(first) <= quarter <= str(last)
        ]
        rebuilt = core_facts.filter(
            col("order_dt").between(literal(first), literal(last))
        )
        step.rows = mart.replace_partitions(
            rebuilt.withColumn("insert_dt", run.stamp), partitions
        )["inserted"]
    return step.rows


def repair_mart_facts(
    run: Run, core_facts: DataFrame, key: Sequence[str] = FACT_KEY
) -> int:
    """Reconcile the mart with the core facts regardless of load time; return the number of rows changed.

    Inserts missing facts, updates mismatched keys, measures and lineage, and deletes duplicates and
    facts no longer in the core. Unchanged rows keep their surrogate key and load time.
    Dimension keys are resolved as in the merge, with the time key derived from the order date. If the
    date or product is missing from the mart, a new fact is quarantined and an existing fact keeps
    its current foreign key for that dimension.
    """
    mart = run.table("mart_fact")
    existing = mart.read()
    core = _join_dimensions(
        run, latest_per_key(core_facts, key, ["transaction_id"]), core_facts
    )
    keys = {
        "fact_id": lit(None).cast("bigint"),
        "time_id": coalesce("day_id", "time_id"),
    }
    core = _add_audit_columns(run, core).withColumns(keys)
    update_conditions = {
        name: "true"
        for name in (*DIMENSION_KEYS, *MEASURE_COLUMNS, *LINEAGE_COLUMNS)
        if name not in key
    }
    update_conditions |= {
        "time_id": "_new_day_id IS NOT NULL",
        "product_id": "_new_has_product IS NOT NULL",
    }
    latest = latest_per_key(existing, key, ["fact_id"]).unionByName(
        core.limit(0), allowMissingColumns=True
    )
    existing_keys = existing.select("fact_id", *key)
    key_counts = existing_keys.groupBy(*key).agg(
        F.max("fact_id").alias("newest_id"), row_count().alias("copies")
    )
    with run.step("repair_mart_fact") as step:
        merged = upsert(latest, core, key, update_conditions)
        staged = step.scratch.stage(
            merged.filter("action != 'unchanged'"), rejected=count("reason")
        )
        changes = staged.rows.filter("reason IS NULL")
        rejected_count = staged.figures["rejected"]
        if rejected_count:
            quarantined = (
                run.table("rejected_mart_fact")
                .read()
                .select("transaction_id", "reason")
            )
            run.quarantine(
                "mart_fact",
                staged.rows.filter("reason IS NOT NULL").join(
                    quarantined, quarantined.columns, "left_anti"
                ),
            )
        duplicates = join_lookup(
            existing_keys, key_counts.filter("copies > 1"), key, "inner"
        ).filter("fact_id != newest_id")
        stale_rows = changes.filter("action != 'inserted'").unionByName(
            duplicates, allowMissingColumns=True
        )
        outdated = OutdatedRows.stage(
            step.scratch, mart, ["fact_id"], stale_rows.select("fact_id", "order_dt")
        )
        counts = outdated.replace(
            changes.filter("action != 'kept'").withColumn("insert_dt", run.stamp)
        )
        step.rows = counts["inserted"] + outdated.count
        step.details.update(
            updated=counts["updated"],
            removed=outdated.count - counts["updated"],
            rejected=rejected_count,
        )
    return step.rows


def audit_next_merge(
    run: Run, core_facts: DataFrame, mart_facts: DataFrame
) -> DataFrame:
    """Record in ``load_audit``, once per run, what the next merge would insert, update and leave unchanged."""
    with run.step("audit_mart_fact") as step:
        if run.table("load_audit").watermark() != run.time:
            step.rows = run.record(
                "load_audit", preview_merge_by_quarter(core_facts, mart_facts)
            )
    return run.recorded("load_audit")
