"""Streaming dimension processing: new member detection, key lookups and SCD2 product history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from layered_mart.functions.dates import get_quarter_partitions
from layered_mart.functions.values import all_not_null
from layered_mart.operators.dedupe import latest_per_key
from layered_mart.operators.lookup import anti_join
from layered_mart.operators.timeline import build_scd2_versions
from layered_mart.plans.core_facts import with_dimension_keys
from layered_mart.plans.products import PRODUCT_NATURAL_KEY
from layered_mart.plans.upsert import OutdatedRows, upsert_members
from layered_mart.plans.warehouse import Run
from layered_mart.schemas import (
    ARRIVAL_SCHEMA,
    VALIDITY_PARTITION,
    DIMENSION_KEYS,
    MONEY,
    OPEN,
    PRODUCT_STATE_COLUMNS,
    UNKNOWN_KEY,
    TableLayout,
    by_quarter,
)
from layered_mart.sources.feeds import (
    GLOBAL,
    LINE_ORDER_COLUMNS,
    ORDER_KEY_COLUMNS,
    dimension_input,
    union_all,
)

WATCHED_DIMENSIONS = ("product", "buyer", "branch")

_DIMENSION_KEYS_SCHEMA = dict.fromkeys(DIMENSION_KEYS, "bigint")
_PRODUCT_STATE_SCHEMA = dict.fromkeys(PRODUCT_STATE_COLUMNS, "string")
NEW_MEMBERS = TableLayout(
    {"dimension": "string", "src_id": "bigint", "first_delivered_on": "date"}
)
KEYED_LINES = by_quarter(
    {
        "line_id": "bigint",
        "order_id": "bigint",
        "order_dt": "date",
        **_DIMENSION_KEYS_SCHEMA,
        "revenue": MONEY,
    }
)
DELIVERED_PRODUCTS = TableLayout(
    {
        PRODUCT_NATURAL_KEY: "bigint",
        **_PRODUCT_STATE_SCHEMA,
        **ARRIVAL_SCHEMA,
        "order_dt": "date",
        "source_entity": "string",
    },
    watermark="delivered_on",
)
PRODUCT_HISTORY = TableLayout(
    {
        PRODUCT_NATURAL_KEY: "bigint",
        "start_dt": "date",
        "end_dt": "date",
        "is_active": "string",
        **_PRODUCT_STATE_SCHEMA,
    },
    partition=VALIDITY_PARTITION,
)


def spot_new_members(run: Run, lines: DataFrame) -> None:
    """Upsert unknown product, buyer and branch ids into ``new_members``, with their first delivery date."""
    table = run.table("new_members", NEW_MEMBERS)
    key_columns = ["dimension", "src_id"]
    id_columns = [col(f"{name}_src_id").alias(name) for name in WATCHED_DIMENSIONS]
    referenced_ids = lines.unpivot("delivered_on", id_columns, *key_columns).filter(
        "src_id IS NOT NULL"
    )
    batch_members = referenced_ids.groupBy(*key_columns).agg(
        F.min("delivered_on").alias("first_delivered_on")
    )
    existing_members = union_all(
        run.table(f"core_{name}")
        .read()
        .selectExpr(f"'{name}' AS dimension", f"{name}_src_id AS src_id")
        for name in WATCHED_DIMENSIONS
    )
    update_conditions = {
        "first_delivered_on": "_new_first_delivered_on < first_delivered_on"
    }
    with run.step("stream_new_members") as step:
        new_members = anti_join(batch_members, existing_members, key_columns)
        step.rows = upsert_members(
            step.scratch, table, new_members, key_columns, update_conditions, run.mark
        )["inserted"]


def attach_dimension_keys(run: Run, lines: DataFrame) -> None:
    """Append global feed lines to ``keyed_lines`` with their six dimension keys, using -1 for unmatched members.

    A redelivered line has the same order date, so only its quarter is scanned for duplicates.
    """
    table = run.table("keyed_lines", KEYED_LINES)
    valid_lines = dimension_input(
        {GLOBAL: lines.filter(all_not_null(ORDER_KEY_COLUMNS))}
    )
    with run.step("stream_keyed_lines") as step:
        new_lines = latest_per_key(valid_lines, ["line_id"], ["delivered_on"])
        if not table.is_empty():
            new_lines = anti_join(
                new_lines, table.read(get_quarter_partitions(valid_lines)), ["line_id"]
            )
        keyed_lines = with_dimension_keys(
            run.warehouse, new_lines, lines=valid_lines
        ).fillna(UNKNOWN_KEY, list(DIMENSION_KEYS))
        step.rows = table.append(
            keyed_lines.withColumnRenamed("order_src_id", "order_id"), mark=run.mark
        )["inserted"]


def merge_product_history(run: Run, sales: DataFrame) -> None:
    """Merge ``dimension_input`` rows into ``product_history`` as SCD2 versions effective from their delivery date.

    A product's daily state comes from its latest sale delivered that day. A batch containing only new
    days is compared with the open versions alone, and only changed products are rebuilt. Each batch's
    states are also stored, so the two feeds' files for one day, or a late delivery, can arrive
    separately. The products in such a batch are rebuilt from its earliest delivery date onward.
    """
    delivered_products = run.table("delivered_products", DELIVERED_PRODUCTS)
    history = run.table("product_history", PRODUCT_HISTORY)
    version_columns = (PRODUCT_NATURAL_KEY, "start_dt", *PRODUCT_STATE_COLUMNS)

    def get_daily_states(rows: DataFrame) -> DataFrame:
        return latest_per_key(
            rows,
            [PRODUCT_NATURAL_KEY, "delivered_on"],
            ("order_dt", *LINE_ORDER_COLUMNS),
        )

    valid_sales = sales.filter(all_not_null((PRODUCT_NATURAL_KEY, "order_dt")))
    with run.step("stream_product_history") as step:
        batch = step.scratch.stage(
            get_daily_states(valid_sales), first_day=F.min("delivered_on")
        )
        if not batch.count:
            return
        first_day = batch.figures["first_day"]
        only_new_days = (
            delivered_products.is_empty() or first_day > delivered_products.watermark()
        )
        delivered_products.append(batch.rows, mark=run.mark)
        open_versions = history.read([OPEN] if only_new_days else [])
        changed_states = batch.rows.join(
            open_versions, [PRODUCT_NATURAL_KEY, *PRODUCT_STATE_COLUMNS], "left_anti"
        )
        affected_keys = step.scratch.stage(
            changed_states.select(PRODUCT_NATURAL_KEY).distinct()
        )
        if not affected_keys.count:
            return
        partitions = [OPEN] if only_new_days else history.partitions()
        outdated = OutdatedRows(
            history,
            [PRODUCT_NATURAL_KEY],
            affected_keys.rows,
            partitions,
            affected_keys.count,
        )
        prior_versions = (
            outdated.rows()
            .filter(col("start_dt") < lit(first_day))
            .select(*version_columns)
        )
        states = get_daily_states(
            delivered_products.read(since=first_day).join(
                affected_keys.rows, PRODUCT_NATURAL_KEY, "left_semi"
            )
        )
        states = states.withColumnRenamed("delivered_on", "start_dt").select(
            *version_columns
        )
        merged = build_scd2_versions(
            prior_versions.union(states), PRODUCT_NATURAL_KEY, PRODUCT_STATE_COLUMNS
        )
        step.rows = outdated.replace(merged, mark=run.mark, clustered=True)["inserted"]
