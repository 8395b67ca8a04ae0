"""Tests that loads avoid unnecessary shuffles and copies of full rows."""

from collections import Counter
from contextlib import contextmanager
from random import Random
from unittest.mock import patch
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, expr, lit

from layered_mart.operators import sieve
from layered_mart.operators.dedupe import latest_per_key
from layered_mart.plans.core_facts import LOSSLESS, FactRules, load_core_facts
from layered_mart.plans.increments import SourceRules, load_clean, load_source
from layered_mart.plans.mart_facts import load_mart_facts
from layered_mart.plans.recent import refresh_recent_facts
from layered_mart.plans.repairs import apply_corrections, update_rows
from layered_mart.plans.warehouse import Warehouse
from layered_mart.schemas import LAYOUTS, MONEY, by_quarter, to_ddl
from layered_mart.sources.feeds import (
    GLOBAL,
    LOCAL,
    conform,
    iter_daily_deliveries,
    dimension_input,
    get_latest_orders_by_feed,
)
from layered_mart.storage.scratch import ScratchSpace
from tests.rows import (
    make_arrow_table,
    make_delivery,
    make_fact,
    make_df,
    make_line,
    start_run_at,
    store,
    values,
)

ORDERS, NOTE_BYTES = 2_000, 2_048
TOTAL_NOTE_BYTES = ORDERS * NOTE_BYTES
FIRST = range(ORDERS)
SECOND = range(ORDERS, 2 * ORDERS)


def make_note(seed):
    """Return a synthetic string that dominates the row size and compresses poorly."""
    return Random(seed).randbytes(NOTE_BYTES // 2).hex()


def make_wide_facts(order_ids, insert_dt="2024-02-01"):
    return [
        make_fact(
            order_id,
            order_id,
            "2024-01-10",
            insert_dt,
            shipping_type=make_note(order_id),
        )
        for order_id in order_ids
    ]


@pytest.fixture
def large(spark, tmp_path):
    """Return a warehouse with a broadcast threshold that fits the dimensions but not the sales data."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "32k")
    return Warehouse(session, str(tmp_path / "warehouse"))


@pytest.fixture
def in_file(large, tmp_path):
    def make_parquet_df(columns, rows):
        path = str(tmp_path / f"{uuid4().hex}.parquet")
        pq.write_table(make_arrow_table(columns, rows), path)
        return large.spark.read.schema(to_ddl(columns)).parquet(path)

    return make_parquet_df


def get_shuffle_bytes(plan):
    if plan.nodeName() == "AdaptiveSparkPlan":
        return get_shuffle_bytes(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return get_shuffle_bytes(plan.plan())
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        get_shuffle_bytes(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@contextmanager
def movement():
    """Sum the row count (``rows``) and uncompressed shuffle bytes (``shuffled``) of Parquet writes in the block."""
    original_parquet = DataFrameWriter.parquet
    write_metrics = []
    totals = Counter()

    def write_with_metrics(writer, *args, **kwargs):
        execution = writer._df.select("*")._jdf.queryExecution()
        write_metrics.append(
            Counter(
                rows=execution.toRdd().count(),
                shuffled=get_shuffle_bytes(execution.executedPlan()),
            )
        )
        original_parquet(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", write_with_metrics):
        yield totals
    totals.update(sum(write_metrics, Counter()))


@pytest.mark.parametrize("words", [2, sieve.WORDS], ids=["crowded", "roomy"])
def test_bloom_filter_does_not_change_results(spark_at_scale, monkeypatch, words):
    monkeypatch.setattr(sieve, "WORDS", words)
    df = make_df(
        spark_at_scale,
        {"id": "bigint", "k": "bigint"},
        enumerate([None, None, *range(300), *range(40)]),
    )
    existing_keys = make_df(
        spark_at_scale, {"k": "int"}, [(k,) for k in (None, 7, 7, *range(250, 350))]
    )
    with ScratchSpace(spark_at_scale) as scratch:
        latest = sieve.KeyBloomFilter.of_repeated(scratch, df, ["k"]).route(
            df, lambda x: latest_per_key(x, ["k"], ["id"])
        )
        assert values(latest) == values(latest_per_key(df, ["k"], ["id"]))
        for bloom_filter in (
            sieve.KeyBloomFilter.of_shared(scratch, df, existing_keys, ["k"]),
            sieve.KeyBloomFilter.of_keys(scratch, df, existing_keys),
        ):
            unmatched = bloom_filter.route(
                df, lambda candidates: candidates.join(existing_keys, "k", "left_anti")
            )
            assert values(unmatched, "id") == values(
                df.join(existing_keys, "k", "left_anti"), "id"
            )


def test_non_broadcast_corrections_do_not_shuffle_unaffected_facts(large, in_file):
    large.table("core_fact").append(
        in_file(LAYOUTS["core_fact"].columns, make_wide_facts(FIRST))
    )
    large.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    orders = conform(
        {
            GLOBAL: make_delivery(
                large.spark, GLOBAL, make_line(1, 7, "2024-01-10", revenue=11)
            )
        }
    )
    with movement() as metrics:
        assert apply_corrections(start_run_at(large, "2024-03-01"), orders) == 1
    expected = [
        (order_id, 11 if order_id == 7 else 10, make_note(order_id))
        for order_id in FIRST
    ]
    assert (
        values(large.read("core_fact"), "order_id", "revenue", "shipping_type")
        == expected
    )
    assert metrics["shuffled"] < TOTAL_NOTE_BYTES / 4


def test_new_orders_are_shuffled_once_from_feed_to_core_facts(large, in_file):
    store(large, "core_fact", *make_wide_facts(FIRST))
    lines = [
        make_line(order_id, order_id, "2024-01-10", shipping_type=make_note(order_id))
        for order_id in (7, *SECOND)
    ]
    updated_line = make_line(2 * ORDERS, ORDERS, "2024-01-10", revenue=11)
    columns = {**GLOBAL.line_columns, "shipping_type": "string", "shipping_cost": MONEY}
    feeds = {GLOBAL: in_file(columns, [*lines, updated_line])}
    with ScratchSpace(large.spark) as scratch, movement() as metrics:
        orders = scratch.stage(
            dimension_input(get_latest_orders_by_feed(feeds, scratch))
        ).rows
        assert (
            load_core_facts(start_run_at(large, "2024-03-01"), orders, LOSSLESS)
            == ORDERS
        )
    expected = [
        (order_id, 11 if order_id == ORDERS else 10) for order_id in (*FIRST, *SECOND)
    ]
    assert values(large.read("core_fact"), "order_id", "revenue") == expected
    assert metrics["shuffled"] < 1.5 * TOTAL_NOTE_BYTES


def test_recent_facts_refresh_shuffles_only_duplicate_keys(large):
    store(
        large,
        "core_fact",
        *make_wide_facts(FIRST),
        make_fact(ORDERS, 7, "2024-01-10", "2024-02-01", revenue=11),
    )
    with movement() as metrics:
        refresh_recent_facts(start_run_at(large, "2024-02-01"), "core")
    expected = [(order_id, 11 if order_id == 7 else 10) for order_id in FIRST]
    assert values(large.read("core_recent_fact"), "order_id", "revenue") == expected
    assert metrics["shuffled"] < TOTAL_NOTE_BYTES / 4


def make_wide_lines(order_ids, order_dt="2024-01-10", **overrides):
    return [
        make_line(order_id, order_id, order_dt, state=make_note(order_id), **overrides)
        for order_id in order_ids
    ]


def test_redelivery_counts_skipped_orders_without_shuffling_or_copying_them(
    large, in_file
):
    lines = in_file(
        LOCAL.line_columns,
        [*make_wide_lines(FIRST), make_line(ORDERS, 7, "2024-01-11")],
    )
    load_source(start_run_at(large, "2024-02-01"), LOCAL, lines)
    with movement() as metrics:
        state = load_source(start_run_at(large, "2024-02-01"), LOCAL, lines)
    assert (state.inserted_rows, state.updated_rows, state.skipped_rows) == (
        0,
        1,
        ORDERS - 1,
    )
    assert metrics["shuffled"] < TOTAL_NOTE_BYTES / 4 and metrics["rows"] < 10


def test_incremental_mart_load_does_not_shuffle_new_facts(large):
    store(large, "mart_time", {"time_id": 1, "order_date": "2024-01-10"})
    store(large, "mart_product", {"product_id": 1})
    store(large, "mart_fact", *make_wide_facts(FIRST))
    updated_fact = make_fact(7, 7, "2024-01-10", "2024-03-01", revenue=11)
    store(large, "core_fact", updated_fact, *make_wide_facts(SECOND, "2024-03-01"))
    with movement() as metrics:
        assert load_mart_facts(start_run_at(large, "2024-03-01")) == ORDERS + 1
    expected = [
        (order_id, 11 if order_id == 7 else 10) for order_id in (*FIRST, *SECOND)
    ]
    assert values(large.read("mart_fact"), "order_id", "revenue") == expected
    assert metrics["shuffled"] < TOTAL_NOTE_BYTES / 4


def test_update_of_large_single_file_partition_is_split_across_tasks(large):
    large.spark.conf.set("spark.sql.files.minPartitionNum", "4")
    table = large.table(
        "sales", by_quarter({"id": "bigint", "order_dt": "date", "note": "string"})
    )
    sales = large.spark.range(400_000, numPartitions=1).selectExpr(
        "id", "sha2(string(id), 512) AS note"
    )
    table.append(sales.withColumn("order_dt", lit("2024-01-10")), clustered=True)
    assert len(table.read().inputFiles()) == 1
    assert (
        update_rows(
            start_run_at(large, "2024-02-01"),
            "sales",
            col("id") == 7,
            {"note": lit("edited")},
        )
        == 1
    )
    assert table.read().count() == 400_000 and len(table.read().inputFiles()) > 2


def test_full_row_upsert_shuffles_only_matched_orders(large, in_file):
    rules = SourceRules(lookback_days=45, overwrite=None)
    load_source(
        start_run_at(large, "2024-02-01"),
        LOCAL,
        in_file(LOCAL.line_columns, make_wide_lines(FIRST)),
        rules,
    )
    lines = [
        *make_wide_lines([3]),
        *make_wide_lines([7], "2023-12-31", revenue=11),
        *make_wide_lines(SECOND),
    ]
    with movement() as metrics:
        state = load_source(
            start_run_at(large, "2024-03-01"),
            LOCAL,
            in_file(LOCAL.line_columns, lines),
            rules,
        )
    assert (state.inserted_rows, state.updated_rows) == (ORDERS, 2)
    expected = [
        (order_id, 11 if order_id == 7 else 10, make_note(order_id))
        for order_id in (*FIRST, *SECOND)
    ]
    assert (
        values(large.read("source_local"), "order_src_id", "revenue", "state")
        == expected
    )
    assert metrics["shuffled"] < TOTAL_NOTE_BYTES / 4


def test_feed_with_few_deliveries_is_split_without_shuffle(large, in_file):
    lines = in_file(
        LOCAL.line_columns,
        [*make_wide_lines(SECOND, delivered_on="2024-03-15"), *make_wide_lines(FIRST)],
    )
    with movement() as metrics:
        daily_line_ids = [
            (str(day), values(deliveries[LOCAL], "line_id"))
            for day, deliveries in iter_daily_deliveries({LOCAL: lines})
        ]
    assert daily_line_ids == [("2024-02-15", list(FIRST)), ("2024-03-15", list(SECOND))]
    assert metrics["shuffled"] == 0


def test_large_clean_load_writes_no_intermediate_copy(large):
    store(large, "source_local", make_line(1, -1, "2024-01-10"))
    load_clean(start_run_at(large, "2024-02-01"), LOCAL)
    template_order = make_df(
        large.spark, LAYOUTS["source_local"].columns, [make_line(2, 0, "2024-02-10")]
    )
    large.table("source_local").append(
        template_order.withColumn("order_src_id", expr("explode(sequence(1, 80000))"))
    )
    with movement() as metrics:
        assert (
            load_clean(start_run_at(large, "2024-03-01"), LOCAL).inserted_rows == 80_000
        )
    assert large.read("clean_local").count() == 80_001 and metrics["rows"] == 80_000


def test_string_columns_are_pruned_from_large_dimension_joins_but_kept_in_quarantine(
    large, in_file
):
    store(
        large,
        "core_buyer",
        *(
            {"buyer_id": key, "buyer_src_id": key, "buyer_name": make_note(key)}
            for key in FIRST
        ),
    )
    store(
        large,
        "core_supplier",
        {"supplier_id": 1, "supplier_name": make_note(0), "supplier_country": "North"},
    )
    lines = [
        make_line(
            order_id,
            order_id,
            "2024-01-10",
            buyer_src_id=order_id,
            supplier_name=make_note(0),
        )
        for order_id in range(ORDERS + 1)
    ]
    orders = dimension_input({GLOBAL: in_file(GLOBAL.line_columns, lines)})
    rules = FactRules(
        fallback_keys=dict.fromkeys(("product_id", "branch_id", "geo_id", "time_id"), 1)
    )
    with movement() as metrics:
        assert (
            load_core_facts(start_run_at(large, "2024-02-01"), orders, rules) == ORDERS
        )
    rejected = values(
        large.read("rejected_core_fact"),
        "reason",
        "supplier_name",
        "supplier_country",
        "city",
    )
    assert rejected == [("missing buyer_id", make_note(0), "North", "City")]
    assert metrics["shuffled"] < TOTAL_NOTE_BYTES / 2
