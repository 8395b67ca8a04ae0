"""Check that physical plans scale to large tables."""

import re

import pytest

from layered_mart.jobs import checks, core, ingest, reports
from layered_mart.sources.csv_files import parse_lines, read_lines
from layered_mart.sources.feeds import LOCAL


@pytest.fixture
def plan_of(spark_at_scale, odd_archive, capsys):
    """Return a function that captures a job's physical plan when no table is small enough to broadcast."""

    def explain(job):
        job(spark_at_scale, odd_archive).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "job",
    [
        checks.check_foreign_keys,
        checks.check_mart_drift,
        checks.check_product_history,
        checks.fact_product_as_of,
        core.dense_surrogate_keys,
        core.product_history_by_order_date,
        reports.buyer_cohort_retention,
        reports.category_revenue_restated,
        reports.geo_revenue_rollup,
        reports.star_revenue_by_quarter_category,
        reports.top_products_per_quarter,
    ],
)
def test_plan_has_no_cross_join_single_partition_broadcast_or_python_udf(plan_of, job):
    assert not re.findall(
        "CartesianProduct|NestedLoop|SinglePartition|Broadcast|EvalPython", plan_of(job)
    )


def test_conform_sources_does_not_shuffle(plan_of):
    assert "Exchange" not in plan_of(ingest.conform_sources)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(checks.cross_source_order_collisions)
    read_schema = (
        "struct<line_id:bigint,order_src_id:bigint,order_dt:date,revenue:decimal(10,2)>"
    )
    assert re.findall("ReadSchema: (.*)", plan) == [read_schema, read_schema]
    assert (
        plan.count("PushedFilters: [IsNotNull(order_src_id), IsNotNull(order_dt)]") == 2
    )


@pytest.mark.parametrize(
    "job", [ingest.latest_row_per_order, checks.run_log_latest_entries]
)
def test_window_group_limit_is_applied_before_shuffle(plan_of, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(job))


@pytest.mark.parametrize("job", [checks.fact_product_as_of, checks.check_mart_drift])
def test_hot_key_is_salted(plan_of, job):
    assert re.search(r"hashpartitioning\([^)]*_salt", plan_of(job))


def test_csv_parser_codegen_stays_below_jit_method_size_limit(spark, tmp_path, capsys):
    parse_lines(read_lines(spark, {LOCAL: str(tmp_path)})).explain("codegen")
    assert (
        0
        < max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)))
        < 8_000
    )
