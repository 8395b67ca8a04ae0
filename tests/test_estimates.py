"""Tests that compare approximations with exact results and evaluate models on holdout data."""

import math
from bisect import bisect_left, bisect_right
from datetime import date
from statistics import median

import numpy as np
import pytest
from pyspark.sql.functions import add_months, col, lit

from layered_mart.jobs import reports
from layered_mart.operators.merge import update_where
from layered_mart.reports.costs import estimate_costs
from layered_mart.reports.estimates import (
    PERCENTILES,
    estimate_distinct_buyers,
    summarise_buyers,
)
from layered_mart.reports.forecast import forecast_orders
from layered_mart.reports.segments import segment_buyers
from layered_mart.schemas import LAYOUTS
from layered_mart.sources.archive import Archive
from layered_mart.sources.feeds import GLOBAL, get_latest_orders
from tests.odd_archive import write_archive
from tests.rows import make_fact, make_df, start_run_at, values
from tests.sql_check import query


@pytest.fixture(params=["sf0.001", "sf0.01", "sf0.1", "odd", "empty"])
def data_dir(request, test_data, odd_archive, tmp_path):
    if request.param == "empty":
        return write_archive(tmp_path, {})
    return odd_archive if request.param == "odd" else str(test_data / request.param)


def test_approx_distinct_buyers_are_within_five_percent(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT country, period, count(*), count(DISTINCT buyer_src_id)
           FROM (SELECT coalesce(country, 'N/A') AS country, buyer_src_id,
                        unnest([year(order_dt) || '-Q' || quarter(order_dt), 'all']) AS period
                 FROM global_feed WHERE order_dt IS NOT NULL AND buyer_src_id IS NOT NULL)
           GROUP BY ALL""",
    )
    estimates = values(reports.approx_distinct_buyers(spark, data_dir))
    for (*group, estimate), (*exact_group, exact_count) in zip(
        estimates, sorted(exact.rows), strict=True
    ):
        assert group == exact_group and abs(estimate - exact_count) <= max(
            0.05 * exact_count, 2
        )


def test_incrementally_merged_sketches_match_full_recompute(
    spark, warehouse, odd_archive
):
    lines = Archive(spark, odd_archive).feed(GLOBAL)
    run = start_run_at(warehouse, "2025-01-01")
    summarise_buyers(run, lines.filter("delivered_on < '2024-07-01'"))
    for _ in range(2):
        sketches = summarise_buyers(run, lines.filter("delivered_on >= '2024-07-01'"))
    assert values(estimate_distinct_buyers(sketches)) == values(
        reports.approx_distinct_buyers(spark, odd_archive)
    )


def test_approx_percentiles_are_observed_values_within_half_percent_rank_error(
    spark, data_dir
):
    exact = query(
        data_dir,
        """SELECT coalesce(product_category, 'N/A'), list(revenue ORDER BY revenue)
           FROM (FROM local_feed UNION ALL FROM global_feed) WHERE revenue IS NOT NULL GROUP BY ALL""",
    )
    estimates = sorted(reports.approx_revenue_percentiles(spark, data_dir).collect())
    for row, (category, revenues) in zip(estimates, sorted(exact.rows), strict=True):
        assert (row.product_category, row.feed_rows) == (category, len(revenues))
        assert row.p50 <= row.p90 <= row.p99
        for name, quantile in PERCENTILES.items():
            lower_rank = bisect_left(revenues, row[name])
            upper_rank = bisect_right(revenues, row[name])
            assert lower_rank < upper_rank
            assert (
                lower_rank / len(revenues) <= quantile + 0.005
                and upper_rank / len(revenues) >= quantile - 0.005
            )


def test_heavy_hitters_match_exact_keys_at_one_percent_threshold(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT column_name, key_value, count(*), (SELECT count(*) FROM global_feed) AS total_rows
           FROM global_feed UNPIVOT (key_value FOR column_name IN (buyer_src_id, product_src_id, branch_src_id))
           GROUP BY column_name, key_value HAVING 100 * count(*) >= (SELECT count(*) FROM global_feed)""",
    )
    assert values(reports.approx_heavy_keys(spark, data_dir)) == sorted(exact.rows)


def test_cost_model_outperforms_median_cost_ratio_baseline(spark, data_dir):
    orders = query(
        data_dir,
        """SELECT order_src_id, revenue::DOUBLE, product_cost::DOUBLE, order_dt >= DATE '2024-10-01'
           FROM global_feed WHERE order_src_id IS NOT NULL AND order_dt IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY order_src_id ORDER BY line_id DESC) = 1 AND revenue > 0""",
    ).rows
    cost_ratios = [
        cost / revenue
        for _, revenue, cost, is_holdout in orders
        if cost is not None and not is_holdout
    ]
    estimates = values(reports.product_cost_estimate(spark, data_dir))
    assert [row[:3] for row in estimates] == sorted(
        order[:3] for order in orders if order[3]
    )
    assert all(math.isfinite(estimate) for *_, estimate in estimates)
    if len(cost_ratios) >= 500:
        median_ratio = median(cost_ratios)
        labelled_rows = [row for row in estimates if row[2] is not None]
        model_error = median(
            abs(estimate - cost) for _, _, cost, estimate in labelled_rows
        )
        assert model_error <= 0.6 * median(
            abs(median_ratio * revenue - cost) for _, revenue, cost, _ in labelled_rows
        )


def test_cost_model_has_no_target_leakage(spark, test_data):
    orders = get_latest_orders(Archive(spark, str(test_data / "sf0.001")).feed(GLOBAL))
    holdout_start = date(2024, 10, 1)
    masked_orders = update_where(
        orders,
        col("order_dt") >= holdout_start,
        dict.fromkeys(("product_cost", "profit"), lit(None)),
    )
    with_labels, without_labels = (
        values(estimate_costs(df, holdout_start).drop("product_cost"))
        for df in (orders, masked_orders)
    )
    assert with_labels == without_labels


def test_four_segments_explain_sufficient_buyer_variance(spark, data_dir):
    exact = query(
        data_dir,
        """SELECT buyer_id, count(*), max(max(order_dt)) OVER () - max(order_dt), avg(abs(revenue))
           FROM mart_fact GROUP BY buyer_id ORDER BY buyer_id""",
    ).rows
    buyers = values(reports.buyer_segments(spark, data_dir))
    assert [buyer[:3] for buyer in buyers] == [row[:3] for row in exact]
    assert [buyer[3] for buyer in buyers] == pytest.approx(
        [row[3] for row in exact], rel=1e-12
    )
    distinct_points = len({buyer[1:4] for buyer in buyers})
    assert len({buyer[1:] for buyer in buyers}) == distinct_points
    if distinct_points >= 50:
        segments = np.array([buyer[4] for buyer in buyers])
        log_features = np.log1p([buyer[1:4] for buyer in buyers])
        scaled_features = (log_features - log_features.mean(axis=0)) / log_features.std(
            axis=0
        )
        within_cluster_sse = sum(
            scaled_features[segments == n].var(axis=0).sum() * (segments == n).sum()
            for n in range(4)
        )
        assert (
            set(segments) == {0, 1, 2, 3}
            and within_cluster_sse <= 0.55 * (scaled_features**2).sum()
        )


def test_identical_buyers_share_one_segment(spark):
    facts = make_df(
        spark,
        LAYOUTS["mart_fact"].columns,
        [make_fact(n, n, "2024-01-01", buyer_id=n) for n in range(3)],
    )
    assert values(segment_buyers(facts), "segment") == [0, 0, 0]


def test_forecast_error_is_bounded_relative_to_monthly_mean_baseline(spark, data_dir):
    exact = query(
        data_dir,
        """WITH orders AS (
               SELECT coalesce(country, 'N/A') AS country, date_diff('month', DATE '2023-08-01', order_dt) AS month_no
               FROM mart_fact LEFT JOIN core_geo USING (geo_id))
           SELECT country, count(*) FILTER (month_no = ahead) AS actual, count(*) FILTER (month_no < 0) AS known,
                  -min(min(month_no)) OVER () AS known_months
           FROM (SELECT *, unnest([0, 1, 2]) AS ahead FROM orders)
           GROUP BY country, ahead HAVING known > 0 ORDER BY country, ahead""",
    ).rows
    forecasts = values(reports.country_order_forecast(spark, data_dir))
    assert [(country, actual) for country, _, actual, _ in forecasts] == [
        row[:2] for row in exact
    ]
    assert all(0 <= forecast < math.inf for *_, forecast in forecasts)
    model_error = sum(abs(forecast - actual) for *_, actual, forecast in forecasts)
    baseline_error = sum(
        abs(row.known / row.known_months - row.actual) for row in exact
    )
    assert (
        model_error
        <= (0.8 if sum(row.known for row in exact) / 3 >= 20_000 else 1.5)
        * baseline_error
    )


def test_forecast_has_no_leakage_from_holdout_months(spark, test_data):
    facts, geo_dim = Archive(spark, str(test_data / "sf0.001")).tables(
        "mart_fact", "core_geo"
    )
    with_holdout, without_holdout = (
        values(forecast_orders(df, geo_dim, date(2023, 8, 1)), "forecast_orders")
        for df in (facts, facts.filter("order_dt < '2023-08-01'"))
    )
    assert with_holdout == pytest.approx(without_holdout)


def test_forecast_uses_full_fact_history(spark, test_data):
    facts, geo_dim = Archive(spark, str(test_data / "sf0.001")).tables(
        "mart_fact", "core_geo"
    )
    old_facts = facts.withColumn("order_dt", add_months("order_dt", -72))
    recent_only, with_old, old_only = (
        sum(values(forecast_orders(df, geo_dim, date(2023, 8, 1)), "forecast_orders"))
        for df in (facts, facts.union(old_facts.limit(1)), old_facts)
    )
    assert with_old != pytest.approx(recent_only, rel=1e-9) and old_only > 0
