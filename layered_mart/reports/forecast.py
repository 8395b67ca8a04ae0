"""Forecast monthly order counts per country from trend and seasonality.

Most countries have too few orders to estimate their own seasonality, so one model is fitted to the
monthly totals of all countries and its forecast is allocated by each country's recent share of
orders. The full history is used regardless of length, with exponentially decaying weights.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
)

from layered_mart.functions.dates import calendar_months_between
from layered_mart.operators.lookup import join_lookup
from layered_mart.schemas import NOT_AVAILABLE
from layered_mart.storage.scratch import materialize

HALF_LIFE_MONTHS = 18
_DECAY = 0.5 ** (1 / HALF_LIFE_MONTHS)
# Relative noise in a monthly total at any volume (overdispersion); stops large counts from overwhelming the penalties.
_MONTHLY_NOISE = 0.05
# L2 penalties for the intercept, the yearly trend and the two seasonal harmonics.
_PENALTIES = np.array([1e-6, 10.0, 10.0, 10.0, 100.0, 100.0])


def forecast_orders(
    facts: DataFrame, geo_dim: DataFrame, first_month: date, months: int = 3
) -> DataFrame:
    """Return forecast and actual orders per country from ``first_month`` on, training on earlier facts only."""
    by_geo = facts.groupBy(
        "geo_id",
        calendar_months_between(lit(first_month), "order_dt").alias("month_no"),
    ).count()
    by_country = (
        join_lookup(
            by_geo.filter(col("month_no") < months),
            geo_dim.select("geo_id", "country"),
            ["geo_id"],
        )
        .groupBy(coalesce("country", lit(NOT_AVAILABLE)).alias("country"), "month_no")
        .agg(F.sum("count").alias("orders"))
    )
    monthly_orders = materialize(by_country).rows
    is_training = col("month_no") < 0
    totals = dict(
        monthly_orders.filter(is_training).groupBy("month_no").sum("orders").collect()
    )
    forecast_totals = _forecast_monthly_totals(totals, months)

    weighted_total = (
        sum(orders * _DECAY**-month_no for month_no, orders in totals.items()) or 1.0
    )
    weighted_orders = F.sum(
        when(is_training, col("orders") * F.pow(_DECAY, -col("month_no"))).otherwise(
            0.0
        )
    )
    forecast_structs = [
        struct(
            add_months(lit(first_month), month_no).alias("order_month"),
            F.sum(when(col("month_no") == month_no, col("orders")).otherwise(0)).alias(
                "actual_orders"
            ),
            (weighted_orders / weighted_total * float(forecast_totals[month_no])).alias(
                "forecast_orders"
            ),
        )
        for month_no in range(months)
    ]
    forecasts = monthly_orders.groupBy("country").agg(
        F.min("month_no").alias("since"), array(*forecast_structs).alias("outlook")
    )
    return forecasts.filter("since < 0").select("country", inline("outlook"))


def _forecast_monthly_totals(totals: dict[int, int], months: int) -> np.ndarray:
    """Forecast the totals of months 0, 1, ... from months ..., -2, -1 using penalised Poisson regression."""
    if not totals:
        return np.zeros(months)
    past_months = np.arange(min(totals), 0)
    counts = np.array([totals.get(month, 0) for month in past_months], dtype=float)
    weights = _DECAY**-past_months * _compute_robust_weights(counts)
    level = max(np.average(counts, weights=weights), np.finfo(float).tiny)
    design_matrix = _build_design_matrix(past_months)
    penalty = np.diag(_PENALTIES) * (1 + level * _MONTHLY_NOISE**2)
    coefs = np.zeros(len(_PENALTIES))
    for _ in range(50):
        fitted = level * np.exp(np.minimum(design_matrix @ coefs, 50))
        gradient = design_matrix.T @ (weights * (counts - fitted)) - penalty @ coefs
        coefs += np.clip(
            np.linalg.solve(
                design_matrix.T * (weights * fitted) @ design_matrix + penalty, gradient
            ),
            -1,
            1,
        )
    return level * np.exp(_build_design_matrix(np.arange(months)) @ coefs)


def _build_design_matrix(month_numbers: np.ndarray) -> np.ndarray:
    years = month_numbers / 12
    fourier_terms = [
        trig_fn(2 * np.pi * harmonic * years)
        for harmonic in (1, 2)
        for trig_fn in (np.cos, np.sin)
    ]
    return np.column_stack([np.ones(len(years)), years, *fourier_terms])


def _compute_robust_weights(counts: np.ndarray) -> np.ndarray:
    """Return a weight in (0, 1] for each month, down-weighting outliers.

    Months far above the rolling median, such as a bulk import under one date, get a low weight. So do
    months before the business ramped up: isolated early dates would otherwise look like steep growth.
    """
    rolling_median = np.array(
        [
            np.median(counts[max(month - 2, 0) : month + 3])
            for month in range(len(counts))
        ]
    )
    capped_counts = np.minimum(counts, 3 * rolling_median + 10)
    return (
        (capped_counts + 1)
        / (counts + 1)
        * np.maximum.accumulate(rolling_median + 1)
        / (rolling_median.max() + 1)
    ) ** 2
