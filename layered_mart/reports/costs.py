"""Product cost estimates per order, used as a plausibility check on incoming amounts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    lower,
    percentile_approx,
    rint,
    trim,
    when,
)

from layered_mart.functions.values import safe_divide, row_count
from layered_mart.operators.lookup import Lookup, join_lookups
from layered_mart.storage.scratch import materialize

# Smoothing weight: the parent group's estimate counts as this many orders in a group's estimate.
PRIOR_ORDERS = 1


def estimate_costs(orders: DataFrame, cutoff_date: date) -> DataFrame:
    """Estimate the cost of orders dated on or after ``cutoff_date``, training on earlier orders.

    The cost-to-revenue ratio depends on the category and on the discount, which is reflected in
    revenue as a multiple of the unit price. The model is the median ratio per category and multiple,
    shrunk towards the category median, which is in turn shrunk towards the overall median, each
    weighted by its order count. Medians are robust to data entry errors.
    """
    features = orders.filter("revenue > 0").select(
        "order_src_id",
        "order_dt",
        "revenue",
        "product_cost",
        coalesce(lower(trim("product_category")), lit("")).alias("category"),
        coalesce(rint(safe_divide("revenue", "sales_price") * 100), lit(0))
        .cast("bigint")
        .alias("multiple"),
    )
    training_set = features.filter(
        (col("order_dt") < lit(cutoff_date)) & col("product_cost").isNotNull()
    )
    medians = training_set.rollup("category", "multiple").agg(
        percentile_approx(safe_divide("product_cost", "revenue"), 0.5, 1_000).alias(
            "share"
        ),
        row_count().alias("orders"),
    )
    model = materialize(
        medians, overall=F.max(when(col("category").isNull(), col("share")))
    )
    by_multiple = model.rows.selectExpr(
        "category", "multiple", "(share, orders) AS of_multiple"
    )
    by_category = model.rows.filter("multiple IS NULL").selectExpr(
        "category", "(share, orders) AS of_category"
    )
    lookups = [
        Lookup(by_multiple, ["category", "multiple"]),
        Lookup(by_category, ["category"]),
    ]
    cost_ratio = lit(model.figures["overall"] or 0.0)
    for group in map(col, ("of_category", "of_multiple")):
        cost_ratio = coalesce(
            (group.orders * group.share + PRIOR_ORDERS * cost_ratio)
            / (group.orders + PRIOR_ORDERS),
            cost_ratio,
        )
    return join_lookups(
        features.filter(col("order_dt") >= lit(cutoff_date)), lookups
    ).select(
        "order_src_id",
        "revenue",
        "product_cost",
        (col("revenue").cast("double") * cost_ratio).alias("estimated_cost"),
    )
