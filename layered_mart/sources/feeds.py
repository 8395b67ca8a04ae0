"""Define the two sales feeds and conform their rows to a common schema."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    char_length,
    coalesce,
    col,
    concat_ws,
    expr,
    lit,
    nullif,
)

from layered_mart.functions.values import all_not_null, matching_labels, sql_literal
from layered_mart.operators.dedupe import latest_of_stored, latest_per_key
from layered_mart.operators.skew import has_small_inputs
from layered_mart.schemas import (
    ARRIVAL_SCHEMA,
    COMMON_SALES_SCHEMA,
    MONEY,
    NOT_AVAILABLE,
    PRODUCT_STATE_COLUMNS,
    SOURCE_SYSTEM,
    TEXT_LIMITS,
    UNKNOWN,
    sales_columns,
)
from layered_mart.session import run_concurrently
from layered_mart.storage.files import Folder
from layered_mart.storage.scratch import COMPRESSED_WRITE_OPTIONS, ScratchSpace

ORDER_KEY_COLUMNS = ("order_src_id", "order_dt")
# The later line takes precedence. Ties go to the local feed, because 'LOCAL' sorts after 'GLOBAL'.
LINE_ORDER_COLUMNS = ("line_id", "source_entity")
# Rebalance above this many days, because each task that reads a full split may write one file per day.
DAY_COUNT_THRESHOLD = 16


@dataclass(frozen=True)
class Feed:
    """A sales feed, with the names of its two geography columns in its files and in the source and clean tables."""

    name: str
    file_places: tuple[str, str]
    stored_places: tuple[str, str]
    has_shipping: bool

    @property
    def entity(self) -> str:
        return self.name.upper()

    @property
    def file_columns(self) -> dict[str, str]:
        return sales_columns(*self.file_places)

    @property
    def line_columns(self) -> dict[str, str]:
        return {**ARRIVAL_SCHEMA, **self.file_columns}

    @property
    def source_table(self) -> str:
        return f"source_{self.name}"

    @property
    def clean_table(self) -> str:
        return f"clean_{self.name}"

    @property
    def core_watermark(self) -> str:
        """The load-log key of the watermark for core loads from this feed's clean table."""
        return f"core_from_{self.name}"


LOCAL = Feed("local", ("location", "state"), ("location", "state"), has_shipping=False)
GLOBAL = Feed("global", ("country", "region"), ("country", "city"), has_shipping=True)
FEEDS = (LOCAL, GLOBAL)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def to_source_schema(feed: Feed, lines: DataFrame) -> DataFrame:
    """Map feed lines to the source layer's schema. Shipping columns default to null, as no file provides them."""
    renamed = lines.withColumnsRenamed(dict(zip(feed.file_places, feed.stored_places)))
    if feed.has_shipping and "shipping_type" not in lines.columns:
        null_value = lit(None)
        return renamed.withColumns(
            {
                "shipping_type": null_value.cast("string"),
                "shipping_cost": null_value.cast(MONEY),
            }
        )
    return renamed


def conform(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the lines or stored orders of several feeds, adding lineage and shipping columns.

    The first geography column becomes ``location`` and the second ``city``. No rows are dropped and no
    values are changed; ``line_id`` and ``delivered_on`` are passed through when present.
    """
    return union_all(
        _conform_feed(feed, to_source_schema(feed, rows))
        for feed, rows in feeds.items()
    )


def _conform_feed(feed: Feed, rows: DataFrame) -> DataFrame:
    source_names = dict(zip(("location", "city"), feed.stored_places))
    shipping_defaults = (
        f"{sql_literal(NOT_AVAILABLE)} AS shipping_type",
        f"CAST(0 AS {MONEY}) AS shipping_cost",
    )
    return rows.selectExpr(
        *(column for column in ARRIVAL_SCHEMA if column in rows.columns),
        *(
            f"{source_names.get(column, column)} AS {column}"
            for column in COMMON_SALES_SCHEMA
        ),
        *(
            ("shipping_type", "shipping_cost")
            if feed.has_shipping
            else shipping_defaults
        ),
        f"{sql_literal(SOURCE_SYSTEM)} AS source_system",
        f"{sql_literal(feed.entity)} AS source_entity",
        f"coalesce(CAST(order_src_id AS STRING), {sql_literal(UNKNOWN)}) AS source_id",
    )


def with_geo_columns(sales: DataFrame) -> DataFrame:
    """Derive the ``country`` and ``city`` that join conformed sales to the geography dimension.

    Local sales have no country and use ``location`` as the city.
    """
    is_local = f"source_entity = {sql_literal(LOCAL.entity)}"
    geo_columns = {
        "country": expr(f"IF({is_local}, {sql_literal(NOT_AVAILABLE)}, location)"),
        "city": expr(f"IF({is_local}, location, city)"),
    }
    return sales.withColumns(geo_columns).drop("location")


def fill_missing_text(sales: DataFrame) -> DataFrame:
    """Fill null strings in the columns that identify a dimension member, so that every sale matches one."""
    member_columns = {"country", "city", *PRODUCT_STATE_COLUMNS}
    return sales.fillna(
        NOT_AVAILABLE, [column for column in sales.columns if column in member_columns]
    )


def find_overlong_columns(feed: Feed) -> Column:
    """Return the core columns whose length limit a stored order exceeds, sorted and comma-separated, or null if none."""
    geo_columns = (
        {"city": "location"}
        if feed is LOCAL
        else {"country": "country", "city": "city"}
    )
    source_names = geo_columns | {name: name for name in PRODUCT_STATE_COLUMNS}
    values = {
        name: coalesce(column, lit(NOT_AVAILABLE))
        for name, column in source_names.items()
    }
    values["supplier_src_id"] = concat_ws(
        "-", values["supplier_name"], values["supplier_country"]
    )
    overlong_columns = matching_labels(
        {name: char_length(values[name]) > TEXT_LIMITS[name] for name in sorted(values)}
    )
    return nullif(array_join(overlong_columns, ","), lit(""))


def dimension_input(feeds: Mapping[Feed, DataFrame]) -> DataFrame:
    """Prepare the sales of several feeds as input for the core loads."""
    return fill_missing_text(with_geo_columns(conform(feeds)))


def get_latest_orders(
    lines: DataFrame,
    order_by: Sequence[str] = ("line_id",),
    scratch: ScratchSpace | None = None,
) -> DataFrame:
    """Return the latest line for each order of one feed, dropping lines with a null order id or date.

    With ``scratch``, only orders with multiple lines are shuffled, and the result is valid until it is cleaned up.
    """
    deduplicate = partial(latest_of_stored, scratch) if scratch else latest_per_key
    return deduplicate(
        lines.filter(all_not_null(ORDER_KEY_COLUMNS)), ["order_src_id"], order_by
    )


def get_latest_orders_by_feed(
    feeds: Mapping[Feed, DataFrame], scratch: ScratchSpace | None = None
) -> dict[Feed, DataFrame]:
    return {
        feed: get_latest_orders(lines, scratch=scratch) for feed, lines in feeds.items()
    }


def split_by_day(lines: DataFrame, path: str) -> list[str]:
    """Write lines to a new folder partitioned by delivery date, and return the ``day=<date>`` subfolder names."""
    with_day = lines.withColumn("day", col("delivered_on"))
    if (
        has_small_inputs(with_day)
        or with_day.select("day").distinct().count() > DAY_COUNT_THRESHOLD
    ):
        with_day = with_day.hint("rebalance", "day")
    with_day.write.options(**COMPRESSED_WRITE_OPTIONS).parquet(path, partitionBy="day")
    return [
        name
        for name in Folder(lines.sparkSession, path).names()
        if name.startswith("day=")
    ]


def iter_daily_deliveries(
    feeds: Mapping[Feed, DataFrame],
) -> Iterator[tuple[date, dict[Feed, DataFrame]]]:
    """Yield each delivery date in ascending order, with the lines of each feed that delivered that day.

    The feeds are read once and partitioned into scratch files, which are deleted when the iteration ends.
    """
    spark = next(iter(feeds.values())).sparkSession
    with ScratchSpace(spark) as scratch:
        paths = {feed: scratch.new_path() for feed in feeds}
        write_jobs = (
            partial(split_by_day, lines, paths[feed]) for feed, lines in feeds.items()
        )
        folders_by_feed = dict(zip(feeds, run_concurrently(spark, *write_jobs)))
        for name in sorted(set().union(*folders_by_feed.values())):
            day_paths = {
                feed: f"{paths[feed]}/{name}"
                for feed in feeds
                if name in folders_by_feed[feed]
            }
            lines = {
                feed: spark.read.schema(feeds[feed].schema).parquet(path)
                for feed, path in day_paths.items()
            }
            yield date.fromisoformat(name.removeprefix("day=")), lines
