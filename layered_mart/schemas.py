"""Schemas of the source files and storage layouts of all warehouse tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import date

Columns = Mapping[str, str]

# Sentinel values and constants used throughout the warehouse.
LOW_DATE = date(1900, 1, 1)  # watermark before the first load
HIGH_DATE = date(9999, 12, 31)  # end date of an open product version
NOT_AVAILABLE = "N/A"  # placeholder for a string missing from the source
UNKNOWN = "UNKNOWN"  # placeholder name for a dimension member with no attributes yet
UNKNOWN_KEY = -1  # surrogate key of a dimension's unknown member
FIRST_KEY = 1  # surrogate key of a dimension's first member, which older facts use as a fallback
SOURCE_SYSTEM = "SRC"
LOWEST_RATING, HIGHEST_RATING = 1.0, 5.0

ORDER_QUARTER = "order_quarter"
# SCD Type 2 tables partition open and closed versions separately, so loads need not touch closed versions again.
OPEN, CLOSED = "open", "closed"
VALIDITY_PARTITION = (
    "validity",
    f"IF(end_dt <=> DATE'{HIGH_DATE}', '{OPEN}', '{CLOSED}')",
)
QUARTER_PARTITION = (
    ORDER_QUARTER,
    "coalesce(trunc(order_dt, 'quarter'), raise_error('a sale has no order_dt'))",
)

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
RATING = "decimal(2,1)"
TIMESTAMP = "timestamp_ntz"

AMOUNT_COLUMNS = ("sales_price", "revenue", "product_cost", "profit")
SHIPPING_COLUMNS = ("shipping_type", "shipping_cost")
MEASURE_COLUMNS = (*AMOUNT_COLUMNS, *SHIPPING_COLUMNS)
SUPPLIER_NATURAL_KEY = ("supplier_name", "supplier_country")
PRODUCT_STATE_COLUMNS = ("product_category", *SUPPLIER_NATURAL_KEY)
REQUIRED_IDS = ("product_src_id", "buyer_src_id", "branch_src_id")
DIMENSIONS = ("product", "supplier", "buyer", "branch", "geo", "time")
DIMENSION_KEYS = tuple(f"{dimension}_id" for dimension in DIMENSIONS)
CORE_DIMENSIONS = tuple(f"core_{dimension}" for dimension in DIMENSIONS)
MART_DIMENSIONS = tuple(f"mart_{dimension}" for dimension in DIMENSIONS)
FACT_KEY = ("order_id", "order_dt")
LINEAGE_COLUMNS = ("source_system", "source_entity", "source_id")

# Nullable columns in source files, and in the core and mart tables.
OPTIONAL_FILE_COLUMNS = ("state", "supplier_rating")
NULLABLE_COLUMNS = (
    "supplier_rating",
    "buyer_country",
    "end_dt",
    "insert_dt",
    "last_updated",
    *SHIPPING_COLUMNS,
)
# Maximum string length in characters, by column name in a file or table.
TEXT_LIMITS = {
    **dict.fromkeys(
        ("supplier_name", "product_name", "buyer_name", "branch_name"), 255
    ),
    **dict.fromkeys(
        ("country", "region", "location", "city", "supplier_country", "buyer_country"),
        50,
    ),
    **dict.fromkeys(
        (
            "product_category",
            "supplier_src_id",
            "source_system",
            "source_entity",
            "source_id",
        ),
        50,
    ),
}


@dataclass(frozen=True)
class TableLayout:
    """Schema and storage options for a table.

    surrogate_key: the column that gets a generated key when a row is written without one.
    partition: the name and SQL expression of the partition column.
    watermark: the date or timestamp column that incremental loads use to find new rows.
    defaults: values for columns omitted from a write; they never replace an explicit null.
    """

    columns: Columns
    surrogate_key: str | None = None
    partition: tuple[str, str] | None = None
    watermark: str | None = None
    defaults: Mapping[str, object] = field(default_factory=dict)

    @property
    def by_quarter(self) -> bool:
        return self.partition == QUARTER_PARTITION


def to_ddl(columns: Columns) -> str:
    return ", ".join(f"{name} {data_type}" for name, data_type in columns.items())


def without(columns: Columns, *names: str) -> dict[str, str]:
    return {name: data_type for name, data_type in columns.items() if name not in names}


def sales_columns(region_col: str, locality_col: str) -> dict[str, str]:
    """Return the 15-column sales file schema. Feeds differ only in the names of the two geographic columns."""
    return {
        "order_src_id": "bigint",
        "order_dt": "date",
        region_col: "string",
        locality_col: "string",
        "product_src_id": "bigint",
        "product_category": "string",
        "supplier_name": "string",
        "supplier_country": "string",
        "supplier_rating": RATING,
        "buyer_src_id": "bigint",
        "branch_src_id": "bigint",
        **dict.fromkeys(AMOUNT_COLUMNS, MONEY),
    }


ARRIVAL_SCHEMA = {"line_id": "bigint", "delivered_on": "date"}
CSV_POSITION_SCHEMA = {
    "file_name": "string",
    "line_no": "bigint",
    "source_entity": "string",
}
CSV_LINE_SCHEMA = {**CSV_POSITION_SCHEMA, "line": "string"}
COMMON_SALES_SCHEMA = sales_columns("location", "city")
RUN_LOG_SCHEMA = {
    "log_id": "bigint",
    "procedure_name": "string",
    "execution_time": TIMESTAMP,
    "rows_inserted": "int",
    "status_message": "string",
}

_SHIPPING_SCHEMA = {"shipping_type": "string", "shipping_cost": MONEY}
_LINEAGE_SCHEMA = {"source_system": "string", "source_entity": "string"}
_INSERT_AUDIT_SCHEMA = {"insert_dt": TIMESTAMP}
_UPDATE_AUDIT_SCHEMA = {"last_updated": TIMESTAMP}
_DIMENSION_KEYS_SCHEMA = dict.fromkeys(DIMENSION_KEYS, "bigint")
_LOCAL_ORDER_SCHEMA = sales_columns("location", "state")
_GLOBAL_ORDER_SCHEMA = {**sales_columns("country", "city"), **_SHIPPING_SCHEMA}
_FACT_SCHEMA = {
    "order_id": "bigint",
    "order_dt": "date",
    **_DIMENSION_KEYS_SCHEMA,
    **dict.fromkeys(AMOUNT_COLUMNS, MONEY),
    **_INSERT_AUDIT_SCHEMA,
    **_LINEAGE_SCHEMA,
    "source_id": "string",
    **_SHIPPING_SCHEMA,
}
_GEO_SCHEMA = {
    "geo_id": "bigint",
    "country": "string",
    "city": "string",
    **_INSERT_AUDIT_SCHEMA,
}
_SUPPLIER_SCHEMA = {
    "supplier_name": "string",
    "supplier_country": "string",
    "supplier_rating": RATING,
}
_BUYER_SCHEMA = {"buyer_name": "string", "buyer_country": "string"}
_BRANCH_SCHEMA = {"branch_name": "string", "branch_region": "string"}
_PRODUCT_SCHEMA = {
    "product_name": "string",
    "product_category": "string",
    "supplier_id": "bigint",
}
_VALIDITY_SCHEMA = {"start_dt": "date", "end_dt": "date", "is_active": "string"}
_PRODUCT_VERSION_SCHEMA = {
    "product_id": "bigint",
    "product_src_id": "bigint",
    **_PRODUCT_SCHEMA,
    **_VALIDITY_SCHEMA,
    **_UPDATE_AUDIT_SCHEMA,
}
_TIME_SCHEMA = {
    "time_id": "bigint",
    "order_date": "date",
    **dict.fromkeys(
        ("cal_year", "cal_quarter", "cal_month", "iso_week", "cal_day"), "int"
    ),
    **_INSERT_AUDIT_SCHEMA,
}
_QUARTERS_SCHEMA = {"partition_label": "string", "from_dt": "date", "to_dt": "date"}
_NULL_ARRIVAL = dict.fromkeys(ARRIVAL_SCHEMA)


def by_quarter(columns: Columns, **options) -> TableLayout:
    """Return the layout of a sales table partitioned by calendar quarter of ``order_dt``."""
    return TableLayout(columns, partition=QUARTER_PARTITION, **options)


def by_run(columns: Columns, **options) -> TableLayout:
    """Return the layout of a table that every run appends to, with ``run_time`` as its watermark."""
    return TableLayout(
        {**columns, "run_time": TIMESTAMP}, watermark="run_time", **options
    )


def _quarantine_layout(columns: Columns, **options) -> TableLayout:
    return by_run({**columns, "reason": "string"}, **options)


LAYOUTS: dict[str, TableLayout] = {
    "csv_rows": by_run({**CSV_POSITION_SCHEMA, **COMMON_SALES_SCHEMA}),
    "csv_files": by_run(
        {
            "file_name": "string",
            "data_lines": "bigint",
            "malformed_lines": "bigint",
            "first_malformed_line": "bigint",
            "first_error": "string",
            "status": "string",
            "loaded_rows": "bigint",
        }
    ),
    "source_local": by_quarter(
        {**ARRIVAL_SCHEMA, **_LOCAL_ORDER_SCHEMA, **_INSERT_AUDIT_SCHEMA},
        watermark="order_dt",
        defaults=_NULL_ARRIVAL,
    ),
    "source_global": by_quarter(
        {**ARRIVAL_SCHEMA, **_GLOBAL_ORDER_SCHEMA, **_INSERT_AUDIT_SCHEMA},
        watermark="order_dt",
        defaults=_NULL_ARRIVAL,
    ),
    "clean_local": by_quarter(
        {**_LOCAL_ORDER_SCHEMA, **_LINEAGE_SCHEMA, **_INSERT_AUDIT_SCHEMA},
        watermark="order_dt",
    ),
    "clean_global": by_quarter(
        {**_GLOBAL_ORDER_SCHEMA, **_LINEAGE_SCHEMA, **_INSERT_AUDIT_SCHEMA},
        watermark="order_dt",
    ),
    "core_geo": TableLayout(_GEO_SCHEMA, "geo_id"),
    "core_supplier": TableLayout(
        {
            "supplier_id": "bigint",
            "supplier_src_id": "string",
            **_SUPPLIER_SCHEMA,
            **_UPDATE_AUDIT_SCHEMA,
        },
        "supplier_id",
        defaults={"supplier_rating": None},
    ),
    "core_buyer": TableLayout(
        {
            "buyer_id": "bigint",
            "buyer_src_id": "bigint",
            **_BUYER_SCHEMA,
            **_INSERT_AUDIT_SCHEMA,
        },
        "buyer_id",
        defaults=dict.fromkeys(_BUYER_SCHEMA, NOT_AVAILABLE),
    ),
    "core_branch": TableLayout(
        {
            "branch_id": "bigint",
            "branch_src_id": "bigint",
            **_BRANCH_SCHEMA,
            **_UPDATE_AUDIT_SCHEMA,
            **_INSERT_AUDIT_SCHEMA,
        },
        "branch_id",
        defaults=dict.fromkeys(_BRANCH_SCHEMA, UNKNOWN),
    ),
    "core_product": TableLayout(
        _PRODUCT_VERSION_SCHEMA,
        "product_id",
        partition=VALIDITY_PARTITION,
        defaults={"product_name": UNKNOWN, "end_dt": HIGH_DATE, "is_active": "Y"},
    ),
    "core_product_compacted": TableLayout(
        {**_PRODUCT_VERSION_SCHEMA, "merged_versions": "bigint"}
    ),
    "core_time": TableLayout(_TIME_SCHEMA, "time_id"),
    "core_fact": by_quarter(
        {"transaction_id": "bigint", **_FACT_SCHEMA},
        surrogate_key="transaction_id",
        watermark="insert_dt",
    ),
    "core_recent_fact": TableLayout(_FACT_SCHEMA),
    "core_quarters": TableLayout(_QUARTERS_SCHEMA),
    "mart_geo": TableLayout(_GEO_SCHEMA),
    "mart_supplier": TableLayout(
        {"supplier_id": "bigint", **_SUPPLIER_SCHEMA, **_INSERT_AUDIT_SCHEMA}
    ),
    "mart_buyer": TableLayout(
        {"buyer_id": "bigint", **_BUYER_SCHEMA, **_INSERT_AUDIT_SCHEMA}
    ),
    "mart_branch": TableLayout(
        {"branch_id": "bigint", **_BRANCH_SCHEMA, **_INSERT_AUDIT_SCHEMA}
    ),
    "mart_product": TableLayout(
        {"product_id": "bigint", **_PRODUCT_SCHEMA, **_INSERT_AUDIT_SCHEMA}
    ),
    "mart_time": TableLayout(_TIME_SCHEMA),
    "mart_fact": by_quarter(
        {"fact_id": "bigint", **_FACT_SCHEMA},
        surrogate_key="fact_id",
        watermark="insert_dt",
    ),
    "mart_recent_fact": TableLayout(
        {
            **without(_FACT_SCHEMA, "insert_dt", *_LINEAGE_SCHEMA, "source_id"),
            **_INSERT_AUDIT_SCHEMA,
            **_LINEAGE_SCHEMA,
            "source_id": "string",
        }
    ),
    "mart_quarters": TableLayout(_QUARTERS_SCHEMA),
    "load_audit": by_run(
        {
            "source_entity": "string",
            ORDER_QUARTER: "date",
            "load_action": "string",
            "fact_rows": "bigint",
            "revenue": MONEY_TOTAL,
        }
    ),
    "rejected_csv_rows": _quarantine_layout(CSV_LINE_SCHEMA),
    "rejected_source_local": _quarantine_layout(
        {**ARRIVAL_SCHEMA, **_LOCAL_ORDER_SCHEMA}, defaults=_NULL_ARRIVAL
    ),
    "rejected_source_global": _quarantine_layout(
        {**ARRIVAL_SCHEMA, **_GLOBAL_ORDER_SCHEMA}, defaults=_NULL_ARRIVAL
    ),
    "rejected_clean_local": _quarantine_layout(_LOCAL_ORDER_SCHEMA),
    "rejected_clean_global": _quarantine_layout(_GLOBAL_ORDER_SCHEMA),
    "rejected_core_fact": _quarantine_layout(
        {
            "source_entity": "string",
            **without(
                sales_columns("country", "city"), "product_category", "supplier_rating"
            ),
        }
    ),
    "rejected_mart_product": _quarantine_layout(
        {"product_id": "bigint", **_PRODUCT_SCHEMA}
    ),
    "rejected_mart_fact": _quarantine_layout(
        {"transaction_id": "bigint", **without(_FACT_SCHEMA, "insert_dt")}
    ),
}
