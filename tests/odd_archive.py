"""Generate a small edge-case archive with as many key and value collisions as possible.

All rows are synthetic, and the malformed CSV lines are intentional. Values have low
cardinality, each key is skewed so that one value covers about a third of the rows, line IDs
are not in delivery order, and some dates precede the earliest watermark.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from layered_mart.schemas import AMOUNT_COLUMNS, DIMENSION_KEYS
from layered_mart.sources.archive import ARCHIVED_COLUMNS
from layered_mart.sources.feeds import FEEDS, Feed
from tests.rows import OPEN_END_DATE, make_arrow_table

DELIVERY_DAYS = (
    date(2024, 3, 30),
    date(2024, 6, 30),
    date(2024, 7, 1),
    date(2024, 10, 20),
)
OLD_DAYS = (
    "1899-12-31",
    "1900-01-01",
    "2021-01-01",
    "2022-12-31",
    "2023-02-15",
    "2023-04-01",
    "2023-08-14",
)
LOAD_TIMES = (
    None,
    "2021-03-01",
    "2022-06-01",
    "2023-11-19 02:00:00",
    "2023-11-20 02:00:00",
)
PLACES = ("N/A", "", "Åby", "Åby", "åby ", "UNKNOWN", "x" * 60)
CATEGORIES = ("Hats", "hats", "N/A", "", 'Kids\' "Wear", \\small')
SUPPLIER_NAMES = ("A", "A-B", " a", "N/A", "Émile", "ÉMILE", "𝔸" * 300)
SUPPLIER_COUNTRIES = ("C", "B-C", "N/A")
SAMPLE_AMOUNTS = ("10.00", "10.01", "0.00", "-10.00", "99999999.99", "250.50")


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = Random(seed)
    core_facts = _generate_core_facts(rng)
    return {
        **{f"{feed.name}_feed": _generate_feed_lines(rng, feed) for feed in FEEDS},
        **_generate_dimensions(rng),
        "core_product": _generate_product_versions(rng),
        "core_fact": core_facts,
        "mart_fact": _generate_mart_facts(rng, core_facts),
        "csv_lines": _generate_csv_lines(rng),
        "run_log": _generate_run_log(rng),
    }


def write_archive(folder: Path, tables: Mapping[str, list[dict]]) -> str:
    """Write every archive table as Parquet; tables missing from ``tables`` are written empty."""
    for name, columns in ARCHIVED_COLUMNS.items():
        pq.write_table(
            make_arrow_table(columns, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def _skewed_choice(rng: Random, choices: Sequence):
    return choices[0] if rng.random() < 1 / 3 else rng.choice(choices)


def _generate_sale(rng: Random, feed: Feed, delivered_on: date) -> dict:
    recent_day = delivered_on - timedelta(
        rng.choice((0, 0, 1, 1, 2, 31, 32, 46, 47, 92, 111))
    )
    sale = {
        "order_src_id": _skewed_choice(rng, range(-1, 70)),
        "order_dt": rng.choice(OLD_DAYS) if rng.random() < 0.15 else recent_day,
        **{name: _skewed_choice(rng, PLACES) for name in feed.file_places},
        "product_src_id": _skewed_choice(rng, range(25)),
        "product_category": _skewed_choice(rng, CATEGORIES),
        "supplier_name": _skewed_choice(rng, SUPPLIER_NAMES),
        "supplier_country": _skewed_choice(rng, SUPPLIER_COUNTRIES),
        "supplier_rating": rng.choice(("0.9", "1.0", "3.5", "5.0", "5.1", "-9.9")),
        "buyer_src_id": _skewed_choice(rng, (*range(9), 2**63 - 1)),
        "branch_src_id": _skewed_choice(rng, range(7)),
        **{name: _skewed_choice(rng, SAMPLE_AMOUNTS) for name in AMOUNT_COLUMNS},
    }
    return {
        name: None if rng.random() < 0.03 else value for name, value in sale.items()
    }


def _generate_feed_lines(rng: Random, feed: Feed) -> list[dict]:
    line_ids, lines = rng.sample(range(1000), 400), []
    for day in DELIVERY_DAYS:
        sales = [_generate_sale(rng, feed, day) for _ in range(50)]
        if day == DELIVERY_DAYS[0]:
            # Include one valid delivery so that strict loads also exercise the success path.
            sales = list(
                {
                    sale["order_src_id"]: sale
                    for sale in sales
                    if None not in sale.values()
                }.values()
            )
        lines += [
            {"line_id": line_ids.pop(), "delivered_on": day, **sale}
            for sale in sales + sales[:3]
        ]
    lines += rng.choices(lines, k=15)
    return rng.sample(lines, len(lines))


def _generate_dimensions(rng: Random) -> dict[str, list[dict]]:
    suppliers = [
        (name, country) for name in SUPPLIER_NAMES[:5] for country in SUPPLIER_COUNTRIES
    ]
    days = [*map(date.fromisoformat, OLD_DAYS[1:]), *DELIVERY_DAYS[:2]]
    members = {
        "geo": [
            {
                "country": _skewed_choice(rng, PLACES),
                "city": _skewed_choice(rng, PLACES),
            }
            for _ in range(14)
        ],
        "supplier": [
            {
                "supplier_src_id": f"{name}-{country}",
                "supplier_name": name,
                "supplier_country": country,
                "supplier_rating": rng.choice((None, "3.5", "5.0")),
            }
            for name, country in suppliers
        ],
        "buyer": [
            {
                "buyer_src_id": src_id,
                "buyer_name": _skewed_choice(rng, PLACES),
                "buyer_country": country,
            }
            for src_id, country in enumerate(("N/A", None, "C") * 3)
        ],
        "branch": [
            {
                "branch_src_id": src_id,
                "branch_name": name,
                "branch_region": rng.choice(("UNKNOWN", "West")),
            }
            for src_id, name in zip(
                (0, 1, 2, 3, 4, 99), ("UNKNOWN", "unknown", "Main") * 2
            )
        ],
        "time": [
            {
                "order_date": day,
                "cal_year": day.year,
                "cal_quarter": (day.month + 2) // 3,
                "cal_month": day.month,
                "iso_week": day.isocalendar().week,
                "cal_day": day.day,
            }
            for day in days
        ],
    }
    return {
        f"core_{name}": [
            {
                f"{name}_id": key,
                **member,
                **dict.fromkeys(("insert_dt", "last_updated"), rng.choice(LOAD_TIMES)),
            }
            for key, member in enumerate(rows, start=1)
        ]
        for name, rows in members.items()
    }


def _generate_product_versions(rng: Random) -> list[dict]:
    return [
        {
            "product_id": key,
            "product_src_id": _skewed_choice(rng, range(22)),
            "product_name": "Cap",
            "product_category": _skewed_choice(rng, CATEGORIES),
            "supplier_id": _skewed_choice(rng, range(1, 40)),
            "start_dt": rng.choice(
                (*OLD_DAYS, "2023-01-01", "2025-01-01", "2025-01-02")
            ),
            "end_dt": _skewed_choice(
                rng, (OPEN_END_DATE, OPEN_END_DATE, None, *OLD_DAYS)
            ),
            "is_active": rng.choice("YNy"),
            "last_updated": rng.choice(LOAD_TIMES),
        }
        for key in range(1, 121)
    ]


def _generate_core_facts(rng: Random) -> list[dict]:
    days = (*OLD_DAYS, *map(str, DELIVERY_DAYS))
    keys = sorted(
        {
            (_skewed_choice(rng, range(-1, 60)), _skewed_choice(rng, days[::-1]))
            for _ in range(200)
        }
    )
    return [
        {
            "transaction_id": 3 * index + 1,
            "order_id": order_id,
            "order_dt": order_dt,
            **{key: _skewed_choice(rng, range(1, 18)) for key in DIMENSION_KEYS},
            "product_id": _skewed_choice(rng, range(1, 130)),
            **{name: _skewed_choice(rng, SAMPLE_AMOUNTS) for name in AMOUNT_COLUMNS},
            "insert_dt": rng.choice(
                (*LOAD_TIMES, "2023-12-31 02:00:00", "2024-01-01 02:00:00")
            ),
            "source_system": "SRC",
            "source_entity": _skewed_choice(rng, ("GLOBAL", "LOCAL", "LOCAL", "local")),
            "source_id": "typed by hand",
            "shipping_type": rng.choice((None, "N/A", "")),
            "shipping_cost": rng.choice((None, "0.00")),
        }
        for index, (order_id, order_dt) in enumerate(rng.sample(keys, len(keys)))
    ]


def _generate_mart_facts(rng: Random, core_facts: list[dict]) -> list[dict]:
    overrides = (
        {},
        {},
        {"revenue": "1.00"},
        {"shipping_type": None},
        {"geo_id": 2, "profit": "0"},
        {"order_id": 999},
    )
    return [
        {
            **_skewed_choice(rng, core_facts),
            "fact_id": key,
            "insert_dt": rng.choice(LOAD_TIMES),
            **rng.choice(overrides),
        }
        for key in range(1, 121)
    ]


def _generate_csv_lines(rng: Random) -> list[dict]:
    def generate_line(feed: Feed) -> str:
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(
            _generate_sale(rng, feed, DELIVERY_DAYS[-1]).values()
        )
        return buffer.getvalue()

    lines = []
    for feed in FEEDS:
        malformed_lines = [
            "",
            generate_line(feed) + ",",
            '"' + generate_line(feed),
            "x" + generate_line(feed),
            ",".join(feed.file_columns),
        ]
        files = {
            "sound.csv": [generate_line(feed) for _ in range(40)],
            "Ünsound/ [1]%=.csv": [
                *(generate_line(feed) for _ in range(10)),
                *malformed_lines,
                ' 7 ,2024-01-01,"",,,,,,4.95,,,,,,',
            ],
            "only a header.csv": [],
        }
        lines += [
            {
                "file_name": f"_{feed.name} {name}",
                "line_no": line_no,
                "source_entity": feed.entity,
                "line": content,
            }
            for name, data in files.items()
            for line_no, content in enumerate([generate_line(feed), *data], start=1)
        ]
    return rng.sample(lines, len(lines))


def _generate_run_log(rng: Random) -> list[dict]:
    return [
        {
            "log_id": key,
            "procedure_name": _skewed_choice(
                rng, ("load_core_geo", "full_load", "FULL_LOAD", None)
            ),
            "execution_time": _skewed_choice(
                rng, (*(f"2024-01-{day:02d}" for day in range(1, 25)), None)
            ),
            "rows_inserted": rng.choice((None, 0, 2**31 - 1)),
            "status_message": rng.choice(
                (None, "SUCCESS", " success ", "STARTED", "Failed: no space", "?")
            ),
        }
        for key in range(1, 121)
    ]
