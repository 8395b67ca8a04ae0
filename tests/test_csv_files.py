"""Tests for strict CSV parsing. The malformed lines are synthetic and intentionally invalid."""

import csv
from random import Random

import pytest

from layered_mart.plans.landing import land_lines, land_valid_files
from layered_mart.plans.warehouse import Warehouse
from layered_mart.schemas import CSV_LINE_SCHEMA
from layered_mart.sources.csv_files import (
    IS_DATA_LINE,
    validate_files,
    parse_lines,
    read_lines,
    read_sales,
    read_sales_except,
)
from layered_mart.sources.feeds import GLOBAL, LOCAL
from tests.rows import (
    VALID_CSV_LINE,
    make_df,
    start_run_at,
    values,
    make_csv_line_with_field,
)

# Each case is (column name, raw CSV text, expected parsed value).
VALID_FIELDS = [
    ("order_src_id", " +7 ", 7),
    ("order_src_id", '"-9223372036854775808"', -(2**63)),
    ("order_src_id", "", None),
    ("order_dt", '" 2024-02-29 "', "2024-02-29"),
    ("location", "", None),
    ("location", '""', ""),
    ("location", " padded ", " padded "),
    ("location", '"a, ""b"" \\"', 'a, "b" \\'),
    ("location", '"' + 'x""' * 20_000 + '"', 'x"' * 20_000),
    ("supplier_rating", "4.25", 4.3),
    ("revenue", "-0.005", -0.01),
    ("revenue", "99999999.994", 99999999.99),
    ("profit", "0" * 50 + "1." + "4" * 50, 1.44),
    ("profit", "", None),
]
INVALID_FIELDS = {
    "order_src_id": ['""', " ", "1.0", "1e3", "9223372036854775808", "\t1", "١"],
    "order_dt": ["2023-02-29", "2024-1-5", "2024-01-05T00:00", "0000-01-01", "today"],
    "supplier_rating": ["9.95", "NaN"],
    "revenue": ['"1,204.50"', "99999999.995", "1e2", "-"],
}
MALFORMED_LINES = {
    "": "blank line",
    VALID_CSV_LINE + ",": "16 fields instead of 15",
    VALID_CSV_LINE.rpartition(",")[0]: "14 fields instead of 15",
    VALID_CSV_LINE.replace("Town", '"Town'): "broken quoting",
    VALID_CSV_LINE.replace("Town", 'To"wn'): "broken quoting",
    VALID_CSV_LINE.replace("Town", '"To"wn'): "broken quoting",
}


def make_file_lines(spark, **files):
    lines = [
        (name, n, "LOCAL", text)
        for name, data in files.items()
        for n, text in enumerate([VALID_CSV_LINE, *data], start=1)
    ]
    return make_df(spark, CSV_LINE_SCHEMA, lines)


def parse_data_lines(spark, raw_lines):
    return parse_lines(make_file_lines(spark, a=raw_lines)).filter(IS_DATA_LINE)


def test_fields_are_cast_to_declared_schema(spark):
    parsed = parse_data_lines(
        spark,
        [make_csv_line_with_field(column, text) for column, text, _ in VALID_FIELDS],
    )
    rows = [dict(zip(parsed.columns, row)) for row in values(parsed)]
    actual = [
        (row["reason"], row[column])
        for row, (column, *_) in zip(rows, VALID_FIELDS, strict=True)
    ]
    assert actual == [(None, value) for *_, value in VALID_FIELDS]


def test_malformed_lines_have_rejection_reason(spark):
    reasons = {
        make_csv_line_with_field(name, text): f"invalid {name}"
        for name, raw_values in INVALID_FIELDS.items()
        for text in raw_values
    }
    reasons |= MALFORMED_LINES
    assert dict(values(parse_data_lines(spark, reasons), "line", "reason")) == reasons


def test_csv_round_trip_preserves_values_and_line_numbers_across_splits(
    spark, tmp_path
):
    rng, expected = Random(2), []
    for name in ("a.csv", "b.csv"):
        regions = [
            "".join(rng.choices("ab ,\"\\'é漢", k=rng.randrange(1, 12)))
            for _ in range(300)
        ]
        with open(tmp_path / name, "w", newline="", encoding="utf-8") as file:
            rows = (
                [*VALID_CSV_LINE.split(",")[:3], region, *VALID_CSV_LINE.split(",")[4:]]
                for region in regions
            )
            csv.writer(file).writerows([GLOBAL.file_columns, *rows])
        expected += [
            (name, line_no, region) for line_no, region in enumerate(regions, start=2)
        ]
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    run = Warehouse(session, str(tmp_path / "warehouse")).start_run()
    landed = values(
        land_lines(run, read_lines(session, {GLOBAL: f"{tmp_path}/*.csv"})),
        "file_name",
        "line_no",
        "city",
    )
    assert [
        (path.rpartition("/")[2], line_no, region) for path, line_no, region in landed
    ] == expected
    assert values(read_sales(session, GLOBAL, f"{tmp_path}/*.csv"), "region") == sorted(
        row[2] for row in expected
    )


def test_line_numbers_are_independent_per_feed(spark, warehouse, tmp_path):
    (tmp_path / "l.csv").write_text("header\nx\n\ny")
    (tmp_path / "g.csv").write_text("header\nz\n")
    land_lines(
        warehouse.start_run(),
        read_lines(spark, {LOCAL: f"{tmp_path}/l.csv", GLOBAL: f"{tmp_path}/g.csv"}),
    )
    expected = [
        ("GLOBAL", 2, "z"),
        ("LOCAL", 2, "x"),
        ("LOCAL", 3, ""),
        ("LOCAL", 4, "y"),
    ]
    assert (
        values(warehouse.read("rejected_csv_rows"), "source_entity", "line_no", "line")
        == expected
    )


def test_read_sales_distinguishes_empty_from_null_and_fails_on_malformed_value(
    spark, tmp_path
):
    (tmp_path / "a.csv").write_text(
        "\n".join(
            [
                "header",
                make_csv_line_with_field("location", ""),
                make_csv_line_with_field("location", '""'),
            ]
        )
    )
    assert values(read_sales(spark, LOCAL, str(tmp_path)), "location") == [None, ""]
    (tmp_path / "b.csv").write_text(
        "header\n" + make_csv_line_with_field("profit", "lots")
    )
    with pytest.raises(Exception, match="b.csv"):
        read_sales(spark, LOCAL, str(tmp_path)).collect()


@pytest.mark.parametrize(
    "fault",
    [make_csv_line_with_field("product_src_id", "oops"), "", VALID_CSV_LINE + ","],
)
def test_read_sales_fails_on_malformed_line_despite_filters_and_column_pruning(
    spark, tmp_path, fault
):
    (tmp_path / "a.csv").write_text(
        "\n".join(["header", VALID_CSV_LINE, fault, VALID_CSV_LINE])
    )
    sales = read_sales(spark, LOCAL, str(tmp_path))
    aggregates = sales.selectExpr("sum(revenue)"), sales.selectExpr("count(*)")
    for query in (*aggregates, sales.filter("revenue < 0"), sales.limit(1)):
        with pytest.raises(Exception, match="a.csv, line 3"):
            query.collect()


def test_files_are_validated_in_place_across_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    (tmp_path / "bad.csv").write_text(
        "\n".join(
            ["header", *[VALID_CSV_LINE] * 60, "junk", *[VALID_CSV_LINE] * 30, "header"]
        )
    )
    (tmp_path / "good.csv").write_text("\n".join([VALID_CSV_LINE] * 50))
    validation_results = validate_files(session, LOCAL, str(tmp_path))
    actual = values(
        validation_results,
        "data_lines",
        "malformed_lines",
        "first_malformed_line",
        "first_error",
    )
    assert actual == [(49, 0, None, None), (92, 2, 62, "1 fields instead of 15")]
    assert (
        read_sales_except(
            session,
            LOCAL,
            str(tmp_path),
            validation_results.filter("status = 'FAILED'"),
        ).count()
        == 49
    )


def test_landing_quarantines_malformed_lines_and_is_idempotent(spark, warehouse):
    for _ in range(2):
        landed = land_lines(
            start_run_at(warehouse, "2025-01-01"),
            make_file_lines(spark, a=[VALID_CSV_LINE, "junk", VALID_CSV_LINE]),
        )
    assert (
        values(landed, "line_no")
        == values(warehouse.read("csv_rows"), "line_no")
        == [2, 4]
    )
    rejected = values(
        warehouse.read("rejected_csv_rows"), "file_name", "line_no", "line", "reason"
    )
    assert rejected == [("a", 3, "junk", "1 fields instead of 15")]


def test_file_with_any_malformed_line_is_rejected(spark, warehouse):
    lines = make_file_lines(
        spark,
        bad=[VALID_CSV_LINE, make_csv_line_with_field("order_dt", "soon"), ""],
        empty=[],
        good=[VALID_CSV_LINE, VALID_CSV_LINE],
    )
    assert values(
        land_valid_files(start_run_at(warehouse, "2025-01-01"), lines), "file_name"
    ) == ["good", "good"]
    assert values(
        warehouse.read("csv_files"),
        "file_name",
        "status",
        "first_malformed_line",
        "first_error",
    ) == [
        ("bad", "FAILED", 3, "invalid order_dt"),
        ("empty", "SUCCESS", None, None),
        ("good", "SUCCESS", None, None),
    ]
