"""Tests for table storage: atomic writes, stable surrogate keys, partition pruning and minimal rewrites."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from layered_mart.plans.maintenance import compact, find_unreferenced_folders
from layered_mart.plans.upsert import UpsertBatch, upsert_into
from layered_mart.schemas import TableLayout, by_quarter
from layered_mart.sources.archive import Archive
from layered_mart.storage.files import ConcurrentWriteError, Journal
from layered_mart.storage.scratch import ScratchSpace, get_shared_folder
from layered_mart.storage.table import Table
from tests.odd_archive import write_archive
from tests.rows import make_arrow_table, make_fact, make_df, start_run_at, store, values

MEMBERS_LAYOUT = TableLayout(
    {"key": "bigint", "id": "bigint", "name": "string"}, "key", defaults={"name": "N/A"}
)
SALES_LAYOUT = by_quarter(
    {"id": "bigint", "order_dt": "date", "note": "string"}, watermark="order_dt"
)
THREE_QUARTERS = [
    (1, "2023-12-31", "a"),
    (2, "2024-01-01", "b"),
    (3, "2024-03-31", "c"),
    (4, "2024-04-01", "d"),
]


@pytest.fixture
def members(spark, tmp_path):
    return Table(spark, str(tmp_path / "members"), MEMBERS_LAYOUT)


@pytest.fixture
def sales(spark, warehouse):
    table = warehouse.table("sales", SALES_LAYOUT)
    table.append(make_df(spark, SALES_LAYOUT.columns, THREE_QUARTERS))
    return table


def get_scanned_quarters(df):
    return sorted({path.split("order_quarter=")[1][:10] for path in df.inputFiles()})


def test_reads_use_snapshot_isolation(spark, members):
    members.append(spark.range(2))
    snapshot_df = members.read()
    members.replace(snapshot_df.withColumn("id", col("id") + 10))
    assert (values(snapshot_df, "id"), values(members.read(), "id")) == (
        [0, 1],
        [10, 11],
    )


def test_failed_write_is_not_visible(spark, members):
    members.append(spark.range(2))
    with pytest.raises(Exception, match="disk full"):
        members.replace(
            spark.range(100).selectExpr(
                "IF(id < 99, id, raise_error('disk full')) AS id"
            )
        )
    assert values(Table(spark, members.path, MEMBERS_LAYOUT).read(), "id") == [0, 1]


def test_task_retry_does_not_duplicate_rows_or_keys(spark, members):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    counts = members.append(
        spark.range(100, numPartitions=2).mapInArrow(fail_on_first_attempt, "id bigint")
    )
    keys, ids = zip(*values(members.read(), "key", "id"))
    assert (counts["inserted"], len(set(keys)), sorted(ids)) == (
        100,
        100,
        list(range(100)),
    )


def test_surrogate_keys_of_deleted_rows_are_not_reused(spark, members):
    members.append(spark.range(20))
    used_keys = values(members.read(), "key")
    members.replace(members.read().limit(0))
    members.append(spark.range(1))
    assert values(members.read(), "key")[0] > max(used_keys)


def test_defaults_fill_missing_columns_but_not_nulls(spark, members):
    assert values(members.with_defaults(spark.range(1)), "name") == ["N/A"]
    assert values(
        members.with_defaults(spark.range(1).withColumn("name", lit(None))), "name"
    ) == [None]
    with pytest.raises(ValueError, match="lack id"):
        members.append(spark.range(1).toDF("key"))


def test_append_with_batch_marker_is_idempotent(spark, members):
    for batch_id in (0, 0, 1, 0):
        members.append(spark.range(batch_id, batch_id + 1), mark=("stream", batch_id))
    assert values(members.read(), "id") == [0, 1]


def test_adopted_table_continues_key_sequence_without_modifying_external_files(
    spark, members, tmp_path
):
    export_path = tmp_path / "export.parquet"
    pq.write_table(
        make_arrow_table(MEMBERS_LAYOUT.columns, [{"key": 41, "id": 5, "name": "old"}]),
        export_path,
    )
    original_bytes = export_path.read_bytes()
    members.adopt(str(export_path))
    members.append(spark.range(1, numPartitions=1))
    members.replace(members.read())
    assert values(members.read()) == [(41, 5, "old"), (42, 0, "N/A")]
    assert export_path.read_bytes() == original_bytes


def test_new_surrogate_key_skips_orphaned_foreign_keys_in_adopted_tables(
    spark, warehouse, tmp_path
):
    tables = {
        "core_buyer": [{"buyer_id": 1}],
        "core_fact": [make_fact(1, 1, "2024-01-01", buyer_id=2)],
    }
    archive = Archive(spark, write_archive(tmp_path, tables))
    warehouse.adopt({name: archive.path(name) for name in tables})
    store(warehouse, "core_buyer", {"buyer_src_id": 9})
    assert values(warehouse.read("core_buyer"), "buyer_id") == [1, 3]


def test_journal_rejects_conflicting_concurrent_write(spark, tmp_path):
    first_writer = Journal(spark, str(tmp_path))
    second_writer = Journal(spark, str(tmp_path))
    for entry_no in range(11):
        first_writer.append({"by": "first"}, after=entry_no)
    with pytest.raises(ConcurrentWriteError):
        second_writer.append({"by": "second"}, after=10)
    assert second_writer.latest() == (11, {"by": "first", "entry_no": 11})


def test_date_range_read_prunes_partitions(sales):
    in_range_df = sales.read_dated(date(2024, 3, 31), date(2024, 4, 1))
    assert (values(in_range_df, "id"), get_scanned_quarters(in_range_df)) == (
        [3, 4],
        ["2024-01-01", "2024-04-01"],
    )
    assert get_scanned_quarters(sales.read(since=date(2024, 4, 1))) == ["2024-04-01"]


def test_dropping_latest_partition_rewinds_watermark(sales):
    assert sales.watermark() == date(2024, 4, 1)
    sales.replace_partitions(sales.read().limit(0), ["2024-04-01"])
    assert sales.watermark() == date(2024, 3, 31)


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_upsert_moves_redated_rows_and_rewrites_only_affected_partitions(
    request, session, sales
):
    session = request.getfixturevalue(session)
    table = Table(session, sales.path, SALES_LAYOUT)
    q2_folders = sales.folders(["2024-04-01"])
    batch_df = make_df(
        session,
        SALES_LAYOUT.columns,
        [(1, "2024-05-05", "x"), (3, "2024-03-31", "y"), (9, "2024-07-01", "z")],
    )
    counts = upsert_into(table, batch_df, ["id"], ["order_dt"])
    assert +counts == {"inserted": 1, "updated": 1, "unchanged": 1}
    assert values(table.read()) == [
        (1, "2024-05-05", "a"),
        *THREE_QUARTERS[1:],
        (9, "2024-07-01", "z"),
    ]
    assert table.partitions() == ["2024-01-01", "2024-04-01", "2024-07-01"]
    assert set(q2_folders) < set(table.folders())


def test_batch_key_range_is_pushed_down_to_table_scan(spark, sales, capsys):
    with ScratchSpace(spark) as scratch:
        batch = UpsertBatch.stage(scratch, spark.range(2, 9), ["id"], "id < 4")
        batch.candidates_in(sales).explain("formatted")
    assert (batch.count, batch.left_out) == (2, 5)
    assert "GreaterThanOrEqual(id,2), LessThanOrEqual(id,3)" in capsys.readouterr().out


def test_compaction_preserves_rows_and_leaves_old_folders_for_cleanup(
    spark, warehouse, sales
):
    sales.append(make_df(spark, SALES_LAYOUT.columns, [(5, "2024-04-02", "e")]))
    rows = values(sales.read())
    fragmented_folders = sales.folders(["2024-04-01"])
    assert find_unreferenced_folders(sales) == []
    assert compact(start_run_at(warehouse, "2025-01-01"), "sales", most_folders=1) == 2
    assert (values(sales.read()), len(sales.folders())) == (rows, 3)
    first_write_partition = fragmented_folders[0]
    second_write_root = str(Path(fragmented_folders[1]).parent)
    assert find_unreferenced_folders(sales) == [
        first_write_partition,
        second_write_root,
    ]
    assert all(Path(folder).exists() for folder in fragmented_folders)


def test_scratch_space_uses_shared_folder_and_is_deleted_on_exit(spark):
    with ScratchSpace(spark) as scratch:
        staged = scratch.stage(spark.range(5), highest=F.max("id"))
        staged_file = Path(staged.rows.inputFiles()[0].removeprefix("file://"))
        assert (staged.count, staged.figures["highest"]) == (5, 4)
        assert staged_file.exists() and staged_file.is_relative_to(
            get_shared_folder(spark).removeprefix("file:")
        )
    assert not staged_file.exists()


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
    cluster_session.conf["spark.checkpoint.dir"] = "hdfs:///shared/"
    assert get_shared_folder(cluster_session) == "hdfs:///shared"
