"""Streaming results must match batch results despite out-of-order input, stops, crashes and restarts."""

import random
import re
import shutil
from itertools import count
from pathlib import Path

import pytest
from pyspark import SparkFiles
from pyspark.errors import StreamingQueryException
from pyspark.sql.types import StructType

from tests.comparison import (
    assert_matches_sql,
    run_query,
    collect_rows,
    find_table_scans,
)
from tests.datasets import (
    make_edge_case_tables,
    make_small_dataset,
    write_file,
    write_tables,
)
from tillbook.settings import overridden
from tillbook.sources.outputs import Output
from tillbook.sql_text import expand_subqueries, load_query_sql
from tillbook.streaming import intake, live_table, queries, runner
from tillbook.streaming.live_table import LiveTable
from tillbook.streaming.runner import StreamRun

STREAMED_TABLES_BY_QUERY = {
    queries.stream_order_intake: ["incoming_orders"],
    queries.stream_dedup_orders: ["incoming_orders"],
    queries.stream_hourly_intake: ["incoming_items"],
    queries.stream_order_line_match: ["incoming_items", "incoming_orders"],
    queries.stream_monthly_revenue: ["order_items"],
    queries.stream_sales_kpis: ["sales_orders"],
    queries.stream_churn_kpis: ["incoming_customers"],
}


class IncrementalSource:
    """A source folder whose streamed tables are written in two halves, with rows in random order."""

    def __init__(self, folder: Path, streamed_tables: list[str]):
        self.folder = folder
        self.source = str(folder)
        tables = make_edge_case_tables(seed=1)
        self.waiting = {
            name: random.Random(0).sample(tables[name], len(tables[name]))
            for name in streamed_tables
        }
        for name in tables.keys() - streamed_tables:
            write_file(folder / f"{name}.parquet", name, tables[name])

    def deliver(self, part: int) -> None:
        for name, rows in self.waiting.items():
            write_file(
                self.folder / f"{name}.parquet" / f"part-{part}.parquet",
                name,
                rows[part::2],
            )


def delete_last_commit(output: Path) -> None:
    """Delete the checkpoint commit for batch 1 to simulate a crash between writing a batch and committing it."""
    for commit in [
        *output.glob("checkpoints/*/commits/1"),
        *output.glob("checkpoints/*/commits/.1.crc"),
    ]:
        commit.unlink()


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (queries.stream_order_intake, "latest_orders"),
        (queries.stream_sales_kpis, "sales_cards"),
    ],
)
def test_backlog_is_processed_in_micro_batches_visible_to_readers(
    spark, tmp_path, monkeypatch, job, table
):
    monkeypatch.setattr(runner, "BATCH_BYTES_PER_CORE", 1)
    feed = IncrementalSource(tmp_path / "in box", STREAMED_TABLES_BY_QUERY[job])
    output = tmp_path / "out box"
    feed.deliver(0)
    feed.deliver(1)
    job(spark, feed.source, str(output))
    assert_matches_sql(
        LiveTable.open(spark, str(output), table).read(),
        load_query_sql(job),
        feed.source,
    )
    assert {folder.name for folder in output.glob("*/batch=*")} == {
        "batch=0",
        "batch=1",
    }


def test_state_stores_do_not_preallocate_disk_space(spark, awkward, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    local_folder = Path(SparkFiles.getRootDirectory()).parent
    existing_manifests = set(local_folder.rglob("MANIFEST-*"))
    queries.stream_order_line_match(spark, awkward)
    manifest_stats = [
        path.stat()
        for path in set(local_folder.rglob("MANIFEST-*")) - existing_manifests
    ]
    assert manifest_stats and all(
        stat.st_blocks * 512 - stat.st_size < 2**20 for stat in manifest_stats
    )


def test_deduplication_does_one_state_lookup_per_new_record(spark, tmp_path, configure):
    configure({"spark.sql.shuffle.partitions": "2"})
    records = [
        (key, "2025-02-01 10:00", key, 1, "2025-02-01", "") for key in range(100)
    ]
    run = StreamRun(
        write_tables(tmp_path / "in", incoming_orders=records),
        Output(spark, str(tmp_path / "out")),
    )
    run.append_to(
        "records", intake.deduplicate_stream(run.read("incoming_orders")), run.output
    )
    [query] = run._queries
    run.wait()
    [state] = query.lastProgress.stateOperators
    assert (
        state.customMetrics["rocksdbGetCount"]
        == state.customMetrics["rocksdbPutCount"]
        == len(records)
    )


def test_stream_join_matches_edge_cases_after_restart_from_state_with_row_tracking(
    spark, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "2"})
    job = queries.stream_order_line_match
    source = tmp_path / "in"
    output = tmp_path / "out"
    sent = "2025-02-01 10:00"
    # These records, including the malformed ones, are synthetic test data.
    line = (1, sent, None, 20, 1, "2", "10", "")
    order = (1, "2025-02-01 11:00", 20, 1, "2025-02-01", None)
    lines = [
        (2, sent, 2, 20, 1, "1", "5", None),
        (3, sent, 3, None, 1, "1", "5", ""),
        (4, sent, 4, 20, 1, *[""] * 3),
    ]
    orders = [
        (2, sent, 20, 1, "2025-02-01", ""),
        (3, sent, None, 1, "2025-02-01", ""),
        (4, sent, 20, 1, "soon", ""),
    ]

    def ingest_and_join(part: int, **feeds: list[tuple]) -> list[tuple]:
        for name, rows in feeds.items():
            write_file(source / f"{name}.parquet" / f"part-{part}.parquet", name, rows)
        joined_df = job(spark, str(source), str(output))
        return sorted(
            collect_rows(
                joined_df.select(
                    "line_record_id", "order_record_id", "status", "net_revenue"
                )
            )
        )

    with overridden(
        spark, {"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"}
    ):
        assert ingest_and_join(
            0, incoming_items=[line, line], incoming_orders=[order, order]
        ) == [(1, 1, None, 20)]
    assert ingest_and_join(
        1, incoming_items=[line, *lines], incoming_orders=[order, *orders]
    ) == [
        (1, 1, None, 20),
        (1, 2, "completed", 20),
        (2, 1, None, None),
        (2, 2, "completed", None),
    ]


def test_missing_feed_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="incoming_orders"):
        queries.stream_order_intake(spark, str(tmp_path))


def test_invalid_order_records_are_quarantined_once(spark, awkward, tmp_path):
    queries.stream_order_intake(spark, awkward, str(tmp_path))
    quarantined_df = spark.read.parquet(
        str(tmp_path / "quarantine" / "incoming_orders.parquet")
    )
    sql = """
        SELECT record_id, coalesce(defect, 'no_id') FROM $order_records WHERE defect IS NOT NULL OR order_id IS NULL"""
    assert sorted(collect_rows(quarantined_df.select("record_id", "reason"))) == sorted(
        run_query(awkward, expand_subqueries(sql))
    )


def test_continuous_run_processes_new_files_until_failure(spark, tmp_path):
    feed = IncrementalSource(tmp_path / "in", ["sales_orders"])
    batch_sizes = []
    feed.deliver(0)

    def process_batch(orders, batch_id):
        batch_sizes.append(orders.count())
        if batch_id:
            raise RuntimeError("enough")
        feed.deliver(1)

    run = StreamRun(
        feed.source, Output(spark, str(tmp_path / "out")), every="100 milliseconds"
    )
    run.start("sizes", run.read("sales_orders").writeStream.foreachBatch(process_batch))
    with pytest.raises(StreamingQueryException, match="enough"):
        run.wait()
    assert batch_sizes == [250, 250] and not spark.streams.active


def test_live_table_compacts_upserts_and_supports_time_travel(spark, tmp_path):
    table = LiveTable(
        Output(spark, str(tmp_path)),
        "latest",
        StructType.fromDDL("k int, v int"),
        ["k"],
        max_change_sets=2,
    )
    assert table.read().isEmpty()
    snapshots = [{}]
    for batch in range(5):
        table.upsert(
            spark.sql(
                f"SELECT * FROM VALUES ({batch % 3}, {batch}), (9, {batch}) AS changes(k, v)"
            ),
            batch,
        )
        snapshots.append(snapshots[-1] | {batch % 3: batch, 9: batch})
    for batch, snapshot in enumerate(snapshots):
        assert sorted(collect_rows(table.read(before=batch))) == sorted(
            snapshot.items()
        )
    assert {Path(file).parts[-3] for file in table.read(before=3).inputFiles()} == {
        "batch=2"
    }
    with pytest.raises(RuntimeError, match="ahead of the stream's checkpoint"):
        table.upsert(table.read(), 0)


def test_compaction_rewrites_only_changed_partitions_with_low_write_amplification(
    spark, tmp_path, monkeypatch
):
    schema = StructType.fromDDL("id long")
    table = LiveTable(
        Output(spark, str(tmp_path)),
        "seen",
        schema,
        partition="id div 100",
        max_change_sets=2,
    )
    table.upsert(spark.range(3), 0)
    for batch in range(1, 12):
        table.upsert(spark.range(100 + batch, 101 + batch), batch)
    assert [folder.parent.name for folder in tmp_path.glob("seen/*/part=0")] == [
        "batch=0"
    ]
    assert (
        spark.read.parquet(str(tmp_path / "seen")).count() <= 3 * 14
        and len(table.obsolete_folders()) >= 6
    )

    (tmp_path / "seen" / "_latest").unlink()
    for folder in table.obsolete_folders():
        shutil.rmtree(folder.removeprefix("file:"))
    monkeypatch.delattr(live_table, "matching")
    keys = [(key,) for key in (0, 1, 2, *range(101, 112))]
    assert (
        sorted(collect_rows(LiveTable.open(spark, str(tmp_path), "seen").read()))
        == keys
    )
    assert sorted(collect_rows(table.read(before=11))) == keys[:-1]


@pytest.mark.parametrize(
    ("job", "row", "pushed"),
    [
        (
            queries.stream_sales_kpis,
            (5, 2, "2024-02-01", "completed"),
            {"order_items": 5, "customers": 2},
        ),
        (
            queries.stream_monthly_revenue,
            (6, 5, 2, 3, 500, 5),
            {"sales_orders": 5, "customers": 2},
        ),
        (
            queries.stream_churn_kpis,
            (1, "2025-02-01", 3, "N", "e", "r", "s", "2023-01-20", "0", ""),
            {"customers": 3},
        ),
    ],
)
def test_batch_key_filters_are_pushed_down_to_table_scans(
    spark, tmp_path, written_plans, job, row, pushed
):
    job(
        spark,
        write_tables(
            tmp_path, **make_small_dataset() | {STREAMED_TABLES_BY_QUERY[job][0]: [row]}
        ),
    )
    for table, key in pushed.items():
        first_scan = find_table_scans(f"{table}.parquet", *written_plans)[0]
        assert re.search(
            rf"GreaterThanOrEqual\(\w+_id,{key}\), LessThanOrEqual\(\w+_id,{key}\)",
            first_scan,
        )
