"""Tests that streaming jobs match batch results regardless of row order, batching and restarts."""

import os
import random
import shutil
import time
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from shelfgauge import plain_sql
from shelfgauge.operators import cleaning, loading
from shelfgauge.plans import baskets, ingest, loads, sql_reports
from shelfgauge.sources.snapshots import Draft, Snapshot, revising
from shelfgauge.sources.storage import Folder
from shelfgauge.streaming import batches, jobs
from tests.helpers import (
    assert_matches_plain_sql,
    assert_same_rows,
    physical_plan,
    read_table,
    run_sql,
    to_sorted_tuples,
    write_table,
)
from tests.samples import sample_date, write_store_folders, write_prices


class ShuffledStreamSource:
    """A copy of the source tables that delivers one table's rows in random order, file by file."""

    def __init__(self, source: str, target: Path, table: str, files: int = 5):
        shutil.copytree(
            source, target, ignore=shutil.ignore_patterns(f"{table}.parquet")
        )
        target.chmod(0o755)
        rows = read_table(source, table)
        random.Random(3).shuffle(rows)
        self.location, self._table = str(target), table
        self._waiting = [rows[i::files] for i in range(files)]

    def deliver(self, files: int) -> None:
        for _ in range(files):
            write_table(
                self.location,
                self._table,
                self._waiting.pop(),
                f"part{len(self._waiting)}",
            )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_daily_store_prices, "fact_prices"),
        (jobs.stream_basket_cost, "fact_prices"),
        (jobs.stream_price_alerts, "master_rows"),
    ],
)
def test_rows_are_processed_exactly_once_despite_failures_before_and_after_publish(
    spark, awkward_tables, tmp_path, output, stopping, monkeypatch, job, table
):
    monkeypatch.setattr(batches, "MAX_REVISIONS", 3)
    feed = ShuffledStreamSource(awkward_tables, tmp_path / "feed", table)

    def run():
        return job(spark, feed.location, output=output, files_per_batch=1)

    feed.deliver(1)
    run()
    feed.deliver(4)
    with stopping(Folder, "publish_text"):
        run()
    with stopping(Folder, "publish_text", after=True):
        run()
    assert_matches_plain_sql(run(), job.__name__, awkward_tables)
    assert_matches_plain_sql(run(), job.__name__, awkward_tables)
    assert Snapshot.latest(spark, output).version == 5


def test_product_upsert_applies_late_rows_and_preserves_ids(
    spark, tables, tmp_path, output, stopping, monkeypatch
):
    monkeypatch.setattr(batches, "MAX_REVISIONS", 2)
    feed = ShuffledStreamSource(tables, tmp_path / "feed", "master_rows", files=4)

    def run():
        return jobs.stream_product_upsert(
            spark, feed.location, output=output, files_per_batch=1
        )

    feed.deliver(1)
    initial_ids = set(to_sorted_tuples(run(), "product_name", "product_id"))
    feed.deliver(3)
    with stopping(Folder, "publish_text", after=True):
        run()
    products = run()
    expected = run_sql(tables, plain_sql.build_statement("master_products"))
    assert_same_rows(products.drop("product_id"), expected)
    ids = to_sorted_tuples(products, "product_name", "product_id")
    assert initial_ids <= set(ids) and len({key for _, key in ids} - {None}) == len(ids)


def test_small_upsert_filters_rows_before_shuffle(spark, output, monkeypatch):
    plans, original_write = [], Draft.write

    def record_plan_and_write(draft, name, rows, **options):
        plans.append(physical_plan(rows))
        return original_write(draft, name, rows, **options)

    monkeypatch.setattr(Draft, "write", record_plan_and_write)
    for size in (1_000, 1, 1):
        with revising(Snapshot.latest(spark, output), "job") as draft:
            batches.upsert(
                draft, "ids", ["id"], spark.range(size), lambda df: df.distinct()
            )
    plan_below_semi_join = plans[-1].partition("LeftSemi")[2].partition("FileScan")[0]
    assert "BroadcastHashJoin" in plans[-1] and "Exchange" not in plan_below_semi_join


def test_each_sheet_is_ingested_or_logged_once(spark, medium_tables, tmp_path, output):
    feed = ShuffledStreamSource(
        medium_tables, tmp_path / "feed", "sheet_files", files=3
    )
    feed.deliver(2)
    jobs.stream_sheet_ingest(spark, feed.location, output=output, files_per_batch=1)
    # Delete the last batch's commit log entry so Spark treats it as incomplete and replays it.
    for commit_file in ("1", ".1.crc"):
        Path(output, "_checkpoint", "commits", commit_file).unlink()
    feed.deliver(1)
    ingested = jobs.stream_sheet_ingest(spark, feed.location, output=output)

    raw = ingest.csv_sheet_scan(spark, medium_tables)
    assert_same_rows(
        ingested,
        cleaning.clean_raw_prices(
            raw.union(ingest.workbook_sheet_scan(spark, medium_tables))
        ),
    )
    skipped = (
        Snapshot.latest(spark, output).read("sheet_log").where("status != 'loaded'")
    )
    expected = ingest.sheet_file_log(spark, medium_tables).where("status != 'loaded'")
    assert (
        to_sorted_tuples(skipped, "file_id", "status")
        == to_sorted_tuples(expected, "file_id", "status")
        != []
    )


def test_sheets_are_ingested_from_drop_folders_regardless_of_file_age(
    spark, tmp_path, output
):
    folders = write_store_folders(
        tmp_path, {("A", "2026-01-02.csv"): b"Name,Price\nTea,KES 5\n"}
    )
    ingested = jobs.stream_sheet_ingest(
        spark, str(tmp_path), output=output, folders=folders
    )
    assert ingested.count() == 1
    write_store_folders(tmp_path, {("A", "01-01-2026.csv"): b"product_name\nLate\n"})
    one_month_ago = time.time() - 30 * 86_400
    os.utime(tmp_path / "A" / "01-01-2026.csv", (one_month_ago, one_month_ago))
    ingested = jobs.stream_sheet_ingest(
        spark, str(tmp_path), output=output, folders=folders
    )
    assert to_sorted_tuples(ingested, "product_name", "price") == [
        ("Late", None),
        ("Tea", 5.0),
    ]


def test_in_progress_upload_is_ingested_after_completion(
    spark, tmp_path, output, stopping
):
    files = {("A", "2026-01-02.csv"): b"", ("A", "2026-01-03.csv"): b"Name\nJam\n"}
    folders = write_store_folders(tmp_path, files)

    def run():
        options = {"output": output, "folders": folders, "files_per_batch": 1}
        ingested = jobs.stream_sheet_ingest(spark, str(tmp_path), **options)
        sheet_log = Snapshot.latest(spark, output).read("sheet_log")
        return to_sorted_tuples(ingested, "product_name"), to_sorted_tuples(
            sheet_log, "status"
        )

    assert run() == ([("Jam",)], [("loaded",), ("unreadable",)])
    write_store_folders(tmp_path, {("A", "2026-01-02.csv"): b"Name\nTea\n"})
    with stopping(Folder, "publish_text"):
        run()
    assert run() == run() == ([("Jam",), ("Tea",)], [("loaded",), ("loaded",)])


@pytest.mark.parametrize(
    ("job", "report"),
    [
        (jobs.stream_daily_store_prices, sql_reports.daily_store_prices),
        (jobs.stream_basket_cost, baskets.daily_basket_cost),
    ],
)
def test_stream_over_unversioned_tables_resumes_after_in_place_append(
    spark, small_tables, tmp_path, output, monkeypatch, job, report
):
    monkeypatch.setattr(loading, "MIN_FACTS_PER_PARTITION", 1)
    feed = ShuffledStreamSource(small_tables, tmp_path / "feed", "fact_prices", files=2)
    feed.deliver(1)
    job(spark, feed.location, output=output)
    feed.deliver(1)
    loads.warehouse_append(spark, feed.location, output=feed.location)
    result = job(spark, feed.location, output=output, files_per_batch=9)
    expected = report(spark, feed.location)
    assert_same_rows(result.select(expected.columns), expected)
    assert Snapshot.latest(spark, output).version > 2


def test_stream_reads_shared_and_appended_facts_from_warehouse_copy(
    spark, small_tables, output
):
    loads.warehouse_append(spark, small_tables, output=output)
    streamed = jobs.stream_daily_store_prices(spark, output)
    assert_same_rows(streamed, sql_reports.daily_store_prices(spark, output))


def test_micro_batch_writes_only_changed_dates(spark, tmp_path, output):
    source = write_prices(tmp_path / "all", [(day, "S", "P", 10) for day in range(4)])
    feed = ShuffledStreamSource(source, tmp_path / "feed", "fact_prices", files=1)
    feed.deliver(1)
    jobs.stream_daily_store_prices(spark, feed.location, output=output)
    late_row = read_table(source, "fact_prices")[0] | {"price_id": 99, "price": 30.0}
    write_table(feed.location, "fact_prices", [late_row], "late")
    assert (
        jobs.stream_daily_store_prices(spark, feed.location, output=output).count() == 4
    )
    latest_revision = spark.read.parquet(
        Snapshot.latest(spark, output).paths("daily_store_prices")[-1]
    )
    assert to_sorted_tuples(
        latest_revision, "price_date", "observations", "avg_price"
    ) == [(sample_date(0), 2, 20.0)]


def test_streaming_summary_tracks_published_warehouse_loads(
    spark, awkward_tables, small_tables, tmp_path, output, stopping
):
    warehouse = str(tmp_path / "warehouse")

    def assert_summary_matches_batch():
        summary = jobs.stream_daily_store_prices(spark, warehouse, output=output)
        assert_same_rows(summary, sql_reports.daily_store_prices(spark, warehouse))

    loads.warehouse_full_refresh(spark, small_tables, output=warehouse)
    assert_summary_matches_batch()
    with stopping(Folder, "publish_text"):
        loads.warehouse_append(spark, awkward_tables, output=warehouse)
    assert_summary_matches_batch()
    loads.warehouse_append(spark, awkward_tables, output=warehouse)
    assert_summary_matches_batch()
    loads.warehouse_full_refresh(spark, small_tables, output=warehouse)
    with pytest.raises(RuntimeError, match="rebuilt"):
        assert_summary_matches_batch()


def test_stream_fails_on_checkpoint_mismatch(spark, small_tables, tmp_path, output):
    jobs.stream_daily_store_prices(spark, small_tables, output=output)
    shutil.copytree(
        output, tmp_path / "copy", ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(StreamingQueryException, match="another checkpoint"):
        jobs.stream_daily_store_prices(
            spark, small_tables, output=str(tmp_path / "copy")
        )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (jobs.stream_sheet_ingest, "sheet_files"),
        (jobs.stream_product_upsert, "master_rows"),
        (jobs.stream_basket_cost, "fact_prices"),
    ],
)
def test_source_without_files_returns_empty_table(
    spark, small_tables, tmp_path, job, table
):
    feed = ShuffledStreamSource(small_tables, tmp_path / "feed", table)
    Path(feed.location, f"{table}.parquet").mkdir()
    assert job(spark, feed.location).isEmpty()
