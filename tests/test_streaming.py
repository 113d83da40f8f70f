"""Test that streaming results are independent of batch boundaries and restarts."""

import random
import time
from datetime import datetime

import pytest
from pyspark.errors import StreamingQueryException

from starloom.maintenance.current import current_chargebacks
from starloom.model import CHARGEBACKS, FEEDS, PAYMENTS
from starloom.plans.extract import clear_consumed
from starloom.plans.pipeline import run_etl
from starloom.sources.dataset import Dataset
from starloom.sources.warehouse import Transaction
from starloom.streaming import files, matching, monitors, tables
from tests.compare import assert_matches_sql, to_multiset
from tests.conditions import work_done
from tests.feeds import LATER_PAYMENT_LINES, PAYMENT_LINES, land_file, land_first_batch
from tests.odd_data import write_table

# Maps each query name to two functions: one starts its stream from the feeds, one reads its output.
STREAMS = {
    "stream_daily_totals": (
        lambda feeds, warehouse: monitors.start_daily_totals_stream(
            feeds[PAYMENTS], warehouse, None
        ),
        lambda snapshot: snapshot.read(monitors.DAILY_TOTALS.name),
    ),
    "stream_quality_windows": (
        lambda feeds, warehouse: monitors.start_quality_windows_stream(
            feeds, warehouse, None
        ),
        lambda snapshot: snapshot.read(monitors.QUALITY_WINDOWS.name),
    ),
    "stream_dedup_payments": (
        lambda feeds, warehouse: tables.start_payment_dedup_stream(
            feeds[PAYMENTS], warehouse, None
        ),
        lambda snapshot: snapshot.read(tables.DISTINCT_PAYMENTS.name),
    ),
    "stream_chargeback_upsert": (
        lambda feeds, target: tables.start_latest_chargebacks_stream(
            feeds[CHARGEBACKS], target, None
        ),
        current_chargebacks,
    ),
    "stream_fraud_watchlist": (
        lambda feeds, warehouse: tables.start_fraud_watchlist_stream(
            feeds[CHARGEBACKS], warehouse, None
        ),
        tables.watchlist,
    ),
    "stream_chargeback_match": (
        lambda feeds, warehouse: matching.start_candidate_pairs_stream(
            *feeds.values(), warehouse, None
        ),
        lambda snapshot: snapshot.read(matching.CANDIDATE_PAIRS_TABLE),
    ),
}


def run_until_injected_failure(start_query, fail_after_commit: bool) -> None:
    """Fail the query just before or after its first commit, before Spark checkpoints the batch."""
    original_commit = Transaction.commit

    def failing_commit(tx: Transaction) -> None:
        if tx._state == tx._committed:
            return
        if fail_after_commit:
            original_commit(tx)
        raise OSError("the job is lost")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Transaction, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="lost"):
            start_query().awaitTermination()


@pytest.mark.parametrize("name", STREAMS)
def test_matches_sql_with_unordered_batches_and_restarts(
    spark, odd_tables, odd_dir, tmp_path, warehouse, name
):
    start_stream, read_output = STREAMS[name]
    dataset = Dataset(spark, str(tmp_path))
    rng = random.Random(5)
    shuffled_rows = {
        feed: sorted(odd_tables[feed.name], key=lambda _: rng.random())
        for feed in FEEDS
    }

    def start_query():
        return start_stream(
            {feed: dataset.stream(feed.name) for feed in FEEDS}, warehouse
        )

    for batch_index, stop_after_commit in enumerate([None, True, False]):
        for feed, rows in shuffled_rows.items():
            path = tmp_path / f"{feed.name}.parquet/{batch_index}.parquet"
            write_table(path, feed.name, rows[batch_index::3])
        if stop_after_commit is not None:
            run_until_injected_failure(start_query, stop_after_commit)
        start_query().awaitTermination()

    assert_matches_sql(name, read_output(warehouse.snapshot()), odd_dir)
    if name == "stream_chargeback_upsert":
        missing_id_count = sum(row[0] is None for row in shuffled_rows[CHARGEBACKS])
        reason_counts = to_multiset(warehouse.read("rejected_chargebacks"), "reason")
        assert reason_counts == {("missing_id",): missing_id_count}


@pytest.mark.parametrize("name", STREAMS)
def test_small_batch_cost_does_not_grow_with_history(spark, tmp_path, warehouse, name):
    dataset = Dataset(spark, str(tmp_path))
    arrival_time = datetime(2023, 1, 2)

    def run_batch(file_stem: str, ids: range):
        rows_by_feed = {
            PAYMENTS: [
                (i, "BRL", "KALA", "CASH", 20230101, f"t{i}", "1", "0", 5.0)
                for i in ids
            ],
            CHARGEBACKS: [
                (i, 20230101, 20230102, 0, "BRL", f"t{i}", 5.0, "1") for i in ids
            ],
        }
        for feed in FEEDS:
            path = tmp_path / f"{feed.name}.parquet/{file_stem}.parquet"
            write_table(
                path, feed.name, [(*row, arrival_time) for row in rows_by_feed[feed]]
            )
        with work_done(spark) as metrics:
            feeds = {feed: dataset.stream(feed.name) for feed in FEEDS}
            query = STREAMS[name][0](feeds, warehouse)
            query.awaitTermination()
        input_counts = [
            source.numInputRows
            for batch in query.recentProgress
            for source in batch.sources
        ]
        assert max(input_counts) == len(ids)
        return metrics

    run_batch("history", range(100, 1100))
    early_metrics = run_batch("early", range(10))
    run_batch("more", range(1100, 11_000))
    late_metrics = run_batch("late", range(10, 20))
    # Allow some tolerance because the two batches touch slightly different numbers of shards.
    assert 0 < late_metrics.rows_shuffled <= early_metrics.rows_shuffled + 10
    assert 0 < late_metrics.rows_written <= early_metrics.rows_written


def test_rejects_stale_checkpoint(spark, odd_dir, warehouse):
    with warehouse.transaction() as tx:
        tx.set_counter(f"stream:{tables.DISTINCT_PAYMENTS.name}", 5)
    payments_df = Dataset(spark, odd_dir).stream(PAYMENTS.name)
    with pytest.raises(StreamingQueryException, match="older than the stored tables"):
        tables.start_payment_dedup_stream(
            payments_df, warehouse, None
        ).awaitTermination()


@pytest.mark.parametrize("stop_after_commit", [True, False])
def test_incremental_load_resumes_without_duplicates(
    spark, landing, warehouse, stop_after_commit
):
    def start_query():
        return files.load_files(str(landing), warehouse, every=None)

    land_first_batch(landing)
    run_etl(spark, str(landing), warehouse.path)
    land_file(landing, "payments/p2.csv", LATER_PAYMENT_LINES)
    run_until_injected_failure(start_query, stop_after_commit)
    start_query().awaitTermination()

    facts_df = warehouse.read("fact_payments")
    assert to_multiset(facts_df, "file_name") == {("p1.csv",): 4, ("p2.csv",): 2}
    assert to_multiset(facts_df, "payment_id") == {(i,): 1 for i in range(1, 7)}
    version = warehouse.snapshot().version
    start_query().awaitTermination()
    assert warehouse.snapshot().version == version


def test_running_stream_ingests_and_archives_backdated_files(
    landing, warehouse, tmp_path
):
    def wait_until_archived(relative_path: str) -> None:
        deadline = time.monotonic() + 120
        while (landing / relative_path).exists():
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline

    query = files.ingest_files(
        str(landing), warehouse, "1 second", str(tmp_path / "done")
    )
    try:
        land_file(landing, "payments/sub/ignored.csv", PAYMENT_LINES)
        land_file(landing, "payments/new.csv", PAYMENT_LINES, at=datetime(2023, 11, 14))
        wait_until_archived("payments/new.csv")
        land_file(
            landing, "payments/old.csv", LATER_PAYMENT_LINES, at=datetime(2001, 9, 9)
        )
        wait_until_archived("payments/old.csv")
    finally:
        query.stop()

    assert to_multiset(warehouse.read("stg_payments"), "file_name") == {
        ("new.csv",): 4,
        ("old.csv",): 2,
    }
    assert list(landing.rglob("*.csv")) == [landing / "payments/sub/ignored.csv"]


def test_batch_can_be_replayed_after_files_are_archived(landing, warehouse, tmp_path):
    def run_ingestion() -> None:
        files.ingest_files(
            str(landing), warehouse, None, str(tmp_path / "done")
        ).awaitTermination()

    def archive_then_fail(*args) -> None:
        clear_consumed(*args)
        raise OSError("the job is lost")

    land_first_batch(landing)
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "clear_consumed", archive_then_fail)
        run_ingestion()
    land_file(landing, "payments/p2.csv", LATER_PAYMENT_LINES)
    for _ in range(2):
        run_ingestion()

    assert to_multiset(warehouse.read("stg_payments"), "file_name") == {
        ("p1.csv",): 4,
        ("p2.csv",): 2,
    }
    assert not list(landing.rglob("*.csv"))
