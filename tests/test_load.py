"""Test the batch load from files to fact tables: output, idempotency and failure recovery."""

from collections import Counter
from datetime import date, datetime

import pytest

from starloom.model import CHARGEBACKS, FEEDS, PAYMENTS, STAR_SCHEMAS
from starloom.plans.extract import clear_consumed, extract, get_feed_folders
from starloom.plans.load import LoadOptions, import_star, load
from starloom.plans.pipeline import (
    build_star,
    get_daily_snapshots,
    daily_totals,
    load_batch,
    run_daily,
    run_etl,
)
from starloom.plans.staging import has_pending, read_quarantine
from starloom.plans.transform import transform
from starloom.quality.constraints import ConstraintError, validate_star
from starloom.sources.dataset import Dataset
from starloom.sources.warehouse import Transaction
from starloom.star import Star
from tests.compare import to_multiset
from tests.conditions import work_done
from tests.feeds import (
    CHARGEBACK_LINES,
    TRUNCATED_LINE,
    IMPOSSIBLE_DATE_LINE,
    LATER_PAYMENT_LINES,
    PAYMENT_LINES,
    land_file,
    land_first_batch,
)


@pytest.fixture
def run(spark, landing, warehouse):
    return lambda **options: run_etl(spark, str(landing), warehouse.path, **options)


def fail_after_writing(monkeypatch, failing_table: str) -> None:
    original_write = Transaction._write

    def write_then_fail(tx, table, *args):
        folder = original_write(tx, table, *args)
        if table == failing_table:
            raise OSError("the job is lost")
        return folder

    monkeypatch.setattr(Transaction, "_write", write_then_fail)


def read_source_ids(warehouse) -> list[int]:
    return sorted(row.source_id for row in warehouse.read("fact_payments").collect())


def test_initial_load_writes_expected_star_schema(run, landing, warehouse):
    land_first_batch(landing)
    assert run()

    days = [date(1900, 1, 1), *(date(2022, 11, day) for day in (1, 2, 3, 5, 6, 10))]
    assert to_multiset(warehouse.read("tiempo_dim")) == Counter(
        (key, day, day.year, day.month, day.day)
        for key, day in enumerate(days, start=1)
    )
    assert to_multiset(warehouse.read("divisa_dim")) == Counter(
        enumerate(["BRL", "UYP", "ARS", "USD"], 1)
    )
    assert max(to_multiset(warehouse.read("gateway_dim"))) == (10, "NEW_GATEWAY")
    assert max(to_multiset(warehouse.read("metodopago_dim"))) == (13, "PIX")
    assert sorted(
        to_multiset(warehouse.read("fact_payments"), "source_id", *PAYMENTS.columns[:5])
    ) == [
        (101, 1, 1, 5, 9, 2),
        (102, 2, 3, 4, 6, 3),
        (103, 3, None, None, None, 3),
        (104, 4, None, None, None, 4),
    ]
    chargebacks = to_multiset(
        warehouse.read("fact_chargebacks"), "source_id", *CHARGEBACKS.columns[:5]
    )
    assert sorted(chargebacks) == [(201, 1, 2, 5, 7, 1), (202, 2, 3, 6, 1, 3)]
    assert not has_pending(warehouse.snapshot())
    processed_df = warehouse.read("stg_chargebacks_procesado")
    assert sorted(to_multiset(processed_df, "debit_date")) == [(19000101,), (20221110,)]

    version = warehouse.snapshot().version
    assert not run()
    assert warehouse.snapshot().version == version


def test_incremental_load_of_one_feed_continues_surrogate_keys(run, landing, warehouse):
    land_first_batch(landing)
    run()
    before = {table: to_multiset(warehouse.read(table)) for table in STAR_SCHEMAS}
    land_file(landing, "payments/p2.csv", LATER_PAYMENT_LINES)
    run()

    after = {table: to_multiset(warehouse.read(table)) for table in STAR_SCHEMAS}
    assert all(before[table] <= after[table] for table in STAR_SCHEMAS)
    added = {table: sorted(after[table] - before[table]) for table in STAR_SCHEMAS}
    assert added["tiempo_dim"] == [(8, date(2022, 10, 31), 2022, 10, 31)]
    assert added["divisa_dim"] == [(5, "COP")]
    assert (
        added["gateway_dim"]
        == added["metodopago_dim"]
        == added["fact_chargebacks"]
        == []
    )
    assert [row[0] for row in added["fact_payments"]] == [5, 6]
    assert warehouse.read("stg_payments_procesado").count() == 2
    assert warehouse.read("stg_chargebacks_procesado").isEmpty()


def test_extract_reads_only_top_level_csv_files_in_feed_folders(landing, warehouse):
    for name in [
        "notes.txt",
        "b.CSV",
        "c.csv.tmp",
        "sub/a b.csv",
        "day=1/e.csv",
        "f.csv/g.csv",
    ]:
        land_file(landing, f"payments/{name}", PAYMENT_LINES)
    land_file(landing, "refunds/h.csv", PAYMENT_LINES)
    land_file(
        landing,
        "payments/a b.csv",
        ["\ufeff" + PAYMENT_LINES[0], "", TRUNCATED_LINE],
        line_end="\r\n",
    )
    land_file(landing, "payments/empty.csv", [])
    land_file(landing, "payments/blank.csv", ["  "])
    for _ in range(2):
        extract(warehouse, get_feed_folders(str(landing)))

    assert to_multiset(warehouse.read("stg_payments"), "file_name", "amount") == {
        ("a b.csv", 100.5): 1
    }
    counts = to_multiset(
        warehouse.read("load_audit"), "file_name", "rows_imported", "rows_malformed"
    )
    assert counts == {
        ("a b.csv", 1, 1): 1,
        ("empty.csv", 0, 0): 1,
        ("blank.csv", 0, 0): 1,
    }


def test_invalid_lines_are_quarantined_once_with_raw_text(run, landing, warehouse):
    land_file(landing, "payments/p1.csv", [TRUNCATED_LINE, IMPOSSIBLE_DATE_LINE])
    run()
    land_file(landing, "payments/p2.csv", PAYMENT_LINES)
    run()

    assert to_multiset(
        read_quarantine(warehouse.snapshot()), "file_name", "line_text", "reason"
    ) == {
        ("p1.csv", TRUNCATED_LINE, "field_count"): 1,
        ("p1.csv", IMPOSSIBLE_DATE_LINE, "bad_date"): 1,
    }
    assert read_source_ids(warehouse) == [101, 102, 103, 104]


def test_rejected_file_loads_after_correction(run, landing, warehouse):
    land_file(landing, "payments/good.csv", PAYMENT_LINES[:1])
    land_file(
        landing,
        "payments/bad.csv",
        [PAYMENT_LINES[1], IMPOSSIBLE_DATE_LINE, TRUNCATED_LINE],
    )
    run(strict=True)
    assert read_source_ids(warehouse) == [101]
    assert to_multiset(warehouse.read("refused_files")) == {
        ("payments", "bad.csv", 2): 1
    }
    assert warehouse.read("tiempo_dim").count() == 1

    land_file(landing, "payments/bad.csv", PAYMENT_LINES[1:2])
    run(strict=True)
    assert read_source_ids(warehouse) == [101, 102]
    assert warehouse.read("refused_files").isEmpty()


@pytest.mark.parametrize(
    "table", ["stg_payments", "load_audit", "tiempo_dim", "fact_payments"]
)
def test_failed_run_leaves_star_unchanged_and_recovers_on_retry(
    run, landing, warehouse, table
):
    land_file(landing, "payments/p1.csv", PAYMENT_LINES)
    run()
    before = {name: warehouse.snapshot().locations(name) for name in STAR_SCHEMAS}
    land_file(landing, "payments/p2.csv", LATER_PAYMENT_LINES)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(OSError, match="lost"):
        fail_after_writing(patch, table)
        run()
    assert {
        name: warehouse.snapshot().locations(name) for name in STAR_SCHEMAS
    } == before

    assert run()
    assert read_source_ids(warehouse) == [101, 101, 102, 103, 104, 105]
    assert to_multiset(warehouse.read("fact_payments"), "payment_id") == {
        (i,): 1 for i in range(1, 7)
    }
    assert to_multiset(warehouse.read("tiempo_dim"), "id_tiempo") == {
        (i,): 1 for i in range(1, 5)
    }


def test_only_consumed_files_are_archived(landing, warehouse, tmp_path):
    land_file(landing, "payments/a b.csv", PAYMENT_LINES)
    extract(warehouse, get_feed_folders(str(landing)))
    land_file(landing, "payments/p2.csv", LATER_PAYMENT_LINES)

    assert clear_consumed(warehouse, str(landing), str(tmp_path / "done")) == 1
    assert [path.name for path in (landing / "payments").iterdir()] == ["p2.csv"]
    assert (
        tmp_path / "done/payments/a b.csv"
    ).read_text().splitlines() == PAYMENT_LINES

    land_file(landing, "payments/a b.csv", LATER_PAYMENT_LINES)
    assert clear_consumed(warehouse, str(landing), str(tmp_path / "done")) == 0
    assert (landing / "payments/a b.csv").exists()


def test_rotated_staging_becomes_unreferenced_despite_quarantined_lines(
    run, landing, warehouse
):
    land_file(
        landing,
        "payments/p1.csv",
        [*PAYMENT_LINES, TRUNCATED_LINE, IMPOSSIBLE_DATE_LINE],
    )
    run()
    rotated_folders = warehouse.snapshot().locations(
        "stg_payments_procesado", ["loadable"]
    )
    land_file(landing, "payments/p2.csv", LATER_PAYMENT_LINES)
    run()
    assert [
        folder for folder in warehouse.unused_folders() if "/stg_" in folder
    ] == rotated_folders


def test_recurring_loads_compact_table_folders(run, landing, warehouse, monkeypatch):
    monkeypatch.setattr("starloom.sources.warehouse.SPARE_FOLDERS", 1)
    for i in range(4):
        land_file(landing, f"payments/p{i}.csv", [PAYMENT_LINES[i], TRUNCATED_LINE])
        run()
        snapshot = warehouse.snapshot()
        assert (
            max(
                len(snapshot.folders(table))
                for table in snapshot.tables
                if "new" not in table
            )
            <= 2
        )
    assert read_source_ids(warehouse) == [101, 102, 103, 104]
    assert warehouse.read("quarantine_payments").count() == 4


def test_transform_is_idempotent(landing, warehouse):
    land_file(
        landing, "chargebacks/c1.csv", [*CHARGEBACK_LINES, "203;0;0;;ARS;tok_b;20.00;0"]
    )
    extract(warehouse, get_feed_folders(str(landing)))
    transform(warehouse)
    first_result = to_multiset(
        warehouse.read("stg_chargebacks"), *CHARGEBACKS.columns[:4]
    )
    version = warehouse.snapshot().version
    transform(warehouse)

    assert warehouse.snapshot().version == version
    assert {(202, 20221102, 20221106, 19000101), (203, 0, 0, None)} < set(first_result)
    assert (
        to_multiset(warehouse.read("stg_chargebacks"), *CHARGEBACKS.columns[:4])
        == first_result
    )
    assert all(warehouse.read(table).isEmpty() for table in STAR_SCHEMAS)


def test_daily_run_is_idempotent_and_respects_arrival_cutoff(spark, landing, warehouse):
    days = [date(2022, 11, day) for day in (10, 11, 12)]
    land_file(
        landing, "payments/p1.csv", PAYMENT_LINES, at=datetime(2022, 11, 11, 23, 59, 59)
    )
    land_file(
        landing, "payments/p2.csv", LATER_PAYMENT_LINES, at=datetime(2022, 11, 12)
    )
    land_file(landing, "payments/p3.csv", PAYMENT_LINES, at=datetime(2022, 11, 13))
    assert all(run_daily(spark, str(landing), warehouse.path, day) for day in days)
    assert not run_daily(spark, str(landing), warehouse.path, days[1])

    snapshots = get_daily_snapshots(warehouse).items()
    row_counts = {
        day: snapshot.read("fact_payments_procesado").count()
        for day, snapshot in snapshots
    }
    assert row_counts == dict(zip(days, [0, 4, 6], strict=True))
    totals_df = daily_totals(warehouse).where("fact_name = 'fact_payments'")
    with work_done(spark) as metrics:
        assert sorted(to_multiset(totals_df, "row_count", "rows_added")) == [
            (0, 0),
            (4, 4),
            (6, 2),
        ]
    assert metrics.rows_read == 6


def test_resubmitted_batch_is_skipped(spark, odd_dir, warehouse):
    staged_dfs = Dataset(spark, odd_dir).staged()
    assert load_batch(warehouse, 7, staged_dfs)
    version = warehouse.snapshot().version

    assert not load_batch(warehouse, 7, staged_dfs)
    assert warehouse.snapshot().version == version
    validate_star(Star(warehouse.snapshot().read))


def test_load_does_not_commit_when_validation_fails(spark, odd_dir, landing, warehouse):
    star_with_orphans = Dataset(spark, odd_dir).star()
    with warehouse.transaction() as tx:
        import_star(tx, star_with_orphans)
    land_file(landing, "payments/p1.csv", PAYMENT_LINES)
    extract(warehouse, get_feed_folders(str(landing)))
    version = warehouse.snapshot().version

    with pytest.raises(
        ConstraintError, match="foreign_key on fact_payments.gateway_code"
    ):
        load(warehouse, LoadOptions(verify=True))
    with pytest.raises(ValueError, match="empty tables"), warehouse.transaction() as tx:
        import_star(tx, star_with_orphans)
    assert warehouse.snapshot().version == version


def test_build_star_preserves_staging_tables(spark, odd_dir, warehouse):
    staged_dfs = Dataset(spark, odd_dir).staged()
    build_star(warehouse, staged_dfs)

    for feed in FEEDS:
        stored_count = (
            warehouse.read(feed.fact).count() + warehouse.read(feed.quarantine).count()
        )
        assert (
            warehouse.read(feed.staging).count()
            == staged_dfs[feed].count()
            == stored_count
        )
    with pytest.raises(ValueError, match="in use"):
        build_star(warehouse, staged_dfs)
    with pytest.raises(ValueError, match="rotate"):
        load(warehouse)


def test_validation_scans_each_fact_table_once(spark, data_root, warehouse):
    totals_df = build_star(
        warehouse, Dataset(spark, str(data_root / "sf0.01")).staged()
    )
    total_rows = sum(row.row_count for row in totals_df.collect())
    with work_done(spark) as metrics:
        validate_star(Star(warehouse.snapshot().read))
    assert total_rows <= metrics.rows_read < 1.2 * total_rows
