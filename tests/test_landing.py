"""Test that batch and streaming ingestion load each feed file exactly once, regardless of its name."""

from collections import Counter
from contextlib import ExitStack
from datetime import datetime

import pytest
from pyspark.errors import PythonException, SparkRuntimeException

from starloom.model import PAYMENTS
from starloom.plans.extract import clear_consumed, extract, get_feed_folders
from starloom.sources.dataset import Dataset
from starloom.sources.landing import Landing, iter_deliveries
from starloom.streaming.files import ingest_files
from tests.compare import to_multiset
from tests.conditions import work_done
from tests.feeds import TRUNCATED_LINE, LATER_PAYMENT_LINES, PAYMENT_LINES, land_file
from tests.odd_data import write_dataset

ARRIVAL_TIME = datetime(2023, 11, 1, 12)
LONG_FILE_NAME = "я" * 123 + ".csv"


@pytest.fixture(params=["batch", "stream"])
def stage_and_clear(request, landing, warehouse, tmp_path):
    archive_dir = str(tmp_path / "done")

    def run_batch() -> None:
        extract(warehouse, get_feed_folders(str(landing)))
        clear_consumed(warehouse, str(landing), archive_dir)

    def run_stream() -> None:
        ingest_files(str(landing), warehouse, None, archive_dir).awaitTermination()

    return run_batch if request.param == "batch" else run_stream


def build_archive(spark, dataset_dir, files: list[tuple[str, list[str]]]):
    write_dataset(
        dataset_dir,
        feed_files=[
            (i, "payments", name, ARRIVAL_TIME) for i, (name, _) in enumerate(files)
        ],
        feed_lines=[
            (i, *line)
            for i, (_, lines) in enumerate(files)
            for line in enumerate(lines, 1)
        ],
    )
    return Dataset(spark, str(dataset_dir)).archive()


def test_files_with_special_names_are_staged_and_archived(
    stage_and_clear, landing, warehouse, tmp_path
):
    names = [
        "_a.csv",
        ".b.csv",
        "c:d\\e.csv",
        "[f]*%20 g.csv",
        "h i.csv",
        "j\nk.csv",
        LONG_FILE_NAME,
    ]
    for name in names:
        land_file(landing, f"payments/{name}", PAYMENT_LINES)
    land_file(landing, "payments/empty.csv", [])
    land_file(landing, "chargebacks/_blank.csv", ["", "  "])
    for _ in range(2):
        stage_and_clear()

    assert to_multiset(warehouse.read("stg_payments"), "file_name") == {
        (name,): 4 for name in names
    }
    assert warehouse.read("load_audit").count() == len(names) + 2
    assert not list(landing.rglob("*.csv"))
    assert len(list((tmp_path / "done").rglob("*.csv"))) == len(names) + 2


def test_file_redelivered_after_archiving_is_treated_as_new(
    stage_and_clear, landing, warehouse, tmp_path
):
    for lines in (PAYMENT_LINES, PAYMENT_LINES, LATER_PAYMENT_LINES):
        land_file(landing, "payments/daily.csv", lines, at=ARRIVAL_TIME)
        stage_and_clear()

    assert to_multiset(warehouse.read("stg_payments"), "file_name") == {
        ("daily.csv",): 10
    }
    assert len(list((tmp_path / "done").rglob("daily.csv"))) == 3


def test_extract_reads_overwritten_files_and_skips_unchanged_files(
    spark, landing, warehouse
):
    land_file(landing, "payments/large.csv", PAYMENT_LINES * 100)
    land_file(landing, "payments/daily.csv", PAYMENT_LINES)
    extract(warehouse, get_feed_folders(str(landing)))
    land_file(landing, "payments/daily.csv", LATER_PAYMENT_LINES)
    with work_done(spark) as metrics:
        extract(warehouse, get_feed_folders(str(landing)))

    staged = to_multiset(warehouse.read("stg_payments"), "file_name")
    assert staged == {("large.csv",): 400, ("daily.csv",): 6}
    assert metrics.rows_read < 20


def test_read_fails_if_file_grows_after_listing(spark, landing):
    land_file(landing, "payments/p1.csv", PAYMENT_LINES[:1])
    landing_zone = Landing(spark, get_feed_folders(str(landing)))
    listing_df = spark.createDataFrame(landing_zone.listing().toArrow())
    land_file(landing, "payments/p1.csv", PAYMENT_LINES)
    with ExitStack() as stack, pytest.raises(
        SparkRuntimeException, match="still being written"
    ):
        next(iter_deliveries(landing_zone.waiting(listing_df), stack)).lines[
            PAYMENTS
        ].collect()


def test_strict_mode_rejects_whole_file_in_batched_backlog(
    spark, landing, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr("starloom.sources.landing.DELIVERY_FILES", 2)
    files = [
        ("good.csv", PAYMENT_LINES),
        ("bad.csv", [TRUNCATED_LINE, *PAYMENT_LINES, TRUNCATED_LINE]),
    ]
    build_archive(spark, tmp_path / "data", files).restore(str(landing), volume_lines=2)
    extract(warehouse, get_feed_folders(str(landing)), strict=True)

    assert to_multiset(warehouse.read("stg_payments"), "file_name") == {
        ("good.csv",): 4
    }
    assert to_multiset(warehouse.read("refused_files")) == {
        ("payments", "bad.csv", 2): 1
    }


@pytest.mark.parametrize("volume_lines", [1, 2, None])
def test_volume_size_does_not_affect_staged_rows(
    spark, landing, warehouse, tmp_path, volume_lines
):
    lines = [PAYMENT_LINES[0], "\ufeff" + PAYMENT_LINES[1], PAYMENT_LINES[2]]
    names = [
        "plain.csv",
        LONG_FILE_NAME,
        "x" + LONG_FILE_NAME * 2,
        "../up.csv",
        "twice.csv",
        "twice.csv",
    ]
    archive = build_archive(spark, tmp_path / "data", [(name, lines) for name in names])
    for _ in range(2):
        archive.restore(str(landing), volume_lines=volume_lines)
    extract(warehouse, get_feed_folders(str(landing)))

    staged = to_multiset(
        warehouse.read("stg_payments"), "file_name", "arrived_at", "payment_id"
    )
    assert staged == Counter(
        (name, ARRIVAL_TIME, payment_id) for name in names for payment_id in (101, 103)
    )
    assert to_multiset(warehouse.read("quarantine_payments"), "line_text") == {
        (lines[1],): len(names)
    }
    assert all((landing / "payments" / name).exists() for name in names[:2])


def test_restore_does_not_overwrite_conflicting_file(spark, landing, tmp_path):
    land_file(landing, "payments/a.csv", LATER_PAYMENT_LINES)
    with pytest.raises(PythonException, match="holds something else"):
        build_archive(spark, tmp_path / "data", [("a.csv", PAYMENT_LINES)]).restore(
            str(landing)
        )
    assert (landing / "payments/a.csv").read_text().splitlines() == LATER_PAYMENT_LINES
