"""Test the side effects and idempotency of merges and repairs."""

from datetime import date
from pathlib import Path

import pytest

from starloom.maintenance import corrections, current, exports, summary
from starloom.maintenance.queries import mend_malformed_lines
from starloom.model import FEEDS, KNOWN_CODES, PAYMENTS, STAR_SCHEMAS
from starloom.plans.load import import_star
from starloom.plans.pipeline import run_etl
from starloom.quality.constraints import fixed_id_status
from starloom.runtime import create_local_dataframe
from starloom.sources.dataset import FIRST_HALF_FILTER, SECOND_HALF_FILTER, Dataset
from starloom.star import Star
from tests.compare import assert_matches_sql, to_multiset
from tests.feeds import LATER_PAYMENT_LINES, PAYMENT_LINES, land_file, land_first_batch


@pytest.fixture
def data(spark, odd_dir) -> Dataset:
    return Dataset(spark, odd_dir)


def stringify_rows(df):
    """Return the rows as a multiset of JSON strings so that NaN values compare equal."""
    return to_multiset(df, "to_json(struct(*))")


def repair_and_assert_idempotent(dataset, warehouse, repair_fn) -> Star:
    """Import the star schema, repair it in place and assert that a second repair changes no rows."""
    with warehouse.transaction() as tx:
        import_star(tx, dataset.star())
    states = []
    for _ in range(2):
        with warehouse.transaction() as tx:
            repair_fn(tx, Star(warehouse.snapshot().read))
        states.append(
            {table: stringify_rows(warehouse.read(table)) for table in STAR_SCHEMAS}
        )
    assert states[0] == states[1]
    return Star(warehouse.snapshot().read)


def test_unload_files_rewrites_only_affected_folders(spark, landing, warehouse):
    land_first_batch(landing)
    run_etl(spark, str(landing), warehouse.path)
    unaffected_folders = {
        feed: warehouse.snapshot().folders(feed.fact) for feed in FEEDS
    }
    land_file(landing, "payments/copy.csv", PAYMENT_LINES)
    land_file(landing, "payments/p2.csv", LATER_PAYMENT_LINES)
    run_etl(spark, str(landing), warehouse.path)

    with warehouse.transaction() as tx:
        files_df = create_local_dataframe(
            spark, [("payments", "copy.csv")], "feed string, file_name string"
        )
        corrections.unload_files(tx, files_df)
    assert all(tx.folders(feed.fact)[:1] == unaffected_folders[feed] for feed in FEEDS)
    assert to_multiset(tx.read("fact_payments"), "file_name") == {
        ("p1.csv",): 4,
        ("p2.csv",): 2,
    }
    assert to_multiset(tx.read("unloaded_payments"), "file_name") == {("copy.csv",): 4}


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_upserts_are_order_independent_and_idempotent(data, odd_dir, warehouse, feed):
    source_df = data.table(feed.name)
    for batch_id, batch_filter in [
        (2, SECOND_HALF_FILTER),
        (1, FIRST_HALF_FILTER),
        (2, SECOND_HALF_FILTER),
    ]:
        current.upsert_batch(warehouse, feed, batch_id, source_df.where(batch_filter))

    target_df = warehouse.read(feed.name)
    rejected_df = warehouse.read(f"rejected_{feed.name}")
    assert_matches_sql(f"upsert_{feed.name}", target_df.select(*feed.columns), odd_dir)
    assert (
        target_df.selectExpr("sum(times_sent)").first()[0] + rejected_df.count()
        == source_df.count()
    )
    assert set(to_multiset(rejected_df, "reason")) == {
        ("missing_id",),
        ("missing_value",),
        ("too_long",),
    }


def test_upsert_rewrites_only_affected_shards(data, warehouse):
    payments_df = data.table(PAYMENTS.name)
    current.upsert_batch(warehouse, PAYMENTS, 1, payments_df)
    before = set(warehouse.snapshot().locations(PAYMENTS.name))
    current.upsert_batch(warehouse, PAYMENTS, 2, payments_df.where("payment_id = 7"))

    assert len(before) > 1
    assert len(before - set(warehouse.snapshot().locations(PAYMENTS.name))) == 1


def test_summary_merge_is_idempotent(data, odd_dir, warehouse):
    summary.rebuild_summary(warehouse, data.star())
    for _ in range(2):
        summary.merge_into_summary(warehouse, 1, data.table(PAYMENTS.name), KNOWN_CODES)
    assert_matches_sql(
        "refresh_daily_summary", summary.read_summary(warehouse.snapshot()), odd_dir
    )


def test_export_overwrites_previous_export(data, odd_dir, warehouse):
    for _ in range(2):
        export_dir = Path(
            exports.export_flat(warehouse, data.star(), PAYMENTS).removeprefix("file:")
        )

    assert (export_dir / "anio=2022/mes=12").is_dir()
    assert len(list(export_dir.glob("anio=__*/mes=__*"))) == 1
    exported_df = warehouse.read("flat_payments").select(
        *exports.flat_columns(PAYMENTS)
    )
    assert_matches_sql("export_flat_payments", exported_df, odd_dir)


def test_repairs_only_unambiguous_format_errors(spark):
    # Synthetic lines, corrupted on purpose.
    valid_line = "1;BRL;ADYEN;CASH;20230101;a.0;1;0;12.50"
    repairable_lines = [
        valid_line.replace(";", ","),
        valid_line.replace("0101", "0101.0").replace("12.50", "12,50"),
    ]
    skipped_lines = [
        valid_line,
        valid_line.replace("12.50", "1,250"),
        valid_line.replace("0101", "0230.0"),
        "1,BRL",
    ]
    lines_df = create_local_dataframe(
        spark,
        [("payments", "a.csv", line) for line in repairable_lines + skipped_lines],
        "feed string, file_name string, line_text string",
    )
    proposals = to_multiset(
        corrections.propose_line_repairs(lines_df), "line_text", "mended_text"
    )
    assert proposals == {(line, valid_line): 1 for line in repairable_lines}


def test_sample_line_repairs_change_only_punctuation(spark, data_root):
    def tokenize(line: str) -> list[str]:
        return [
            token
            for token in line.translate(str.maketrans(";,.", "   ")).split()
            if token != "0"
        ]

    proposals = mend_malformed_lines(spark, str(data_root / "sf0.01")).collect()
    assert proposals
    for row in proposals:
        assert row.line_text != row.mended_text
        assert tokenize(row.line_text) == tokenize(row.mended_text)
