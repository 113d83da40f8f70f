"""Merge, repair and export jobs that run on a data directory using a temporary warehouse.

Each function returns the output of its job.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.maintenance import corrections, current, exports, summary
from starloom.model import CHARGEBACKS, CODE_DIMENSIONS, FEEDS, PAYMENTS, TIME, Feed
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup_join
from starloom.plans.load import LoadOptions
from starloom.plans.pipeline import run_etl
from starloom.quality.deliveries import find_duplicate_files
from starloom.sources.dataset import FIRST_HALF_FILTER, SECOND_HALF_FILTER, Dataset
from starloom.sources.warehouse import Snapshot, Warehouse
from starloom.star import KEY_COLUMNS, Star


def upsert_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged payments in two batches, keeping the latest record for each id."""
    return _upsert_staged_feed(Dataset(spark, data_dir), PAYMENTS)


def upsert_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the staged chargebacks in two batches, keeping the latest record for each id."""
    return _upsert_staged_feed(Dataset(spark, data_dir), CHARGEBACKS)


def chargeback_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each chargeback with its validity period (SCD Type 2)."""
    with Warehouse.temporary(spark).transaction() as tx:
        current.store_history(tx, Dataset(spark, data_dir).table(CHARGEBACKS.name))
    return tx.read(current.HISTORY_TABLE)


def unload_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feed files, unload the duplicates, and count kept and unloaded rows per file."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_etl(
        spark,
        dataset.restore_landing(),
        warehouse.path,
        LoadOptions(dataset.known_codes()),
    )
    with warehouse.transaction() as tx:
        corrections.unload_files(tx, find_duplicate_files(dataset.archive()))
    row_status_df = union_all(
        tx.read(table).selectExpr(
            f"'{feed.name}' AS feed", "file_name", f"{is_kept} AS kept"
        )
        for feed in FEEDS
        for table, is_kept in (
            (feed.fact, True),
            (corrections.unloaded_table_name(feed), False),
        )
    )
    return row_status_df.groupBy("feed", "file_name").agg(
        F.expr("count_if(kept) AS rows_kept"),
        F.expr("count_if(NOT kept) AS rows_unloaded"),
    )


def mend_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return malformed feed lines that simple fixes would make valid, with the corrected text."""
    archive = Dataset(spark, data_dir).archive()
    lines_df = lookup_join(archive.lines, archive.feed_files(), ["file_id"], "inner")
    return corrections.propose_line_repairs(lines_df)


def refresh_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the daily summary from stored payments, then merge in the staged payments."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    summary.rebuild_summary(warehouse, dataset.star())
    summary.merge_into_summary(
        warehouse, 1, dataset.table(PAYMENTS.name), dataset.known_codes()
    )
    return summary.read_summary(warehouse.snapshot())


def export_flat_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export payments as a denormalized table partitioned by year and month, then read it back."""
    target = Warehouse.temporary(spark)
    exports.export_flat(target, Dataset(spark, data_dir).star(), PAYMENTS)
    return target.read(exports.flat_table_name(PAYMENTS)).select(
        *exports.flat_columns(PAYMENTS)
    )


def _upsert_staged_feed(dataset: Dataset, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(dataset.spark)
    for batch_id, batch_filter in enumerate(
        (FIRST_HALF_FILTER, SECOND_HALF_FILTER), start=1
    ):
        current.upsert_batch(
            warehouse, feed, batch_id, dataset.table(feed.name).where(batch_filter)
        )
    return warehouse.read(feed.name).select(*feed.columns)


def _union_facts(read_fact: Callable[[Feed], DataFrame]) -> DataFrame:
    """Union both fact tables, adding `fact_name` and `fact_id` columns."""
    return union_all(
        read_fact(feed).selectExpr(
            f"'{feed.fact}' AS fact_name", f"{feed.id} AS fact_id", "*"
        )
        for feed in FEEDS
    )
