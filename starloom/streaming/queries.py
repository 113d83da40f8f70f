"""Entry points that run each streaming job on a data folder until all available data is processed.

Each function returns the stream's output table.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from starloom.maintenance.current import current_chargebacks
from starloom.model import CHARGEBACKS, FEEDS, PAYMENTS
from starloom.operators.frames import union_all
from starloom.plans.load import LoadOptions
from starloom.runtime import scratch_path
from starloom.sources.dataset import Dataset
from starloom.sources.warehouse import Warehouse
from starloom.star import KEY_COLUMNS, Star
from starloom.streaming import files, matching, monitors, tables


def stream_ingest_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage feed files as they arrive, across a stream restart, and return the staged rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    _deliver_in_halves(
        dataset, lambda path: files.ingest_files(path, warehouse, every=None)
    )
    output_columns = ["payment_date", "token_customer", "amount"]
    return union_all(
        warehouse.read(feed.staging).selectExpr(
            f"'{feed.name}' AS feed",
            "file_name",
            f"{feed.id} AS source_id",
            *output_columns,
        )
        for feed in FEEDS
    )


def stream_star_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load feed files as they arrive, across a stream restart, and return the decoded facts."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    options = LoadOptions(dataset.known_codes())
    _deliver_in_halves(
        dataset, lambda path: files.load_files(path, warehouse, options, every=None)
    )
    facts_df = Star(warehouse.snapshot().read).both_facts(decoded=True)
    return facts_df.select(
        "feed", "fact_id", "source_id", *KEY_COLUMNS, "token_customer", "amount"
    )


def stream_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payment totals per payment date and currency, including late-arriving rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    monitors.start_daily_totals_stream(
        dataset.stream(PAYMENTS.name), warehouse, every=None
    ).awaitTermination()
    return warehouse.read(monitors.DAILY_TOTALS.name)


def stream_quality_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and rejection counts by reason per feed and 15-minute arrival window."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    feed_streams = {feed: dataset.stream(feed.name) for feed in FEEDS}
    monitors.start_quality_windows_stream(
        feed_streams, warehouse, every=None
    ).awaitTermination()
    return warehouse.read(monitors.QUALITY_WINDOWS.name)


def stream_dedup_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed payments with exact duplicates removed."""
    payments_df = Dataset(spark, data_dir).stream(PAYMENTS.name)
    warehouse = Warehouse.temporary(spark)
    tables.start_payment_dedup_stream(
        payments_df, warehouse, every=None
    ).awaitTermination()
    return warehouse.read(tables.DISTINCT_PAYMENTS.name)


def stream_chargeback_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current state of each chargeback and the number of times it was sent."""
    warehouse = Warehouse.temporary(spark)
    updates_df = Dataset(spark, data_dir).stream(CHARGEBACKS.name)
    tables.start_latest_chargebacks_stream(
        updates_df, warehouse, every=None
    ).awaitTermination()
    return current_chargebacks(warehouse.snapshot())


def stream_fraud_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with repeated fraud chargebacks and when each was added to the watchlist."""
    warehouse = Warehouse.temporary(spark)
    updates_df = Dataset(spark, data_dir).stream(CHARGEBACKS.name)
    tables.start_fraud_watchlist_stream(
        updates_df, warehouse, every=None
    ).awaitTermination()
    return tables.watchlist(warehouse.snapshot())


def stream_chargeback_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the chargeback and payment streams and return the candidate pairs."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    payments_df = dataset.stream(PAYMENTS.name)
    chargebacks_df = dataset.stream(CHARGEBACKS.name)
    matching.start_candidate_pairs_stream(
        payments_df, chargebacks_df, warehouse, every=None
    ).awaitTermination()
    return warehouse.read(matching.CANDIDATE_PAIRS_TABLE)


def _deliver_in_halves(
    dataset: Dataset, start_stream: Callable[[str], StreamingQuery]
) -> None:
    """Restore the archive into a landing folder in two halves, running the stream after each."""
    archive = dataset.archive()
    landing_path = scratch_path(dataset.spark, "landing")
    for bucket in (0, 1):
        archive.where(f"pmod(xxhash64(file_name), 2) = {bucket}").restore(landing_path)
        start_stream(landing_path).awaitTermination()
