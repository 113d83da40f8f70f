"""Incremental ingestion of feed files into staging and, optionally, the star schema.

Both feeds share one stream because they write to the same dimensions. Each micro-batch is a file
listing. A new file is read once and recorded in the same commit as its rows, so neither a replayed
micro-batch nor an intervening batch job ingests it twice.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.plans.extract import clear_consumed, extract, get_feed_folders
from starloom.plans.load import DEFAULT_OPTIONS, LoadOptions, load
from starloom.plans.transform import create_tables, transform
from starloom.sources.landing import Landing
from starloom.sources.warehouse import Warehouse
from starloom.streaming.sink import DEFAULT_INTERVAL, start_batch_sink


def ingest_files(
    landing_path: str,
    warehouse: Warehouse,
    every: str | None = DEFAULT_INTERVAL,
    archive_path: str | None = None,
) -> StreamingQuery:
    """Stage each feed file exactly once.

    Args:
        every: The trigger interval, or None to process all available data and stop.
        archive_path: If given, files are moved there once their rows are stored.
    """
    return _start(landing_path, warehouse, lambda: None, every, archive_path)


def load_files(
    landing_path: str,
    warehouse: Warehouse,
    options: LoadOptions = DEFAULT_OPTIONS,
    every: str | None = DEFAULT_INTERVAL,
    archive_path: str | None = None,
) -> StreamingQuery:
    """Stage files like `ingest_files`, then transform and load any rows each micro-batch stages."""

    def transform_and_load() -> None:
        transform(warehouse)
        load(warehouse, options)

    return _start(landing_path, warehouse, transform_and_load, every, archive_path)


def _start(
    landing_path: str,
    warehouse: Warehouse,
    after_staging: Callable[[], None],
    every: str | None,
    archive_path: str | None,
) -> StreamingQuery:
    folders = get_feed_folders(landing_path)

    def process_batch(listing_df: DataFrame, _batch_id: int) -> None:
        extract(warehouse, folders, listing=listing_df)
        after_staging()
        if archive_path is not None:
            clear_consumed(warehouse, landing_path, archive_path)

    with warehouse.transaction() as tx:
        create_tables(tx)
    listing_stream = Landing(warehouse.spark, folders).listings()
    return start_batch_sink(
        listing_stream, warehouse, "feed_files", process_batch, every
    )
