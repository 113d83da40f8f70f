"""Pipeline entry points for a scheduler. Each is safe to rerun, after a failure or by mistake."""

import logging
import time
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import sum_totals, total_amount
from starloom.model import FEEDS, Feed
from starloom.operators.frames import union_all
from starloom.plans.extract import clear_consumed, extract, get_feed_folders
from starloom.plans.load import (
    DEFAULT_OPTIONS,
    LAST_BATCH,
    LoadOptions,
    load,
    load_pending,
)
from starloom.plans.staging import stage_rows
from starloom.plans.transform import transform, with_default_dates
from starloom.quality.constraints import validate_star
from starloom.runtime import create_local_dataframe
from starloom.sources.warehouse import Snapshot, Warehouse, folder_of
from starloom.star import Star

_log = logging.getLogger(__name__)

_DAILY_LABEL_PREFIX = "daily:"


def run_etl(
    spark: SparkSession,
    landing_path: str,
    warehouse_path: str,
    options: LoadOptions = DEFAULT_OPTIONS,
    strict: bool = False,
    arrived_before: datetime | None = None,
    archive_path: str | None = None,
) -> bool:
    """Extract, transform and load the new files in a landing folder.

    Returns whether anything was loaded. If there is nothing to stage, no further Spark jobs run.
    See `extract` for `strict` and `arrived_before`. If `archive_path` is set, ingested files are
    moved there after the load.
    """
    warehouse = Warehouse(spark, warehouse_path)
    with _timed("extract"):
        extract(warehouse, get_feed_folders(landing_path), strict, arrived_before)
    with _timed("transform"):
        transform(warehouse)
    with _timed("load"):
        loaded = load(warehouse, options)
    if archive_path is not None:
        clear_consumed(warehouse, landing_path, archive_path)
    return loaded


def run_daily(
    spark: SparkSession,
    landing_path: str,
    warehouse_path: str,
    run_date: date,
    options: LoadOptions = DEFAULT_OPTIONS,
) -> bool:
    """Load files that arrived on or before `run_date` (UTC) and snapshot both fact tables.

    Returns False if the run for that date has already completed.
    """
    warehouse = Warehouse(spark, warehouse_path)
    label = f"{_DAILY_LABEL_PREFIX}{run_date.isoformat()}"
    if warehouse.has_committed(label):
        return False
    cutoff = datetime.fromordinal(run_date.toordinal() + 1)
    run_etl(spark, landing_path, warehouse_path, options, arrived_before=cutoff)
    with warehouse.transaction(label) as tx:
        for feed in FEEDS:
            tx.clear(feed.fact_snapshot)
            tx.share(feed.fact, feed.fact_snapshot)
    return True


def get_daily_labels(warehouse: Warehouse) -> dict[date, str]:
    """Return the commit label of each daily run, in run order."""
    labels = (
        label
        for label in warehouse.snapshot().labels
        if label.startswith(_DAILY_LABEL_PREFIX)
    )
    return {
        date.fromisoformat(label.removeprefix(_DAILY_LABEL_PREFIX)): label
        for label in labels
    }


def get_daily_snapshots(warehouse: Warehouse) -> dict[date, Snapshot]:
    """Return the warehouse snapshot committed by each daily run, in run order."""
    return {
        day: warehouse.snapshot(label)
        for day, label in get_daily_labels(warehouse).items()
    }


def daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return the snapshot row count, rows added and total amount per daily run and fact table.

    Snapshots share most of their folders, so each folder is aggregated only once.
    """
    snapshots = get_daily_snapshots(warehouse)
    latest = warehouse.snapshot()
    run_folders, previous_batch = [], 0
    for day, snapshot in snapshots.items():
        for feed in FEEDS:
            folders = snapshot.folders(feed.fact_snapshot) or [None]
            run_folders += [
                (day, feed.fact, folder, previous_batch) for folder in folders
            ]
        previous_batch = snapshot.counter(LAST_BATCH, 0)
    schema = "run_date date, fact_name string, folder string, previous_batch bigint"
    fact_dfs = [
        create_local_dataframe(
            warehouse.spark, [], "file_path string, batch_id bigint, amount double"
        )
    ]
    for feed in FEEDS:
        if folders := {
            f for snap in snapshots.values() for f in snap.folders(feed.fact_snapshot)
        }:
            fact_df = latest.read_folders(feed.fact, folders)
            fact_dfs.append(fact_df.select("_metadata.file_path", "batch_id", "amount"))
    by_file = union_all(fact_dfs).groupBy("file_path", "batch_id")
    file_totals_df = by_file.agg(
        F.count("*").alias("rows"), total_amount().alias("total")
    )
    return (
        create_local_dataframe(warehouse.spark, run_folders, schema)
        .join(
            file_totals_df.withColumn("folder", folder_of("file_path")),
            "folder",
            "left",
        )
        .groupBy("run_date", "fact_name")
        .agg(
            F.expr("nvl(sum(rows), 0) AS row_count"),
            F.expr(
                "nvl(sum(rows) FILTER (WHERE batch_id > previous_batch), 0) AS rows_added"
            ),
            sum_totals("total").alias("total_amount"),
        )
    )


def stage_batch(
    warehouse: Warehouse, batch_id: int, feed_dfs: Mapping[Feed, DataFrame]
) -> None:
    """Stage a batch of typed rows, unless `batch_id` has already been staged."""
    label = f"staged:{batch_id}"
    if not warehouse.has_committed(label):
        with warehouse.transaction(label) as tx:
            stage_rows(tx, feed_dfs)


def load_batch(
    warehouse: Warehouse,
    batch_id: int,
    feed_dfs: Mapping[Feed, DataFrame],
    options: LoadOptions = DEFAULT_OPTIONS,
) -> bool:
    """Load a batch of typed rows into the star schema, resuming any interrupted attempt.

    Returns False if the batch has already been loaded.
    """
    stage_batch(warehouse, batch_id, feed_dfs)
    transform(warehouse)
    return load(warehouse, options, batch_id)


def build_star(
    warehouse: Warehouse,
    feed_dfs: Mapping[Feed, DataFrame],
    options: LoadOptions = DEFAULT_OPTIONS,
) -> DataFrame:
    """Stage typed rows and build the star schema in a single commit, without rotating staging.

    Intended for a model that is built once and then read-only, so the warehouse must be new. The
    tables are always validated before the commit, and the resulting control totals are returned.
    """
    with warehouse.transaction() as tx:
        if tx.tables:
            raise ValueError(
                f"{warehouse.path} is in use; add to it with an incremental load."
            )
        stage_rows(
            tx, {feed: with_default_dates(df, feed) for feed, df in feed_dfs.items()}
        )
        load_pending(tx, options)
        return validate_star(Star(tx.read))


@contextmanager
def _timed(stage: str) -> Iterator[None]:
    start = time.perf_counter()
    yield
    _log.info("%s took %.1f s", stage, time.perf_counter() - start)
