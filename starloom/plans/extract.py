"""Extract stage: ingest feed files into staging exactly once.

The audit table records every ingested file. It is committed atomically with the file's rows, so a
file counts as ingested if and only if its rows are stored. A second table tracks ingested files
that have not been archived yet. Listings are compared only with that table, so any file that lands
after archiving is treated as new, and runs do not slow down as the audit table grows.
"""

from collections.abc import Mapping
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.rules import IS_MALFORMED
from starloom.model import FEEDS, Feed
from starloom.operators.frames import conform_to_schema, union_all
from starloom.operators.joins import lookup_join
from starloom.plans.staging import create_staging_tables, stage_validated_rows
from starloom.runtime import map_concurrently, held
from starloom.sources.landing import (
    Delivery,
    Landing,
    iter_deliveries,
    small_file_scan_settings,
)
from starloom.sources.records import line_count_aggregates, parse_lines
from starloom.sources.storage import LISTING_SCHEMA
from starloom.sources.warehouse import Transaction, Warehouse

AUDIT = "load_audit"
AUDIT_SCHEMA = (
    f"{LISTING_SCHEMA}, file_name string, arrived_at timestamp_ntz, "
    "lines_read bigint, rows_imported bigint, rows_malformed bigint"
)
UNCLEARED = "uncleared_files"
REFUSED = "refused_files"
REFUSED_SCHEMA = "feed string, file_name string, bad_lines bigint"


def get_feed_folders(landing_path: str) -> dict[Feed, str]:
    """Return each feed's landing folder. The folder, not the file name, determines the feed."""
    return {feed: f"{landing_path}/{feed.name}" for feed in FEEDS}


def extract(
    warehouse: Warehouse,
    folders: Mapping[Feed, str],
    strict: bool = False,
    arrived_before: datetime | None = None,
    listing: DataFrame | None = None,
) -> None:
    """Append well-formed lines from new feed files to staging and quarantine malformed lines.

    Args:
        strict: Reject an entire file if any line is invalid. The file is recorded in
            `refused_files` and is neither staged nor marked ingested, so it can be fixed in place.
        arrived_before: Exclusive arrival cutoff in UTC. Other files are deferred to a later run.
        listing: The files in `folders`, if a stream has already listed them.
    """
    landing = Landing(warehouse.spark, folders)
    listing_df = landing.listing() if listing is None else listing
    with ExitStack() as stack:
        stack.enter_context(small_file_scan_settings(listing_df.sparkSession))
        tx = stack.enter_context(warehouse.transaction())
        create_staging_tables(tx)
        for table in (AUDIT, UNCLEARED):
            tx.create(table, AUDIT_SCHEMA)
        new_files_df = landing.waiting(listing_df, tx.read(UNCLEARED))
        if arrived_before is not None:
            new_files_df = new_files_df.where(
                f"arrived_at < TIMESTAMP_NTZ '{arrived_before}'"
            )
        if strict:
            new_files_df = _reject_malformed_files(
                tx, stack.enter_context(held(new_files_df))
            )
        for delivery in iter_deliveries(new_files_df, stack):
            _stage_delivery(tx, delivery)
            tx.commit()


def clear_consumed(warehouse: Warehouse, landing_path: str, archive_path: str) -> int:
    """Move ingested files to an archive folder and return the number of files moved.

    The archive must be on the same storage as the landing folder.
    """
    landing, archive = (
        Landing(warehouse.spark, get_feed_folders(path))
        for path in (landing_path, archive_path)
    )
    with warehouse.transaction() as tx:
        if not tx.folders(UNCLEARED):
            return 0
        ingested_df = tx.read(UNCLEARED)
        in_landing = F.col("folder").isin(*landing.urls.values())
        tx.clear(UNCLEARED)
        if not ingested_df.where(~in_landing).isEmpty():
            tx.append(UNCLEARED, ingested_df.where(~in_landing))
        return landing.move_out(ingested_df.where(in_landing), archive)


def _stage_delivery(tx: Transaction, delivery: Delivery) -> None:
    """Parse and stage a delivery's lines, and record each file in the audit table."""

    def stage_feed(feed: Feed) -> DataFrame:
        parsed_df = parse_lines(delivery.lines[feed], feed)
        pruned_df = parsed_df.withColumn(
            "line_text", F.expr("IF(reason IS NULL, NULL, line_text)")
        )
        return stage_validated_rows(tx, feed, pruned_df).selectExpr(
            f"'{feed.name}' AS feed", "stored_name", f"{IS_MALFORMED} AS malformed"
        )

    audit_df = delivery.files
    join_keys = ["feed", "stored_name"]
    if delivery.lines:
        line_status_df = union_all(
            map_concurrently(tx.spark, stage_feed, delivery.lines)
        )
        counts_df = line_status_df.groupBy(*join_keys).agg(*line_count_aggregates())
        audit_df = audit_df.join(F.broadcast(counts_df), join_keys, "left")
    previous_folder_count = len(tx.folders(AUDIT))
    tx.append(AUDIT, conform_to_schema(audit_df, AUDIT_SCHEMA).fillna(0).coalesce(1))
    tx.add_folders(UNCLEARED, tx.folders(AUDIT)[previous_folder_count:])


def _reject_malformed_files(tx: Transaction, new_files_df: DataFrame) -> DataFrame:
    """Overwrite `refused_files` with the new files that have invalid lines; return the rest."""
    tx.create(REFUSED, REFUSED_SCHEMA)
    tx.clear(REFUSED)
    with ExitStack() as stack:
        for delivery in iter_deliveries(new_files_df, stack):
            count_dfs = [
                parse_lines(lines_df, feed)
                .groupBy("feed", "file_name")
                .agg(F.count("reason").alias("bad_lines"))
                for feed, lines_df in delivery.lines.items()
            ]
            by_file = union_all([tx.read(REFUSED), *count_dfs]).groupBy(
                "feed", "file_name"
            )
            totals_df = by_file.agg(F.sum("bad_lines").alias("bad_lines"))
            tx.replace(REFUSED, totals_df.where("bad_lines > 0"))
    return lookup_join(new_files_df, tx.read(REFUSED), ["feed", "file_name"], "anti")
