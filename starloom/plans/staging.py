"""Staging tables for rows pending the next load, and quarantine tables for rejected rows.

Each row is validated once, when it is staged, and partitioned by validation status. The load then
reads only the loadable partition and quarantines the remaining rows without copying data.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.rules import IS_MALFORMED, get_rejection_reason
from starloom.model import FEEDS, Feed
from starloom.operators.frames import union_all
from starloom.runtime import map_concurrently
from starloom.sources.warehouse import Snapshot, Transaction

LOADABLE = "loadable"
UNLOADABLE = "unloadable"
MALFORMED = "malformed"

_AWAITS_ROTATION = "staging_awaits_rotation"


def create_staging_tables(tx: Transaction) -> None:
    """Create all staging, processed and quarantine tables, so a missing feed reads as empty."""
    for feed in FEEDS:
        for table in (feed.staging, feed.processed, feed.quarantine):
            tx.create(table, feed.staging_schema)


def stage_rows(tx: Transaction, feed_dfs: Mapping[Feed, DataFrame]) -> None:
    """Append typed rows from one or both feeds to staging, keeping duplicate and invalid rows."""
    create_staging_tables(tx)

    def stage_feed(feed: Feed) -> None:
        stage_validated_rows(
            tx, feed, feed_dfs[feed].withColumn("reason", get_rejection_reason(feed))
        )

    map_concurrently(tx.spark, stage_feed, feed_dfs)


def stage_validated_rows(tx: Transaction, feed: Feed, df: DataFrame) -> DataFrame:
    """Stage rows that have a `reason` column and quarantine the malformed ones in a single pass.

    Returns all written rows, including the malformed ones.
    """
    validation_status = F.expr(f"""CASE WHEN reason IS NULL THEN '{LOADABLE}'
                 WHEN {IS_MALFORMED} THEN '{MALFORMED}'
                 ELSE '{UNLOADABLE}' END""")
    written_df = tx.append(feed.staging, df, part=validation_status)
    tx.share(feed.staging, feed.quarantine, [MALFORMED])
    tx.clear(feed.staging, [MALFORMED])
    return written_df


def has_pending(snapshot: Snapshot) -> bool:
    """Return whether staging has any pending rows, without triggering a Spark job."""
    return any(snapshot.locations(feed.staging) for feed in FEEDS)


def loadable_rows(snapshot: Snapshot) -> dict[Feed, DataFrame]:
    """Return the pending rows that passed validation, for each feed that has any."""
    return {
        feed: snapshot.read(feed.staging, [LOADABLE])
        for feed in FEEDS
        if snapshot.locations(feed.staging, [LOADABLE])
    }


def quarantine_unloadable(tx: Transaction) -> None:
    """Add the pending rows that failed validation to the quarantine tables."""
    for feed in FEEDS:
        tx.share(feed.staging, feed.quarantine, [UNLOADABLE])


def claim_pending(tx: Transaction) -> None:
    """Mark the pending rows as being loaded. Allowed only once per staging rotation."""
    if tx.counter(_AWAITS_ROTATION):
        raise ValueError(
            "Staging still holds rows that are in the star; rotate it first."
        )
    tx.set_counter(_AWAITS_ROTATION, 1)


def rotate_staging(tx: Transaction) -> None:
    """Overwrite the processed tables with the pending rows and truncate staging."""
    tx.set_counter(_AWAITS_ROTATION, 0)
    for feed in FEEDS:
        tx.clear(feed.processed)
        tx.share(feed.staging, feed.processed)
        tx.clear(feed.staging)


def read_quarantine(snapshot: Snapshot) -> DataFrame:
    """Return the union of both feeds' quarantine tables, with a `feed` column."""
    return union_all(
        snapshot.read(feed.quarantine).withColumn("feed", F.lit(feed.name))
        for feed in FEEDS
    )
