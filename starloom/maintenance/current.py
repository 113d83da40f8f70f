"""Typed current-state tables with one row per source id, and chargeback version history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import default_open_date
from starloom.functions.rules import has_long_text
from starloom.model import CHARGEBACKS, Feed
from starloom.operators.versions import build_version_history
from starloom.runtime import held, run_concurrently
from starloom.sources.sharded import ShardedTable, shard_by_id_range
from starloom.sources.warehouse import Snapshot, Transaction, Warehouse

HISTORY_TABLE = "chargeback_history"


def current_schema(feed: Feed) -> str:
    return f"{feed.schema}, arrived_at timestamp_ntz, times_sent bigint"


def upsert_batch(
    warehouse: Warehouse, feed: Feed, batch_id: int, batch_df: DataFrame
) -> None:
    """Idempotently upsert a batch into the feed's typed table, skipping committed batch ids."""
    label = f"upserted:{feed.name}:{batch_id}"
    if not warehouse.has_committed(label):
        with warehouse.transaction(label) as tx:
            upsert(tx, feed, batch_df)
            tx.compact_scattered()


def upsert(
    tx: Transaction, feed: Feed, updates_df: DataFrame, check_values: bool = True
) -> None:
    """Upsert rows into the table named after the feed, keeping the latest record for each id.

    Ties on `arrived_at` are broken by the greatest remaining column values, so the result is
    independent of batch order. Rows with a null id go to `rejected_<feed>`. With `check_values`,
    rows with a missing required value or text over the length limit are also rejected.
    """
    reason = F.when(F.isnull(feed.id), "missing_id")
    if check_values:
        has_missing_value = F.expr(
            " OR ".join(f"{column} IS NULL" for column in feed.not_null)
        )
        reason = reason.when(has_missing_value, "missing_value").when(
            has_long_text(feed.texts), "too_long"
        )
    table = ShardedTable(feed.name, shard_by_id_range(feed.id))
    columns = [*feed.columns, "arrived_at"]

    def get_latest_records(versions_df: DataFrame) -> DataFrame:
        latest_record = F.max(F.struct("arrived_at", *feed.columns[1:])).alias("winner")
        latest_df = versions_df.groupBy(feed.id).agg(
            latest_record, F.sum("times_sent").alias("times_sent")
        )
        return latest_df.select(feed.id, "winner.*", "times_sent")

    with held(updates_df.select(*columns, reason.alias("reason"))) as checked_df:
        valid_df = checked_df.where("reason IS NULL").selectExpr(
            *columns, "1L AS times_sent"
        )
        run_concurrently(
            tx.spark,
            lambda: tx.append(
                f"rejected_{feed.name}", checked_df.where("reason IS NOT NULL")
            ),
            lambda: table.merge(tx, valid_df, [feed.id], get_latest_records),
        )


def current_chargebacks(snapshot: Snapshot) -> DataFrame:
    """Return each chargeback's latest state, using the default `debit_date` if not yet debited."""
    chargebacks_df = snapshot.read(CHARGEBACKS.name).drop("arrived_at")
    return chargebacks_df.withColumn("debit_date", default_open_date("debit_date"))


def store_history(tx: Transaction, chargebacks_df: DataFrame) -> None:
    """Write chargeback history with one version per change in debit date, amount or fraud flag."""
    valid_df = chargebacks_df.dropna(subset=CHARGEBACKS.id)
    tracked_columns = ["debit_date", "amount", "is_fraud"]
    tx.replace(
        HISTORY_TABLE,
        build_version_history(valid_df, CHARGEBACKS.id, "arrived_at", tracked_columns),
    )
