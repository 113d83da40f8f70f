"""Incrementally maintained summary table of payments by day and currency."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import try_int_to_date
from starloom.functions.mapping import fixed_id
from starloom.functions.money import sum_totals, total_amount
from starloom.functions.rules import get_rejection_reason
from starloom.model import PAYMENTS, KnownCodes
from starloom.runtime import held
from starloom.sources.sharded import ShardedTable
from starloom.sources.warehouse import Snapshot, Warehouse
from starloom.star import Star

SUMMARY_TABLE = ShardedTable("daily_payment_summary", "year(payment_date)")

_MERGE_COUNT_KEY = f"merges:{SUMMARY_TABLE.name}"
_GROUP_COLUMNS = ["payment_date", "currency_code"]


def rebuild_summary(warehouse: Warehouse, star: Star) -> None:
    """Rebuild the summary from the payments fact table, excluding rows without a date."""
    with warehouse.transaction() as tx:
        tx.clear(SUMMARY_TABLE.name)
        tx.set_counter(_MERGE_COUNT_KEY, 0)
        SUMMARY_TABLE.append(
            tx, _aggregate_payments(star.dated_payments("currency_code"), 0)
        )


def merge_into_summary(
    warehouse: Warehouse, batch_id: int, staged_df: DataFrame, known_codes: KnownCodes
) -> None:
    """Idempotently merge a batch's valid payments into the summary without reading the fact table."""
    label = f"summarized:{batch_id}"
    if warehouse.has_committed(label):
        return
    is_known_currency = fixed_id(
        PAYMENTS.field("currency_code"), known_codes
    ).isNotNull()
    payments_df = staged_df.where(get_rejection_reason(PAYMENTS).isNull()).withColumns(
        {
            "payment_date": try_int_to_date("payment_date"),
            "currency_code": F.when(is_known_currency, F.col("currency_code")),
        }
    )
    with warehouse.transaction(label) as tx:
        tx.set_counter(_MERGE_COUNT_KEY, tx.counter(_MERGE_COUNT_KEY, 0) + 1)
        with held(
            _aggregate_payments(payments_df, tx.counter(_MERGE_COUNT_KEY))
        ) as updates_df:
            SUMMARY_TABLE.merge(tx, updates_df, _GROUP_COLUMNS, _merge_totals)


def read_summary(snapshot: Snapshot) -> DataFrame:
    """Return the summary with an `outcome` column showing how the latest merge affected each row."""
    latest_merge_id = snapshot.counter(_MERGE_COUNT_KEY)
    return snapshot.read(SUMMARY_TABLE.name).selectExpr(
        *_GROUP_COLUMNS,
        "payment_count",
        "total_amount",
        f"""CASE WHEN first_merge = {latest_merge_id} THEN 'inserted'
                 WHEN last_merge = {latest_merge_id} THEN 'updated'
                 ELSE 'unchanged' END AS outcome""",
    )


def _aggregate_payments(payments_df: DataFrame, merge_id: int) -> DataFrame:
    return payments_df.groupBy(*_GROUP_COLUMNS).agg(
        F.expr("count(*) AS payment_count"),
        total_amount().alias("total_amount"),
        F.expr(f"{merge_id}L AS first_merge"),
        F.expr(f"{merge_id}L AS last_merge"),
    )


def _merge_totals(totals_df: DataFrame) -> DataFrame:
    return totals_df.groupBy(*_GROUP_COLUMNS).agg(
        F.expr("sum(payment_count) AS payment_count"),
        sum_totals("total_amount").alias("total_amount"),
        F.expr("min(first_merge) AS first_merge"),
        F.expr("max(last_merge) AS last_merge"),
    )
