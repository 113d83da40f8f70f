"""Streaming tables that need full history, since duplicate or related rows can arrive at any time.

That history is as large as the data, so it is kept in sharded Parquet tables rather than the state
store. Each micro-batch is read once, and only the stored rows matching its keys are shuffled.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.maintenance.current import current_schema, upsert
from starloom.model import CHARGEBACKS, PAYMENTS
from starloom.operators.frames import union_all
from starloom.runtime import held
from starloom.sources.sharded import ShardedTable, shard_by_id_range
from starloom.sources.warehouse import Snapshot, Transaction, Warehouse
from starloom.streaming.sink import DEFAULT_INTERVAL, start_transactional_sink

# Payments with a null id are hashed across eight shards by their other fields.
DISTINCT_PAYMENTS = ShardedTable(
    "distinct_payments",
    f"nvl({shard_by_id_range(PAYMENTS.id)}, -1 - pmod(xxhash64({', '.join(PAYMENTS.columns)}), 8))",
)
FRAUD_CASES = ShardedTable("fraud_cases", shard_by_id_range(CHARGEBACKS.id))
FRAUD_CUSTOMERS = ShardedTable("fraud_customers", "pmod(xxhash64(token_customer), 16)")

_CASE_KEY_COLUMNS = ["token_customer", CHARGEBACKS.id]
_CUSTOMER_SCHEMA = (
    "token_customer string, case_count bigint, "
    "earliest array<struct<arrived_at: timestamp_ntz, chargebacks_id: bigint>>"
)


def start_payment_dedup_stream(
    payments_df: DataFrame, warehouse: Warehouse, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append each distinct payment row once, dropping exact duplicates however late they arrive."""

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        with held(batch_df) as df:
            DISTINCT_PAYMENTS.append_unseen(tx, df)

    warehouse.create({DISTINCT_PAYMENTS.name: PAYMENTS.schema})
    projected_df = payments_df.select(*PAYMENTS.columns)
    return start_transactional_sink(
        projected_df, warehouse, DISTINCT_PAYMENTS.name, write_batch, every
    )


def start_latest_chargebacks_stream(
    chargebacks_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Upsert each chargeback's latest row and send count. Older rows never overwrite newer ones."""

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        upsert(tx, CHARGEBACKS, batch_df, check_values=False)

    warehouse.create({CHARGEBACKS.name: current_schema(CHARGEBACKS)})
    return start_transactional_sink(
        chargebacks_df, warehouse, CHARGEBACKS.name, write_batch, every
    )


def start_fraud_watchlist_stream(
    chargebacks_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Maintain each customer's fraud case count and two earliest cases for `watchlist` to read.

    A resent case is counted once. Counts are updated incrementally, without recounting past cases.
    """
    fraud_df = (
        chargebacks_df.where("is_fraud = '1'")
        .dropna(subset=_CASE_KEY_COLUMNS)
        .select(*_CASE_KEY_COLUMNS, "arrived_at")
    )

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        with held(_get_first_arrivals(batch_df)) as cases_df:
            new_cases_df = FRAUD_CASES.append_unseen(
                tx, cases_df.select(*_CASE_KEY_COLUMNS)
            )
            earliest_expr = f"array(struct(arrived_at, {CHARGEBACKS.id})) AS earliest"
            update_dfs = [
                new_cases_df.selectExpr("token_customer", "1L AS case_count"),
                cases_df.selectExpr("token_customer", earliest_expr),
            ]
            FRAUD_CUSTOMERS.merge(
                tx, union_all(update_dfs), ["token_customer"], _aggregate_by_customer
            )

    warehouse.create({FRAUD_CUSTOMERS.name: _CUSTOMER_SCHEMA})
    return start_transactional_sink(
        fraud_df, warehouse, FRAUD_CUSTOMERS.name, write_batch, every
    )


def watchlist(snapshot: Snapshot) -> DataFrame:
    """Return customers with two or more fraud cases. `listed_at` is when the second case arrived."""
    return (
        snapshot.read(FRAUD_CUSTOMERS.name)
        .where("case_count >= 2")
        .selectExpr(
            "token_customer",
            "case_count",
            "earliest[0].arrived_at AS first_case_at",
            "earliest[1].arrived_at AS listed_at",
        )
    )


def _get_first_arrivals(cases_df: DataFrame) -> DataFrame:
    return cases_df.groupBy(*_CASE_KEY_COLUMNS).agg(
        F.min("arrived_at").alias("arrived_at")
    )


def _aggregate_by_customer(rows: DataFrame) -> DataFrame:
    """Return each customer's case count and two earliest cases.

    Both are partially computed within each task before any shuffle.
    """
    customer_window = Window.partitionBy("token_customer").orderBy(
        "arrived_at", CHARGEBACKS.id
    )
    earliest_df = (
        _get_first_arrivals(rows.selectExpr("token_customer", "inline(earliest)"))
        .withColumn("position", F.row_number().over(customer_window))
        .where("position <= 2")
        .groupBy("token_customer")
        .agg(
            F.expr(
                f"sort_array(collect_list(struct(arrived_at, {CHARGEBACKS.id}))) AS earliest"
            )
        )
    )
    counts_df = rows.groupBy("token_customer").agg(
        F.sum("case_count").alias("case_count")
    )
    return counts_df.join(earliest_df, "token_customer")
