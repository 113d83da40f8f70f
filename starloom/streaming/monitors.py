"""Streaming payment totals and data quality metrics.

Neither stream has a watermark, because late rows must still be counted. Their state is one small
row per day and currency or per window, so it grows with time rather than data volume.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.dates import try_int_to_date, is_valid_date
from starloom.functions.money import total_amount
from starloom.functions.rules import UNLOADABLE_REASONS, get_rejection_reason
from starloom.model import Feed
from starloom.operators.frames import get_schema_ddl, union_all
from starloom.runtime import held
from starloom.sources.sharded import ShardedTable
from starloom.sources.warehouse import Transaction, Warehouse
from starloom.streaming.sink import DEFAULT_INTERVAL, start_transactional_sink

DAILY_TOTALS = ShardedTable("daily_totals", "year(payment_date)")
QUALITY_WINDOWS = ShardedTable("quality_windows", "year(window_start)")


def start_daily_totals_stream(
    payments_df: DataFrame, warehouse: Warehouse, every: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Maintain the payment count and total amount per valid payment date and raw currency code."""
    totals_df = (
        payments_df.where(is_valid_date("payment_date"))
        .groupBy(try_int_to_date("payment_date").alias("payment_date"), "currency_code")
        .agg(F.expr("count(*) AS payment_count"), total_amount().alias("total_amount"))
    )
    return _start_upsert_stream(
        totals_df, ["payment_date", "currency_code"], DAILY_TOTALS, warehouse, every
    )


def start_quality_windows_stream(
    feed_streams: Mapping[Feed, DataFrame],
    warehouse: Warehouse,
    every: str | None = DEFAULT_INTERVAL,
    window_duration: str = "15 minutes",
) -> StreamingQuery:
    """Maintain row counts and rejection counts by reason for each feed and arrival-time window."""
    validated_df = union_all(
        df.select(
            F.lit(feed.name).alias("feed"),
            "arrived_at",
            get_rejection_reason(feed).alias("reason"),
        )
        for feed, df in feed_streams.items()
    )
    counts_df = validated_df.groupBy(
        "feed", F.window("arrived_at", window_duration).start.alias("window_start")
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count_if(reason IS NULL) AS loadable_rows"),
        *(
            F.expr(f"count_if(reason = '{reason}') AS {reason}_rows")
            for reason in UNLOADABLE_REASONS
        ),
    )
    return _start_upsert_stream(
        counts_df, ["feed", "window_start"], QUALITY_WINDOWS, warehouse, every
    )


def _start_upsert_stream(
    totals_df: DataFrame,
    keys: list[str],
    table: ShardedTable,
    warehouse: Warehouse,
    every: str | None,
) -> StreamingQuery:
    """Upsert changed groups. The first measure is a row count, so its maximum marks the latest row."""
    measures = [column for column in totals_df.columns if column not in keys]

    def get_latest_totals(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*keys)
            .agg(F.max(F.struct(*measures)).alias("m"))
            .select(*keys, "m.*")
        )

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        with held(batch_df) as updates_df:
            table.merge(tx, updates_df, keys, get_latest_totals)

    warehouse.create({table.name: get_schema_ddl(totals_df)})
    return start_transactional_sink(
        totals_df, warehouse, table.name, write_batch, every
    )
