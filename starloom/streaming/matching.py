"""Stream-stream join of chargebacks to their candidate payments.

Either side may arrive first, in any micro-batch, so a watermark would drop matches. Both sides are
instead stored in Parquet, sharded by payment month, join key and feed. Each micro-batch is read
once, appended to that table, and joined to the other feed's shards that can contain matches.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starloom.model import CHARGEBACKS, DISPUTE_JOIN_KEYS, PAYMENTS, Feed
from starloom.operators.frames import union_all
from starloom.operators.joins import join_many_to_many
from starloom.sources.sharded import ShardedTable
from starloom.sources.warehouse import Transaction, Warehouse
from starloom.streaming.sink import DEFAULT_INTERVAL, start_transactional_sink

CANDIDATE_PAIRS_TABLE = "chargeback_candidates"

# A chargeback may arrive this long before or after the payment that it disputes.
MAX_ARRIVAL_LEAD = "INTERVAL 30 DAYS"
MAX_ARRIVAL_LAG = "INTERVAL 180 DAYS"

_KEY_SCHEMA = (
    "token_customer string, currency_code string, payment_date bigint, amount double"
)
_PAIR_SCHEMA = f"chargebacks_id bigint, payment_id bigint, {_KEY_SCHEMA}"
_SEEN_SCHEMA = f"feed string, id bigint, {_KEY_SCHEMA}, arrived_at timestamp_ntz"
_MONTH_BUCKET = "pmod(payment_date div 10000 * 12 + payment_date div 100 % 100, 32)"
_KEY_HASH_BUCKET = f"pmod(xxhash64({', '.join(DISPUTE_JOIN_KEYS)}), 4)"
# A shard's lowest bit encodes the feed, so matching rows are in shards that differ only in that bit.
_SEEN_TABLE = ShardedTable(
    "seen_disputable",
    f"({_MONTH_BUCKET} * 4 + {_KEY_HASH_BUCKET}) * 2 + int(feed = '{PAYMENTS.name}')",
)


def start_candidate_pairs_stream(
    payments_df: DataFrame,
    chargebacks_df: DataFrame,
    warehouse: Warehouse,
    every: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append chargeback-payment pairs that match on `DISPUTE_JOIN_KEYS` within the arrival window.

    A pair is emitted by the micro-batch that contains its second row, so it is stored exactly once.
    """
    combined_df = union_all(
        df.selectExpr(
            f"'{feed.name}' AS feed",
            f"{feed.id} AS id",
            *DISPUTE_JOIN_KEYS,
            "arrived_at",
        )
        for feed, df in ((PAYMENTS, payments_df), (CHARGEBACKS, chargebacks_df))
    ).dropna(subset=DISPUTE_JOIN_KEYS)

    def write_batch(tx: Transaction, batch_df: DataFrame) -> None:
        new_df = _SEEN_TABLE.append(tx, batch_df)
        other_feed_shards = [
            str(int(shard) ^ 1) for shard in _SEEN_TABLE.shards_of(new_df)
        ]
        history_df = warehouse.snapshot().read(_SEEN_TABLE.name, other_feed_shards)
        # The batch is the right side of both joins, so a small batch avoids shuffling the history.
        join_inputs = [
            (
                _select_join_side(history_df.union(new_df), PAYMENTS),
                _select_join_side(new_df, CHARGEBACKS),
            ),
            (
                _select_join_side(history_df, CHARGEBACKS),
                _select_join_side(new_df, PAYMENTS),
            ),
        ]
        pair_dfs = [
            join_many_to_many(left_df, right_df, DISPUTE_JOIN_KEYS)
            for left_df, right_df in join_inputs
        ]
        in_arrival_window = f"chargebacks_at BETWEEN payments_at - {MAX_ARRIVAL_LEAD} AND payments_at + {MAX_ARRIVAL_LAG}"
        tx.append(CANDIDATE_PAIRS_TABLE, union_all(pair_dfs).where(in_arrival_window))

    warehouse.create(
        {CANDIDATE_PAIRS_TABLE: _PAIR_SCHEMA, _SEEN_TABLE.name: _SEEN_SCHEMA}
    )
    return start_transactional_sink(
        combined_df, warehouse, CANDIDATE_PAIRS_TABLE, write_batch, every
    )


def _select_join_side(seen_df: DataFrame, feed: Feed) -> DataFrame:
    feed_df = seen_df.where(f"feed = '{feed.name}'")
    return feed_df.selectExpr(
        f"id AS {feed.id}", *DISPUTE_JOIN_KEYS, f"arrived_at AS {feed.name}_at"
    )
