"""Source-to-target reconciliation to verify that a load lost no data."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import sum_totals, total_amount
from starloom.model import Feed
from starloom.operators.frames import union_all
from starloom.sources.warehouse import Snapshot

_LOAD_STATUSES = ("staged", "loaded", "rejected")


def reconcile(staged: Mapping[Feed, DataFrame], snapshot: Snapshot) -> DataFrame:
    """Return staged, loaded and quarantined row counts and amounts per feed and arrival date.

    Amounts are summed across currencies as a checksum. Staged should equal loaded plus rejected.
    """
    combined_df = union_all(
        df.selectExpr(
            f"'{feed.name}' AS feed",
            "date(arrived_at) AS arrival_date",
            f"'{status}' AS place",
            "amount",
        )
        for feed, staged_df in staged.items()
        for status, df in zip(
            _LOAD_STATUSES,
            (staged_df, snapshot.read(feed.fact), snapshot.read(feed.quarantine)),
            strict=True,
        )
    )
    return (
        combined_df.groupBy("feed", "arrival_date", "place")
        .agg(F.count("*").alias("count"), total_amount().alias("total"))
        .groupBy("feed", "arrival_date")
        .agg(
            *(
                F.expr(f"sum(IF(place = '{s}', count, 0)) AS {s}_rows")
                for s in _LOAD_STATUSES
            ),
            *(
                sum_totals(f"IF(place = '{s}', total, 0)").alias(f"{s}_amount")
                for s in _LOAD_STATUSES
            ),
        )
    )
