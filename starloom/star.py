"""Star schema reader that decodes the fact tables' dimension keys into dates and codes."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.money import total_amount
from starloom.model import CHARGEBACKS, FEEDS, PAYMENTS, Dimension, Feed
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup_join

# All dimension key columns across both fact tables.
KEY_COLUMNS = [field.name for field in (*CHARGEBACKS.dates, *PAYMENTS.codes)]


@dataclass(frozen=True)
class Star:
    """Storage-agnostic access to the six star schema tables: `Star(warehouse.snapshot().read)`.

    Attributes:
        table: Returns the table with a given name.
    """

    table: Callable[[str], DataFrame]

    def with_tables(self, overrides: Mapping[str, DataFrame]) -> "Star":
        """Return a copy of this star schema with the given tables replaced."""
        return Star(
            lambda name: overrides[name] if name in overrides else self.table(name)
        )

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self.table(dimension.name)

    def fact(self, feed: Feed, *decoded: str) -> DataFrame:
        """Return the feed's fact table with the given key columns decoded."""
        return self.decode(self.table(feed.fact), feed, *decoded)

    def payments(self, *decoded: str) -> DataFrame:
        return self.fact(PAYMENTS, *decoded)

    def dated_payments(self, *decoded: str) -> DataFrame:
        """Return payments with a non-null `payment_date`, decoding it and the given key columns."""
        return self.payments("payment_date", *decoded).where("payment_date IS NOT NULL")

    def chargebacks(self, *decoded: str) -> DataFrame:
        return self.fact(CHARGEBACKS, *decoded)

    def totals(self, feed: Feed, *keys: str, **count_conditions: str) -> DataFrame:
        """Aggregate `row_count` and `total` amount by `keys`, then decode the keys.

        Aggregating first avoids joining the fact table. Different keys may decode to the same
        value, so the caller must sum those rows. Each of `count_conditions` adds a column counting
        the rows that satisfy its SQL predicate.
        """
        totals_df = (
            self.fact(feed)
            .groupBy(*keys)
            .agg(
                F.expr("count(*) AS row_count"),
                total_amount().alias("total"),
                *(
                    F.expr(f"count_if({condition}) AS {name}")
                    for name, condition in count_conditions.items()
                ),
            )
        )
        return self.decode(totals_df, feed, *keys)

    def daily_payments(self, *keys: str) -> DataFrame:
        """Return payment `totals` by payment date and the given keys, excluding null dates."""
        return self.totals(PAYMENTS, "payment_date", *keys).where(
            "payment_date IS NOT NULL"
        )

    def flat(self, feed: Feed) -> DataFrame:
        """Return the feed's denormalized fact table, with all keys decoded."""
        return self.fact(feed, *(field.name for field in feed.keys))

    def both_facts(self, decoded: bool) -> DataFrame:
        """Union both fact tables, adding a `feed` column and renaming their ids to `fact_id`."""
        return union_all(
            (self.flat(feed) if decoded else self.fact(feed))
            .selectExpr(f"'{feed.name}' AS feed", "*")
            .withColumnRenamed(feed.id, "fact_id")
            for feed in FEEDS
        )

    def decode(self, df: DataFrame, feed: Feed, *columns: str) -> DataFrame:
        """Replace the given key columns with their dimension members, preserving the row count.

        A null key, a key without a dimension row and a null member all decode to null.
        """
        dimensions = {field.name: field.dimension for field in feed.keys}
        select_exprs = [
            f"_{name} AS {name}" if name in columns else name for name in df.columns
        ]
        for column in columns:
            dimension = dimensions[column]
            lookup_df = self.dimension(dimension).selectExpr(
                f"{dimension.key} AS {column}", f"{dimension.member} AS _{column}"
            )
            df = lookup_join(df, lookup_df, [column])
        return df.selectExpr(*select_exprs)
