"""Denormalized exports of the star schema for external tools."""

from starloom.functions.dates import date_parts
from starloom.model import Feed
from starloom.operators.skew import repartition_with_salt
from starloom.sources.warehouse import Warehouse
from starloom.star import Star

_PARTITION_COLUMNS = ("anio", "mes")


def flat_table_name(feed: Feed) -> str:
    return f"flat_{feed.name}"


def flat_columns(feed: Feed) -> list[str]:
    return [
        feed.id,
        "fecha",
        "anio",
        "mes",
        *(c for c in feed.columns[1:] if c != "payment_date"),
    ]


def export_flat(target: Warehouse, star: Star, feed: Feed) -> str:
    """Export a denormalized fact table, partitioned by payment year and month.

    The previous export is replaced only after the new one completes. Returns the output directory,
    which can be read by any tool that supports partitioned Parquet.
    """
    flat_df = star.flat(feed).withColumnRenamed("payment_date", "fecha")
    export_df = flat_df.withColumns(date_parts("fecha")).select(*flat_columns(feed))
    with target.transaction() as tx:
        tx.replace(
            flat_table_name(feed),
            repartition_with_salt(export_df, _PARTITION_COLUMNS),
            _PARTITION_COLUMNS,
        )
    return tx.locations(flat_table_name(feed))[0]
