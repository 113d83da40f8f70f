"""Transform stage: clean staged rows and ensure the star schema tables exist."""

from pyspark.sql import DataFrame

from starloom.functions.dates import default_open_date
from starloom.model import FEEDS, STAR_SCHEMAS, Feed
from starloom.plans.staging import create_staging_tables, stage_validated_rows
from starloom.sources.warehouse import Transaction, Warehouse


def transform(warehouse: Warehouse) -> None:
    """Create any missing tables and apply the default debit date to open chargebacks."""
    with warehouse.transaction() as tx:
        create_tables(tx)
        fill_pending_default_dates(tx)


def create_tables(tx: Transaction) -> None:
    """Create the staging tables, four dimensions and both fact tables if they do not exist."""
    create_staging_tables(tx)
    for table, schema in STAR_SCHEMAS.items():
        tx.create(table, schema)


def with_default_dates(df: DataFrame, feed: Feed) -> DataFrame:
    """Replace the sentinel 0 (date still open) with the default date in typed rows."""
    open_date_columns = [field.name for field in feed.dates if field.zero_is_open]
    return df.withColumns({name: default_open_date(name) for name in open_date_columns})


def fill_pending_default_dates(tx: Transaction) -> None:
    """Rewrite a feed's pending rows using `with_default_dates` if any row has an open date."""
    for feed in FEEDS:
        open_date_columns = [field.name for field in feed.dates if field.zero_is_open]
        if not open_date_columns or not tx.folders(feed.staging):
            continue
        pending_df = tx.read(feed.staging)
        if not pending_df.where(
            " OR ".join(f"{name} = 0" for name in open_date_columns)
        ).isEmpty():
            tx.clear(feed.staging)
            stage_validated_rows(tx, feed, with_default_dates(pending_df, feed))
