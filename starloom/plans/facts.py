"""Fact table loading: resolve date and code keys and assign each row a surrogate id."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starloom.functions.mapping import fixed_id
from starloom.model import Feed, KnownCodes
from starloom.operators.numbering import get_max_id, number_in_order, number_stored_rows
from starloom.plans.dimensions import look_up_keys, with_parsed_dates
from starloom.sources.warehouse import Transaction


def get_last_fact_id(tx: Transaction, feed: Feed) -> int:
    """Return the fact id high-water mark, which is computed once and then persisted in commits."""
    if tx.counter(_id_counter_key(feed)) is None:
        max_id = (
            get_max_id(tx.read(feed.fact), feed.id) if tx.locations(feed.fact) else 0
        )
        tx.set_counter(_id_counter_key(feed), max_id)
    return tx.counter(_id_counter_key(feed))


def import_facts(tx: Transaction, feed: Feed, fact_df: DataFrame) -> None:
    """Overwrite the fact table, keeping the rows' ids and recording the max id in the same pass."""
    metrics = Observation()
    tx.replace(
        feed.fact,
        fact_df.observe(metrics, F.expr(f"nvl(max({feed.id}), 0) AS highest")),
    )
    tx.set_counter(_id_counter_key(feed), metrics.get["highest"])


def take_fact_ids(tx: Transaction, feed: Feed, loadable: DataFrame) -> DataFrame:
    """Assign the next fact ids as `fact_id` to loadable rows read directly from staging."""
    numbered = number_stored_rows(loadable, "fact_id", after=get_last_fact_id(tx, feed))
    tx.set_counter(_id_counter_key(feed), numbered.last)
    return numbered.rows


def append_facts(
    tx: Transaction,
    feed: Feed,
    df: DataFrame,
    batch_id: int,
    fixed_ids: KnownCodes | None,
) -> None:
    """Append one fact row for each row from `take_fact_ids`, without a shuffle.

    Each date column is looked up separately in the time dimension. Codes are mapped with
    `fixed_ids` (null for unknown codes), or looked up in the dimensions if `fixed_ids` is None.
    """
    fact_df = with_parsed_dates(df, feed)
    for field in feed.keys if fixed_ids is None else feed.dates:
        dimension = field.dimension
        fact_df = look_up_keys(
            fact_df, field.name, tx.read(dimension.name), dimension, field.name
        )
    code_ids = (
        {}
        if fixed_ids is None
        else {f.name: fixed_id(f, fixed_ids) for f in feed.codes}
    )
    lineage = {
        "source_id": F.col(feed.id),
        feed.id: F.col("fact_id"),
        "batch_id": F.lit(batch_id),
    }
    tx.append(feed.fact, fact_df.withColumns(code_ids | lineage))


def assign_ordered_fact_ids(df: DataFrame, feed: Feed, fact_df: DataFrame) -> DataFrame:
    """Add a `fact_id` starting after the max id in `fact_df`, by payment date and then source id.

    Unlike the file-ordered ids of a load, these are independent of the input's physical layout, so
    separate systems can derive the same ids from the same rows. This requires a sort.
    """
    order_by = [F.asc_nulls_last("payment_date"), F.asc_nulls_last(feed.id)]
    return number_in_order(
        df, order_by, "fact_id", after=get_max_id(fact_df, feed.id)
    ).rows


def _id_counter_key(feed: Feed) -> str:
    return f"last_id:{feed.fact}"
