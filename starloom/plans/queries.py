"""Queries that run the pipeline or its stages on a data directory in a temporary warehouse.

Each function returns the data written by its run.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.functions.money import total_amount
from starloom.functions.rules import get_rejection_reason
from starloom.model import (
    CHARGEBACKS,
    CODE_DIMENSIONS,
    CURRENCY,
    FEEDS,
    GATEWAY,
    METHOD,
    PAYMENTS,
    TIME,
    Dimension,
    Feed,
)
from starloom.operators.frames import union_all
from starloom.plans.dimensions import extend_dimensions, look_up_keys
from starloom.plans.extract import AUDIT, REFUSED, extract, get_feed_folders
from starloom.plans.facts import append_facts, assign_ordered_fact_ids, take_fact_ids
from starloom.plans.load import LoadOptions, import_star, load
from starloom.plans.pipeline import (
    build_star,
    daily_totals,
    load_batch,
    run_daily,
    run_etl,
    stage_batch,
)
from starloom.plans.staging import (
    loadable_rows,
    quarantine_unloadable,
    read_quarantine,
    rotate_staging,
    stage_rows,
)
from starloom.plans.transform import create_tables, transform
from starloom.runtime import run_concurrently
from starloom.sources.dataset import FIRST_HALF_FILTER, SECOND_HALF_FILTER, Dataset
from starloom.sources.warehouse import Warehouse
from starloom.star import KEY_COLUMNS, Star


def etl_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all feed files into an empty warehouse in one run; return both fact tables, decoded."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    run_etl(
        spark, data.restore_landing(), warehouse.path, LoadOptions(data.known_codes())
    )
    facts_df = Star(warehouse.snapshot().read).both_facts(decoded=True)
    flag_columns = ["is_credit", "is_debit", "is_fraud"]
    return facts_df.select(
        "feed",
        "fact_id",
        "source_id",
        *KEY_COLUMNS,
        "token_customer",
        *flag_columns,
        "amount",
    )


def extract_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the payment files; return the staged rows with their source file names."""
    return _extract_feed(Dataset(spark, data_dir), PAYMENTS)


def extract_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the chargeback files; return the staged rows with their source file names."""
    return _extract_feed(Dataset(spark, data_dir), CHARGEBACKS)


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarantined feed line's raw text, source file and rejection reason."""
    warehouse = Warehouse.temporary(spark)
    extract(warehouse, get_feed_folders(Dataset(spark, data_dir).restore_landing()))
    with warehouse.transaction() as tx:
        quarantine_unloadable(tx)
    return read_quarantine(warehouse.snapshot()).select(
        "feed", "file_name", "line_text", "reason"
    )


def transform_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the transform stage; return the staged chargebacks with default debit dates applied."""
    warehouse = Warehouse.temporary(spark)
    stage_batch(
        warehouse, 1, {CHARGEBACKS: Dataset(spark, data_dir).table(CHARGEBACKS.name)}
    )
    transform(warehouse)
    return warehouse.read(CHARGEBACKS.staging).select(*CHARGEBACKS.columns)


def load_star_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load staged rows into a copy of the star schema; return all facts with an `is_new` flag."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    with warehouse.transaction() as tx:
        run_concurrently(
            spark,
            lambda: import_star(tx, data.star()),
            lambda: stage_rows(tx, data.staged()),
        )
    load(warehouse, LoadOptions(data.known_codes()))
    facts_df = Star(warehouse.snapshot().read).both_facts(decoded=False)
    is_new = "batch_id IS NOT NULL AS is_new"
    return facts_df.selectExpr(
        "feed", "fact_id", is_new, "source_id", *KEY_COLUMNS, "token_customer", "amount"
    )


def load_with_new_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load using dimension lookups to preserve unregistered codes; return the decoded payments."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_batch(
        warehouse, 1, data.staged(), LoadOptions(data.known_codes(), key_new_codes=True)
    )
    return (
        Star(warehouse.snapshot().read)
        .flat(PAYMENTS)
        .select("source_id", *PAYMENTS.columns[1:])
    )


def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate all six star schema tables from staged rows; return control totals."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    return build_star(warehouse, data.staged(), LoadOptions(data.known_codes()))


def daily_load_fact_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the daily load for each file arrival date; return the totals of every snapshot."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    landing_path = data.restore_landing()
    options = LoadOptions(data.known_codes())
    for day in data.archive().arrival_days():
        run_daily(spark, landing_path, warehouse.path, day, options)
    return daily_totals(warehouse)


def star_load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt, retry and then resubmit the second of two batches.

    Returns the fact totals per batch, feed and payment date, which match two uninterrupted loads.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    options = LoadOptions(data.known_codes())
    second_batch = data.staged(SECOND_HALF_FILTER)
    load_batch(warehouse, 1, data.staged(FIRST_HALF_FILTER), options)

    stage_batch(warehouse, 2, second_batch)
    uncommitted_tx = warehouse.transaction()
    extend_dimensions(
        uncommitted_tx, loadable_rows(uncommitted_tx), options.known_codes
    )

    for _attempt in ("restart", "resubmission"):
        load_batch(warehouse, 2, second_batch, options)

    star = Star(warehouse.snapshot().read)
    totals_df = (
        star.both_facts(decoded=False)
        .groupBy("batch_id", "feed", "payment_date")
        .agg(
            F.expr("payment_date AS date_key"),
            F.expr("count(*) AS row_count"),
            total_amount().alias("total_amount"),
        )
    )
    return star.decode(totals_df, PAYMENTS, "payment_date")


def strict_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load in strict mode, rejecting any file with an invalid line; return each file's status."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    options = LoadOptions(data.known_codes())
    run_etl(spark, data.restore_landing(), warehouse.path, options, strict=True)
    snapshot = warehouse.snapshot()
    facts = (
        Star(snapshot.read)
        .both_facts(decoded=False)
        .select("feed", "file_name", "fact_id")
    )
    return (
        union_all(
            [
                facts,
                snapshot.read(REFUSED),
                snapshot.read(AUDIT).select("feed", "file_name"),
            ]
        )
        .groupBy("feed", "file_name")
        .agg(
            F.expr("IF(count(bad_lines) = 0, 'loaded', 'refused') AS status"),
            F.expr("coalesce(sum(bad_lines), 0) AS bad_lines"),
            F.expr("count(fact_id) AS rows_loaded"),
        )
    )


def staging_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage three batches and rotate after the first two; return processed and pending rows."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    last_quarter_filter = "arrived_at >= TIMESTAMP_NTZ '2023-04-01'"
    for batch_filter in (
        FIRST_HALF_FILTER,
        f"{SECOND_HALF_FILTER} AND NOT {last_quarter_filter}",
    ):
        with warehouse.transaction() as tx:
            stage_rows(tx, data.staged(batch_filter))
            rotate_staging(tx)
    with warehouse.transaction() as tx:
        stage_rows(tx, data.staged(last_quarter_filter))
    snapshot = warehouse.snapshot()
    cols = ["payment_date", "token_customer", "amount"]
    return union_all(
        snapshot.read(table).selectExpr(
            f"'{table}' AS table_name", f"{feed.id} AS source_id", *cols
        )
        for feed in FEEDS
        for table in (feed.processed, feed.staging)
    )


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the time dimension from the distinct dates in loadable staged rows, earliest first."""
    return _build_dimension(Dataset(spark, data_dir), TIME)


def dim_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the currency dimension: known codes with fixed ids, then new staged codes."""
    return _build_dimension(Dataset(spark, data_dir), CURRENCY)


def dim_gateway(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the gateway dimension: known codes with fixed ids, then new staged codes."""
    return _build_dimension(Dataset(spark, data_dir), GATEWAY)


def dim_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the payment method dimension: known codes with fixed ids, then new staged codes."""
    return _build_dimension(Dataset(spark, data_dir), METHOD)


def dim_time_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged dates into the existing time dimension, flagging inserted rows `is_new`."""
    return _merge_dimensions(Dataset(spark, data_dir), [TIME])[TIME]


def dim_codes_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge staged codes into the existing code dimensions, flagging inserted rows `is_new`."""
    return union_all(
        df.selectExpr(
            f"'{d.name}' AS dimension",
            f"{d.key} AS member_id",
            f"{d.member} AS code",
            "is_new",
        )
        for d, df in _merge_dimensions(
            Dataset(spark, data_dir), CODE_DIMENSIONS
        ).items()
    )


def fact_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact row per loadable payment, with a surrogate id, date key and fixed code ids."""
    return _build_fact(Dataset(spark, data_dir), PAYMENTS)


def fact_chargebacks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fact row per loadable chargeback, with a key for each of its three dates."""
    return _build_fact(Dataset(spark, data_dir), CHARGEBACKS)


def fact_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign dense, deterministic ids to all staged payments, starting after the max fact id."""
    data = Dataset(spark, data_dir)
    payments_df = data.table(PAYMENTS.name).select("payment_date", PAYMENTS.id)
    numbered_df = assign_ordered_fact_ids(payments_df, PAYMENTS, data.star().payments())
    return numbered_df.selectExpr(
        "fact_id", "payment_date", f"{PAYMENTS.id} AS source_id"
    )


def lookup_code_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the keys for each staged payment's three codes in the existing dimensions."""
    data = Dataset(spark, data_dir)
    code_columns = [field.name for field in PAYMENTS.codes]
    df = data.table(PAYMENTS.name).select(PAYMENTS.id, *code_columns)
    star = data.star()
    for field in PAYMENTS.codes:
        dimension = field.dimension
        df = look_up_keys(
            df, field.name, star.dimension(dimension), dimension, dimension.key
        )
    return df.select(
        PAYMENTS.id, *code_columns, *(field.dimension.key for field in PAYMENTS.codes)
    )


def _extract_feed(data: Dataset, feed: Feed) -> DataFrame:
    warehouse = Warehouse.temporary(data.spark)
    extract(warehouse, {feed: get_feed_folders(data.restore_landing([feed]))[feed]})
    return warehouse.read(feed.staging).select("file_name", *feed.columns)


def _get_loadable_rows(data: Dataset) -> dict[Feed, DataFrame]:
    return {
        feed: df.where(get_rejection_reason(feed).isNull())
        for feed, df in data.staged().items()
    }


def _build_dimension(data: Dataset, dimension: Dimension) -> DataFrame:
    warehouse = Warehouse.temporary(data.spark)
    known_codes = {} if dimension == TIME else data.known_codes()
    with warehouse.transaction() as tx:
        extend_dimensions(tx, _get_loadable_rows(data), known_codes, [dimension])
    return warehouse.read(dimension.name)


def _merge_dimensions(
    data: Dataset, dimensions: Sequence[Dimension]
) -> dict[Dimension, DataFrame]:
    star = data.star()
    warehouse = Warehouse.temporary(data.spark)
    with warehouse.transaction() as tx:
        import_star(tx, star, *(dimension.name for dimension in dimensions))
        extend_dimensions(tx, _get_loadable_rows(data), {}, dimensions)
    return {
        d: warehouse.read(d.name)
        .join(star.dimension(d).selectExpr(d.key, "false AS is_new"), d.key, "left")
        .fillna(True, "is_new")
        for d in dimensions
    }


def _build_fact(data: Dataset, feed: Feed) -> DataFrame:
    """Build one fact table. The other feed only adds its dates to the shared time dimension."""
    warehouse = Warehouse.temporary(data.spark)
    with warehouse.transaction() as tx:
        create_tables(tx)
        run_concurrently(
            data.spark,
            lambda: stage_rows(tx, {feed: data.table(feed.name)}),
            lambda: extend_dimensions(tx, _get_loadable_rows(data), {}, [TIME]),
        )
        quarantine_unloadable(tx)
        for loadable_df in loadable_rows(tx).values():
            append_facts(
                tx, feed, take_fact_ids(tx, feed, loadable_df), 1, data.known_codes()
            )
    return warehouse.read(feed.fact).select(feed.id, "source_id", *feed.columns[1:])
