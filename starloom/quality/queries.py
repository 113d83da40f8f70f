"""Entry points for running data quality checks and profiles on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from starloom.plans.load import LoadOptions
from starloom.plans.pipeline import load_batch
from starloom.quality import constraints, deliveries, profiles
from starloom.quality.reconciliation import reconcile
from starloom.sources.dataset import Dataset
from starloom.sources.warehouse import Warehouse


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an audit of each landed file's staging table and row counts."""
    with Warehouse.temporary(spark).transaction() as tx:
        return tx.append(
            "landing_audit",
            deliveries.build_file_audit(Dataset(spark, data_dir).archive()),
        )


def feed_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred and declared column types for each feed file."""
    return deliveries.infer_column_types(Dataset(spark, data_dir).archive())


def skip_empty_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged counts and the load/skip action for each run of the 15-minute schedule."""
    return deliveries.build_run_schedule(Dataset(spark, data_dir).archive())


def resent_file_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feed files redelivered under a new name, which a load would double-count."""
    return deliveries.find_duplicate_files(Dataset(spark, data_dir).archive())


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find null or duplicate source IDs in each staged feed."""
    return constraints.find_primary_key_violations(Dataset(spark, data_dir).staged())


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged rows with nulls in required columns."""
    return constraints.find_not_null_violations(Dataset(spark, data_dir).staged())


def check_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged strings that exceed their declared length."""
    return constraints.find_length_violations(Dataset(spark, data_dir).staged())


def check_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged dates that are missing, invalid or out of order."""
    return constraints.find_date_violations(Dataset(spark, data_dir).staged())


def check_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fact keys with no matching dimension row, across all eight foreign keys."""
    return constraints.orphan_keys(Dataset(spark, data_dir).star())


def check_dimension_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension members with multiple IDs and count their fact references."""
    return constraints.repeated_members(Dataset(spark, data_dir).star())


def check_fixed_code_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each fixed ID maps to its code in the stored star and count its references."""
    dataset = Dataset(spark, data_dir)
    return constraints.fixed_id_status(dataset.star(), dataset.known_codes())


def check_star_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows violating each primary key, NOT NULL and foreign key constraint."""
    return constraints.find_star_violations(Dataset(spark, data_dir).star())


def unknown_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find staged codes that have no fixed ID and would become null keys."""
    dataset = Dataset(spark, data_dir)
    return profiles.find_unknown_codes(dataset.staged(), dataset.known_codes())


def staging_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null count, distinct count and top value frequency for each staged column."""
    return profiles.profile_columns(Dataset(spark, data_dir).staged())


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report staging arrival delays, which show how long a day's figures keep changing."""
    return profiles.compute_arrival_delays(Dataset(spark, data_dir).staged())


def source_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ranges of missing source IDs."""
    return profiles.find_source_id_gaps(Dataset(spark, data_dir).staged())


def load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged rows, then reconcile them against the fact and quarantine tables."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    load_batch(warehouse, 1, dataset.staged(), LoadOptions(dataset.known_codes()))
    return reconcile(dataset.staged(), warehouse.snapshot())
