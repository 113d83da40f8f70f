"""Data directory entry points for sources and sinks other than the daily feed format."""

from pyspark.sql import DataFrame, SparkSession

from starloom.model import PAYMENTS
from starloom.sources.dataset import FIRST_HALF_FILTER, SECOND_HALF_FILTER, Dataset
from starloom.sources.multiline import read_multiline


def csv_multiline_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read records from the payment files, allowing quoted fields to span multiple lines."""
    landing_path = Dataset(spark, data_dir).restore_landing([PAYMENTS])
    return read_multiline(spark, f"{landing_path}/{PAYMENTS.name}", PAYMENTS)
