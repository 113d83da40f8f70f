"""Shared Spark utilities: session setup, scratch storage and concurrent actions."""

import sys
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starloom.filesystem import Folder, escape_glob

Item = TypeVar("Item")
Result = TypeVar("Result")

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # A load overflows the default cache of 100 classes, which would force a recompile every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Lets staging write its three output partitions concurrently without a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # These two add overhead to every plan and only benefit notebooks and shared sessions.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_scratch_roots: dict[tuple[str, str], str] = {}


def get_spark_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create the SparkSession. The master and resources are left to `spark-submit`."""
    builder = SparkSession.builder.appName("starloom")
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply defaults for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to the temp directory only in local mode."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = _get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _scratch_roots:
        _scratch_roots[cache_key] = Folder(spark, checkpoint_dir).make_temporary(
            "starloom"
        )
    return _scratch_roots[cache_key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir`, for data that this application alone needs."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def scratch_folder(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Provide a scratch folder that is deleted on exit, so streaming jobs do not leak files."""
    return Folder(spark, _get_scratch_root(spark)).temporary(prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Compute `df` once into a scratch table that survives executor loss."""
    return _write_and_reload(df, scratch_path(df.sparkSession, "table"))


@contextmanager
def held(df: DataFrame) -> Iterator[DataFrame]:
    """Materialize `df` into a scratch table that is deleted when the context exits."""
    with scratch_folder(df.sparkSession, "table") as folder:
        yield _write_and_reload(df, f"{folder}/rows")


def _write_and_reload(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema.toDDL()).parquet(escape_glob(path))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so Spark knows its exact size."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run a few independent actions concurrently so their jobs share the cluster."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item of a small collection using `run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))


def runs_on_executors(function: Callable) -> Callable:
    """Pickle the function's module by value so executors do not need this package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[function.__module__])
    return function
