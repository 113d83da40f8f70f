"""Context managers for overriding Spark settings and collecting stage metrics in tests."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pytest
from pyspark.sql import SparkSession

from starloom.operators import joins, skew


@contextmanager
def session_settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in overrides}
    for name, value in overrides.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def large_data_routes(spark: SparkSession) -> Iterator[None]:
    """Force the large-data code paths on small inputs: disable broadcasts and split hot keys."""
    no_broadcasts = session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with pytest.MonkeyPatch.context() as patch, no_broadcasts:
        patch.setattr(joins, "BROADCAST_BYTES", -1)
        patch.setattr(skew, "SMALL_INPUT_BYTES", 0)
        patch.setattr(skew, "SAMPLE_FRACTIONS", (1.0, 1.0))
        patch.setattr(skew, "MIN_SLICE_ROWS", 3)
        patch.setattr(skew, "SLICES_PER_PARTITION", 16)
        yield


@dataclass
class StageMetrics:
    """Row counts summed across Spark stages."""

    rows_read: int = 0
    rows_shuffled: int = 0
    rows_written: int = 0


@contextmanager
def work_done(spark: SparkSession) -> Iterator[StageMetrics]:
    """Yield the `StageMetrics` of all stages run within the block, populated on exit."""
    context = spark.sparkContext._jsc.sc()
    metrics = StageMetrics()
    first_stage_id = context.dagScheduler().nextStageId()
    yield metrics
    context.listenerBus().waitUntilEmpty()
    for stage_id in range(first_stage_id, context.dagScheduler().nextStageId()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage = context.statusStore().lastStageAttempt(stage_id)
            metrics.rows_read += stage.inputRecords()
            metrics.rows_shuffled += stage.shuffleWriteRecords()
            metrics.rows_written += stage.outputRecords()
