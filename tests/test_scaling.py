"""Test shuffles and broadcasts in physical plans, and partition balance under data skew."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from starloom.functions.rules import get_rejection_reason
from starloom.model import PAYMENTS
from starloom.operators import joins
from starloom.operators.joins import join_many_to_many, lookup_join
from starloom.operators.numbering import (
    number_in_order,
    number_stored_rows,
    rank_in_groups,
)
from starloom.operators.skew import estimate_source_bytes
from starloom.operators.versions import build_version_history
from starloom.operators.windows import with_window_metrics, cumulative_window
from starloom.reports import queries
from starloom.runtime import materialize
from starloom.sources.dataset import Dataset

ROW_COUNT = 300_000


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which one hot key accounts for half of the rows."""
    columns = [
        "id",
        "IF(id % 2 = 0, 0, id) AS key",
        "int(id % 50) AS day",
        "1L AS weight",
    ]
    return materialize(spark.range(0, ROW_COUNT, 1, 8).selectExpr(*columns))


@pytest.fixture
def fixed_partitions(settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_balanced_partitions(df) -> None:
    """Assert that the row count is preserved and no partition holds more than a quarter of the rows."""
    partition_sizes = (
        df.withColumn("task", F.spark_partition_id()).toPandas().task.value_counts()
    )
    assert partition_sizes.sum() == ROW_COUNT
    assert partition_sizes.max() <= ROW_COUNT / 4


def test_skewed_joins_with_large_lookup_table_are_balanced(
    skewed, fixed_partitions, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    lookup_df = skewed.groupBy("key").agg(F.min("id").alias("first_id"))
    assert_balanced_partitions(lookup_join(skewed, lookup_df, ["key"], "inner"))
    assert_balanced_partitions(join_many_to_many(lookup_df, skewed, ["key"]))


def test_table_of_unknown_size_is_not_broadcast(spark, skewed):
    assert "Broadcast" not in get_executed_plan(
        lookup_join(skewed, spark.createDataFrame([(1,)], "id long"), ["id"])
    )


def test_small_file_with_large_uncompressed_size_is_not_broadcast(spark, skewed):
    compressible_df = materialize(
        spark.range(0, 1000, 1, 1).select(F.lit("x" * 99_999).alias("key"))
    )
    assert estimate_source_bytes(compressible_df) < joins.SIZE_CHECK_THRESHOLD_BYTES
    assert not joins.is_broadcastable(compressible_df, distinct_keys=False)
    assert not joins.is_broadcastable(skewed.withColumn("payload", F.lit("x" * 300)))
    assert joins.is_broadcastable(skewed)


def test_window_metrics_spread_hot_key_across_partitions(skewed, fixed_partitions):
    def build_metrics(day_window):
        return {"so_far": F.sum("weight").over(cumulative_window(day_window, 0))}

    result_df = with_window_metrics(skewed, ["key"], "day", ["weight"], build_metrics)
    assert_balanced_partitions(result_df)
    assert result_df.agg(F.max("so_far")).first()[0] == ROW_COUNT // 2


def test_ranking_spreads_hot_key_across_partitions(skewed, fixed_partitions):
    ranked_df = rank_in_groups(skewed, ["key"], "id", "rank")
    assert_balanced_partitions(ranked_df)
    assert ranked_df.where("rank <> IF(key = 0, id div 2 + 1, 1)").isEmpty()


def test_version_history_spreads_hot_key_across_partitions(skewed, fixed_partitions):
    timestamped_df = skewed.selectExpr(
        "*", "TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL 1 SECOND AS seen"
    )
    versions_df = build_version_history(timestamped_df, "key", "seen", ["id"])
    assert_balanced_partitions(versions_df)
    assert versions_df.where("version <> IF(key = 0, id div 2 + 1, 1)").isEmpty()


def test_sort_spreads_duplicate_rows_across_tasks(skewed, fixed_partitions):
    numbered = number_in_order(skewed.select("key"), ["key"], "number", after=10)
    rows_per_task = [
        pq.read_metadata(file).num_rows for file in numbered.rows.inputFiles()
    ]
    assert sum(rows_per_task) == ROW_COUNT
    assert max(rows_per_task) <= ROW_COUNT / 5
    sorted_pdf = numbered.rows.toPandas().sort_values("number")
    assert list(sorted_pdf.number) == list(range(11, numbered.last + 1))
    assert sorted_pdf.key.is_monotonic_increasing


def test_stored_rows_are_numbered_without_a_shuffle(skewed):
    plan = get_executed_plan(number_stored_rows(skewed, "number").rows)
    assert plan.count("Exchange") == plan.count("BroadcastExchange")
    with pytest.raises(ValueError, match="whole"):
        number_stored_rows(skewed.where("day <> 3"), "number")


def test_star_report_prunes_columns_and_aggregates_before_shuffle_or_join(
    spark, data_root
):
    plan = get_executed_plan(
        queries.payments_by_year_currency(spark, str(data_root / "sf0.01"))
    )
    read_schema = "struct<currency_code:bigint,payment_date:bigint,amount:double>"
    partial_agg_subplan = plan[plan.rindex("partial_count") : plan.index(read_schema)]
    assert partial_agg_subplan
    assert "Join" not in partial_agg_subplan
    assert "Exchange" not in partial_agg_subplan
    assert plan.count("BroadcastHashJoin") == 2


def test_top_customers_applies_partial_limit_before_final_shuffle(spark, data_root):
    assert "10, Partial" in get_executed_plan(
        queries.top_customers(spark, str(data_root / "sf0.01"))
    )


def test_row_validation_uses_no_python_udfs(spark, data_root):
    payments_df = Dataset(spark, str(data_root / "sf0.01")).table(PAYMENTS.name)
    assert "Python" not in get_executed_plan(
        payments_df.select(get_rejection_reason(PAYMENTS))
    )
