"""Pre-load profiling of staged data: column statistics, codes, arrival delays and ID gaps."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import try_int_to_date, is_valid_date, month_start
from starloom.functions.mapping import fixed_id
from starloom.model import Feed, Field, KnownCodes
from starloom.operators.distributions import histogram, quantile
from starloom.operators.frames import explode_records, union_all
from starloom.operators.idsets import find_id_gaps
from starloom.runtime import create_local_dataframe

StagedFeeds = Mapping[Feed, DataFrame]


def profile_columns(staged: StagedFeeds) -> DataFrame:
    """Return row, null and distinct counts, top value frequency and max length per feed column."""
    return union_all(_profile_feed(feed, df) for feed, df in staged.items())


def find_unknown_codes(staged: StagedFeeds, known_codes: KnownCodes) -> DataFrame:
    """Return codes with no fixed ID, which become null keys, with first and last seen dates."""
    codes = union_all(
        df.select(
            F.lit(feed.name).alias("feed"),
            "arrived_at",
            explode_records(
                {
                    "kind": field.dimension.kind,
                    "code": F.col(field.name),
                    "id": fixed_id(field, known_codes),
                }
                for field in feed.codes
            ),
        )
        for feed, df in staged.items()
    )
    return (
        codes.where("code IS NOT NULL AND id IS NULL")
        .groupBy("feed", "kind", "code")
        .agg(
            F.expr("count(*) AS row_count"),
            F.expr("date(min(arrived_at)) AS first_seen"),
            F.expr("date(max(arrived_at)) AS last_seen"),
        )
    )


def compute_arrival_delays(staged: StagedFeeds) -> DataFrame:
    """Summarize the days from business date to arrival, per feed and arrival month."""
    delays = union_all(
        df.where(is_valid_date(feed.business_date)).select(
            F.lit(feed.name).alias("feed"),
            month_start("arrived_at").alias("arrival_month"),
            F.datediff("arrived_at", try_int_to_date(feed.business_date))
            .cast("bigint")
            .alias("delay"),
        )
        for feed, df in staged.items()
    )
    group_keys = ["feed", "arrival_month"]
    return (
        histogram(delays, group_keys, "delay")
        .groupBy(*group_keys)
        .agg(
            F.expr("sum(frequency) AS row_count"),
            F.expr("sum(IF(delay > 1, frequency, 0)) AS late_rows"),
            F.expr("sum(IF(delay < 0, frequency, 0)) AS future_rows"),
            F.expr("max(delay) AS max_delay"),
            quantile("delay", 95).alias("p95_delay"),
        )
    )


def find_source_id_gaps(staged: StagedFeeds) -> DataFrame:
    """Return ranges of missing source IDs, which can indicate lost files."""
    ids = union_all(
        df.selectExpr(f"'{feed.name}' AS feed", f"{feed.id} AS id")
        for feed, df in staged.items()
    )
    gap_size = F.expr("try_add(try_subtract(gap_end, gap_start), 1)")
    return find_id_gaps(ids, ["feed"], "id").withColumn("missing_ids", gap_size)


def _profile_feed(feed: Feed, df: DataFrame) -> DataFrame:
    types = ("bigint", "double", "string")

    def build_field_struct(position: int, field: Field) -> str:
        """Build a SQL struct with one field per type to avoid casting values to strings."""
        typed_fields = (
            f"{t}({field.name if t == field.type else 'NULL'}) AS as_{t}" for t in types
        )
        return f"struct({position} AS position, {', '.join(typed_fields)})"

    field_structs = ", ".join(
        build_field_struct(position, field)
        for position, field in enumerate(feed.fields)
    )
    value_columns = [f"as_{name}" for name in types]
    frequencies = (
        df.selectExpr(f"inline(array({field_structs}))")
        .groupBy("position", *value_columns)
        .count()
    )
    zero_counts = create_local_dataframe(
        df.sparkSession,
        [(i, 0) for i in range(len(feed.fields))],
        "position int, count bigint",
    )
    is_not_null = " OR ".join(f"{column} IS NOT NULL" for column in value_columns)
    column_names = ", ".join(f"'{name}'" for name in feed.columns)
    stats = (
        union_all([frequencies, zero_counts])
        .groupBy("position")
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr(f"sum(IF({is_not_null}, 0, count)) AS null_count"),
            F.expr(f"count_if({is_not_null}) AS distinct_count"),
            F.expr(f"max(IF({is_not_null}, count, 0)) AS top_count"),
            F.expr("bigint(max(length(as_string))) AS max_length"),
        )
    )
    return stats.selectExpr(
        f"'{feed.name}' AS feed",
        f"array({column_names})[position] AS column_name",
        *stats.columns[1:],
    )
