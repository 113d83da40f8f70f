"""Database-style constraint checks that report the violating rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import is_valid_date
from starloom.functions.mapping import map_literal_values
from starloom.functions.money import sum_totals, total_amount
from starloom.functions.rules import is_invalid_date, text_length
from starloom.model import (
    CODE_DIMENSIONS,
    DIMENSIONS,
    FEEDS,
    KNOWN_CODES,
    NOT_DEBITED,
    PRIMARY_KEYS,
    STAR_SCHEMAS,
    Dimension,
    Feed,
    Field,
    KnownCodes,
)
from starloom.operators.frames import explode_records, get_schema_ddl, union_all
from starloom.operators.idsets import build_id_bitmaps
from starloom.operators.joins import is_broadcastable, lookup_join
from starloom.operators.repeats import find_duplicate_candidates
from starloom.runtime import create_local_dataframe
from starloom.star import Star

StagedFeeds = Mapping[Feed, DataFrame]

_CONTROL_TOTAL_COLUMNS = ("table_name", "row_count", "distinct_ids", "total_amount")


class ConstraintError(RuntimeError):
    """Raised when the star schema violates a primary key, foreign key or NOT NULL constraint."""


def find_primary_key_violations(staged: StagedFeeds) -> DataFrame:
    """Return null or duplicate source IDs with their row and distinct version counts."""

    def count_rows_per_version(feed: Feed) -> DataFrame:
        duplicate_candidates = find_duplicate_candidates(
            staged[feed].where(f"{feed.id} IS NOT NULL"), [feed.id]
        )
        candidates = duplicate_candidates.unionByName(
            staged[feed].where(f"{feed.id} IS NULL")
        )
        return (
            candidates.groupBy(*feed.columns)
            .count()
            .select(*_source_columns(feed), "count")
        )

    return (
        union_all(map(count_rows_per_version, staged))
        .groupBy("feed", "source_id")
        .agg(F.expr("sum(count) AS row_count"), F.expr("count(*) AS version_count"))
        .where("row_count > 1 OR source_id IS NULL")
    )


def find_not_null_violations(staged: StagedFeeds) -> DataFrame:
    """Return one row per null value in a required column of the staged feeds."""
    return union_all(
        df.where(" OR ".join(f"{column} IS NULL" for column in feed.not_null))
        .select(
            *_source_columns(feed),
            "payment_date",
            explode_records(
                {"column_name": column, "missing": F.isnull(column)}
                for column in feed.not_null
            ),
        )
        .where("missing")
        .drop("missing")
        for feed, df in staged.items()
    )


def find_length_violations(staged: StagedFeeds) -> DataFrame:
    """Return one row per staged string over its maximum length, ignoring trailing spaces."""
    return union_all(
        df.where(
            " OR ".join(f"octet_length({f.name}) > {f.max_length}" for f in feed.texts)
        )
        .select(
            *_source_columns(feed),
            explode_records(
                {
                    "column_name": field.name,
                    "max_length": F.expr(f"{field.max_length}L"),
                    "actual_length": text_length(field.name),
                }
                for field in feed.texts
            ),
        )
        .where("actual_length > max_length")
        for feed, df in staged.items()
    )


def find_date_violations(staged: StagedFeeds) -> DataFrame:
    """Return one row per staged date that is missing, invalid or before the previous date field."""

    def check_feed_dates(feed: Feed) -> DataFrame:
        date_pairs = zip([None, *feed.dates[:-1]], feed.dates, strict=True)
        reasons = {
            f"{field.name}_problem": _date_violation_reason(field, previous)
            for previous, field in date_pairs
        }
        records = explode_records(
            {
                "column_name": field.name,
                "raw_value": F.col(field.name),
                "problem": F.col(reason_col),
            }
            for field, reason_col in zip(feed.dates, reasons, strict=True)
        )
        return staged[feed].withColumns(reasons).select(*_source_columns(feed), records)

    return union_all(map(check_feed_dates, staged)).where("problem IS NOT NULL")


def with_orphan_flags(star: Star, feed: Feed) -> DataFrame:
    """Return the fact table with `<key>_orphaned` flags for non-null keys with no dimension row."""
    fact = star.fact(feed)
    for field in feed.keys:
        ids = star.dimension(field.dimension).selectExpr(
            f"{field.dimension.key} AS {field.name}"
        )
        distinct_ids = (ids.coalesce(1) if is_broadcastable(ids) else ids).distinct()
        fact = lookup_join(
            fact,
            distinct_ids.selectExpr("*", f"true AS {field.name}_found"),
            [field.name],
        )
    flags = [
        f"{field.name} IS NOT NULL AND {field.name}_found IS NULL AS {field.name}_orphaned"
        for field in feed.keys
    ]
    return fact.selectExpr(*feed.columns, *flags)


def orphan_keys(star: Star) -> DataFrame:
    """Return one row per fact row and orphaned non-null key, scanning each fact table once."""

    def find_orphans(feed: Feed) -> DataFrame:
        missing_keys = {
            f.name: F.expr(f"IF({f.name}_orphaned, {f.name}, NULL)") for f in feed.keys
        }
        return (
            with_orphan_flags(star, feed)
            .where(F.coalesce(*missing_keys.values()).isNotNull())
            .select(
                F.expr(f"'{feed.fact}' AS fact_name"),
                F.expr(f"{feed.id} AS fact_id"),
                explode_records(
                    {"column_name": c, "missing_key": key}
                    for c, key in missing_keys.items()
                ),
            )
            .where("missing_key IS NOT NULL")
        )

    return union_all(map(find_orphans, FEEDS))


def count_key_references(star: Star) -> DataFrame:
    """Count fact references (`uses`) per dimension row (`dimension`, `id`, `member` as string)."""
    foreign_keys = union_all(
        star.fact(feed).select(
            explode_records(
                {"dimension": f.dimension.name, "id": F.col(f.name)} for f in feed.keys
            )
        )
        for feed in FEEDS
    )
    reference_counts = foreign_keys.groupBy("dimension", "id").agg(
        F.count("*").alias("uses")
    )
    members = union_all(_select_members(star, dimension) for dimension in DIMENSIONS)
    return members.join(reference_counts, ["dimension", "id"], "left").fillna(0, "uses")


def repeated_members(star: Star) -> DataFrame:
    """Find dimension members with multiple IDs and count fact references to the extra IDs."""
    return (
        count_key_references(star)
        .groupBy("dimension", "member")
        .agg(
            F.expr("count(*) AS id_count"),
            F.expr("min(id) AS lowest_id"),
            F.expr("sum(uses) AS fact_references"),
            F.expr("sum(uses) - min_by(uses, id) AS surplus_references"),
        )
        .where("id_count > 1")
    )


def fixed_id_status(star: Star, known_codes: KnownCodes = KNOWN_CODES) -> DataFrame:
    """Check that each known code's fixed ID maps to that code in the stored dimension.

    Fact tables take their code keys from the fixed mapping. If a dimension was numbered in a
    different order, those keys resolve to the wrong member, which foreign key checks cannot detect.
    """
    reference_counts = count_key_references(star)
    expected_rows = [
        (dimension.name, code, code_id)
        for dimension in CODE_DIMENSIONS
        for code, code_id in known_codes.get(dimension.kind, {}).items()
    ]
    expected_df = create_local_dataframe(
        reference_counts.sparkSession,
        expected_rows,
        "dimension string, code string, id bigint",
    )
    return expected_df.join(reference_counts, ["dimension", "id"], "left").selectExpr(
        "dimension",
        "code",
        "id AS code_id",
        "member AS stored_member",
        """CASE WHEN uses IS NULL THEN 'absent'
                WHEN member = code THEN 'ok'
                ELSE 'conflict' END AS status""",
        "uses AS fact_references",
    )


def control_totals(star: Star) -> DataFrame:
    """Return row and distinct ID counts for all six tables, plus total amounts for the facts."""
    return _compute_totals_and_violations(star).select(*_CONTROL_TOTAL_COLUMNS)


def find_star_violations(star: Star) -> DataFrame:
    """Count the rows violating each primary key, NOT NULL and foreign key constraint.

    Rows with a null ID and all but one row per ID count as primary key violations. The result is
    empty if there are no violations.
    """
    return _compute_totals_and_violations(star).selectExpr(
        "table_name", "inline(violations)"
    )


def validate_star(star: Star) -> DataFrame:
    """Return `control_totals`, or raise `ConstraintError` if `find_star_violations` has rows."""
    summary_df = _compute_totals_and_violations(star)
    tables = summary_df.collect()
    errors = [
        f"{count} rows break {rule} on {table.table_name}.{column}"
        for table in tables
        for column, rule, count in table.violations
    ]
    if errors:
        raise ConstraintError("; ".join(sorted(errors)))
    totals = [table[: len(_CONTROL_TOTAL_COLUMNS)] for table in tables]
    return create_local_dataframe(
        summary_df.sparkSession,
        totals,
        get_schema_ddl(summary_df.select(*_CONTROL_TOTAL_COLUMNS)),
    )


def _compute_totals_and_violations(star: Star) -> DataFrame:
    """Compute `_CONTROL_TOTAL_COLUMNS` and `violations` in a single pass over each table."""
    not_null_columns = {
        field.name for feed in FEEDS for field in feed.texts if field.required
    }
    foreign_keys = {field.name for feed in FEEDS for field in feed.keys}
    rules = dict.fromkeys(sorted(not_null_columns), "not_null") | dict.fromkeys(
        sorted(foreign_keys), "foreign_key"
    )
    dimensions = [
        star.dimension(d).selectExpr(f"'{d.name}' AS table_name", f"{d.key} AS id")
        for d in DIMENSIONS
    ]
    facts = [
        with_orphan_flags(star, feed).selectExpr(
            f"'{feed.fact}' AS table_name",
            f"{feed.id} AS id",
            "amount",
            *(
                f"{name} IS NULL AS {name}"
                for name in feed.columns
                if name in not_null_columns
            ),
            *(f"{field.name}_orphaned AS {field.name}" for field in feed.keys),
        )
        for feed in FEEDS
    ]
    bitmaps = build_id_bitmaps(
        union_all([*facts, *dimensions]),
        ["table_name"],
        "id",
        F.expr("count(*) AS count"),
        total_amount().alias("total"),
        *(F.expr(f"count_if({name}) AS {name}") for name in rules),
    )
    all_tables = create_local_dataframe(
        bitmaps.sparkSession, zip(STAR_SCHEMAS), "table_name string"
    )
    is_fact = F.col("table_name").isin([feed.fact for feed in FEEDS])
    table_stats = (
        union_all([bitmaps, all_tables])
        .groupBy("table_name")
        .agg(
            F.expr("nvl(sum(count), 0) AS row_count"),
            F.expr("nvl(sum(bit_count(bits)), 0) AS distinct_ids"),
            F.when(is_fact, sum_totals("total")).alias("total_amount"),
            map_literal_values("table_name", PRIMARY_KEYS, "string").alias("key"),
            *(F.expr(f"sum({name}) AS {name}") for name in rules),
        )
    )
    checks = [("key", "primary_key", "row_count - distinct_ids")]
    checks += [(f"'{name}'", rule, name) for name, rule in rules.items()]
    check_structs = ", ".join(
        f"struct({column} AS column_name, '{rule}' AS rule, {count} AS row_count)"
        for column, rule, count in checks
    )
    violations = (
        f"filter(array({check_structs}), own -> own.row_count > 0) AS violations"
    )
    return table_stats.selectExpr(*_CONTROL_TOTAL_COLUMNS, violations)


def _source_columns(feed: Feed) -> list[Column]:
    return [F.expr(f"'{feed.name}' AS feed"), F.expr(f"{feed.id} AS source_id")]


def _select_members(star: Star, dimension: Dimension) -> DataFrame:
    return star.dimension(dimension).selectExpr(
        f"'{dimension.name}' AS dimension",
        f"{dimension.key} AS id",
        f"string({dimension.member}) AS member",
    )


def _date_violation_reason(field: Field, previous: Field | None) -> Column:
    reason = F.when(is_invalid_date(field), "not_a_date")
    if field.required:
        reason = reason.when(F.isnull(field.name), "missing")
    if previous:
        out_of_order = f"{field.name} < {previous.name}"
        if field.zero_is_open:
            out_of_order += f" AND {field.name} <> {NOT_DEBITED}"
        reason = reason.when(
            F.expr(out_of_order)
            & is_valid_date(field.name)
            & is_valid_date(previous.name),
            f"before_{previous.name.removesuffix('_date')}",
        )
    return reason
