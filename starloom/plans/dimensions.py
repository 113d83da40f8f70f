"""Incremental dimension loading: new members get the next ids, and existing ids never change."""

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.dates import date_parts, int_to_date
from starloom.model import DIMENSIONS, TIME, Dimension, Feed, KnownCodes
from starloom.operators.frames import union_all
from starloom.operators.joins import is_broadcastable, lookup_join
from starloom.operators.numbering import get_max_id, number_in_order
from starloom.plans.transform import with_default_dates
from starloom.runtime import map_concurrently, create_local_dataframe
from starloom.sources.warehouse import Transaction

_log = logging.getLogger(__name__)

# Table of the members inserted by the latest load, partitioned by dimension.
NEW_MEMBERS = "new_members"


def with_parsed_dates(rows: DataFrame, feed: Feed) -> DataFrame:
    """Convert the YYYYMMDD integer columns of loadable rows to dates."""
    date_exprs = {field.name: int_to_date(field.name) for field in feed.dates}
    return with_default_dates(rows, feed).withColumns(date_exprs)


def extend_dimensions(
    tx: Transaction,
    rows: Mapping[Feed, DataFrame],
    known_codes: KnownCodes,
    dimensions: Sequence[Dimension] = DIMENSIONS,
) -> None:
    """Insert new members from loadable rows, scanning each feed once for all dimensions."""
    candidate_dfs = [_extract_members(rows[feed], feed, dimensions) for feed in rows]
    _insert_missing_members(
        tx, [df for df in candidate_dfs if df is not None], known_codes, dimensions
    )


def add_members(
    tx: Transaction, members: Mapping[Dimension, DataFrame], known_codes: KnownCodes
) -> None:
    """Insert into each dimension any new values in the member column of its DataFrame."""
    candidate_dfs = [
        df.selectExpr(*_member_columns(d, d.member)) for d, df in members.items()
    ]
    _insert_missing_members(tx, candidate_dfs, known_codes, list(members))


def _insert_missing_members(
    tx: Transaction,
    candidate_dfs: Sequence[DataFrame],
    known_codes: KnownCodes,
    dimensions: Sequence[Dimension],
) -> None:
    """Insert the candidate members that are missing from each dimension.

    A missing known code gets its fixed id if that id is available. Other members are numbered after
    the maximum id, in ascending order with nulls last. Null is treated as a regular member.
    """
    for dimension in dimensions:
        tx.create(dimension.name, dimension.schema)
    seed_dfs = _get_insertable_seeds(tx, known_codes, dimensions)
    dim_dfs = {d: tx.read(d.name).select(d.key, d.member) for d in dimensions}
    dim_dfs |= {
        dimension: dim_dfs[dimension].union(seed_df)
        for dimension, seed_df in seed_dfs.items()
    }
    existing_dfs = [
        dim_dfs[d].selectExpr(*_member_columns(d, d.member), "1 AS present")
        for d in dimensions
    ]
    new_members_df = (
        union_all([*existing_dfs, *candidate_dfs])
        .groupBy("dimension", "date", "code")
        .agg(F.expr("count(present) AS ids"))
        .where("ids = 0")
        .drop("ids")
    )
    tx.clear(NEW_MEMBERS)
    tx.append(NEW_MEMBERS, new_members_df, part=F.expr("dimension"))

    def write_dimension(dimension: Dimension) -> None:
        dim_df = _append_new_members(
            dim_dfs[dimension], tx.read(NEW_MEMBERS, [dimension.name]), dimension
        )
        if dimension == TIME:
            dim_df = dim_df.withColumns(date_parts(TIME.member))
        tx.replace(dimension.name, dim_df)

    changed_dimensions = {
        d for d in dimensions if d in seed_dfs or tx.locations(NEW_MEMBERS, [d.name])
    }
    # Always rewrite the time dimension, which also backfills any missing year, month or day.
    map_concurrently(
        tx.spark,
        write_dimension,
        [d for d in dimensions if d in changed_dimensions or d == TIME],
    )


def deduplicate_members(dim_df: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one row per member, keeping its lowest surrogate key."""
    df = dim_df.coalesce(1) if is_broadcastable(dim_df) else dim_df
    return df.groupBy(dimension.member).agg(
        F.expr(f"min({dimension.key}) AS {dimension.key}")
    )


def look_up_keys(
    rows: DataFrame,
    member_col: str,
    dim_df: DataFrame,
    dimension: Dimension,
    output_col: str,
) -> DataFrame:
    """Set `output_col` to the surrogate key for `member_col`, or null for unknown or null members.

    Duplicate members resolve to their lowest key to prevent join fan-out.
    """
    lookup_df = deduplicate_members(dim_df, dimension).toDF(member_col, "_id")
    return (
        lookup_join(rows, lookup_df, [member_col])
        .withColumn(output_col, F.col("_id"))
        .drop("_id")
    )


def _member_columns(dimension: Dimension, member_col: str) -> list[str]:
    """Return expressions that project a member to the common `dimension`, `date`, `code` schema."""
    date_expr, code_expr = (
        (member_col, "string(NULL)")
        if dimension == TIME
        else ("date(NULL)", member_col)
    )
    return [
        f"'{dimension.name}' AS dimension",
        f"{date_expr} AS date",
        f"{code_expr} AS code",
    ]


def _extract_members(
    rows: DataFrame, feed: Feed, dimensions: Sequence[Dimension]
) -> DataFrame | None:
    """Extract a feed's dimension members, first deduplicating the highly repetitive combinations."""
    fields = [field for field in feed.keys if field.dimension in dimensions]
    if not fields:
        return None
    combinations_df = with_parsed_dates(rows, feed).selectExpr(
        *(f.name for f in fields),
        *(f"{f.member_when} AS {f.name}_counts" for f in fields),
    )
    member_structs = ", ".join(
        f"struct({', '.join(_member_columns(f.dimension, f.name))}, {f.name}_counts AS counts)"
        for f in fields
    )
    return (
        combinations_df.distinct()
        .selectExpr(f"inline(array({member_structs}))")
        .where("counts")
    )


def _get_insertable_seeds(
    tx: Transaction, known_codes: KnownCodes, dimensions: Sequence[Dimension]
) -> dict[Dimension, DataFrame]:
    """Return the missing known codes whose fixed id is available, for each dimension that has any.

    Codes whose fixed id conflicts with the existing dimension are logged and skipped.
    """
    seed_codes = {d: known_codes[d.kind] for d in dimensions if known_codes.get(d.kind)}
    existing_dfs = [
        tx.read(d.name)
        .where(
            F.col(d.key).isin(*ids_by_code.values())
            | F.col(d.member).isin(*ids_by_code)
        )
        .select(
            F.lit(d.name).alias("dimension"),
            F.when(F.col(d.key).isin(*ids_by_code.values()), F.col(d.key)).alias(
                "fixed_id"
            ),
            F.col(d.member).alias("member"),
        )
        for d, ids_by_code in seed_codes.items()
        if tx.folders(d.name)
    ]
    rows = union_all(existing_dfs).distinct().collect() if existing_dfs else []
    members_by_id = {(row.dimension, row.fixed_id): row.member for row in rows}
    existing_members = {(row.dimension, row.member) for row in rows}
    insertable_seeds = defaultdict(list)
    for dimension, ids_by_code in seed_codes.items():
        name = dimension.name
        for code, code_id in ids_by_code.items():
            if (name, code_id) in members_by_id:
                if (existing_code := members_by_id[name, code_id]) != code:
                    _log.warning(
                        "The fixed id of %r names %r in %s", code, existing_code, name
                    )
            elif (name, code) in existing_members:
                _log.warning(
                    "%s holds %r, but not under its fixed id %d", name, code, code_id
                )
            else:
                insertable_seeds[dimension].append((code_id, code))
    return {
        d: create_local_dataframe(tx.spark, seeds, d.schema)
        for d, seeds in insertable_seeds.items()
    }


def _append_new_members(
    dim_df: DataFrame, new_members_df: DataFrame, dimension: Dimension
) -> DataFrame:
    """Append new members, assigning keys in one task if broadcastable, else by distributed sort."""
    key_col = dimension.key
    member_col = dimension.member
    inserts_df = new_members_df.selectExpr(
        "dimension", f"{'date' if dimension == TIME else 'code'} AS {member_col}"
    )
    combined_df = union_all(
        [dim_df.selectExpr("*", f"'{dimension.name}' AS dimension"), inserts_df]
    )
    if is_broadcastable(combined_df):
        max_id_expr = f"nvl(max({key_col}) OVER (PARTITION BY dimension), 0)"
        order_clause = f"ORDER BY {key_col} NULLS FIRST, {member_col} NULLS LAST"
        row_number_expr = f"row_number() OVER (PARTITION BY dimension {order_clause})"
        return combined_df.coalesce(1).selectExpr(
            f"nvl({key_col}, {max_id_expr} + {row_number_expr}) AS {key_col}",
            member_col,
        )
    numbered = number_in_order(
        inserts_df, [F.asc_nulls_last(member_col)], key_col, get_max_id(dim_df, key_col)
    )
    return dim_df.union(numbered.rows.select(key_col, member_col))
