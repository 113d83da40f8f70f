"""Post-load corrections: unload files and propose repairs for quarantined lines."""

from pyspark.sql import DataFrame

from starloom.functions.fields import split_fields
from starloom.functions.rules import IS_MALFORMED
from starloom.model import FEEDS, Feed
from starloom.operators.frames import union_all
from starloom.runtime import map_concurrently, held
from starloom.sources.records import parse_lines
from starloom.sources.sharded import pop_matching_rows
from starloom.sources.warehouse import Transaction

# Regex pattern and replacement for unambiguous number formatting errors, keyed by data type.
# A comma followed by three digits could be a thousands separator, so it is left unchanged.
_NUMBER_FORMAT_FIXES = {
    "bigint": (r"^([0-9]+)\.0+\z", "$1"),
    "double": (r"^(-?[0-9]+),([0-9]{1,2})\z", "$1.$2"),
}


def unloaded_table_name(feed: Feed) -> str:
    return f"unloaded_{feed.name}"


def unload_files(tx: Transaction, files_df: DataFrame) -> None:
    """Move fact rows loaded from the given files (e.g. duplicate files) to `unloaded_<feed>`.

    `files_df` identifies files by `feed` and `file_name`. The files remain marked as consumed, and
    fact ids are never reused. Only directories containing matching rows are rewritten.
    """

    def unload_feed(feed: Feed) -> None:
        file_names_df = file_keys_df.where(f"feed = '{feed.name}'").select("file_name")
        tx.append(
            unloaded_table_name(feed), pop_matching_rows(tx, feed.fact, file_names_df)
        )

    with held(files_df.select("feed", "file_name")) as file_keys_df:
        map_concurrently(tx.spark, unload_feed, FEEDS)


def propose_line_repairs(lines_df: DataFrame) -> DataFrame:
    """Propose repairs for malformed lines that pass validation after simple formatting fixes.

    Fixes comma delimiters used instead of semicolons, decimal commas, and integers written as
    `123.0`. `lines_df` has the quarantine columns `feed`, `file_name` and `line_text`. The result
    adds `mended_text` for manual approval and resubmission; no data is loaded.
    """

    def propose_feed_repairs(feed: Feed) -> DataFrame:
        feed_lines_df = lines_df.where(f"feed = '{feed.name}'").select(
            "feed", "file_name", "line_text"
        )
        delimiter_fix_expr = (
            "IF(line_text RLIKE '[;\"]', line_text, replace(line_text, ',', ';'))"
        )
        field_exprs = [
            (
                "regexp_replace(f[{}], r'{}', '{}')".format(
                    position, *_NUMBER_FORMAT_FIXES[field.type]
                )
                if field.type in _NUMBER_FORMAT_FIXES
                else f"f[{position}]"
            )
            for position, field in enumerate(feed.fields)
        ]
        candidates_df = (
            parse_lines(feed_lines_df, feed)
            .where(IS_MALFORMED)
            .select(*feed_lines_df.columns, split_fields(delimiter_fix_expr).alias("f"))
            .selectExpr(
                "feed",
                "file_name",
                "line_text AS original",
                f"""explode(IF(size(f) = {len(field_exprs)},
                               array(concat_ws(';', {", ".join(field_exprs)})), NULL)) AS line_text""",
            )
        )
        return (
            parse_lines(candidates_df, feed)
            .where("reason IS NULL")
            .selectExpr(
                "feed", "file_name", "original AS line_text", "line_text AS mended_text"
            )
        )

    return union_all(map(propose_feed_repairs, FEEDS))
