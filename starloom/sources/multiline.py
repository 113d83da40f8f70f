"""Parallel reader for feed files whose quoted fields may contain line breaks.

Spark's `multiLine` option reads each file in a single task. This reader splits files as usual and
uses a two-level prefix scan to find continuation lines. Any run of lines is summarized as a state
transition: whether it ends inside quotes when starting outside them, and when starting inside them.
Transitions are composed first over the lines of a split, then over the splits of a file.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from starloom.functions.fields import ends_in_quotes
from starloom.functions.rules import IS_MALFORMED
from starloom.model import Feed
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup_join
from starloom.runtime import create_local_dataframe, materialize
from starloom.sources.landing import Landing, iter_deliveries, small_file_scan_settings
from starloom.sources.records import parse_lines

_FILE_KEY_COLUMNS = ["file_name", "file_id"]
_SPLIT_KEY_COLUMNS = [*_FILE_KEY_COLUMNS, "volume", "split_start"]


def read_multiline(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read `file_name` and the typed fields of every well-formed record in the feed folder.

    Line breaks inside quotes are normalized to LF. Records with an unterminated quote are dropped.
    """
    landing = Landing(spark, {feed: folder})
    with ExitStack() as exit_stack, small_file_scan_settings(spark):
        deliveries = iter_deliveries(landing.waiting(landing.listing()), exit_stack)
        line_dfs = [df for delivery in deliveries for df in delivery.lines.values()]
        if not line_dfs:
            return create_local_dataframe(spark, [], f"file_name string, {feed.schema}")
        parsed = parse_lines(_assemble_records(union_all(line_dfs)), feed)
    return parsed.where(f"NOT {IS_MALFORMED}").select("file_name", *feed.columns)


def _assemble_records(raw_lines: DataFrame) -> DataFrame:
    """Concatenate the lines of each record, returning `file_name` and `line_text`."""
    line_transitions = raw_lines.select(*_SPLIT_KEY_COLUMNS, "line_text").withColumns(
        {
            "position": F.monotonically_increasing_id(),
            "from_outside": ends_in_quotes("line_text", starts_in_quotes=False),
            "from_inside": ends_in_quotes("line_text", starts_in_quotes=True),
        }
    )
    split_window = Window.partitionBy(*_SPLIT_KEY_COLUMNS).orderBy("position")
    file_window = Window.partitionBy(*_FILE_KEY_COLUMNS).orderBy(
        "volume", "split_start"
    )
    lines = materialize(
        _accumulate_quote_state(line_transitions, split_window).withColumn(
            "ends_split", F.lead("position").over(split_window).isNull()
        )
    )
    split_transitions = lines.where("ends_split").select(
        *_SPLIT_KEY_COLUMNS, "from_outside", "from_inside"
    )
    start_states = _accumulate_quote_state(split_transitions, file_window).selectExpr(
        *_SPLIT_KEY_COLUMNS, "before_outside AS entered"
    )
    flagged_lines = lookup_join(
        lines, materialize(start_states.where("entered")), _SPLIT_KEY_COLUMNS
    ).selectExpr(
        *_SPLIT_KEY_COLUMNS,
        "position",
        "line_text",
        "NOT IF(entered, before_inside, before_outside) AS opens",
        "NOT IF(entered, from_inside, from_outside) AS closes",
    )
    within_splits = _concat_fragments(
        flagged_lines.where("NOT (opens AND closes)"), _SPLIT_KEY_COLUMNS, ["position"]
    )
    # A split can contain two partial records: the end of one, followed by the start of another.
    partial_records = within_splits.where("NOT (opens AND closes)")
    across_splits = _concat_fragments(
        partial_records,
        _FILE_KEY_COLUMNS,
        ["volume", "split_start", "opens"],
        whole=True,
    )
    records = flagged_lines.unionByName(within_splits, True).unionByName(
        across_splits, True
    )
    return records.where("opens AND closes").select("file_name", "line_text")


def _accumulate_quote_state(transitions: DataFrame, window: WindowSpec) -> DataFrame:
    """Compute inclusive and exclusive prefix scans of the quote-state transitions over `window`.

    A transition whose two outcomes are equal sets the state. Any other preserves or toggles it.
    """
    running_window = window.rowsBetween(Window.unboundedPreceding, 0)
    flip_count = F.count_if(F.expr("from_outside AND NOT from_inside")).over(
        running_window
    )
    fixed_state = F.expr(
        "IF(from_outside = from_inside, from_outside <> flipped, NULL)"
    )
    return (
        transitions.withColumn("flipped", flip_count % 2 == 1)
        .withColumn("fixed", F.last(fixed_state, ignorenulls=True).over(running_window))
        .withColumn("from_outside", F.expr("coalesce(fixed, false) <> flipped"))
        .withColumn("from_inside", F.expr("coalesce(fixed, true) <> flipped"))
        .withColumn("before_outside", F.lag("from_outside", default=False).over(window))
        .withColumn("before_inside", F.lag("from_inside", default=True).over(window))
        .drop("flipped", "fixed")
    )


def _concat_fragments(
    fragments: DataFrame,
    partition_cols: list[str],
    order_cols: list[str],
    whole: bool = False,
) -> DataFrame:
    """Concatenate record fragments per partition; if `whole`, drop unterminated records."""
    window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
    numbered = fragments.withColumn("record", F.count_if("opens").over(window))
    if whole:
        is_closed = F.bool_or("closes").over(
            Window.partitionBy(*partition_cols, "record")
        )
        numbered = numbered.withColumn("closed", is_closed).where("closed")
    sorted_lines = f"array_sort(collect_list(struct({', '.join(order_cols)}, line_text))).line_text"
    return (
        numbered.groupBy(*partition_cols, "record")
        .agg(
            F.expr(rf"array_join({sorted_lines}, '\n') AS line_text"),
            F.expr("bool_or(opens) AS opens"),
            F.expr("bool_or(closes) AS closes"),
        )
        .drop("record")
    )
