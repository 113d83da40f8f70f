"""Reports on landed files, computed from their archive without loading them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.fields import is_blank, parse_number
from starloom.functions.rules import IS_MALFORMED
from starloom.model import CHARGEBACKS, FEEDS, PAYMENTS, Feed
from starloom.operators.frames import union_all
from starloom.operators.joins import lookup_join
from starloom.operators.numbering import rank_in_groups
from starloom.runtime import materialize
from starloom.sources.archive import Archive
from starloom.sources.records import line_count_aggregates, parse_lines, split_lines

RUN_MINUTES = 15


def build_file_audit(archive: Archive) -> DataFrame:
    """Return each landed file with its target staging table, if any, and its line counts."""
    targets = union_all(
        archive.feed_files([feed]).selectExpr(
            "file_id", f"'{feed.staging}' AS target_table"
        )
        for feed in FEEDS
    )
    counts = _count_lines_per_file(archive)
    return (
        archive.files.join(targets, "file_id", "left")
        .join(counts, "file_id", "left")
        .select("folder", "file_name", "target_table", *counts.columns[1:])
        .fillna(0)
    )


def build_run_schedule(
    archive: Archive, interval_minutes: int = RUN_MINUTES
) -> DataFrame:
    """Return staged counts and the load/skip action for each run from first to last file."""
    epoch = "TIMESTAMP_NTZ '0001-01-01'"
    runs_with_files = materialize(
        archive.feed_files()
        .join(_count_lines_per_file(archive), "file_id", "left")
        .groupBy(
            F.expr(
                f"timestampdiff(MINUTE, {epoch}, arrived_at) div {interval_minutes} + 1 AS run"
            )
        )
        .agg(
            F.expr("count(*) AS file_count"),
            F.expr(
                f"sum(IF(feed = '{PAYMENTS.name}', rows_imported, 0)) AS payment_rows"
            ),
            F.expr(
                f"sum(IF(feed = '{CHARGEBACKS.name}', rows_imported, 0)) AS chargeback_rows"
            ),
        )
    )
    # Generate the sequence in chunks to keep the arrays small over long periods.
    all_runs = runs_with_files.selectExpr(
        "explode(sequence(min(run), max(run), 10000)) AS first", "max(run) AS last"
    ).selectExpr("explode(sequence(first, least(first + 9999, last))) AS run")
    return (
        all_runs.join(runs_with_files, "run", "left")
        .fillna(0)
        .selectExpr(
            f"{epoch} + run * INTERVAL {interval_minutes} MINUTES AS run_at",
            *runs_with_files.columns[1:],
            "IF(payment_rows + chargeback_rows > 0, 'load', 'skip') AS action",
        )
    )


def infer_column_types(archive: Archive) -> DataFrame:
    """Infer the column types of each file from that file's contents alone.

    An integer column containing blanks is inferred as double, as in pandas-style tools.
    """
    inferred_types = union_all(_infer_feed_types(archive, feed) for feed in FEEDS)
    files = archive.feed_files().select("file_id", "feed", "file_name")
    return files.join(inferred_types, "file_id").drop("file_id")


def find_duplicate_files(archive: Archive) -> DataFrame:
    """Find feed files that duplicate an earlier file in the same folder, ignoring blank lines.

    An order-independent checksum rules out most files without shuffling their lines.
    The remaining candidates are compared using SHA-256 digests of each line and its position.
    """
    lines = archive.feed_lines().where(~is_blank("line_text"))
    checksums = lines.groupBy("file_id").agg(
        F.expr("count(*) AS line_count"),
        F.expr("bit_xor(xxhash64(line_text)) AS checksum"),
    )
    files = materialize(archive.feed_files().join(checksums, "file_id"))
    fingerprint_columns = ["feed", "line_count", "checksum"]
    duplicate_fingerprints = (
        files.groupBy(*fingerprint_columns).count().where("count > 1").drop("count")
    )
    candidates = lookup_join(files, duplicate_fingerprints, fingerprint_columns, "semi")

    candidate_lines = lookup_join(
        lines, candidates.select("file_id"), ["file_id"], "semi"
    )
    hash_chunk_sums = ", ".join(
        f"sum(CAST(conv(substr(hash, {start}, 16), 16, 10) AS decimal(28,0)))"
        for start in range(1, 64, 16)
    )
    digests = (
        rank_in_groups(candidate_lines, ["file_id"], "line_no", "position")
        .selectExpr("file_id", "sha2(concat(position, ':', line_text), 256) AS hash")
        .groupBy("file_id")
        .agg(F.expr(f"concat_ws(':', {hash_chunk_sums}) AS digest"))
    )
    hashed_files = materialize(files.join(digests, "file_id"))
    originals = hashed_files.groupBy("feed", "digest").agg(
        F.expr("min(struct(arrived_at, file_id, file_name)) AS original")
    )
    return (
        lookup_join(hashed_files, originals, ["feed", "digest"])
        .where("file_id <> original.file_id")
        .selectExpr(
            "feed",
            "file_name",
            "original.file_name AS original_file_name",
            "line_count",
        )
    )


def _count_lines_per_file(archive: Archive) -> DataFrame:
    parsed = union_all(parse_lines(archive.feed_lines([feed]), feed) for feed in FEEDS)
    flagged_lines = parsed.selectExpr("file_id", f"{IS_MALFORMED} AS malformed")
    return flagged_lines.groupBy("file_id").agg(*line_count_aggregates())


def _infer_feed_types(archive: Archive, feed: Feed) -> DataFrame:
    """Rank values as bigint (0), double (1) or string (2) and pick each column's widest type."""
    type_rank = (
        F.when(F.isnull("value"), 1)
        .when(parse_number("value", "bigint").isNotNull(), 0)
        .when(parse_number("value", "double").isNotNull(), 1)
        .otherwise(2)
    )
    declared_fields = ", ".join(
        f"struct('{f.name}' AS name, '{f.type}' AS type)" for f in feed.fields
    )
    return (
        split_lines(archive.feed_lines([feed]), feed)
        .where(f"field_count = {len(feed.fields)}")
        .selectExpr(
            "file_id",
            f"posexplode(array({', '.join(feed.columns)})) AS (position, value)",
        )
        .groupBy("file_id", "position")
        .agg(
            F.max(type_rank).alias("widest"),
            F.expr("count_if(value IS NULL) AS null_count"),
        )
        .selectExpr(
            "file_id",
            f"array({declared_fields})[position].name AS column_name",
            "array('bigint', 'double', 'string')[widest] AS inferred_type",
            f"array({declared_fields})[position].type AS declared_type",
            "null_count",
        )
    )
