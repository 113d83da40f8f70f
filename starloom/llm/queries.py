"""Queries that run the corpus operators on a data directory with production settings.

The directory contains `documents` (doc_id, text, lang, source), `labels` (doc_id, quality) and
`benchmark` (item_id, text), each stored as `<table>.parquet`.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm.credentials import RULES, find_secrets
from starloom.llm.decontamination import find_contamination
from starloom.llm.documents import in_fold, read_table
from starloom.llm.fingerprints import count_neighbours, weighted_simhash
from starloom.llm.hamming import to_hex
from starloom.llm.katz import train_and_score
from starloom.llm.language import train_language_model
from starloom.llm.licenses import scan_licenses
from starloom.llm.line_quality import train_quality_model
from starloom.llm.mixing import MixPlan, assign_round_robin_weights, mix_sources
from starloom.llm.near_duplicates import find_near_duplicate_groups
from starloom.llm.repeats import remove_duplicate_substrings
from starloom.llm.scratch import write_scratch_table

QUALITY_THRESHOLD = 0.7


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    prediction = (
        train_language_model(docs.where(~held_out)).predict("text").alias("guess")
    )
    return docs.select("doc_id", held_out.alias("held_out"), prediction).selectExpr(
        "doc_id",
        "held_out",
        "guess.lang AS lang_pred",
        "guess.score",
        "guess.bits_per_byte",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per license match. Documents with no match get one row with null fields."""
    doc_matches = scan_licenses(read_table(spark, data_dir, "documents"))
    matches = doc_matches.select("doc_id", F.inline_outer("matches"))
    return matches.selectExpr(
        "doc_id", "license", "coverage", "start AS span_start", "end AS span_end"
    )


def simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", to_hex("fingerprint"))


def plan_standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5x the corpus size with round-robin weights 3, 1, 2 and at most two epochs."""
    return mix_sources(
        docs, assign_round_robin_weights(docs, (3, 1, 2)), volume=1.5, max_epochs=2
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix."""
    return plan_standard_mix(read_table(spark, data_dir, "documents")).usage()


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained on 80% of the documents."""
    _, scores = train_and_score(read_table(spark, data_dir, "documents"), in_fold(5, 1))
    return scores


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen 100-byte substrings and summarize the result for each document."""
    return remove_duplicate_substrings(
        read_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on labels from a 75% training split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    scored_docs = docs.select(
        "doc_id", held_out.alias("held_out"), model.judge("text").alias("lines")
    )
    return scored_docs.selectExpr(
        "doc_id",
        "held_out",
        "lines.score",
        f"int(lines.score >= {QUALITY_THRESHOLD}D) AS predicted",
        "lines.n_lines",
        "bigint(size(lines.bad_lines)) AS n_bad_lines",
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of strong findings, plus the spans of all findings.

    A strong finding's span covers the full match; a weak finding's span covers only its value.
    """

    def to_span(finding: Column) -> Column:
        start = F.when(finding.strong, finding.match_start).otherwise(finding.start)
        end = F.when(finding.strong, finding.match_end).otherwise(finding.end)
        fields = {
            "start": start,
            "rule": finding.rule,
            "end": end,
            "kind": finding.kind,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def format_spans(findings: Column) -> Column:
        sorted_spans = F.array_sort(F.transform(findings, to_span))
        span_strings = F.transform(
            sorted_spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )
        return F.array_join(span_strings, ",")

    def count_findings(condition: str) -> Column:
        return F.expr(f"bigint(size(filter(findings, finding -> finding.{condition})))")

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            count_findings(f"kind = '{rule.kind}'").alias(f"n_{rule.kind}")
            for rule in RULES
            if rule.strong
        ),
        F.sha2(
            format_spans(F.filter("findings", lambda finding: finding.strong)), 256
        ).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
        count_findings("linked").alias("n_linked"),
    )


def text_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's weighted SimHash and its neighbour count within Hamming distance 3."""
    docs = read_table(spark, data_dir, "documents")
    fingerprinted = write_scratch_table(
        docs.select("doc_id", weighted_simhash("text").alias("fingerprint"))
    )
    return count_neighbours(fingerprinted).withColumn(
        "fingerprint", to_hex("fingerprint")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark item count and highest-coverage item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        "get(leaks, 0).item_id AS item_id",
        "nvl(get(leaks, 0).coverage, 0D) AS coverage",
        "bigint(nvl(array_size(get(leaks, 0).tiles), 0)) AS n_tiles",
    )
