"""Detect license texts in documents, including reflowed or lightly edited copies.

1. Fingerprint each template by winnowing (Schleimer, Wilkerson and Aiken, 2003): the minimum hash
   in each sliding window of word n-grams is added to an inverted index.
2. Join documents to the index. Hits for the same template on nearby diagonals (similar offsets
   between document and template) form a candidate.
3. Run a banded Smith-Waterman alignment over those diagonals to compute the coverage and span.

The corpus is scanned once, and only texts with an index hit are processed further.
"""

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets, rolling_hashes, rolling_argmin
from starloom.llm.documents import KEY_TYPE
from starloom.llm.grams import screen_documents
from starloom.llm.license_texts import get_default_templates
from starloom.llm.scratch import write_scratch_table
from starloom.llm.words import split_batches, tokenize_normalized
from starloom.operators.joins import join_many_to_many, lookup_join
from starloom.runtime import create_local_dataframe

GRAM_WORDS = 3
WINNOW_WINDOW = 4
MIN_BAND = 8
# Notices up to this length must match exactly, since one changed word can mean a different license.
NOTICE_WORDS = 12

MATCH_SCORE = 2
EDIT_COST = 1

_MATCH_ARROW_TYPE = pa.struct(
    {
        "start": pa.int64(),
        "end": pa.int64(),
        "license": pa.string(),
        "coverage": pa.float64(),
    }
)
_MATCHES_TYPE = (
    "array<struct<start: bigint, end: bigint, license: string, coverage: double>>"
)


class Alignment(NamedTuple):
    """A local alignment's score, matched word count, and word span in the document."""

    score: int
    matched: int
    start: int
    end: int


def scan_licenses(
    docs: DataFrame, templates: DataFrame | None = None, min_coverage: float = 0.7
) -> DataFrame:
    """Return each row's `doc_id` and its license `matches`, ordered by position.

    Each match has `start`, `end`, `license` and `coverage`. Offsets are in code points. Coverage is
    the fraction of template words matched by the alignment, ignoring case and punctuation.
    Overlapping matches are resolved by keeping the best one, with ties broken by license name.

    `templates` has the columns `license` and `text`, and defaults to `get_default_templates()`.
    Null texts and templates shorter than three words produce no matches.
    """
    if templates is None:
        schema = "license string, text string"
        templates = create_local_dataframe(
            docs.sparkSession, get_default_templates(), schema
        )
    valid_templates = templates.select("license", "text").dropna().distinct()
    winnowed = write_scratch_table(
        valid_templates.withColumn(
            "template", F.xxhash64("license", "text")
        ).mapInArrow(
            _winnow_templates,
            "template bigint, license string, words binary, prints map<bigint, bigint>",
        )
    )
    index = winnowed.selectExpr(
        "template",
        "size(prints) AS print_count",
        f"greatest(size(prints) div 3, {MIN_BAND}) AS band",
        "explode(prints) AS (offset, gram)",
    )
    screened = screen_documents(docs, index, GRAM_WORDS, keep_texts=True)
    bands = lookup_join(
        _find_candidate_bands(screened, index, min_coverage),
        winnowed,
        ["template"],
        "inner",
    )
    bands_agg = F.collect_list(F.struct("license", "words", "low", "high")).alias(
        "bands"
    )
    candidates = write_scratch_table(bands.groupBy("key").agg(bands_agg))

    texts = screened.select("key", "text").dropna()
    aligned = lookup_join(texts, candidates, ["key"], "inner").mapInArrow(
        partial(_align_candidates, min_coverage),
        f"key {KEY_TYPE}, matches {_MATCHES_TYPE}",
    )
    matches = write_scratch_table(aligned.where("size(matches) > 0").distinct())
    doc_matches = lookup_join(screened.select("key", "doc_id"), matches, ["key"])
    return doc_matches.select(
        "doc_id", F.coalesce("matches", F.array()).alias("matches")
    )


def winnow(ngram_hashes: np.ndarray) -> np.ndarray:
    """Return a template's fingerprint positions. Short templates are sampled more densely."""
    return np.unique(
        rolling_argmin(ngram_hashes, min(WINNOW_WINDOW, 1 + len(ngram_hashes) // 16))
    )


def align_in_band(template: np.ndarray, window: np.ndarray) -> Alignment:
    """Return the best local alignment using banded Smith-Waterman.

    Template word i may align with `window[i + d]`, for d from 0 to `len(window) - len(template)`.
    """
    width = len(window) - len(template) + 1
    gap_costs = EDIT_COST * np.arange(width)
    scores = np.zeros((len(template) + 1, width + 1), np.int32)
    for row, word in enumerate(template):
        match_scores = np.where(
            window[row : row + width] == word, MATCH_SCORE, -EDIT_COST
        )
        row_scores = np.maximum(
            np.maximum(scores[row, :-1] + match_scores, scores[row, 1:] - EDIT_COST), 0
        )
        scores[row + 1, :-1] = np.maximum.accumulate(row_scores + gap_costs) - gap_costs
    row, shift = divmod(int(scores.argmax()), width + 1)
    best_score = int(scores[row, shift])
    end = row + shift
    matched = 0
    while score := scores[row, shift]:
        is_match = bool(template[row - 1] == window[row - 1 + shift])
        if score == scores[row - 1, shift] + (MATCH_SCORE if is_match else -EDIT_COST):
            row, matched = row - 1, matched + is_match
        elif score == scores[row - 1, shift + 1] - EDIT_COST:
            row, shift = row - 1, shift + 1
        else:
            shift -= 1
    return Alignment(best_score, matched, row + shift, end)


def _winnow_templates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        templates = tokenize_normalized(batch["text"]).hashes_by_text()
        ngram_hashes = (rolling_hashes(words, GRAM_WORDS) for words in templates)
        fingerprints = [
            [(pos, hashes.view(np.int64)[pos]) for pos in winnow(hashes)]
            for hashes in ngram_hashes
        ]
        yield pa.record_batch(
            {
                "template": batch["template"],
                "license": batch["license"],
                "words": [words.tobytes() for words in templates],
                "prints": pa.array(fingerprints, pa.map_(pa.int64(), pa.int64())),
            }
        )


def _find_candidate_bands(
    screened: DataFrame, index: DataFrame, min_coverage: float
) -> DataFrame:
    """Return diagonal bands (`low` to `high`) where a document hits enough template fingerprints."""
    hits = join_many_to_many(
        screened.selectExpr("key", "inline(hits)"), index, ["gram"]
    )
    # Bands are two cells wide and overlap, so hits on nearby diagonals always share a band.
    cell = F.floor((F.col("position") - F.col("offset")) / F.col("band"))
    votes = hits.withColumn("cell", F.explode(F.array(cell - 1, cell)))
    hit_counts = votes.groupBy("key", "template", "print_count", "band", "cell").agg(
        F.count_distinct("offset").alias("found")
    )
    # Require half of the fingerprints expected to survive scattered edits at `min_coverage`.
    candidates = hit_counts.where(
        F.col("found") >= F.col("print_count") * min_coverage**GRAM_WORDS / 2
    )
    return candidates.selectExpr(
        "key", "template", "(cell - 1) * band AS low", "(cell + 3) * band AS high"
    )


def _align_candidates(
    min_coverage: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words = tokenize_normalized(batch["text"])
        word_counts = words.counts()
        char_offsets = lengths_to_offsets(words.data & 0xC0 != 0x80)
        text_starts = np.repeat(char_offsets[words.text_bounds[:-1]], word_counts)
        starts, ends = (
            char_offsets[words.starts] - text_starts,
            char_offsets[words.ends] - text_starts,
        )
        rows = zip(
            words.hashes_by_text(),
            batch["bands"],
            lengths_to_offsets(word_counts)[:-1],
            strict=True,
        )
        matches = [
            [
                (
                    starts[word_offset + alignment.start],
                    ends[word_offset + alignment.end - 1],
                    name,
                    coverage,
                )
                for alignment, name, coverage in _select_best_matches(
                    document, bands.as_py(), min_coverage
                )
            ]
            for document, bands, word_offset in rows
        ]
        yield pa.record_batch(
            {
                "key": batch["key"],
                "matches": pa.array(matches, pa.list_(_MATCH_ARROW_TYPE)),
            }
        )


def _select_best_matches(
    document: np.ndarray, bands: list[dict], min_coverage: float
) -> list[tuple[Alignment, str, float]]:
    matches = [
        match
        for band in bands
        for match in _find_matches_in_band(document, band, min_coverage)
    ]
    matches.sort(
        key=lambda match: (-match[0].score, -match[2], match[1], match[0].start)
    )
    is_covered = np.zeros(len(document), bool)
    selected = []
    for match in matches:
        span = is_covered[match[0].start : match[0].end]
        if not span.any():
            span[:] = True
            selected.append(match)
    return sorted(selected, key=lambda match: match[0].start)


def _find_matches_in_band(
    document: np.ndarray, band: dict, min_coverage: float
) -> Iterator[tuple[Alignment, str, float]]:
    """Yield successive matches in a band, masking each matched span before realigning."""
    template = np.frombuffer(band["words"], np.uint64)
    low = band["low"]
    positions = np.arange(low, band["high"] + len(template))
    window = document.take(positions, mode="clip") * (
        (positions >= 0) & (positions < len(document))
    )
    min_score = MATCH_SCORE * len(template) if len(template) <= NOTICE_WORDS else 1
    while True:
        score, matched, start, end = align_in_band(template, window)
        coverage = matched / len(template)
        if score < min_score or coverage < min_coverage:
            return
        yield Alignment(score, matched, low + start, low + end), band[
            "license"
        ], coverage
        window[start:end] = 0
