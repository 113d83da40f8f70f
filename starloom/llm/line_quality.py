"""Score document quality line by line with a conditional random field (CRF).

Each non-blank line is classified as good or bad. The CRF uses surface features of the line and its
two neighbours, and learns label transition weights. A document's quality score is the
length-weighted mean probability that its lines are good.
"""

import string
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    mark_run_starts,
    hash_pairs,
    concat_ranges,
)
from starloom.llm.chunks import unpack_binary_column
from starloom.llm.crf import LinearChainCRF, fit_crf
from starloom.llm.words import split_batches, tokenize_whitespace, make_text_udf

_PUNCTUATION = ".,;:'\"()-?"
_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    _PUNCTUATION,
    "".join(char for char in string.punctuation if char not in _PUNCTUATION),
)
_IN_CLASS = np.array(
    [np.isin(np.arange(256), list(chars.encode())) for chars in _CHARACTER_CLASSES]
)
_FEATURE_COUNT = len(_CHARACTER_CLASSES) + 8

_PREDICTION_SCHEMA = "score double, n_lines bigint, bad_lines array<bigint>"


class Lines(NamedTuple):
    """The non-blank lines in a batch of texts. `counts` holds the number of such lines per text."""

    counts: np.ndarray
    numbers: np.ndarray
    lengths: np.ndarray
    features: np.ndarray


class QualityModel(NamedTuple):
    centre: np.ndarray
    spread: np.ndarray
    field: LinearChainCRF

    def judge(self, text: Column | str) -> Column:
        """Return a struct of `score` (0 to 1), `n_lines` and `bad_lines` (zero-based line numbers).

        Null or blank texts have no lines and score 0. A line with probability 0.5 counts as good.
        """
        return make_text_udf(partial(_predict_quality, self), _PREDICTION_SCHEMA)(text)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, max_documents: int = 4000, max_lines: int = 12
) -> QualityModel:
    """Train the CRF on `labels`, which has the columns `doc_id` and `quality` (1 good, 0 bad).

    Training uses a bounded sample: the `max_documents` labelled documents with the lowest hashes,
    and up to `max_lines` consecutive lines from each. Lines inherit their document's label. Null
    and conflicting labels are ignored. With no labels, every line is good with probability 0.5.
    """
    valid_labels = labels.where("quality IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    consistent_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
        .where("label IN (0, 1)")
    )
    sampled_labels = consistent_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(
        max_documents
    )
    texts = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    line_samples = texts.select(
        "text", "label", F.xxhash64("text").alias("draw")
    ).mapInArrow(
        partial(_sample_lines, max_lines),
        "draw bigint, label double, lines bigint, features binary",
    )
    sample = (
        line_samples.distinct().orderBy("draw", "label").limit(max_documents).toArrow()
    )

    line_counts = sample["lines"].to_numpy()
    features = unpack_binary_column(sample["features"], np.float64).reshape(
        -1, _FEATURE_COUNT
    )
    stats_input = features if len(features) else np.zeros((1, _FEATURE_COUNT))
    mean = stats_input.mean(axis=0)
    std = np.maximum(stats_input.std(axis=0), 0.05)
    # Append every third document to the previous chain so the CRF also sees label changes.
    chain_starts = lengths_to_offsets(line_counts)[:-1][
        np.arange(len(line_counts)) % 3 != 2
    ]
    positions = concat_ranges(0, np.diff(chain_starts, append=len(features)))
    line_labels = np.repeat(sample["label"].to_numpy().astype(np.int64), line_counts)
    inputs = _add_context_features((features - mean) / std, positions)
    return QualityModel(mean, std, fit_crf(inputs, line_labels, positions))


def extract_line_features(texts: pa.Array) -> Lines:
    """Extract length, character class, word length, repetition and boundary features per line."""
    words = tokenize_whitespace(texts)
    hashes = words.hashes()
    word_lengths = words.ends - words.starts
    line_feeds = np.flatnonzero(words.data == ord("\n"))
    word_line_ids = np.searchsorted(line_feeds, words.starts)
    is_line_start = mark_run_starts(word_line_ids)
    first_word_idx = np.flatnonzero(is_line_start)
    word_counts = np.diff(first_word_idx, append=len(word_lengths))
    starts = words.starts[first_word_idx]
    ends = words.ends[first_word_idx + word_counts - 1]
    text_idx = np.searchsorted(words.text_bounds, starts, side="right") - 1
    non_space_bytes = np.add.reduceat(word_lengths, first_word_idx)

    def byte_fraction(in_class: np.ndarray) -> np.ndarray:
        return (
            np.add.reduceat(in_class.take(words.data), starts, dtype=np.int32)
            / non_space_bytes
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return np.add.reduceat(mask, first_word_idx, dtype=np.int32) / word_counts

    line_word_keys = np.sort(word_line_ids << 32 | (hashes >> 32).view(np.int64))
    line_hashes = hash_pairs(
        text_idx.view(np.uint64), np.add.reduceat(hashes, first_word_idx)
    )
    _, inverse, occurrences = np.unique(
        line_hashes, return_inverse=True, return_counts=True
    )
    features = [
        *(np.sqrt(byte_fraction(in_class)) for in_class in _IN_CLASS),
        np.log(np.minimum(word_counts, 200)),
        np.log(np.minimum(non_space_bytes / word_counts, 40)),
        word_fraction(word_lengths <= 3),
        word_fraction(~mark_run_starts(hashes) & ~is_line_start),
        word_fraction(mark_run_starts(line_word_keys)),
        occurrences[inverse] > 1,
        _IN_CLASS[0][words.data[starts]],
        np.isin(words.data[ends - 1], list(b".?!")),
    ]
    line_numbers = (
        word_line_ids[first_word_idx]
        - np.searchsorted(line_feeds, words.text_bounds)[text_idx]
    )
    line_counts = np.bincount(text_idx, minlength=len(texts))
    return Lines(line_counts, line_numbers, ends - starts, np.column_stack(features))


def _add_context_features(features: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Append the features of the previous and next line in the chain, plus a bias term."""
    has_prev = (positions > 0)[:, None]
    prev_features = np.roll(features, 1, axis=0) * has_prev
    next_features = np.roll(features * has_prev, -1, axis=0)
    return np.column_stack(
        (features, prev_features, next_features, np.ones(len(features)))
    )


def _sample_lines(
    max_lines: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        lines = extract_line_features(batch["text"])
        sample_sizes = np.minimum(lines.counts, max_lines)
        starts = lengths_to_offsets(lines.counts)[:-1] + batch["draw"].to_numpy() % (
            lines.counts - sample_sizes + 1
        )
        features = to_binary_array(
            lines.features[concat_ranges(starts, sample_sizes)],
            lengths_to_offsets(sample_sizes),
        )
        yield pa.record_batch(
            {
                "draw": batch["draw"],
                "label": batch["label"],
                "lines": sample_sizes,
                "features": features,
            }
        )


def _predict_quality(model: QualityModel, texts: pa.Array) -> pa.Array:
    lines = extract_line_features(texts)
    positions = concat_ranges(0, lines.counts)
    text_idx = np.repeat(np.arange(len(texts)), lines.counts)
    inputs = _add_context_features(
        (lines.features - model.centre) / model.spread, positions
    )
    prob_good = model.field.marginals(inputs, positions).clip(0, 1)
    total_lengths = np.maximum(np.bincount(text_idx, lines.lengths, len(texts)), 1)
    bad_line_offsets = lengths_to_offsets(
        np.bincount(text_idx[prob_good < 0.5], minlength=len(texts))
    )
    columns = {
        "score": np.bincount(text_idx, prob_good * lines.lengths, len(texts))
        / total_lengths,
        "n_lines": lines.counts,
        "bad_lines": pa.ListArray.from_arrays(
            bad_line_offsets, lines.numbers[prob_good < 0.5]
        ),
    }
    return pa.record_batch(columns).to_struct_array()
