"""Vectorized word tokenization that avoids allocating a Python object per word."""

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    mark_run_starts,
    flatten_bytes,
    concat_ranges,
    rolling_hashes,
)

SLICE_BYTES = 2**20


class Words(NamedTuple):
    """The words in a batch of texts, as byte ranges of `data`. Each text is newline-terminated."""

    data: np.ndarray
    in_word: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_bounds: np.ndarray

    def counts(self) -> np.ndarray:
        """Return the number of words in each text."""
        return np.diff(np.searchsorted(self.starts, self.text_bounds))

    def encode(self) -> tuple[np.ndarray, np.ndarray]:
        """Dictionary-encode the words as a vocabulary of 64-bit hashes and indices into it."""
        tokens = to_binary_array(
            self.data[self.in_word], lengths_to_offsets(self.ends - self.starts)
        )
        encoded = tokens.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        vocabulary = np.fromiter(
            map(xxhash.xxh3_64_intdigest, distinct), np.uint64, len(distinct)
        )
        return vocabulary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        vocabulary, indices = self.encode()
        return vocabulary[indices]

    def hashes_by_text(self) -> list[np.ndarray]:
        return np.split(self.hashes(), np.cumsum(self.counts()))[:-1]

    def grams(self, ngram_size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of the word n-grams within each text, and the n-gram count per text."""
        word_counts = self.counts()
        ngram_counts = np.maximum(word_counts - ngram_size + 1, 0)
        ngram_starts = concat_ranges(lengths_to_offsets(word_counts)[:-1], ngram_counts)
        return rolling_hashes(self.hashes(), ngram_size)[ngram_starts], ngram_counts


def tokenize_whitespace(texts: pa.Array) -> Words:
    """Split on ASCII whitespace (space, and tab through carriage return) without normalizing."""
    data, bounds = flatten_bytes_with_newlines(texts)
    return _words(data, (data != 32) & (data - np.uint8(9) > 4), bounds)


def tokenize_normalized(texts: pa.Array) -> Words:
    """Split into lowercase words without punctuation, to match text regardless of formatting."""
    data, bounds = flatten_bytes_with_newlines(pc.utf8_lower(texts))
    in_word = is_lower_letter(data) | (data - np.uint8(ord("0")) < 10)
    # Non-ASCII symbols and punctuation: U+0080 to U+00BF, U+2000 to U+203F and U+3000 to U+303F.
    two_byte_idx = np.flatnonzero(data == 0xC2)
    three_byte_idx = np.flatnonzero(data | 1 == 0xE3)
    three_byte_idx = three_byte_idx[data[three_byte_idx + 1] == 0x80]
    in_word[
        np.concatenate(
            (
                two_byte_idx,
                two_byte_idx + 1,
                three_byte_idx,
                three_byte_idx + 1,
                three_byte_idx + 2,
            )
        )
    ] = False
    return _words(data, in_word, bounds)


def is_lower_letter(data: np.ndarray) -> np.ndarray:
    """Return a mask selecting the bytes `a` to `z` and all non-ASCII bytes."""
    return (data - np.uint8(ord("a")) < 26) | (data >= 0x80)


def flatten_bytes_with_newlines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like `flatten_bytes`, but append a newline to each text."""
    return flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.string()).fill_null(""), "", "\n")
    )


def iter_text_slices(
    texts: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about `target_bytes` to limit memory use."""
    bounds = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + np.int64(64)
    )
    num_slices = -(-bounds[-1] // target_bytes)
    slice_starts = np.flatnonzero(
        mark_run_starts(bounds[:-1] * num_slices // max(bounds[-1], 1))
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))


def split_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each holds about `target_bytes` in its `text` column."""
    return (
        batch[text_slice]
        for batch in batches
        for text_slice in iter_text_slices(batch["text"], target_bytes)
    )


def make_text_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    target_bytes: int = SLICE_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies `func` to each batch of texts, one slice at a time."""

    def apply_to_slices(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(texts[text_slice])
                for text_slice in iter_text_slices(texts, target_bytes)
            ]
        )

    return F.arrow_udf(apply_to_slices, return_type)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, returning 0 for null."""
    return make_text_udf(
        lambda texts: pa.array(tokenize_whitespace(texts).counts()), "bigint"
    )(text)


def _words(data: np.ndarray, in_word: np.ndarray, text_bounds: np.ndarray) -> Words:
    word_bounds = np.flatnonzero(np.diff(in_word, prepend=False))
    return Words(
        data, in_word, word_bounds[::2].copy(), word_bounds[1::2].copy(), text_bounds
    )
