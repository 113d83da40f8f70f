"""Locate occurrences of indexed word n-grams in a corpus."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starloom.llm.arrays import lengths_to_offsets, concat_ranges
from starloom.llm.documents import document_key
from starloom.llm.scratch import write_scratch_table
from starloom.llm.words import split_batches, tokenize_normalized

# The Bloom filter takes 8 MiB regardless of the index size.
BLOOM_FILTER_WORDS = 2**20


def screen_documents(
    docs: DataFrame, index: DataFrame, width: int, keep_texts: bool = False
) -> DataFrame:
    """Scan the corpus once and write each row's `key`, `doc_id` and `hits` to a scratch table.

    A hit is the `position` and hash (`gram`) of a `width`-word n-gram that may be in `index.gram`.
    A Bloom filter built from the index has no false negatives and prunes nearly all non-matching
    n-grams before the downstream join. With `keep_texts`, rows with a hit also keep their `text`.
    """
    bitmask_expr = (
        "shiftleft(1L, int(gram >> 32 & 63)) | shiftleft(1L, int(gram >> 40 & 63))"
    )
    bitmasks = index.selectExpr(
        f"gram & {BLOOM_FILTER_WORDS - 1} AS word", f"{bitmask_expr} AS bits"
    )
    sparse_filter = bitmasks.groupBy("word").agg({"bits": "bit_or"}).toArrow()
    probe = partial(
        _probe_bloom_filter,
        width,
        keep_texts,
        *(column.to_numpy() for column in sparse_filter.columns),
    )
    keyed_docs = docs.select(document_key(), "doc_id", "text")
    hits_ddl = "hits array<struct<position: bigint, gram: bigint>>"
    return write_scratch_table(
        keyed_docs.mapInArrow(
            probe, f"{keyed_docs.schema.toNullable().toDDL()}, {hits_ddl}"
        )
    )


def _probe_bloom_filter(
    width: int,
    keep_texts: bool,
    words: np.ndarray,
    bits: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    bloom_filter = np.zeros(BLOOM_FILTER_WORDS, np.int64)
    bloom_filter[words] = bits
    for batch in split_batches(batches):
        ngrams, counts = tokenize_normalized(batch["text"]).grams(width)
        ngrams = ngrams.view(np.int64)
        bitmasks = 1 << (ngrams >> 32 & 63) | 1 << (ngrams >> 40 & 63)
        hit_indices = np.flatnonzero(
            bloom_filter[ngrams & (BLOOM_FILTER_WORDS - 1)] & bitmasks == bitmasks
        )
        offsets = np.searchsorted(hit_indices, lengths_to_offsets(counts))
        hits = pa.record_batch(
            {
                "position": concat_ranges(0, counts)[hit_indices],
                "gram": ngrams[hit_indices],
            }
        )
        keep_text_mask = (np.diff(offsets) > 0) & keep_texts
        yield pa.record_batch(
            {
                "key": batch["key"],
                "doc_id": batch["doc_id"],
                "text": batch["text"].take(
                    pa.array(np.arange(len(batch)), mask=~keep_text_mask)
                ),
                "hits": pa.ListArray.from_arrays(offsets, hits.to_struct_array()),
            }
        )
