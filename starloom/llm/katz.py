"""A Katz backoff language model, trained on a full corpus and stored in sharded tables.

    P(word | context) = discounted count / context total             if the n-gram was seen
                      = weight(context) * P(word | shorter context)  otherwise

Good-Turing discounting applies to counts up to `MAX_DISCOUNTED`. A context's backoff weight
redistributes the discounted mass over the words unseen in that context, so its probabilities sum
to 1. A context with no discounted mass reserves one pseudocount, so no text has zero probability.

Texts are split on whitespace and ASCII-lowercased, and each gets one end token. N-grams are
identified by a 61-bit hash and are never pruned. The job runs in four steps:

1. Count all n-grams into one table and derive the discounts from its counts of counts.
2. Look up the n-gram counts for each chunk of the corpus.
3. For each context length in turn, aggregate the totals and backoff weights into a table.
4. Look up each chunk's contexts and evaluate the formula above for every token.
"""

import json
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.filesystem import Folder, escape_glob
from starloom.llm.arrays import lengths_to_offsets, hash_pairs, sorted_distinct
from starloom.llm.chunks import (
    LookupResults,
    Chunk,
    Chunks,
    ShardedAggregate,
    expand_lookup_results,
    unpack_binary_column,
    sum_by_key,
)
from starloom.llm.words import tokenize_whitespace

MAX_DISCOUNTED = 5
MAX_ORDER = 8

_SCORES_SCHEMA = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "base_score double, score double"
)
_END_TOKEN = 0x5BD1E9955BD1E995


class TrainingStats(NamedTuple):
    """Summary statistics of the training corpus.

    `spectra[n - 1][c]` is the number of distinct n-grams with count c; the last entry of each
    frequency spectrum also covers all higher counts.
    """

    tokens: int
    spectra: list[list[int]]

    @property
    def order(self) -> int:
        return len(self.spectra)

    @property
    def vocabulary(self) -> int:
        return sum(self.spectra[0])

    @property
    def unseen_words(self) -> float:
        """Chao's estimate of the number of unseen words; they share the discounted unigram mass."""
        _, singletons, doubletons, *_ = self.spectra[0]
        return max(singletons * (singletons - 1) / (2 * (doubletons + 1)), 1.0)

    def freed(self, context_length: int, counts: np.ndarray) -> np.ndarray:
        """Return the amount discounted from each n-gram count at the given context length."""
        discounts = _good_turing_discounts(self.spectra[context_length])
        return discounts[np.minimum(counts, len(discounts) - 1).astype(np.intp)]


@dataclass(frozen=True)
class KatzModel:
    """N-gram counts, plus context totals and backoff weights for each context length from 1 up."""

    summary: TrainingStats
    counts: ShardedAggregate
    backoffs: list[ShardedAggregate]

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents. See `train_and_score` for the output columns."""
        corpus = _encode_corpus(docs, held_out=F.lit(True))
        counts = _look_up_ngrams(corpus, self.counts, self.summary.order)
        contexts = (
            _look_up_contexts(corpus, *entry) for entry in enumerate(self.backoffs, 1)
        )
        return corpus.map(
            partial(_score_chunk, self.summary), _SCORES_SCHEMA, counts, *contexts
        )

    def save(self, path: str) -> None:
        """Write the model to a new directory."""
        aggregates = [self.counts, *self.backoffs]
        for index, aggregate in enumerate(aggregates):
            aggregate.table.write.parquet(f"{path}/table-{index}", compression="zstd")
        layout = [(aggregate.shards, aggregate.width) for aggregate in aggregates]
        metadata = json.dumps({"summary": self.summary, "tables": layout})
        Folder(self.counts.table.sparkSession, path).publish_text(
            "model.json", metadata
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "KatzModel":
        metadata = json.loads(Folder(spark, path).read_text("model.json"))
        counts, *backoffs = (
            ShardedAggregate(
                spark.read.parquet(escape_glob(f"{path}/table-{index}")), *layout
            )
            for index, layout in enumerate(metadata["tables"])
        )
        return cls(TrainingStats(*metadata["summary"]), counts, backoffs)


def train_and_score(
    docs: DataFrame, held_out: Column, order: int = 2
) -> tuple[KatzModel, DataFrame]:
    """Train on all rows where `held_out` is not true, and score every row.

    The output columns are `doc_id`, `held_out`, `n_tokens`, `n_known` (tokens seen in training),
    `train_tokens`, `score` (log10 probability of the text) and `base_score` (the same under a
    unigram model with add-0.5 smoothing). A null or empty text has only the end token, duplicate
    rows are counted each time, and every score is 0 if there are no training rows.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be between 1 and {MAX_ORDER}.")
    corpus = _encode_corpus(docs, held_out)
    counts = corpus.tally(partial(_count_ngrams, order), keys_per_token=order)
    summary = _compute_training_stats(counts, order)
    lookups = [_look_up_ngrams(corpus, counts, order)]
    backoffs = []
    for context_length in range(1, order):
        sum_contexts = partial(_sum_contexts, summary)
        backoffs.append(
            corpus.tally(
                sum_contexts, *lookups, finish=_compute_backoff_weights, width=2
            )
        )
        lookups.append(_look_up_contexts(corpus, context_length, backoffs[-1]))
    scores = corpus.map(partial(_score_chunk, summary), _SCORES_SCHEMA, *lookups)
    return KatzModel(summary, counts, backoffs), scores


def _good_turing_discounts(spectrum: list[int]) -> np.ndarray:
    """Return the Katz discount to subtract from each count, or 0 if it has no valid estimate."""
    discounts = np.zeros(len(spectrum))
    cutoff_mass = (MAX_DISCOUNTED + 1) * spectrum[MAX_DISCOUNTED + 1]
    for count in range(1, MAX_DISCOUNTED + 1):
        if spectrum[count] and cutoff_mass < spectrum[1]:
            adjusted_count = (count + 1) * spectrum[count + 1] / spectrum[count]
            discount = (count - adjusted_count) / (1 - cutoff_mass / spectrum[1])
            discounts[count] = discount if 0 < discount < count else 0
    return discounts


def _encode_corpus(docs: DataFrame, held_out: Column) -> Chunks:
    def tokenize(texts: pa.Array) -> list[np.ndarray]:
        words = tokenize_whitespace(pc.ascii_lower(texts))
        (vocabulary, indices), counts = words.encode(), words.counts()
        indices = np.insert(indices, np.cumsum(counts), len(vocabulary))
        return [indices, np.append(vocabulary, np.uint64(_END_TOKEN)), counts + 1]

    is_held_out = held_out.eqNullSafe(True).alias("held_out")
    rows = docs.select(F.col("doc_id").cast("bigint"), is_held_out, "text")
    return Chunks.encode(rows, tokenize, ["indices", "vocabulary", "lengths"])


def _compute_ngram_keys(order: int, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Return keys for the n-grams ending at each token, and for their contexts (bigrams and up).

    Both arrays have one row per length. The lowest bits of an n-gram's key encode its length.
    """
    tokens = chunk.arrays["vocabulary"][chunk.arrays["indices"]]
    lengths = chunk.arrays["lengths"]
    ngrams = np.empty((order, len(tokens)), np.uint64)
    contexts = np.zeros_like(ngrams)
    for level in range(order):
        if level:
            contexts[level, 1:] = ngrams[level - 1, :-1]
            contexts[level, lengths_to_offsets(lengths)[:-1]] = level
        hashes = hash_pairs(contexts[level], tokens)
        ngrams[level] = hashes & ~np.uint64(MAX_ORDER - 1) | np.uint64(level)
    return ngrams, contexts[1:]


def _training_mask(chunk: Chunk) -> np.ndarray:
    held_out = chunk.rows.field("held_out").to_numpy(zero_copy_only=False)
    return np.repeat(~held_out, chunk.arrays["lengths"])


def _count_ngrams(order: int, chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(
        _compute_ngram_keys(order, chunk)[0][:, _training_mask(chunk)],
        return_counts=True,
    )


def _look_up_ngrams(
    corpus: Chunks, counts: ShardedAggregate, order: int
) -> LookupResults:
    """Look up counts in `order` passes, limiting each shuffle to about one key per corpus token."""
    return corpus.look_up(
        counts,
        lambda chunk: sorted_distinct(_compute_ngram_keys(order, chunk)[0]),
        order,
    )


def _look_up_contexts(
    corpus: Chunks, context_length: int, backoffs: ShardedAggregate
) -> LookupResults:
    return corpus.look_up(
        backoffs,
        lambda chunk: sorted_distinct(
            _compute_ngram_keys(context_length + 1, chunk)[1][-1]
        ),
    )


def _compute_training_stats(counts: ShardedAggregate, order: int) -> TrainingStats:
    num_bins = MAX_DISCOUNTED + 3

    def build_count_histogram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in (
            batch[row : row + 1] for batch in batches for row in range(len(batch))
        ):
            values = unpack_binary_column(shard["values"], np.float64)
            levels = (unpack_binary_column(shard["keys"], np.uint64) % MAX_ORDER).view(
                np.int64
            )
            cells = levels * num_bins + np.minimum(values, num_bins - 1).astype(
                np.int64
            )
            ngram_counts = np.bincount(cells)
            tokens = np.bincount(cells, values).astype(np.int64)
            yield pa.record_batch(
                {
                    "cell": np.arange(len(ngram_counts)),
                    "grams": ngram_counts,
                    "tokens": tokens,
                }
            )

    schema = "cell bigint, grams bigint, tokens bigint"
    per_shard = counts.table.groupBy("shard").applyInArrow(
        build_count_histogram, schema
    )
    histogram = per_shard.groupBy("cell").sum("grams", "tokens").collect()
    ngram_counts = Counter({cell: count for cell, count, _ in histogram})
    spectra = [
        [ngram_counts[level * num_bins + c] for c in range(num_bins)]
        for level in range(order)
    ]
    return TrainingStats(
        sum(tokens for cell, _, tokens in histogram if cell < num_bins), spectra
    )


def _sum_contexts(
    summary: TrainingStats,
    chunk: Chunk,
    ngram_lookup: np.ndarray,
    *context_lookups: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute a chunk's partial sums over the distinct n-grams of each context of the next length.

    The three sums are of counts, discounts and lower-order probabilities. Each of an n-gram's c
    occurrences, in any chunk, contributes 1/c of that n-gram's terms.
    """
    context_length = len(context_lookups) + 1
    train_mask = _training_mask(chunk)
    ngrams, contexts = _compute_ngram_keys(summary.order, chunk)
    counts = expand_lookup_results(ngrams, ngram_lookup[:, 0])
    lower_order_probs = _compute_token_probabilities(
        summary, counts, contexts, context_lookups
    )[train_mask]
    train_counts = counts[context_length, train_mask]
    terms = (
        np.ones_like(train_counts),
        summary.freed(context_length, train_counts) / train_counts,
        lower_order_probs / train_counts,
    )
    return sum_by_key(contexts[context_length - 1, train_mask], terms)


def _compute_backoff_weights(sums: np.ndarray) -> np.ndarray:
    """Compute each context's total and backoff weight from the `_sum_contexts` results."""
    context_count, discounted_mass, lower_order_mass = sums.T
    pseudocount = discounted_mass == 0
    total = context_count + pseudocount
    return np.column_stack(
        (total, (discounted_mass + pseudocount) / total / (1 - lower_order_mass))
    )


def _score_chunk(
    summary: TrainingStats,
    chunk: Chunk,
    ngram_lookup: np.ndarray,
    *context_lookups: np.ndarray,
) -> pa.Table:
    ngrams, contexts = _compute_ngram_keys(summary.order, chunk)
    counts = expand_lookup_results(ngrams, ngram_lookup[:, 0])
    probs = _compute_token_probabilities(summary, counts, contexts, context_lookups)
    base_probs = (counts[0] + 0.5) / (summary.tokens + 0.5 * (summary.vocabulary + 1))
    lengths = chunk.arrays["lengths"]
    doc_offsets = lengths_to_offsets(lengths)[:-1]
    return pa.table(
        {
            "doc_id": chunk.rows.field("doc_id"),
            "held_out": chunk.rows.field("held_out"),
            "n_tokens": lengths,
            "n_known": np.add.reduceat(counts[0] > 0, doc_offsets, dtype=np.int64),
            "train_tokens": np.full(len(lengths), summary.tokens),
            "base_score": np.add.reduceat(np.log10(base_probs), doc_offsets),
            "score": np.add.reduceat(np.log10(probs), doc_offsets),
        }
    )


def _compute_token_probabilities(
    summary: TrainingStats,
    counts: np.ndarray,
    contexts: np.ndarray,
    context_lookups: Sequence[np.ndarray],
) -> np.ndarray:
    """Return each token's probability given a context of `len(context_lookups)` words."""
    context_length = len(context_lookups)
    if context_length:
        lower_order_probs = _compute_token_probabilities(
            summary, counts, contexts, context_lookups[:-1]
        )
        total, weight = expand_lookup_results(
            contexts[context_length - 1], context_lookups[-1]
        ).T
    else:
        lower_order_probs = 1 / summary.unseen_words
        spectrum = summary.spectra[0]
        sums = summary.tokens, _good_turing_discounts(spectrum) @ spectrum, 0
        total, weight = _compute_backoff_weights(np.array([sums])).T
    discounted_probs = (
        counts[context_length] - summary.freed(context_length, counts[context_length])
    ) / np.maximum(total, 1)
    return np.where(
        counts[context_length] > 0,
        discounted_probs,
        np.where(total > 0, weight, 1) * lower_order_probs,
    )
