"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's sample, using the
sample's suffix automaton at one transition per byte. Encoding a phrase costs log2(sample length)
bits, which makes samples of different sizes comparable. The lowest-cost language is predicted.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.llm.arrays import lengths_to_offsets, concat_ranges
from starloom.llm.scratch import write_scratch_table
from starloom.llm.words import (
    is_lower_letter,
    flatten_bytes_with_newlines,
    make_text_udf,
)
from starloom.operators.joins import lookup_join

UNDETERMINED = "und"
MAX_SAMPLE_CHARS = 2**24

# Texts are split into windows for vectorized parsing. Neither size affects the result.
WINDOW_BYTES = 512
LEAD_BYTES = 64

_PADDING = 0
_SPACE = 32
_PREDICTION_SCHEMA = "lang string, score double, bits_per_byte double"

State = TypeVar("State", int, np.ndarray)


class Automaton(NamedTuple):
    """Suffix automaton transitions for one language's sample. State 0 is the initial state."""

    lang: str
    sample_bytes: int
    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray


class LanguageModel(NamedTuple):
    automata: list[Automaton]

    def predict(self, text: Column | str) -> Column:
        """Return a struct of `lang`, `score` (confidence from 0 to 1) and `bits_per_byte`.

        Null texts and texts without letters get `und` with score 0, as do all texts if the model
        has no languages. Tied languages split the score, and the first by name is returned.
        """
        return make_text_udf(
            partial(_predict, self.automata), _PREDICTION_SCHEMA, 4 * 2**20
        )(text)


def train_language_model(
    labelled: DataFrame, texts_per_language: int = 400, excerpt_chars: int = 200
) -> LanguageModel:
    """Build one automaton per `lang` from rows with a non-null language and a letter in `text`.

    Each language's sample is limited to one excerpt of `excerpt_chars` from each of the
    `texts_per_language` distinct texts with the lowest hashes. The model is sent to every executor,
    so the combined sample size must not exceed `MAX_SAMPLE_CHARS`.
    """
    valid_docs = labelled.where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    hashed = valid_docs.select("lang", "text", F.xxhash64("text").alias("draw"))
    sampled_keys = _bottom_k_per_language(
        write_scratch_table(hashed.select("lang", "draw").distinct()),
        texts_per_language,
    )
    if sampled_keys.count() * excerpt_chars > MAX_SAMPLE_CHARS:
        raise ValueError(
            "The samples of all languages are too large; lower texts_per_language."
        )
    num_offsets = F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    excerpt = F.substring(
        "text", F.pmod("draw", num_offsets).cast("int") + 1, excerpt_chars
    )
    sample = lookup_join(hashed, sampled_keys, ["lang", "draw"], "inner")
    excerpts = sample.select("lang", "place", excerpt.alias("text")).distinct()
    schema = "lang string, sample_bytes bigint, transitions binary"
    automaton_rows = (
        excerpts.groupBy("lang").applyInArrow(_build_automaton, schema).collect()
    )
    return LanguageModel(
        [
            Automaton(
                lang, size, *np.frombuffer(transitions, np.int32).reshape(-1, 3).T
            )
            for lang, size, transitions in sorted(automaton_rows)
        ]
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.4,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep documents predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to all trained languages. An empty model drops only texts without letters.
    """
    if not model.automata:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    allowed = (
        [automaton.lang for automaton in model.automata]
        if languages is None
        else list(languages)
    )
    prediction = model.predict("text")
    return docs.where(
        prediction["lang"].isin(allowed) & (prediction["score"] >= min_score)
    )


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Build the suffix automaton matching all substrings of `sample`, as transitions per state."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths, last = [-1], [0], 0
    for symbol in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][symbol]
        if max_lengths[target] > max_lengths[state] + 1:
            clone = len(transitions)
            transitions.append(dict(transitions[target]))
            suffix_links.append(suffix_links[target])
            max_lengths.append(max_lengths[state] + 1)
            suffix_links[target] = suffix_links[last] = clone
            while state >= 0 and transitions[state][symbol] == target:
                transitions[state][symbol] = clone
                state = suffix_links[state]
    return transitions


def _bottom_k_per_language(hashes: DataFrame, k: int) -> DataFrame:
    """Return a scratch table of the `k` lowest `draw` values per `lang`, ranked in `place`.

    A log-scale histogram finds the cutoff first, so no task has to rank all rows of a language.
    """
    binned = hashes.withColumn("bin", F.floor(20 * F.log1p(F.col("draw") + 2.0**63)))
    by_language = Window.partitionBy("lang")
    preceding_count = F.sum("count").over(by_language.orderBy("bin")) - F.col("count")
    histogram = (
        binned.groupBy("lang", "bin").count().withColumn("before", preceding_count)
    )
    candidates = lookup_join(
        binned,
        write_scratch_table(histogram.where(F.col("before") < k)),
        ["lang", "bin"],
        "semi",
    )
    ranked = candidates.withColumn(
        "place", F.row_number().over(by_language.orderBy("draw"))
    )
    return write_scratch_table(ranked.where(F.col("place") <= k).drop("bin"))


def _build_automaton(excerpts: pa.Table) -> pa.Table:
    sample, _ = _normalize_texts(excerpts.sort_by("place")["text"].combine_chunks())
    automaton = build_suffix_automaton(sample.tobytes())
    transitions = [
        (state, *edge)
        for state, edges in enumerate(automaton)
        for edge in edges.items()
    ]
    return pa.table(
        {
            "lang": excerpts["lang"][:1],
            "sample_bytes": [len(sample)],
            "transitions": [np.array(transitions, np.int32).tobytes()],
        }
    )


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase texts and collapse each run of ASCII non-letters into one space.

    Returns the concatenated UTF-8 bytes and the length of each text.
    """
    data, offsets = flatten_bytes_with_newlines(pc.utf8_lower(texts))
    is_letter = is_lower_letter(data)
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[offsets[:-1]] = True
    normalized = np.where(is_letter, data, np.uint8(_SPACE))[keep_mask]
    return normalized, np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)


def _split_into_windows(
    data: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts as padded columns of `WINDOW_BYTES`, and each text's first column index."""
    counts = -(-lengths // WINDOW_BYTES)
    remaining_bytes = (
        np.repeat(lengths, counts) - concat_ranges(0, counts) * WINDOW_BYTES
    )
    windows = np.full((len(remaining_bytes), WINDOW_BYTES), _PADDING, np.uint8)
    windows[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = data
    return (
        np.ascontiguousarray(windows.T[: remaining_bytes.max()]),
        lengths_to_offsets(counts)[:-1],
    )


def _cross_parse(
    automaton: Automaton, windows: np.ndarray, first_windows: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Count the phrase starts and the unknown bytes (absent from the sample) in each window.

    Greedy parses of a text synchronize within a few phrases, wherever they start, so the last bytes
    of a window nearly always determine the next window's start state. When that prediction is
    wrong, as in periodic text, the next window is reparsed individually.
    """
    byte_to_symbol, unknown_symbol, table, idle_state = _build_parsing_table(automaton)
    symbols = byte_to_symbol[windows]
    is_continuation = np.ones(symbols.shape[1], bool)
    is_continuation[first_windows] = False
    _, predicted_states = _parse(
        table, symbols[-LEAD_BYTES:], np.full(len(is_continuation), idle_state)
    )
    start_states = np.where(is_continuation, np.roll(predicted_states, 1), idle_state)
    phrase_counts, end_states = _parse(table, symbols, start_states)
    for window in np.flatnonzero(
        is_continuation & (start_states != np.roll(end_states, 1))
    ):
        while (
            window < len(is_continuation)
            and is_continuation[window]
            and start_states[window] != end_states[window - 1]
        ):
            start_states[window] = start_state = int(end_states[window - 1])
            phrase_counts[window], end_states[window] = _parse(
                table.data, symbols[:, window].tolist(), start_state
            )
            window += 1
    return phrase_counts, np.count_nonzero(symbols == unknown_symbol, axis=0)


def _build_parsing_table(
    automaton: Automaton,
) -> tuple[np.ndarray, int, np.ndarray, int]:
    """Return the byte-to-symbol map, unknown symbol, transition table and idle (no phrase) state.

    States are encoded as table offsets. A transition is negated if its byte starts a new phrase.
    """
    alphabet = np.flatnonzero(np.bincount(automaton.symbols))
    unknown_symbol = len(alphabet)
    padding_symbol = len(alphabet) + 1
    width = len(alphabet) + 2
    byte_to_symbol = np.full(256, unknown_symbol, np.uint8)
    byte_to_symbol[alphabet], byte_to_symbol[_PADDING] = (
        np.arange(len(alphabet)),
        padding_symbol,
    )

    num_states = int(automaton.targets.max()) + 1
    fallback_row = np.full(width, -num_states * width, np.int32)
    from_root = automaton.sources == 0
    fallback_row[byte_to_symbol[automaton.symbols[from_root]]] = (
        -automaton.targets[from_root] * width
    )
    fallback_row[padding_symbol] = num_states * width
    table = np.tile(fallback_row, num_states + 1)
    table[automaton.sources * width + byte_to_symbol[automaton.symbols]] = (
        automaton.targets * width
    )
    return byte_to_symbol, unknown_symbol, table, num_states * width


def _parse(
    table: Sequence[int], symbols: Iterable[State], state: State
) -> tuple[State, State]:
    """Return the number of phrases started and the final state, for a window or window array."""
    phrase_count = 0
    for symbol in symbols:
        state = table[abs(state) + symbol]
        phrase_count += state < 0
    return phrase_count, abs(state)


def _predict(automata: list[Automaton], texts: pa.Array) -> pa.Array:
    has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
    is_scorable = has_letter.to_numpy(zero_copy_only=False) & bool(automata)
    best_index = np.zeros(len(texts), int)
    score = np.zeros(len(texts))
    entropy = np.zeros(len(texts))
    if is_scorable.any():
        normalized, lengths = _normalize_texts(texts)
        windows, first_windows = _split_into_windows(normalized, lengths)
        window_counts = np.array(
            [_cross_parse(automaton, windows, first_windows) for automaton in automata]
        )
        phrase_counts, unknown_counts = np.add.reduceat(
            window_counts, first_windows, axis=2
        ).swapaxes(0, 1)
        phrase_bits = np.log2([[automaton.sample_bytes + 1] for automaton in automata])
        # Unknown bytes cost the same in every language to avoid a bias toward tiny samples.
        bits = (phrase_counts - unknown_counts) * phrase_bits + unknown_counts * (
            phrase_bits.max() + 8
        )
        best_index = bits.argmin(axis=0)
        entropy = bits.min(axis=0) / lengths
        odds = np.exp((bits.min(axis=0) - bits) / phrase_bits.max())
        score = (
            1 - unknown_counts[best_index, np.arange(len(texts))] / lengths
        ) / odds.sum(axis=0)
    labels = pa.array([*(automaton.lang for automaton in automata), UNDETERMINED])
    columns = {
        "lang": labels.take(np.where(is_scorable, best_index, len(automata))),
        "score": pa.array(score * is_scorable),
        "bits_per_byte": pa.array(entropy, mask=~is_scorable),
    }
    return pa.record_batch(columns).to_struct_array()
