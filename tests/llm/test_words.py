import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from starloom.llm.arrays import rolling_hashes, rolling_argmin
from starloom.llm.scratch import write_scratch_table, write_bucketed_scratch_table
from starloom.llm.words import (
    tokenize_whitespace,
    tokenize_normalized,
    iter_text_slices,
)
from tests.llm.corpus import tokenize

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x1c\x00\xa0abAé😀", max_size=20), max_size=6
)


def decode_words(words) -> list[str]:
    spans = zip(words.starts, words.ends, strict=True)
    return [words.data[start:end].tobytes().decode() for start, end in spans]


@given(TEXTS)
def test_tokenizer_splits_on_ascii_whitespace(texts):
    words = tokenize_whitespace(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word for text in texts for word in tokenize(text)]
    assert decode_words(words) == expected
    assert words.counts().tolist() == [len(tokenize(text)) for text in texts]
    assert len(set(zip(expected, words.hashes(), strict=True))) == len(set(expected))
    assert len(set(words.hashes())) == len(set(expected))


def test_normalized_tokenizer_lowercases_and_strips_punctuation():
    words = tokenize_normalized(pa.array(["“Él”—said: ¿NO? v2.0、終"]))
    assert decode_words(words) == ["él", "said", "no", "v2", "0", "終"]


@given(TEXTS, st.integers(1, 300))
def test_slices_cover_batch_without_overlap(texts, size):
    slices = iter_text_slices(pa.array(texts, pa.string()), size)
    assert [text for batch_slice in slices for text in texts[batch_slice]] == texts


@given(
    st.binary(max_size=60).map(lambda raw: bytes(b % 3 for b in raw)), st.integers(1, 9)
)
def test_equal_windows_have_equal_hashes(data, width):
    hashes = rolling_hashes(np.frombuffer(data, np.uint8), width).tolist()
    windows = [data[start : start + width] for start in range(len(data) - width + 1)]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


@given(st.lists(st.integers(0, 4), max_size=40), st.integers(1, 9))
def test_rolling_argmin_selects_leftmost_minimum(values, width):
    min_indices = rolling_argmin(np.array(values, np.uint64) << np.uint64(40), width)
    starts = range(len(values) - width + 1)
    assert min_indices.tolist() == [
        start + int(np.argmin(values[start : start + width])) for start in starts
    ]


def test_scratch_tables_leave_catalog_and_config_unchanged(spark):
    tables_before = spark.catalog.listTables()
    bucketed_df = write_bucketed_scratch_table(
        write_scratch_table(spark.range(100)), "id", 4
    )
    grouped_df = bucketed_df.groupBy("id").count()
    assert grouped_df.count() == 100
    assert "Exchange" not in grouped_df._jdf.queryExecution().executedPlan().toString()
    assert spark.catalog.listTables() == tables_before
    assert (
        spark.conf.get("spark.sql.classic.shuffleDependency.fileCleanup.enabled")
        == "false"
    )
