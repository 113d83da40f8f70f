"""Small test corpora. All texts are synthetic."""

import random
import re
import string
import zlib

from pyspark.sql import DataFrame, SparkSession

from starloom.runtime import create_local_dataframe

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

SYLLABLES = {
    "xa": ["ka", "ri", "to", "mu", "shi", "na", "ko"],
    "xb": ["sch", "ung", "ei", "ber", "ö", "lich", "tz"],
    "xc": ["по", "ст", "ра", "ни", "ве", "ль", "ко"],
}

# Column names that the operators also use for their own columns.
CONFLICTING_COLUMN_NAMES = (
    "key document fingerprint bucket size offset origin section chunk rows spans score start end "
    "label draw leads leaks findings redacted matches held_out weight position gram"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two Words",
    "12 34 !!",
    "\x00\x00 nul\x00s",
    "ÀÉ İ ß   no split \x85 😀😀 \U0010ffff",
    "a" * 700,
    "ab " * 300,
]


def prose(seed: int, words: int, lang: str = "xa") -> str:
    """Generate seeded random text with a few sentences per line."""
    rng = random.Random(f"{seed}{lang}")
    sentences = []
    while words > 0:
        length = min(rng.randint(4, 12), words)
        word_syllables = (
            rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)) for _ in range(length)
        )
        sentence_words = map("".join, word_syllables)
        sentences.append(
            " ".join(sentence_words).capitalize() + rng.choice([". ", ". ", ".\n"])
        )
        words -= length
    return "".join(sentences).strip()


def make_edge_case_rows(first_id: int = 1000) -> list[tuple[int | None, str | None]]:
    """Return rows covering edge-case texts, duplicates, a reused ID, null IDs and min/max IDs."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *[(first_id + 50, prose(50, 40))] * 3,
        (first_id + 51, prose(51, 30)),
        (first_id + 51, prose(52, 30)),
        (None, prose(53, 30)),
        (None, None),
        (-(2**63), prose(54, 30)),
        (2**63 - 1, prose(55, 30)),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a three-partition DataFrame with extra columns that expose name collisions."""
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return (
        create_local_dataframe(spark, rows, schema)
        .repartition(3)
        .selectExpr("*", *extra_columns)
    )


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def tokenize_lowercase(text: str | None) -> list[str]:
    return tokenize((text or "").translate(_ASCII_LOWER))


def assign_fold(doc_id: int | None, num_folds: int) -> int | None:
    return None if doc_id is None else zlib.crc32(str(doc_id).encode()) % num_folds


def sort_rows(rows) -> list[tuple]:
    """Return rows or a DataFrame as tuples in a deterministic, null-safe order for comparison."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
