"""Detect and redact secrets and their associated credential parts.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are
always reported. Weak patterns, such as a user name, a host or a high-entropy string, are common in
harmless text. They are reported only if an interval join finds a complementary part nearby in the
same paragraph: a secret for an identifier or endpoint, and an identifier or endpoint for a secret.

Only texts with a strong match or a possible secret are fully scanned, materialized or joined.
"""

import math
import re
from bisect import bisect
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.documents import (
    KEY_TYPE,
    document_key,
    select_keyed_texts,
    replace_spans,
    with_findings,
)
from starloom.llm.scratch import write_scratch_table
from starloom.llm.words import split_batches
from starloom.operators.joins import lookup_join

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"
MAX_PAIR_DISTANCE = 200
REDACTED = "[REDACTED]"


class Rule(NamedTuple):
    """A detection rule whose pattern must be valid in both RE2 and Python's `re`.

    The reported span is the capture group that matched, or the whole match if there is none.
    Matches are leftmost and non-overlapping. A match is dropped if its span is shorter than
    `min_length` or has fewer than `min_entropy` bits per character.
    """

    kind: str
    role: str
    pattern: str
    strong: bool = False
    min_length: int = 1
    min_entropy: float = 0.0


_ASSIGNMENT_OPERATOR = r"""["']? *[:=] *"""
_ASSIGNMENT_PREFIX = rf"""{_ASSIGNMENT_OPERATOR}["']?"""
_VALUE = r"([A-Za-z0-9+/_.=-]+)"
# A quoted value may contain delimiters; an unquoted value ends at the next field delimiter.
_ANY_VALUE = r"""(?:"([^"\n]+)"|'([^'\n]+)'|["']?([^\s"';,&]+))"""
# Base64 lines separated by literal or escaped line breaks (as in JSON).
_KEY_LINES = r"([A-Za-z0-9+/=]{32,}(?:(?:\r?\n[ \t]*|\\n)[A-Za-z0-9+/=]+)*)"
_HOST = r"[A-Za-z0-9](?:[A-Za-z0-9.-]{0,251}[A-Za-z0-9])?(?::[0-9]{1,5})?"
_LOGIN = r"[A-Za-z0-9._~%!$&*+=-]{1,128}"

RULES = (
    Rule(
        "assign",
        SECRET,
        rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PREFIX}{_VALUE}",
        strong=True,
        min_length=6,
    ),
    Rule("access", IDENTIFIER, r"AKIA[A-Z0-9]{16,}", strong=True),
    Rule("hex", SECRET, r"[0-9a-f]{24,}", strong=True),
    Rule("url_user", IDENTIFIER, rf"://({_LOGIN}):{_LOGIN}@"),
    Rule("url_password", SECRET, rf"://{_LOGIN}:({_LOGIN})@"),
    Rule("url_host", ENDPOINT, rf"://(?:{_LOGIN}(?::{_LOGIN})?@)?({_HOST})"),
    Rule(
        "host",
        ENDPOINT,
        rf"(?i:host|hostname|server|endpoint){_ASSIGNMENT_PREFIX}(?:\w+://)?({_HOST})",
    ),
    Rule("address", ENDPOINT, r"\b[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{1,5})?\b"),
    Rule("session_access", IDENTIFIER, r"ASIA[A-Z0-9]{16,}"),
    Rule("key_header", IDENTIFIER, r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY-----"),
    Rule("key_body", SECRET, rf"PRIVATE KEY-----(?:\s|\\n)*{_KEY_LINES}"),
    Rule(
        "user",
        IDENTIFIER,
        rf"(?i:user|username|login|(?:client|account|key)_?id){_ASSIGNMENT_PREFIX}([A-Za-z0-9_.@-]+)",
    ),
    Rule(
        "passphrase",
        SECRET,
        rf"(?i:password|passwd|passphrase|pwd|(?:access|secret|private)_?key){_ASSIGNMENT_OPERATOR}{_ANY_VALUE}",
        min_length=4,
    ),
    Rule(
        "bearer",
        SECRET,
        r"(?i:bearer|authorization: *basic) +([A-Za-z0-9._~+/-]{20,}=*)",
        min_entropy=3.5,
    ),
    Rule("random", SECRET, r"[A-Za-z0-9+/]{32,}={0,2}", min_entropy=4.3),
)

_PARAGRAPH_BREAK = re.compile(r"\n[ \t\r]*\n")
_MATCH_SPAN_FIELDS = ("match_start", "match_end")
_CANDIDATE_FIELDS = ("rule", "scope", "start", "end", *_MATCH_SPAN_FIELDS)
_CANDIDATE_ARROW_TYPE = pa.struct(
    dict.fromkeys(("row", *_CANDIDATE_FIELDS), pa.int64())
)


def find_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, reach: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Return each row's `doc_id` and `findings`, sorted by start offset and then rule order.

    A finding has `start` and `end` in code points, its `rule` index, `kind` and `role`, whether it
    is `strong`, and whether it is `linked` to a complementary part within `reach` code points. A
    weak match is dropped if earlier rules fully cover it or assign any of it a different role. Null
    texts have no findings.

    `start` and `end` delimit the value to redact. `match_start` and `match_end` delimit the full
    regex match, such as a value together with its `password=` prefix.
    """
    candidate_text = F.when(_may_contain_secret(rules), F.col("text")).alias("text")
    screened = write_scratch_table(
        docs.select(document_key(), "doc_id", candidate_text)
    )
    findings = _compute_findings(screened.select("key", "text").dropna(), rules, reach)
    joined = lookup_join(screened.drop("text"), findings, ["key"])
    return joined.select("doc_id", F.coalesce("findings", F.array()).alias("findings"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, reach: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Return all rows with each finding replaced by `REDACTED`. Null texts stay null.

    If an `n_chars` column exists, it is recomputed for the modified texts.
    """
    candidate_docs = write_scratch_table(docs.where(_may_contain_secret(rules)))
    joined = with_findings(
        candidate_docs,
        _compute_findings(select_keyed_texts(candidate_docs), rules, reach),
    )
    redacted_text = replace_spans(F.col("document.text"), F.col("findings"), REDACTED)
    document = F.col("document").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        redacted_length = F.length("redacted").cast(docs.schema["n_chars"].dataType)
        original_length = F.when(F.isnull("findings"), F.col("document.n_chars"))
        document = document.withField(
            "n_chars", original_length.otherwise(redacted_length)
        )
    redacted = joined.withColumn("redacted", redacted_text).select(
        document.alias("document")
    )
    return docs.where(~_may_contain_secret(rules)).union(redacted.select("document.*"))


def _may_contain_secret(rules: Sequence[Rule]) -> Column:
    """Build a single-pass RE2 prefilter for whether `text` may have a finding; false for null."""
    prefilter_pattern = "|".join(
        f"(?:{r.pattern})" for r in rules if r.strong or r.role == SECRET
    )

    def matches(texts: pa.Array) -> pa.Array:
        return pc.match_substring_regex(texts, prefilter_pattern).fill_null(False)

    return F.arrow_udf(matches, "boolean")("text")


def _compute_findings(texts: DataFrame, rules: Sequence[Rule], reach: int) -> DataFrame:
    """Return a scratch table of `findings` per `key`, omitting texts without findings."""
    schema = ", ".join(
        [f"key {KEY_TYPE}", *(f"{name} bigint" for name in _CANDIDATE_FIELDS)]
    )
    matched = texts.mapInArrow(partial(_match_rules, tuple(rules)), schema)
    rule_columns = {
        name: F.lit([getattr(rule, name) for rule in rules])[F.col("rule")]
        for name in ("kind", "role", "strong")
    }
    # Duplicate rows share a key, so deduplicate them before they can skew the join.
    candidates = write_scratch_table(matched.distinct()).withColumns(rule_columns)
    finding = F.struct(
        "start", "rule", "end", *rule_columns, "linked", *_MATCH_SPAN_FIELDS
    )
    sorted_findings = F.array_sort(F.collect_list(finding))
    reported = _link_nearby_candidates(candidates, reach).where("strong OR linked")
    return write_scratch_table(
        reported.groupBy("key").agg(sorted_findings.alias("findings"))
    )


def _link_nearby_candidates(candidates: DataFrame, reach: int) -> DataFrame:
    """Add a `linked` flag: whether a complementary part in the same scope is within `reach`.

    Scopes are split into bins no wider than `reach`. A bin cannot extend past both ends of a
    candidate's search window, so its min and max offsets suffice, which avoids a pairwise join.
    """

    def explode_bins(start: Column, end: Column) -> Column:
        return F.explode(
            F.sequence(F.floor(start / max(reach, 1)), F.floor(end / max(reach, 1)))
        )

    start = F.col("start")
    end = F.col("end")
    is_secret = F.col("role") == SECRET
    join_keys = ["key", "scope", "cell", "secret"]
    binned = candidates.withColumn("cell", explode_bins(start, end)).withColumn(
        "secret", is_secret
    )
    bin_bounds = binned.groupBy(*join_keys).agg(
        F.min(start).alias("first"), F.max(end).alias("last")
    )
    probes = candidates.withColumn("cell", explode_bins(start - reach, end + reach))
    joined = probes.withColumn("secret", ~is_secret).join(bin_bounds, join_keys, "left")
    in_range = (F.col("first") <= end + reach) & (F.col("last") >= start - reach)
    return joined.groupBy(*candidates.columns).agg(
        (F.count_if(in_range) > 0).alias("linked")
    )


def _match_rules(
    rules: Sequence[Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield candidate spans, extracting offsets only from texts that pass a fast RE2 check."""
    for batch in split_batches(batches, 8 * 2**20):
        texts = batch["text"]
        match_mask = np.array(
            [pc.match_substring_regex(texts, rule.pattern) for rule in rules]
        )
        candidates = [
            (row, *candidate)
            for row in np.flatnonzero(match_mask.any(axis=0))
            for candidate in _find_candidates(
                texts[row].as_py(), rules, np.flatnonzero(match_mask[:, row])
            )
        ]
        result = pa.RecordBatch.from_struct_array(
            pa.array(candidates, _CANDIDATE_ARROW_TYPE)
        )
        yield result.set_column(0, "key", batch["key"].take(result["row"]))


def _find_candidates(
    text: str, rules: Sequence[Rule], rule_indices: np.ndarray
) -> Iterator[tuple[int, ...]]:
    paragraph_breaks = [
        separator.end() for separator in _PARAGRAPH_BREAK.finditer(text)
    ]
    masks = {role: np.zeros(len(text), bool) for role in (IDENTIFIER, SECRET, ENDPOINT)}
    for rule_index in rule_indices:
        rule = rules[rule_index]
        role_mask, other_masks = masks[rule.role], [
            masks[role] for role in masks if role != rule.role
        ]
        for match in re.finditer(rule.pattern, text, re.ASCII):
            start, end = match.span(match.lastindex or 0)
            if (
                end - start < rule.min_length
                or _entropy(text[start:end]) < rule.min_entropy
            ):
                continue
            already_matched = role_mask[start:end].all() or any(
                mask[start:end].any() for mask in other_masks
            )
            if rule.strong or not already_matched:
                role_mask[start:end] = True
                yield rule_index, bisect(
                    paragraph_breaks, start
                ), start, end, *match.span()


def _entropy(value: str) -> float:
    probabilities = [count / len(value) for count in Counter(value).values()]
    return -sum(p * math.log2(p) for p in probabilities)
