"""All credentials, hosts and addresses in this file are fake test data."""

import hashlib
import random
import re

from starloom.llm.credentials import REDACTED, find_secrets, redact_secrets
from starloom.llm.queries import secret_scan
from tests.llm.corpus import sort_rows, documents, make_edge_case_rows, prose

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
HIGH_ENTROPY_SECRET = "MadeUp/0123456789+ForTESTSxyzQWJKLVBNcgh"
HEX_SECRET = "0123456789abcdef" * 2

STRONG_PATTERNS = [
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)""",
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]+)", 24),
]


def reference_strong_spans(text: str | None) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, pattern, min_length) in enumerate(STRONG_PATTERNS)
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def findings(spark, texts, **options) -> list[list[tuple[str, str]]]:
    findings_df = find_secrets(
        documents(spark, list(enumerate(texts))), **options
    ).sort("doc_id")
    return [
        [
            (finding.kind, texts[row.doc_id][finding.start : finding.end])
            for finding in row.findings
        ]
        for row in findings_df.collect()
    ]


def test_strong_findings_match_reference_regex_search(spark, sample, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "PassWord",
        "api_key",
        "ſecret",
        "=",
        ":",
        " ",
        '"',
        "'",
        "abc",
        "é😀",
        "\n",
    ]
    fragments += [
        "token=",
        "AKIA",
        FAKE_ACCESS_KEY,
        HEX_SECRET,
        HEX_SECRET[:23],
        "user=me",
        "10.0.0.1",
    ]
    rows = [(2000 + n, "".join(rng.choices(fragments, k=25))) for n in range(400)]
    rows += [(doc.doc_id, doc.text) for doc in sample] + make_edge_case_rows()
    rows += [(1900, "token=token: abcdefg"), *[(None, FAKE_ACCESS_KEY)] * 2]
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(doc_id, text):
        spans = reference_strong_spans(text)
        counts = (
            sum(span.startswith(kind) for span in spans) for kind, *_ in STRONG_PATTERNS
        )
        return doc_id, *counts, hashlib.sha256(",".join(spans).encode()).hexdigest()

    actual = secret_scan(spark, str(tmp_path)).collect()
    assert sort_rows(row[:5] for row in actual) == sort_rows(
        build_expected_row(*row) for row in rows
    )
    for row in actual:
        strong_spans = re.findall(r"\b(?:assign|access|hex):\d+:\d+", row.spans)
        assert (
            hashlib.sha256(",".join(strong_spans).encode()).hexdigest()
            == row.base_sha256
        )


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    texts = [
        'é😀 Token = "abcdef"',
        f"{HEX_SECRET}api_key={HEX_SECRET}",
        "user=anna password=hunter22",
    ]
    documents(spark, list(enumerate(texts))).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    base_spans = ["assign:3:18", "hex:0:33,assign:32:72,hex:40:72", "assign:10:27"]
    actual = secret_scan(spark, str(tmp_path)).sort("doc_id").collect()
    assert [row.spans for row in actual] == [
        *base_spans[:2],
        f"user:5:9,{base_spans[2]}",
    ]
    digests = [hashlib.sha256(spans.encode()).hexdigest() for spans in base_spans]
    assert [row.base_sha256 for row in actual] == digests


def test_weak_findings_require_complementary_match(spark):
    unpaired = [
        HIGH_ENTROPY_SECRET,
        "user=anna at https://db.example.test and 192.0.2.7",
        f"{HIGH_ENTROPY_SECRET} pwd=abcd",
    ]
    paired = [
        f"{FAKE_ACCESS_KEY} {HIGH_ENTROPY_SECRET}",
        "pg://anna:s3cr@db.example.test:5432/x",
        f"host: h1 {HEX_SECRET}",
    ]
    assert findings(spark, unpaired + paired) == [
        *[[]] * 3,
        [("access", FAKE_ACCESS_KEY), ("random", HIGH_ENTROPY_SECRET)],
        [
            ("url_user", "anna"),
            ("url_password", "s3cr"),
            ("url_host", "db.example.test:5432"),
        ],
        [("host", "h1"), ("hex", HEX_SECRET)],
    ]


def test_linked_findings_match_pairwise_reference(spark, as_if_large):
    rng, max_gap = random.Random(1), 25
    fragments = [
        "user=anna ",
        "pwd=abcd ",
        "\n\n",
        "\n",
        *("~" * n for n in range(1, 30, 3)),
    ]
    texts = ["".join(rng.choices(fragments, k=40)) for _ in range(60)]

    def find_linked_starts(text):
        candidates = [
            (match[0], *match.span()) for match in re.finditer("anna|abcd", text)
        ]
        return [
            start
            for value, start, end in candidates
            if any(
                other_value != value and len(gap) <= max_gap and "\n\n" not in gap
                for other_value, other_start, other_end in candidates
                for gap in [text[min(end, other_end) : max(start, other_start)]]
            )
        ]

    findings_df = find_secrets(
        documents(spark, list(enumerate(texts))), reach=max_gap
    ).sort("doc_id")
    starts = [row.start for row in findings_df.select("findings.start").collect()]
    assert starts == [find_linked_starts(text) for text in texts]


def test_redaction_removes_all_secrets_and_preserves_other_data(spark):
    long_text = prose(1, 150_000)
    redactions = {
        f'é token = "{HEX_SECRET}" and {FAKE_ACCESS_KEY}.': f'é token = "{REDACTED}" and {REDACTED}.',
        f"{long_text} login: anna password=hunter22": f"{long_text} login: {REDACTED} password={REDACTED}",
        HEX_SECRET: REDACTED,
        "a" * 700: REDACTED,
    }
    schema = "doc_id bigint, text string, n_chars int"
    rows = [(*row, -1) for row in make_edge_case_rows() if row[1] not in redactions]
    input_df = documents(
        spark, rows + [(7, text, -1) for text in [*redactions] * 2], schema
    )
    expected_df = documents(
        spark,
        rows + [(7, text, len(text)) for text in [*redactions.values()] * 2],
        schema,
    )
    redacted_df = redact_secrets(input_df)
    assert redacted_df.dtypes == input_df.dtypes and sort_rows(
        redacted_df
    ) == sort_rows(expected_df)
    assert find_secrets(expected_df).where("size(findings) > 0").isEmpty()


def test_fully_redacts_linked_secrets_and_keeps_unpaired_candidates(spark):
    header, footer = (
        f"-----{marker} RSA PRIVATE KEY-----" for marker in ("BEGIN", "END")
    )
    cases = [
        ("user={} password={}", "anna", "P@ssw0rd!x"),
        ("user={} password={}", "anna", "hunter22!tail$"),
        ('login: {} password: "{}" now', "bob", "made up; isn't it"),
        ("Server={};Pwd={};Database=x", "h1", "p@s$"),
        ("pg://{}:{}@{}/x", "anna", f"{HEX_SECRET}-tail", "db.example.test"),
        (
            "https://{}/v1 Authorization: Bearer {}",
            "api.example.test",
            "madeup_Token-0123456789.x",
        ),
        (
            "{}\n{}\n" + footer,
            header,
            "\n".join([HIGH_ENTROPY_SECRET] * 20 + ["MadeUp=="]),
        ),
    ]
    benign_texts = [
        f"A key file starts with {header} and ends with {footer}.",
        "Bearer madeup_Token-0123456789.x",
        f"https://api.example.test Authorization: Bearer {'x' * 30}",
        f"https://files.example.test/{HIGH_ENTROPY_SECRET}",
    ]
    texts = [template.format(*values) for template, *values in cases] + benign_texts
    expected = [
        template.replace("{}", REDACTED) for template, *_ in cases
    ] + benign_texts
    redacted_df = redact_secrets(documents(spark, list(enumerate(texts))))
    assert [row.text for row in redacted_df.sort("doc_id").collect()] == expected


def test_empty_tables(spark):
    assert findings(spark, []) == []
    assert redact_secrets(documents(spark, [])).isEmpty()
