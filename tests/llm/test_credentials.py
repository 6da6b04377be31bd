"""Tests for secret detection against a Python regex reference, weak match linking and redaction."""

import hashlib
import random
import re

from shelfcast.llm import queries
from shelfcast.llm.credentials import find_secrets, redact_secrets
from tests.helpers import get_final_plan, values
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, with_conflicting_columns

# All credentials in this module are fake test values.
ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
HEX_TOKEN = "0123456789abcdef" * 2
RANDOM_TOKEN = "aB3" * 10

STRONG_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 16),
    "hex": ("([0-9a-f]+)", 32),
}

# Maps each input text to its expected (kind, matched text) findings.
CREDENTIAL_LINK_CASES = {
    "user=ann": [],
    "pwd=tiger and password: short": [],
    f"see {RANDOM_TOKEN} for more": [],
    "user=ann host=db.example.test": [],
    f"https://example.test/{RANDOM_TOKEN}": [],
    "user=ann pwd=tiger": [("identifier", "user=ann"), ("secret", "pwd=tiger")],
    "𓀀 Password: short\nHost: db.example.test:5432": [
        ("secret", "Password: short"),
        ("endpoint", "Host: db.example.test:5432"),
    ],
    f"{RANDOM_TOKEN} goes with {ACCESS_KEY_ID}": [
        ("secret", RANDOM_TOKEN),
        ("access", ACCESS_KEY_ID),
    ],
    f"post {HEX_TOKEN} to https://example.test/in": [
        ("hex", HEX_TOKEN),
        ("endpoint", "https://example.test/in"),
    ],
    "sql://ann:tiger@example.test": [
        ("endpoint", "sql://ann:tiger@example.test"),
        ("secret", "ann:tiger"),
    ],
    "user=ann\n \npwd=tiger": [],
    "user=ann\n\nuser=bob\npwd=tiger\n\nuser=eve": [
        ("identifier", "user=bob"),
        ("secret", "pwd=tiger"),
    ],
    f"user=ann{' ' * 200}pwd=tiger{' ' * 201}user=bob": [
        ("identifier", "user=ann"),
        ("secret", "pwd=tiger"),
    ],
}


def find_strong_spans(text):
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(STRONG_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_strong_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    fragments = [
        "token",
        "API_key",
        "Secret",
        "passwd",
        *"==: \"'𓀀é",
        "\n\n",
        "abc",
        "AKIA",
        "12",
    ]
    fragments += [
        ACCESS_KEY_ID,
        ACCESS_KEY_ID[:15],
        HEX_TOKEN,
        HEX_TOKEN[:31],
        "user=ann",
        "to\N{KELVIN SIGN}en",
        "token=1234567",
        "token==",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token=secret:abcdefghij",
        f"é {ACCESS_KEY_ID} token={HEX_TOKEN}\n" * 5000,
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))

    findings_df = queries.secret_findings(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_final_plan(findings_df))
    for row in findings_df.collect():
        expected = find_strong_spans(texts[row.doc_id])
        assert [
            span
            for span in row.spans.split(",")
            if span.startswith(tuple(STRONG_PATTERNS))
        ] == expected
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected) for kind in STRONG_PATTERNS
        )


def test_weak_matches_require_nearby_complementary_match_in_same_paragraph(spark):
    rows = find_secrets(
        with_conflicting_columns(
            documents(
                spark,
                [*CREDENTIAL_LINK_CASES, *CREDENTIAL_LINK_CASES],
                [None] * 2 * len(CREDENTIAL_LINK_CASES),
            )
        )
    ).collect()
    actual = [
        (
            row.text,
            [(span.kind, row.text[span.start : span.end]) for span in row.secrets],
        )
        for row in rows
    ]
    assert actual == [*CREDENTIAL_LINK_CASES.items()] * 2


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    bom = "\N{BYTE ORDER MARK}"
    texts = [
        f'{bom}𓀀 token="{HEX_TOKEN}"{bom} é {ACCESS_KEY_ID}',
        f"{HEX_TOKEN} é" * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    expected = [
        f'{bom}𓀀 [SECRET]"{bom} é [SECRET]',
        "[SECRET] é" * 20_000,
        *EDGE_CASE_TEXTS,
    ]
    assert values(redact_secrets(documents(spark, texts)), "text", "doc_id") == expected
