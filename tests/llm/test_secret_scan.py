"""Tests for secret scanning. All credentials in this module are fake."""

import hashlib
import random
import re
from collections import Counter

from meterline.llm import queries
from meterline.llm.secret_scan import find_secrets
from tests.llm.support import (
    collect_row_counts,
    write_data_dir,
    create_documents_df,
    read_table_rows,
    generate_duplicate_corpus,
)

FAKE_ACCESS_KEY_ID = "AKIA" + "EXAMPLE0" * 2
FAKE_SECRET_KEY = "MadeUpKeyForTesting/" * 2
HIGH_CONFIDENCE_RULES = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    ("hex", r"[0-9a-f]+", 0, 24),
]


def brute_force_scan(doc_id, text):
    findings = sorted(
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(
            HIGH_CONFIDENCE_RULES
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    counts = [
        sum(rule_index == kind for _, rule_index, _ in findings) for kind in range(3)
    ]
    return (
        doc_id,
        *counts,
        hashlib.sha256(",".join(span for *_, span in findings).encode()).hexdigest(),
    )


def test_high_confidence_findings_match_reference_regexes(spark, medium_data, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "paſſword",
        "passwd",
        "ab12" * 3,
        "user",
        "AKIA",
        FAKE_ACCESS_KEY_ID,
        *':= "\n\n🚕é',
    ]
    rng = random.Random(0)
    rows = read_table_rows(medium_data) + generate_duplicate_corpus()
    rows += [(2000 + n, "".join(rng.choices(fragments, k=60))) for n in range(300)]
    rows += [
        rows[-1],
        (None, f"token={FAKE_ACCESS_KEY_ID}"),
        (3000, "token:token: abcdefg"),
    ]
    rows.append((3000, f"🚕 secret={'0f' * 12} " * 5000))
    result = queries.secret_scan(spark, write_data_dir(tmp_path, rows))
    assert collect_row_counts(result.drop("spans")) == Counter(
        brute_force_scan(*row) for row in rows
    )
    for row in result.collect():
        high_confidence_spans = [
            span
            for span in row.spans.split(",")
            if span.startswith(("assign", "access", "hex"))
        ]
        assert (
            hashlib.sha256(",".join(high_confidence_spans).encode()).hexdigest()
            == row.base_sha256
        )


def test_assignment_span_starts_at_key_name(spark, tmp_path):
    rows = [
        (1, f'🚕 Token = "{"0f" * 12}"'),
        (2, "user=ann secret:madeup1"),
        (3, "token=short"),
    ]
    result = queries.secret_scan(spark, write_data_dir(tmp_path, rows))
    expected = {1: "assign:2:35,hex:11:35", 2: "account:5:8,assign:9:23", 3: ""}
    assert dict(result.select("doc_id", "spans").collect()) == expected


def test_low_confidence_matches_require_nearby_complement_in_same_scope(spark):
    cases = {
        "user=ann": [],
        "pwd=abc": [],
        FAKE_SECRET_KEY: [],
        "user=ann host=db.example": [],
        "pwd=abc pass=def": [],
        "user=ann\npwd=abc": [("account", "ann"), ("passphrase", "abc")],
        "user=ann\n\npwd=abc": [],
        "user=ann\n[other]\npwd=abc": [],
        f"user=ann{' ' * 252}pwd=abc": [("account", "ann"), ("passphrase", "abc")],
        f"user=ann{' ' * 253}pwd=abc": [],
        f"🚕 {FAKE_ACCESS_KEY_ID} {FAKE_SECRET_KEY}": [
            ("access", FAKE_ACCESS_KEY_ID),
            ("base64", FAKE_SECRET_KEY),
        ],
        "host: db.example:5432, password: madeup1": [
            ("host", "db.example:5432"),
            ("assign", "madeup1"),
        ],
        "see postgres://ann:abc@db.example/trips": [
            ("url_password", "abc"),
            ("url_host", "db.example"),
        ],
        "see https://www.example.com/trips": [],
    }
    actual = find_secrets(create_documents_df(spark, list(enumerate(cases)))).collect()
    assert {
        row.text: [
            (secret.kind, row.text[secret.start : secret.end]) for secret in row.secrets
        ]
        for row in actual
    } == cases
