"""Tests for secret detection, redaction and incremental scanning with the blob ledger.

All credentials in this file are fake test data.
"""

import hashlib
import re
from collections import Counter
from dataclasses import replace

import pytest

from tests.llm.support import (
    make_document,
    create_documents_df,
    edge_case_documents,
    random_text,
    records,
    read_table_rows,
)
from txrisk.llm import queries
from txrisk.llm.secret_rules import RULES, Rule
from txrisk.llm.secret_scan import MASK, BlobLedger

HEX = "0123456789abcdef" * 2
PEM = f"-----BEGIN RSA PRIVATE KEY-----\n{'Zm9v' * 16}\nZm9v\n-----END RSA PRIVATE KEY-----"

# Maps each input text to its expected (kind, secret) findings, in order.
CASES = {
    'PassWord" : "hunter2!"': [],
    "\U0001f600 API_KEY='abcd.efgh'": [("assign", "abcd.efgh")],
    "token: token: abcdefghi": [],
    "paſſword=abcdefghi": [],
    f"token={HEX}zz and {HEX[1:]}": [("assign", HEX + "zz"), ("hex", HEX)],
    f"AKIA{'Q' * 11} AKIA{'Q' * 12}a{HEX}": [
        ("access", "AKIA" + "Q" * 12),
        ("hex", "a" + HEX),
    ],
    f"key:\n{PEM}\nend": [("private_key", PEM)],
    "db://admin:madeup@host/x http://host:80/a@b": [("url_password", "madeup")],
    f"Authorization: Bearer {'Z' * 24}": [("bearer", "Z" * 24)],
    f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}": [
        ("web_token", f"eyJ{'x' * 9}.eyJ{'y' * 9}.{'z' * 9}")
    ],
    f"use ghp_{'X' * 36} here": [("vendor_token", "ghp_" + "X" * 36)],
    random_text(1, 500_000)
    + " secret=at_the_very_end": [("assign", "at_the_very_end")],
}


@pytest.fixture
def ledger(spark, tmp_path):
    return BlobLedger(spark, str(tmp_path / "ledger"))


def count_blob_rule_pairs(ledger: BlobLedger) -> Counter:
    return Counter(
        (r["blob"], rule) for r in records(ledger.entries()) for rule in r["rules"]
    )


def test_redacts_secrets_and_preserves_edge_case_rows(spark, ledger, either_size):
    texts = list(CASES)
    rows = [
        make_document(n, text) for n, text in enumerate(texts)
    ] + edge_case_documents()
    docs = create_documents_df(spark, rows)
    findings = ledger.scan(docs)
    results = records(findings.by_document())
    assert Counter(row["doc_id"] for row in results) == Counter(
        row["doc_id"] for row in rows
    )
    for row in results:
        text = dict(enumerate(texts)).get(row["doc_id"], "")
        secrets = [
            (span["kind"], text[span["start"] : span["end"]]) for span in row["spans"]
        ]
        assert secrets == CASES.get(text, [])

    def redact_row(row: dict) -> tuple:
        text = row["text"]
        for _, secret in CASES.get(text, []):
            text = text.replace(secret, MASK)
        return tuple(
            make_document(row["doc_id"], text, row["source"], row["lang"]).values()
        )

    redacted_df = findings.redact(docs, "n_chars")
    assert redacted_df.dtypes == docs.dtypes
    assert Counter(tuple(r.values())[:5] for r in records(redacted_df)) == Counter(
        map(redact_row, rows)
    )


def test_scans_only_new_blob_rule_pairs(spark, ledger, either_size):
    leak = "passwd=made-up-1 pin 1234"
    fixed = "passwd removed, pin 1234"
    history = [
        make_document(1, leak),
        make_document(1, leak),
        make_document(2, leak),
        make_document(None, leak),
    ]
    ledger.scan(create_documents_df(spark, history))
    assert count_blob_rule_pairs(ledger).total() == len(RULES)

    history.append(make_document(1, fixed))
    results = records(ledger.scan(create_documents_df(spark, history)).by_document())
    assert sorted(len(row["spans"]) for row in results) == [0, 1, 1, 1, 1]
    assert count_blob_rule_pairs(ledger).total() == 2 * len(RULES)

    updated_rules = [
        replace(RULES[0], min_length=12),
        *RULES[1:],
        Rule("pin", r"pin (\d+)", group=1),
    ]
    results = records(
        ledger.scan(create_documents_df(spark, history), updated_rules).by_document()
    )
    assert [[span["kind"] for span in row["spans"]] for row in results] == [["pin"]] * 5
    assert list(count_blob_rule_pairs(ledger).values()) == [1] * (2 * len(RULES) + 4)


def test_reports_every_path_and_revision_containing_a_secret(spark, ledger):
    # This password is fake test data.
    leak = "passwd=made-up-1"
    history = [(1, "a.cfg", 1, leak), (1, "a.cfg", 2, "removed"), (2, None, 2, leak)]
    versions_df = spark.createDataFrame(
        history, "doc_id long, path string, revision int, text string"
    )
    results = (
        ledger.scan(versions_df, origin=["path", "revision"]).by_document().collect()
    )
    leak_counts = {tuple(row.origin): len(row.spans) for row in results}
    assert leak_counts == {("a.cfg", 1): 1, ("a.cfg", 2): 0, (None, 2): 1}


def test_empty_input_returns_no_findings(spark, ledger):
    findings = ledger.scan(docs := create_documents_df(spark, []))
    assert findings.by_document().collect() == findings.redact(docs).collect() == []


def test_corpus_findings_match_reference_regex_scan(spark, data_dir):
    assign_pattern = r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([\w+/.=-]+)"""
    rules = [
        ("assign", assign_pattern, 8),
        ("access", "(AKIA[A-Z0-9]+)", 16),
        ("hex", "([0-9a-f]+)", 32),
    ]

    def hash_spans(text: str) -> str:
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, pattern, min_length) in enumerate(rules)
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        )
        return hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest()

    results = records(queries.secret_spans(spark, data_dir))
    assert sum(row["n_assign"] for row in results) > 0
    expected = {
        row["doc_id"]: hash_spans(row["text"]) for row in read_table_rows(data_dir)
    }
    assert {row["doc_id"]: row["base_sha256"] for row in results} == expected


def test_reports_full_assignment_but_redacts_only_value(spark, ledger, tmp_path):
    # These credentials are fake test data. In the last case, the hex match overlaps the key name.
    cases = {
        "\U0001f600 API_KEY='abcd.efgh'": (
            "assign:2:20",
            f"\U0001f600 API_KEY='{MASK}'",
        ),
        f"token = {HEX}": ("assign:0:40,hex:8:40", f"token = {MASK}"),
        f"{HEX}apikey:made-up-1": ("hex:0:33,assign:32:48", f"{MASK}pikey:{MASK}"),
    }
    docs = create_documents_df(
        spark, [make_document(n, text) for n, text in enumerate(cases)]
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    results = records(queries.secret_spans(spark, str(tmp_path)).orderBy("doc_id"))
    redacted = records(ledger.scan(docs).redact(docs).orderBy("doc_id"))
    assert [(row["spans"], doc["text"]) for row, doc in zip(results, redacted)] == list(
        cases.values()
    )
    for row in results:
        assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()
