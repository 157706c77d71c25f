"""Tests for the rule metrics and for host classification by smoothed failure rate."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tests.llm.support import (
    make_document,
    create_documents_df,
    edge_case_documents,
    random_text,
    records,
    split_words,
)
from txrisk.llm.host_rules import apply_host_rules, url_host

COUNT_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)


def expected_counts(row: dict) -> tuple:
    text = row["text"] or ""
    words = split_words(row["text"])
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return (
        row["doc_id"],
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    )


def test_counts_match_reference_implementation(spark):
    rng = random.Random(1)
    parts = ["a", "b", "ab", "#", "\U0001f600", " ", " ", "\n", "\r\n", "\xa0"]
    texts = ["a a a", "a a a a", "a b c a b c", "ab c d a bc d", "x\nx\n \n \nx \nx"]
    texts += ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(200)]
    rows = edge_case_documents() + [
        make_document(n, text) for n, text in enumerate(texts)
    ]
    results = records(
        apply_host_rules(create_documents_df(spark, rows), F.col("source"))
    )
    actual = Counter(
        tuple(row[name] for name in (*COUNT_COLUMNS, "base_failed")) for row in results
    )
    assert actual == Counter(map(expected_counts, rows))
    assert not any(row["kept"] and row["base_failed"] for row in results)


def test_host_verdict_determines_whether_borderline_documents_are_kept(
    spark, either_size
):
    texts = {
        "clean": random_text(1, 80),
        "short": "too short",
        "table": random_text(2, 80).replace(" ", " | "),
    }
    hosts = {
        "library": {"clean": 200, "table": 1, "short": 1},
        "forum": {"clean": 80, "table": 10, "short": 10},
        "farm": {"clean": 10, "short": 190},
        "unlucky": {"clean": 1, "short": 2},
        None: {"clean": 1, "short": 50},
        **{f"blog{n}": {"clean": 18, "short": 2} for n in range(40)},
    }
    pages = [
        (host, kind)
        for host, kinds in hosts.items()
        for kind in Counter(kinds).elements()
    ]
    rows = [make_document(n, texts[kind], host) for n, (host, kind) in enumerate(pages)]
    results = records(
        apply_host_rules(create_documents_df(spark, rows), F.col("source"))
    )
    verdicts = {row["host"]: row["host_verdict"] for row in results}
    assert [verdicts[host] for host in list(hosts)[:5]] == [
        "trusted",
        "ordinary",
        "blocked",
        "ordinary",
        "ordinary",
    ]
    kept_pages = {pages[row["doc_id"]] for row in results if row["kept"]}
    assert kept_pages == {(host, "clean") for host in hosts if host != "farm"} | {
        ("library", "table")
    }


def test_url_host_extracts_normalized_host(spark):
    urls = [
        "https://WWW.Example.org/a?b",
        "http://m.example.org:80/#top",
        "no url",
        None,
    ]
    hosts_df = spark.createDataFrame(zip(urls), "url string").select(url_host("url"))
    assert [row[0] for row in hosts_df.collect()] == [
        "example.org",
        "example.org",
        None,
        None,
    ]


def test_empty_input_returns_no_verdicts(spark):
    assert apply_host_rules(create_documents_df(spark, []), F.col("source")).isEmpty()
