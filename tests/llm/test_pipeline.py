"""Tests for the corpus pipeline stages, query SQL equivalence, physical plans and the CLI."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from tests.llm.support import (
    make_document,
    create_documents_df,
    edge_case_documents,
    records,
    read_table_rows,
    token_ids,
)
from tests.support import assert_same_rows, run_sql
from txrisk.llm import queries, recipe
from txrisk.llm.__main__ import main
from txrisk.llm.jaccard import deduplicate_by_group
from txrisk.sources.scratch import materialize
from txrisk.specs import load_sql_spec


def run_stages(spark, rows: list[dict], data_dir: str) -> dict[str, list[dict]]:
    docs = create_documents_df(spark, rows)
    results = {}
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, data_dir))
        results[name] = records(docs)
    return results


def test_pipeline_end_to_end_with_edge_case_rows(spark, data_dir):
    rows = read_table_rows(data_dir)
    labels = read_table_rows(data_dir, "labels")
    high_quality_ids = {row["doc_id"] for row in labels if row["quality"] == 1}
    original = next(
        row
        for row in rows
        if row["doc_id"] in high_quality_ids and row["n_chars"] > 3000
    )
    reversed_text = " ".join(reversed(original["text"].split()))
    injected_rows = [
        make_document(-1, "cheap " * 300),
        make_document(5001, original["text"]),
        make_document(5002, original["text"] + " And more."),
        # This password is fake test data.
        make_document(5003, f"{reversed_text} password = not-a-real-one and so on."),
    ]
    results = run_stages(spark, rows + injected_rows + edge_case_documents(), data_dir)
    ids = {
        name: Counter(row["doc_id"] for row in output)
        for name, output in results.items()
    }

    assert -1 not in ids["quality_classifier"]
    assert len(high_quality_ids - set(ids["quality_classifier"])) <= 0.01 * len(
        high_quality_ids
    )
    assert {5001, 5002} <= set(ids["quality_classifier"] - ids["near_duplicates"])
    assert ids["secret_scan"] == ids["near_duplicates"]
    redacted = next(row for row in results["secret_scan"] if row["doc_id"] == 5003)
    assert redacted["text"].endswith("password = [REDACTED] and so on.")
    assert redacted["n_chars"] == len(redacted["text"])
    decisions = records(
        recipe.source_mix(
            create_documents_df(spark, results["secret_scan"])
        ).decisions()
    )
    expected_copies = Counter(
        row["doc_id"] for row in decisions for _ in range(row["copies"])
    )
    assert ids["source_mix"] == expected_copies != ids["secret_scan"]
    total_tokens = sum(len(token_ids(row["text"])) + 1 for row in results["source_mix"])
    assert sum(row["length"] for row in results["packing"]) == total_tokens


def test_deduplicates_groups_without_broadcast_join(spark, as_if_large):
    members = [
        (1, 1),
        (2, 1),
        (3, 3),
        (3, 3),
        (4, 4),
        (5, 3),
        (5, 3),
        (None, None),
        (None, None),
    ]
    docs = create_documents_df(
        spark, [make_document(doc_id, "text") for doc_id, _ in members]
    )
    groups_df = spark.createDataFrame(members, "doc_id bigint, component_id bigint")
    deduplicated_df = deduplicate_by_group(docs, groups_df)
    assert deduplicated_df.dtypes == docs.dtypes
    assert Counter(row["doc_id"] for row in records(deduplicated_df)) == {
        1: 1,
        3: 1,
        4: 1,
        None: 2,
    }


def test_empty_input_returns_no_rows_at_any_stage(spark, data_dir):
    assert not any(run_stages(spark, [], data_dir).values())


@pytest.mark.parametrize("query", [queries.near_duplicates, queries.nearest_vectors])
def test_query_matches_sql_spec(spark, data_dir, query):
    assert_same_rows(query(spark, data_dir), run_sql(load_sql_spec(query), data_dir))


@pytest.mark.parametrize(
    "query", [queries.source_mix, queries.rule_verdicts, queries.document_shards]
)
def test_dataframe_only_operators_use_no_python_udfs(
    spark, data_root, monkeypatch, capsys, query
):
    write_parquet = DataFrameWriter.parquet

    def explain_and_write(writer: DataFrameWriter, path: str) -> None:
        writer._df.explain()
        write_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    materialize(query(spark, str(data_root / "sf0.001")))
    plans = capsys.readouterr().out
    assert "Scan parquet" in plans
    assert not re.search("Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans)


def test_cli_writes_query_output(spark, data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    output_dir = str(tmp_path / "secrets")
    main(["secret_spans", "--data", data_dir, "--output", output_dir], spark)
    assert spark.read.parquet(output_dir).count() == len(read_table_rows(data_dir))
