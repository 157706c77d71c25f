"""Tests that shards stay balanced for any link graph and that linked documents are co-located."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.llm.support import (
    make_document,
    create_documents_df,
    edge_case_documents,
    records,
    read_table_rows,
)
from txrisk.llm import queries
from txrisk.llm.sharding import (
    link_by_key,
    compute_move_quotas,
    shard_documents,
    write_shards,
)

LINK_COLUMNS = "doc_id bigint, other_id bigint"


def assert_balanced_and_contiguous(rows: list[dict], n_shards: int) -> None:
    slots = [
        sorted(row["slot"] for row in rows if row["shard"] == n)
        for n in range(n_shards)
    ]
    sizes = list(map(len, slots))
    assert sum(sizes) == len(rows) and max(sizes) - min(sizes) <= 1
    assert slots == [list(range(size)) for size in sizes]


def test_move_quotas_allow_swaps_then_use_spare_capacity():
    requests = {(0, 1): 5, (1, 0): 3, (2, 1): 4, (0, 2): 1}
    assert compute_move_quotas(requests, [0, 3, 0]) == {
        (0, 1): 5,
        (1, 0): 3,
        (2, 1): 1,
        (0, 2): 0,
    }


def test_duplicate_corpus_texts_share_a_shard(spark, data_dir):
    texts = {row["doc_id"]: row["text"].encode() for row in read_table_rows(data_dir)}
    rows = records(queries.document_shards(spark, data_dir))
    shards_by_text = defaultdict(set)
    assert_balanced_and_contiguous(rows, 16)
    for row in rows:
        text = texts.pop(row["doc_id"])
        assert (row["size"], row["text_crc32"]) == (len(text) + 1, zlib.crc32(text))
        shards_by_text[text].add(row["shard"])
    assert not texts and all(len(shards) == 1 for shards in shards_by_text.values())


def test_detects_communities_when_every_document_is_linked(spark):
    rng = random.Random(4)
    links = [(n, rng.randrange(n % 2, 200, 2)) for n in range(200) for _ in range(8)]
    docs = create_documents_df(spark, [make_document(n, "text") for n in range(200)])
    rows = records(shard_documents(docs, spark.createDataFrame(links, LINK_COLUMNS), 2))
    assert_balanced_and_contiguous(rows, 2)
    shard_by_doc = {row["doc_id"]: row["shard"] for row in rows}
    assert np.mean([shard_by_doc[a] != shard_by_doc[b] for a, b in links]) < 0.1


def test_oversized_group_fills_one_shard_and_overflows(spark, as_if_large):
    docs = create_documents_df(
        spark, [make_document(n, "hot" if n % 3 == 0 else str(n)) for n in range(603)]
    )
    rows = records(shard_documents(docs, link_by_key(docs, "text"), 6))
    assert_balanced_and_contiguous(rows, 6)
    assert (
        max(Counter(row["shard"] for row in rows if row["text"] == "hot").values())
        >= 100
    )


def test_writes_shard_files_in_slot_order(spark, tmp_path):
    texts = [None, "", *map(str, range(19))]
    docs = create_documents_df(
        spark, [make_document(n, text) for n, text in enumerate(texts)][::-1]
    )
    sharded_df = docs.withColumns(
        {"shard": F.expr("doc_id % 2"), "slot": F.expr("doc_id DIV 2")}
    )
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=4)
    for shard in range(2):
        files = sorted(tmp_path.glob(f"shards/shard={shard}/part=*/*.parquet"))
        expected = texts[shard::2]
        actual = [pq.ParquetFile(file).read()["text"].to_pylist() for file in files]
        assert actual == [expected[:4], expected[4:8], expected[8:]]

    write_shards(sharded_df.limit(0), str(tmp_path / "empty"))
    assert (tmp_path / "empty").is_dir() and not list(tmp_path.glob("empty/shard=*"))


def test_handles_edge_case_rows_and_links(spark):
    links = [
        (9001, 9002),
        (9002, 9001),
        (9003, 9003),
        (9004, 1),
        (9008, 9005),
        (None, 9006),
    ]
    links = spark.createDataFrame(links, LINK_COLUMNS)
    for input_rows in (edge_case_documents(), []):
        rows = records(
            shard_documents(create_documents_df(spark, input_rows), links, 4).drop(
                "text"
            )
        )
        assert Counter(row["doc_id"] for row in rows) == Counter(
            row["doc_id"] for row in input_rows
        )
        assert_balanced_and_contiguous(rows, 4)
        assert len(
            {row["shard"] for row in rows if row["doc_id"] in (9001, 9002)}
        ) == bool(input_rows)
