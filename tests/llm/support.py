"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
import re
from functools import cache

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.support import frame
from txrisk.llm.corpus import TABLE_SCHEMAS, WORD_PATTERN
from txrisk.llm.tokens import DEFAULT_VOCABULARY

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row size rank score blob spans draw host words shard length _lane component".split()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def random_text(seed: int, n_words: int, alphabet: str = "aeioulnrst") -> str:
    """Generate sentences of random words. Texts from different seeds share no word 5-grams."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    ]
    return " ".join(
        w + "." * (i % 9 == 8 or i == n_words - 1) for i, w in enumerate(words)
    )


def make_document(doc_id, text, source="web", lang="en") -> dict:
    length = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": length,
    }


def edge_case_documents() -> list[dict]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate rows/ids."""
    return [
        make_document(9001, None),
        make_document(9002, ""),
        make_document(9003, " \t\r\n\x0b\x0c "),
        make_document(9004, random_text(9004, 60), source=None, lang=None),
        make_document(9005, random_text(9005, 400_000)),
        make_document(9006, "x" * 20_000),
        make_document(9007, "naïve\u00a0 Ünïcode \U0001f600 漢字\u3000 \n\nend's "),
        make_document(9008, random_text(9008, 70)),
        make_document(9008, random_text(9008, 70)),
        make_document(9009, random_text(9009, 80)),
        make_document(9009, random_text(9010, 90)),
        make_document(None, random_text(9011, 60)),
        make_document(None, None, None, None),
    ]


def create_corpus_df(spark, table_name: str, rows: list[dict]) -> DataFrame:
    """Create a three-partition corpus DataFrame with extra columns to expose name collisions."""
    rows = frame(spark, rows, StructType.fromDDL(TABLE_SCHEMAS[table_name])).coalesce(3)
    return rows.withColumns({column: F.lit("extra") for column in CONFLICTING_COLUMNS})


def create_documents_df(spark, rows: list[dict]) -> DataFrame:
    return create_corpus_df(spark, "documents", rows)


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def read_table_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


@cache
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@cache
def token_ids(text: str | None) -> list[int]:
    return tokenizer().encode(text or "", add_special_tokens=False).ids
