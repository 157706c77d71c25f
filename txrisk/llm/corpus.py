"""Corpus table schemas and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.operators.spreading import repartition_small_input
from txrisk.sources.datasets import dataset_path

TABLE_SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "embeddings": "vec_id bigint, embedding array<float>",
}

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its schema, repartitioning small inputs for costly per-row work."""
    return repartition_small_input(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(dataset_path(data_dir, name))
    )


def sanitized_text() -> Column:
    """Return ``text`` with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8("text"), F.lit(""))


def fold(num_folds: int) -> Column:
    """Assign an evaluation fold by hashing ``doc_id``. Rows with a null id go to fold 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(0))


def with_row_struct(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns`` and nest all input columns in a ``row`` struct to avoid name collisions.

    Use ``select("row.*")`` to restore the input columns.
    """
    return docs.select(F.struct("*").alias("row"), *columns)
