"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage consumes the output of the previous one. All but the last preserve the input schema,
including any extra columns. Handling of nulls, duplicate rows and empty tables is documented in
each operator's module in ``txrisk.llm``.
"""

from pyspark.sql import DataFrame, SparkSession

from txrisk.llm import recipe
from txrisk.llm.corpus import load
from txrisk.llm.jaccard import deduplicate_by_group
from txrisk.llm.quality_model import filter_accepted
from txrisk.sources.scratch import materialize


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and keep the documents it accepts."""
    return filter_accepted(
        docs, recipe.train_quality_model(docs, load(spark, sf_dir, "labels"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each group of exact and near duplicates."""
    return deduplicate_by_group(docs, recipe.find_duplicate_groups(docs))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected secrets and update ``n_chars`` for the modified texts."""
    return recipe.find_secrets(docs).redact(docs, length_column="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target share of the word count."""
    return recipe.source_mix(docs).take(docs, recipe.MIX_BUDGET)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk, including upsampled copies, a training sequence and offset."""
    return recipe.pack_corpus(docs)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each to shared storage."""
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
