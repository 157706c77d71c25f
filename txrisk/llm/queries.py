"""Queries that run each corpus operator with production settings on a data folder's full tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm import recipe
from txrisk.llm.corpus import load
from txrisk.llm.host_rules import apply_host_rules
from txrisk.llm.language import identify_languages, fit_language_filters
from txrisk.llm.quality_model import score_quality
from txrisk.llm.secret_rules import BASE_RULES
from txrisk.llm.sharding import link_by_key, shard_documents
from txrisk.llm.token_trees import apply_edits, build_trees, counts_before_and_after
from txrisk.llm.tokens import Vocabulary
from txrisk.llm.top_k import exact_top_k, quantize
from txrisk.sources.scratch import materialize


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word count in the training mix, along with its source's target."""
    decisions_df = recipe.source_mix(load(spark, data_dir, "documents")).decisions()
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return decisions_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the holdout set from training."""
    docs = load(spark, data_dir, "documents")
    is_holdout = recipe.is_language_holdout().alias("held_out")
    predictions_df = identify_languages(
        docs, fit_language_filters(docs.filter(~is_holdout))
    )
    return predictions_df.select("doc_id", is_holdout, "lang_pred", "score")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by the group's lowest id."""
    groups_df = recipe.find_duplicate_groups(load(spark, data_dir, "documents"))
    return groups_df.select("doc_id", "n_shingles", "component_id")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality rule metrics and results, using its source as the host."""
    results_df = apply_host_rules(load(spark, data_dir, "documents"), F.col("source"))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    result_cols = (
        "base_failed",
        "kept",
        "doubtful",
        "host",
        "host_failure_rate",
        "host_verdict",
    )
    return results_df.select("doc_id", *count_cols, *result_cols)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, training on non-holdout labels."""
    docs = load(spark, data_dir, "documents")
    scored_df = score_quality(
        docs, recipe.train_quality_model(docs, load(spark, data_dir, "labels"))
    )
    is_holdout = recipe.is_quality_holdout().alias("held_out")
    return scored_df.select("doc_id", is_holdout, "score", "predicted")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every 20th embedding, excluding itself."""
    vectors_df = quantize(
        load(spark, data_dir, "embeddings"), recipe.QUANTIZATION_SCALE
    )
    queries_df = vectors_df.filter(F.col("vec_id") % recipe.QUERY_STRIDE == 0)
    return exact_top_k(queries_df, vectors_df, recipe.NUM_NEIGHBOURS)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count before and after secret redaction."""
    docs = load(spark, data_dir, "documents")
    vocabulary = Vocabulary.load(spark)
    trees_df = materialize(build_trees(docs, vocabulary), "trees")
    redactions_df = recipe.find_secrets(docs).edits()
    return counts_before_and_after(
        trees_df, apply_edits(docs, trees_df, redactions_df, vocabulary)
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as kind:start:end, with counts and a digest for base rules."""
    findings_df = recipe.find_secrets(load(spark, data_dir, "documents")).by_document()
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "report_start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[f] for f in fields))
        )
        return F.array_join(formatted, ",")

    return findings_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return recipe.pack_corpus(load(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing row counts and co-locating equal texts."""
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    metadata_df = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text_bytes).cast("bigint") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
        F.unhex(F.sha2(text_bytes, 256)).alias("digest"),
    )
    docs = materialize(metadata_df, "described")
    sharded_df = shard_documents(
        docs.drop("digest"), link_by_key(docs, "digest"), recipe.NUM_SHARDS
    )
    balance_by = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id", "size", "text_crc32", balance_by, "shard", "slot", grown_shard
    )
