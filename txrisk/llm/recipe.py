"""Production settings for the corpus jobs, shared by the queries and the pipeline stages."""

from pyspark.sql import Column, DataFrame

from txrisk.llm.corpus import fold
from txrisk.llm.jaccard import find_near_duplicate_groups
from txrisk.llm.mixing import MixPlan, cyclic_weights, plan_mix
from txrisk.llm.packing import pack_documents
from txrisk.llm.quality_model import QualityModel, fit_quality_model
from txrisk.llm.secret_scan import BlobLedger, Findings
from txrisk.llm.shingle_index import index_shingles
from txrisk.llm.signatures import PrefixScheme
from txrisk.llm.tokens import Vocabulary
from txrisk.operators.lookups import Lookup
from txrisk.sources.scratch import intermediate_folder

SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5
MAX_EPOCHS = 2

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

SEQUENCE_TOKENS = 2048
SEPARATOR_ID = 0

QUANTIZATION_SCALE = 64
QUERY_STRIDE = 20
NUM_NEIGHBOURS = 20

NUM_SHARDS = 16


def is_language_holdout() -> Column:
    return fold(5) == 0


def is_quality_holdout() -> Column:
    return fold(3) == 1


def train_quality_model(docs: DataFrame, labels_df: DataFrame) -> QualityModel:
    """Train on the labelled documents outside the holdout set. Conflicting labels resolve to 0."""
    train_labels_df = labels_df.filter(~is_quality_holdout()).filter(
        "quality IN (0, 1)"
    )
    doc_labels_df = (
        train_labels_df.groupBy("doc_id").min("quality").toDF("doc_id", "label")
    )
    texts_df = docs.select("doc_id", "text")
    return fit_quality_model(
        Lookup.store(doc_labels_df, ["doc_id"]).sparse_join(texts_df, "inner")
    )


def find_duplicate_groups(docs: DataFrame) -> DataFrame:
    scheme = PrefixScheme(SIMILARITY_PERCENT)
    return find_near_duplicate_groups(index_shingles(docs, SHINGLE_WORDS, scheme))


def find_secrets(docs: DataFrame, ledger_dir: str | None = None) -> Findings:
    """Scan for secrets using the ledger in ``ledger_dir``, or a new ledger if none is given."""
    spark = docs.sparkSession
    return BlobLedger(spark, ledger_dir or intermediate_folder(spark, "ledger")).scan(
        docs
    )


def source_mix(docs: DataFrame) -> MixPlan:
    return plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS), [MIX_BUDGET], MAX_EPOCHS)


def pack_corpus(docs: DataFrame, with_ids: bool = False) -> DataFrame:
    vocabulary = Vocabulary.load(docs.sparkSession)
    return pack_documents(docs, vocabulary, SEQUENCE_TOKENS, SEPARATOR_ID, with_ids)
