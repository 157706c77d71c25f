"""A Bloom filter of transaction IDs, stored as a DataFrame so it scales beyond one machine.

The filter is blocked (Putze, Sanders and Singler, 2007): all bits for an ID are in one 64-bit word.
It is built with a ``bit_or`` aggregation per word and probed with an equi-join on the word index.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.operators.parsing import parse_payloads

_BITS_SET_PER_ID = 6


def _word_index(word_count: int) -> Column:
    return F.pmod(F.xxhash64("transaction_id"), F.lit(word_count))


def _bit_mask() -> Column:
    """Build the ID's mask within its word, taking each position from six bits of a second hash."""
    second_hash = F.xxhash64("transaction_id", F.lit(1))

    def build_single_bit_mask(index: int) -> Column:
        bit_position = F.shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_position)

    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask),
        map(build_single_bit_mask, range(_BITS_SET_PER_ID)),
    )


def build_id_bloom_filter(transactions: DataFrame, bits_per_id: int = 16) -> DataFrame:
    """Build the filter, one row per word. At 16 bits per ID, the false positive rate is ~0.4%."""
    word_count = max(1, math.ceil(transactions.count() * bits_per_id / 64))
    by_word = transactions.groupBy(_word_index(word_count).alias("word"))
    words = by_word.agg(F.bit_or(_bit_mask()).alias("bits"))
    return words.withColumn("word_count", F.lit(word_count))


def screen_ids(ids: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Probe the Bloom filter with distinct IDs and add a ``maybe_stored`` column.

    False means the ID is definitely absent. True may be a false positive and needs an exact check.
    """
    first_row = bloom_filter.first()
    if first_row is None:
        return ids.withColumn("maybe_stored", F.lit(False))
    probes = ids.withColumns(
        {"word": _word_index(first_row.word_count), "mask": _bit_mask()}
    )
    all_bits_set = F.col("bits").bitwiseAND(F.col("mask")).eqNullSafe(F.col("mask"))
    return probes.join(bloom_filter, "word", "left").select(
        *ids.columns, all_bits_set.alias("maybe_stored")
    )


def screen_payloads(raw: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Return each ID in the raw payloads with its ``copies`` count and ``maybe_stored`` flag."""
    ids = parse_payloads(raw, fields=["transaction_id"]).dropna()
    return screen_ids(
        ids.groupBy("transaction_id").agg(F.count("*").alias("copies")), bloom_filter
    )
