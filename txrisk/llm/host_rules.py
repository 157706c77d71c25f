"""Host-aware document quality rules, implemented with DataFrame operations only.

Rule failures are counted per host. Each host's failure rate is shrunk towards the mean across
hosts using a beta prior fitted to the corpus, so a few bad pages do not block a small host. The
smoothed rate classifies a host as ``blocked``, ``ordinary`` or ``trusted``, which determines how
borderline documents are handled:

* Documents that are too short or mostly repetition (``base_failed``) are always dropped.
* Documents with many symbols or duplicate lines are kept only on trusted hosts, where they are
  more likely to be tables or listings than spam.
* Documents that pass every rule are kept unless their host is blocked.

Null text has no words and therefore fails. Rows with a null host are not grouped together and are
treated as ordinary. Duplicate rows are counted and evaluated individually. Other columns are not
read, and empty input produces an empty result.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.llm.corpus import WORD_PATTERN, sanitized_text
from txrisk.operators.lookups import lookup_join
from txrisk.sources.scratch import materialize

SYMBOL_PATTERN = r"[#*$%&|<>]+"

# Cap on the prior's effective sample size in documents, even when host rates barely vary.
_MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class RuleThresholds:
    """Thresholds for document quality rules and host classification."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_100_words: int = 25
    max_dup_line_percent: int = 50
    trusted_below: float = 0.05
    blocked_above: float = 0.5


def url_host(url: Column | str) -> Column:
    """Extract a URL's lowercase host without a leading ``www.`` or ``m.``; null if it has none."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def apply_host_rules(
    docs: DataFrame, host: Column, thresholds: RuleThresholds = RuleThresholds()
) -> DataFrame:
    """Return text counts, the host verdict and ``kept`` for each row of ``docs`` (doc_id, text)."""
    n_words = F.col("n_words")
    base_failed = (n_words < thresholds.min_words) | (
        100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    )
    is_borderline = (
        100 * F.col("n_symbols") > thresholds.max_symbols_per_100_words * n_words
    ) | (
        100 * F.col("n_dup_lines") > thresholds.max_dup_line_percent * F.col("n_lines")
    )
    text_counts = materialize(_compute_text_counts(docs, host), "text_counts")
    flagged = text_counts.withColumns(
        {"base_failed": base_failed, "doubtful": is_borderline}
    )

    failure_rate = F.col("host_failure_rate")
    verdict = (
        F.when(failure_rate > thresholds.blocked_above, "blocked")
        .when(failure_rate < thresholds.trusted_below, "trusted")
        .otherwise("ordinary")
    )
    host_passed = (verdict == "trusted") | (
        (verdict == "ordinary") & ~F.col("doubtful")
    )
    scored = lookup_join(
        flagged,
        estimate_host_failure_rates(flagged, base_failed | is_borderline),
        ["host"],
    )
    return scored.withColumns(
        {"host_verdict": verdict, "kept": ~F.col("base_failed") & host_passed}
    )


def estimate_host_failure_rates(df: DataFrame, failed: Column) -> DataFrame:
    """Return each ``host`` with its posterior mean ``host_failure_rate``."""
    counts = (F.count("*").alias("n"), F.count_if(failed).alias("failures"))
    host_counts = materialize(
        df.filter("host IS NOT NULL").groupBy("host").agg(*counts), "hosts"
    )
    mean, strength = _fit_beta_prior(host_counts)
    posterior_mean = (F.col("failures") + mean * strength) / (F.col("n") + strength)
    return host_counts.select("host", posterior_mean.alias("host_failure_rate"))


def _fit_beta_prior(host_counts: DataFrame) -> tuple[float, float]:
    """Estimate the prior's mean and strength (alpha + beta) by the method of moments.

    Hosts are weighted equally so that one large host cannot dominate the prior. The variance of
    the observed rates is ``mean * (1 - mean) * (noise + (1 - noise) / (strength + 1))``, where
    ``noise`` is the mean of 1/n.
    """
    rate = F.col("failures") / F.col("n")
    mean, variance, noise = host_counts.agg(
        F.avg(rate), F.var_samp(rate), F.avg(1 / F.col("n"))
    ).first()
    if not variance or noise == 1:
        return mean or 0.0, _MAX_PRIOR_STRENGTH
    overdispersion = (variance / (mean * (1 - mean)) - noise) / (1 - noise)
    return mean, max(1 / max(overdispersion, 1 / (_MAX_PRIOR_STRENGTH + 1)) - 1, 1.0)


def _compute_text_counts(docs: DataFrame, host: Column) -> DataFrame:
    """Compute text statistics within each document's row to avoid shuffling words."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    token_cols = {
        "words": F.regexp_extract_all(text, F.lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.length(text)
        - F.length(F.regexp_replace(text, SYMBOL_PATTERN, "")),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_trigram_words(F.col("windows")),
    }
    tokenized = docs.select(
        "doc_id", host.alias("host"), sanitized_text().alias("text")
    ).withColumns(token_cols)
    count_cols = (count.cast("bigint").alias(name) for name, count in counts.items())
    return tokenized.withColumn("windows", _sorted_trigrams(words)).select(
        "doc_id", "host", *count_cols
    )


def _sorted_trigrams(words: Column) -> Column:
    """Return each trigram's 64-bit ``hash`` and ``start``, sorted so duplicates are adjacent."""

    def build_trigram(last_word: Column, start: Column) -> Column:
        trigram_hash = F.xxhash64(words[start], words[start + 1], last_word)
        return F.struct(trigram_hash.alias("hash"), start.alias("start"))

    return F.sort_array(F.transform(F.slice(words, 3, F.size(words)), build_trigram))


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    """Count the word positions covered by repeated trigrams. ``trigrams`` must be sorted."""

    def is_repeated(trigram: Column, index: Column) -> Column:
        before = F.get(trigrams, index - 1)
        after = F.get(trigrams, index + 1)
        return (trigram["hash"] == before["hash"]) | (trigram["hash"] == after["hash"])

    starts = F.filter(trigrams, is_repeated)["start"]
    positions = F.flatten(
        F.transform(starts, lambda start: F.array(start, start + 1, start + 2))
    )
    return F.size(F.array_distinct(positions))
