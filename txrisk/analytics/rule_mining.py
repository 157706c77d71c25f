"""Rule mining for minimal payment feature combinations with a high confirmed fraud rate."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from txrisk.functions.numbers import is_finite
from txrisk.functions.times import DAY, HOUR, event_time
from txrisk.operators.lookups import Lookup, lookup_join
from txrisk.operators.reviews import with_verdict
from txrisk.operators.skew import join_on
from txrisk.sources.scratch import materialize

RULE_FEATURES = ("merchant_id", "ip_address", "currency", "utc_hour", "amount_band")
AMOUNT_BANDS = (0, 10, 100, 1000, 10_000)


def mine_rules(
    payments: DataFrame, reviews: DataFrame, min_frauds: int = 5, min_share: float = 0.5
) -> DataFrame:
    """Return qualifying rules with no qualifying proper subset. Null features are wildcards.

    A rule qualifies if it matches at least ``min_frauds`` frauds and they make up at least
    ``min_share`` of its reviewed payments. Merchants and IP addresses with fewer frauds cannot
    appear in a qualifying rule, so they are set to null first. This collapses most payments into
    a few combinations before they are exploded into the 31 feature subsets.
    """
    fraud_count = F.col("fraud_count")
    combinations = _sum_counts(
        _build_labelled_features(payments, reviews).groupBy(*RULE_FEATURES)
    )
    pruned_df = combinations = materialize(combinations, "combinations")
    for feature in ("merchant_id", "ip_address"):
        frauds_per_value = (
            combinations.filter(fraud_count > 0)
            .groupBy(feature)
            .agg(F.sum(fraud_count).alias("n"))
        )
        joined_df = lookup_join(
            pruned_df, frauds_per_value.filter(F.col("n") >= min_frauds), [feature]
        )
        pruned_df = joined_df.withColumn(
            feature, F.when(F.isnotnull("n"), F.col(feature))
        ).drop("n")

    candidate_rules = _sum_counts(
        _explode_feature_subsets(
            _sum_counts(pruned_df.groupBy(*RULE_FEATURES))
        ).groupBy(*RULE_FEATURES)
    )
    meets_thresholds = (fraud_count >= min_frauds) & (
        fraud_count >= min_share * F.col("reviewed_count")
    )
    rules = Lookup.store(candidate_rules.filter(meets_thresholds), RULE_FEATURES)

    subsets = _explode_feature_subsets(
        rules.rows.select(*RULE_FEATURES, F.struct(*RULE_FEATURES).alias("rule"))
    )
    proper_subsets = subsets.filter(F.struct(*RULE_FEATURES) != F.col("rule"))
    redundant_rules = rules.join(proper_subsets, "semi", nulls_match=True).select(
        "rule.*"
    )
    return join_on(rules.rows, redundant_rules, RULE_FEATURES, "anti")


def _build_labelled_features(payments: DataFrame, reviews: DataFrame) -> DataFrame:
    utc_hour = F.floor(F.pmod(F.unix_micros(event_time()), F.lit(DAY)) / HOUR).cast(
        "int"
    )
    bands = (
        F.when(is_finite("amount") & (F.col("amount") >= b), b) for b in AMOUNT_BANDS
    )
    features = payments.withColumns(
        {"utc_hour": utc_hour, "amount_band": F.greatest(*bands)}
    )
    return with_verdict(
        features.select("transaction_id", *RULE_FEATURES), reviews
    ).select(
        *RULE_FEATURES,
        F.lit(1).alias("matched_payments"),
        F.isnotnull("verdict").cast("int").alias("reviewed_count"),
        F.col("verdict").eqNullSafe(True).cast("int").alias("fraud_count"),
    )


def _sum_counts(grouped_data: GroupedData) -> DataFrame:
    count_cols = ("matched_payments", "reviewed_count", "fraud_count")
    return grouped_data.agg(*(F.sum(name).alias(name) for name in count_cols))


def _explode_feature_subsets(df: DataFrame) -> DataFrame:
    """Explode each row into all non-empty subsets of its non-null features, nulling the rest."""

    def is_selected(bit: int) -> Column:
        return F.getbit("chosen", F.lit(bit)) == 1

    subsets = df.withColumn(
        "chosen", F.explode(F.sequence(F.lit(1), F.lit(2 ** len(RULE_FEATURES) - 1)))
    )
    for bit, feature in enumerate(RULE_FEATURES):
        subsets = subsets.filter(~is_selected(bit) | F.isnotnull(feature))
    masked_features = {
        feature: F.when(is_selected(bit), F.col(feature))
        for bit, feature in enumerate(RULE_FEATURES)
    }
    return subsets.withColumns(masked_features).drop("chosen")
