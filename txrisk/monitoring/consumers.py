"""Consumer lag monitoring and backlog replay."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txrisk.functions.times import HOUR, SECOND, seconds_between
from txrisk.operators.lookups import Lookup
from txrisk.operators.ranking import first_per_key
from txrisk.operators.running import (
    MAX,
    MIN,
    SUM,
    RunningAggregate,
    before,
    from_here,
    with_running_aggregates,
    through,
)
from txrisk.sources.scratch import materialize, write_and_read

_PARTITION_KEYS = ("topic", "partition_id")
_CONSUMER_KEYS = ("consumer_group", *_PARTITION_KEYS)
_COMMIT_ORDER = ("committed_at", "committed_offset")


def _lookup_as_of(
    probes: DataFrame, log_records: DataFrame, **aggregates: RunningAggregate
) -> DataFrame:
    """Perform an as-of lookup of each probe row against the log.

    To avoid a range join, union the probes with the log records and compute running aggregates
    ordered by ``_place``.
    """
    combined = probes.unionByName(log_records, allowMissingColumns=True)
    aggregated = with_running_aggregates(
        combined, _PARTITION_KEYS, ["_place"], **aggregates
    )
    return (
        aggregated.dropna(subset="committed_at")
        .select(*probes.columns, *aggregates)
        .drop("_place")
    )


def _with_end_offset(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Deduplicate commits and add the log end offset and offset lag as of each commit."""
    probes = commits.withColumn("_place", F.unix_micros("committed_at"))
    log_records = records.select(
        *_PARTITION_KEYS, "record_offset", F.unix_micros("record_ts").alias("_place")
    )
    end_offsets = _lookup_as_of(
        probes, log_records, end_offset=through(MAX, F.col("record_offset") + 1)
    )
    offset_lag = F.greatest(F.col("end_offset") - F.col("committed_offset"), F.lit(0))
    return end_offsets.distinct().withColumn("lag_offsets", offset_lag)


def _with_previous_commit(
    commits: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Add the consumer's ``previous`` commit time and offset. Expects deduplicated commits."""
    previous = before(MAX, F.struct(*_COMMIT_ORDER))
    return with_running_aggregates(
        commits, _CONSUMER_KEYS, _COMMIT_ORDER, sample_from, previous=previous
    )


def lag_at_commits(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Return the log end offset and consumer lag, in offsets and seconds, per distinct commit."""
    end_offsets = materialize(_with_end_offset(commits, records), "ends")
    probes = end_offsets.withColumn("_place", F.col("committed_offset"))
    log_records = records.select(
        *_PARTITION_KEYS, "record_ts", F.col("record_offset").alias("_place")
    )
    with_oldest_unread = _lookup_as_of(
        probes, log_records, oldest_unread=from_here(MIN, "record_ts")
    )
    # If the oldest unread record arrived after the commit, there was no lag at commit time.
    lag_seconds = F.greatest(
        seconds_between("oldest_unread", "committed_at"), F.lit(0.0)
    )
    return with_oldest_unread.select(
        *end_offsets.columns, lag_seconds.alias("lag_seconds")
    )


def stalls(commits: DataFrame, records: DataFrame, min_length: int = HOUR) -> DataFrame:
    """Find offsets that a lagging consumer kept committing for at least ``min_length``.

    A stalled consumer is alive but makes no progress, often because of a poison pill record. Slow
    consumers still advance and idle ones have no lag, so neither is reported. Rewinding to an
    earlier offset starts a new run of commits.
    """
    end_offsets = materialize(_with_end_offset(commits, records), "ends")
    commit_pairs = materialize(_with_previous_commit(end_offsets), "steps")
    offset_changed = ~F.col("committed_offset").eqNullSafe(
        F.col("previous.committed_offset")
    )
    stall_seconds = seconds_between("stalled_from", "stalled_until")
    return (
        with_running_aggregates(
            commit_pairs,
            _CONSUMER_KEYS,
            _COMMIT_ORDER,
            moves=through(SUM, offset_changed.cast("int")),
        )
        .filter(F.col("lag_offsets") > 0)
        .groupBy(*_CONSUMER_KEYS, "committed_offset", "moves")
        .agg(
            F.min("committed_at").alias("stalled_from"),
            F.max("committed_at").alias("stalled_until"),
            F.count("*").alias("commits"),
            F.max("lag_offsets").alias("peak_lag_offsets"),
        )
        .filter(stall_seconds >= min_length / SECOND)
        .drop("moves")
    )


def rewinds(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Count offset rewinds and the resulting redelivered records per consumer.

    Offsets have gaps, so redelivered records are counted from the log: records at or after the new
    offset minus records at or after the previous offset.
    """
    commit_pairs = materialize(
        _with_previous_commit(commits.distinct(), commits), "steps"
    )
    new_offset = F.col("committed_offset")
    previous_offset = F.col("previous.committed_offset")

    def build_probe(offset: Column, sign: int) -> Column:
        return F.struct(offset.alias("_place"), F.lit(sign).alias("sign"))

    signed_offsets = F.inline(
        F.array(build_probe(new_offset, 1), build_probe(previous_offset, -1))
    )
    probes = commit_pairs.filter(new_offset < previous_offset).select(
        *_CONSUMER_KEYS, "committed_at", signed_offsets
    )
    log_records = records.select(
        *_PARTITION_KEYS, F.col("record_offset").alias("_place"), F.lit(1).alias("one")
    )
    remaining_counts = _lookup_as_of(probes, log_records, ahead=from_here(SUM, "one"))
    signed_counts = remaining_counts.select(
        *_CONSUMER_KEYS, (F.col("sign") * F.col("ahead")).alias("reread")
    )
    return (
        commit_pairs.unionByName(signed_counts, allowMissingColumns=True)
        .groupBy(*_CONSUMER_KEYS)
        .agg(
            F.count("committed_at").alias("commits"),
            F.count_if(new_offset < previous_offset).alias("rewinds"),
            F.zeroifnull(F.sum("reread")).alias("reread_records"),
            F.max(F.when(new_offset < previous_offset, F.col("committed_at"))).alias(
                "last_rewind_at"
            ),
        )
    )


def get_resume_offsets(commits: DataFrame) -> DataFrame:
    """Return each consumer's latest committed offset, even if an earlier commit was higher."""
    latest = first_per_key(
        commits, _CONSUMER_KEYS, [F.desc("committed_at"), F.desc("committed_offset")]
    )
    return latest.select(
        *_CONSUMER_KEYS, F.col("committed_offset").alias("resume_offset")
    )


def get_offsets_after_replay(replay_result: DataFrame) -> DataFrame:
    """Return each consumer's resume offset from the output of ``replay_backlog``."""
    return replay_result.select(
        *_CONSUMER_KEYS, F.col("next_offset").alias("resume_offset")
    )


def replay_backlog(
    resume_offsets: DataFrame, records: DataFrame, backlog_dir: str, offsets_dir: str
) -> DataFrame:
    """Write each consumer's unread records, then persist and return the updated offsets.

    Both directories must be new. Offsets are derived from the written files and persisted last,
    giving at-least-once delivery: a failure at any point can repeat records but never skip them.
    """
    offset_lookup = Lookup.store(resume_offsets, _PARTITION_KEYS)
    unread = offset_lookup.join(records, "inner").filter(
        F.col("record_offset") >= F.col("resume_offset")
    )
    backlog = unread.drop("resume_offset")
    # Keep the group as a data column too: partition paths cannot tell an empty string from null.
    writer = backlog.withColumn("group", F.col("consumer_group")).write.partitionBy(
        "group"
    )
    writer.parquet(backlog_dir)

    delivered = records.sparkSession.read.schema(backlog.schema).parquet(backlog_dir)
    totals = delivered.groupBy(*_CONSUMER_KEYS).agg(
        F.count("*").alias("replayed_records"),
        F.sum(F.octet_length("value")).alias("replayed_bytes"),
        (F.max("record_offset") + 1).alias("next_offset"),
    )
    updated_offsets = (
        offset_lookup.rows.join(totals, list(_CONSUMER_KEYS), "left")
        .withColumn("next_offset", F.coalesce("next_offset", "resume_offset"))
        .fillna(0)
    )
    return write_and_read(updated_offsets, offsets_dir)
