"""Incremental secret scanning across all versions of all documents.

Texts are content-addressed by SHA-256 as *blobs*. A ledger records the rule versions applied to
each blob and their findings. A run scans only the (blob, rule version) pairs missing from the
ledger, so duplicates and unchanged versions are skipped, and adding a rule does not rerun the
others. The findings are then joined back to all documents that reference the blob.

Null text is treated as an empty string. A ``doc_id`` may be null or duplicated, as in a version
history; every row gets the findings for its own full text. Other columns are ignored by the scan
and preserved by ``redact``. Empty input produces an empty result.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from txrisk.llm.batches import map_chunks, distribute_library
from txrisk.llm.corpus import sanitized_text, with_row_struct
from txrisk.llm.secret_rules import RULES, Rule
from txrisk.operators.lookups import Lookup
from txrisk.sources.datasets import create_empty_df
from txrisk.sources.files import Location
from txrisk.sources.scratch import materialize, unique_name

MASK = "[REDACTED]"

_LEDGER_COLUMNS = (
    "blob binary, rules array<string>, "
    "findings array<struct<rule: string, start: int, end: int, report_start: int>>"
)
_FINDING = pa.struct(
    {
        "rule": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "report_start": pa.int32(),
    }
)


@dataclass(frozen=True)
class Findings:
    """Scan results: the ``blob`` hash of every row, and the ``spans`` of blobs containing secrets.

    A span has a ``kind`` and the secret's code point range [``start``, ``end``). It is reported
    from ``report_start``, which includes the variable name for assignments. Spans are sorted by
    ``report_start``, then by rule order. Secrets of different kinds may overlap; ``covered`` holds
    the merged intervals.
    """

    catalogue: DataFrame
    by_blob: Lookup

    def by_document(self) -> DataFrame:
        """Return each row's doc_id, ``blob``, optional ``origin``, and possibly empty ``spans``."""
        joined_df = self.by_blob.join(self.catalogue).drop("covered")
        return joined_df.withColumn("spans", F.coalesce("spans", F.array()))

    def edits(self) -> DataFrame:
        """Return the edits ``redact`` applies, as rows of doc_id, start, end and replacement."""
        matched_df = self.by_blob.join(self.catalogue, "inner")
        return matched_df.select(
            "doc_id", F.inline("covered"), F.lit(MASK).alias("replacement")
        )

    def redact(self, docs: DataFrame, length_column: str | None = None) -> DataFrame:
        """Mask the secrets in the scanned rows and update ``length_column`` if present.

        Rows without secrets are unchanged.
        """
        distribute_library(docs.sparkSession)
        # Send only the texts that need redaction to the Python worker.
        text = F.when(F.isnotnull("spans"), F.make_valid_utf8("row.text"))
        masked_text = F.arrow_udf(_mask_texts, "string")(text, "covered").alias(
            "masked"
        )
        row = F.col("row").withField("text", F.coalesce("masked", "row.text"))
        if length_column in docs.columns:
            length = F.coalesce(F.length("masked"), F.col("row")[length_column])
            row = row.withField(length_column, length)
        joined_df = self.by_blob.sparse_join(
            with_row_struct(docs, _content_hash()), sample_from=self.catalogue
        )
        return (
            joined_df.select("row", masked_text)
            .select(row.alias("row"))
            .select("row.*")
        )


class BlobLedger:
    """An append-only log of scan results, to which each scan atomically adds one subfolder.

    It stores hashes and offsets but no text, so it does not expose any secrets.
    """

    def __init__(self, spark: SparkSession, ledger_dir: str):
        self._spark = spark
        self._folder = Location(spark, ledger_dir)

    def entries(self) -> DataFrame:
        """Return one row per ``blob`` scan, with the ``rules`` versions and their ``findings``."""
        if not self._folder.exists():
            return create_empty_df(self._spark, _LEDGER_COLUMNS)
        reader = self._spark.read.schema(_LEDGER_COLUMNS).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(str(self._folder))

    def scan(
        self, docs: DataFrame, rules: Sequence[Rule] = RULES, origin: Sequence[str] = ()
    ) -> Findings:
        """Update the ledger for the versions in ``docs`` (doc_id, text) and return their findings.

        ``origin`` lists provenance columns, such as a path and a revision. They are returned with
        each row's findings in an ``origin`` struct, to locate current and historical secrets.
        """
        origin_cols = [F.struct(*origin).alias("origin")] if origin else []
        catalogue_df = materialize(
            docs.select("doc_id", _content_hash(), *origin_cols), "catalogue"
        )
        hashed_df = docs.select(_content_hash(), "text")
        unscanned_df = self._unseen(
            hashed_df, catalogue_df, [rule.version for rule in rules]
        )
        scanned_df = map_chunks(
            unscanned_df, lambda chunk: _scan_chunk(chunk, rules), _LEDGER_COLUMNS
        )
        (self._folder / unique_name("scan")).create_parquet(scanned_df.write)
        spans_df = _with_merged_spans(_spans(self.entries(), rules))
        return Findings(catalogue_df, Lookup.store(spans_df, ["blob"]))

    def _unseen(
        self, hashed_df: DataFrame, catalogue_df: DataFrame, rule_versions: list[str]
    ) -> DataFrame:
        """Return one text per blob with pending rules; ``done`` lists the rules already applied."""
        entries_df = self.entries()
        applied_rules = F.coalesce("done", F.array())
        history_df = entries_df.groupBy("blob").agg(
            F.flatten(F.collect_set("rules")).alias("done")
        )
        ref_counts_df = catalogue_df.groupBy("blob").agg(F.count("*").alias("holders"))
        needs_scan = F.size(F.array_except(F.lit(rule_versions), applied_rules)) > 0
        pending_df = materialize(
            ref_counts_df.join(history_df, "blob", "left").filter(needs_scan), "pending"
        )
        # Both lookups are usually selective, so sparse joins avoid shuffling the other texts. The
        # first matches pending blobs in an incremental run, the second those of them that are
        # duplicated or were scanned before.
        if not entries_df.isEmpty():
            hashed_df = Lookup(pending_df.select("blob"), ["blob"]).sparse_join(
                hashed_df, "semi"
            )
        repeated_blobs = Lookup(
            pending_df.filter("holders > 1 OR done IS NOT NULL"), ["blob"]
        )
        joined_df = repeated_blobs.sparse_join(hashed_df)
        unique_df = joined_df.filter("holders IS NULL OR holders = 1")
        deduplicated_df = unique_df.union(
            joined_df.filter("holders > 1").dropDuplicates(["blob"])
        )
        return deduplicated_df.select("blob", "text", applied_rules.alias("done"))


def _content_hash() -> Column:
    return F.unhex(F.sha2(sanitized_text(), 256)).alias("blob")


def _scan_chunk(chunk: pa.RecordBatch, rules: Sequence[Rule]) -> pa.RecordBatch:
    texts = chunk["text"]
    scan_history = chunk["done"].to_pylist()
    applied_rules = [[] for _ in scan_history]
    findings = [[] for _ in scan_history]
    for rule in rules:
        version = rule.version
        pending_indices = np.flatnonzero(
            [version not in versions for versions in scan_history]
        )
        for i in pending_indices:
            applied_rules[i].append(version)
        for i in pending_indices[rule.suspects(texts.take(pending_indices))]:
            findings[i] += [(version, *span) for span in rule.find(texts[i].as_py())]
    return pa.record_batch(
        {
            "blob": chunk["blob"],
            "rules": pa.array(applied_rules, pa.list_(pa.string())),
            "findings": pa.array(findings, pa.list_(_FINDING)),
        }
    )


def _spans(entries_df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Collect each blob's spans for the current rule versions, across all runs."""
    versions = F.lit([rule.version for rule in rules])
    kinds = F.lit([rule.kind for rule in rules])
    findings_df = entries_df.select("blob", F.inline("findings"))
    indexed_df = findings_df.withColumn(
        "place", F.array_position(versions, F.col("rule")).cast("int")
    )
    kind = F.element_at(kinds, F.col("place")).alias("kind")
    span = F.struct("report_start", "place", kind, "start", "end")
    spans = F.transform(
        F.sort_array(F.collect_set(span)), lambda span: span.dropFields("place")
    )
    return indexed_df.filter("place > 0").groupBy("blob").agg(spans.alias("spans"))


def _with_merged_spans(spans_df: DataFrame) -> DataFrame:
    """Add a ``covered`` column with overlapping spans merged into disjoint intervals.

    Starts and ends are sorted separately; an interval closes when the next start is >= its end.
    """
    merged_starts = F.filter(
        "starts", lambda start, i: (i == 0) | (start >= F.get("ends", i - 1))
    )
    merged_ends = F.filter(
        "ends", lambda end, i: end <= F.coalesce(F.get("starts", i + 1), end)
    )
    covered = F.zip_with(
        merged_starts,
        merged_ends,
        lambda a, b: F.struct(a.alias("start"), b.alias("end")),
    )
    starts = F.sort_array("spans.start")
    ends = F.sort_array("spans.end")
    bounds_df = spans_df.withColumns({"starts": starts, "ends": ends})
    return bounds_df.select(*spans_df.columns, covered.alias("covered"))


def _mask_texts(texts: pa.Array, covered: pa.Array) -> pa.Array:
    def mask_text(text: str, intervals: list[dict]) -> str:
        offsets = [
            0,
            *(offset for interval in intervals for offset in interval.values()),
            len(text),
        ]
        return MASK.join(
            text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
        )

    rows = zip(texts.to_pylist(), covered.to_pylist())
    return pa.array(
        [text and mask_text(text, intervals) for text, intervals in rows], pa.string()
    )
