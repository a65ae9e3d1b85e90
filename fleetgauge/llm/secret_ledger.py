"""Incremental secret scanning that scans each distinct text at most once per rule version.

Each file version is a blob addressed by the SHA-256 of its text. The ledger records which rule versions have
scanned each blob and the offsets of their findings; it never stores the secrets themselves. A run scans only
the missing (blob, rule) pairs, appends the results, and joins all findings back to every path with that blob.
"""

import functools
import operator
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.llm.secret_rules import DEFAULT_RULES, Rule
from fleetgauge.llm.selections import join_sparse
from fleetgauge.llm.texts import map_text_blocks, ensure_min_partitions, sanitize_text
from fleetgauge.plans.lookups import Lookup
from fleetgauge.plans.staging import new_scratch_path, materialize_as_parquet
from fleetgauge.sources.outputs import VersionedOutput

LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"
# A set of rules is encoded as a bitmask in one signed long.
MAX_RULES = 63
SCAN_BLOCK_BYTES = 8 * 2**20
_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


def content_hash(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


@dataclass(frozen=True)
class SecretLedger:
    """Scan ledger stored in `folder`. A run publishes a new version only if it scans something and completes."""

    spark: SparkSession
    folder: str
    rules: Sequence[Rule] = DEFAULT_RULES

    def __post_init__(self):
        if (
            not 0
            < len({rule.kind for rule in self.rules})
            == len(self.rules)
            <= MAX_RULES
        ):
            raise ValueError(
                f"A scan needs 1 to {MAX_RULES} rules, each of its own kind."
            )

    @property
    def output(self) -> VersionedOutput:
        return VersionedOutput(self.spark, self.folder, "secret_ledger")

    def entries(self) -> DataFrame:
        """Return all recorded scans, with schema `LEDGER_SCHEMA`."""
        return self.output.read_all("scans", LEDGER_SCHEMA)

    def scan(
        self,
        versions: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        text_column: str = "text",
    ) -> DataFrame:
        """Update the ledger from `versions` and return `keys`, `blob` and `findings` for each row.

        `keys` are the columns that identify a row, such as path and commit. `findings` lists `kind`, `start` and
        `end` (code points, end exclusive), sorted by start and then by rule order.

        Null text is treated as empty and has no findings. Null keys are ordinary values, and duplicate rows
        produce duplicate results. Other columns are ignored. Empty input returns no rows and publishes nothing.
        """
        text = sanitize_text(text_column)
        texts = ensure_min_partitions(
            versions.select(F.struct(*keys).alias("key"), text.alias("text"))
        )
        texts = texts.withColumns(
            {"holder": F.xxhash64("key"), "blob": content_hash(F.col("text"))}
        )
        blob_refs = materialize_as_parquet(
            texts.drop("text"), new_scratch_path(self.spark, "blob-addresses")
        )
        self._scan_unseen(texts, blob_refs)
        joined = Lookup.compute(self._findings()).join(blob_refs, ["blob"], "holder")
        return joined.select(
            "key.*", "blob", F.coalesce("findings", F.array()).alias("findings")
        )

    def redact(
        self,
        versions: DataFrame,
        keys: Sequence[str] = ("doc_id",),
        text_column: str = "text",
        mask: str = "[SECRET]",
    ) -> DataFrame:
        """Scan `versions` and replace every secret with `mask`, merging overlapping findings.

        All rows and columns are preserved. Texts without secrets, including nulls, are unchanged.
        """
        findings = self.scan(
            versions.select(
                F.struct(*keys).alias("key"), F.col(text_column).alias("text")
            ),
            ["key"],
        )
        affected_blobs = Lookup.compute(
            findings.filter(F.size("findings") > 0)
            .select("blob", "findings")
            .distinct()
        )
        rows = versions.select(
            F.struct("*").alias("row"),
            content_hash(sanitize_text(text_column)).alias("blob"),
            F.xxhash64(*keys).alias("holder"),
        )

        @F.arrow_udf("string")
        def mask_texts(texts: pa.Array, findings: pa.Array) -> pa.Array:
            pairs = zip(texts.to_pylist(), findings.to_pylist())
            return pa.array(
                [text and _mask_secrets(text, spans, mask) for text, spans in pairs],
                pa.string(),
            )

        text = F.col("row")[text_column]
        redacted = mask_texts(
            F.when(F.col("findings").isNotNull(), F.make_valid_utf8(text)), "findings"
        )
        row = F.col("row").withField(text_column, F.coalesce(redacted, text))
        return (
            join_sparse(rows, affected_blobs, ["blob"], "holder")
            .select(row.alias("row"))
            .select("row.*")
        )

    def _scan_unseen(self, texts: DataFrame, blob_refs: DataFrame) -> None:
        plan = materialize_as_parquet(
            self._plan(blob_refs), new_scratch_path(self.spark, "scan-plan")
        )
        default_bitmask, num_blobs, num_pairs = plan.agg(
            F.mode("due"), F.count_if(F.col("due") != 0), F.sum(F.bit_count("due"))
        ).first()
        if not num_blobs:
            return
        # Most rows have the same pending rules: all on the first run, then none or just a changed rule. Use that
        # bitmask as the default and join only the overrides, to avoid shuffling the remaining texts.
        overrides = Lookup.measure(plan.filter(F.col("due") != default_bitmask))
        pending = (
            join_sparse(texts, overrides, ["blob", "holder"], "holder")
            .fillna({"due": default_bitmask})
            .filter("due != 0")
        )
        scan_block = functools.partial(_scan_block, tuple(self.rules))
        draft = self.output.draft()
        scans = map_text_blocks(
            pending.select("blob", "due", "text"),
            scan_block,
            LEDGER_SCHEMA,
            SCAN_BLOCK_BYTES,
        )
        scans.write.parquet(draft / "scans")
        draft.publish(
            scanned_blobs=num_blobs,
            scanned_pairs=num_pairs,
            rules=[rule.version for rule in self.rules],
        )

    def _plan(self, blob_refs: DataFrame) -> DataFrame:
        """Return the pending-rule bitmask `due` per `blob` and `holder`, nonzero for at most one holder per blob."""
        bits = (
            F.array_contains("rules", rule.version).cast("long") * 2**i
            for i, rule in enumerate(self.rules)
        )
        scanned = self.entries().select(
            "blob", functools.reduce(operator.add, bits).alias("seen")
        )
        holders = blob_refs.select("blob", "holder")
        pending_bitmask = (
            2 ** len(self.rules) - 1 - F.coalesce(F.bit_or("seen"), F.lit(0))
        )
        representatives = (
            holders.unionByName(scanned, allowMissingColumns=True)
            .groupBy("blob")
            .agg(F.min("holder").alias("holder"), pending_bitmask.alias("due"))
            .filter(F.col("holder").isNotNull())
        )
        assignments = holders.withColumn("due", F.lit(0)).unionByName(representatives)
        return assignments.groupBy("blob", "holder").agg(F.max("due").alias("due"))

    def _findings(self) -> DataFrame:
        """Return the sorted `findings` of the current rules for each `blob` that has any."""
        rule_no = F.array_position(
            F.lit([rule.version for rule in self.rules]), F.col("rule")
        ).cast("int")
        spans = (
            self.entries()
            .select("blob", F.inline("findings"))
            .withColumn("rule_no", rule_no)
            .filter("rule_no > 0")
        )
        kinds = F.lit([rule.kind for rule in self.rules])
        findings = F.transform(
            F.sort_array(F.collect_set(F.struct("start", "rule_no", "end"))),
            lambda span: F.struct(
                kinds[span.rule_no - 1].alias("kind"),
                span.start.alias("start"),
                span.end.alias("end"),
            ),
        )
        return spans.groupBy("blob").agg(findings.alias("findings"))


def _scan_block(rules: Sequence[Rule], block: pa.RecordBatch) -> list:
    pending_bitmasks = block["due"].to_numpy()
    findings = [[] for _ in pending_bitmasks]
    for rule_idx, rule in enumerate(rules):
        rows = np.flatnonzero(pending_bitmasks >> rule_idx & 1)
        texts = block["text"] if len(rows) == len(block) else block["text"].take(rows)
        for match_idx in pc.indices_nonzero(
            pc.match_substring_regex(texts, rule.pattern)
        ).to_pylist():
            findings[rows[match_idx]] += [
                (rule.version, *span) for span in rule.spans(texts[match_idx].as_py())
            ]
    rule_sets, rule_set_idx = np.unique(pending_bitmasks, return_inverse=True)
    versions = [
        [rule.version for rule_idx, rule in enumerate(rules) if bits >> rule_idx & 1]
        for bits in rule_sets
    ]
    return [
        block["blob"],
        pa.array(versions).take(rule_set_idx),
        pa.array(findings, _FINDINGS_TYPE),
    ]


def _mask_secrets(text: str, findings: Sequence[dict], mask: str) -> str:
    parts, cursor = [], 0
    for finding in findings:
        if finding["start"] >= cursor:
            parts += [text[cursor : finding["start"]], mask]
        cursor = max(cursor, finding["end"])
    return "".join([*parts, text[cursor:]])
