"""Incremental secret scanning, backed by a ledger of previous scan results.

Each file version is a content-addressed blob, keyed by the SHA-256 of its text. The ledger records
which rule versions have been applied to each blob, along with their findings. A scan processes only
the (blob, rule version) pairs missing from the ledger, so unchanged files, copies and reverted
edits are not rescanned, and changing a rule reruns only that rule. The ledger stores match offsets,
never the secrets themselves.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    lit,
    make_valid_utf8,
    regexp_replace,
    size,
    struct,
)

from furrow.llm.batches import bounded_slices, map_batches
from furrow.llm.corpus import (
    content_hash,
    to_keyed_rows,
    deduplicate_by_key,
    sanitise_text,
)
from furrow.llm.spans import SPANS_TYPE, mask_spans, sort_spans
from furrow.session import materialise, new_work_folder
from furrow.sources.stored import AppendTable

MASK = "[SECRET]"

_ENTRIES_SCHEMA = "key binary, rules array<string>, findings array<struct<rule: string, start: int, end: int>>"
_FINDINGS_TYPE = pa.list_(
    pa.struct({"rule": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class Rule:
    """A detection rule that finds leftmost, non-overlapping matches of `pattern` with `re.ASCII`.

    A match whose `group` is shorter than `min_length` is dropped, and the search resumes after it.
    """

    kind: str
    pattern: str
    min_length: int = 0
    group: int = 0

    @property
    def version(self) -> str:
        """The rule's kind and a hash of its definition, so any change produces a new version."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:10]}"

    def find(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start and end offsets of each finding."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if len(match[self.group]) >= self.min_length:
                yield match.span()


# Assignments to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        min_length=8,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_length=16),
    Rule("hex", r"[0-9a-f]{32,}"),
)
# Credentials with a published format.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s+[A-Za-z0-9+/=]{16,})*+"
        r"(?:\s*+[A-Za-z0-9+/=]*+\s*+-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    Rule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@"),
)
RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """Scan results stored in `folder` (default: a new folder in the session's shared folder).

    `versions` is any DataFrame with a `text` column; other columns, such as path and revision, may
    have any names. Null text is treated as empty, long texts are never truncated, and null or
    duplicate ids have no effect. Empty input produces no rows. An interrupted scan commits nothing
    and is safe to retry. Only one job may write to a ledger at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Sequence[Rule] = RULES,
    ):
        if not rules:
            raise ValueError("A ledger needs at least one rule")
        self.rules = {rule.version: rule for rule in rules}
        self._entries = AppendTable(
            spark, folder or new_work_folder(spark), _ENTRIES_SCHEMA
        )

    def pending(self, versions: DataFrame) -> DataFrame:
        """Return the `key`, pending `rules` and `text` of each blob that `update` would scan.

        If every row is a new blob, as in a freshly deduplicated corpus, no text is shuffled.
        """
        texts = versions.select(sanitise_text().alias("text"))
        blob_counts = materialise(texts.groupBy(_blob_hash().alias("key")).count())
        entries = self._entries.read().join(blob_counts, "key", "left_semi")
        scanned = entries.groupBy("key").agg(
            flatten(collect_list("rules")).alias("seen")
        )
        all_rules = lit(list(self.rules))
        pending_rules = coalesce(array_except(all_rules, "seen"), all_rules).alias(
            "rules"
        )
        pending_blobs = materialise(
            blob_counts.join(scanned, "key", "left")
            .select("key", pending_rules)
            .where("size(rules) > 0")
        )
        n_new = pending_blobs.where(size("rules") == len(self.rules)).count()
        if n_new == blob_counts.agg(F.sum("count")).first()[0]:
            return texts.select(
                _blob_hash().alias("key"), all_rules.alias("rules"), "text"
            )
        unique_texts = deduplicate_by_key(texts, _blob_hash(), pending_blobs)
        return unique_texts.join(pending_blobs, "key").select(
            "key", "rules", "row.text"
        )

    def update(self, versions: DataFrame) -> DataFrame:
        """Scan pending blobs, then append and return the new entries (`key`, `rules`, `findings`)."""
        rules = self.rules

        def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in bounded_slices(batches):
                findings = [
                    [
                        (rule_id, *span)
                        for rule_id in rule_ids
                        for span in rules[rule_id].find(text)
                    ]
                    for text, rule_ids in zip(
                        batch["text"].to_pylist(), batch["rules"].to_pylist()
                    )
                ]
                entries = batch.drop_columns("text")
                yield entries.append_column(
                    "findings", pa.array(findings, _FINDINGS_TYPE)
                )

        pending_blobs = self.pending(versions)
        batch_id = self._entries.next_batch()
        self._entries.append(
            batch_id, map_batches(pending_blobs, scan_batches, _ENTRIES_SCHEMA)
        )
        return self._entries.read_batches([batch_id])

    def scan(self, versions: DataFrame) -> DataFrame:
        """Update the ledger and return every row with a `spans` column, replacing any existing one.

        Spans are sorted by start offset, then by rule order.
        """
        self.update(versions)
        joined = self._with_spans(versions.drop("spans"))
        return joined.select(
            "row.*", coalesce("spans", array().cast(SPANS_TYPE)).alias("spans")
        )

    def redact(self, versions: DataFrame) -> DataFrame:
        """Update the ledger and return every row with the secrets in `text` replaced by `MASK`."""
        self.update(versions)
        redacted = mask_spans(make_valid_utf8("row.text"), col("spans"), MASK)
        joined = self._with_spans(versions)
        return joined.select(
            col("row").withField("text", redacted).alias("row")
        ).select("row.*")

    def _with_spans(self, versions: DataFrame) -> DataFrame:
        """Left-join the current rules' findings to the input rows.

        Few blobs have findings, and Spark splits the skewed partition for a hot key.
        """
        rule_id = col("finding.rule")
        span = struct(
            regexp_replace(rule_id, "@[0-9a-f]+$", "").alias("kind"),
            "finding.start",
            "finding.end",
        )
        kinds = [rule.kind for rule in self.rules.values()]
        spans = (
            self._entries.read()
            .select("key", explode("findings").alias("finding"))
            .where(rule_id.isin(*self.rules))
            .groupBy("key")
            .agg(sort_spans(collect_set(span), kinds, kind_first=False).alias("spans"))
        )
        return to_keyed_rows(versions, _blob_hash()).join(
            materialise(spans), "key", "left"
        )


def _blob_hash() -> Column:
    return content_hash(sanitise_text())
