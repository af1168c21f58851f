"""Incrementally maintained token totals by source, language and tokenizer version.

A ledger table stores the current counts for every document. Each batch retracts the previous counts of the
documents it changes and adds the new ones. These signed deltas are aggregated into the totals, so only new and
updated texts are tokenized and the totals never need a full recompute.
"""

import hashlib
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, struct
from pyspark.sql.types import StructType

from sirena.llm.tokenization import token_count
from sirena.sources.outputs import OutputFolder
from sirena.sources.stores import DELETED, VersionedTable
from sirena.storage import materialized

GROUP = ("source", "lang", "tokenizer_version")

_ENTRY_KEY = ("doc_id", "tokenizer_version")
_LEDGER_SCHEMA = "doc_id long, tokenizer_version string, source string, lang string, n_tokens long, n_bytes long"
_TOTALS_SCHEMA = "source string, lang string, tokenizer_version string, n_documents long, n_tokens long, n_bytes long"
_BATCHES_PER_FULL_LEDGER = 20


def tokenizer_version(path: str) -> str:
    """Return the file stem plus a content hash, so counts from a modified tokenizer never mix with earlier ones."""
    return (
        f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:8]}"
    )


def build_upserts(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Build change rows that upsert documents (``doc_id``, ``text``, ``source``, ``lang``).

    Texts are never truncated. A null or empty text counts as a document with zero tokens and zero bytes.
    """
    return documents.select(
        "doc_id",
        lit(tokenizer_version(tokenizer_path)).alias("tokenizer_version"),
        "source",
        "lang",
        token_count(documents.sparkSession, tokenizer_path).alias("n_tokens"),
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        lit(False).alias(DELETED),
    )


def build_deletes(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Build change rows that delete documents from one tokenizer's counts. Only ``doc_id`` is required."""
    schema = StructType.fromDDL(_LEDGER_SCHEMA)
    null_cols = [
        lit(None).cast(field.dataType).alias(field.name)
        for field in schema
        if field.name not in _ENTRY_KEY
    ]
    version = lit(tokenizer_version(tokenizer_path)).alias("tokenizer_version")
    return documents.select("doc_id", version, *null_cols, lit(True).alias(DELETED))


def _signed_counts(entries: DataFrame, sign: int) -> DataFrame:
    measures = {
        "n_documents": lit(1).cast("long"),
        "n_tokens": col("n_tokens"),
        "n_bytes": col("n_bytes"),
    }
    signed_cols = [
        (sign * coalesce(measure, lit(0))).alias(name)
        for name, measure in measures.items()
    ]
    return entries.select(*GROUP, *signed_cols)


@dataclass(frozen=True)
class TokenRollup:
    """Manages the ledger and totals tables in a folder on shared storage. Concurrent writers are not supported."""

    folder: OutputFolder

    @property
    def _ledger(self) -> VersionedTable:
        schema = StructType.fromDDL(_LEDGER_SCHEMA)
        return VersionedTable(
            self.folder.subfolder("ledger"),
            schema,
            _ENTRY_KEY,
            _BATCHES_PER_FULL_LEDGER,
        )

    @property
    def _totals(self) -> VersionedTable:
        return VersionedTable(
            self.folder.subfolder("totals"), StructType.fromDDL(_TOTALS_SCHEMA), GROUP
        )

    def next_batch(self) -> int:
        """Return the ID of the first uncommitted batch."""
        return self._totals.next_version()

    def totals(self, after_batch: int | None = None) -> DataFrame:
        """Return document, token and byte totals per non-empty group, as of ``after_batch`` (default: latest)."""
        return self._totals.read(None if after_batch is None else after_batch + 1)

    def document_counts(self) -> DataFrame:
        """Return the committed counts for each document and tokenizer version."""
        return self._ledger.read(self.next_batch())

    def commit(self, changes: DataFrame, batch_id: int) -> bool:
        """Apply changes from ``build_upserts`` and ``build_deletes``. Return False if the batch is already committed.

        Can be passed to ``foreachBatch``. Batch IDs must be consecutive, starting at 0. The totals are written
        last and act as the commit marker, so an interrupted batch is safe to retry.

        A null source or language forms its own group, and null IDs are treated as one document. Changes are
        deduplicated per document: a delete takes precedence, otherwise the highest count is kept. Empty batches
        and deletes of unknown documents leave the counts unchanged. Extra columns are ignored.
        """
        expected_id = self.next_batch()
        if batch_id > expected_id:
            raise ValueError(
                f"Batch {expected_id} must be committed before batch {batch_id}"
            )
        if batch_id < expected_id:
            return False
        max_change = F.max(
            struct(DELETED, "n_tokens", "n_bytes", "source", "lang")
        ).alias("change")
        with materialized(
            changes.groupBy(*_ENTRY_KEY).agg(max_change).select(*_ENTRY_KEY, "change.*")
        ) as deduped:
            batch_keys = deduped.select(struct(*_ENTRY_KEY).alias("named"))
            old_entries = self._ledger.read(
                batch_id,
                lambda entries: entries.join(
                    batch_keys, struct(*_ENTRY_KEY) == col("named"), "left_semi"
                ),
            )
            deltas = _signed_counts(old_entries, -1).union(
                _signed_counts(deduped.filter(~col(DELETED)), 1)
            )
            sums = (
                F.sum(column).alias(column)
                for column in deltas.columns
                if column not in GROUP
            )
            totals = (
                self._totals.read(batch_id)
                .unionByName(deltas)
                .groupBy(*GROUP)
                .agg(*sums)
            )
            self._ledger.upsert(deduped, batch_id)
            self._totals.replace(totals.filter("n_documents != 0"), batch_id)
        return True
