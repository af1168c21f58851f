"""Crash-safe Parquet tables that jobs update in place.

Each store supports only one writer at a time.
"""

import json
from collections.abc import Callable, Collection, Sequence
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, from_json, lit, max_by, struct
from pyspark.sql.types import StructType

from sirena import storage
from sirena.schema import FILE_KEY
from sirena.sources.outputs import OutputFolder

DELETED = "deleted"
_VERSION_COLUMN = "version"


def _create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.range(0).select(
        [lit(None).cast(column.dataType).alias(column.name) for column in schema]
    )


@dataclass(frozen=True)
class FileStore:
    """A table partitioned by source file, with a ledger of fully loaded files.

    A file is committed to the ledger only after its rows are written. A job that fails between the two
    steps reprocesses the file on restart and overwrites any partial output.
    """

    folder: OutputFolder
    schema: str

    LEDGER_SCHEMA = "source_year int, archivo_origen string, received_at timestamp_ntz, resent boolean, run int"

    def _read(self, name: str, schema: str) -> DataFrame:
        if storage.exists(self.folder.spark, self.folder.path(name)):
            return self.folder.read_table(name, schema)
        return _create_empty_df(self.folder.spark, StructType.fromDDL(schema))

    def ledger(self) -> DataFrame:
        """Return the ledger, with one entry per completed file load."""
        return self._read("ledger", self.LEDGER_SCHEMA)

    def rows(self) -> DataFrame:
        """Return all stored rows."""
        # An empty partition value is read back as null.
        return self._read("rows", self.schema).fillna({"archivo_origen": ""})

    def replace_rows(self, df: DataFrame) -> None:
        """Overwrite only the partitions of the source files present in ``df``."""
        writer = df.select(StructType.fromDDL(self.schema).names).write.mode(
            "overwrite"
        )
        writer.option("partitionOverwriteMode", "dynamic").partitionBy(
            *FILE_KEY
        ).parquet(self.folder.path("rows"))

    def mark_complete(self, entries_df: DataFrame) -> None:
        """Append entries to the ledger."""
        entries_df.to(StructType.fromDDL(self.LEDGER_SCHEMA)).write.mode(
            "append"
        ).parquet(self.folder.path("ledger"))


@dataclass(frozen=True)
class VersionedTable:
    """A keyed table stored as numbered versions, each a full snapshot or a delta from the previous version.

    A version is committed once Spark writes its ``_SUCCESS`` marker. It depends only on earlier versions,
    so rewriting the latest one, for example after a restart, is idempotent.
    """

    folder: OutputFolder
    schema: StructType
    keys: Sequence[str]
    # Deltas are compacted into a snapshot at every version that is a multiple of this interval.
    full_copy_every: int = 1
    # Whether to delete versions written by this instance once they are no longer needed for replay.
    expire: bool = False
    _written: set[str] = field(default_factory=set, init=False, compare=False)

    def _versions(self, before: int | None) -> list[tuple[int, str]]:
        markers = storage.glob_paths(
            self.folder.spark, self.folder.root, "*.{full,changes}/_SUCCESS"
        )
        names = [marker.split("/")[-2] for marker in markers]
        versions = [(int(name.partition(".")[0]), name) for name in names]
        return [
            (version, name)
            for version, name in versions
            if before is None or version < before
        ]

    def _write(self, df: DataFrame, version: int, kind: str) -> None:
        if version + 1 < self.next_version():
            raise ValueError(
                f"{self.folder.root} is already past version {version}; was a stream's progress removed?"
            )
        writer = df.write.mode("overwrite").option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        writer.parquet(self.folder.path(name := f"{version:010d}.{kind}"))
        self._written.add(name)
        if self.expire:
            self._expire(version)

    def _expire(self, version: int) -> None:
        base_snapshot = max(
            (name for _, name in self._versions(version) if name.endswith(".full")),
            default="",
        )
        for name in [name for name in self._written if name < base_snapshot]:
            storage.discard(self.folder.spark, self.folder.path(name))
            self._written.remove(name)

    def _history(self, before: int | None) -> tuple[DataFrame, bool]:
        """Return the rows of the latest snapshot and subsequent deltas, and whether any such deltas exist."""
        names = [name for _, name in self._versions(before)]
        names = names[
            max(
                (i for i, name in enumerate(names) if name.endswith(".full")), default=0
            ) :
        ]
        schema = (
            StructType(list(self.schema))
            .add(DELETED, "boolean")
            .add(_VERSION_COLUMN, "long")
        )
        paths = [storage.literal_path(self.folder.path(name)) for name in names]
        df = (
            self.folder.spark.read.schema(schema).parquet(*paths)
            if paths
            else _create_empty_df(self.folder.spark, schema)
        )
        return df.fillna({DELETED: False, _VERSION_COLUMN: -1}), any(
            name.endswith(".changes") for name in names
        )

    def _latest(self, history_df: DataFrame) -> DataFrame:
        value_columns = [name for name in self.schema.names if name not in self.keys]
        latest_df = history_df.groupBy(*self.keys).agg(
            max_by(struct(DELETED, *value_columns), _VERSION_COLUMN).alias("row")
        )
        return (
            latest_df.select(*self.keys, "row.*")
            .filter(~col(DELETED))
            .select(self.schema.names)
        )

    def next_version(self) -> int:
        """Return the latest committed version plus one, or 0 for a new table."""
        return max((version + 1 for version, _ in self._versions(None)), default=0)

    def read(
        self,
        before: int | None = None,
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``.

        ``prefilter`` drops unneeded rows before the versions are merged, to avoid shuffling them.
        If it keeps a row, it must also keep all later versions of that row.
        """
        history_df, has_changes = self._history(before)
        if prefilter is not None:
            return self._latest(prefilter(history_df))
        return (
            self._latest(history_df)
            if has_changes
            else history_df.select(self.schema.names)
        )

    def replace(self, df: DataFrame, version: int) -> None:
        """Write ``df`` as a full snapshot, replacing the table's contents."""
        self._write(df.select(self.schema.names), version, "full")

    def upsert(self, changes_df: DataFrame, version: int) -> None:
        """Upsert one row per key. If the optional ``deleted`` column is true, the key is deleted."""
        is_deleted = col(DELETED) if DELETED in changes_df.columns else lit(False)
        version_col = lit(version).cast("long")
        changes_df = changes_df.select(
            *self.schema.names,
            is_deleted.alias(DELETED),
            version_col.alias(_VERSION_COLUMN),
        )
        if version == 0:
            self.replace(changes_df.filter(~col(DELETED)), version)
        elif version % self.full_copy_every == 0:
            self.replace(
                self._latest(self._history(version)[0].unionByName(changes_df)), version
            )
        else:
            self._write(changes_df, version, "changes")


@dataclass(frozen=True)
class DailyTable:
    """A table partitioned by ``day``, where each version reads and rewrites only the affected partitions.

    Each day is double-buffered in two slots, and an index records the active one. A new version writes to the
    inactive slots, then commits by overwriting the older of the two indexes. The previous version therefore
    stays intact after a crash or during a replay, and storage never exceeds twice the table's size.
    """

    folder: OutputFolder
    schema: str

    def _indexes(self) -> list[dict]:
        indexes = []
        for slot in (0, 1):
            with suppress(json.JSONDecodeError):
                indexes.append(
                    json.loads(
                        storage.read_text(
                            self.folder.spark, self.folder.path(f"{slot}.json")
                        )
                        or ""
                    )
                )
        return sorted(indexes, key=lambda index: -index["version"])

    def _slots(self, before: int | None) -> dict[str, int]:
        return next(
            (
                index["slots"]
                for index in self._indexes()
                if before is None or index["version"] < before
            ),
            {},
        )

    def read(
        self, before: int | None = None, days: Collection[date] | None = None
    ) -> DataFrame:
        """Read the current table, or its state prior to version ``before``, optionally limited to ``days``."""
        slots = self._slots(before)
        selected_days = (
            slots.keys() if days is None else slots.keys() & set(map(str, days))
        )
        folders = [
            self.folder.path(f"rows/day={day}/slot={slots[day]}")
            for day in sorted(selected_days)
        ]
        return self.folder.spark.read.schema(self.schema).parquet(
            *map(storage.literal_path, folders)
        )

    def replace_days(self, df: DataFrame, days: Collection[date], version: int) -> None:
        """Overwrite the partitions for ``days`` with ``df``. Each of those days must occur in its ``day`` column."""
        if any(index["version"] > version for index in self._indexes()):
            raise ValueError(
                f"{self.folder.root} is already past version {version}; was a stream's progress removed?"
            )
        slots = self._slots(version)
        target_slots = {day: 1 - slots.get(day, 1) for day in map(str, days)}
        slot = from_json(lit(json.dumps(target_slots)), "map<string, int>")[
            col("day").cast("string")
        ]
        writer = (
            df.withColumn("slot", slot)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.partitionBy("day", "slot").parquet(self.folder.path("rows"))
        self.folder.write_document(
            f"{version % 2}.json", {"version": version, "slots": slots | target_slots}
        )
