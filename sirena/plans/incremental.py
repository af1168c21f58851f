"""Idempotent jobs that update stored tables incrementally, processing only what has changed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from sirena.functions.text import is_usable_name
from sirena.operators import catalog_history
from sirena.operators.aggregates import BY_MONTH_PROVINCE
from sirena.operators.catalog import list_edition_years
from sirena.operators.deliveries import (
    DELIVERY_KEY,
    monthly_contributions,
    get_latest_deliveries,
    get_pending_deliveries,
)
from sirena.operators.matching import clean_and_match
from sirena.operators.summaries import rollup_counts
from sirena.schema import FILE_KEY, FINAL_SCHEMA
from sirena.sources.outputs import OutputFolder
from sirena.sources.stores import FileStore, VersionedTable
from sirena.storage import checkpoint, materialize

_DELIVERY_SCHEMA = (
    "source_year int, archivo_origen string, received_at timestamp_ntz, resent boolean"
)


class MatchedIncidentStore:
    """Store of matched incidents, partitioned by source file. Its methods take the output of ``to_deliveries``.

    Rows without a valid province are stored with a null province and filtered out on read. This ensures
    that a delivery always overwrites its file's partition, even if cleaning would drop all of its rows.
    """

    def __init__(self, output: OutputFolder, catalog: DataFrame):
        self.files = FileStore(
            output.subfolder("matched_store"), f"{_DELIVERY_SCHEMA}, {FINAL_SCHEMA}"
        )
        self._catalog = catalog

    def incidents(self) -> DataFrame:
        """Return the stored incidents that have a valid province."""
        return self.files.rows().filter(col("provincia").isNotNull())

    def stored_form(self, deliveries: DataFrame) -> DataFrame:
        """Clean and match the rows for storage, setting invalid provinces to null."""
        province = when(is_usable_name("provincia"), col("provincia"))
        return clean_and_match(
            deliveries.withColumn("provincia", province), self._catalog
        )

    def _store(
        self,
        deliveries: DataFrame,
        pending: DataFrame,
        join_keys: tuple[str, ...],
        run: int | None,
    ) -> bool:
        if pending.isEmpty():
            return False
        self.files.replace_rows(
            self.stored_form(deliveries.join(pending, list(join_keys), "left_semi"))
        )
        self.files.mark_complete(pending.withColumn("run", lit(run).cast("int")))
        return True

    def upsert(self, deliveries: DataFrame, run: int | None = None) -> bool:
        """Overwrite each file's rows with its latest pending delivery, and return whether anything was written."""
        return self._store(
            deliveries,
            get_pending_deliveries(deliveries, self.files.ledger()),
            DELIVERY_KEY,
            run,
        )

    def resume(
        self, deliveries: DataFrame, run: int, year_by_year: bool = True
    ) -> None:
        """Store the files that no run has completed yet, skipping the completed ones.

        ``year_by_year`` takes more Spark jobs, but an interruption then loses only the year in progress.
        """
        pending = materialize(
            get_latest_deliveries(deliveries).join(
                self.files.ledger(), list(FILE_KEY), "left_anti"
            )
        )
        batch_filters = [lit(True)]
        if year_by_year:
            years = sorted(
                row.source_year
                for row in pending.select("source_year").distinct().collect()
            )
            batch_filters = [col("source_year") == year for year in years]
        for batch_filter in batch_filters:
            self._store(
                deliveries.filter(batch_filter),
                pending.filter(batch_filter),
                FILE_KEY,
                run,
            )

    def finished_files(self) -> DataFrame:
        """Return each completed file with the run that last wrote it."""
        return (
            self.files.ledger()
            .groupBy(*FILE_KEY)
            .agg(F.max("run").alias("finished_in_run"))
        )


class MonthlyCountStore:
    """Store of published counts by month and province, updated incrementally as files are redelivered.

    Each delivery's contribution is stored alongside the counts. A superseded delivery is retracted by
    subtracting its contribution, so its incidents never need to be reread.
    """

    def __init__(self, output: OutputFolder, catalog: DataFrame):
        keys = BY_MONTH_PROVINCE.keys
        self._counts = VersionedTable(
            output.subfolder("monthly_counts"),
            StructType.fromDDL(BY_MONTH_PROVINCE.schema),
            keys,
        )
        self._contributions = VersionedTable(
            output.subfolder("monthly_contributions"),
            StructType.fromDDL(f"{_DELIVERY_SCHEMA}, {BY_MONTH_PROVINCE.schema}"),
            (*DELIVERY_KEY, *keys),
        )
        self._catalog = catalog

    def counts(self) -> DataFrame:
        """Return a snapshot of the current counts that is unaffected by later refreshes."""
        return self._counts.read(before=self._contributions.next_version())

    def _commit(self, changes: DataFrame, contributions: DataFrame) -> None:
        """Apply the changes to the counts. The contributions are written last and act as the commit marker."""
        version = self._contributions.next_version()
        merged = rollup_counts(
            self.counts().union(changes.select(self._counts.schema.names)).dropna(),
            *self._counts.keys,
        )
        self._counts.replace(merged.filter(col("cantidad") > 0), version)
        self._contributions.replace(contributions, version)

    def load(self, deliveries: DataFrame) -> None:
        """Run the initial load over all given rows. No-op if counts have already been committed."""
        if self._contributions.next_version() == 0:
            contributions = checkpoint(monthly_contributions(deliveries, self._catalog))
            self._commit(contributions, contributions)

    def refresh(self, deliveries: DataFrame) -> None:
        """Merge new or redelivered files into the counts, and delete groups whose count drops to zero."""
        stored = self._contributions.read()
        pending = deliveries.join(
            get_pending_deliveries(deliveries, stored), list(DELIVERY_KEY), "left_semi"
        )
        added = monthly_contributions(pending, self._catalog).withColumn(
            "added", lit(True)
        )
        combined = checkpoint(stored.withColumn("added", lit(False)).unionByName(added))
        current = get_latest_deliveries(combined).withColumn("current", lit(True))
        flagged = checkpoint(
            combined.join(current, list(DELIVERY_KEY), "left").fillna(
                {"current": False}
            )
        )
        changes = flagged.filter(col("added") | ~col("current"))
        if not changes.isEmpty():
            delta = when(col("added"), col("cantidad")).otherwise(-col("cantidad"))
            self._commit(
                changes.withColumn("cantidad", delta), flagged.filter("current")
            )


def diff_monthly_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two versions of the monthly counts, labelling each row inserted, deleted, unchanged or updated."""
    joined = before.withColumnRenamed("cantidad", "cantidad_antes").join(
        after, list(BY_MONTH_PROVINCE.keys), "full"
    )
    change_type = (
        when(col("cantidad_antes") == 0, "inserted")
        .when(col("cantidad") == 0, "deleted")
        .when(col("cantidad_antes") == col("cantidad"), "unchanged")
        .otherwise("updated")
    )
    return joined.fillna(0).withColumn("change", change_type)


def update_parish_versions(catalog: DataFrame, output: OutputFolder) -> DataFrame:
    """Merge new catalog editions into the ``parish_versions`` table (SCD Type 2), and return it.

    The first call backfills all editions except the latest in one step, and then merges the latest.
    """
    schema = StructType.fromDDL(catalog_history.VERSION_SCHEMA)
    table = VersionedTable(
        output.subfolder("parish_versions"), schema, ("parish_code", "valid_from")
    )
    years = list_edition_years(catalog)
    if table.next_version() == 0:
        table.replace(catalog_history.parish_versions(catalog, years[:-1]), 0)
    last_merged_year = table.read().agg(F.max("valid_to")).first()[0]
    for year in years:
        if last_merged_year is None or year > last_merged_year:
            merged = catalog_history.merge_edition(
                table.read(), catalog, year, last_merged_year
            )
            table.replace(merged, table.next_version())
            last_merged_year = year
    return table.read()
