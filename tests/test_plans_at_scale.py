"""Tests for the physical plan properties required to run at scale."""

import re
import shutil

import pytest
from pyspark.sql.functions import lit, xxhash64

from sirena import storage
from sirena.operators import aggregates, duplicates
from sirena.operators.ordering import add_row_number
from sirena.queries import available_queries, inputs
from sirena.schema import INCIDENT_FIELDS
from sirena.session import run_concurrently, settings_applied
from tests.support import get_data_dir, get_query_plan

JIT_LIMIT_BYTES = 8000


def get_final_plan(df) -> str:
    df.collect()
    return get_query_plan(df).partition("\n+- == Initial Plan ==")[0]


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_matching_uses_whole_stage_codegen_without_shuffling_incidents(spark, scale):
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        matched_df = inputs.georeferenced(spark, get_data_dir(scale))
        plan = get_query_plan(matched_df)
        generated_code = get_query_plan(matched_df, "codegen")
    incident_side = plan.partition("BroadcastExchange")[0]
    assert (
        "BroadcastHashJoin" in incident_side
        and "Exchange" not in incident_side
        and "Python" not in plan
    )
    assert (
        max(map(int, re.findall(r"maxMethodCodeSize:(\d+)", generated_code)))
        < JIT_LIMIT_BYTES
    )


def test_stacked_counts_use_single_scan_with_column_pruning_and_filter_pushdown(spark):
    plan = get_query_plan(
        aggregates.stacked_counts(inputs.final(spark, get_data_dir("sf0.001"))),
        "formatted",
    )
    [read_schema] = re.findall(r"ReadSchema: (.*)", plan)
    assert (
        "subtipo" not in read_schema
        and "PushedFilters: [IsNotNull(dpa_parroq)]" in plan
    )


@pytest.mark.parametrize(
    "name, scans",
    [("coverage_rollup", 2), ("top_subtypes_per_canton", 1), ("top_parishes", 2)],
)
def test_reports_scan_each_table_once(spark, name, scans):
    assert (
        get_final_plan(available_queries()[name](spark, get_data_dir("sf0.001"))).count(
            "FileScan"
        )
        == scans
    )


@pytest.mark.parametrize(
    "name",
    ["lookup_place_fragments", "search_catalog_names", "suggest_catalog_matches"],
)
def test_fuzzy_searches_use_equi_joins_without_forced_broadcast(
    spark, awkward_dir, name
):
    with settings_applied(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(available_queries()[name](spark, awkward_dir))
    assert not re.search("Broadcast|Cartesian|NestedLoop", plan)


def count_sorted_rows(node, below_sort: bool = False) -> int:
    """Return the total number of input rows to the Sort nodes of an executed plan."""
    node_rows, children = 0, node.children()
    if below_sort and node.metrics().contains("numOutputRows"):
        node_rows, below_sort = node.metrics().apply("numOutputRows").value(), False
    below_sort |= node.nodeName() == "Sort"
    return node_rows + sum(
        count_sorted_rows(children.apply(i), below_sort) for i in range(children.size())
    )


def test_preview_sort_input_is_proportional_to_result_size(spark):
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        preview_df = available_queries()["preview_source_files"](
            spark, get_data_dir("sf0.1")
        )
        row_count = len(preview_df.collect())
    assert (
        row_count
        <= count_sorted_rows(preview_df._jdf.queryExecution().executedPlan())
        < 3 * row_count
    )


def count_shuffle_bytes(node) -> int:
    """Return the total shuffle bytes written by the Exchange nodes of an executed plan."""
    node_bytes = (
        node.metrics().apply("shuffleBytesWritten").value()
        if node.nodeName() == "Exchange"
        else 0
    )
    children = node.children()
    return node_bytes + sum(
        count_shuffle_bytes(children.apply(i)) for i in range(children.size())
    )


def test_double_count_audit_shuffles_fewer_bytes_than_full_row_distinct(
    spark, monkeypatch
):
    monkeypatch.setattr(duplicates, "materialize", lambda df: df)
    with settings_applied(spark, {"spark.sql.adaptive.enabled": "false"}):
        audit_df = available_queries()["double_count_audit"](
            spark, get_data_dir("sf0.01")
        )
        distinct_df = (
            inputs.history(spark, get_data_dir("sf0.01"))
            .select("source_year", *INCIDENT_FIELDS)
            .distinct()
        )
        plan = get_final_plan(audit_df)
        distinct_df.collect()
    audit_bytes, distinct_bytes = (
        count_shuffle_bytes(df._jdf.queryExecution().executedPlan())
        for df in (audit_df, distinct_df)
    )
    assert 0 < audit_bytes < 0.75 * distinct_bytes
    assert plan.count("FileScan") == 1 and "Broadcast" not in plan
    # Duplicates are partially aggregated before the shuffle, so a hot key doesn't overload one task.
    assert "partial_count" in plan.rpartition("Exchange")[2]


def test_concurrent_double_count_audits_halve_and_restore_advisory_partition_size(
    spark, monkeypatch
):
    config_key = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    history_df = inputs.history(spark, get_data_dir("sf0.001"))
    monkeypatch.setattr(
        duplicates,
        "materialize",
        lambda df: df.collect() and spark.conf.get(config_key),
    )
    with settings_applied(spark, {config_key: "8KB"}):
        assert (
            run_concurrently(
                spark, *[lambda: duplicates.double_count_audit(history_df)] * 3
            )
            == ["4096"] * 3
        )
        assert spark.conf.get(config_key) == "8KB"


def test_scratch_scope_cleans_up_folders_from_all_its_threads(spark):
    unscoped_folder = storage.create_scratch_folder(spark)
    with storage.scratch_scope(spark):
        scoped_folders = [
            storage.create_scratch_folder(spark),
            *run_concurrently(spark, lambda: storage.create_scratch_folder(spark)),
        ]
    assert [
        storage.exists(spark, folder) for folder in (unscoped_folder, *scoped_folders)
    ] == [True, False, False]


@pytest.fixture(scope="module")
def hot_dir(spark, tmp_path_factory):
    """Create skewed sample tables in which half of the incidents are duplicates of a single call."""
    skewed_dir = tmp_path_factory.mktemp("hot")
    sample_dir = get_data_dir("sf0.01")
    raw_df = inputs.raw(spark, sample_dir)
    hot_record = (
        raw_df.filter("source_year = 2025 AND length(cod_parroquia) = 6")
        .drop("unnamed_7")
        .dropna()
        .first()
        .asDict()
    )
    literal_columns = {
        name: lit(value).cast(raw_df.schema[name].dataType)
        for name, value in hot_record.items()
    }
    duplicates_df = raw_df.withColumns(literal_columns | {"row_id": xxhash64("row_id")})
    raw_df.union(duplicates_df).repartition(8).write.parquet(
        str(skewed_dir / "incidents_raw.parquet")
    )
    shutil.copy(f"{sample_dir}/parish_catalog.parquet", skewed_dir)
    return str(skewed_dir)


@pytest.mark.parametrize(
    "name", ["match_catalog_by_year", "impute_missing_service", "predict_parish_code"]
)
def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark, hot_dir, name):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings_applied(spark, skew_join_conf):
        last_join = re.search(
            r"SortMergeJoin\S*",
            get_final_plan(available_queries()[name](spark, hot_dir)),
        )
    assert last_join.group() == "SortMergeJoin(skew=true)"


def test_scratch_folders_are_unique_and_under_shared_folder(spark):
    shared_folder = storage.qualify_path(spark, storage.get_shared_folder(spark))
    first = storage.create_scratch_folder(spark)
    second = storage.create_scratch_folder(spark)
    assert (
        first != second
        and first.startswith(shared_folder)
        and second.startswith(shared_folder)
    )


def test_cluster_requires_configured_shared_folder(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: default)
    with pytest.raises(RuntimeError, match=storage.CHECKPOINT_SETTING):
        storage.create_scratch_folder(spark)


def test_local_path_on_cluster_must_be_shared_mount(spark, monkeypatch, tmp_path):
    storage.get_shared_folder(spark)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.conf, "get", lambda key, default=None: str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="Executors don't see"
    ):
        # An empty probe file simulates one on another host that the executors can't read.
        patch.setattr(
            storage,
            "write_text",
            lambda spark, path, _: storage.write_bytes(spark, path, b""),
        )
        storage.get_shared_folder(spark)
    assert storage.get_shared_folder(spark) == str(tmp_path) and not any(
        tmp_path.iterdir()
    )


def test_row_numbers_are_stable_after_shuffle_output_loss(spark):
    df = spark.range(2000).select(xxhash64("id").alias("key"))
    numbered_df = add_row_number(df, ["key"]).repartition(3, "key")
    rows_before = numbered_df.collect()
    spark._jvm.org.apache.spark.SparkEnv.get().mapOutputTracker().removeOutputsOnHost(
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .blockManagerId()
        .host()
    )
    assert sorted(numbered_df.collect()) == sorted(rows_before)
    assert [row.posicion for row in sorted(rows_before)] == list(range(1, 2001))
