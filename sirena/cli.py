"""Command-line interface with one subcommand per job. Each prints its result and writes any outputs to a folder."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from sirena.operators import lookups
from sirena.operators.dashboard import DEFAULT_PARISHES
from sirena.operators.layouts import header_columns
from sirena.operators.matching import select_final_incidents
from sirena.plans import chain, consolidate, flat_folder, georeference, ingest, tables
from sirena.plans.maps import publish_boundary_layer
from sirena.plans.publish import PublishedCounts, publish_final_dataset
from sirena.queries import available_queries, inputs
from sirena.schema import FINAL_SCHEMA, PLACE_FIELDS
from sirena.session import start_session
from sirena.sources.delimited import read_headers
from sirena.sources.geojson import read_boundaries
from sirena.sources.manifest import list_files, build_size_report
from sirena.sources.outputs import OutputFolder, read_csv
from sirena.streaming.files import ingest_new_files

DEFAULT_QUERY = "top_parishes"

Result = DataFrame | dict[str, DataFrame]


def _run_manifest(spark: SparkSession, input_dir: str) -> Result:
    """List and classify the files in the year folders, and show how many files have each column."""
    files_df = list_files(spark, input_dir)
    headers_df = read_headers(files_df.filter("kind != 'ignored'"), input_dir)
    return {
        "Files": build_size_report(files_df).orderBy("file_path"),
        "Columns": header_columns(headers_df, "kind")
        .orderBy("kind", "position")
        .select("kind", "header", "files"),
    }


def _run_watch(
    spark: SparkSession, input_dir: str, output_dir: str, every: str | None
) -> Result:
    """Incrementally ingest the raw files added since the last run."""
    job = ingest_new_files(spark, input_dir, OutputFolder.at(spark, output_dir))
    if every:
        job.start(processingTime=every).awaitTermination()
    else:
        job.catch_up()
    return job.table()


def _run_georeference_flat(spark: SparkSession, **options) -> Result:
    """Clean one CSV file, or the raw files in a flat folder, and match them against one workbook."""
    return flat_folder.georeference_flat(spark, **options).coverage


def _run_finalize(
    spark: SparkSession, all_years_csv: str, output_dir: str, line_breaks: bool
) -> Result:
    """Publish the final dataset from an all-years CSV dataset."""
    history_df = read_csv(spark, all_years_csv, FINAL_SCHEMA, line_breaks)
    return publish_final_dataset(history_df, OutputFolder.at(spark, output_dir))


def _run_aggregate(
    spark: SparkSession, final_csv: str, output_dir: str, line_breaks: bool
) -> Result:
    """Publish the count tables and metadata for a final CSV dataset."""
    incidents_df = select_final_incidents(
        read_csv(spark, final_csv, FINAL_SCHEMA, line_breaks)
    )
    return PublishedCounts(OutputFolder.at(spark, output_dir)).publish(incidents_df)


def _run_export(spark: SparkSession, output_dir: str, target_dir: str) -> Result:
    """Export each published count table as a single CSV file."""
    published = PublishedCounts(OutputFolder.at(spark, output_dir))
    published.export(OutputFolder.at(spark, target_dir))
    return published.read_metadata()


def _run_dashboard(
    spark: SparkSession, output_dir: str, parishes: int, provinces: list[str] | None
) -> Result:
    """Show the dashboard views built from the published count tables."""
    return PublishedCounts(OutputFolder.at(spark, output_dir)).dashboard_views(
        parishes, provinces
    )


def _run_map(spark: SparkSession, boundaries_geojson: str, output_dir: str) -> Result:
    """Join the matched incidents in an output folder to parish boundaries and publish the map layer."""
    output = OutputFolder.at(spark, output_dir)
    incidents_df = output.read_table(georeference.MATCHED, georeference.MATCHED_SCHEMA)
    catalog_df = spark.read.parquet(output.path("catalog"))
    return publish_boundary_layer(
        incidents_df, catalog_df, read_boundaries(spark, boundaries_geojson), output
    )


def _run_lookup(
    spark: SparkSession, data_dir: str, fragments: list[str] | None, **place: str | None
) -> Result:
    """Look up a place in the raw incidents and in the catalog."""
    search_df = spark.createDataFrame(
        [{"search_id": 1, "fragments": fragments, **place}], lookups.SEARCH_SCHEMA
    )
    return {
        "Incidents": lookups.lookup_with_fallback(
            lookups.count_reported_places(inputs.raw(spark, data_dir)), search_df
        ),
        "Catalog": lookups.search_catalog(inputs.catalog(spark, data_dir), search_df),
    }


def _run_query(
    spark: SparkSession,
    data_dir: str,
    name: str,
    output_dir: str | None,
    option: list[tuple],
) -> Result:
    """Run a predefined query on a folder of Parquet tables."""
    query = available_queries()[name]
    options = dict(option)
    if "output_dir" in inspect.signature(query).parameters:
        options["output_dir"] = output_dir
    result = query(spark, data_dir, **options)
    return (
        OutputFolder.at(spark, output_dir).write_table(f"results/{name}", result)
        if output_dir
        else result
    )


def _parse_option(text: str) -> tuple:
    name, value = text.split("=", 1)
    return name, json.loads(value)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sirena", description="Clean, georeference and count emergency calls."
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=30, help="how many rows of the result to show"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, job: Callable[..., Result], *path_args: str
    ) -> argparse.ArgumentParser:
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        for path_arg in path_args:
            subparser.add_argument(path_arg)
        return subparser

    dir_args = ("input_dir", "output_dir")
    run_cmd = add_command("run", chain.files_to_aggregates, *dir_args)
    add_command("run-csv", chain.csv_chain, *dir_args)
    add_command("manifest", _run_manifest, "input_dir")
    add_command("ingest", ingest.ingest_folders, *dir_args)
    watch_cmd = add_command("watch", _run_watch, *dir_args)
    watch_cmd.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '5 minutes'",
    )
    georef_cmd = add_command(
        "georeference", georeference.georeference_folders, *dir_args
    )
    georef_cmd.add_argument(
        "--monthly-csv",
        action="store_true",
        help="also write each file's matched rows as CSV",
    )
    flat_cmd = add_command(
        "georeference-flat",
        _run_georeference_flat,
        "input_path",
        "workbook",
        "output_dir",
    )
    flat_cmd.add_argument(
        "--keep-extra-columns",
        action="store_true",
        help="carry columns beyond the seven known ones",
    )
    for cmd in (run_cmd, georef_cmd, flat_cmd):
        cmd.add_argument(
            "--date-layouts",
            nargs="+",
            default=(),
            help="further layouts to try, such as M/d/yyyy",
        )
    import_cmd = add_command("import", tables.import_folders, "input_dir", "data_dir")
    import_cmd.add_argument(
        "--time-zone", default="UTC", help="the clock by which files count as received"
    )
    import_cmd.add_argument(
        "--history-from-raw",
        action="store_true",
        help="match anew; don't use monthly outputs",
    )
    yearly_cmd = add_command(
        "consolidate-years", consolidate.consolidate_years, *dir_args
    )
    for cmd in (georef_cmd, yearly_cmd):
        cmd.add_argument(
            "--years",
            type=int,
            nargs="+",
            help="only these year folders; the outputs of others stay",
        )
    add_command("consolidate-all", consolidate.consolidate_all_years, *dir_args)
    finalize_cmd = add_command("finalize", _run_finalize, "all_years_csv", "output_dir")
    aggregate_cmd = add_command("aggregate", _run_aggregate, "final_csv", "output_dir")
    for cmd in (finalize_cmd, aggregate_cmd):
        cmd.add_argument(
            "--line-breaks",
            action="store_true",
            help="allow line breaks inside quoted values",
        )
    add_command("export", _run_export, "output_dir", "target_dir")
    dashboard_cmd = add_command("dashboard", _run_dashboard, "output_dir")
    dashboard_cmd.add_argument(
        "--parishes",
        type=int,
        default=DEFAULT_PARISHES,
        help="length of the ranking, 10 to 30",
    )
    dashboard_cmd.add_argument(
        "--provinces", nargs="+", help="provinces to follow instead of the five largest"
    )
    add_command("map", _run_map, "boundaries_geojson", "output_dir")
    lookup_cmd = add_command("lookup", _run_lookup, "data_dir")
    for level in PLACE_FIELDS:
        lookup_cmd.add_argument(f"--{level}")
    lookup_cmd.add_argument(
        "--fragments",
        nargs="+",
        help="pieces of the parish name, in case the names find nothing",
    )
    query_cmd = add_command("query", _run_query, "data_dir")
    names = sorted(available_queries())
    query_cmd.add_argument(
        "name",
        nargs="?",
        default=DEFAULT_QUERY,
        choices=names,
        metavar="name",
        help=", ".join(names),
    )
    query_cmd.add_argument(
        "--output-dir", help="where to keep the result and the query's other outputs"
    )
    query_cmd.add_argument(
        "--option",
        type=_parse_option,
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="such as n=20",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, starting a new Spark session if none is given."""
    options = vars(_build_parser().parse_args(argv))
    job = options.pop("job")
    master = options.pop("master")
    num_rows = options.pop("rows")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("sirena").setLevel(logging.INFO)
    result = job(spark or start_session(master), **options)
    for title, df in (
        result if isinstance(result, dict) else {"Result": result}
    ).items():
        print(title)
        df.show(num_rows, truncate=60)
