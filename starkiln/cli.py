"""Run starkiln's jobs. Paths may be on any file system that Spark can reach."""

import argparse
import importlib
import inspect
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starkiln.errors import JobError
from starkiln.operators import profiling
from starkiln.operators.cleaning import null_non_finite
from starkiln.operators.deliveries import Deliveries
from starkiln.plans.logistics import bronze, dashboard, gold, lineage, refresh, silver
from starkiln.plans.logistics.schema import (
    DASHBOARD_VIEWS,
    EVENT_LAYOUT,
    SHIPMENT_EVENTS,
    Warehouse,
)
from starkiln.plans.pharmacy import catalogue, reports, sales
from starkiln.plans.pharmacy import warehouse as pharmacy
from starkiln.plans.pizza import exploration, export
from starkiln.plans.shapes import report as shapes
from starkiln.session import build_session
from starkiln.sources import landing
from starkiln.sources.csv_files import read_csv
from starkiln.sources.exports import export_layer
from starkiln.sources.layers import Layer
from starkiln.streaming import logistics as event_streams
from starkiln.streaming.pharmacy import stream_monthly_totals
from starkiln.streaming.updates import stream_appended_rows

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def run_refresh(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take landed CSV deliveries through bronze, silver and gold, and audit the result. Resumes a stopped run."""
    warehouse = Warehouse(spark, args.warehouse)
    source = (
        None
        if args.force
        else landing.get_landing_version(spark, args.landing, args.all_files)
    )
    loaded = bronze.loaded_files(warehouse) if args.incremental else None
    lines = landing.read_lines(spark, args.landing, args.all_files, loaded)
    refresh.refresh(lines, warehouse, source, args.incremental)
    if args.export:
        export_layer(warehouse.gold.current(), args.export)
    return refresh.audit_layers(warehouse)


def run_bronze(spark: SparkSession, args: Namespace) -> None:
    """Load the landing folder's first CSV file into bronze, and quarantine its bad lines."""
    source = landing.get_landing_version(spark, args.landing, args.all_files)
    lines = landing.read_lines(spark, args.landing, args.all_files)
    bronze.load_bronze(lines, Warehouse(spark, args.warehouse), source=source)


def run_silver(spark: SparkSession, args: Namespace) -> None:
    """Type, deduplicate and flag the stored bronze rows, and write the quality report."""
    silver.load_silver(Warehouse(spark, args.warehouse))


def run_gold(spark: SparkSession, args: Namespace) -> None:
    """Model the stored silver rows as a star."""
    warehouse = Warehouse(spark, args.warehouse)
    gold.load_gold(warehouse)
    if args.export:
        export_layer(warehouse.gold.current(), args.export)


def run_withdraw(spark: SparkSession, args: Namespace) -> DataFrame:
    """Take a faulty delivery out of silver and the star, restore the records it displaced, and audit the result."""
    warehouse = Warehouse(spark, args.warehouse)
    refresh.withdraw_delivery(warehouse, args.file_name)
    if args.export:
        export_layer(warehouse.gold.current(), args.export)
    return refresh.audit_layers(warehouse)


def run_trace(spark: SparkSession, args: Namespace) -> DataFrame:
    """Tell what became of every loaded line, and which fact row stands for it."""
    landed = landing.read_all_files(spark, args.landing) if args.landing else None
    return lineage.trace_line_lineage(Warehouse(spark, args.warehouse), landed)


def run_landing_audit(spark: SparkSession, args: Namespace) -> DataFrame:
    """List all landed files, and check the headers and lines of the CSV ones without loading them."""
    deliveries = Deliveries.of(landing.read_all_files(spark, args.landing))
    return deliveries.column_types() if args.types else deliveries.audit(EVENT_LAYOUT)


def run_dashboard(spark: SparkSession, args: Namespace) -> None:
    """Recompute the table behind every dashboard panel from the stored star."""
    views = DASHBOARD_VIEWS.read_path(spark, args.views) if args.views else None
    dashboard.refresh_dashboard(Warehouse(spark, args.warehouse), views)


def run_kpi(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate measures over the stored star under any grouping and slicers."""
    slicers = {column: values for column, *values in args.slicer}
    return dashboard.query_star(
        Warehouse(spark, args.warehouse).gold.current(), args.measures, args.by, slicers
    )


def run_profile(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the inferred type and the missing values of each column of any headed CSV file."""
    rows = null_non_finite(read_csv(spark, args.csv))
    return profiling.describe(rows) if args.numbers else profiling.profile_columns(rows)


def run_pizza_ingest(spark: SparkSession, args: Namespace) -> None:
    """Store a till export unrepaired, and quarantine its malformed lines."""
    export.ingest_csv(
        spark, args.csv, Layer(spark, args.layer, "pizza-ingest"), args.strict
    )


def run_pizza_clean(spark: SparkSession, args: Namespace) -> None:
    """Repair a till export's dates and sizes, and quarantine the rows that cannot be repaired."""
    export.clean_csv(
        spark, args.csv, Layer(spark, args.layer, "pizza-clean"), args.strict
    )


def run_pizza_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Explore a till export: size, nulls, copies, prices, outliers and correlations."""
    return exploration.eda_report(export.read_export_csv(spark, args.csv))


def run_shapes_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count measured shapes and average their size by colour."""
    return shapes.build_color_report(shapes.read_shapes_csv(spark, args.csv))


def run_pharmacy_load(spark: SparkSession, args: Namespace) -> None:
    """Build the pharmacy warehouse from the till lines, products and branches of a source folder."""
    load = pharmacy.load_snowflake if args.snowflake else pharmacy.load_star
    lines = sales.SALES_LINES.read(spark, args.data_dir)
    master = sales.MasterData.read(spark, args.data_dir)
    load(lines, master, pharmacy.pharmacy_layer(spark, args.warehouse))


def run_pharmacy_merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a later Parquet delivery of till lines into the pharmacy warehouse."""
    lines = sales.SALES_LINES.read_path(spark, args.lines)
    pharmacy.merge_sales_batch(lines, pharmacy.pharmacy_layer(spark, args.warehouse))


def run_pharmacy_changes(spark: SparkSession, args: Namespace) -> None:
    """Apply a Parquet feed of catalogue changes to the pharmacy star's product dimension."""
    changes = sales.PRODUCT_CHANGES.read_path(spark, args.changes)
    catalogue.upsert_product_changes(
        changes, pharmacy.pharmacy_layer(spark, args.warehouse)
    )


def run_pharmacy_report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Total the stored pharmacy sales by month, quarter and year."""
    return reports.warehouse_totals(
        pharmacy.pharmacy_layer(spark, args.warehouse).current(), args.by
    )


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Keep a layer up to date from an inbox: CSV files for bronze, and Parquet files or a bronze layer for others."""
    layer = Layer(spark, args.layer, "stream")
    if args.job == "bronze":
        lines = landing.read_lines_stream(spark, args.inbox, args.files_per_batch)
        query = event_streams.stream_bronze(lines, layer, args.every)
    elif args.job == "pharmacy-totals":
        if not args.master_data:
            raise JobError(
                "Name the folder with the products and branches in --master-data."
            )
        lines = sales.SALES_LINES.watch(spark, args.inbox, args.files_per_batch)
        query = stream_monthly_totals(
            lines, sales.MasterData.read(spark, args.master_data), layer, args.every
        )
    else:
        source = Layer(spark, args.inbox, "bronze")
        if source.current():
            events = stream_appended_rows(source, bronze.BRONZE_EVENTS)
        else:
            events = SHIPMENT_EVENTS.watch(spark, args.inbox, args.files_per_batch)
        query = _EVENT_STREAMS[args.job](events, layer, args.every)
    query.awaitTermination()


def run_export(spark: SparkSession, args: Namespace) -> None:
    """Put a layer's current tables under their plain names into a folder whose path stays the same."""
    export_layer(Layer(spark, args.layer, "loading").current(), args.folder)


def run_tables(spark: SparkSession, args: Namespace) -> None:
    """Print the Parquet folders that make up a layer's current tables."""
    layer = Layer(spark, args.layer, "loading")
    current = layer.current()
    listed = [
        f"{table}\t{folder}" for table in current for folder in current.folders(table)
    ]
    print(*(layer.unlisted_folders() if args.unused else listed), sep="\n")


def run_query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a ready-made query, such as logistics.quality.outlier_fences, over the source tables of a folder."""
    module, _, function = f"starkiln.plans.{args.name}".rpartition(".")
    try:
        query = getattr(importlib.import_module(module), function)
    except (ModuleNotFoundError, AttributeError):
        query = None
    if not inspect.isfunction(query) or list(inspect.signature(query).parameters)[
        :2
    ] != ["spark", "data_dir"]:
        raise JobError(f"There is no query {args.name}. The README lists them.")
    return query(spark, args.data_dir)


_EVENT_STREAMS = {
    "silver": event_streams.stream_silver,
    "hourly": event_streams.stream_hourly_figures,
    "latest-state": event_streams.stream_latest_state,
}


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("starkiln", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        run: Command, *positionals: str, gives_table: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("run_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for positional in positionals:
            command.add_argument(positional)
        if gives_table:
            command.add_argument(
                "--output", help="write the whole result to this new Parquet folder"
            )
            command.add_argument(
                "--show",
                type=int,
                default=100,
                help="without --output, the rows to print",
            )
        return command

    def flag(command: argparse.ArgumentParser, name: str, meaning: str) -> None:
        command.add_argument(name, action="store_true", help=meaning)

    all_files = (
        "--all-files",
        "load every CSV file, each by its own header, and not only the first",
    )
    export_help = (
        "afterwards, put the star's six tables into this folder for other tools"
    )
    command = add(run_refresh, "landing", "warehouse", gives_table=True)
    flag(command, *all_files)
    flag(
        command,
        "--incremental",
        "add the files that are new to all three layers instead of replacing them",
    )
    command.add_argument("--export", help=export_help)
    flag(command, "--force", "redo layers that are up to date")
    flag(add(run_bronze, "landing", "warehouse"), *all_files)
    add(run_silver, "warehouse")
    add(run_gold, "warehouse").add_argument("--export", help=export_help)
    add(run_withdraw, "warehouse", "file_name", gives_table=True).add_argument(
        "--export", help=export_help
    )
    add(run_trace, "warehouse", gives_table=True).add_argument(
        "--landing", help="add this folder's ignored lines"
    )
    flag(
        add(run_landing_audit, "landing", gives_table=True),
        "--types",
        "infer each file's column types instead",
    )
    add(run_dashboard, "warehouse").add_argument(
        "--views", help="a Parquet table of saved slicer settings"
    )
    command = add(run_kpi, "warehouse", gives_table=True)
    command.add_argument(
        "--measures",
        nargs="+",
        default=[],
        choices=dashboard.MEASURES,
        help="all by default",
    )
    command.add_argument("--by", nargs="+", default=[], metavar="COLUMN")
    command.add_argument(
        "--slicer", nargs="+", action="append", default=[], metavar=("COLUMN", "VALUE")
    )

    flag(
        add(run_profile, "csv", gives_table=True),
        "--numbers",
        "describe the numeric columns instead",
    )
    flag(
        add(run_pizza_ingest, "csv", "layer"), "--strict", "fail on any malformed line"
    )
    flag(
        add(run_pizza_clean, "csv", "layer"),
        "--strict",
        "fail on any malformed line, bad date or bad time",
    )
    add(run_pizza_report, "csv", gives_table=True)
    add(run_shapes_report, "csv", gives_table=True)

    flag(
        add(run_pharmacy_load, "data_dir", "warehouse"),
        "--snowflake",
        "normalise products and branches",
    )
    add(run_pharmacy_merge, "lines", "warehouse")
    add(run_pharmacy_changes, "changes", "warehouse")
    command = add(run_pharmacy_report, "warehouse", gives_table=True)
    command.add_argument("--by", choices=reports.BREAKDOWNS, default="branch")

    command = add(run_stream)
    command.add_argument("job", choices=["bronze", *_EVENT_STREAMS, "pharmacy-totals"])
    command.add_argument("inbox")
    command.add_argument("layer")
    command.add_argument(
        "--every",
        help="keep running, say every '5 minutes'; by default, catch up and end",
    )
    command.add_argument("--files-per-batch", type=int)
    command.add_argument(
        "--master-data",
        help="for pharmacy-totals, the source folder of products and branches",
    )

    add(run_export, "layer", "folder")
    flag(
        add(run_tables, "layer"),
        "--unused",
        "print the folders that no current table uses instead",
    )
    add(run_query, "name", "data_dir", gives_table=True)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starkiln").setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except JobError as error:
        print(f"starkiln: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.parquet(args.output)
    elif result is not None:
        result.show(args.show, truncate=False)
    return 0
