"""Command-line interface: ``python -m freightmart <command>``, or ``freightmart/__main__.py`` with spark-submit."""

import logging
import pkgutil
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from freightmart.feeds import FEEDS, Feed
from freightmart.operators.measures import IN_SCOPE, slice_measures
from freightmart.plans import analysis, landing, lookups, quarantine, rebuild, runs
from freightmart.plans.model import CostModel
from freightmart.plans.refresh import bring_up_to_date
from freightmart.queries.results import get_all_queries
from freightmart.session import build_session
from freightmart.sources.folder import TableFolder
from freightmart.sources.warehouse import (
    DEFAULT_FILE_BUCKETS,
    UnfinishedInputError,
    Warehouse,
)
from freightmart.streaming import drops, monitors, reloads, shipments, spikes
from freightmart.streaming.running import Pace

Command = Callable[[SparkSession, Namespace], DataFrame | None]

_STREAMING_JOBS = {
    "drops": drops.watch_drops,
    "drop-folder": drops.watch_drop_folder,
    "reloads": reloads.watch_reloads,
    "shipments": shipments.watch_charge_lines,
    "alerts": monitors.watch_leakage,
    "spikes": spikes.watch_spikes,
    "controls": monitors.watch_control_totals,
}


def set_up(spark: SparkSession, args: Namespace) -> DataFrame:
    """Create any missing raw tables and reseed the lookup tables from the input folder."""
    source = _open_source(spark, args)
    warehouse = Warehouse(spark, args.warehouse, args.feeds, args.file_buckets)
    lookups.seed_feeds(warehouse, source.read("dim_feed"))
    lookups.seed_capacities(warehouse, source.read("dim_capacity"))
    return warehouse.read("dim_feed")


def run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Copy the input's raw and lookup tables to the warehouse, ingest its file drops and rebuild every mart."""
    source = _open_source(spark, args)
    warehouse = lookups.working_copy(source, args.warehouse)
    landing.ingest_and_rebuild_marts(
        warehouse, source.read("landing_events"), source.read("landing_files")
    )
    run_log_df = warehouse.read_matching(
        "ingest_log", source.read("landing_events").select("event_id")
    )
    failures_df = run_log_df.filter("status = 'FAILED'").select("object_name", "detail")
    if not failures_df.isEmpty():
        raise runs.FailedDropsError(failures_df, rebuild.run_summary(warehouse))
    return rebuild.run_summary(warehouse)


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest new and overwritten workbooks from a drop folder, refresh the marts, and list this run's files."""
    warehouse = _warehouse(spark, args)
    report_df = runs.run_on_folder(warehouse, args.drop_folder)
    bring_up_to_date(warehouse)
    return report_df


def reload(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace each reloaded file's rows with its latest load in the input's raw_reloads, and refresh the marts."""
    warehouse = _warehouse(spark, args)
    landing.apply_loads(warehouse, _open_source(spark, args).read("raw_reloads"))
    return _refresh_summary(warehouse)


def edit_fleet(spark: SparkSession, args: Namespace) -> DataFrame:
    """Apply the input's fleet_spec to the capacity table, rebuild, and list the rejected edits."""
    warehouse = _warehouse(spark, args)
    lookups.apply_fleet_edits(warehouse, _open_source(spark, args).read("fleet_spec"))
    bring_up_to_date(warehouse)
    return warehouse.read("rejected_edits")


def add_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add one of --feeds to the feed registry, and rebuild."""
    warehouse = _warehouse(spark, args)
    lookups.register_feed(warehouse, _get_feed(args), args.mode, args.provider)
    return _refresh_summary(warehouse)


def clear_feed(spark: SparkSession, args: Namespace) -> DataFrame:
    """Delete one feed's raw rows and rebuild, so that its files can be re-ingested from scratch."""
    warehouse = _warehouse(spark, args)
    landing.clear_feed(warehouse, _get_feed(args))
    return _refresh_summary(warehouse)


def rebuild_marts(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the marts from the warehouse's raw tables, or run only the selected stages."""
    warehouse = _warehouse(spark, args)
    rebuild.rebuild(warehouse, warehouse, args.stages)


def screen(spark: SparkSession, args: Namespace) -> DataFrame:
    """Quarantine undated rows and files missing required columns, and list those files."""
    warehouse = _warehouse(spark, args)
    quarantine.quarantine_undated(warehouse, warehouse)
    quarantine.screen_files(warehouse, warehouse)
    return warehouse.read("file_verdicts").filter("missing_keys IS NOT NULL")


def compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files that repeated small batches leave in the given tables."""
    warehouse = _warehouse(spark, args)
    for table_name in args.tables:
        warehouse.compact(table_name)


def rebucket(spark: SparkSession, args: Namespace) -> None:
    """Change the number of file buckets to accommodate growth in monthly volume."""
    _warehouse(spark, args).rebucket(args.file_buckets)


def watch(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job from the input folder to the warehouse."""
    warehouse = _warehouse(spark, args)
    trigger_config = Pace(args.every, args.files_per_batch)
    last_run_no = runs.last_run(warehouse)
    _STREAMING_JOBS[args.job](
        _open_source(spark, args), warehouse, trigger_config
    ).awaitTermination()
    runs.require_success(runs.run_reports(warehouse).filter(f"run_no > {last_run_no}"))


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a predefined query on raw tables or on a warehouse."""
    return get_all_queries()[args.name](spark, args.input)


def measure(spark: SparkSession, args: Namespace) -> DataFrame:
    """Aggregate the named measures, grouped by any movement columns."""
    movements_df = CostModel(spark, args.input, args.feeds).movements()
    return slice_measures(movements_df, args.measures, args.by, args.where)


def ask(spark: SparkSession, args: Namespace) -> DataFrame:
    """Answer a cost question written in plain English."""
    ((_, answer_df),) = analysis.Desk(CostModel(spark, args.input, args.feeds)).ask(
        [args.question]
    )
    return answer_df


def sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run Spark SQL over a folder's tables, with the library's text parsers registered as SQL functions."""
    return analysis.run_sql(_open_source(spark, args), args.statement)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="freightmart", description="Freight cost analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *folder_args: str) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for folder_arg in folder_args:
            subparser.add_argument(f"--{folder_arg}", required=True, metavar="FOLDER")
        subparser.add_argument(
            "--feeds",
            type=pkgutil.resolve_name,
            default=FEEDS,
            help="a Feed tuple, as module:name",
        )
        subparser.add_argument(
            "--output",
            metavar="FOLDER",
            help="write the result to this new Parquet folder",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=50,
            metavar="ROWS",
            help="rows to print without --output",
        )
        return subparser

    add(set_up, "input", "warehouse").add_argument(
        "--file-buckets", type=int, default=DEFAULT_FILE_BUCKETS
    )
    add(run, "input", "warehouse")
    add(ingest, "drop-folder", "warehouse")
    add(reload, "input", "warehouse")
    add(rebuild_marts, "warehouse").add_argument(
        "--stages", nargs="+", choices=rebuild.STAGES, default=rebuild.STAGES
    )
    add(edit_fleet, "input", "warehouse")
    add_feed_cmd = add(add_feed, "warehouse")
    add_feed_cmd.add_argument("feed")
    add_feed_cmd.add_argument("--mode", required=True)
    add_feed_cmd.add_argument("--provider", required=True)
    add(clear_feed, "warehouse").add_argument("feed")
    add(screen, "warehouse")
    add(compact, "warehouse").add_argument("tables", nargs="+")
    add(rebucket, "warehouse").add_argument("file_buckets", type=int)
    watch_cmd = add(watch, "input", "warehouse")
    watch_cmd.add_argument("job", choices=_STREAMING_JOBS)
    watch_cmd.add_argument(
        "--every",
        metavar="INTERVAL",
        help='such as "1 minute"; without it, stop when caught up',
    )
    watch_cmd.add_argument("--files-per-batch", type=int)
    add(query, "input").add_argument(
        "name", choices=sorted(get_all_queries()), metavar="name", help="%(choices)s"
    )
    measure_cmd = add(measure, "input")
    measure_cmd.add_argument("measures", nargs="+")
    measure_cmd.add_argument("--by", nargs="+", default=[], metavar="COLUMN")
    measure_cmd.add_argument(
        "--where",
        default=IN_SCOPE,
        help="a SQL condition; by default, the reporting scope",
    )
    add(ask, "input").add_argument("question")
    add(sql, "input").add_argument("statement")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        _output_result(args.command(build_session(), args), args)
    except runs.FailedDropsError as error:
        _output_result(error.report, args)
        raise SystemExit(f"freightmart: {error}") from error
    except (ValueError, UnfinishedInputError) as error:
        raise SystemExit(f"freightmart: {error}") from error


def _output_result(result_df: DataFrame | None, args: Namespace) -> None:
    if result_df is not None and args.output:
        result_df.write.parquet(args.output)
    elif result_df is not None:
        result_df.show(args.show, truncate=False)


def _open_source(spark: SparkSession, args: Namespace) -> TableFolder:
    return TableFolder(spark, args.input, args.feeds)


def _warehouse(spark: SparkSession, args: Namespace) -> Warehouse:
    return Warehouse(spark, args.warehouse, args.feeds)


def _get_feed(args: Namespace) -> Feed:
    feeds_by_name = {feed.name: feed for feed in args.feeds}
    if args.feed not in feeds_by_name:
        raise ValueError(
            f"Unknown feed {args.feed}; choose from {sorted(feeds_by_name)} or pass --feeds"
        )
    return feeds_by_name[args.feed]


def _refresh_summary(warehouse: Warehouse) -> DataFrame:
    bring_up_to_date(warehouse)
    return rebuild.run_summary(warehouse)
