"""Landing zone queries: workbook routing, contents and ingestion status."""

from pyspark.sql import DataFrame, SparkSession

from freightmart.operators import routing, sheets
from freightmart.plans import landing
from freightmart.plans.lookups import working_copy
from freightmart.plans.rebuild import run_summary
from freightmart.queries.results import query
from freightmart.sources.folder import TableFolder
from freightmart.sources.warehouse import Warehouse


@query
def route_landing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each storage object is a feed workbook and, if so, its target raw table."""
    source = TableFolder(spark, data_dir)
    routes = routing.route(
        source.read("landing_events").select("event_id", "object_name"), source.feeds
    )
    return routes.selectExpr(
        "event_id", "object_name", "status", "reason", "feed", "file_name", "raw_table"
    )


@query
def scan_workbook_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text of every populated cell in the selected sheet of each accepted, readable workbook."""
    return sheets.cells(_read_drops(TableFolder(spark, data_dir)))


@query
def workbook_header_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's column headers and their payload keys, flagging columns shadowed by a later one."""
    return sheets.header_keys(_read_drops(TableFolder(spark, data_dir)))


@query
def ingest_workbooks(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Ingest all workbooks into empty raw tables and return the rows of each file's latest non-empty version."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    landing.land_drops(
        warehouse, source.read("landing_events"), source.read("landing_files")
    )
    return warehouse.all_raw_rows()


@query
def ingest_run_report(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert and return the ingest log: each file drop's status (loaded, skipped or failed) and row count or reason."""
    source = TableFolder(spark, data_dir)
    warehouse = Warehouse.for_source(source, warehouse_dir)
    landing.upsert_ingest_log(warehouse, _read_drops(source))
    return warehouse.read("ingest_log").drop("finalized_at")


@query
def file_drop_to_marts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Run the full pipeline: ingest workbooks into a copy of the raw tables, rebuild all marts and reconcile to source.

    The copy and the marts are written to ``warehouse_dir`` if given, otherwise to scratch storage.
    """
    source = TableFolder(spark, data_dir)
    warehouse = working_copy(source, warehouse_dir)
    landing.ingest_and_rebuild_marts(
        warehouse, source.read("landing_events"), source.read("landing_files")
    )
    return run_summary(warehouse)


def _read_drops(source: TableFolder) -> sheets.Drops:
    return sheets.read_drops(
        source.read("landing_events"), source.read("landing_files"), source.feeds
    )
