"""Quarantine rows and files that cannot become movements, with the reason. The raw tables are not modified."""

from freightmart.frames import join_skewed_lookup
from freightmart.operators import screening
from freightmart.operators.loads import FILE
from freightmart.sources.folder import TableFolder
from freightmart.sources.warehouse import Warehouse


def quarantine_undated(source: TableFolder, warehouse: Warehouse) -> None:
    """Overwrite ``undated_rows`` with the raw rows that normalisation drops for a missing or invalid date."""
    # Rebalance to avoid small files: these rows are few and spread across all tasks.
    warehouse.replace(
        "undated_rows", screening.undated_rows(source.raw_tables()).hint("rebalance")
    )


def screen_files(source: TableFolder, warehouse: Warehouse) -> None:
    """Write each file's schema validation result to ``file_verdicts`` and all raw rows to ``screened_rows``.

    One job writes both the ``status=QUARANTINED`` and ``status=ACCEPTED`` partitions, so each row is in exactly one.
    """
    warehouse.replace("file_verdicts", screening.file_verdicts(source.raw_tables()))
    file_statuses = warehouse.read("file_verdicts").select(*FILE, "status", "raw_rows")
    screened = join_skewed_lookup(
        source.all_raw_rows(), file_statuses, FILE, weight="raw_rows"
    )
    warehouse.replace("screened_rows", screened, clustered=True)
