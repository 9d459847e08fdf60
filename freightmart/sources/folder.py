"""Read access to a folder of tables."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightmart.feeds import FEEDS, Feed
from freightmart.frames import repartition_if_small, union_all
from freightmart.functions.literals import quote
from freightmart.sources.catalogue import (
    MANUALLY_MAINTAINED_TABLES,
    MARTS,
    TABLES,
    table,
)
from freightmart.sources.files import Location


class TableFolder:
    """A folder that stores each table as a Parquet file or folder named ``<name>.parquet``.

    A manually maintained table may instead be ``<name>.csv``, with a header listing its columns in schema order.
    """

    def __init__(self, spark: SparkSession, root: str, feeds: Sequence[Feed] = FEEDS):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.feeds = tuple(feeds)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def note(self, name: str) -> Location:
        """Return the location of a small metadata text file stored alongside the tables."""
        return Location(self.spark, f"{self.root}/notes/{name}.txt")

    def is_warehouse(self) -> bool:
        return self.note("file_buckets").exists()

    def table_names(self) -> set[str]:
        return {
            name.removesuffix(".parquet")
            for name in Location(self.spark, self.root).names()
            if ".parquet" in name
        }

    def is_at(self, other: "TableFolder") -> bool:
        """Return whether both roots resolve to the same path."""
        return (
            Location(self.spark, self.root).qualified()
            == Location(self.spark, other.root).qualified()
        )

    def exists(self, name: str) -> bool:
        return Location(self.spark, self.path(name)).exists()

    def size(self, name: str) -> int:
        """Return the table's size on disk in bytes, or 0 if it does not exist."""
        return Location(self.spark, self.path(name)).size()

    def is_built(self, name: str) -> bool:
        """Return whether the table has a ``_SUCCESS`` marker from a completed write."""
        return Location(self.spark, f"{self.path(name)}/_SUCCESS").exists()

    def read(self, name: str) -> DataFrame:
        return self._scan(name).selectExpr(*self._select_list(name))

    def read_dates(self, name: str, start_date: date, end_date: date) -> DataFrame:
        """Read shipments, movements or anomalies for an inclusive date range, pruning partitions by month."""
        period_filter = F.col("financial_period").between(
            start_date.isoformat()[:7], end_date.isoformat()[:7]
        )
        return self.read(name).filter(
            period_filter & F.col("movement_date").between(start_date, end_date)
        )

    def raw(self, feed: Feed) -> DataFrame:
        """Read a feed's raw table, repartitioning it if small to parallelise payload parsing."""
        return repartition_if_small(self.read(feed.raw_table))

    def raw_tables(self) -> dict[Feed, DataFrame]:
        return {feed: self.raw(feed) for feed in self.feeds}

    def all_raw_rows(self) -> DataFrame:
        return union_all(self.read(feed.raw_table) for feed in self.feeds)

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table's existing and newly added files as a stream.

        The table must be append-only: the files of a rewritten partition would be reprocessed as new rows.
        """
        reader = self.spark.readStream.schema(table(name).ddl)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        if Location(self.spark, self.path(name)).is_file():
            # The file stream source requires a folder or a glob, so use a glob that matches only this file.
            return reader.parquet(f"{self.root}/{{{name}}}.parquet")
        return reader.option("recursiveFileLookup", True).parquet(self.path(name))

    def register_views(self, names: Collection[str] | None = None) -> None:
        """Register the folder's tables as temporary views, optionally limited to ``names``."""
        known_tables = self.table_names() & {
            *TABLES,
            *(feed.raw_table for feed in self.feeds),
        }
        for name in known_tables if names is None else known_tables.intersection(names):
            if name not in MARTS or self.is_built(name):
                supports_date_pruning = (
                    "financial_period" in table(name).partition_by
                    and "movement_date" in table(name).types
                )
                (
                    self._through_calendar(name)
                    if supports_date_pruning
                    else self.read(name)
                ).createOrReplaceTempView(name)

    def _through_calendar(self, name: str) -> DataFrame:
        """Join the table to a calendar of its months to enable dynamic partition pruning, leaving its rows unchanged.

        Spark propagates a ``movement_date`` filter to the calendar, then scans only the matching monthly partitions.
        """
        folders = Location(self.spark, self.path(name)).names()
        periods = [
            quote(folder.partition("=")[2])
            for folder in folders
            if folder.startswith("financial_period=")
        ]
        if not periods:
            return self.read(name)
        months = self.spark.sql(
            f"SELECT explode(array({', '.join(periods)})) AS financial_period"
        )
        first_day = "date(financial_period || '-01')"
        calendar = months.selectExpr(
            "*",
            f"explode(sequence({first_day}, last_day({first_day}))) AS movement_date",
        )
        joined_df = self.read(name).join(
            F.broadcast(calendar), ["financial_period", "movement_date"]
        )
        return joined_df.selectExpr(*table(name).columns)

    @staticmethod
    def _select_list(name: str) -> list[str]:
        """Build the select expressions. For ``raw_<feed>`` tables, the table name overrides the stored ``feed`` value."""
        overrides = (
            {"feed": f"{quote(name.removeprefix('raw_'))} AS feed"}
            if name not in TABLES
            else {}
        )
        return [overrides.get(column, column) for column in table(name).columns]

    def _scan(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(table(name).ddl)
        csv_path = f"{self.root}/{name}.csv"
        if (
            name in MANUALLY_MAINTAINED_TABLES
            and not self.exists(name)
            and Location(self.spark, csv_path).exists()
        ):
            return reader.csv(
                csv_path, header=True, escape='"', enforceSchema=False, mode="FAILFAST"
            )
        return reader.parquet(self.path(name))
