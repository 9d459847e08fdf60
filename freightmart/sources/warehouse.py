"""Write access to a folder of tables: overwrite, append and upsert by key."""

import json
import math
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from freightmart.feeds import FEEDS, Feed
from freightmart.frames import (
    is_broadcast,
    join_lookup,
    repartition_if_small,
    union_all,
)
from freightmart.functions.cells import timestamp_to_utc_date
from freightmart.functions.literals import is_in, quote
from freightmart.sources.catalogue import (
    FILE_BUCKET,
    INGEST_MONTH,
    PARTITION_COLUMN_TYPES,
    MARTS,
    TableSpec,
    table,
)
from freightmart.sources.files import Location, TemporaryFolder
from freightmart.sources.folder import TableFolder
from freightmart.sources.scratch import create_scratch_folder

DEFAULT_FILE_BUCKETS = 16
# Target bucket size, summed across all months in a source.
_BUCKET_BYTES = 4 * 1024**3
_REWRITE_PATIENCE_SECONDS = 3600
# Below this size, shuffling a table is cheaper than the extra small files it would otherwise produce.
SMALL_TABLE_BYTES = 1024**2
_OPEN_FILES = 32
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"


class UnfinishedInputError(RuntimeError):
    """Raised when a job depends on tables that an upstream job has not finished writing."""


class Warehouse(TableFolder):
    """Plain partitioned Parquet tables, written by one application at a time.

    A non-warehouse folder that already contains tables is rejected, so only this library's tables are overwritten.
    A re-sent file rewrites its bucket within its ingest month, so choose ``file_buckets`` to keep each partition
    within a few gigabytes. The count is persisted when the warehouse is first opened; use ``rebucket`` to change it.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        feeds: Sequence[Feed] = FEEDS,
        file_buckets: int = DEFAULT_FILE_BUCKETS,
    ):
        super().__init__(spark, root, feeds)
        stored_buckets = self.note("file_buckets").read_text()
        self.file_buckets = int(stored_buckets or file_buckets)
        existing_tables = self.table_names()
        if existing_tables and not self.is_warehouse():
            raise ValueError(
                f"{root} holds tables but is no warehouse; choose an empty folder"
            )
        if orphaned_tables := {
            name for name in existing_tables if name.startswith("raw_")
        } - {feed.raw_table for feed in self.feeds}:
            raise ValueError(
                f"Pass the feeds of {sorted(orphaned_tables)} too, or their movements would be lost"
            )
        if pending_buckets := self.note("wanted_file_buckets").read_text():
            self.rebucket(int(pending_buckets))
        elif not stored_buckets:
            self.note("file_buckets").write_text(str(file_buckets))

    @classmethod
    def for_source(cls, source: TableFolder, root: str | None = None) -> "Warehouse":
        """Open a warehouse at ``root`` or in scratch storage, with the source's feeds and a bucket count sized for it."""
        max_table_bytes = max(
            map(
                source.size,
                ("landing_files", *(feed.raw_table for feed in source.feeds)),
            )
        )
        num_buckets = max(1, math.ceil(max_table_bytes / _BUCKET_BYTES))
        return cls(
            source.spark,
            root or create_scratch_folder(source.spark),
            source.feeds,
            num_buckets,
        )

    def read(self, name: str) -> DataFrame:
        """Read a table. Marts must be fully built; any other missing table is returned as an empty DataFrame."""
        self.require_finished(name)
        return super().read(name) if self.exists(name) else self._no_rows(name)

    def require_finished(self, name: str) -> None:
        """Complete any interrupted rewrite of the table, and raise if it is a missing or partially written mart."""
        self._finish_rewrite(name)
        if name in MARTS and not self.is_built(name):
            raise UnfinishedInputError(
                f"{name} is missing or unfinished; run the stage that writes it first"
            )

    def read_matching(self, name: str, keys: DataFrame) -> DataFrame:
        """Semi-join the table on all columns of ``keys``, pruning buckets if they include ``source_file``."""
        self.require_finished(name)
        if not self.exists(name):
            return self._no_rows(name)
        return self._matching(self._scan(name), keys).selectExpr(*table(name).columns)

    def raw_rows_of(
        self, files: DataFrame, feeds: Sequence[Feed] | None = None
    ) -> dict[Feed, DataFrame]:
        """Return each feed's raw rows for the given ``(feed, source_file)`` keys, partitioned for parsing."""
        files_by_feed = {
            feed: files.filter(f"feed = {quote(feed.name)}").select("source_file")
            for feed in feeds or self.feeds
        }
        return {
            feed: repartition_if_small(self.read_matching(feed.raw_table, keys))
            for feed, keys in files_by_feed.items()
        }

    def await_rewrite(self, name: str) -> None:
        """Wait for another job to finish rewriting the table's partitions."""
        deadline = time.monotonic() + _REWRITE_PATIENCE_SECONDS
        while self.note(f"rewrite_{name}").read_text().endswith("}"):
            if time.monotonic() > deadline:
                raise UnfinishedInputError(
                    f"A rewrite of {name} was stopped; run the job that writes it again"
                )
            time.sleep(1)

    def create(self, name: str) -> None:
        """Create an empty table if it does not exist."""
        if not self.exists(name):
            self.clear(name)

    def clear(self, name: str) -> None:
        self.replace(name, self._no_rows(name))

    def replace(self, name: str, df: DataFrame, clustered: bool = False) -> None:
        """Overwrite the entire table.

        Set ``clustered`` if each task's rows span only a few table partitions. The rows are then written with their
        existing distribution and order, without a shuffle or a sort.
        """
        self._finish_rewrite(name)
        self._writer(table(name), self._laid_out(table(name), df, clustered)).parquet(
            self.path(name), "overwrite"
        )

    def copy(self, name: str, source: TableFolder) -> None:
        """Overwrite the table with a copy from ``source``, shuffling only to avoid writing too many files."""
        df = source.read(name)
        self.replace(
            name,
            df,
            source.size(name) >= SMALL_TABLE_BYTES
            and self._is_clustered(table(name), df),
        )

    def append(self, name: str, df: DataFrame) -> None:
        self._finish_rewrite(name)
        self._writer(table(name), self._laid_out(table(name), df)).parquet(
            self.path(name), "append"
        )

    def stream_into(self, name: str, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer that appends each row exactly once. It must be the table's only writer."""
        writer = (
            self._conformed(table(name), df)
            .writeStream.format("parquet")
            .option("path", self.path(name))
        )
        return writer.partitionBy(*table(name).partition_by)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: DataFrame | list[DataFrame],
        at_once: bool = False,
    ) -> None:
        """Replace the existing rows that match ``keys`` with ``df``. Each keys DataFrame is joined on all its columns.

        Only partitions with matching rows are rewritten; rows for other partitions are appended, so new keys never
        trigger a rewrite. The operation is idempotent and safe to retry after an interruption. Neither ``df`` nor
        ``keys`` may read from the target table. Set ``at_once`` if ``df`` cannot be recomputed without the rows it
        replaces: its partitions are then included in the same rewrite, so a failure cannot fall between the two writes.
        """
        self.require_finished(name)
        if not self.exists(name):
            self.append(name, df)
            return
        spec = table(name)
        existing_df = self._scan(name)
        partition_path_sql = _build_partition_path_sql(spec)
        key_dfs = keys if isinstance(keys, list) else [keys]
        matched_df = union_all(
            self._matching(existing_df, key_df) for key_df in key_dfs
        )
        incoming_df = self._conformed(spec, df)
        partitions = _collect_partition_values(
            matched_df.unionByName(incoming_df) if at_once else matched_df,
            partition_path_sql,
        )
        rewrite_filter = is_in(partition_path_sql, partitions)
        if partitions:
            merged_df = self._merged(
                name,
                existing_df.filter(rewrite_filter),
                incoming_df.filter(rewrite_filter),
                key_dfs,
            )
            self._rewrite(name, merged_df, partitions)
        if not at_once and (not partitions or self._varying(spec)):
            self.append(name, incoming_df.filter(f"NOT {rewrite_filter}"))

    def delete_rows(self, name: str, keys: DataFrame) -> None:
        self.upsert(name, self._no_rows(name), keys)

    def compact(self, name: str) -> None:
        """Compact the table into well-sized files without changing its rows."""
        self.require_finished(name)
        if self._is_stream_sink(name):
            raise ValueError(
                f"The files of {name} are tracked by the stream that writes them"
            )
        self._lay_out_anew(name)

    def rebucket(self, file_buckets: int) -> None:
        """Redistribute the tables over a new bucket count. If interrupted, this resumes when the warehouse is opened."""
        if file_buckets < 1:
            raise ValueError("There must be at least one bucket")
        self.note("wanted_file_buckets").write_text(str(file_buckets))
        self.file_buckets = file_buckets
        for name in sorted(self.table_names()):
            self._finish_rewrite(name)
            is_complete = name not in MARTS or self.is_built(name)
            if (
                FILE_BUCKET in table(name).partition_by
                and is_complete
                and not self._is_stream_sink(name)
            ):
                self._lay_out_anew(name)
        self.note("file_buckets").write_text(str(file_buckets))
        self.note("wanted_file_buckets").write_text("")

    def _is_stream_sink(self, name: str) -> bool:
        return Location(self.spark, f"{self.path(name)}/_spark_metadata").exists()

    def _lay_out_anew(self, name: str) -> None:
        existing_df = self._scan(name)
        if partitions := _collect_partition_values(
            existing_df, _build_partition_path_sql(table(name))
        ):
            self._rewrite(
                name,
                self._laid_out(table(name), existing_df.hint("rebalance")),
                partitions,
            )

    def _scan(self, name: str) -> DataFrame:
        return self._load(table(name), self.path(name))

    def _load(self, spec: TableSpec, path: str) -> DataFrame:
        partition_fields = (
            f"{column} {dtype}"
            for column, dtype in PARTITION_COLUMN_TYPES.items()
            if column in spec.partition_by
        )
        return self.spark.read.schema(", ".join([spec.ddl, *partition_fields])).parquet(
            path
        )

    def _no_rows(self, name: str) -> DataFrame:
        nulls = ", ".join(
            f"cast(NULL AS {dtype}) AS {column}"
            for column, dtype in table(name).types.items()
        )
        return self.spark.sql(f"SELECT {nulls} WHERE false")

    def _bucket(self) -> str:
        return f"int(pmod(xxhash64(source_file), {self.file_buckets}))"

    def _matching(self, df: DataFrame, keys: DataFrame) -> DataFrame:
        if (
            self.file_buckets > 1
            and FILE_BUCKET in df.columns
            and "source_file" in keys.columns
        ):
            buckets = _collect_partition_values(keys, f"string({self._bucket()})")
            df = df.filter(is_in(f"string({FILE_BUCKET})", buckets))
        return join_lookup(df, keys, keys.columns, "left_semi")

    def _conformed(self, spec: TableSpec, df: DataFrame) -> DataFrame:
        def build_column_sql(column: str) -> str:
            return (
                f"coalesce({column}, raise_error('{column} is required'))"
                if spec.required
                else column
            )

        cast_exprs = [
            f"cast({build_column_sql(column)} AS {dtype}) AS {column}"
            for column, dtype in spec.types.items()
        ]
        partition_exprs = {
            INGEST_MONTH: f"date_format({timestamp_to_utc_date('ingested_at')}, 'yyyy-MM')",
            FILE_BUCKET: self._bucket(),
        }
        return df.selectExpr(
            *cast_exprs,
            *(
                f"{sql} AS {name}"
                for name, sql in partition_exprs.items()
                if name in spec.partition_by
            ),
        )

    def _varying(self, spec: TableSpec) -> list[str]:
        """Return the partition columns that can take more than one value."""
        return [
            column
            for column in spec.partition_by
            if column != FILE_BUCKET or self.file_buckets > 1
        ]

    def _is_clustered(self, spec: TableSpec, df: DataFrame) -> bool:
        """Return whether each task can keep a file open for every partition it writes to."""
        task_partitions_df = (
            self._conformed(spec, df)
            .selectExpr("spark_partition_id() AS task", *self._varying(spec))
            .distinct()
        )
        return (
            task_partitions_df.groupBy("task")
            .count()
            .filter(f"count > {_OPEN_FILES}")
            .isEmpty()
        )

    def _laid_out(
        self, spec: TableSpec, df: DataFrame, clustered: bool = False
    ) -> DataFrame:
        df = self._conformed(spec, df)
        partition_columns = self._varying(spec)
        if clustered:
            return df
        # Unlike a repartition, a rebalance splits a skewed partition across multiple tasks.
        return _sort_within_partitions(
            spec, df.hint("rebalance", *partition_columns) if partition_columns else df
        )

    def _merged(
        self,
        name: str,
        existing_df: DataFrame,
        incoming_df: DataFrame,
        key_dfs: list[DataFrame],
    ) -> DataFrame:
        """Union the existing rows that match no key with ``incoming_df``, partitioned and sorted for writing.

        Retained rows are already clustered by partition and sorted when read, and stay so unless a join shuffles them.
        """
        for keys in key_dfs:
            existing_df = join_lookup(existing_df, keys, keys.columns, "left_anti")
        if self.size(name) >= SMALL_TABLE_BYTES and all(map(is_broadcast, key_dfs)):
            return self._laid_out(table(name), incoming_df).unionByName(existing_df)
        return self._laid_out(table(name), existing_df.unionByName(incoming_df))

    @staticmethod
    def _writer(
        spec: TableSpec, df: DataFrame, overwrite_mode: str = "static"
    ) -> DataFrameWriter:
        # Without concurrent file writers, Spark sorts each task's rows by partition, which makes large tasks spill.
        if df.sparkSession.conf.get(_OPEN_FILES_SETTING, None) is None:
            df.sparkSession.conf.set(_OPEN_FILES_SETTING, _OPEN_FILES)
        writer = df.write.options(
            partitionOverwriteMode=overwrite_mode, compression="zstd"
        )
        writer = writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        return writer.partitionBy(*spec.partition_by) if spec.partition_by else writer

    def _rewrite(self, name: str, df: DataFrame, partitions: list[str]) -> None:
        """Overwrite ``partitions`` with ``df``, which must already be partitioned and sorted for writing.

        Spark deletes a partition before moving the new files in, so a failure in between would lose the retained
        rows. To allow recovery, the rows are staged first and a marker file points to them until they are published.
        """
        spec = table(name)
        staging_folder = TemporaryFolder(self.spark, f"{self.root}/staging")
        staged = staging_folder.new_child()
        self._writer(spec, df).parquet(staged)
        pending = {"staged": staged.removeprefix(self.root), "partitions": partitions}
        self.note(f"rewrite_{name}").write_text(json.dumps(pending))
        self._finish_rewrite(name)
        staging_folder.remove()

    def _finish_rewrite(self, name: str) -> None:
        marker = self.note(f"rewrite_{name}")
        # A truncated marker means the rewrite was interrupted before any data was overwritten.
        if (text := marker.read_text()).endswith("}"):
            pending = json.loads(text)
            self._publish(name, self.root + pending["staged"], pending["partitions"])
            marker.write_text("")

    def _publish(self, name: str, staged: str, partitions: list[str]) -> None:
        spec = table(name)
        self._writer(spec, self._load(spec, staged), "dynamic").parquet(
            self.path(name), "overwrite"
        )
        for partition_path in partitions:
            if not Location(self.spark, f"{staged}/{partition_path}").exists():
                self._empty_partition(name, partition_path)

    def _empty_partition(self, name: str, partition_path: str) -> None:
        """Truncate a single partition, since dynamic overwrite skips partitions that receive no rows."""
        spec = table(name)
        view = f"{name}_{uuid.uuid4().hex}"
        partition_values = (part.split("=") for part in partition_path.split("/"))
        partition_spec = ", ".join(
            f"{column} = {quote(value)}" for column, value in partition_values
        )
        nulls = ", ".join(
            "NULL" for column in spec.columns if column not in spec.partition_by
        )
        self._scan(name).createTempView(view)
        try:
            self.spark.sql(
                f"INSERT OVERWRITE {view} PARTITION ({partition_spec}) SELECT {nulls} WHERE false"
            )
        finally:
            self.spark.catalog.dropTempView(view)


def _sort_within_partitions(spec: TableSpec, df: DataFrame) -> DataFrame:
    return (
        df.sortWithinPartitions(*spec.partition_by, *spec.sort_by)
        if spec.sort_by
        else df
    )


def _build_partition_path_sql(spec: TableSpec) -> str:
    """Build SQL for a row's partition path relative to the table. The path is empty for unpartitioned tables."""
    parts = [f"concat('{column}=', string({column}))" for column in spec.partition_by]
    return f"concat_ws('/', {', '.join(parts)})" if parts else "''"


def _collect_partition_values(df: DataFrame, value: str) -> list[str]:
    """Collect the distinct values of an expression over partition columns (at most one per partition)."""
    return sorted(text for (text,) in df.selectExpr(value).distinct().collect())
