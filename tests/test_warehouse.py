"""Tests for warehouse upserts, crash recovery and scratch storage."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter, SparkSession

from freightmart import frames
from freightmart.sources import scratch
from freightmart.sources import warehouse as storage
from freightmart.sources.catalogue import RAW_TABLE_SPEC
from freightmart.sources.warehouse import UnfinishedInputError, Warehouse
from tests.builders import make_uk_leg_payload, make_raw_rows
from tests.compare import sorted_rows


def raw(spark: SparkSession, **payloads_by_file: str):
    rows = [
        row
        for name, payloads in payloads_by_file.items()
        for row in make_raw_rows("rail", name, list(payloads))
    ]
    return spark.createDataFrame(rows, RAW_TABLE_SPEC.ddl)


def list_data_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.path("raw_rail")).rglob("part-*.parquet"))


def upsert(warehouse: Warehouse, df) -> None:
    warehouse.upsert("raw_rail", df, df.select("source_file"))


@pytest.fixture
def stored(spark, warehouse) -> dict[str, str]:
    payloads_by_file = dict.fromkeys("abcdefghijkl", "123")
    warehouse.replace("raw_rail", raw(spark, **payloads_by_file))
    return payloads_by_file


@pytest.fixture
def written(monkeypatch) -> list:
    """Capture the optimised logical plan of each subsequent Parquet write, with small-table handling disabled."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().optimizedPlan())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    monkeypatch.setattr(storage, "SMALL_TABLE_BYTES", 0)
    return plans


def shuffles_or_sorts_stored_rows(plan) -> bool:
    """Return whether the plan sorts or rebalances rows read from Parquet."""
    if plan.nodeName() in ("Sort", "RebalancePartitions"):
        return "parquet" in plan.toString()
    return any(
        shuffles_or_sorts_stored_rows(plan.children().apply(index))
        for index in range(plan.children().size())
    )


@pytest.mark.parametrize("few_keys", [True, False])
def test_upsert_repartitions_retained_rows_only_after_shuffle_join(
    spark, warehouse, stored, written, monkeypatch, few_keys
):
    if not few_keys:
        monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", -1)
    key_dfs = [
        spark.sql("SELECT 'landing/rail/a.xlsx' AS source_file"),
        spark.sql("SELECT 3L AS row_idx"),
    ]
    warehouse.upsert("raw_rail", raw(spark, a="9"), key_dfs)
    assert shuffles_or_sorts_stored_rows(written[0]) != few_keys
    assert sorted_rows(warehouse.read("raw_rail")) == sorted_rows(
        raw(spark, **dict.fromkeys(stored, "12") | {"a": "9"})
    )


def test_staged_rows_are_published_without_another_sort(
    spark, warehouse, stored, written
):
    warehouse.compact("raw_rail")
    assert [shuffles_or_sorts_stored_rows(plan) for plan in written] == [True, False]
    assert int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")) > 1
    assert sorted_rows(warehouse.read("raw_rail")) == sorted_rows(raw(spark, **stored))


def test_upsert_of_existing_file_rewrites_only_its_bucket(spark, warehouse, stored):
    files_before = list_data_files(warehouse)
    for _ in range(2):
        upsert(warehouse, raw(spark, a="9"))
        assert sorted_rows(warehouse.read("raw_rail")) == sorted_rows(
            raw(spark, **{**stored, "a": "9"})
        )
    assert not list(Path(warehouse.root).glob("staging/*"))
    assert len({path.parent for path in files_before}) > 1
    assert len({path.parent for path in files_before - list_data_files(warehouse)}) == 1


def test_upsert_write_amplification_does_not_grow_with_history(spark, tmp_path):
    def measure_rewritten_bytes(months: int) -> int:
        warehouse = Warehouse(spark, str(tmp_path / str(months)), file_buckets=1)
        files = (
            make_raw_rows("rail", f"{name}{month}", list("123"), 24 * 31 * month)
            for name in "abc"
            for month in range(months)
        )
        warehouse.replace(
            "raw_rail",
            spark.createDataFrame(
                [row for rows in files for row in rows], RAW_TABLE_SPEC.ddl
            ),
        )
        sizes = {path: path.stat().st_size for path in list_data_files(warehouse)}
        upsert(warehouse, raw(spark, a0="9"))
        return sum(size for path, size in sizes.items() if not path.exists())

    assert measure_rewritten_bytes(20) == measure_rewritten_bytes(2) > 0


def test_interrupted_rebucket_completes_on_reopen(
    spark, warehouse, stored, monkeypatch
):
    def interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "_publish", interrupt)
        warehouse.rebucket(2)
    reopened = Warehouse(spark, warehouse.root)
    upsert(reopened, raw(spark, a="9", b="9"))
    assert sorted_rows(reopened.read("raw_rail")) == sorted_rows(
        raw(spark, **{**stored, "a": "9", "b": "9"})
    )
    assert set(
        sorted_rows(spark.read.parquet(warehouse.path("raw_rail")), "file_bucket")
    ) == {(0,), (1,)}


def test_payloads_compress_better_than_with_default_parquet_settings(spark, tmp_path):
    payloads = [
        make_uk_leg_payload(purchase_cost=str(number * 7919 % 10_007))
        for number in range(2000)
    ]
    df = spark.createDataFrame(make_raw_rows("rail", "a", payloads), RAW_TABLE_SPEC.ddl)
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), file_buckets=1)
    warehouse.replace("raw_rail", df)
    df.coalesce(1).write.parquet(str(tmp_path / "plain"))
    assert warehouse.size("raw_rail") < 0.6 * sum(
        path.stat().st_size for path in tmp_path.glob("plain/part-*")
    )


def test_upsert_of_new_file_does_not_rewrite_existing_data(spark, warehouse, stored):
    files_before = list_data_files(warehouse)
    upsert(warehouse, raw(spark, new="9"))
    assert files_before < list_data_files(warehouse)
    assert sorted_rows(warehouse.read("raw_rail")) == sorted_rows(
        raw(spark, **stored, new="9")
    )


def test_compaction_preserves_rows_in_one_file_per_bucket(spark, warehouse, stored):
    for name in "xyz":
        upsert(warehouse, raw(spark, **{name: "9"}))
    warehouse.compact("raw_rail")
    assert len(list_data_files(warehouse)) <= warehouse.file_buckets
    assert sorted_rows(warehouse.read("raw_rail")) == sorted_rows(
        raw(spark, **stored, x="9", y="9", z="9")
    )


def test_delete_clears_partitions_with_no_remaining_rows(spark, warehouse, stored):
    to_delete_df = raw(spark, **{name: "1" for name in stored if name != "a"})
    warehouse.delete_rows("raw_rail", to_delete_df.select("source_file"))
    assert sorted_rows(warehouse.read("raw_rail")) == sorted_rows(raw(spark, a="123"))
    warehouse.delete_rows("raw_rail", raw(spark, a="1").select("source_file"))
    assert warehouse.read("raw_rail").count() == 0


def test_interrupted_partition_swap_recovers_without_data_loss(
    spark, warehouse, stored, monkeypatch
):
    def clear_partition_and_interrupt(self, name, staged, partitions):
        for path in (Path(self.path(name)) / partitions[0]).glob("part-*"):
            path.unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "_publish", clear_partition_and_interrupt)
        upsert(warehouse, raw(spark, a="9"))
    reopened = Warehouse(spark, warehouse.root)
    assert sorted_rows(reopened.read("raw_rail")) == sorted_rows(
        raw(spark, **{**stored, "a": "9"})
    )


def test_replace_overwrites_entire_table_in_dynamic_overwrite_mode(
    spark, settings, warehouse, stored
):
    settings("spark.sql.sources.partitionOverwriteMode", "dynamic")
    warehouse.replace("raw_rail", raw(spark, a="9"))
    assert sorted_rows(warehouse.read("raw_rail")) == sorted_rows(raw(spark, a="9"))


def test_create_preserves_rows_and_clear_preserves_schema(warehouse, stored):
    warehouse.create("raw_rail")
    assert warehouse.read("raw_rail").count() == 3 * len(stored)
    warehouse.clear("raw_rail")
    assert (warehouse.read("raw_rail").count(), warehouse.read("raw_rail").columns) == (
        0,
        RAW_TABLE_SPEC.columns,
    )


def test_bucket_count_is_fixed_at_first_use(spark, warehouse):
    assert (
        Warehouse(spark, warehouse.root, file_buckets=99).file_buckets
        == warehouse.file_buckets
    )


def test_rejects_non_warehouse_folder_with_existing_tables(spark, tables):
    with pytest.raises(ValueError, match="no warehouse"):
        Warehouse(spark, tables())


def test_append_rejects_null_in_required_raw_column(spark, warehouse):
    with pytest.raises(Exception, match="payload_json is required"):
        warehouse.append(
            "raw_rail", raw(spark, a="1").replace("1", None, "payload_json")
        )


def test_reading_missing_mart_raises(warehouse):
    with pytest.raises(UnfinishedInputError):
        warehouse.read("movements")


def test_scratch_scope_uses_checkpoint_dir_and_cleans_up_on_exit(
    spark, settings, tmp_path
):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    settings("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "of another job").mkdir()
    with scratch.scratch_scope(spark):
        df = scratch.materialise(spark.range(5))
        assert df.count() == 5
        assert all(str(tmp_path) in path for path in df.inputFiles())
    assert [path.name for path in tmp_path.iterdir()] == ["of another job"]


def test_keep_only_result_deletes_intermediate_data(spark, settings, tmp_path):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    settings("spark.checkpoint.dir", str(tmp_path))
    result_df = scratch.keep_only_result(
        lambda df: scratch.materialise(df).filter("id > 2")
    )(spark.range(5))
    assert result_df.count() == 2 and len(list(tmp_path.rglob("rows"))) == 1


def test_scratch_folder_requires_checkpoint_dir_on_cluster(
    spark, settings, monkeypatch
):
    settings("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    settings("spark.checkpoint.dir", "")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.create_scratch_folder(spark)
