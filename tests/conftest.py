import os
from pathlib import Path

import pytest

from freightmart.session import build_session
from freightmart.sources.warehouse import Warehouse
from tests.builders import write_folder

# Without Hadoop's native library, every local file write spawns a subprocess.
_JVM_OPTIONS = (
    "-XX:ReservedCodeCacheSize=512m",
    "-XX:+UseParallelGC",
    "-Djdk.lang.Process.launchMechanism=VFORK",
)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            # Test runtime is dominated by query planning and compilation rather than data volume.
            "spark.driver.extraJavaOptions": " ".join(_JVM_OPTIONS),
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.ui.explainMode": "simple",
            "spark.sql.ui.retainedExecutions": "10",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def settings(spark):
    """Yield a function that overrides a Spark config value for the duration of the test."""
    original_conf = {}

    def set_conf(name: str, value) -> None:
        original_conf.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in reversed(original_conf.items()):
        spark.conf.set(name, value)


@pytest.fixture
def tables(tmp_path_factory):
    """Return a function that writes the given input tables to a new folder and returns its path."""
    return lambda **rows_by_table: write_folder(
        tmp_path_factory.mktemp("input"), **rows_by_table
    )


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"), file_buckets=4)
