"""Helpers for injecting a failure after a table write and comparing a warehouse with a full recomputation."""

from contextlib import contextmanager

import pytest

from freightmart.plans.model import CostModel
from freightmart.sources.catalogue import MARTS
from freightmart.sources.warehouse import Warehouse
from tests.compare import assert_tables_equal


@contextmanager
def stopped_after_writing(target_table: str):
    """Inject a failure right after ``target_table`` is written and assert that the block raises it."""

    def inject_failure(write):
        def write_then_fail(warehouse, table, *args, **kwargs):
            write(warehouse, table, *args, **kwargs)
            if table == target_table:
                raise OSError("stopped by the test")

        return write_then_fail

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        for method in ("replace", "append", "upsert"):
            patch.setattr(Warehouse, method, inject_failure(getattr(Warehouse, method)))
        yield


def collect_marts(spark, folder: str) -> dict:
    """Collect all nine marts, stored in or derived from ``folder``, as Arrow tables without ``computed_at``."""
    model = CostModel(spark, folder)
    return {name: model.mart(name).drop("computed_at").toArrow() for name in MARTS}


def assert_marts(warehouse: Warehouse, expected: dict) -> None:
    for name, expected_table in expected.items():
        assert_tables_equal(warehouse.read(name).drop("computed_at"), expected_table)
