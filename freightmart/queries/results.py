"""What all queries have in common."""

import importlib
import pkgutil
from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from freightmart import queries

Query = Callable[[SparkSession, str], DataFrame]

_query_registry: dict[str, Query] = {}


def query(compute: Query) -> Query:
    """Publish a query. It computes in exact decimals, which become doubles only in the result."""

    @wraps(compute)
    def run(*arguments, **options) -> DataFrame:
        return cast_to_doubles(compute(*arguments, **options))

    _query_registry[compute.__name__] = run
    return run


def cast_to_doubles(rows: DataFrame) -> DataFrame:
    decimals = {
        field.name for field in rows.schema if isinstance(field.dataType, DecimalType)
    }
    return rows.selectExpr(
        *(
            f"double({name}) AS {name}" if name in decimals else name
            for name in rows.columns
        )
    )


def get_all_queries() -> dict[str, Query]:
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if not module.name.endswith("_sql"):
            importlib.import_module(module.name)
    return dict(_query_registry)


def top(rows: DataFrame, count: int, by: str, *ties: str) -> DataFrame:
    """The ``count`` rows with the greatest ``by``, nulls last; ``ties`` ascend, nulls first. No full sort is needed."""
    return rows.orderBy(F.expr(by).desc(), *ties).limit(count)
