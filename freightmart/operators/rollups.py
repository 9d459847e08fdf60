"""Monthly rollups of the movements in reporting scope."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from freightmart.operators.measures import (
    IN_SCOPE,
    is_measure,
    slice_measures,
    slice_totals,
    aggregate_totals,
)
from freightmart.sources.catalogue import MARTS
from freightmart.sources.scratch import materialise

ROLLUPS = ("lane_monthly", "carrier_monthly", "kpi_monthly")


def build_rollup(movements: DataFrame, name: str) -> DataFrame:
    """Build one of ``ROLLUPS`` from its schema, aggregating the measure columns and grouping by the rest."""
    return slice_measures(movements, *_get_measures_and_dimensions(name))


def compute_rollups(
    movements: DataFrame, names: Sequence[str] = ROLLUPS
) -> dict[str, DataFrame]:
    """Build several rollups in one scan of the movements by materialising totals at a grain fine enough for all."""
    if len(names) < 2:
        return {name: build_rollup(movements, name) for name in names}
    base_totals = materialise(
        aggregate_totals(
            movements.filter(IN_SCOPE), *_get_measures_and_dimensions(*names)
        )
    )
    return {
        name: slice_totals(base_totals, *_get_measures_and_dimensions(name))
        for name in names
    }


def _get_measures_and_dimensions(*names: str) -> tuple[list[str], list[str]]:
    columns = dict.fromkeys(column for name in names for column in MARTS[name].columns)
    measures = [column for column in columns if is_measure(column)]
    return measures, [column for column in columns if column not in measures]
