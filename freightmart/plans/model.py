"""Read access to the cost model over a folder of tables."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from freightmart.feeds import FEEDS, Feed
from freightmart.functions.literals import is_in
from freightmart.operators import anomalies, capacity, normalise, quality
from freightmart.operators.measures import IN_SCOPE
from freightmart.operators.rollups import build_rollup
from freightmart.plans.freshness import get_stale_marts
from freightmart.sources.catalogue import MARTS
from freightmart.sources.folder import TableFolder
from freightmart.sources.scratch import keep_only_result, materialise, scratch_scope
from freightmart.sources.warehouse import UnfinishedInputError, Warehouse


class CostModel:
    """Exposes each mart as a DataFrame, read from storage if complete and up to date and recomputed otherwise.

    The same report can therefore run on a built warehouse, with no JSON parsing, or on raw tables alone.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, feeds: Sequence[Feed] = FEEDS
    ):
        self.folder = TableFolder(spark, data_dir, feeds)

    def is_stored(self, name: str) -> bool:
        """Return whether the mart is built and up to date."""
        return self.folder.is_built(name) and name not in self._outdated

    def mart(self, name: str) -> DataFrame:
        """Read or derive one of the nine ``MARTS``."""
        if self.is_stored(name):
            return self.folder.read(name)
        derived = self._derive(name)
        columns = MARTS[name].columns
        return derived if derived.columns == columns else derived.selectExpr(*columns)

    def store(self, name: str, warehouse_dir: str | None) -> DataFrame:
        """Ensure the mart is stored in ``warehouse_dir``, or in scratch storage if none is given, and read it back."""
        warehouse = Warehouse.for_source(self.folder, warehouse_dir)
        if not (warehouse.is_at(self.folder) and self.is_stored(name)):
            with scratch_scope(warehouse.spark):
                warehouse.replace(name, self.mart(name))
        return warehouse.read(name)

    def movements(self) -> DataFrame:
        return self.mart("movements")

    def in_scope(self) -> DataFrame:
        return self.movements().filter(IN_SCOPE)

    def movements_of(self, feeds: Sequence[Feed]) -> DataFrame:
        """Return the movements for ``feeds`` without listing or reading the other feeds' raw tables."""
        if self.is_stored("movements"):
            return self.movements().filter(is_in("feed", (feed.name for feed in feeds)))
        return normalise.with_quality_flags(derive_shipments(self._inputs, feeds=feeds))

    def lane_medians(self) -> DataFrame:
        """Return each lane's median cost per tonne as a materialised table."""
        if self.is_stored("anomalies") and self.folder.is_built("lane_medians"):
            return self.folder.read("lane_medians")
        return keep_only_result(anomalies.lane_medians)(self.movements())

    def anomalies(self, *columns: str) -> DataFrame:
        """Return the given anomaly ``columns``. Unused columns are pruned before writing to scratch storage."""
        if self.is_stored("anomalies"):
            return self.folder.read("anomalies").selectExpr(*columns)

        @keep_only_result
        def detect(in_scope: DataFrame) -> DataFrame:
            stored = self.for_many_passes(in_scope)
            return anomalies.detect_anomalies(
                stored, materialise(anomalies.lane_medians(stored))
            ).selectExpr(*columns)

        input_columns = [
            name
            for name in MARTS["movements"].columns
            if name in (*anomalies.RULE_INPUT_COLUMNS, *columns)
        ]
        return detect(self.in_scope().selectExpr(*input_columns))

    def for_many_passes(self, movements: DataFrame) -> DataFrame:
        """Materialise a selection of movements for repeated scans, unless the movements mart is already stored."""
        return movements if self.is_stored("movements") else materialise(movements)

    @cached_property
    def _outdated(self) -> set[str]:
        return get_stale_marts(self.folder)

    @cached_property
    def _inputs(self) -> TableFolder:
        """The source folder for derived marts. A warehouse must hold the raw rows of exactly these feeds."""
        if not self.folder.is_warehouse():
            return self.folder
        if not any(self.folder.exists(feed.raw_table) for feed in self.folder.feeds):
            raise UnfinishedInputError(
                f"{self.folder.root} lacks a current mart and has no raw rows; rebuild it first"
            )
        return Warehouse(self.folder.spark, self.folder.root, self.folder.feeds)

    def _derive(self, name: str) -> DataFrame:
        match name:
            case "shipments":
                return derive_shipments(self._inputs)
            case "movements":
                return normalise.with_quality_flags(self.mart("shipments"))
            case "anomalies":
                return self.anomalies(*MARTS[name].columns)
            case "reconciliation":
                return quality.reconciliation(
                    quality.file_controls(self._inputs.raw_tables(), self.movements())
                )
            case "dq_flags":
                return quality.flag_movements(self.movements())
            case "assumptions":
                return derive_assumptions(self.folder)
            case _:
                return build_rollup(self.movements(), name)


def derive_shipments(
    source: TableFolder, lookups: TableFolder | None = None, feeds: Sequence[Feed] = ()
) -> DataFrame:
    """Build shipments from the raw tables in ``source``, using its lookup tables unless ``lookups`` is given."""
    lookups = lookups or source
    raw_tables = {feed: source.raw(feed) for feed in feeds or source.feeds}
    return normalise.shipments(
        raw_tables, lookups.read("dim_feed"), lookups.read("dim_capacity")
    )


def derive_assumptions(source: TableFolder) -> DataFrame:
    return capacity.assumptions(source.read("dim_feed"), source.read("dim_capacity"))
