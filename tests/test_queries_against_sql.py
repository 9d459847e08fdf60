"""Compare each query that has reference SQL against that SQL on the sample, edge-case and empty datasets."""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import pytest

from freightmart import frames
from freightmart.queries import audit, audit_sql, leakage, leakage_sql
from freightmart.queries.results import get_all_queries
from tests.awkward import write_awkward_folder
from tests.builders import write_folder
from tests.compare import assert_tables_equal, run_duckdb_sql

QUERIES = get_all_queries()
SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (
        sql := getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
    )
}
ORDERED_QUERIES = {
    *(
        "anomaly_digest",
        "anomaly_exposure",
        "assumption_influence",
        "assumptions_register",
        "capacity_range_by_feed",
    ),
    *(
        "cost_per_load",
        "dearest_lanes",
        "dq_by_feed_reason",
        "dq_by_reason",
        "emptiest_carriers",
        "eu_charge_types",
    ),
    *(
        "eu_trade_lanes",
        "feed_completeness",
        "monthly_cost_trend",
        "monthly_under_utilised",
        "providers_by_mode",
    ),
    *(
        "rail_cancellation_routes",
        "rail_commodity_split",
        "reconciliation_proof",
        "seed_capacity_assumptions",
    ),
    *(
        "seed_feed_registry",
        "top_carrier_spend",
        "top_lane_spend",
        "uk_scope_share",
        "uk_top_carriers",
    ),
    "utilisation_bands",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def folder(request, data_root, tmp_path_factory) -> Path:
    if request.param == "sample":
        return data_root / "sf0.01"
    write_dataset = write_awkward_folder if request.param == "awkward" else write_folder
    return Path(write_dataset(tmp_path_factory.mktemp(request.param)))


@pytest.fixture(scope="module")
def results(request, spark, folder) -> dict[str, Future]:
    """Return a future of (Spark, DuckDB) results per selected query. Small queries mostly wait, so run concurrently."""

    def run_query_and_sql(name: str) -> tuple:
        return QUERIES[name](spark, str(folder)).toArrow(), run_duckdb_sql(
            SQL_BY_QUERY[name], folder
        )

    tests = [
        test
        for test in request.session.items
        if test.function is test_query_equals_its_sql
    ]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query_and_sql, name)
            for name in sorted({test.callspec.params["name"] for test in tests})
        }


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_query_equals_its_sql(results, name):
    assert_tables_equal(*results[name].result(), ordered=name in ORDERED_QUERIES)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (leakage.detect_anomalies, leakage_sql.UNSTAMPED_ANOMALIES),
        (audit.reconcile_to_source, audit_sql.UNSTAMPED_RECONCILIATION),
    ],
    ids=["anomalies", "reconciliation"],
)
def test_timestamped_query_matches_sql_with_single_computed_at(
    spark, folder, query, sql
):
    result = query(spark, str(folder)).toArrow()
    assert_tables_equal(result.drop_columns("computed_at"), run_duckdb_sql(sql, folder))
    assert len(result["computed_at"].unique()) <= 1
    assert result["computed_at"].null_count == 0


@pytest.mark.parametrize(
    "name", ["build_movements", "anomaly_digest", "stream_control_totals"]
)
def test_results_do_not_depend_on_session_settings(spark, settings, folder, name):
    settings("spark.sql.session.timeZone", "America/Los_Angeles")
    settings("spark.sql.ansi.enabled", False)
    settings("spark.sql.adaptive.enabled", False)
    assert_tables_equal(
        QUERIES[name](spark, str(folder)), run_duckdb_sql(SQL_BY_QUERY[name], folder)
    )


@pytest.mark.parametrize(
    "name",
    [
        "anomaly_source_rows",
        "double_counted_rows",
        "eu_shipment_conflicts",
        "quarantine_undated_rows",
        "reload_row_changes",
    ],
)
def test_results_match_sql_when_only_hot_keys_can_be_broadcast(
    spark, settings, monkeypatch, folder, name
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(frames, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(frames, "HOT_KEYS", 3)
    assert_tables_equal(
        QUERIES[name](spark, str(folder)), run_duckdb_sql(SQL_BY_QUERY[name], folder)
    )


def test_only_queries_with_dedicated_tests_lack_reference_sql():
    workbook_queries = {
        "scan_workbook_cells",
        "workbook_header_keys",
        "ingest_workbooks",
        "ingest_run_report",
    }
    end_to_end_queries = {"file_drop_to_marts", "stream_file_drops"}
    timestamped_queries = {"detect_anomalies", "reconcile_to_source"}
    approximate_queries = {
        "lane_median_approx",
        "cost_spikes_approx",
        "cost_per_tonne_distribution",
        "capacity_from_loads",
    }
    procedural_queries = {
        "load_consolidation",
        "cheapest_lane_chains",
        "expected_leg_cost",
        "answer_english_question",
        "backhaul_matches",
    }
    assert (
        set(QUERIES) - set(SQL_BY_QUERY)
        == workbook_queries
        | end_to_end_queries
        | timestamped_queries
        | approximate_queries
        | procedural_queries
    )
    assert ORDERED_QUERIES <= set(SQL_BY_QUERY)
