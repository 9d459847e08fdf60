"""Schemas and physical layouts for all tables. Reads never rely on schema inference."""

from dataclasses import dataclass

from freightmart.functions.decimals import AMOUNT_TYPE, QUOTIENT_TYPE, TOTAL_TYPE

# A partition column derived from source_file. All rows of a file share it, so replacing a file touches one bucket.
FILE_BUCKET = "file_bucket"
# A partition column derived from ingested_at, so the data rewritten for a re-sent file does not grow with history.
INGEST_MONTH = "ingest_month"
PARTITION_COLUMN_TYPES = {INGEST_MONTH: "string", FILE_BUCKET: "int"}
PERCENTAGE = "decimal(32,1)"


@dataclass(frozen=True)
class TableSpec:
    """A table's ordered column types, partition columns, sort order within files and whether nulls are rejected."""

    types: dict[str, str]
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    required: bool = False

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{column} {data_type}" for column, data_type in self.types.items()
        )


def _map_columns_to_type(data_type: str, columns: str) -> dict[str, str]:
    return dict.fromkeys(columns.split(), data_type)


_LOAD_PARTITION_COLUMNS = (INGEST_MONTH, FILE_BUCKET)
_FACT_SORT_COLUMNS = ("feed", "lane", "movement_date")
_FILE_KEY_SCHEMA = _map_columns_to_type("string", "feed source_file")
_LINEAGE_SCHEMA = {
    "source_file": "string",
    "ingested_at": "timestamp",
    "row_idx": "bigint",
}
_SHIPMENT_SCHEMA = {
    **_map_columns_to_type("string", "feed mode provider movement_id"),
    **_LINEAGE_SCHEMA,
    "movement_date": "date",
    **_map_columns_to_type(
        "string", "financial_period origin destination lane origin_country dest_country"
    ),
    "is_international": "boolean",
    **_map_columns_to_type(
        "string", "trip_type commodity equipment_type carrier customer region"
    ),
    "tonnes": AMOUNT_TYPE,
    **_map_columns_to_type(
        TOTAL_TYPE, "cost_gbp freight_gbp fuel_gbp cancellation_gbp"
    ),
    "distance_miles": AMOUNT_TYPE,
    "cost_per_tonne": QUOTIENT_TYPE,
    "capacity_tonnes": TOTAL_TYPE,
    "utilisation_pct": PERCENTAGE,
    "include_flag": "boolean",
}
_MEASURES_SCHEMA = {
    "loads": "bigint",
    "total_tonnes": TOTAL_TYPE,
    "total_cost_gbp": TOTAL_TYPE,
    "cost_per_tonne": "double",
}
_CONTROL_TOTALS_SCHEMA = {
    "raw_rows": "bigint",
    "source_cost_gbp": TOTAL_TYPE,
    "source_tonnes": TOTAL_TYPE,
}
_DAILY_CONTROL_TOTALS_SCHEMA = {
    "ingest_date": "date",
    **_CONTROL_TOTALS_SCHEMA,
    "last_ingested_at": "timestamp",
}
_FINDING_KEY_SCHEMA = {"rule_id": "string", "feed": "string", **_LINEAGE_SCHEMA}
_LANE_MEDIANS_SPEC = TableSpec(
    {"lane": "string", "loads": "bigint", "median_cpt": QUOTIENT_TYPE}
)


def _select_shipment_schema(columns: str) -> dict[str, str]:
    return {column: _SHIPMENT_SCHEMA[column] for column in columns.split()}


RAW_TABLE_SPEC = TableSpec(
    {"feed": "string", **_LINEAGE_SCHEMA, "payload_json": "string"},
    partition_by=_LOAD_PARTITION_COLUMNS,
    sort_by=("source_file", "row_idx"),
    required=True,
)

_INPUT_TABLES = {
    "raw_reloads": RAW_TABLE_SPEC,
    "dim_feed": TableSpec(
        _map_columns_to_type("string", "feed_id mode provider provider_note")
    ),
    "dim_capacity": TableSpec(
        {
            "feed": "string",
            "equipment_key": "string",
            "capacity_tonnes": TOTAL_TYPE,
            "basis": "string",
        }
    ),
    "fleet_spec": TableSpec(
        {
            "edit_id": "bigint",
            "feed": "string",
            "equipment_type": "string",
            "capacity_tonnes": TOTAL_TYPE,
            "basis": "string",
        }
    ),
    "landing_events": TableSpec(
        {
            **_map_columns_to_type("bigint", "event_id upload_id"),
            **_map_columns_to_type("string", "bucket_name object_name"),
            "finalized_at": "timestamp",
        }
    ),
    "landing_files": TableSpec(
        {"upload_id": "bigint", "content_type": "string", "content": "binary"}
    ),
}

MARTS = {
    "shipments": TableSpec(
        _SHIPMENT_SCHEMA,
        partition_by=("financial_period", FILE_BUCKET),
        sort_by=_FACT_SORT_COLUMNS,
    ),
    "movements": TableSpec(
        {
            **_SHIPMENT_SCHEMA,
            **_map_columns_to_type(
                "boolean", "has_tonnes has_cost has_capacity utilisation_in_range"
            ),
        },
        partition_by=("financial_period", FILE_BUCKET),
        sort_by=_FACT_SORT_COLUMNS,
    ),
    "lane_monthly": TableSpec(
        {
            **_select_shipment_schema("financial_period feed mode provider trip_type"),
            **_select_shipment_schema("lane origin destination is_international"),
            **_MEASURES_SCHEMA,
            **_map_columns_to_type("double", "avg_cost_per_load avg_utilisation_pct"),
        },
        partition_by=("financial_period",),
        sort_by=("feed", "lane"),
    ),
    "carrier_monthly": TableSpec(
        {
            **_select_shipment_schema("financial_period feed mode provider carrier"),
            **_MEASURES_SCHEMA,
            "avg_utilisation_pct": "double",
        }
    ),
    "kpi_monthly": TableSpec(
        {
            **_select_shipment_schema("financial_period feed mode provider trip_type"),
            **_MEASURES_SCHEMA,
            **_map_columns_to_type("double", "cost_per_load avg_utilisation_pct"),
            "loads_under_60pct_util": "bigint",
        }
    ),
    "anomalies": TableSpec(
        {
            **_map_columns_to_type("string", "rule_id rule_label"),
            **_select_shipment_schema(
                "feed mode provider movement_id source_file ingested_at row_idx movement_date"
            ),
            **_select_shipment_schema(
                "financial_period trip_type lane origin destination commodity equipment_type carrier"
            ),
            **_select_shipment_schema(
                "customer tonnes cost_gbp cost_per_tonne capacity_tonnes utilisation_pct"
            ),
            **_map_columns_to_type(QUOTIENT_TYPE, "baseline deviation"),
            "impact_score": "decimal(38,2)",
            "computed_at": "timestamp",
        },
        partition_by=("financial_period",),
        sort_by=("rule_id", "movement_date"),
    ),
    "reconciliation": TableSpec(
        {
            "feed": "string",
            **_map_columns_to_type("bigint", "raw_rows movements"),
            **_map_columns_to_type(TOTAL_TYPE, "source_cost_gbp computed_cost_gbp"),
            "cost_delta": "decimal(38,2)",
            "cost_delta_pct": "double",
            **_map_columns_to_type(TOTAL_TYPE, "source_tonnes computed_tonnes"),
            "computed_at": "timestamp",
        }
    ),
    "dq_flags": TableSpec(
        {
            **_select_shipment_schema(
                "feed mode provider movement_id source_file ingested_at row_idx movement_date"
            ),
            **_select_shipment_schema("lane tonnes cost_gbp utilisation_pct"),
            "flag_reason": "string",
        },
        partition_by=_LOAD_PARTITION_COLUMNS,
    ),
    "assumptions": TableSpec(
        {
            **_map_columns_to_type("string", "assumption_type feed equipment_key"),
            "capacity_tonnes": TOTAL_TYPE,
            **_map_columns_to_type("string", "basis note"),
        }
    ),
}

_METADATA_TABLES = {
    "ingest_log": TableSpec(
        {
            "event_id": "bigint",
            **_map_columns_to_type("string", "object_name feed raw_table status"),
            "rows_loaded": "bigint",
            "detail": "string",
            "duration_ms": "bigint",
            "finalized_at": "timestamp",
        }
    ),
    "stage_log": TableSpec(
        {
            "started_at": "timestamp",
            **_map_columns_to_type("string", "stage status detail"),
            "duration_ms": "bigint",
        }
    ),
    "run_log": TableSpec(
        {
            **_map_columns_to_type("bigint", "run_no event_id"),
            **_map_columns_to_type("string", "source_file feed status detail"),
            **_map_columns_to_type("bigint", "rows_loaded raw_rows movements"),
            "total_cost_gbp": TOTAL_TYPE,
        }
    ),
    "file_controls": TableSpec(
        {
            **_FILE_KEY_SCHEMA,
            **_CONTROL_TOTALS_SCHEMA,
            "movements": "bigint",
            **_map_columns_to_type(TOTAL_TYPE, "computed_cost_gbp computed_tonnes"),
        },
        partition_by=(FILE_BUCKET,),
    ),
    "lane_medians": _LANE_MEDIANS_SPEC,
    "finding_changes": TableSpec(
        {
            **_FINDING_KEY_SCHEMA,
            **_map_columns_to_type("string", "change_type lane"),
            "file_reloaded": "boolean",
            **_map_columns_to_type(QUOTIENT_TYPE, "old_baseline new_baseline"),
            **_map_columns_to_type(
                "decimal(38,2)", "old_impact_score new_impact_score"
            ),
        },
        partition_by=_LOAD_PARTITION_COLUMNS,
    ),
    # Append-only. A null source_file means all files of that feed.
    "changed_files": TableSpec(_FILE_KEY_SCHEMA),
    "stale_files": TableSpec(_FILE_KEY_SCHEMA),
    "stale_periods": TableSpec(_select_shipment_schema("financial_period feed")),
    "stale_lanes": TableSpec({"lane": "string", "median_moved": "boolean"}),
    "streamed_loads": TableSpec({**_FILE_KEY_SCHEMA, "ingested_at": "timestamp"}),
    "rejected_loads": TableSpec(
        {**_FILE_KEY_SCHEMA, "ingested_at": "timestamp", "reason": "string"}
    ),
    "rejected_edits": TableSpec(
        {**_INPUT_TABLES["fleet_spec"].types, "reason": "string"}
    ),
    "undated_rows": TableSpec(
        {
            "feed": "string",
            **_LINEAGE_SCHEMA,
            "reason": "string",
            "cost_gbp": AMOUNT_TYPE,
            "payload_json": "string",
        }
    ),
    "file_verdicts": TableSpec(
        {
            **_FILE_KEY_SCHEMA,
            "raw_rows": "bigint",
            **_map_columns_to_type("string", "missing_keys status"),
        }
    ),
    "screened_rows": TableSpec(
        {**RAW_TABLE_SPEC.types, "status": "string"}, partition_by=("status", "feed")
    ),
}

_STREAMING_TABLES = {
    "live_shipments": TableSpec(
        {
            **_select_shipment_schema(
                "feed source_file ingested_at row_idx movement_id movement_date origin destination"
            ),
            **_select_shipment_schema(
                "origin_country dest_country commodity equipment_type carrier customer region"
            ),
            "vehicles": AMOUNT_TYPE,
            **_select_shipment_schema(
                "tonnes cost_gbp freight_gbp fuel_gbp cancellation_gbp distance_miles include_flag"
            ),
            "date_texts": "array<string>",
            **_map_columns_to_type("bigint", "charge_lines batch_id"),
        },
        partition_by=_LOAD_PARTITION_COLUMNS,
    ),
    "live_alerts": TableSpec(
        {
            **_FINDING_KEY_SCHEMA,
            **_select_shipment_schema(
                "movement_date lane carrier tonnes cost_gbp utilisation_pct"
            ),
            "impact_score": "decimal(38,2)",
        },
        partition_by=(FILE_BUCKET,),
    ),
    "live_controls": TableSpec({"feed": "string", **_DAILY_CONTROL_TOTALS_SCHEMA}),
    "live_file_controls": TableSpec(
        {**_FILE_KEY_SCHEMA, **_DAILY_CONTROL_TOTALS_SCHEMA},
        partition_by=(FILE_BUCKET,),
    ),
    "spike_baselines": _LANE_MEDIANS_SPEC,
    "live_spikes": TableSpec(
        {
            **_select_shipment_schema(
                "feed source_file ingested_at row_idx movement_date lane carrier"
            ),
            **_select_shipment_schema("tonnes cost_gbp cost_per_tonne"),
            "baseline": QUOTIENT_TYPE,
            "baseline_loads": "bigint",
            "deviation": QUOTIENT_TYPE,
            "impact_score": "decimal(38,2)",
        },
        partition_by=_LOAD_PARTITION_COLUMNS,
    ),
}

# Input tables that are edited by hand and may therefore be CSV files.
MANUALLY_MAINTAINED_TABLES = ("dim_feed", "dim_capacity", "fleet_spec")
# Tables that track which version of each file is loaded in the raw tables.
LANDING_HISTORY_TABLES = ("ingest_log", "run_log", "streamed_loads")

TABLES = {**_INPUT_TABLES, **MARTS, **_METADATA_TABLES, **_STREAMING_TABLES}


def table(name: str) -> TableSpec:
    """Return a table's spec. The ``raw_<feed>`` tables all share one spec, so they are not listed in ``TABLES``."""
    return (
        RAW_TABLE_SPEC
        if name.startswith("raw_") and name.isidentifier()
        else TABLES[name]
    )
