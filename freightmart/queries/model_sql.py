"""DuckDB reference implementation of the cost model, used to test the Spark jobs.

It shares no code with the Spark jobs and uses a different approach: payloads are unpivoted into key-value rows, each
distinct string is parsed once, and division uses integers scaled by 10^9. Each query module's ``*_sql`` counterpart
builds on this module.
"""

# Both engines return timestamps as UTC wall-clock times.
INGESTED_AT = "make_timestamp(epoch_us(ingested_at)) AS ingested_at"
ROW_KEY_COLUMNS = "feed, source_file, ingested_at, row_idx"


def cast_to_doubles(source_sql: str, columns: str) -> str:
    """Wrap ``source_sql`` in a query that casts the space-separated decimal ``columns`` to doubles."""
    casts = ", ".join(f"{column}::DOUBLE AS {column}" for column in columns.split())
    return f"SELECT * REPLACE ({casts}) FROM ({source_sql})"


def build_division_sql(dividend: str, divisor: str, scale: int) -> str:
    """Build SQL for exact division, rounded half away from zero to ``scale`` places. A zero divisor yields null."""
    numerator, denominator = (
        f"(({value})::DECIMAL(28, 9) * 1000000000)::HUGEINT"
        for value in (dividend, divisor)
    )
    magnitude = f"(2 * abs({numerator}) * {10**scale} + abs({denominator})) // nullif(2 * abs({denominator}), 0)"
    return f"((sign({numerator}) * sign({denominator}) * ({magnitude}))::DECIMAL(28, 0) * {10**-scale:.{scale}f})"


def raw_rows(*feeds: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{feed}' AS feed, source_file, {INGESTED_AT}, row_idx, payload_json FROM raw_{feed}"
        for feed in feeds
    )


def cells(raw_sql: str) -> str:
    """Build SQL that unpivots payloads to one row per key, with numeric, date, trimmed, title-case and clean values."""
    whitespace = r"\t-\r \x{85}\pZ"
    delimiters = whitespace + r"""\[\](){}/|\\<>!?@"^#$&~_,.:;*%+\-"""

    def build_title_case_sql(column: str) -> str:
        words = (
            f"regexp_extract_all(lower({column}), '[^{delimiters}]*[{delimiters}]?')"
        )
        return f"array_to_string([upper(word[1]) || word[2:] FOR word IN {words}], '')"

    return rf"""
        WITH objects AS (
            SELECT *, CASE WHEN json_valid(payload_json) THEN payload_json END::JSON AS document FROM ({raw_sql})
        ), pairs AS MATERIALIZED (
            SELECT {ROW_KEY_COLUMNS}, unnest(json_keys(document)) AS field_key, unnest(document ->> '$.*') AS text
            FROM objects WHERE json_type(document) = 'OBJECT'
        ), texts AS (
            SELECT text, trim(text, ' ') AS bare, regexp_replace(text, '^[{whitespace}]+|[{whitespace}]+$', '', 'g') AS trimmed,
                regexp_extract(
                    bare, '^(\d{{4}}-\d\d?-\d\d?)(?:[ T](\d\d?:\d\d?:\d\d?)(?:\.\d+)?(?:Z|([+-])(\d\d):(\d\d))?)?$',
                    ['date', 'time', 'sign', 'hours', 'minutes']
                ) AS moment
            FROM (SELECT DISTINCT text FROM pairs)
        ), readings AS (
            SELECT text, trimmed, {build_title_case_sql("text")} AS titled, {build_title_case_sql("trimmed")} AS clean,
                CASE WHEN regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    THEN TRY_CAST(bare AS DECIMAL(28, 9)) END AS number,
                (
                    try_strptime(moment.date || ' ' || coalesce(nullif(moment.time, ''), '0:0:0'), '%Y-%m-%d %H:%M:%S')
                    - to_minutes(coalesce(
                        TRY_CAST(moment.sign || moment.hours AS INT) * 60
                        + TRY_CAST(moment.sign || moment.minutes AS INT), 0))
                )::DATE AS any_day, if(year(any_day) BETWEEN 1 AND 9999, any_day, NULL) AS day
            FROM texts
        )
        SELECT * FROM pairs LEFT JOIN readings USING (text)"""


def _build_feed_field_sql(value_expr: str, **key_by_feed: str) -> str:
    branches = " ".join(
        f"WHEN '{feed}' THEN '{key}'" for feed, key in key_by_feed.items()
    )
    return f"max({value_expr}) FILTER (field_key = CASE feed {branches} END)"


def build_lines_sql(raw_sql: str) -> str:
    """Build SQL that returns each raw row with its parsed movement fields and movement ID."""
    date_keys = {
        "rail": "date_delivered",
        "road_uk": "delivery_date_start",
        "road_eu": "actual_del_date_time",
        "sea": "discharge_date",
    }
    weight_keys = {
        "rail": "tonnage_tops",
        "road_uk": "order_weight_t",
        "road_eu": "gross_weight",
        "sea": "cargo_tonnes",
    }
    cost_keys = {
        "rail": "total_excl_cancellation",
        "road_uk": "purchase_cost",
        "road_eu": "revenue_amount_gbp",
        "sea": "total_cost_gbp",
    }
    origin_keys = {
        "rail": "origin",
        "road_uk": "loading_city",
        "road_eu": "collection_town",
        "sea": "load_port",
    }
    dest_keys = {
        "rail": "destination",
        "road_uk": "delivery_city",
        "road_eu": "delivery_town",
        "sea": "discharge_port",
    }
    equipment_keys = {
        "road_uk": "equipment_type",
        "road_eu": "equipment_type",
        "sea": "vessel_class",
    }
    return f"""
        WITH landed AS MATERIALIZED ({raw_sql}), picked AS (
            SELECT {ROW_KEY_COLUMNS},
                {_build_feed_field_sql("text", **date_keys)} AS date_text, {_build_feed_field_sql("day", **date_keys)} AS own_day,
                {_build_feed_field_sql("text", road_eu="actual_col_date_time")} AS collection_text,
                {_build_feed_field_sql("day", road_eu="actual_col_date_time")} AS collection_day,
                {_build_feed_field_sql("text", road_eu="month")} AS month_text, {_build_feed_field_sql("day", road_eu="month")} AS month_day,
                {_build_feed_field_sql("clean", **origin_keys)} AS origin, {_build_feed_field_sql("clean", **dest_keys)} AS destination,
                {_build_feed_field_sql("text", road_eu="collection_country_code", sea="load_country")} AS origin_country,
                {_build_feed_field_sql("text", road_eu="delivery_country_code", sea="discharge_country")} AS dest_country,
                {_build_feed_field_sql("clean", rail="commodity", sea="cargo")} AS commodity,
                {_build_feed_field_sql("upper(trimmed)", **equipment_keys)} AS equipment_type,
                coalesce({_build_feed_field_sql("clean", road_uk="carrier_name", sea="shipping_line")},
                    {_build_feed_field_sql("titled", road_eu="charter_haulier_name")}) AS carrier,
                coalesce({_build_feed_field_sql("clean", road_uk="ordering_party")},
                    {_build_feed_field_sql("titled", road_eu="customer_name")}) AS customer,
                {_build_feed_field_sql("trimmed", road_uk="region")} AS region,
                {_build_feed_field_sql("number", **weight_keys)} AS tonnes, {_build_feed_field_sql("number", **cost_keys)} AS cost_gbp,
                {_build_feed_field_sql("number", rail="haulage_revenue", road_uk="purchase_cost")} AS freight_gbp,
                {_build_feed_field_sql("number", rail="fuel_surcharge")} AS fuel_gbp,
                {_build_feed_field_sql("number", rail="cancellation_revenue")} AS cancellation_gbp,
                {_build_feed_field_sql("number", road_uk="order_distance", road_eu="miles")} AS distance_miles,
                {_build_feed_field_sql("number", rail="wagons_received")} AS wagons,
                {_build_feed_field_sql("upper(trimmed)", road_uk="small_coil_test")} AS scope_mark,
                {_build_feed_field_sql("text", road_uk="order_number", road_eu="code")} AS code,
                {_build_feed_field_sql("text", road_eu="charge_type")} AS charge_type
            FROM ({cells("FROM landed")}) GROUP BY {ROW_KEY_COLUMNS}
        ), keyed AS (
            SELECT *, CASE feed WHEN 'road_eu'
                THEN [coalesce(part, '') FOR part IN [code, collection_text, date_text, destination]]
                    || [(coalesce(tonnes, 0) * 1000000000)::HUGEINT::VARCHAR]
                ELSE [row_idx::VARCHAR] END AS parts
            FROM landed LEFT JOIN picked USING ({ROW_KEY_COLUMNS})
        )
        SELECT *, md5(array_to_string([feed] || [strlen(p) || '|' || p FOR p IN parts] || [source_file], '|'))
            AS movement_id
        FROM keyed"""


def build_trips_sql(
    raw_sql: str, registry: str = "FROM dim_feed", capacities: str = "FROM dim_capacity"
) -> str:
    """Build SQL for one row per train, leg, voyage or shipment with provider and capacity, including undated rows."""
    return f"""
        WITH line AS MATERIALIZED ({build_lines_sql(raw_sql)}), trip AS (
            SELECT {ROW_KEY_COLUMNS}, movement_id, own_day AS movement_date, origin, destination, commodity, carrier, customer,
                region, tonnes, cost_gbp, freight_gbp, fuel_gbp, cancellation_gbp, distance_miles, wagons,
                if(feed = 'sea', origin_country, 'GB') AS origin_country,
                if(feed = 'sea', dest_country, 'GB') AS dest_country,
                if(feed = 'rail', 'WAGON', equipment_type) AS equipment_type,
                feed <> 'road_uk' OR scope_mark = 'INCLUDE' AS include_flag
            FROM line WHERE feed <> 'road_eu'
            UNION ALL BY NAME
            SELECT feed, source_file, movement_id, min(ingested_at) AS ingested_at,
                first(row_idx ORDER BY ingested_at, row_idx) AS row_idx, count(*) AS charge_lines, true AS include_flag,
                coalesce(min(own_day), min(collection_day), first(month_day ORDER BY month_text DESC NULLS LAST))
                    AS movement_date,
                min(COLUMNS('^(origin|destination|origin_country|dest_country|equipment_type|carrier|customer)$')),
                max(COLUMNS('^(tonnes|distance_miles)$')), sum(line.cost_gbp) AS cost_gbp,
                sum(CASE charge_type WHEN 'Freight' THEN line.cost_gbp ELSE 0 END) AS freight_gbp,
                sum(CASE WHEN contains(charge_type, 'Fuel Surcharge') THEN line.cost_gbp ELSE 0 END) AS fuel_gbp
            FROM line WHERE feed = 'road_eu' GROUP BY feed, source_file, movement_id
        ), fleet AS (
            SELECT feed, map(list(equipment_key), list(capacity_tonnes::DECIMAL(19, 9))) AS holds
            FROM ({capacities}) GROUP BY feed
        )
        SELECT trip.* REPLACE (if(feed = 'rail', provider, carrier) AS carrier), mode, provider,
            if(feed = 'rail', round(wagons::DECIMAL(19, 9) * holds['WAGON'], 9),
                coalesce(holds[equipment_type], holds['__DEFAULT__'])) AS capacity_tonnes
        FROM trip LEFT JOIN fleet USING (feed) LEFT JOIN ({registry}) ON feed_id = feed"""


def movements(raw_sql: str, **lookups: str) -> str:
    return f"""
        SELECT feed, mode, provider, movement_id, source_file, ingested_at, row_idx, movement_date,
            strftime(movement_date, '%Y-%m') AS financial_period, origin, destination,
            coalesce(origin, '?') || ' → ' || coalesce(destination, '?') AS lane, origin_country, dest_country,
            origin_country <> dest_country AS is_international,
            CASE WHEN is_international THEN 'Cross-border' ELSE 'Domestic' END AS trip_type,
            commodity, equipment_type, carrier, customer, region, tonnes, cost_gbp, freight_gbp, fuel_gbp,
            cancellation_gbp, distance_miles, {build_division_sql("cost_gbp", "tonnes", 9)} AS cost_per_tonne, capacity_tonnes,
            round(100 * {build_division_sql("tonnes", "capacity_tonnes", 9)}, 1) AS utilisation_pct, include_flag,
            tonnes > 0 AS has_tonnes, (cost_gbp > 0) IS TRUE AS has_cost, capacity_tonnes > 0 AS has_capacity,
            (utilisation_pct BETWEEN 0 AND 100) IS TRUE AS utilisation_in_range
        FROM ({build_trips_sql(raw_sql, **lookups)}) WHERE movement_date NOTNULL"""


def build_measures_sql(
    movements_sql: str, group_keys: str, group_by: str | None = None
) -> str:
    """Build SQL for the standard movement measures by ``group_keys``, plus exact ``spend`` and ``weight`` sums."""
    return f"""
        SELECT {group_keys}, count(*) AS loads, sum(cost_gbp) AS spend, sum(tonnes) AS weight, count(cost_gbp) AS bills,
            count(*) FILTER (utilisation_in_range) AS measured_loads,
            sum(utilisation_pct) FILTER (utilisation_in_range) AS points,
            count(*) FILTER (utilisation_pct < 40) AS loads_under_40pct,
            count(*) FILTER (utilisation_pct < 60) AS loads_under_60pct_util,
            count(*) FILTER (utilisation_pct <= 100) AS loads_up_to_100pct,
            count(*) FILTER (utilisation_pct > 100) AS loads_over_100pct,
            spend::DOUBLE AS total_cost_gbp, weight::DOUBLE AS total_tonnes,
            total_cost_gbp / nullif(total_tonnes, 0) AS cost_per_tonne,
            total_cost_gbp / nullif(loads, 0) AS cost_per_load, total_cost_gbp / nullif(bills, 0) AS avg_cost_per_load,
            points::DOUBLE / nullif(measured_loads, 0) AS avg_utilisation_pct
        FROM ({movements_sql}) GROUP BY {group_by or group_keys}"""


RAW_ROWS = raw_rows("rail", "road_uk", "road_eu")
LINES = build_lines_sql(RAW_ROWS)
MOVEMENTS = movements(RAW_ROWS)
IN_SCOPE_MOVEMENTS = f"FROM ({MOVEMENTS}) WHERE include_flag"
ROAD_MOVEMENTS = f"FROM ({MOVEMENTS}) WHERE feed IN ('road_uk', 'road_eu')"
