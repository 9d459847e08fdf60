"""Normalise raw payloads to the movement grain shared by all feeds.

A movement is a train, a road leg or a shipment. Feeds with one row per movement pass through without a shuffle; only
charge-line feeds are aggregated.
"""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from freightmart.feeds import Feed, Field
from freightmart.frames import aggregate, join_dimension, union_all
from freightmart.functions.cells import utc_day
from freightmart.functions.decimals import AMOUNT_TYPE, TOTAL_TYPE, decimal_divide
from freightmart.functions.literals import is_in, quote
from freightmart.functions.payload import cell, parse_payload
from freightmart.operators.capacity import with_capacity
from freightmart.sources.catalogue import MARTS

# Composite key of a raw row within its feed. A movement takes the key of its first raw row.
LINEAGE_COLUMNS = ("source_file", "ingested_at", "row_idx")
PERIOD_EXPR = "date_format(movement_date, 'yyyy-MM')"
# Lanes use "?" as the placeholder for an unknown endpoint, and some source files also contain it literally.
BOTH_ENDS_KNOWN = "origin NOT IN ('', '?') AND destination NOT IN ('', '?')"


class FeedColumn(NamedTuple):
    """A column's SQL type, its aggregate function over charge lines, and its default for feeds that lack it."""

    kind: str
    fold: str
    default: str = "NULL"


FEED_COLUMNS = {
    "origin": FeedColumn("string", "min"),
    "destination": FeedColumn("string", "min"),
    "origin_country": FeedColumn("string", "min", "'GB'"),
    "dest_country": FeedColumn("string", "min", "'GB'"),
    "commodity": FeedColumn("string", "min"),
    "equipment_type": FeedColumn("string", "min"),
    "carrier": FeedColumn("string", "min"),
    "customer": FeedColumn("string", "min"),
    "region": FeedColumn("string", "min"),
    "vehicles": FeedColumn(AMOUNT_TYPE, "max"),
    "tonnes": FeedColumn(AMOUNT_TYPE, "max"),
    "cost_gbp": FeedColumn(TOTAL_TYPE, "sum"),
    "freight_gbp": FeedColumn(TOTAL_TYPE, "sum"),
    "fuel_gbp": FeedColumn(TOTAL_TYPE, "sum"),
    "cancellation_gbp": FeedColumn(TOTAL_TYPE, "sum"),
    "distance_miles": FeedColumn(AMOUNT_TYPE, "max"),
    "include_flag": FeedColumn("boolean", "max", "true"),
}

# A null weight or capacity gives a null flag, which no rule treats as false. A null cost makes has_cost false.
QUALITY_FLAGS = {
    "has_tonnes": "tonnes > 0",
    "has_cost": "(cost_gbp > 0) IS TRUE",
    "has_capacity": "capacity_tonnes > 0",
    "utilisation_in_range": "(utilisation_pct BETWEEN 0 AND 100) IS TRUE",
}


def get_feed_columns(feed: Feed) -> list[str]:
    """Return the ``build_feed_movements`` columns that this feed supplies."""
    supplied = {*feed.columns, *(["carrier"] if feed.provider_is_carrier else [])}
    return [
        *LINEAGE_COLUMNS,
        "movement_id",
        "movement_date",
        *(name for name in FEED_COLUMNS if name in supplied),
    ]


def read_fields(
    raw: DataFrame, fields: Mapping[str, Field], keep: Sequence[str] = ()
) -> DataFrame:
    """Parse each payload once and select the ``keep`` expressions plus one column per field."""
    keys = [key for field in fields.values() for key in field.keys]
    parsed = raw.selectExpr("*", parse_payload(keys))
    return parsed.selectExpr(
        *keep, *(f"{field.sql} AS {name}" for name, field in fields.items())
    )


def parse_raw_lines(raw: DataFrame, feed: Feed) -> DataFrame:
    """Parse each raw row into its movement ID, feed columns and date strings, retaining the payload."""
    if unknown := set(feed.columns) - set(FEED_COLUMNS):
        raise ValueError(
            f"Feed {feed.name} maps {sorted(unknown)}; a movement has only {list(FEED_COLUMNS)}"
        )
    parsed = raw.selectExpr(
        *LINEAGE_COLUMNS, "payload_json", parse_payload(feed.payload_keys)
    )
    key_parts = [field.sql for field in feed.shipment_key] or ["string(row_idx)"]
    keyed = parsed.selectExpr(
        "*", *(f"{part} AS key_{i}" for i, part in enumerate(key_parts))
    )
    # Length-prefix each key part so that values containing the delimiter cannot cause key collisions.
    key_exprs = ", ".join(
        f"octet_length(key_{i}), key_{i}" for i in range(len(key_parts))
    )
    return keyed.selectExpr(
        f"{quote(feed.name)} AS feed",
        *LINEAGE_COLUMNS,
        "payload_json",
        f"md5(concat_ws('|', {quote(feed.name)}, {key_exprs}, source_file)) AS movement_id",
        *(f"{field.sql} AS {name}" for name, field in feed.columns.items()),
        f"array({', '.join(map(cell, feed.date_keys))}) AS date_texts",
        "1L AS charge_lines",
    )


def aggregate_charge_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Aggregate typed charge lines to one row per shipment: sum of charges, max of weight and min of each name.

    The output has the charge-line columns this function needs, so it can be re-aggregated with later lines.
    """
    max_date_exprs = ", ".join(
        f"max(date_texts[{i}])" for i in range(len(feed.date_keys))
    )
    agg_exprs = {
        **{name: f"{FEED_COLUMNS[name].fold}({name})" for name in feed.columns},
        "date_texts": f"array({max_date_exprs})",
        "charge_lines": "sum(charge_lines)",
    }
    first_line_agg = {"first_line": "min(struct(ingested_at, row_idx))"}
    aggregated = aggregate(
        lines, ["movement_id", "source_file"], {**first_line_agg, **agg_exprs}
    )
    return aggregated.selectExpr(
        f"{quote(feed.name)} AS feed",
        "source_file",
        "first_line.*",
        "movement_id",
        *agg_exprs,
    )


def to_common_schema(df: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's movement dates and fill missing columns with defaults. Charge-line feeds get a null payload."""
    date_exprs = ", ".join(
        utc_day(f"date_texts[{i}]") for i in range(len(feed.date_keys))
    )
    return df.selectExpr(
        "feed",
        *LINEAGE_COLUMNS,
        "movement_id",
        f"coalesce({date_exprs}) AS movement_date",
        *(
            f"try_cast({name if name in feed.columns else column.default} AS {column.kind}) AS {name}"
            for name, column in FEED_COLUMNS.items()
        ),
        "date_texts",
        "charge_lines",
        "string(NULL) AS payload_json" if feed.shipment_key else "payload_json",
    )


def build_feed_movements(raw: DataFrame, feed: Feed) -> DataFrame:
    """Build one feed's movements in the common schema, including those with a null date."""
    lines = parse_raw_lines(raw, feed)
    return to_common_schema(
        aggregate_charge_lines(lines, feed) if feed.shipment_key else lines, feed
    )


def unify(raw_tables: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union the movements of all feeds, including those with a null date."""
    return union_all(
        build_feed_movements(raw, feed) for feed, raw in raw_tables.items()
    )


def with_provider(
    df: DataFrame, feeds: Sequence[Feed], dim_feed: DataFrame
) -> DataFrame:
    """Add mode and provider from the feed registry. Rows from unregistered feeds are kept, with nulls."""
    if len(feeds) == 1:
        # Stop the optimiser constant-folding the feed name into join conditions, which turns hash joins into nested loops.
        df = df.selectExpr("* EXCEPT (feed)", "explode(array(feed)) AS feed")
    joined = join_dimension(
        df, dim_feed.selectExpr("feed_id AS feed", "mode", "provider"), ["feed"]
    )
    provider_is_carrier = is_in(
        "feed", (feed.name for feed in feeds if feed.provider_is_carrier)
    )
    return joined.selectExpr(
        "* EXCEPT (carrier)", f"if({provider_is_carrier}, provider, carrier) AS carrier"
    )


def shipments(
    raw_tables: Mapping[Feed, DataFrame],
    dim_feed: DataFrame,
    dim_capacity: DataFrame,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Enrich the dated movements of all feeds with lane, trip type, capacity, utilisation and cost per tonne.

    ``keep`` lists additional ``build_feed_movements`` columns to pass through.
    """
    feeds = list(raw_tables)
    dated = unify(raw_tables).filter("movement_date IS NOT NULL")
    enriched = with_capacity(with_provider(dated, feeds, dim_feed), feeds, dim_capacity)
    derived_exprs = {
        "financial_period": PERIOD_EXPR,
        "lane": "concat_ws(' → ', coalesce(origin, '?'), coalesce(destination, '?'))",
        "is_international": "origin_country <> dest_country",
        "trip_type": "CASE WHEN origin_country <> dest_country THEN 'Cross-border' ELSE 'Domestic' END",
        "cost_per_tonne": decimal_divide("cost_gbp", "tonnes"),
    }
    columns = (*MARTS["shipments"].columns, *keep)
    return enriched.selectExpr(
        *(f"{derived_exprs.get(name, name)} AS {name}" for name in columns)
    )


def with_quality_flags(shipments_df: DataFrame) -> DataFrame:
    """Add the data quality flag columns that the movement fact table requires."""
    return shipments_df.selectExpr(
        "*", *(f"{condition} AS {flag}" for flag, condition in QUALITY_FLAGS.items())
    )
