from freightmart.operators.surcharges import audit_fuel
from tests.compare import sorted_rows


def test_compares_fuel_surcharges_with_per_feed_baseline(spark):
    """The road baseline is 400 fuel / 3,200 freight = 12.5%, excluding the all-in rate and the credit note."""
    bills = [
        ("road_eu", "Dear", 800, 200),
        ("road_eu", "Fair", 1600, 175),
        ("road_eu", "Fair", 5000, None),
        ("road_eu", "Fair", -100, -50),
        ("road_eu", None, 800, 25),
        ("rail", "Only", 100, 50),
    ]
    movements_df = spark.createDataFrame(
        bills, "feed string, carrier string, freight_gbp int, fuel_gbp int"
    )
    audit_df = audit_fuel(
        movements_df.selectExpr(
            "*", "'2025-06' AS financial_period", "true AS include_flag"
        )
    )
    assert sorted_rows(
        audit_df,
        "carrier",
        "fuel_share_pct",
        "usual_share_pct",
        "usual_fuel_gbp",
        "is_out_of_line",
    ) == [
        (None, 3.125, 12.5, 100, True),
        ("Dear", 25, 12.5, 100, True),
        ("Fair", 10.9375, 12.5, 200, False),
        ("Only", 50, 50, 50, False),
    ]
