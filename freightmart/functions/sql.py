"""The library's spreadsheet text parsers exposed as SQL functions, for ad-hoc queries on the raw tables."""

from pyspark.sql import SparkSession

from freightmart.functions.cells import number, utc_day
from freightmart.functions.text import clean_name, field_key, title_case

SQL_FUNCTIONS = {
    "read_number": number,
    "read_day": utc_day,
    "clean_name": clean_name,
    "title_case": title_case,
    "field_key": field_key,
}


def register_functions(spark: SparkSession) -> None:
    """Register ``SQL_FUNCTIONS`` in the session. Example: ``read_number(get_json_object(payload_json, '$.miles'))``."""
    for name, parser in SQL_FUNCTIONS.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(text string) RETURN {parser('text')}"
        )
