"""Builders for small test tables and workbooks. All names, charges and corrupt data are synthetic."""

import io
import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from xml.sax.saxutils import escape, quoteattr
from zipfile import ZIP_DEFLATED, ZipFile

import pyarrow as pa
import pyarrow.parquet as pq

from freightmart.sources.catalogue import table

INPUT_TABLES = (
    *("raw_rail", "raw_road_uk", "raw_road_eu", "raw_sea", "raw_reloads"),
    *("landing_events", "landing_files", "dim_feed", "dim_capacity", "fleet_spec"),
)
DIM_FEED = [
    ("rail", "Rail", "Rail Co", None),
    ("road_uk", "Road", "Home Desk", "-"),
    ("road_eu", "Road", "Away", "-"),
]
DIM_CAPACITY = [
    ("rail", "WAGON", Decimal(75), "guess"),
    ("road_uk", "FLAT", Decimal(20), "guess"),
    ("road_uk", "__DEFAULT__", Decimal(29), "guess"),
    ("road_eu", "__DEFAULT__", Decimal(25), "guess"),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(38,9)": pa.decimal128(38, 9),
}


def make_timestamp(hours: float) -> datetime:
    return datetime(2025, 7, 1, tzinfo=UTC) + timedelta(hours=hours)


def make_rail_payload(**overrides) -> dict:
    defaults = {
        "date_delivered": "2025-06-02",
        "origin": "Works",
        "destination": "Yard",
        "wagons_received": "10",
    }
    return {
        **defaults,
        "tonnage_tops": "600",
        "total_excl_cancellation": "3000",
        **overrides,
    }


def make_uk_leg_payload(**overrides) -> dict:
    defaults = {
        "delivery_date_start": "2025-06-02 07:30:00",
        "loading_city": "Works",
        "delivery_city": "Town",
    }
    return {
        **defaults,
        "order_weight_t": "20",
        "purchase_cost": "400",
        "small_coil_test": "Include",
        **overrides,
    }


def charge(**overrides) -> dict:
    times = {
        "actual_col_date_time": "2025-05-30 08:00:00",
        "actual_del_date_time": "2025-06-02 08:00:00",
    }
    route = {
        "collection_town": "Hafen",
        "delivery_town": "Works",
        "collection_country_code": "DE",
    }
    billing = {
        "code": "K1",
        "gross_weight": "20",
        "charge_type": "Freight",
        "revenue_amount_gbp": "1000",
    }
    return {**times, **route, "delivery_country_code": "GB", **billing, **overrides}


def make_raw_rows(
    feed: str, name: str, payloads: list, hours: float = 0, first_row: int = 1
) -> list[tuple]:
    """Build the raw rows for one load of a file. String payloads are used as is, without JSON encoding."""
    serialised = (
        payload if isinstance(payload, str) else json.dumps(payload)
        for payload in payloads
    )
    return [
        (feed, f"landing/{feed}/{name}.xlsx", make_timestamp(hours), row_number, text)
        for row_number, text in enumerate(serialised, first_row)
    ]


def write_file(path: Path, name: str, rows: list[tuple]) -> None:
    schema = pa.schema(
        [(column, _ARROW_TYPES[dtype]) for column, dtype in table(name).types.items()]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [dict(zip(schema.names, row, strict=True)) for row in rows], schema
        ),
        path,
    )


def write_folder(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to ``folder``. Unless provided, lookups use default rows and other tables are empty."""
    rows_by_table = {"dim_feed": DIM_FEED, "dim_capacity": DIM_CAPACITY, **tables}
    for name in INPUT_TABLES:
        write_file(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


def deliver(folder: Path, name: str, rows: list[tuple]) -> None:
    """Append a part file to a streaming source table."""
    table_dir = folder / f"{name}.parquet"
    write_file(table_dir / f"part-{len(list(table_dir.glob('*')))}.parquet", name, rows)


def make_landing_event(
    event_id: int, object_name: str, hours: float = 0, upload_id: int | None = None
) -> tuple:
    return (
        event_id,
        upload_id or event_id,
        "dropbox",
        object_name,
        make_timestamp(hours),
    )


class RawXmlCell(str):
    """A cell given as the XML that follows its address, such as ``t="b"><v>1</v>``."""


_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Styles 1 and 2 are date formats; style 3 has date format characters only in its literal parts.
_STYLES_XML = (
    '<numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy\\ hh:mm"/>'
    '<numFmt numFmtId="165" formatCode="0.0 &quot;days&quot;\\h;[Red]0"/></numFmts>'
    '<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs>'
)


def workbook(
    sheets: dict[str, list[list]], cut_short: str | None = None, from_1904: bool = False
) -> bytes:
    """Build an xlsx file. Strings become shared strings, None omits the cell, and sheet ``cut_short`` is truncated."""
    shared_strings: list[str] = []

    def render_cell(value, address: str) -> str:
        if isinstance(value, RawXmlCell):
            return f'<c r="{address}" {value}</c>'
        if isinstance(value, str):
            shared_strings.append(value)
            return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'
        return "" if value is None else f'<c r="{address}"><v>{value}</v></c>'

    def render_row(values: list, row_number: int) -> str:
        columns = (
            ("", *"ABCDEFGH")[index // 26] + chr(65 + index % 26)
            for index in range(len(values))
        )
        cells = "".join(
            render_cell(value, f"{column}{row_number}")
            for value, column in zip(values, columns)
        )
        return f'<row r="{row_number}">{cells}</row>' if values else ""

    def render_relationships(targets: list[tuple[str, str]]) -> str:
        elements = (
            f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
            for index, (rel_type, target) in enumerate(targets)
        )
        namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
        return f'<Relationships xmlns="{namespace}">{"".join(elements)}</Relationships>'

    parts = {}
    for index, (name, rows) in enumerate(sheets.items()):
        body = "".join(
            render_row(values, row_number) for row_number, values in enumerate(rows, 1)
        )
        closing_tags = "" if name == cut_short else "</sheetData></worksheet>"
        parts[f"xl/worksheets/s{index}.xml"] = (
            f'<worksheet xmlns="{_SPREADSHEET_NS}"><sheetData>{body}{closing_tags}'
        )
    targets = [("worksheet", f"/{path}") for path in parts]
    sheets_xml = "".join(
        f'<sheet name={quoteattr(name)} r:id="r{index}"/>'
        for index, name in enumerate(sheets)
    )
    shared_strings_xml = "".join(
        f'<si><t xml:space="preserve">{escape(text)}</t></si>'
        for text in shared_strings
    )
    parts |= {
        "_rels/.rels": render_relationships([("officeDocument", "xl/workbook.xml")]),
        "xl/workbook.xml": f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<workbookPr date1904="{int(from_1904)}"/><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/workbook.xml.rels": render_relationships(
            [*targets, ("styles", "styles.xml"), ("sharedStrings", "sharedStrings.xml")]
        ),
        "xl/styles.xml": f'<styleSheet xmlns="{_SPREADSHEET_NS}">{_STYLES_XML}</styleSheet>',
        "xl/sharedStrings.xml": f'<sst xmlns="{_SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    return make_zip_archive(parts)


def make_zip_archive(parts: dict[str, str]) -> bytes:
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for path, text in parts.items():
            archive.writestr(path, text)
    return buffer.getvalue()


def make_landing_file(upload_id: int, payloads: list[dict]) -> tuple:
    """Build a ``landing_files`` row whose workbook contains ``payloads`` under human-readable headers."""
    keys = list(dict.fromkeys(key for payload in payloads for key in payload))
    header = [key.replace("_", " ").title() for key in keys]
    return (
        upload_id,
        None,
        workbook(
            {"Data": [header, *([row.get(key) for key in keys] for row in payloads)]}
        ),
    )
