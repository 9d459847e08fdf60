"""Tests for ingesting workbook bytes into raw rows. All workbooks, including the corrupt ones, are synthetic."""

import io
import json
import os
import re
from datetime import datetime, timedelta
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zipfile import BadZipFile, ZipFile

import pyarrow.parquet as pq
import pytest
from freightmart.plans.landing import land_drops, ingest_folder
from freightmart.queries import landing
from freightmart.sources.folder import TableFolder
from tests.builders import RawXmlCell, make_zip_archive, make_landing_event, workbook
from tests.compare import sorted_rows

CELL_TEXT_CASES = [
    ("  padded ", "  padded "),
    (12, "12"),
    (12.0, "12"),
    (-0.0, "0"),
    (0.1 + 0.2, "0.30000000000000004"),
    (RawXmlCell("><v>1.2500000000000000E+2</v>"), "125"),
    (RawXmlCell("><v>9.5999999999999996</v>"), "9.6"),
    (RawXmlCell('s="1"><v>45810</v>'), "2025-06-02 00:00:00"),
    (RawXmlCell('s="2"><v>45810.3124999999</v>'), "2025-06-02 07:30:00"),
    (RawXmlCell('s="2"><v>45810.999999</v>'), "2025-06-03 00:00:00"),
    (RawXmlCell('s="1"><v>59</v>'), "1900-02-28 00:00:00"),
    (RawXmlCell('s="1"><v>61</v>'), "1900-03-01 00:00:00"),
    (RawXmlCell('s="1"><v>1e12</v>'), None),
    (RawXmlCell('s="3"><v>45810</v>'), "45810"),
    (RawXmlCell('t="d"><v>2025-06-02T07:30:00Z</v>'), "2025-06-02 07:30:00"),
    (RawXmlCell('t="b"><v>1</v>'), "True"),
    (RawXmlCell('t="b"><v>0</v>'), "False"),
    (RawXmlCell("><f>A1*2</f><v>2.5</v>"), "2.5"),
    (RawXmlCell('t="str"><f>A1</f><v>from a formula</v>'), "from a formula"),
    (RawXmlCell("><f>A1</f>"), None),
    (RawXmlCell('t="e"><v>#DIV/0!</v>'), None),
    (
        RawXmlCell(
            't="inlineStr"><is><r><t>ri</t></r><r><rPr/><t>ch</t></r><rPh><t>sound</t></rPh></is>'
        ),
        "rich",
    ),
]


@pytest.fixture
def drop(tables):
    """Return a factory that writes landing tables with one rail file per argument and event IDs starting at 1."""
    return lambda *contents: tables(
        landing_events=[
            make_landing_event(n, f"landing/rail/{n}.xlsx")
            for n in range(1, len(contents) + 1)
        ],
        landing_files=[
            (n, "text/plain", content) for n, content in enumerate(contents, 1)
        ],
    )


def rewrite_workbook_xml(content: bytes, pattern: str, replacement: str) -> bytes:
    """Apply a regex substitution to every workbook part to simulate another program's output."""
    with ZipFile(io.BytesIO(content)) as archive:
        return make_zip_archive(
            {
                path: re.sub(pattern, replacement, archive.read(path).decode())
                for path in archive.namelist()
            }
        )


def test_reads_feed_sheet_or_falls_back_to_first_sheet(spark, drop):
    with_feed_sheet = workbook(
        {"Cover": [["h"], ["cover"]], "FY26": [["h"], ["named"]]}, cut_short="Cover"
    )
    without_feed_sheet = workbook(
        {"Export": [["h"], ["first"]], "Data": [["h"], ["road sheet"]]}
    )
    cells_df = landing.scan_workbook_cells(
        spark, drop(with_feed_sheet, without_feed_sheet)
    )
    assert sorted_rows(cells_df) == [(1, 1, 1, "named"), (2, 1, 1, "first")]


def test_handles_empty_duplicate_and_colliding_headers(spark, drop):
    header = ["Checked", None, "Cost (£)", "Checked", "NA", "cost?", "", 2025]
    content = workbook({"FY26": [header, [*"abcde", None, *"ghi", "n/a"]]})
    folder = drop(content, workbook({"FY26": [["Only", ""]]}), workbook({"FY26": []}))
    assert sorted_rows(landing.workbook_header_keys(spark, folder)) == [
        (1, 1, "Checked", "checked", False),
        (1, 2, None, "unnamed_1", False),
        (1, 3, "Cost (£)", "cost", True),
        (1, 4, "Checked", "checked_1", False),
        (1, 5, "NA", "na", False),
        (1, 6, "cost?", "cost", False),
        (1, 7, None, "unnamed_6", False),
        (1, 8, "2025", "2025", False),
        (1, 9, None, "unnamed_8", False),
        (2, 1, "Only", "only", False),
    ]
    keys = [
        "checked",
        "unnamed_1",
        "cost",
        "checked_1",
        "na",
        "unnamed_6",
        "2025",
        "unnamed_8",
    ]
    payload = json.dumps(dict(zip(keys, ["a", "b", None, *"deghi"])))
    assert sorted_rows(landing.ingest_workbooks(spark, folder), "payload_json") == [
        (payload,)
    ]


def test_payloads_round_trip_and_preserve_interior_blank_rows(spark, drop):
    texts = [
        'say "hi"',
        "back\\slash",
        "two\nlines\tand a tab",
        "[x]",
        '", "b": null}',
        "é 🚚 </>",
        "long" * 8000,
    ]
    content = workbook(
        {"FY26": [["A"], *([text] for text in texts), [], ["N/A"], ["last"], ["N/A"]]}
    )
    actual = sorted_rows(
        landing.ingest_workbooks(spark, drop(content)), "row_idx", "payload_json"
    )
    expected = [
        json.dumps({"a": text}, ensure_ascii=False)
        for text in [*texts, None, None, "last"]
    ]
    assert actual == list(enumerate(expected, 1))


def test_blank_first_row_is_used_as_header(spark, drop):
    ingested_df = landing.ingest_workbooks(
        spark, drop(workbook({"FY26": [[], ["Origin"]]}))
    )
    assert sorted_rows(ingested_df, "row_idx", "payload_json") == [
        (1, '{"unnamed_0": "Origin"}')
    ]


def test_keeps_latest_non_empty_file_version_regardless_of_arrival_order(
    spark, tables, warehouse
):
    rail_file = "landing/rail/a.xlsx"
    road_file = "landing/road_uk/a.xlsx"
    versions = {1: ["old"] * 3, 2: ["tied"], 3: ["new"], 4: []}
    events = [
        make_landing_event(1, rail_file, hours=1),
        make_landing_event(2, rail_file, hours=5),
        make_landing_event(3, rail_file, hours=5),
        make_landing_event(4, rail_file, hours=9),
    ]
    folder = tables(
        landing_events=[*events, make_landing_event(5, road_file, upload_id=1)],
        landing_files=[
            (n, None, workbook({"S": [["v"], *([v] for v in rows)]}))
            for n, rows in versions.items()
        ],
    )
    source = TableFolder(spark, folder)
    for batch_filter in (
        "event_id IN (1, 5)",
        "event_id IN (3, 4)",
        "event_id IN (1, 2)",
        "true",
    ):
        land_drops(
            warehouse,
            source.read("landing_events").filter(batch_filter),
            source.read("landing_files"),
        )
    expected = [(rail_file, '{"v": "new"}'), *[(road_file, '{"v": "old"}')] * 3]
    assert (
        sorted_rows(warehouse.all_raw_rows(), "source_file", "payload_json") == expected
    )
    assert sorted_rows(warehouse.all_raw_rows()) == sorted_rows(
        landing.ingest_workbooks(spark, folder)
    )
    assert warehouse.read("ingest_log").count() == 5


def test_ingest_folder_loads_new_files_and_reloads_overwritten_files(
    tmp_path, warehouse
):
    root, source_file = (
        tmp_path / "drop box",
        "landing/road_uk/legs P&L=100% #1 [é] (final) .xlsx",
    )

    def write_file(path: str, content: bytes, mtime: int) -> None:
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(content)
        os.utime(root / path, (mtime, mtime))

    root.mkdir()
    ingest_folder(warehouse, f"file://{root}/")
    write_file(source_file, workbook({"Data": [["v"], ["a"], ["b"]]}), 1000)
    write_file("landing/rail/broken.xlsx", b"no workbook", 1000)
    write_file("landing/barge/b.xlsx", b"unread", 1000)
    ingest_folder(warehouse, str(root))
    assert sorted_rows(warehouse.read("ingest_log"), "status") == [
        ("FAILED",),
        ("OK",),
        ("SKIPPED",),
    ]
    write_file(source_file, workbook({"Data": [["v"], ["c"]]}), 2000)
    write_file(
        "landing/rail/copied with its old time.xlsx",
        workbook({"Data": [["v"], ["d"]]}),
        500,
    )
    ingest_folder(warehouse, f"file://{root}/")
    ingest_folder(warehouse, str(root))
    assert sorted_rows(
        warehouse.read("raw_road_uk"), "source_file", "payload_json"
    ) == [(source_file, '{"v": "c"}')]
    assert warehouse.read("raw_rail").count() == 1
    assert warehouse.read("ingest_log").count() == 5


def reference_read_sheet(
    content: bytes | None, sheet_name: str
) -> dict[tuple[int, int], str] | None:
    """Return cell text by (row, column), or None if unreadable. A minimal reference parser for the sample workbooks."""

    def read_elements(path: str, tag: str) -> list:
        return minidom.parseString(archive.read(f"xl/{path}")).getElementsByTagName(tag)

    def get_text(element, tag: str) -> str:
        return "".join(
            node.data
            for part in element.getElementsByTagName(tag)
            for node in part.childNodes
        )

    try:
        archive = ZipFile(io.BytesIO(content))
        rel_ids = {
            sheet.getAttribute("name"): sheet.getAttribute("r:id")
            for sheet in read_elements("workbook.xml", "sheet")
        }
        relationships = read_elements("_rels/workbook.xml.rels", "Relationship")
        paths = {
            rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
        }
        cells = read_elements(
            paths[rel_ids.get(sheet_name, next(iter(rel_ids.values())))], "c"
        )
    except (BadZipFile, KeyError, ExpatError):
        return None
    has_shared_strings = "xl/sharedStrings.xml" in archive.namelist()
    shared_strings = (
        [get_text(item, "t") for item in read_elements("sharedStrings.xml", "si")]
        if has_shared_strings
        else []
    )
    grid = {}
    for cell in cells:
        cell_type = cell.getAttribute("t")
        raw_value = get_text(cell, "v")
        letters, row = re.fullmatch(r"([A-Z]+)(\d+)", cell.getAttribute("r")).groups()
        position = int(row) - 1, sum(
            (ord(letter) - 64) * 26**power for power, letter in enumerate(letters[::-1])
        )
        if cell_type in ("s", "inlineStr"):
            grid[position] = (
                shared_strings[int(raw_value)] if raw_value else get_text(cell, "t")
            )
        elif cell_type == "b":
            grid[position] = str(raw_value == "1")
        elif not cell_type and raw_value and cell.getAttribute("s") in ("1", "2", "3"):
            timestamp = datetime(1899, 12, 30) + timedelta(
                seconds=round(float(raw_value) * 86400)
            )
            grid[position] = str(
                timestamp.time() if float(raw_value) < 1 else timestamp
            )
        elif not cell_type and raw_value:
            grid[position] = str(float(raw_value)).removesuffix(".0")
    return grid
