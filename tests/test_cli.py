"""End-to-end CLI tests, from warehouse setup to queries."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from freightmart.cli import main
from freightmart.feeds import FEEDS, SEA
from freightmart.sources.folder import TableFolder
from tests.builders import (
    make_uk_leg_payload,
    make_raw_rows,
    make_rail_payload,
    make_landing_file,
)
from tests.compare import sorted_rows

WITH_SEA = (*FEEDS, SEA)


def test_end_to_end_setup_ingest_and_query(spark, tables, tmp_path, capsys):
    sea_payload = {
        "discharge_date": "2025-06-09",
        "cargo_tonnes": "5000",
        "total_cost_gbp": "70000",
    }
    source = tables(
        raw_reloads=make_raw_rows("rail", "a", [make_rail_payload()])
        + make_raw_rows("sea", "b", [sea_payload])
    )
    workbook_path = tmp_path / "drops/landing/road_uk/june.xlsx"
    workbook_path.parent.mkdir(parents=True)
    workbook_path.write_bytes(
        make_landing_file(
            1, [make_uk_leg_payload(), make_uk_leg_payload(purchase_cost="100")]
        )[2]
    )
    root = str(tmp_path / "warehouse")

    def run_cli(*args: str):
        output_path = tmp_path / f"result-{len(list(tmp_path.iterdir()))}"
        main([*args, "--output", str(output_path)])
        return pq.read_table(output_path)

    assert (
        run_cli(
            "set-up", "--input", source, "--warehouse", root, "--file-buckets", "2"
        ).num_rows
        == 3
    )
    ingest_result = run_cli(
        "ingest", "--drop-folder", str(tmp_path / "drops"), "--warehouse", root
    )
    assert sorted_rows(ingest_result, "run_no", "status", "feed", "rows_loaded") == [
        (1, "OK", "road_uk", 2)
    ]
    with_sea_args = ("--warehouse", root, "--feeds", f"{__name__}:WITH_SEA")
    run_cli(
        "add-feed", "sea", "--mode", "Sea", "--provider", "Sea Desk", *with_sea_args
    )
    summary = run_cli("reload", "--input", source, *with_sea_args)
    assert sorted_rows(summary, "feed", "computed_cost_gbp") == [
        ("rail", 3000),
        ("road_uk", 500),
        ("sea", 70000),
    ]
    assert run_cli("screen", *with_sea_args).num_rows == 0
    with pytest.raises(SystemExit, match="raw_sea"):
        run_cli("rebuild-marts", "--warehouse", root)

    assert sorted_rows(run_cli("query", "reconciled_total", "--input", root)) == [
        (73500, 4)
    ]
    loads_by_mode = run_cli("measure", "loads", "--by", "mode", "--input", root)
    assert sorted_rows(loads_by_mode) == [("Rail", 1), ("Road", 2), ("Sea", 1)]
    statement = "SELECT sum(read_number(get_json_object(payload_json, '$.purchase_cost'))) AS cost FROM raw_road_uk"
    assert sorted_rows(run_cli("sql", statement, "--input", root)) == [(500,)]
    main(["ask", "What is the cost per tonne by sea?", "--input", root])
    assert "|14.0" in capsys.readouterr().out


def test_ingest_loads_valid_files_before_reporting_failures(spark, tmp_path):
    landing_dir = tmp_path / "drops/landing/rail"
    root = str(tmp_path / "warehouse")
    landing_dir.mkdir(parents=True)
    valid_bytes = make_landing_file(1, [make_rail_payload()])[2]
    # The file corruption is simulated for this test.
    for name, content in {
        "good": valid_bytes,
        "torn": valid_bytes[:99],
        "empty 100% #1": b"",
        "_hidden": valid_bytes,
    }.items():
        (landing_dir / f"{name}.xlsx").write_bytes(content)
    main(
        [
            "set-up",
            "--input",
            str(Path(__file__).parents[1] / "seeds"),
            "--warehouse",
            root,
            "--file-buckets",
            "1",
        ]
    )
    ingest_args = [
        "ingest",
        "--drop-folder",
        str(tmp_path / "drops"),
        "--warehouse",
        root,
        "--output",
    ]
    with pytest.raises(SystemExit, match="3 of the drops failed"):
        main([*ingest_args, str(tmp_path / "first")])
    assert sorted_rows(
        pq.read_table(tmp_path / "first"),
        "source_file",
        "status",
        "run_failed",
        "total_cost_gbp",
    ) == [
        ("landing/rail/_hidden.xlsx", "FAILED", True, None),
        ("landing/rail/empty 100% #1.xlsx", "FAILED", True, None),
        ("landing/rail/good.xlsx", "OK", True, 3000),
        ("landing/rail/torn.xlsx", "FAILED", True, None),
    ]
    main([*ingest_args, str(tmp_path / "second")])
    assert pq.read_table(tmp_path / "second").num_rows == 0


def test_loads_csv_seeds_and_preserves_table_on_invalid_seed(spark, tmp_path):
    header = "feed,equipment_key,capacity_tonnes,basis\n"
    (tmp_path / "dim_feed.csv").write_text(
        "feed_id,mode,provider,provider_note\nrail,Rail,Rail Co,\n"
    )
    (tmp_path / "dim_capacity.csv").write_text(
        header + 'rail,WAGON,72.5,"a ""fair"", round guess"\n'
    )
    setup_args = [
        "set-up",
        "--input",
        str(tmp_path),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    main(setup_args)
    (tmp_path / "dim_capacity.csv").write_text(header + "rail,WAGON,heavy,typo\n")
    with pytest.raises(Exception, match="dim_capacity.csv"):
        main(setup_args)
    capacity_df = TableFolder(spark, tmp_path / "warehouse").read("dim_capacity")
    assert sorted_rows(capacity_df) == [
        ("rail", "WAGON", 72.5, 'a "fair", round guess')
    ]
