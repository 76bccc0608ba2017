"""Test that the CLI runs jobs against a store that persists between commands."""

import json
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from pricebook.cli import main
from pricebook.runtime import session_settings
from pricebook.sources.database import Database
from pricebook.sources.schemas import ERP_TABLES
from pricebook.streaming.launch import STREAMS
from tests.made_up import WATERMARK, NOW, write_input_tables, write_file
from tests.support import to_multiset


@pytest.fixture
def command(spark, tmp_path, capsys):
    input_dir = write_input_tables(
        tmp_path / "input",
        product_action=[{"sku": "old"}, {"sku": "new", "updated_date": WATERMARK}],
    )

    def run_cli(*args, run_time=NOW):
        main(
            [
                *map(str, args),
                "--input",
                input_dir,
                "--output",
                str(tmp_path / "store"),
                "--run-time",
                str(run_time),
            ]
        )
        return capsys.readouterr().out

    return run_cli


def read_feed_records(command, name):
    feed_dir = Path(json.loads(command("status"))["outputs"][f"feeds/{name}"][0])
    return sorted(
        line
        for file in feed_dir.glob("*.csv")
        for line in file.read_text().splitlines()[1:]
    )


def test_export_replaces_feeds_with_incremental_changes(command, tmp_path):
    command("set-marks", "--export", WATERMARK)
    assert "product_action" in command("export")
    assert read_feed_records(command, "product_action") == ["new,U"]

    write_file(
        tmp_path / "more.parquet",
        "product_action",
        [{"sku": "newer", "updated_date": NOW}],
    )
    command("record-actions", tmp_path / "more.parquet")
    command("export", run_time="2021-06-16 20:00:00.5")
    assert read_feed_records(command, "product_action") == ["newer,U"]
    assert json.loads(command("status"))["marks"] == {"export": "2021-06-16 20:00:00"}


def test_loads_rules_from_file(command, tmp_path):
    rules = {"business_unit": "LAB", "night_starts": "21:00", "quote_types": ["E"]}
    (tmp_path / "rules.json").write_text(json.dumps(rules))
    (tmp_path / "lines.txt").write_text("007\n")
    command("seed", "line", tmp_path / "lines.txt", "--rules", tmp_path / "rules.json")
    command("archive-old-actions")
    command("export")
    assert read_feed_records(command, "product") == ["007,,f,LAB"]
    assert read_feed_records(command, "product_action") == ["new,U"]


def test_extract_and_ingest_write_to_new_directories(command, tmp_path):
    command("extract", tmp_path / "extracts")
    command("ingest", tmp_path / "ingested")
    assert {path.stem for path in (tmp_path / "extracts").glob("*.parquet")} == set(
        ERP_TABLES
    )
    assert (tmp_path / "ingested" / "base_price" / "quarantine").is_dir()
    with pytest.raises(AnalysisException, match="already exists"):
        command("extract", tmp_path / "extracts")


def test_query_uses_watermark_from_command_line(spark, command, tmp_path):
    command("query", "action_feed", tmp_path / "result", "--mark", "2000-01-01")
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "result")), "sku"
    ) == to_multiset([("old",), ("new",)])


def test_query_reads_store_without_modifying_it(spark, command, tmp_path):
    command("archive-old-actions")
    status = command("status")
    command("query", "action_feed", tmp_path / "result", "--mark", "2000-01-01")
    assert to_multiset(
        spark.read.parquet(str(tmp_path / "result")), "sku"
    ) == to_multiset([("new",)])
    assert command("status") == status


def test_query_applies_rules_and_reads_erp_database(spark, command, tmp_path):
    url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    Database(spark, url).execute(
        "CREATE TABLE item_branch (iblitm VARCHAR(9), ibmcu VARCHAR(9), ibsrp3 VARCHAR(9), ibstkt VARCHAR(9))",
        "INSERT INTO item_branch VALUES ('here', 'CN1', 'L1', 'S'), ('abroad', 'SG1', 'L1', 'S')",
    )
    (tmp_path / "rules.json").write_text(json.dumps({"country": "SG"}))
    with session_settings(spark, {"spark.pricebook.erp.url": url}):
        command(
            "query",
            "sellable_skus",
            tmp_path / "result",
            "--rules",
            tmp_path / "rules.json",
            "--erp-database",
        )
    assert to_multiset(spark.read.parquet(str(tmp_path / "result"))) == to_multiset(
        [("abroad",)]
    )


@pytest.mark.parametrize("name", STREAMS)
def test_stream_processes_available_files(command, tmp_path, name):
    for table in ("quote_line", "quote_header", "base_price", "product_action"):
        write_file(tmp_path / "arrivals" / table / "first.parquet", table, [{}])
    command("stream", name, tmp_path / "arrivals")
    assert (
        tmp_path / "store" / "streams" / name / "checkpoint" / "commits" / "0"
    ).exists()
