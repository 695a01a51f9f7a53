"""End-to-end tests that invoke the CLI as an operator would."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from meterworks.cli import main
from meterworks.commands import COMMANDS
from meterworks.schemas import (
    CUSTOMERS,
    RAW_CUSTOMERS,
    RAW_METERS,
    RAW_READINGS,
    RAW_WEATHER,
    READINGS,
    STORE_TABLES,
)
from tests.helpers import ZONE, day, collect_sorted_tuples, write_tables

# Synthetic delivery data.
CSV_LINES = {
    RAW_CUSTOMERS: ['C,particulier,"L\'Isle, Haute",01000,2020-05-01,2,80'],
    RAW_METERS: [f"M,C,{ZONE},residentiel,6,,communicant,,actif"],
    RAW_WEATHER: [f"2025-01-01,{ZONE},5.25,1,9"],
    RAW_READINGS: [f"M,2025-01-01,{kwh},{ZONE}" for kwh in ("ERR", "99")]
    + ["M,2025-01-02,10,", "X,2025-01-02,1,"],
}


def run(command, *flags, **options):
    option_args = [
        arg
        for name, value in options.items()
        for arg in (f"--{name.replace('_', '-')}", str(value))
    ]
    return main([command, *option_args, *flags])


@pytest.fixture
def delivery(tmp_path):
    delivery_dir = tmp_path / "delivery"
    delivery_dir.mkdir()
    for table, lines in CSV_LINES.items():
        (delivery_dir / table.csv_name).write_text(
            "\n".join([table.csv_header, *lines])
        )
    return delivery_dir


@pytest.mark.parametrize("command", COMMANDS, ids=lambda command: command.__name__)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        run(command.__name__.replace("_", "-"), "--help")
    assert command.__doc__.split()[0] in capsys.readouterr().out


def test_load_correct_query_and_delete_end_to_end(
    store, delivery, outputs, tmp_path, capsys, caplog
):
    assert run("load", delivery=delivery, store=store.root) == 0
    assert collect_sorted_tuples(store.read(CUSTOMERS), "town", "postal_code") == [
        ("L'Isle, Haute", "01000")
    ]
    assert collect_sorted_tuples(store.read(READINGS)) == [
        ("M", day(0), 10, ZONE),
        ("M", day(1), 10, None),
    ]
    assert "Loaded readings: {'n_read': 4, 'n_repeated': 1" in caplog.text

    assert run("correct", delivery=delivery, store=store.root) == 0
    assert run("build-analytic", store=store.root, out=outputs.root) == 0
    select_sql = "SELECT kwh FROM readings WHERE read_on = :d"
    options_by_command = {
        "describe": {"out": outputs.root},
        "page": {"store": store.root, "table": "readings", "end": day(0)},
        "stats": {"store": store.root, "zone": ZONE},
        "sql": {"store": store.root, "select": select_sql, "parameters": f"d={day(0)}"},
    }
    for command, options in options_by_command.items():
        capsys.readouterr()
        assert run(command, **options) == 0
        assert "99.0" in capsys.readouterr().out

    (tmp_path / "leavers.csv").write_text("customer_id\nC\n")
    assert run("delete", store=store.root, customer_ids=tmp_path / "leavers.csv") == 0
    assert [store.read(table).count() for table in STORE_TABLES] == [0, 0, 1, 0]

    capsys.readouterr()
    assert run("leftovers", store=store.root) == 0
    for line in capsys.readouterr().out.splitlines():
        if store.root in line:
            shutil.rmtree(line.strip("| "))
    table_files = [
        file
        for file in Path(store.root).rglob("*.snappy.parquet")
        if "history" not in file.parts
    ]
    assert sum(pq.read_metadata(file).num_rows for file in table_files) == 1


def test_dashboards_accept_complaint_source_column_mapping(
    spark, outputs, tmp_path, capsys
):
    data_dir = write_tables(tmp_path / "data", {})
    Path(data_dir, "reclamations.csv").write_text(
        "date,canal,satisfaction\n2025-01-01,web,1\n2025-01-02,web,4\n"
    )
    mapping_args = (
        "--complaint-columns",
        "date=filed_on",
        "canal=channel",
        "satisfaction=rating",
    )
    assert run("build-analytic", store=data_dir, out=outputs.root) == 0
    assert (
        run("build-dashboards", *mapping_args, side_files=data_dir, out=outputs.root)
        == 0
    )
    assert "2.5/5" in capsys.readouterr().out


def test_failed_job_returns_nonzero_exit_code(
    store, delivery, outputs, tmp_path, small_dir
):
    assert run("load", delivery=tmp_path / "nowhere", store=store.root) == 1
    assert run("load", "--strict", delivery=delivery, store=store.root) == 1
    assert run("refresh", store=store.root, side_files=small_dir, out=outputs.root) == 1
    assert not Path(store.root).exists()


def test_report_command_writes_named_report(spark, outputs, small_dir):
    assert run("report", name="zone_stats", data=small_dir, out=outputs.root) == 0
    assert spark.read.parquet(outputs.path("reports/zone_stats")).count() == 8
