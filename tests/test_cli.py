import csv

import pyarrow.parquet as pq
import pytest

from ascentry.cli import COMMANDS, main
from ascentry.schemas import LEVELS_SCHEMA, RAW_LEVELS_SCHEMA, REFRESH_REQUESTS_SCHEMA
from tests.installation import NOON, make_raw_level
from tests.support import arrow, utc
from tests.texts import header_line, inventory_line, level_line


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temp directory and returns stdout."""

    def run_command(command):
        main(command.replace("@", f"{tmp_path}/").split())
        return capsys.readouterr().out.strip()

    return run_command


def test_builds_report_end_to_end_from_inventory_and_pulls(run, tmp_path):
    (tmp_path / "inventory").write_text(inventory_line("USM1"))
    pq.write_table(
        arrow([("USM2", utc(NOON), 500.0)] * 2, LEVELS_SCHEMA), tmp_path / "old"
    )
    off_hour_level = make_raw_level(
        1, t=4.0, station="USM1", time="2025-10-01 18:00:00"
    )
    pq.write_table(arrow([off_hour_level], RAW_LEVELS_SCHEMA), tmp_path / "pulls")

    run("roster --inventory @inventory --roster @roster --skip-lines 0")
    run("import --source @old --table @levels")
    ingest = "ingest --pulls @pulls --roster @roster --table @levels --rejects @rejects"
    assert run(f"{ingest} --end 2025100200 --days 5 --all-hours").startswith(
        "1 level(s) ingested"
    )
    run("compact --table @levels")
    assert len(run("superseded --table @levels").splitlines()) == 2
    refresh = (
        "refresh --table @levels --metrics @metrics --end 2025100200 --labels --days 3"
    )
    assert run(refresh) == "refreshed: 3d"
    run("report --metrics @metrics --window 3d --output @report")

    part_files = (tmp_path / "report").glob("*.csv")
    rows = [
        row
        for file in part_files
        for row in csv.DictReader(file.read_text().splitlines())
    ]
    metrics = {(row["section"], row["series"]): row["figure"] for row in rows}
    assert (
        metrics["headline", "pct_reporting"] == "50.0"
        and metrics["median", "1000_850"] == "4.0"
    )


@pytest.mark.parametrize(
    "command",
    [
        "ingest-files --files @files --roster @roster --rejects @rejects --end 2025100200",
        "ingest-files --files @files --roster @roster --rejects @bad --end 2025100200 --salvage",
        "catch-up --pulls @pulls --roster @roster --log @log --max-runs 1",
        "watch-pulls --pulls @pulls --roster @roster --rejects @rejects --progress @progress",
        "watch-files --files @files --rejects @rejects --progress @progress",
    ],
)
def test_every_ingest_command_stores_level(run, tmp_path, command):
    (tmp_path / "roster").write_text("A")
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "A-data.txt").write_text(f"{header_line()}\n{level_line()}")
    pq.write_to_dataset(
        arrow([make_raw_level(1, t=10.5)], RAW_LEVELS_SCHEMA), tmp_path / "pulls"
    )
    run(f"{command} --table @levels")
    run("export --table @levels --output @export")
    assert pq.read_table(tmp_path / "export")["t"].to_pylist() == [10.5]


def test_runs_daily_pipeline_and_rejects_invalid_queued_request(run, tmp_path):
    (tmp_path / "inventory").write_text("\n" * 3 + inventory_line("USM1"))
    pq.write_table(
        arrow([make_raw_level(1, station="USM1")], RAW_LEVELS_SCHEMA),
        tmp_path / "pulls",
    )
    pq.write_table(
        arrow([(1, utc(NOON), "soon")], REFRESH_REQUESTS_SCHEMA), tmp_path / "queue"
    )
    daily = "daily --inventory @inventory --pulls @pulls --home @home --end 2025100200"
    assert run(daily) == "stages run: roster ingest metrics"
    stdout = run("requests --queue @queue --table @home/levels --metrics @home/metrics")
    assert stdout.startswith("1 request(s) refused")


@pytest.mark.parametrize(
    "command, complaint",
    [
        ("refresh --table @levels --metrics @metrics --end 2025-10-14", "--end"),
        ("refresh --table @levels --metrics @metrics --labels 2wk", "invalid choice"),
        ("refresh --table @levels --metrics @metrics --days 0", "outside 1..36500"),
        ("refresh --table @levels --metrics @metrics", "does not exist"),
        ("report --metrics @metrics --output @report", "no metrics"),
    ],
)
def test_invalid_options_exit_with_usage_error(
    run, tmp_path, capsys, command, complaint
):
    with pytest.raises(SystemExit, match="2"):
        run(command)
    assert complaint in capsys.readouterr().err.splitlines()[-1]
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_has_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"ascentry {command}" in capsys.readouterr().out


def test_builds_release_exports_and_maps_from_stored_levels(run, tmp_path):
    levels = [("USM1", utc(NOON), 500.0, 5500.0, t) for t in (-20.0, 99.0)]
    pq.write_table(arrow(levels, LEVELS_SCHEMA), tmp_path / "levels")
    (tmp_path / "inventory").write_text(inventory_line("USM1"))
    stdout = run("release --table @levels --release @release --end 2025100200")
    assert stdout.splitlines() == ["1 impossible", "1 released"]

    chart_options = "--windows 7d --measures temperature --bands 850_500"
    run(f"charts --metrics @release/metrics --output @charts {chart_options}")
    [series_file] = (tmp_path / "charts" / "window_label=7d" / "chart=t_med").glob(
        "*.csv"
    )
    assert series_file.read_text() == "row_no,date,band_850_500\n1,2025-10-01,-20.0\n"
    run("export-metrics --metrics @release/metrics --output @tables")
    assert len(list((tmp_path / "tables").glob("*/window_label=*"))) == 4 * 6
    run(
        "maps --table @release/levels --inventory @inventory --skip-lines 0 --maps @maps"
    )
    assert list((tmp_path / "maps").rglob("*.parquet"))


def test_builds_archives_thinned_profiles_and_gap_filled_series(run, tmp_path):
    levels = [
        (station, utc(NOON), 500.0, 5500.0, -20.0)
        for station in ("USM00000001", "short")
    ]
    pq.write_table(arrow(levels, LEVELS_SCHEMA), tmp_path / "levels")
    stdout = run("export-files --table @levels --archives @archives --rejects @rejects")
    [zip_path] = (tmp_path / "archives").rglob("*.zip")
    assert stdout == f"1 level(s) in {zip_path.parent}, 1 set aside"
    run("thin --table @levels --thinned @thinned")
    run("fill-gaps --table @levels --series @series --scores @scores")
    for table, column in {"thinned": "reading", "series": "t"}.items():
        assert pq.read_table(tmp_path / table)[column].to_pylist() == [-20, -20]


def test_bad_lines_command_writes_readable_csv_report(run, tmp_path):
    # Simulate an HTML error page downloaded in place of a station file.
    (tmp_path / "7_A-data.txt").write_text("\n<p>Not found</p>")
    run("bad-lines --files @7_A-data.txt --output @report")
    lines = {
        line for file in (tmp_path / "report").glob("*.csv") for line in file.open()
    }
    assert "7,A-data.txt,A,2,,no header above,<p>Not found</p>\n" in lines
