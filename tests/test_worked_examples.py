"""Query tests on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import date, timedelta

import pytest
from pytest import approx

from ascentry.plans.daily import TablePaths
from ascentry.plans.products import RELEASE_QUARANTINE_SCHEMA, publish_release
from ascentry.queries import network, readings, streams
from ascentry.queries.dates import REPORT_END
from ascentry.sources.levels import LevelTable
from ascentry.sources.metric_tables import MetricTables
from ascentry.sources.tables import Table
from tests.installation import NEXT_RUN_END, RUN_END, make_raw_level
from tests.support import NAN, collect_sorted, create_df, utc, write_dataset
from tests.texts import header_line, inventory_line, level_line, number_lines

# The standard atmosphere's pressure (hPa), height (m) and temperature (Celsius), through the tropopause.
STANDARD_PROFILE = [
    (850.0, 1457.0, 5.5),
    (700.0, 3012.0, -4.6),
    (500.0, 5574.0, -21.2),
    (400.0, 7185.0, -31.7),
    (300.0, 9164.0, -44.6),
    (250.0, 10363.0, -52.4),
    (200.0, 11784.0, -56.5),
    (150.0, 13608.0, -56.5),
    (100.0, 16180.0, -56.5),
    (70.0, 18442.0, -56.5),
    (30.0, 23849.0, -52.7),
    (10.0, 31055.0, -45.4),
]


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given tables and collects the sorted rows."""
    return lambda query, **tables: collect_sorted(
        query(spark, write_dataset(tmp_path, **tables))
    )


def ago(cycles, minutes=0):
    return REPORT_END - timedelta(hours=12 * cycles, minutes=-minutes)


def launches(**cycles_ago):
    return [(station, ago(n)) for station, cycles in cycles_ago.items() for n in cycles]


def inventory(**latitudes):
    return number_lines(
        [""] * 3 + [inventory_line(station, lat) for station, lat in latitudes.items()]
    )


def make_station_file(file_id, *lines):
    return file_id, "A-data.txt", "\n".join(lines)


def profile_with_height_error(pressure, error):
    return [(p, gph + error * (p == pressure), t) for p, gph, t in STANDARD_PROFILE]


def test_hydrostatic_check(result):
    soundings = [("clean", ago(0), *level) for level in STANDARD_PROFILE]
    soundings += [
        ("wrong", ago(0), *level) for level in profile_with_height_error(100, 300)
    ]
    # An unstable layer gets no extra margin, so the minimum tolerance of 50 m applies.
    for station, top_gph in {"just within": 701.0, "just beyond": 702.0}.items():
        soundings += [
            (station, ago(0), 1000.0, 0.0, 20.0),
            (station, ago(0), 925.0, top_gph, 5.0),
        ]
    violations = [
        (row[0], *row[2:])
        for row in result(readings.hydrostatic_check, soundings=soundings)
    ]
    assert violations == [
        approx(("just beyond", 1000, 925, 702, 651.9, 50, 50.1), abs=0.1),
        approx(("wrong", 100, 70, 1962, 2261.9, 86.6, -299.9), abs=0.1),
        approx(("wrong", 150, 100, 2872, 2571.3, 111.9, 300.7), abs=0.1),
    ]


def test_publish_release_records_first_failed_check_and_is_idempotent(spark, tmp_path):
    levels = [("A", ago(n), 500.0, None, -20.0 + n % 3) for n in range(1, 11)]
    levels += [
        ("A", ago(11), 500.0, None, 5.0),
        *[("A", ago(12), 500.0, None, 99.0)] * 2,
    ]
    levels += [
        ("B", ago(n), *level)
        for level in profile_with_height_error(400, 200)[:5]
        for n in (1, 2)
    ]
    levels += [
        ("C", ago(1), p, None, t, td)
        for p, t, td in [(None, 2.0, None), (NAN, None, 1.0)]
    ]
    table_paths, runs = TablePaths(str(tmp_path)), []
    for _ in range(2):
        publish_release(create_df(spark, levels), table_paths, REPORT_END, REPORT_END)
        quarantined = Table(
            spark, table_paths.path("quarantine"), RELEASE_QUARANTINE_SCHEMA
        ).read()
        runs.append(
            [
                collect_sorted(
                    quarantined, "station", "obs_time", "t", "copies", "verdict"
                ),
                collect_sorted(LevelTable(spark, table_paths.path("levels")).read()),
                collect_sorted(
                    MetricTables(spark, table_paths.path("metrics")).read_stacked()
                ),
            ]
        )
    quarantined, released, metrics = runs[0]
    assert quarantined == [
        ("A", ago(12), 99, 2, "impossible"),
        ("A", ago(11), 5, 1, "outlier"),
        ("B", ago(2), -31.7, 1, "height"),
        *[("B", ago(1), t, 1, "copied") for t in (-44.6, -31.7, -21.2, -4.6, 5.5)],
        ("C", ago(1), None, 1, "duplicate"),
    ]
    assert len(released) == 10 + 4 + 1 and runs[1] == runs[0]
    assert min(row[2] for row in metrics if row[2]) == ago(10)


def test_launch_schedule_changes(result):
    def make_weekly_launches(monday, days_at_00, days_at_12):
        start = utc(f"2025-09-{monday:02} 00:00")
        hours = [24 * n for n in range(days_at_00)] + [
            24 * n + 12 for n in range(days_at_12)
        ]
        return [("A", start + timedelta(hours=hour)) for hour in hours]

    soundings = (
        make_weekly_launches(1, 7, 4)
        + make_weekly_launches(8, 3, 7)
        + make_weekly_launches(15, 0, 4)
        + make_weekly_launches(22, 0, 7)
    )
    assert result(network.launch_schedule_changes, soundings=soundings) == [
        ("A", date(2025, 9, 15), "12 only", date(2025, 9, 1), "00 and 12")
    ]


def test_release_punctuality(result):
    release_times = {
        "01 00": "2300",
        "01 12": "1059",
        "02 00": "0030",
        "02 12": "1100",
        "03 00": "9999",
    }
    headers = [
        header_line(f"2025 10 {cycle}", release=time)
        for cycle, time in release_times.items()
    ]
    corrected_header = header_line("2025 10 02 12", release="1231")
    files = [make_station_file(1, *headers), make_station_file(2, corrected_header)]
    assert result(network.release_punctuality, archive_files=files) == [
        ("A", "2025-10", 5, 4, 1, 1, (-60 - 61 + 30 + 31) / 4, 50)
    ]


def test_station_position_check(result):
    missing_hour_headers = [
        header_line("2025 10 02 99", lat=lat)
        for lat in (40.0, 40.0, 40.0179, 40.018, 91)
    ]
    files = [
        make_station_file(1, header_line(lat=10.0), *missing_hour_headers),
        make_station_file(2, header_line()),
    ]
    first_day = date(2025, 10, 1)
    second_day = date(2025, 10, 2)
    query = network.station_position_check
    assert result(query, archive_files=files, inventory_lines=inventory(A=40.0)) == [
        ("A", 40, -100, 2, first_day, second_day, 0, False),
        (
            "A",
            40.0179,
            -100,
            1,
            second_day,
            second_day,
            approx(1.990, abs=0.001),
            False,
        ),
        ("A", 40.018, -100, 1, second_day, second_day, approx(2.002, abs=0.001), True),
    ]


def test_station_outages(result):
    soundings = [
        *launches(A=[6, 4], B=[1, 0], C=[-1]),
        ("A", ago(2, 59)),
        ("A", ago(1, 60)),
    ]
    assert result(network.station_outages, soundings=soundings) == [
        ("A", ago(5), ago(5), 1, False),
        ("A", ago(3), ago(3), 1, False),
        ("A", ago(1), ago(0), 2, True),
    ]


def test_outage_clusters(result):
    missed_cycles = {"A": {3, 4}, "B": {3}, "C": {2}, "W": {3}}
    soundings = launches(
        **{s: set(range(6)) - missed_cycles.get(s, set()) for s in "ABCDWXYZ"}
    )
    inventory_lines = inventory(
        A=1.0, B=2.0, C=3.0, D=4.0, W=61.0, X=62.0, Y=63.0, Z=64.0
    )
    assert result(
        network.outage_clusters, soundings=soundings, inventory_lines=inventory_lines
    ) == [
        (ago(4), "A", ago(3), 2, 3),
        (ago(3), "W", ago(3), 1, 1),
        (ago(2), "C", ago(2), 1, 1),
    ]


def test_arrival_delay(result):
    times = ["16 00:00:00", "14 12:00:00", "14 11:59:59", "14 00:00:00", "01 12:00:00"]
    raw_levels = [
        make_raw_level(n, time=f"2025-10-{time}") for n, time in enumerate(times)
    ]
    raw_levels.append(make_raw_level(9, time="2025-10-14 12:00:00", run=NEXT_RUN_END))
    stored_soundings = [("A", utc("2025-10-01 12:00"))]
    delays = result(
        network.arrival_delay, raw_levels=raw_levels, soundings=stored_soundings
    )
    assert delays == [(0, 1, 25), (1, 1, 50), (2, 2, 100)]


def test_late_data_impact(result):
    raw_levels = [
        make_raw_level(n, station=s, time="2025-10-14 00:00:00")
        for n, s in enumerate("BBC")
    ]
    tables = {
        "soundings": launches(A=[0]),
        "raw_levels": raw_levels,
        "roster_lines": number_lines("AB"),
    }
    assert result(network.late_data_impact, **tables) == [
        (ago(1), 0, 1, None, 50),
        (ago(0), 1, 1, 100, 50),
    ]


def test_reporting_drop_alerts(result):
    baseline = range(2, 10)
    soundings = launches(A=[*baseline, 1, 0], B=[*baseline, 1], C=baseline, D=baseline)
    rows = result(network.reporting_drop_alerts, soundings=soundings)
    assert len(rows) == 731 and rows[0] == (ago(730), 0, 0, False)
    assert rows[-3:] == [
        (ago(2), 4, 0, False),
        (ago(1), 2, 4, False),
        (ago(0), 1, 4, True),
    ]


def test_reconcile_archive_store(result):
    lines = [level_line(pascals) for pascals in (84990, 70000, 50000, 50000)]
    noon, wind = utc("2025-10-01 12:00"), (5.5, 270.0)
    soundings = [
        ("A", noon + timedelta(minutes=59), 849.9, 1500.0, 10.5009, 7.5, *wind),
        ("A", noon, 700.0, 1500.0, 10.5011, 7.5, *wind),
        ("A", utc("2025-09-30 12:00"), 700.0),
        ("B", noon, 700.0),
    ]
    files = [make_station_file(1, header_line(), *lines)]
    assert result(
        readings.reconcile_archive_store, archive_files=files, soundings=soundings
    ) == [
        ("A", "2025-09", 0, 0, 0, 1),
        ("A", "2025-10", 1, 1, 1, 0),
    ]


def test_neighbour_temperature_check(result):
    temps_by_cycle = {0: {"A": -20.0, "B": -22.0, "C": -12.0}, 1: {"A": 0.0, "B": 9.0}}
    temps_by_cycle |= {
        60: dict.fromkeys("ABC", -20.0),
        61: {"A": 0.0, "B": 9.0, "C": 9.0},
    }
    soundings = [
        (s, ago(n), 500.0, None, t)
        for n, temps in temps_by_cycle.items()
        for s, t in temps.items()
    ]
    query = readings.neighbour_temperature_check
    inventory_lines = inventory(A=1.0, B=2.0, C=3.0)
    assert result(query, soundings=soundings, inventory_lines=inventory_lines) == [
        ("A", 2, -1.5, approx(3 / math.sqrt(2))),
        ("B", 2, -3, approx(6 / math.sqrt(2))),
        ("C", 2, 4.5, approx(9 / math.sqrt(2))),
    ]


def test_seasonal_temperature_fit(result):
    soundings = []
    for station, months in {"six months": 6, "five months": 5}.items():
        for day in range(15, 60 * months, 60):
            phase, obs_time = 2 * math.pi * day / 365.25, utc(
                "2024-12-31 12:00"
            ) + timedelta(days=day)
            seasonal_temp = -20 + 8 * math.cos(phase) - 3 * math.sin(phase)
            soundings += [
                (station, obs_time, 500.0, None, seasonal_temp + error)
                for error in (-1, 1, 1)
            ]
    assert result(readings.seasonal_temperature_fit, soundings=soundings) == [
        approx(("six months", 500, 12, -20, 8, -3, 1))
    ]


def test_adjusted_network_temperature(result):
    observations = [("A", 2, -10.0), ("A", 0, -10.0), ("B", 0, -30.0)]
    soundings = [(station, ago(n), 500.0, None, t) for station, n, t in observations]
    # The daily means start 10 degrees apart. Each iteration divides the gap by four and
    # preserves the mean over all station-days.
    gap = 10 / 4**9
    assert result(readings.adjusted_network_temperature, soundings=soundings) == [
        (date(2025, 10, 13), 1, -10, approx(-50 / 3 + 2 * gap / 3, abs=1e-9)),
        (date(2025, 10, 14), 2, -20, approx(-50 / 3 - gap / 3, abs=1e-9)),
    ]


def test_stream_band_presence(result):
    raw_levels = [
        make_raw_level(n, pressure)
        for n, pressure in enumerate([850.0, 1000.0, 1000.1, 849.9] * 3)
    ]
    raw_levels.append(make_raw_level(20, time="2025-10-01 00:59:59"))
    raw_levels.append(make_raw_level(21, station="B", time="2025-10-01 01:00:00"))
    assert result(streams.stream_band_presence, raw_levels=raw_levels) == [
        (date(2025, 10, 1), "1000_850", 2, 50),
        (date(2025, 10, 1), "850_500", 1, 25),
    ]


def test_stream_station_uptime(result):
    times = [
        ("A", "15 12:00:00"),
        ("A", "02 00:00:00"),
        ("B", "15 11:59:59"),
        ("C", "15 12:00:01"),
    ]
    raw_levels = [
        make_raw_level(n, station=s, time=f"2025-10-{time}")
        for n, (s, time) in enumerate(times)
    ]
    raw_levels.append(make_raw_level(9, station="unlisted", run=NEXT_RUN_END))
    assert result(
        streams.stream_station_uptime,
        raw_levels=raw_levels,
        roster_lines=number_lines("ABC"),
    ) == [
        ("A", RUN_END, 1, False),
        ("B", RUN_END - timedelta(seconds=1), 1, True),
        ("C", None, None, True),
    ]
