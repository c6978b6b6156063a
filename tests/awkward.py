"""Edge-case test dataset. All data, including the malformed text, is synthetic."""

import random
from datetime import timedelta, timezone

from tests.support import INF, NAN, utc
from tests.texts import header_line, inventory_line, level_line, number_lines

END = utc("2025-10-14 12:00")
ONE_MICROSECOND = timedelta(microseconds=1)
STATIONS = [f"USM000000{n:02d}" for n in range(1, 9)] + [
    "RQM00000001",
    "CAM0000É001",
    "usm00000001",
    "USM000 %_+1",
    "",
]
STANDARD_PRESSURES = [1000.0, 850.0, 700.0, 500.0, 400.0, 300.0, 200.0]
EDGE_CASE_PRESSURES = [
    None,
    NAN,
    0.0,
    -0.0,
    -5.0,
    INF,
    1000.1,
    849.9,
    499.99,
    199.9,
    925.0,
    30.0,
]
UNPARSEABLE_TIMESTAMPS = [
    "",
    "unknown",
    "2025-02-29 00:00:00",
    "2025-10-01 24:00:00",
    "2025-10-01 12:60:00",
    "2025-10-01 23:59:60",
    "2025-10-01 12:00",
    "2025-10-1 12:00:00",
    " 2025-10-01 12:00:00",
    "2025-10-01 12:00:00\n",
    "2025-10-01 12:00:00.0",
    "2025-10-01 12:00:00+18:01",
    "2025-10-01t12:00:00z",
    "２025-10-01 12:00:00",
]


def build_edge_case_tables() -> dict[str, list]:
    rng = random.Random(7)
    soundings = _build_soundings(rng)
    return {
        "soundings": soundings,
        "raw_levels": _build_raw_levels(rng, soundings),
        "archive_files": _build_archive_files(),
        "inventory_lines": number_lines(_build_inventory()),
        "roster_lines": number_lines(_build_roster()),
        "refresh_requests": _build_refresh_requests(),
    }


def _random_reading(rng, mean, stddev):
    """Return a random reading that is occasionally missing, an outlier or unrounded."""
    value = rng.gauss(mean, stddev)
    edge_case_value = rng.choice(
        [None, NAN, value, round(value + 40 * stddev, 1), 9999.0]
    )
    return edge_case_value if rng.random() < 0.12 else round(value, 1)


def _random_measures(rng, pressure):
    temperature = pressure / 12 - 65 if pressure in STANDARD_PRESSURES else 0.0
    distributions = [
        (3000, 50),
        (temperature, 2),
        (temperature - 8, 2),
        (15, 4),
        (180, 60),
    ]
    return tuple(_random_reading(rng, *params) for params in distributions)


def _build_soundings(rng):
    bounds = [END - timedelta(days=days) for days in (0, 7, 30, 90, 180, 287, 365)]
    boundary_times = [
        bound + step * ONE_MICROSECOND for bound in bounds for step in (-1, 0, 1)
    ]
    offsets = [timedelta(minutes=m) for m in (0, 0, 0, 0, 0, 0, 30, 59, 60, 360, -1)]
    rows = []
    for station in STATIONS:
        cycles = rng.sample(range(-2, 60), 40) + rng.sample(range(60, 800), 25)
        times = [END - timedelta(hours=12 * n) + rng.choice(offsets) for n in cycles]
        for time in times + rng.sample(boundary_times, 5):
            pressures = STANDARD_PRESSURES[: rng.choice([3, 7, 7, 7])] + rng.sample(
                EDGE_CASE_PRESSURES, 2
            )
            sampled_pressures = [p for p in pressures if rng.random() < 0.9]
            rows += [
                (station, time, p, *_random_measures(rng, p)) for p in sampled_pressures
            ]
    rows += [
        (f"ZZV000000{n:02d}", time, 850.0, None, 1.0)
        for n, time in enumerate(boundary_times)
    ]
    reduced_schedule_cycles = [n for n in range(80) if n % 2 or n > 40]
    rows += [
        ("ZZV00000099", END - timedelta(hours=12 * n), None)
        for n in reduced_schedule_cycles
    ]
    rows += rng.sample(rows, 300)
    rows += [
        (*row[:3], *_random_measures(rng, row[2])) for row in rng.sample(rows, 300)
    ]
    repeated_profile = [(p, None, p / 20 - 40) for p in STANDARD_PRESSURES]
    for station, hours in [(STATIONS[0], 3), (STATIONS[1], 3), (STATIONS[1], 27)]:
        rows += [
            (station, END - timedelta(hours=hours), *level)
            for level in repeated_profile
        ]
    rows += [
        (STATIONS[0], utc("2025-10-01 12:00"), 849.9, 1500.0, 10.5004, 7.5, 5.5, 270.0),
        (
            STATIONS[0],
            utc("2025-10-01 12:20"),
            600.004,
            1500.0,
            10.502,
            7.5,
            5.5,
            270.0,
        ),
    ]
    rng.shuffle(rows)
    return rows


def _random_timestamp_text(rng, time):
    tz = timezone(timedelta(minutes=rng.choice([0, -300, 570, 1080, -1080])))
    utc_strings = [f"{time:%Y-%m-%d %H:%M:%S}", f"{time:%Y-%m-%dT%H:%M:%S}Z"]
    return rng.choice([*utc_strings, time.astimezone(tz).isoformat(timespec="seconds")])


def _build_raw_levels(rng, soundings):
    run_ends = [END + timedelta(days=days) for days in (1, 2, 6)]
    one_second = timedelta(seconds=1)
    rows = []
    for station in STATIONS[:10]:
        existing_levels = rng.sample(
            [r for r in soundings if r[0] == station and len(r) == 8], 25
        )
        for run_end in rng.sample(run_ends, rng.choice([2, 3, 3])):
            start = run_end - timedelta(days=400)
            times = [
                run_end,
                run_end + one_second,
                start,
                start - one_second,
                run_end - timedelta(hours=6),
            ]
            times += [
                run_end - timedelta(hours=12 * n) for n in rng.sample(range(1, 12), 4)
            ]
            new_levels = [
                (station, time, p, *_random_measures(rng, p))
                for time in times
                for p in rng.choices(
                    STANDARD_PRESSURES[:4] + EDGE_CASE_PRESSURES[:4], k=5
                )
            ]
            for _, time, p, gph, *other_measures in new_levels + rng.sample(
                existing_levels, 15
            ):
                date_text = (
                    None if rng.random() < 0.03 else _random_timestamp_text(rng, time)
                )
                heights = rng.choice([(gph, None), (gph, NAN), (1.0, gph), (gph, gph)])
                rows.append(
                    (run_end, station, date_text, 1, p, *heights, *other_measures)
                )
    rows += [
        (run_ends[0], f"XXM{n:08d}", date_text, 1, 500.0)
        for n, date_text in enumerate(UNPARSEABLE_TIMESTAMPS)
    ]
    rows += [
        (run_ends[1], STATIONS[2], "2025-13-01 00:00:00"),
        (run_ends[2], STATIONS[0], "unknown"),
    ]
    rows.append((END + timedelta(days=3), STATIONS[0], None))
    rng.shuffle(rows)
    return [(7 * index - 100, *row) for index, row in enumerate(rows)]


def _build_archive_files():
    header, level = header_line(), level_line()
    missing_level = level_line(-9999, -8888, -9999, 5, -9999, -8888)
    valid_contents = [
        "\n".join(
            [
                header,
                level_line(84990),
                level_line(60000),
                missing_level,
                missing_level,
                "",
            ]
        ),
        "\r\n".join(
            ["  ", header_line(count=2), level, "", level_line(t=-5), header, level]
        ),
        "\n".join(
            [header_line("2025 10 02 99"), level, header_line("2024 02 29 06", "n/a")]
        ),
        "\r\n".join(
            [header[:35], level[:51], header[:26], "é😀" + level[2:], "   ", ""]
        ),
        "\n".join(
            [header_line("2024 09 09 12", station="WRONG"), level, level_line(t="-0")]
        ),
        "\n".join(
            [header_line("2025 10 15 00"), level, header_line("2000 02 29 00"), level]
        ),
    ]
    corrupt_contents = [
        "<html>\n<p>Not found</p>\n\n</html>",
        f"\n{level}\n{header}\n{level}",
        f"{header}\n{level[:50]}\r\n{level}",
        f"{header}\n{level}\n\r",
        f"{header}\n\t\n",
        *[
            f"{header}\n{level_line(t=field)}"
            for field in ("1 2", "+12", "12 ", "-", "", "1-2")
        ],
        *[
            f"{header}\n{level}\n{header_line(time)}\n{level}"
            for time in (
                "2025 02 29 00",
                "1900 02 29 00",
                "2025 04 31 00",
                "2025 10 01 24",
            )
        ],
        header_line("2025  1 01 00"),
        "#" + level[1:],
    ]
    file_names = [f"{STATIONS[n]}-data.txt" for n in (0, 0, 1, 9, 11, 2)]
    files = list(zip(file_names, valid_contents))
    files += [(f"XXM{n:08d}-data.txt", text) for n, text in enumerate(corrupt_contents)]
    files += [
        (
            f"{STATIONS[0]}-data-beg2025.txt",
            f"{header}\n{level_line(t=-9999)}\n{level}",
        ),
        (f"{STATIONS[3]}-data.txt", valid_contents[0]),
        (f"{STATIONS[3]}-data-beg2025.txt", corrupt_contents[0]),
        (f"{STATIONS[4]}-data.txt", None),
        (f"{STATIONS[4]}-data.txt", " \r\n"),
        ("a/b.gz", valid_contents[0]),
        ("", valid_contents[0]),
    ]
    return [(3 * index - 4, *file) for index, file in enumerate(files)]


def _build_inventory():
    coordinates = [
        (40, -100),
        (40, -100),
        (40, -100),
        (41, -100),
        (39, -100),
        (50, 179.995),
    ]
    coordinates += [(50, -179.995), (-98.8888, -998.8888), (18, -66), (90, 0), (90, 77)]
    neighbor_chain = [
        inventory_line(f"MXM{n:08d}", 20 + 0.017 * (7 * n % 12), -100)
        for n in range(12)
    ]
    return [
        "STATION LIST",
        "",
        inventory_line("USM00009999"),
        *[
            inventory_line(s, *lat_lon, state="")
            for s, lat_lon in zip(STATIONS[:2], coordinates)
        ],
        *[inventory_line(s, *lat_lon) for s, lat_lon in zip(STATIONS, coordinates)],
        *neighbor_chain,
        inventory_line(STATIONS[3], -30, 20, "XX", end_year=2024),
        inventory_line("GQM00000001", 13, 144, city="HAGÅTÑA 😀 POINT"),
        inventory_line("GQM00000002", -40, 80, end_year=2026),
        inventory_line("USM00000020", 40, -100, end_year="+2025"),
        inventory_line("USM00000021", 40, -100, end_year="2025."),
        inventory_line(
            "USM00000022", 45, -90, city="A VERY LONG NAME THAT SPILLS OVER"
        ),
        inventory_line("USM0000\r025", 30, -80),
        inventory_line("", 10, 10),
        "USM00000023      NaN       1e2   250d",
        "USM00000024\t 12.5\t    -70",
        "USM0",
        " \t ",
    ]


def _build_roster():
    padded_lines = [f"\t{STATIONS[0]} ", f"{STATIONS[1]}\r", f" {STATIONS[2]}　"]
    edge_case_lines = [
        "# comment",
        "",
        "  ",
        "  # indented",
        "\r# after CR",
        f"{STATIONS[5]} # remark",
    ]
    return [
        *edge_case_lines,
        *padded_lines,
        *STATIONS[:5],
        *STATIONS[8:12],
        "USM00000404",
    ]


def _build_refresh_requests():
    now = utc("2025-10-14 12:30:00.5")
    request_params = [
        ("2025101412", None, None),
        ("2023060100", ["6mo", "6mo"], None),
        (None, ["7d"], 1),
        ("2025010100", ["ytd"], 36500),
        ("2025101003", [], 30),
        ("2025101412", [], None),
        ("2025101412", ["3mo", "2wk"], None),
        ("2025101412", ["1yr", None], None),
        ("2025101412", ["1yr"], 0),
        ("2025101412", ["1yr"], 36501),
        *[
            (timestamp,)
            for timestamp in ("", "2025101424", "2025022900", "202510141", "2025-10-14")
        ],
    ]
    return [(2 * index, now, *params) for index, params in enumerate(request_params)][
        ::-1
    ]
