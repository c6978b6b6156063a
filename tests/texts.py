"""Builders for fixed-width test records. All stations and readings are synthetic."""


def inventory_line(
    station, lat=40.0, lon=-100.0, state="KS", city="PLAINVILLE", end_year=2025
):
    location = f"{lat:9.4f}{lon:10.4f}  250.0{state:>3} {city:<29}"
    return f"{station:<11}{location}  1950{end_year:>5}   1234"


def header_line(
    obs_time="2025 10 01 12", count=1, station="USM00000001", release="1130", lat=40.0
):
    coordinates = f"{round(lat * 10_000):>7} -1000000"
    return f"#{station:<11} {obs_time} {release} {count:>4} feed-a   feed-b   {coordinates}"


def level_line(
    pascals=85000,
    metres=1500,
    t=105,
    dewpoint_depression=30,
    wind_dir=270,
    wind_speed=55,
):
    wind = f"{wind_dir:>5} {wind_speed:>5}"
    return f"10 -9999 {pascals:>6}B{metres:>5}B{t:>5}B-9999 {dewpoint_depression:>5} {wind} "


def number_lines(lines):
    """Return ``(line_no, line_text)`` rows in reverse order, with non-consecutive line numbers."""
    return [(10 * index + 5, line) for index, line in enumerate(lines)][::-1]
