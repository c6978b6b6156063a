from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col

from ascentry import clock
from ascentry.functions import times
from ascentry.functions.bands import assign_band
from ascentry.functions.text import parse_field
from tests.awkward import UNPARSEABLE_TIMESTAMPS
from tests.support import INF, NAN, create_df, collect_rows, utc


def evaluate(spark, expression, values, data_type):
    result = create_df(spark, [(value,) for value in values], f"x {data_type}").select(
        expression
    )
    return [value for (value,) in collect_rows(result)]


def test_equivalent_timestamp_formats_parse_to_same_instant(spark):
    timestamp_strings = [
        "2025-10-01 12:00:00",
        "2025-10-01T12:00:00Z",
        "2025-10-01T07:00:00-05:00",
        "2025-10-02 06:00:00+18:00",
    ]
    parsed = evaluate(spark, times.parse_time(col("x")), timestamp_strings, "string")
    assert parsed == [utc("2025-10-01 12:00")] * 4


def test_timestamp_in_session_dst_gap_parses_as_utc(spark):
    parsed = evaluate(
        spark, times.parse_time(col("x")), ["2025-03-09 02:30:00"], "string"
    )
    assert parsed == [utc("2025-03-09 02:30")]


def test_unparseable_timestamps_return_null(spark):
    assert set(
        evaluate(spark, times.parse_time(col("x")), UNPARSEABLE_TIMESTAMPS, "string")
    ) == {None}


def test_timestamps_are_floored_to_cycle_start(spark):
    cases = {
        "2025-01-01 00:59:59.999999": utc("2025-01-01 00:00"),
        "2025-01-01 01:00": None,
        "2025-01-01 12:00": utc("2025-01-01 12:00"),
        "2025-01-01 23:59": None,
        "1969-12-31 12:30": utc("1969-12-31 12:00"),
    }
    cycle = times.cycle_start(times.cycle_number("x"))
    assert evaluate(spark, cycle, map(utc, cases), "timestamp") == list(cases.values())


def test_calendar_fields_are_utc_before_and_after_epoch(spark):
    timestamps = create_df(
        spark, [(utc("1969-12-31 23:59"),), (utc("2025-03-01 00:05"),)], "x timestamp"
    )
    fields = timestamps.select(
        times.utc_date("x"),
        times.utc_hour("x"),
        times.format_month(times.utc_month("x")),
        times.format_minute("x"),
    )
    assert collect_rows(fields) == [
        (date(1969, 12, 31), 23, "1969-12", "1969-12-31 23:59"),
        (date(2025, 3, 1), 0, "2025-03", "2025-03-01 00:05"),
    ]


def test_boundary_pressure_is_assigned_to_lower_altitude_band(spark):
    pressures = [
        1000.0,
        850.0,
        849.9,
        500.0,
        200.0,
        199.9,
        -1.0,
        1000.1,
        None,
        NAN,
        INF,
    ]
    bands = (
        ["1000_850"] * 2 + ["850_500"] * 2 + ["500_200"] + ["lt_200"] * 2 + [None] * 4
    )
    assert evaluate(spark, assign_band("x"), pressures, "double") == bands


def test_parse_field_accepts_only_plain_decimals(spark):
    texts = [" -1.5 ", "\t+2", "1e3", "NaN", "7d", "1 2", ""]
    numbers = evaluate(spark, parse_field(col("x"), (1, 6), "double"), texts, "string")
    assert numbers == [-1.5, 2.0] + [None] * 5


@pytest.mark.parametrize(
    "stamp", ["", "202510141", "2025101424", "2025022900", "２025101412"]
)
def test_parse_stamp_rejects_malformed_input(stamp):
    with pytest.raises(ValueError, match="stamp"):
        clock.parse_stamp(stamp)


@pytest.mark.parametrize("zone", [None, timezone(timedelta(hours=-5))])
def test_as_utc_rejects_naive_and_non_utc_datetimes(zone):
    with pytest.raises(ValueError, match="UTC"):
        clock.as_utc(datetime(2025, 10, 14, 12, tzinfo=zone))


def test_cycle_numbers_includes_cycles_overlapping_period():
    end = utc("2025-01-02 00:00")
    assert len(clock.cycle_numbers(utc("2025-01-01 00:59"), end)) == 3
    assert len(clock.cycle_numbers(utc("2025-01-01 01:00"), end)) == 2
