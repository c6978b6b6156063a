"""Explicit schemas for all input and stored tables. Schema inference is never used."""

LAUNCH_KEY = ("station", "obs_time")
LEVEL_KEY = (*LAUNCH_KEY, "pressure")

# Height (m), temperature and dewpoint (Celsius), wind speed (m/s) and wind direction (degrees).
MEASURES = ("gph", "t", "td", "wspd", "wdir")
LEVEL_COLUMNS = (*LEVEL_KEY, *MEASURES)

LEVELS_SCHEMA = (
    "station string, obs_time timestamp, pressure double, "
    "gph double, t double, td double, wspd double, wdir double"
)
RAW_LEVELS_SCHEMA = (
    "level_id bigint, run_end timestamp, station string, date_text string, level_type int, "
    "pressure double, height double, geopotential_height double, temperature double, "
    "dewpoint double, speed double, direction double"
)
ARCHIVE_FILES_SCHEMA = "file_id bigint, file_name string, file_text string"
TEXT_LINES_SCHEMA = "line_no bigint, line_text string"
REFRESH_REQUESTS_SCHEMA = (
    "request_id bigint, requested_at timestamp, end_stamp string, "
    "window_labels array<string>, look_back_days int"
)

BAND_STATS_SCHEMA = (
    "date date, band string, t_med double, t_p95 double, td_med double, td_p95 double, "
    "wind_med double, wind_p95 double"
)
METRIC_TABLE_SCHEMAS = {
    "launches_by_cycle": (
        "window_label string, cycle timestamp, stations_reporting int, pct_reporting double"
    ),
    "missingness_by_band": "window_label string, date date, band string, pct_present double",
    "band_stats_daily": f"window_label string, {BAND_STATS_SCHEMA}",
    "station_uptime": (
        "window_label string, station string, last_seen timestamp, days_since_last double"
    ),
}
