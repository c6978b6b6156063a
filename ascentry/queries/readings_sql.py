"""The results of ``ascentry.queries.readings``, stated in DuckDB SQL."""

from ascentry.queries.shared_sql import (
    FILE_LEVELS,
    LEVEL_COLUMNS,
    ENRICHED_LEVELS,
    GEOLOCATED_STATIONS,
    LEVEL_KEY_JOIN_CONDITION,
    WINDOWED_LEVELS,
    levels_in_last_days,
    nearest_neighbours,
)

_MEASURES = ("gph", "t", "td", "wspd", "wdir")
_BAND_EDGE_LEVELS = f"(FROM {ENRICHED_LEVELS} WHERE pressure IN (1000, 850, 500, 200))"
_BAND_EDGE_TEMPERATURES = f"""(
    SELECT DISTINCT station, obs_time, obs_month, pressure, t FROM {_BAND_EDGE_LEVELS} WHERE isfinite(t))"""

LAUNCH_SUMMARY = f"""
    SELECT station, obs_time, count(*) AS level_rows, count(DISTINCT pressure) AS pressure_levels,
           max(pressure) AS bottom_pressure, min(pressure) AS top_pressure, max(gph) AS top_gph,
           count(DISTINCT band)::INT AS bands, max(wspd) AS max_wspd,
           max(pressure) FILTER (wspd = strongest) AS max_wspd_pressure
    FROM (SELECT *, max(wspd) OVER (PARTITION BY station, obs_time) AS strongest FROM {ENRICHED_LEVELS})
    GROUP BY ALL"""

LOWEST_ASCENT_STATIONS = f"""
    WITH ascents AS (
        SELECT window_label, station, obs_time, NOT bool_or(pressure < 200) AS short
        FROM {WINDOWED_LEVELS} WHERE pressure IS NOT NULL GROUP BY ALL),
    stations AS (
        SELECT window_label, station, count(*) AS launches,
               count(*) FILTER (short) AS short_launches,
               100 * short_launches / launches AS pct_short
        FROM ascents GROUP BY window_label, station HAVING launches >= 10 AND short_launches > 0)
    SELECT window_label,
           row_number() OVER (PARTITION BY window_label
                              ORDER BY pct_short DESC, launches DESC, station)::INT AS rank_no,
           station, launches, short_launches, pct_short
    FROM stations QUALIFY rank_no <= 20"""

BAND_EDGE_INTERPOLATION = f"""
    WITH points AS (
        SELECT station, obs_time, measure, pressure AS p, avg(value) AS v
        FROM (SELECT station, obs_time, pressure, unnest(['t', 'td', 'wspd']) AS measure,
                     unnest([t, td, wspd]) AS value
              FROM soundings)
        WHERE isfinite(pressure) AND pressure > 0 AND isfinite(value) GROUP BY ALL),
    layers AS (
        SELECT *, lead(p) OVER downward AS next_p, lead(v) OVER downward AS next_v FROM points
        WINDOW downward AS (PARTITION BY station, obs_time, measure ORDER BY p)),
    found AS (
        SELECT *, CASE WHEN p = pressure THEN v
                       ELSE v + (next_v - v) * ln(pressure / p) / ln(next_p / p) END AS value
        FROM (SELECT *, unnest([1000, 850, 500, 200])::DOUBLE AS pressure FROM layers)
        WHERE p = pressure OR (p < pressure AND pressure < next_p))
    SELECT station, obs_time, pressure, max(value) FILTER (measure = 't') AS t,
           max(value) FILTER (measure = 'td') AS td, max(value) FILTER (measure = 'wspd') AS wspd
    FROM found GROUP BY ALL"""

MEASURE_MISSINGNESS = f"""
    SELECT date, band, measure, count(*) AS levels, count(*) FILTER (given = 0) AS lacking,
           100 * lacking / levels AS pct_missing
    FROM (SELECT date, band, measure, station, obs_time, pressure, count(value) AS given
          FROM (SELECT *, unnest({list(_MEASURES)}) AS measure,
                       unnest([gph, t, td, wspd, wdir]) AS value
                FROM {levels_in_last_days(365)} WHERE band IS NOT NULL)
          GROUP BY ALL)
    GROUP BY date, band, measure"""

RANGE_CHECK_QUARANTINE = f"""
    SELECT {LEVEL_COLUMNS}, concat_ws(',',
               CASE WHEN pressure <= 0 OR pressure > 1100 THEN 'pressure' END,
               CASE WHEN gph < -500 OR gph > 50000 THEN 'gph' END,
               CASE WHEN t < -100 OR t > 60 THEN 't' END,
               CASE WHEN td > t THEN 'td' END,
               CASE WHEN wspd < 0 OR wspd > 150 THEN 'wspd' END,
               CASE WHEN wdir < 0 OR wdir > 360 THEN 'wdir' END) AS failed_rules
    FROM {ENRICHED_LEVELS} WHERE failed_rules <> ''"""

REPEATED_PROFILES = f"""
    WITH profiles AS (
        SELECT station, obs_time, list_sort(list(DISTINCT [pressure, t])) AS profile
        FROM {ENRICHED_LEVELS} WHERE pressure IS NOT NULL AND t IS NOT NULL GROUP BY ALL)
    SELECT station, obs_time, len(profile) AS pairs,
           count(*) OVER (PARTITION BY profile) AS group_size,
           first_value(station) OVER copies AS first_station,
           first_value(obs_time) OVER copies AS first_time
    FROM profiles WHERE len(profile) >= 5
    WINDOW copies AS (PARTITION BY profile ORDER BY obs_time, station) QUALIFY group_size > 1"""

HYDROSTATIC_CHECK = """
    WITH points AS (
        SELECT station, obs_time, pressure, avg(gph) AS gph, avg(t) + 273.15 AS kelvins
        FROM (SELECT DISTINCT station, obs_time, pressure, gph, t FROM soundings)
        WHERE isfinite(gph) AND isfinite(t) AND pressure IN (
            1000, 925, 850, 700, 500, 400, 300, 250, 200, 150, 100, 70, 50, 30, 20, 10)
        GROUP BY ALL),
    layers AS (
        SELECT a.station, a.obs_time, a.pressure AS bottom_pressure, b.pressure AS top_pressure,
               b.gph - a.gph AS thickness, 287.05 / 9.80665 * ln(a.pressure / b.pressure) AS scale,
               scale * (a.kelvins + b.kelvins) / 2 AS expected,
               scale * a.kelvins * (1 + pow(b.pressure / a.pressure, 0.2857)) / 2 AS thinnest,
               scale * b.kelvins * (1 + pow(a.pressure / b.pressure, 0.2857)) / 2 AS thickest
        FROM points a ASOF JOIN points b
             ON a.station = b.station AND a.obs_time = b.obs_time AND a.pressure > b.pressure)
    SELECT * EXCLUDE (scale, thinnest, thickest),
           greatest(0.375 * (thickest - thinnest), 50) AS tolerance,
           thickness - expected AS residual
    FROM layers WHERE abs(residual) > tolerance"""

TEMPERATURE_OUTLIERS = f"""
    WITH centred AS (
        SELECT *, median(t) OVER (PARTITION BY station, pressure, obs_month) AS t_med
        FROM {_BAND_EDGE_TEMPERATURES}),
    spread AS (
        SELECT *, median(abs(t - t_med)) OVER peers AS t_mad, count(*) OVER peers AS n
        FROM centred WINDOW peers AS (PARTITION BY station, pressure, obs_month))
    SELECT station, obs_time, pressure, t, t_med, t_mad, (t - t_med) / (1.4826 * t_mad) AS score
    FROM spread WHERE n >= 10 AND t_mad > 0 AND abs(score) > 5"""

LAUNCH_TO_LAUNCH_CHANGE = f"""
    WITH means AS (
        SELECT station, obs_time, pressure, avg(t) AS t FROM {_BAND_EDGE_LEVELS}
        WHERE isfinite(t) GROUP BY ALL)
    SELECT *, CASE WHEN lag(obs_time) OVER series >= obs_time - INTERVAL 36 HOUR
                   THEN lag(obs_time) OVER series END AS previous_time,
           CASE WHEN previous_time IS NOT NULL THEN t - lag(t) OVER series END AS t_change
    FROM means WINDOW series AS (PARTITION BY station, pressure ORDER BY obs_time)"""

NEIGHBOUR_TEMPERATURE_CHECK = f"""
    WITH means AS (
        SELECT station, cycle, avg(t) AS t FROM {levels_in_last_days(30)}
        WHERE cycle IS NOT NULL AND pressure = 500 AND isfinite(t) GROUP BY ALL),
    members AS (FROM {GEOLOCATED_STATIONS} SEMI JOIN means USING (station)),
    departures AS (
        SELECT a.station, a.t - median(b.t) AS departure
        FROM means a JOIN {nearest_neighbours("members", "members", 5)} USING (station)
                     JOIN means b ON b.station = neighbour AND b.cycle = a.cycle
        GROUP BY a.station, a.cycle, a.t HAVING count(*) >= 2)
    SELECT station, count(*)::INT AS cycles, avg(departure) AS mean_departure,
           sqrt(avg(departure * departure)) AS rms_departure
    FROM departures GROUP BY station"""

_COARSE_KEY_COLUMNS = (
    "date_trunc('hour', obs_time) AS obs_time, round(pressure, 2) AS pressure"
)
_MEASURES_MATCH = " AND ".join(
    f"(abs(a.{m} - b.{m}) <= 0.001 OR (a.{m} IS NULL AND b.{m} IS NULL))"
    for m in _MEASURES
)
RECONCILE_ARCHIVE_STORE = f"""
    WITH filed AS MATERIALIZED (SELECT * REPLACE ({_COARSE_KEY_COLUMNS}) FROM {FILE_LEVELS}),
    stored AS (SELECT * REPLACE ({_COARSE_KEY_COLUMNS}) FROM {ENRICHED_LEVELS} SEMI JOIN filed USING (station)),
    keys AS (
        SELECT coalesce(a.station, b.station) AS station, coalesce(a.obs_time, b.obs_time) AS hour,
               coalesce(a.pressure, b.pressure) AS level, count(a.station) > 0 AS in_files,
               count(b.station) > 0 AS in_store,
               count(*) FILTER (a.station = b.station AND {_MEASURES_MATCH}) > 0 AS agrees
        FROM filed a FULL JOIN stored b ON {LEVEL_KEY_JOIN_CONDITION} GROUP BY ALL)
    SELECT station, strftime(hour, '%Y-%m') AS obs_month, count(*) FILTER (agrees) AS agreeing,
           count(*) FILTER (in_files AND in_store AND NOT agrees) AS differing,
           count(*) FILTER (NOT in_store) AS file_only,
           count(*) FILTER (NOT in_files) AS store_only
    FROM keys GROUP BY ALL"""

_FINITE_MEASURES = ", ".join(
    f"CASE WHEN isfinite({m}) THEN {m} END AS {m}" for m in _MEASURES
)
STATION_MONTHLY_MEANS = f"""
    SELECT station, obs_month, pressure, count(*) AS readings, avg(gph) AS gph_mean,
           avg(t) AS t_mean, count(wspd + wdir) AS wind_readings,
           sqrt(pow(avg(wspd * sin(radians(wdir))), 2) + pow(avg(wspd * cos(radians(wdir))), 2))
               AS resultant_wspd
    FROM (SELECT DISTINCT station, obs_time, obs_month, pressure, {_FINITE_MEASURES}
          FROM {_BAND_EDGE_LEVELS})
    GROUP BY ALL"""

CLIPPED_LEVEL_MEANS = f"""
    WITH RECURSIVE clipping AS (
        SELECT station, pressure, count(*) AS readings, 0 AS rounds, list(t) AS ts
        FROM {_BAND_EDGE_TEMPERATURES} GROUP BY station, pressure
        UNION ALL
        SELECT station, pressure, readings, rounds + 1,
               [t FOR t IN ts IF abs(t - mean) <= 3 * sd + 1e-9] AS remaining
        FROM (SELECT *, list_avg(ts) AS mean, list_stddev_samp(ts) AS sd FROM clipping)
        WHERE greatest(list_max(ts) - mean, mean - list_min(ts)) > 3 * sd + 1e-9)
    SELECT station, pressure, readings, len(ts) AS kept, rounds, list_avg(ts) AS t_mean,
           list_stddev_samp(ts) AS t_sd
    FROM clipping QUALIFY rounds = max(rounds) OVER (PARTITION BY station, pressure)"""

SEASONAL_TEMPERATURE_FIT = f"""
    WITH points AS (
        SELECT *, 2 * pi() * dayofyear(obs_time) / 365.25 AS x, cos(x) AS c, sin(x) AS s
        FROM {_BAND_EDGE_TEMPERATURES} WHERE t BETWEEN -100 AND 60
        QUALIFY count(DISTINCT month(obs_time)) OVER (PARTITION BY station, pressure) >= 6),
    orthogonal AS (
        SELECT *, c - s * regr_slope(c, s) OVER series AS c_alone,
               s - c * regr_slope(s, c) OVER series AS s_alone
        FROM points WINDOW series AS (PARTITION BY station, pressure)),
    terms AS (
        SELECT station, pressure, regr_slope(t, c_alone) AS cos_term,
               regr_slope(t, s_alone) AS sin_term
        FROM orthogonal GROUP BY ALL)
    SELECT station, pressure, count(*) AS readings,
           avg(t - cos_term * c - sin_term * s) AS annual_mean, cos_term, sin_term,
           stddev_pop(t - cos_term * c - sin_term * s) AS rmse
    FROM points JOIN terms USING (station, pressure) GROUP BY ALL"""

ADJUSTED_NETWORK_TEMPERATURE = f"""
    WITH RECURSIVE fitting AS (
        SELECT 1 AS step, station, date, avg(t) AS value, 0::DOUBLE AS bias
        FROM {levels_in_last_days(365)} WHERE pressure = 500 AND isfinite(t) GROUP BY station, date
        UNION ALL
        SELECT step + 1, station, date, value, avg(value - level) OVER (PARTITION BY station)
        FROM (SELECT *, avg(value - bias) OVER (PARTITION BY date) AS level
              FROM fitting WHERE step < 10))
    SELECT date, count(*) AS stations, avg(value) AS plain_mean, avg(value - bias) AS adjusted_mean
    FROM fitting WHERE step = 10 GROUP BY date"""

QUALITY_CONTROLLED_RELEASE = f"""
    WITH layers AS MATERIALIZED ({HYDROSTATIC_CHECK}),
    checked AS (
        SELECT *, CASE
            WHEN pressure <= 0 OR pressure > 1100 OR gph NOT BETWEEN -500 AND 50000
                 OR t NOT BETWEEN -100 AND 60 OR td > t OR wspd NOT BETWEEN 0 AND 150
                 OR wdir NOT BETWEEN 0 AND 360 THEN 'impossible'
            WHEN EXISTS (FROM ({REPEATED_PROFILES}) b
                         WHERE a.station = b.station AND a.obs_time = b.obs_time
                         AND (b.station, b.obs_time) <> (first_station, first_time)) THEN 'copied'
            WHEN EXISTS (FROM ({TEMPERATURE_OUTLIERS}) b WHERE {LEVEL_KEY_JOIN_CONDITION} AND a.t = b.t)
                THEN 'outlier'
            WHEN EXISTS (FROM layers b JOIN layers c USING (station, obs_time)
                         WHERE a.station = b.station AND a.obs_time = b.obs_time
                         AND a.pressure = b.top_pressure AND a.pressure = c.bottom_pressure)
                THEN 'height' END AS fault
        FROM (SELECT {LEVEL_COLUMNS}, count(*) AS copies FROM {ENRICHED_LEVELS} GROUP BY ALL) a)
    SELECT {LEVEL_COLUMNS}, copies, coalesce(fault, CASE row_number() OVER (
               PARTITION BY station, obs_time, pressure, fault
               ORDER BY list_count([gph, t, td, wspd, wdir]) DESC, gph, t, td, wspd, wdir)
               WHEN 1 THEN 'released' ELSE 'duplicate' END) AS verdict
    FROM checked"""

# Candidate points for significant level selection.
PROFILE_POINTS = f"""
    SELECT station, obs_time, measure, pressure, avg(DISTINCT value) AS reading
    FROM (SELECT station, obs_time, pressure, unnest(['t', 'td', 'wspd']) AS measure,
                 unnest([t, td, wspd]) AS value, unnest([-100, -150, 0]) AS lowest,
                 unnest([60, 60, 150]) AS highest
          FROM {ENRICHED_LEVELS})
    WHERE pressure > 0 AND pressure <= 1100 AND value BETWEEN lowest AND highest
    GROUP BY ALL"""
