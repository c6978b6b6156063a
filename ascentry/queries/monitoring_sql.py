"""The results of ``ascentry.queries.monitoring``, stated in DuckDB SQL."""

from ascentry.queries.shared_sql import (
    END,
    ENRICHED_LEVELS,
    BAND_STATS_AGGREGATES,
    REFERENCE_DATE,
    WINDOWED_LEVELS,
    levels_in_last_days,
    join_windows,
    windows,
)


def metrics_cte(levels_sql: str = WINDOWED_LEVELS) -> str:
    """Build a WITH clause that defines the four metric tables over windowed levels."""
    return f"""
    WITH windowed AS MATERIALIZED {levels_sql},
    network AS (
        SELECT window_label, count(DISTINCT station) AS network_size FROM windowed GROUP BY ALL),
    launches AS (
        SELECT window_label, cycle, count(DISTINCT station)::INT AS stations_reporting,
               100 * stations_reporting / any_value(network_size) AS pct_reporting
        FROM windowed JOIN network USING (window_label)
        WHERE cycle IS NOT NULL GROUP BY window_label, cycle),
    presence AS (
        SELECT window_label, date, band,
               50 * count(DISTINCT (station, cycle)) / any_value(network_size) AS pct_present
        FROM windowed JOIN network USING (window_label)
        WHERE cycle IS NOT NULL AND band IS NOT NULL GROUP BY ALL),
    stats AS (
        SELECT window_label, date, band, {BAND_STATS_AGGREGATES}
        FROM windowed WHERE band IS NOT NULL GROUP BY ALL),
    uptime AS (
        SELECT window_label, station, max(obs_time) AS last_seen,
               ({REFERENCE_DATE} - max(date))::DOUBLE AS days_since_last
        FROM windowed GROUP BY ALL)"""


def union_metrics_sql(levels_sql: str = WINDOWED_LEVELS) -> str:
    """Build a query that unions the four metric tables by column name."""
    return f"""{metrics_cte(levels_sql)}
    SELECT metric_table, window_label, cycle, date, band, station, stations_reporting,
           pct_reporting, pct_present, t_med, t_p95, td_med, td_p95, wind_med, wind_p95,
           last_seen, days_since_last
    FROM (SELECT 'launches_by_cycle' AS metric_table, * FROM launches
          UNION ALL BY NAME SELECT 'missingness_by_band' AS metric_table, * FROM presence
          UNION ALL BY NAME SELECT 'band_stats_daily' AS metric_table, * FROM stats
          UNION ALL BY NAME SELECT 'station_uptime' AS metric_table, * FROM uptime)"""


def _band_columns_sql(value_col: str) -> str:
    bands = ("1000_850", "500_200", "850_500", "lt_200")
    return ", ".join(
        f"max({value_col}) FILTER (band = '{band}') AS band_{band}" for band in bands
    )


LAUNCHES_BY_CYCLE = f"{metrics_cte()} FROM launches"
MISSINGNESS_BY_BAND = f"{metrics_cte()} FROM presence"
BAND_STATS_DAILY = f"{metrics_cte()} FROM stats"
STATION_UPTIME = f"{metrics_cte()} FROM uptime"
REFRESH_METRICS = union_metrics_sql()

HEADLINE_FIGURES = f"""{metrics_cte()}
    SELECT window_label, cycle AS latest_cycle, stations_reporting, network_size, pct_reporting,
           count(*) OVER (PARTITION BY window_label) AS cycles_in_window
    FROM launches JOIN network USING (window_label)
    QUALIFY cycle = max(cycle) OVER (PARTITION BY window_label)"""

HEADLINE_HISTORY = f"""
    WITH periods AS MATERIALIZED (
        SELECT w.* FROM (SELECT {END} - to_days(range::INT) AS day FROM range(365))
        JOIN LATERAL {windows("day")} w ON true),
    launches AS (SELECT DISTINCT station, obs_time, cycle FROM {ENRICHED_LEVELS}),
    seen AS (
        SELECT *, max(cycle) OVER (PARTITION BY window_end, window_label) AS latest_cycle
        FROM {join_windows("launches", "periods")})
    SELECT window_end, window_label, count(DISTINCT station) AS network_size,
           count(DISTINCT cycle) AS cycles_in_window, latest_cycle,
           (count(DISTINCT station) FILTER (cycle = latest_cycle))::INT AS stations_reporting,
           100 * stations_reporting / network_size AS pct_reporting
    FROM seen WHERE latest_cycle IS NOT NULL GROUP BY window_end, window_label, latest_cycle"""

PRESENCE_CHART = f"""{metrics_cte()}
    SELECT window_label, date, {_band_columns_sql("pct_present")} FROM presence GROUP BY ALL"""

BAND_STATS_CHART = f"""{metrics_cte()}
    SELECT window_label, measure, statistic, date, {_band_columns_sql("figure")}
    FROM (SELECT window_label, date, band,
                 unnest(['temperature', 'temperature', 'dewpoint', 'dewpoint', 'wind', 'wind'])
                     AS measure,
                 unnest(['median', 'p95', 'median', 'p95', 'median', 'p95']) AS statistic,
                 unnest([t_med, t_p95, td_med, td_p95, wind_med, wind_p95]) AS figure
          FROM stats)
    GROUP BY ALL"""

SELECTED_BAND_SERIES = f"""{metrics_cte()}
    SELECT date, band, wind_med AS med, wind_p95 AS p95,
           row_number() OVER (ORDER BY date, band)::INT AS row_no
    FROM stats WHERE window_label = '3mo' AND band IN ('850_500', '500_200')"""

UPTIME_BY_PREFIX = f"""{metrics_cte()}
    SELECT *, row_number() OVER (PARTITION BY window_label ORDER BY days_since_last, station)
                  AS row_no
    FROM uptime WHERE starts_with(station, 'USM000')"""

WINDOW_BAND_TOTALS = f"""
    SELECT *, CASE WHEN band <> 'none' THEN row_number() OVER (
               PARTITION BY window_label, band = 'none' ORDER BY first_date, band)::INT END
               AS band_no
    FROM (SELECT window_label, coalesce(band, 'none') AS band, count(*) AS level_rows,
                 count(DISTINCT station) AS stations, min(date) AS first_date,
                 count(DISTINCT (station, cycle)) FILTER (cycle IS NOT NULL) AS present_pairs
          FROM {WINDOWED_LEVELS} GROUP BY ALL)"""

STATION_BAND_STATS = f"""
    SELECT station, band, count(*) AS level_rows, {BAND_STATS_AGGREGATES}
    FROM {levels_in_last_days(365)} WHERE band IS NOT NULL GROUP BY band, ROLLUP (station)"""

PUBLISH_REPORT = f"""{metrics_cte(f"(FROM {WINDOWED_LEVELS} WHERE window_label = '7d')")},
    figures(section, item, series, figure, age) AS (
        SELECT 'headline', 'latest',
               unnest(['stations_reporting', 'pct_reporting', 'cycles_in_window']),
               unnest([stations_reporting, pct_reporting, (SELECT count(*) FROM launches)]), 0
        FROM launches WHERE cycle = (SELECT max(cycle) FROM launches)
        UNION ALL
        SELECT 'launches', strftime(cycle, '%Y-%m-%d %H:%M'),
               unnest(['stations_reporting', 'pct_reporting']),
               unnest([stations_reporting, pct_reporting]), 0
        FROM launches
        UNION ALL SELECT 'presence', date::VARCHAR, band, pct_present, 0 FROM presence
        UNION ALL SELECT 'median', date::VARCHAR, band, t_med, 0 FROM stats
        UNION ALL SELECT 'p95', date::VARCHAR, band, t_p95, 0 FROM stats
        UNION ALL
        SELECT 'uptime', station, 'days_since_last', days_since_last, days_since_last FROM uptime)
    SELECT section, item, series,
           dense_rank() OVER (PARTITION BY section ORDER BY age, item)::INT AS item_no, figure
    FROM figures"""

_LAST_REFRESHES = rf"""(
    WITH calls AS (
        SELECT request_id, look_back_days,
               ['7d', '30d', '3mo', '6mo', 'ytd', '1yr'] AS known,
               coalesce(window_labels, known) AS labels,
               CASE WHEN end_stamp IS NULL THEN requested_at
                    WHEN regexp_full_match(end_stamp, '\d{{8}}([01]\d|2[0-3])')
                    THEN try_strptime(end_stamp, '%Y%m%d%H')::TIMESTAMPTZ END AS ending
        FROM refresh_requests),
    accepted AS MATERIALIZED (
        FROM calls
        WHERE ending IS NOT NULL AND coalesce(look_back_days, 1) BETWEEN 1 AND 36500
              AND list_has_all(known, labels) AND list_count(labels) = len(labels))
    FROM (SELECT window_label, request_id, window_start, window_end
          FROM accepted JOIN LATERAL {windows("ending")} ON true
          WHERE list_contains(labels, window_label)
          UNION
          SELECT look_back_days || 'd', request_id, ending - to_days(look_back_days), ending
          FROM accepted WHERE look_back_days IS NOT NULL)
    QUALIFY request_id = max(request_id) OVER (PARTITION BY window_label))"""

REPLAY_REFRESH_REQUESTS = f"""{metrics_cte(join_windows(ENRICHED_LEVELS, _LAST_REFRESHES))}
    SELECT *, (SELECT count(*) FROM launches WHERE window_label = r.window_label) AS launch_rows,
           (SELECT count(*) FROM presence WHERE window_label = r.window_label) AS missingness_rows,
           (SELECT count(*) FROM stats WHERE window_label = r.window_label) AS stats_rows,
           (SELECT count(*) FROM uptime WHERE window_label = r.window_label) AS uptime_rows
    FROM {_LAST_REFRESHES} r"""

EXPORT_METRIC_TABLES = f"""
    SELECT metric_table, window_label,
           row_number() OVER (PARTITION BY metric_table, window_label
                              ORDER BY cycle, date, band, days_since_last, station) AS row_no,
           * EXCLUDE (metric_table, window_label)
    FROM ({REFRESH_METRICS})"""

EXPORT_CHART_SERIES = f"""{metrics_cte()},
    figures AS (
        SELECT window_label, date, band, 'pct_present' AS chart, pct_present AS figure FROM presence
        UNION ALL BY NAME
        FROM stats UNPIVOT INCLUDE NULLS (
            figure FOR chart IN (t_med, t_p95, td_med, td_p95, wind_med, wind_p95)))
    SELECT window_label, chart,
           row_number() OVER (PARTITION BY window_label, chart ORDER BY date)::INT AS row_no,
           date, {_band_columns_sql("figure")}
    FROM figures GROUP BY window_label, chart, date"""
