"""The results of ``ascentry.queries.network``, stated in DuckDB SQL."""

from ascentry.queries.shared_sql import (
    ACTIVE_STATIONS,
    DISTANCE_KM,
    END,
    FILE_LINES,
    ENRICHED_LEVELS,
    LATEST_INVENTORY,
    NORMALIZED_LEVELS,
    GEOLOCATED_STATIONS,
    ROSTER,
    REFERENCE_DATE,
    enrich_levels,
    distances,
    ingest_batch,
    levels_in_last_days,
    nearest_neighbours,
    upsert_levels,
)


def _cycle_calendar_sql(days: int) -> str:
    return f"(SELECT {END} - to_hours(12 * range) AS cycle FROM range({2 * days + 1}))"


def _year_of_cycles_sql(table: str) -> str:
    return f"""(
    WITH year AS (
        FROM {enrich_levels(table)} WHERE obs_time BETWEEN {END} - INTERVAL 365 DAY AND {END})
    SELECT cycle, count(DISTINCT station)::INT AS stations,
           100 * count(DISTINCT station) / (SELECT count(DISTINCT station) FROM year) AS pct
    FROM year WHERE cycle IS NOT NULL GROUP BY cycle)"""


# Connected components by minimum-label propagation. Requires `nodes(node)` and `links(a, b)`.
_CONNECTED_COMPONENTS_CTE = """
    reached(node, label) AS (
        SELECT node, node FROM nodes
        UNION SELECT b, label FROM reached JOIN links ON node = a WHERE label < b),
    components AS (SELECT node, min(label) AS component FROM reached GROUP BY node)"""

ROSTER_REPORTING_BY_CYCLE = f"""
    SELECT cycle, count(DISTINCT station) FILTER (station IN {ROSTER}) AS reporting,
           (SELECT count(*) FROM {ROSTER})
               - count(DISTINCT station) FILTER (station IN {ROSTER}) AS missing,
           count(DISTINCT station) FILTER (station NOT IN {ROSTER}) AS unlisted,
           100 * count(DISTINCT station) FILTER (station IN {ROSTER})
               / nullif((SELECT count(*) FROM {ROSTER}), 0) AS pct_of_roster
    FROM {_cycle_calendar_sql(365)} LEFT JOIN {levels_in_last_days(365)} USING (cycle) GROUP BY cycle"""

SILENT_STATIONS = f"""
    SELECT station, max(obs_time) AS last_seen, ({REFERENCE_DATE} - max(date))::DOUBLE AS days_since_last
    FROM {ROSTER} LEFT JOIN (FROM {ENRICHED_LEVELS} WHERE obs_time <= {END}) USING (station)
    WHERE station NOT IN (SELECT station FROM {levels_in_last_days(7)}) GROUP BY station"""

ROSTER_DRIFT = f"""
    WITH recent AS (SELECT DISTINCT station FROM {levels_in_last_days(30)})
    FROM (SELECT station, station IN {ACTIVE_STATIONS} AS active_in_inventory,
                 station IN {ROSTER} AS on_roster, station IN (FROM recent) AS reporting
          FROM (FROM {ACTIVE_STATIONS} UNION FROM {ROSTER} UNION FROM recent))
    WHERE NOT (active_in_inventory AND on_roster AND reporting)"""

REPORTING_BY_REGION = f"""
    SELECT CASE grouping(country, state) WHEN 0 THEN 'state' WHEN 1 THEN 'country'
                ELSE 'network' END AS grain,
           country, state, count(DISTINCT station) AS stations,
           count(DISTINCT (station, cycle)) FILTER (cycle IS NOT NULL) AS reported_cycles,
           100 * reported_cycles / (61 * stations) AS pct_reporting
    FROM (SELECT station, cycle, station[1:2] AS country, coalesce(state, 'unknown') AS state
          FROM {levels_in_last_days(30)} LEFT JOIN {LATEST_INVENTORY} USING (station))
    GROUP BY ROLLUP (country, state) HAVING stations > 0"""

REPORTING_DROP_ALERTS = f"""
    WITH counts AS (
        SELECT cycle, count(DISTINCT station)::INT AS stations_reporting
        FROM {_cycle_calendar_sql(380)} LEFT JOIN {levels_in_last_days(380)} USING (cycle) GROUP BY cycle)
    SELECT a.cycle, a.stations_reporting, median(b.stations_reporting)::INT AS baseline,
           a.stations_reporting < baseline / 2 AS alert
    FROM counts a JOIN counts b
         ON hour(a.cycle) = hour(b.cycle) AND a.cycle::DATE - b.cycle::DATE BETWEEN 1 AND 7
    WHERE a.cycle IN {_cycle_calendar_sql(365)} GROUP BY a.cycle, a.stations_reporting"""

LAUNCHES_BY_HOUR = f"""
    SELECT obs_month, hour(obs_time)::INT AS launch_hour, cycle IS NOT NULL AS synoptic,
           count(DISTINCT (station, obs_time)) AS launches,
           count(DISTINCT (station, date)) AS station_days, count(DISTINCT station) AS stations,
           count(*) AS level_rows
    FROM {ENRICHED_LEVELS} GROUP BY ALL"""

STATION_MONTHLY_COMPLETENESS = f"""
    WITH months AS (
        SELECT station, unnest(generate_series(date_trunc('month', min(date)),
                                               date_trunc('month', max(date)), INTERVAL 1 MONTH))
                   AS month
        FROM {ENRICHED_LEVELS} GROUP BY station),
    cycles AS (
        SELECT station, date_trunc('month', date) AS month, cycle, count(DISTINCT band) AS bands
        FROM {ENRICHED_LEVELS} WHERE cycle IS NOT NULL GROUP BY ALL)
    SELECT station, strftime(month, '%Y-%m') AS obs_month,
           (count(*) FILTER (hour(cycle) = 0))::INT AS cycles_00,
           (count(*) FILTER (hour(cycle) = 12))::INT AS cycles_12,
           (count(*) FILTER (bands = 4))::INT AS full_cycles,
           50 * count(cycle) / day(last_day(month)) AS pct_reported
    FROM months LEFT JOIN cycles USING (station, month) GROUP BY station, month"""

LAUNCH_SCHEDULE_CHANGES = f"""
    WITH hours AS (
        SELECT station, date_trunc('week', date)::DATE AS week, strftime(cycle, '%H') AS hour,
               count(DISTINCT date) AS days
        FROM {ENRICHED_LEVELS} WHERE cycle IS NOT NULL GROUP BY ALL),
    weeks AS (
        SELECT station, week, CASE count(*) WHEN 2 THEN '00 and 12' ELSE min(hour) || ' only' END
                                  AS schedule
        FROM hours GROUP BY station, week HAVING min(days) >= 4)
    SELECT *, lag(week) OVER series AS previous_week, lag(schedule) OVER series AS previous_schedule
    FROM weeks WINDOW series AS (PARTITION BY station ORDER BY week)
    QUALIFY schedule <> previous_schedule"""

_HEADERS = rf"""(
    SELECT *, try_cast(regexp_extract(line[56:62], '^\s*[+-]?\d+\s*$') AS INT) / 10000 AS lat,
           try_cast(regexp_extract(line[64:71], '^\s*[+-]?\d+\s*$') AS INT) / 10000 AS lon,
           CASE WHEN line[25:26] = '99'
                THEN (regexp_extract(line[28:31], '([01]\d|2[0-3])[0-5]\d'), lat, lon)
                END AS untimed
    FROM {FILE_LINES} WHERE is_header AND NOT corrupt
    QUALIFY row_number() OVER (PARTITION BY station, day, line[25:26], untimed
                               ORDER BY file_id DESC, line_no) = 1)"""

RELEASE_PUNCTUALITY = rf"""
    WITH releases AS (
        SELECT station, day,
               CASE WHEN regexp_full_match(line[28:31], '([01]\d|2[0-3])[0-5]\d')
                    THEN 60 * (line[28:29]::INT - line[25:26]::INT) + line[30:31]::INT END AS gap,
               CASE WHEN gap >= 720 THEN gap - 1440 WHEN gap < -720 THEN gap + 1440 ELSE gap END
                   AS minutes
        FROM {_HEADERS} WHERE line[25:26] <> '99')
    SELECT station, strftime(day, '%Y-%m') AS obs_month, count(*) AS launches,
           count(minutes) AS timed, count(*) FILTER (minutes < -60) AS early,
           count(*) FILTER (minutes > 30) AS late, avg(minutes) AS mean_offset_minutes,
           100 * (timed - early - late) / nullif(timed, 0) AS pct_on_time
    FROM releases GROUP BY station, obs_month"""

STATION_POSITION_CHECK = rf"""
    WITH positions AS (
        SELECT station, lat, lon,
               count(*) AS launches, min(day) AS first_date, max(day) AS last_date
        FROM {_HEADERS} GROUP BY ALL)
    SELECT a.*, CASE WHEN b.station IS NOT NULL THEN {DISTANCE_KM} END AS distance_km,
           distance_km > 2 AS displaced
    FROM positions a LEFT JOIN {GEOLOCATED_STATIONS} b ON a.station = b.station
    WHERE abs(a.lat) <= 90 AND abs(a.lon) <= 180"""

ARRIVAL_DELAY = f"""
    WITH delays AS (
        SELECT greatest(ceil((epoch_us(min(run_end)) - epoch_us(obs_time)) / 86400e6), 0)::INT
                   AS delay_days
        FROM {NORMALIZED_LEVELS} ANTI JOIN soundings USING (station, obs_time)
        WHERE obs_time IS NOT NULL GROUP BY station, obs_time)
    SELECT delay_days, count(*) AS launches,
           100 * sum(count(*)) OVER (ORDER BY delay_days) / sum(count(*)) OVER () AS pct_covered
    FROM delays GROUP BY delay_days"""

LATE_DATA_IMPACT = f"""
    SELECT cycle, coalesce(a.stations, 0) AS stations_before,
           coalesce(b.stations, 0) AS stations_after, a.pct AS pct_before, b.pct AS pct_after
    FROM {_year_of_cycles_sql("soundings")} a
    FULL JOIN {_year_of_cycles_sql(upsert_levels(ingest_batch()))} b USING (cycle)"""

STATION_OUTAGES = f"""
    WITH reported AS (FROM {ENRICHED_LEVELS} WHERE obs_time <= {END} AND cycle IS NOT NULL),
    expected AS (
        SELECT station, unnest(generate_series(min(cycle), {END}, INTERVAL 12 HOUR)) AS cycle
        FROM reported GROUP BY station),
    missed AS (
        SELECT *, epoch(cycle) - 43200 * row_number() OVER (PARTITION BY station ORDER BY cycle)
                      AS run
        FROM expected ANTI JOIN reported USING (station, cycle))
    SELECT station, min(cycle) AS first_missed, max(cycle) AS last_missed,
           count(*)::INT AS missed_cycles, last_missed = {END} AS ongoing
    FROM missed GROUP BY station, run"""

OUTAGE_CLUSTERS = f"""
    WITH RECURSIVE reported AS (
        SELECT DISTINCT station, cycle FROM {levels_in_last_days(30)} SEMI JOIN {GEOLOCATED_STATIONS} USING (station)
        WHERE cycle IS NOT NULL),
    members AS (FROM {GEOLOCATED_STATIONS} SEMI JOIN reported USING (station)),
    near AS {nearest_neighbours("members", "members", 3)},
    expected AS (
        SELECT station, unnest(generate_series(min(cycle), max(cycle), INTERVAL 12 HOUR)) AS cycle
        FROM reported GROUP BY station),
    nodes AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY cycle, station) AS node
        FROM expected ANTI JOIN reported USING (station, cycle)),
    touching AS (
        SELECT x.node AS a, y.node AS b
        FROM nodes x JOIN nodes y ON x.station = y.station AND y.cycle = x.cycle + INTERVAL 12 HOUR
        UNION ALL
        SELECT x.node, y.node
        FROM nodes x JOIN near USING (station)
                     JOIN nodes y ON y.station = neighbour AND y.cycle = x.cycle),
    links AS MATERIALIZED (SELECT a, b FROM touching UNION SELECT b, a FROM touching),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT min(cycle) AS first_cycle, arg_min(station, node) AS first_station,
           max(cycle) AS last_cycle, count(DISTINCT station) AS stations, count(*) AS misses
    FROM nodes JOIN components USING (node) GROUP BY component"""

NEAREST_REPORTING_STATIONS = f"""
    WITH silent AS (FROM {GEOLOCATED_STATIONS} ANTI JOIN {levels_in_last_days(7)} USING (station)),
    reporting AS (FROM {GEOLOCATED_STATIONS} SEMI JOIN {levels_in_last_days(7)} USING (station))
    FROM {nearest_neighbours("silent", "reporting", 3)}"""

STATION_SITE_GROUPS = f"""
    WITH RECURSIVE placed AS MATERIALIZED {GEOLOCATED_STATIONS},
    nodes AS (SELECT station AS node FROM placed),
    links AS MATERIALIZED (
        SELECT station AS a, neighbour AS b FROM {distances("placed", "placed")}
        WHERE distance_km <= 2),
    {_CONNECTED_COMPONENTS_CTE}
    SELECT node AS station, component AS site, count(*) OVER (PARTITION BY component) AS site_size
    FROM components"""
