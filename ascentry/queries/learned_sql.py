"""What can be stated exactly about the results of ``ascentry.queries.learned``, in DuckDB SQL."""

from ascentry.queries.shared_sql import ENRICHED_LEVELS

ANALOG_LAUNCHES = f"""
    WITH profiles AS (
        SELECT station, obs_time, [round(mean, 10) FOR mean IN [
            avg(DISTINCT t) FILTER (pressure = 850 AND t BETWEEN -100 AND 60),
            avg(DISTINCT t) FILTER (pressure = 700 AND t BETWEEN -100 AND 60),
            avg(DISTINCT t) FILTER (pressure = 500 AND t BETWEEN -100 AND 60),
            avg(DISTINCT t) FILTER (pressure = 300 AND t BETWEEN -100 AND 60),
            avg(DISTINCT td) FILTER (pressure = 850 AND td BETWEEN -150 AND 60),
            avg(DISTINCT td) FILTER (pressure = 700 AND td BETWEEN -150 AND 60)]] AS profile
        FROM {ENRICHED_LEVELS} GROUP BY station, obs_time)
    SELECT a.station, a.obs_time,
           (row_number() OVER (
               PARTITION BY a.station, a.obs_time
               ORDER BY round(list_distance(a.profile, b.profile), 9), b.obs_time, b.station
           ))::INT AS analog_no,
           b.station AS analog_station, b.obs_time AS analog_time,
           list_distance(a.profile, b.profile) AS distance
    FROM profiles a JOIN profiles b ON b.obs_time <= a.obs_time - INTERVAL 240 HOURS
    WHERE list_count(a.profile) = 6 AND list_count(b.profile) = 6
    QUALIFY analog_no <= 5"""

SERIES_WITH_GAPS = f"""
    WITH readings AS (
        SELECT station, pressure, date_trunc('hour', obs_time) AS cycle, avg(DISTINCT t) AS t
        FROM {ENRICHED_LEVELS}
        WHERE pressure IN (850, 500, 200) AND t BETWEEN -100 AND 60 AND hour(obs_time) IN (0, 12)
        GROUP BY ALL),
    reported AS (
        SELECT *, row_number() OVER (PARTITION BY station ORDER BY cycle) % 10 = 0 AS held_out
        FROM (SELECT DISTINCT station, cycle FROM readings)),
    expected AS (
        SELECT station, pressure,
               unnest(generate_series(min(cycle), max(cycle), INTERVAL 12 HOURS)) AS cycle
        FROM readings GROUP BY station, pressure)
    SELECT station, pressure, cycle, t, coalesce(held_out, false) AS held_out
    FROM expected LEFT JOIN readings USING (station, pressure, cycle)
                  LEFT JOIN reported USING (station, cycle)"""
