"""The results of ``ascentry.queries.weather``, stated in DuckDB SQL."""

from ascentry.queries.shared_sql import (
    DISTANCE_KM,
    ENRICHED_LEVELS,
    GEOLOCATED_STATIONS,
)

_LAUNCHES = "(SELECT DISTINCT station, obs_time FROM soundings)"

DERIVED_LAUNCH_PARAMETERS = f"""
    WITH points AS (
        SELECT station, obs_time, pressure,
               avg(DISTINCT gph) FILTER (gph BETWEEN -500 AND 50000) AS gph,
               avg(DISTINCT t) FILTER (t BETWEEN -100 AND 60) AS t,
               avg(DISTINCT td) FILTER (td BETWEEN -150 AND 60) AS td
        FROM {ENRICHED_LEVELS} WHERE pressure > 0 AND pressure <= 1100 GROUP BY ALL),
    layers AS (
        SELECT station, obs_time, 0.622 * 6.112 * exp(17.67 * td / (td + 243.5)) / pressure AS q,
               100 * (lag(pressure) OVER up - pressure) * (lag(q) OVER up + q) / 2 AS weight
        FROM points WHERE td IS NOT NULL
        WINDOW up AS (PARTITION BY station, obs_time ORDER BY pressure DESC)),
    water AS (
        SELECT station, obs_time, sum(weight) / 9.80665 AS precipitable_water
        FROM layers GROUP BY ALL),
    steps AS (
        SELECT *, lag(t) OVER up AS t0, lag(gph) OVER up AS gph0 FROM points
        WHERE t IS NOT NULL AND gph IS NOT NULL
        WINDOW up AS (PARTITION BY station, obs_time ORDER BY pressure DESC)),
    freezing AS (
        SELECT station, obs_time,
               arg_max(gph0 + (gph - gph0) * t0 / (t0 - t), pressure) AS freezing_height
        FROM steps WHERE t0 > 0 AND t <= 0 GROUP BY ALL),
    stability AS (
        SELECT station, obs_time, a.t - c.t + a.td - b.t + b.td AS k_index
        FROM (FROM points WHERE pressure = 850) a
        JOIN (FROM points WHERE pressure = 700) b USING (station, obs_time)
        JOIN (FROM points WHERE pressure = 500) c USING (station, obs_time))
    FROM {_LAUNCHES} NATURAL LEFT JOIN water NATURAL LEFT JOIN freezing
                     NATURAL LEFT JOIN stability"""

TROPOPAUSE_HEIGHTS = f"""
    WITH points AS (
        SELECT station, obs_time, pressure, avg(gph) AS gph, avg(t) AS t
        FROM (SELECT DISTINCT station, obs_time, pressure, gph, t FROM {ENRICHED_LEVELS})
        WHERE pressure > 0 AND pressure <= 500 AND gph BETWEEN -500 AND 50000
              AND t BETWEEN -100 AND 60 GROUP BY ALL),
    pairs AS (
        SELECT a.*, b.pressure AS upper_pressure, b.gph - a.gph AS rise,
               a.t - b.t <= 0.002::DOUBLE * rise + 1e-9 AS stable
        FROM points a JOIN points b USING (station, obs_time)
        WHERE b.pressure < a.pressure AND b.gph > a.gph),
    qualified AS (
        SELECT station, obs_time, pressure, gph, t FROM pairs GROUP BY ALL
        HAVING max(rise) >= 2000 AND bool_and(stable OR rise > 2000)
               AND arg_max(stable, upper_pressure))
    FROM {_LAUNCHES} NATURAL LEFT JOIN qualified
    QUALIFY row_number() OVER (PARTITION BY station, obs_time ORDER BY pressure DESC) = 1"""

BALLOON_DRIFT = f"""
    WITH winds AS (
        SELECT station, obs_time, gph, avg(-wspd * sin(radians(wdir))) AS u,
               avg(-wspd * cos(radians(wdir))) AS v
        FROM (SELECT DISTINCT station, obs_time, gph, wspd, wdir FROM {ENRICHED_LEVELS})
        WHERE gph BETWEEN -500 AND 50000 AND wspd BETWEEN 0 AND 150 AND wdir BETWEEN 0 AND 360
        GROUP BY ALL),
    legs AS (
        SELECT station, obs_time, gph, (gph - lag(gph) OVER up) / 5 AS lasting,
               lasting * (u + lag(u) OVER up) / 2000 AS east,
               lasting * (v + lag(v) OVER up) / 2000 AS north
        FROM winds WINDOW up AS (PARTITION BY station, obs_time ORDER BY gph)),
    paths AS (
        SELECT station, obs_time, gph, coalesce(sum(lasting) OVER up, 0) AS elapsed_s,
               coalesce(sum(east) OVER up, 0) AS east_km,
               coalesce(sum(north) OVER up, 0) AS north_km
        FROM legs WINDOW up AS (PARTITION BY station, obs_time ORDER BY gph)),
    reached AS (
        SELECT paths.*, sqrt(east_km ** 2 + north_km ** 2) / 6371 AS arc,
               atan2(east_km, north_km) AS bearing, radians(lat) AS a,
               asin(sin(a) * cos(arc) + cos(a) * sin(arc) * cos(bearing)) AS b,
               lon + degrees(atan2(sin(bearing) * sin(arc),
                                   cos(a) * cos(arc) - sin(a) * sin(arc) * cos(bearing))) AS turned
        FROM paths LEFT JOIN {GEOLOCATED_STATIONS} USING (station))
    SELECT station, obs_time, gph, elapsed_s, east_km, north_km, degrees(b) AS lat,
           (turned + 540) % 360 - 180 AS lon
    FROM reached"""

STORM_WIND_SHEAR = f"""
    WITH winds AS (
        SELECT station, obs_time, gph - min(gph) OVER (PARTITION BY station, obs_time) AS z,
               avg(-wspd * sin(radians(wdir))) AS u, avg(-wspd * cos(radians(wdir))) AS v
        FROM (SELECT DISTINCT station, obs_time, gph, wspd, wdir FROM {ENRICHED_LEVELS})
        WHERE gph BETWEEN -500 AND 50000 AND wspd BETWEEN 0 AND 150 AND wdir BETWEEN 0 AND 360
        GROUP BY station, obs_time, gph),
    points AS (
        SELECT * FROM winds WHERE z <= 6000
        UNION ALL
        SELECT station, obs_time, edge, u + (u2 - u) * (edge - z) / (z2 - z),
               v + (v2 - v) * (edge - z) / (z2 - z)
        FROM (SELECT *, lead(z) OVER up AS z2, lead(u) OVER up AS u2, lead(v) OVER up AS v2
              FROM winds WINDOW up AS (PARTITION BY station, obs_time ORDER BY z))
        JOIN (VALUES (3000), (6000)) edges(edge) ON z < edge AND edge < z2),
    layers AS (
        SELECT *, lead(z) OVER up AS z2, lead(u) OVER up AS u2, lead(v) OVER up AS v2
        FROM points WINDOW up AS (PARTITION BY station, obs_time ORDER BY z)),
    deep AS (
        SELECT station, obs_time, arg_max(u, z) - arg_min(u, z) AS su,
               arg_max(v, z) - arg_min(v, z) AS sv, sqrt(su * su + sv * sv) AS shear,
               CASE WHEN shear >= 0.001 THEN 7.5 / shear END AS turn,
               sum((z2 - z) * (u + u2)) / 12000 + turn * sv AS storm_u,
               sum((z2 - z) * (v + v2)) / 12000 - turn * su AS storm_v
        FROM layers GROUP BY station, obs_time HAVING max(z) = 6000),
    storms AS (
        SELECT station, obs_time, shear, storm_u, storm_v,
               sum((u2 - storm_u) * (v - storm_v) - (u - storm_u) * (v2 - storm_v)) AS helicity
        FROM deep JOIN layers USING (station, obs_time) WHERE z2 <= 3000 GROUP BY ALL)
    SELECT * FROM {_LAUNCHES} LEFT JOIN storms USING (station, obs_time)"""

GRIDDED_CYCLE_MAPS = f"""
    WITH readings AS (
        SELECT station, cycle, unnest(['gph', 't']) AS measure,
               unnest([avg(DISTINCT gph) FILTER (gph BETWEEN -500 AND 50000),
                       avg(DISTINCT t) FILTER (t BETWEEN -100 AND 60)]) AS value
        FROM {ENRICHED_LEVELS} WHERE pressure = 500 AND cycle IS NOT NULL GROUP BY station, cycle),
    grid AS (
        SELECT (range // 144) * 2.5::DOUBLE - 87.5 AS lat, (range % 144) * 2.5::DOUBLE - 180 AS lon
        FROM range(71 * 144)),
    weights AS (
        SELECT station, b.lat, b.lon, {DISTANCE_KM} AS d,
               (250000 - d * d) / (250000 + d * d) AS weight
        FROM {GEOLOCATED_STATIONS} a JOIN grid b ON abs(a.lat - b.lat) < 5 WHERE d < 500)
    SELECT cycle, measure, lat, lon, count(*) AS stations,
           sum(weight * value) / sum(weight) AS estimate
    FROM readings JOIN weights USING (station) WHERE value IS NOT NULL GROUP BY ALL"""

TEMPERATURE_INVERSIONS = """
    WITH points AS (
        SELECT station, obs_time, gph, round(avg(DISTINCT t), 6) AS t FROM soundings
        WHERE isfinite(gph + t) AND gph BETWEEN -500 AND 50000 AND t BETWEEN -100 AND 60
        GROUP BY ALL),
    steps AS (
        SELECT *, coalesce(t <= lag(t) OVER upward, true) AS begins
        FROM points WINDOW upward AS (PARTITION BY station, obs_time ORDER BY gph)),
    runs AS (
        SELECT *, count_if(begins) OVER (PARTITION BY station, obs_time ORDER BY gph) AS run
        FROM steps)
    SELECT station, obs_time, min(gph) AS base_gph, max(gph) AS top_gph, min(t) AS base_t,
           max(t) AS top_t, round(max(t) - min(t), 6) AS strength, run = 1 AS surface_based
    FROM runs GROUP BY station, obs_time, run HAVING strength >= 0.5"""
