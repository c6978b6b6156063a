"""The results of ``ascentry.queries.loading``, stated in DuckDB SQL."""

from ascentry.queries.monitoring_sql import union_metrics_sql
from ascentry.queries.shared_sql import (
    ACTIVE_STATIONS,
    END,
    FILE_LEVELS,
    FILE_LINES,
    LEVEL_COLUMNS,
    ENRICHED_LEVELS,
    NORMALIZED_LEVELS,
    PREPARED_LEVELS,
    ROSTER,
    LEVEL_KEY_JOIN_CONDITION,
    BAND_STATS_AGGREGATES,
    USABLE_LEVELS,
    enrich_levels,
    ingest_batch,
    upsert_levels,
    join_windows,
    windows,
    deduplicate_by_key,
)

_PAST_YEAR_LEVELS = f"""(
    FROM {USABLE_LEVELS}
    WHERE station IN {ROSTER} AND obs_time BETWEEN {END} - INTERVAL 365 DAY AND {END})"""
_ACCEPTED_FILE_LEVELS = f"""(
    FROM {FILE_LEVELS}
    WHERE station IN {ROSTER} AND station NOT IN (SELECT station FROM {FILE_LINES} WHERE bad)
          AND hour(obs_time) IN (0, 12) AND obs_time BETWEEN {END} - INTERVAL 400 DAY AND {END})"""

BUILD_ROSTER = f"FROM {ACTIVE_STATIONS}"
STORE_ROUNDTRIP = "FROM soundings"
INGEST_SOUNDINGS = f"FROM {upsert_levels(ingest_batch())}"
BACKFILL_ALL_HOURS = f"FROM {deduplicate_by_key(_PAST_YEAR_LEVELS)}"
INGEST_ARCHIVE_FILES = f"FROM {upsert_levels(deduplicate_by_key(_ACCEPTED_FILE_LEVELS, 'file_id DESC, line_no'))}"

INGEST_RESUME_RUNS = f"""
    WITH stored AS (SELECT station, obs_time, pressure, count(*) AS n FROM {ENRICHED_LEVELS} GROUP BY ALL),
    batches AS (
        SELECT *, run_end > min(run_end) OVER (PARTITION BY station, obs_time, pressure) AS again
        FROM {PREPARED_LEVELS} WHERE station IN {ROSTER}),
    merged AS (
        SELECT run_end, a.station, CASE WHEN again THEN 1 ELSE coalesce(n, 0) END AS replaced
        FROM batches a LEFT JOIN stored b ON {LEVEL_KEY_JOIN_CONDITION}),
    runs AS (
        SELECT run_end,
               count(DISTINCT station) FILTER (unreadable AND station IN {ROSTER}) AS failed
        FROM {NORMALIZED_LEVELS} GROUP BY run_end)
    SELECT run_end, count(DISTINCT station) AS stations_loaded, failed AS stations_failed,
           count(station) AS rows_ingested, count(*) FILTER (replaced = 0) AS rows_inserted,
           count(*) FILTER (replaced > 0) AS rows_matched,
           ((SELECT count(*) FROM soundings)
            + sum(coalesce(sum(1 - replaced), 0)) OVER (ORDER BY run_end))::BIGINT AS table_rows
    FROM runs LEFT JOIN merged USING (run_end) GROUP BY run_end, failed"""


def _upsert_outcomes_sql(batch: str) -> str:
    return f"""
    SELECT a.*, count(b.station) AS rows_replaced,
           CASE WHEN count(b.station) = 0 THEN 'inserted'
                WHEN count(b.station) = 1
                     AND bool_and([a.gph, a.t, a.td, a.wspd, a.wdir]
                                  IS NOT DISTINCT FROM [b.gph, b.t, b.td, b.wspd, b.wdir])
                THEN 'unchanged' ELSE 'updated' END AS outcome
    FROM {batch} a LEFT JOIN {ENRICHED_LEVELS} b ON {LEVEL_KEY_JOIN_CONDITION} GROUP BY ALL"""


UPSERT_SOUNDINGS = _upsert_outcomes_sql(deduplicate_by_key(USABLE_LEVELS))
INGEST_CHANGES = (
    f"FROM ({_upsert_outcomes_sql(ingest_batch())}) WHERE outcome <> 'unchanged'"
)

LAUNCH_CHANGES = f"""
    WITH copies AS (
        SELECT {LEVEL_COLUMNS}, count(*) FILTER (side = 0) AS was, count(*) FILTER (side = 1) AS now
        FROM (SELECT *, 0 AS side FROM {ENRICHED_LEVELS}
              UNION ALL SELECT *, 1 FROM {enrich_levels(upsert_levels(ingest_batch()))})
        GROUP BY ALL)
    SELECT station, obs_time, sum(was)::BIGINT AS levels_before, sum(now)::BIGINT AS levels_after,
           CASE WHEN sum(was) = 0 THEN 'added' WHEN sum(now) = 0 THEN 'removed' ELSE 'revised' END
               AS change
    FROM copies GROUP BY station, obs_time HAVING bool_or(was <> now)"""

COMPACT_STORE = f"""
    SELECT {LEVEL_COLUMNS}, count(*) OVER (PARTITION BY station, obs_time, pressure) AS copies
    FROM {ENRICHED_LEVELS}
    QUALIFY row_number() OVER (
        PARTITION BY station, obs_time, pressure
        ORDER BY list_count([gph, t, td, wspd, wdir]) DESC, gph NULLS FIRST, t NULLS FIRST,
                 td NULLS FIRST, wspd NULLS FIRST, wdir NULLS FIRST) = 1"""

EXPORT_SORTED_SOUNDINGS = f"""
    SELECT row_number() OVER (ORDER BY {LEVEL_COLUMNS}) AS row_no, {LEVEL_COLUMNS} FROM {ENRICHED_LEVELS}"""

INCREMENTAL_BAND_STATS = f"""
    SELECT date, band, {BAND_STATS_AGGREGATES},
           date IN (SELECT obs_time::DATE FROM {ingest_batch()}) AS recomputed
    FROM {enrich_levels(upsert_levels(ingest_batch()))} WHERE band IS NOT NULL GROUP BY date, band"""

_LATEST_WINDOWS = windows("TIMESTAMPTZ '2025-10-20 12:00:00+00'")
DAILY_UPDATE = union_metrics_sql(
    join_windows(
        enrich_levels(upsert_levels(ingest_batch(ACTIVE_STATIONS))), _LATEST_WINDOWS
    )
)
INCREMENTAL_METRICS = union_metrics_sql(
    join_windows(enrich_levels(upsert_levels(ingest_batch())), _LATEST_WINDOWS)
)

EXPORT_STATION_ARCHIVES = f"""
    WITH steps AS (
        SELECT DISTINCT station, obs_time, round(pressure * 100) AS p, round(gph) AS h,
               round(t * 10) AS t10, round(td * 10) + if(t IS NULL, NULL, 0) AS td10,
               round(wspd * 10) AS w10, round(wdir) AS d
        FROM {ENRICHED_LEVELS}),
    written AS (
        SELECT * FROM steps
        WHERE regexp_full_match(station, '[A-Z0-9]{{11}}')
          AND coalesce(p BETWEEN -99999 AND 999999 AND p NOT IN (-9999, -8888), true)
          AND len([x FOR x IN [h, t10, t10 - td10, w10, d]
                   IF x NOT BETWEEN -9998 AND 99999 OR x = -8888]) = 0)
    SELECT station,
           dense_rank() OVER (PARTITION BY station ORDER BY written.obs_time) + row_number() OVER (
               PARTITION BY station ORDER BY written.obs_time, p DESC, h, t10, td10, w10, d
           ) AS line_no,
           date_trunc('hour', obs_time) AS obs_time, p / 100 AS pressure, h AS gph, t10 / 10 AS t,
           td10 / 10 AS td, w10 / 10 AS wspd, d AS wdir
    FROM written"""
