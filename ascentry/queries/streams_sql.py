"""The final results of ``ascentry.queries.streams``, stated in DuckDB SQL."""

from ascentry.queries.shared_sql import (
    FILE_LEVELS,
    NORMALIZED_LEVELS,
    ROSTER,
    BAND_STATS_AGGREGATES,
    enrich_levels,
    upsert_levels,
    deduplicate_by_key,
)

_IN_RANGE_LEVELS = f"(FROM {NORMALIZED_LEVELS} WHERE in_range)"
_ROSTER_LEVELS = f"(FROM {_IN_RANGE_LEVELS} WHERE synoptic AND station IN {ROSTER})"
_STATION_COUNT = f"(SELECT count(DISTINCT station) FROM {_IN_RANGE_LEVELS})"
_LATEST_RUN_END = f"(SELECT max(run_end) FROM {_IN_RANGE_LEVELS})"

STREAM_INGEST = f"FROM {upsert_levels(deduplicate_by_key(_ROSTER_LEVELS))}"

STREAM_ARCHIVE_FOLDER = (
    f"FROM {deduplicate_by_key(FILE_LEVELS, 'file_id DESC, line_no')}"
)

STREAM_BAND_STATS = f"""
    SELECT date, band, {BAND_STATS_AGGREGATES}
    FROM {enrich_levels(deduplicate_by_key(_IN_RANGE_LEVELS))} WHERE band IS NOT NULL GROUP BY ALL"""

STREAM_LAUNCHES_BY_CYCLE = f"""
    SELECT cycle, count(DISTINCT station)::INT AS stations_reporting,
           100 * count(DISTINCT station) / {_STATION_COUNT} AS pct_reporting
    FROM {enrich_levels(_IN_RANGE_LEVELS)} WHERE cycle IS NOT NULL GROUP BY cycle"""

STREAM_BAND_PRESENCE = f"""
    SELECT date, band, count(DISTINCT (station, cycle)) AS present_pairs,
           50 * count(DISTINCT (station, cycle)) / {_STATION_COUNT} AS pct_present
    FROM {enrich_levels(_IN_RANGE_LEVELS)} WHERE cycle IS NOT NULL AND band IS NOT NULL GROUP BY date, band"""

STREAM_STATION_UPTIME = f"""
    SELECT station, max(obs_time) AS last_seen,
           ({_LATEST_RUN_END}::DATE - max(obs_time)::DATE)::DOUBLE AS days_since_last,
           coalesce(max(obs_time) < {_LATEST_RUN_END} - INTERVAL 24 HOUR, true) AS overdue
    FROM {ROSTER} LEFT JOIN {_IN_RANGE_LEVELS} USING (station) GROUP BY station"""

STREAM_REPORTING_SPELLS = f"""
    WITH launches AS (
        SELECT *, obs_time - INTERVAL 24 HOUR
                      > lag(obs_time) OVER (PARTITION BY station ORDER BY obs_time) AS breaks
        FROM (SELECT DISTINCT station, obs_time FROM {_IN_RANGE_LEVELS}))
    SELECT station, min(obs_time) AS spell_start, max(obs_time) AS spell_end, count(*) AS launches
    FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY station ORDER BY obs_time) AS spell
          FROM launches)
    GROUP BY station, spell"""
