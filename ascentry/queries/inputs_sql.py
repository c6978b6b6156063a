"""The results of ``ascentry.queries.inputs``, stated in DuckDB SQL."""

from ascentry.queries.shared_sql import (
    FILE_LEVELS,
    FILE_LINES,
    INVENTORY,
    LEVEL_COLUMNS,
    NORMALIZED_LEVELS,
    PREPARED_LEVELS,
    ROSTER,
    ROSTER_ENTRIES,
    USABLE_LEVELS,
    decode_level_lines,
)

SCAN_INVENTORY = f"FROM {INVENTORY}"

SCAN_ROSTER = f"""
    SELECT station, min(line_no) AS first_line_no, count(*) AS times_listed
    FROM {ROSTER_ENTRIES} GROUP BY ALL"""

SCAN_ARCHIVE_LEVELS = f"FROM {FILE_LEVELS}"

SCAN_ARCHIVE_LAUNCHES = rf"""
    SELECT file_id, line_no, station, line[2:12] AS header_station, day AS launch_date,
           nullif(try_cast(line[25:26] AS INT), 99) AS launch_hour,
           try_cast(regexp_extract(line[33:36], '^[ \t]*[+-]?\d+[ \t]*$') AS INT)
               AS declared_levels,
           found_levels, declared_levels IS NOT DISTINCT FROM found_levels AS count_matches
    FROM (SELECT *, (count(*) OVER (PARTITION BY file_id, header_no) - 1)::INT AS found_levels
          FROM {FILE_LINES} WHERE NOT corrupt AND NOT blank)
    WHERE is_header"""

ARCHIVE_FILE_REJECTS = f"""
    SELECT file_id, station,
           CASE WHEN bool_or(bad) THEN 'corrupt' WHEN bool_and(blank) THEN 'empty' ELSE 'ok' END
               AS outcome,
           count(*) FILTER (bad) AS bad_lines, min(line_no) FILTER (bad) AS first_bad_line,
           bool_or(bool_or(bad)) OVER (PARTITION BY station) AS station_rejected
    FROM {FILE_LINES} GROUP BY file_id, station"""

ARCHIVE_BAD_LINES = rf"""
    SELECT file_id, station, line_no, header_no AS header_line,
           CASE WHEN is_header AND day IS NOT NULL AND line[14:17] <> '0000'
                     AND line[14:17] || line[19:20] || line[22:23] SIMILAR TO '\d{{8}}'
                     THEN 'no real hour'
                WHEN is_header THEN 'no real date'
                WHEN header_no IS NULL THEN 'no header above'
                WHEN length(line) < 51 THEN 'cut short'
                WHEN line[10:15] NOT SIMILAR TO ' *-?\d+' THEN 'pascals is not a number'
                WHEN line[17:21] NOT SIMILAR TO ' *-?\d+' THEN 'metres is not a number'
                WHEN line[23:27] NOT SIMILAR TO ' *-?\d+' THEN 't_tenths is not a number'
                WHEN line[35:39] NOT SIMILAR TO ' *-?\d+' THEN 'depression_tenths is not a number'
                WHEN line[41:45] NOT SIMILAR TO ' *-?\d+' THEN 'degrees is not a number'
                ELSE 'speed_tenths is not a number' END AS fault,
           rtrim(line[1:71], chr(13) || ' ') AS excerpt
    FROM {FILE_LINES} WHERE bad"""

SALVAGED_ARCHIVE_LEVELS = "FROM " + decode_level_lines(f"""
    FROM {FILE_LINES} WHERE corrupt AND NOT blank
    QUALIFY NOT bool_or(bad) OVER (PARTITION BY file_id, header_no)""")

NORMALIZE_LEVELS = (
    f"SELECT level_id, {LEVEL_COLUMNS}, synoptic FROM {NORMALIZED_LEVELS}"
)

PREPARE_SOUNDINGS = f"SELECT run_end, {LEVEL_COLUMNS} FROM {PREPARED_LEVELS}"

PULL_OUTCOMES = f"""
    WITH expected AS (
        SELECT unnest((SELECT list(DISTINCT run_end) FROM raw_levels)) AS run_end, station
        FROM {ROSTER}),
    received AS (
        SELECT run_end, station, count(*) AS n, count(*) FILTER (unreadable) AS bad
        FROM {NORMALIZED_LEVELS} GROUP BY ALL),
    loaded AS (SELECT run_end, station, count(*) AS kept FROM {PREPARED_LEVELS} GROUP BY ALL)
    SELECT run_end, station,
           CASE WHEN n IS NULL THEN 'missing' WHEN bad > 0 THEN 'failed'
                WHEN kept > 0 THEN 'loaded' ELSE 'empty' END AS outcome,
           coalesce(n, 0) AS raw_rows, coalesce(bad, 0) AS unreadable_rows,
           coalesce(kept, 0) AS kept_levels
    FROM expected LEFT JOIN received USING (run_end, station)
                  LEFT JOIN loaded USING (run_end, station)"""

UNION_SOURCES = f"""
    SELECT 'pull' AS origin, level_id, NULL AS file_id, NULL AS line_no, {LEVEL_COLUMNS}
    FROM {NORMALIZED_LEVELS}
    UNION ALL SELECT 'file', NULL, file_id, line_no, {LEVEL_COLUMNS} FROM {FILE_LEVELS}"""

DUPLICATE_LEVEL_CONFLICTS = f"""
    SELECT run_end, station, obs_time, pressure, count(*) AS copies,
           count(DISTINCT (gph, t, td, wspd, wdir)) AS versions, min(level_id) AS kept_level_id
    FROM {USABLE_LEVELS} GROUP BY ALL HAVING copies > 1"""

LEVEL_REVISION_HISTORY = f"""
    WITH changes AS (
        FROM {PREPARED_LEVELS}
        QUALIFY [gph, t, td, wspd, wdir] IS DISTINCT FROM lag([gph, t, td, wspd, wdir])
                OVER (PARTITION BY station, obs_time, pressure ORDER BY run_end))
    SELECT station, obs_time, pressure, row_number() OVER runs::INT AS version_no,
           run_end AS valid_from, lead(run_end) OVER runs AS valid_to, gph, t, td, wspd, wdir
    FROM changes WINDOW runs AS (PARTITION BY station, obs_time, pressure ORDER BY run_end)"""
