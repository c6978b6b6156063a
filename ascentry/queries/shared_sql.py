"""Shared DuckDB SQL fragments for the reference queries. The session time zone must be UTC.

The reference queries favour clarity over scalability. They share no code with the Spark
implementation, so each can be validated against the other.
"""

END = "TIMESTAMPTZ '2025-10-14 12:00:00+00'"
REFERENCE_DATE = "DATE '2025-10-21'"
LEVEL_COLUMNS = "station, obs_time, pressure, gph, t, td, wspd, wdir"

CYCLE = "CASE WHEN hour(obs_time) IN (0, 12) THEN date_trunc('hour', obs_time) END"
BAND = """CASE WHEN pressure BETWEEN 850 AND 1000 THEN '1000_850'
    WHEN pressure >= 500 AND pressure < 850 THEN '850_500'
    WHEN pressure >= 200 AND pressure < 500 THEN '500_200'
    WHEN pressure < 200 THEN 'lt_200' END"""
BAND_STATS_AGGREGATES = """quantile_cont(t, 0.5) AS t_med, quantile_cont(t, 0.95) AS t_p95,
    quantile_cont(td, 0.5) AS td_med, quantile_cont(td, 0.95) AS td_p95,
    quantile_cont(wspd, 0.5) AS wind_med, quantile_cont(wspd, 0.95) AS wind_p95"""


def number(column: str) -> str:
    """Convert NaN to null. ``nullif`` would be optimised away based on Parquet statistics."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


LEVEL_KEY_JOIN_CONDITION = f"""a.station = b.station AND a.obs_time = b.obs_time
    AND {number("a.pressure")} IS NOT DISTINCT FROM {number("b.pressure")}"""


def enrich_levels(table: str) -> str:
    """Convert NaN readings to null and add the date, month, cycle and band columns."""
    reading_exprs = (
        f"{number(c)} AS {c}" for c in ("pressure", "gph", "t", "td", "wspd", "wdir")
    )
    return f"""(
    SELECT *, obs_time::DATE AS date, strftime(obs_time, '%Y-%m') AS obs_month,
           {CYCLE} AS cycle, {BAND} AS band
    FROM (SELECT station, obs_time, {", ".join(reading_exprs)} FROM {table}))"""


ENRICHED_LEVELS = enrich_levels("soundings")


def levels_in_last_days(days: int) -> str:
    """Select the stored levels in the look-back window of ``days`` days ending at ``END``."""
    return f"(FROM {ENRICHED_LEVELS} WHERE obs_time BETWEEN {END} - INTERVAL {days} DAY AND {END})"


def windows(end: str = END) -> str:
    """Build the six standard reporting windows ending at ``end``."""
    return f"""(
    SELECT window_label, {end} - to_days(reach::INT) AS window_start, {end} AS window_end
    FROM (VALUES ('7d', 7), ('30d', 30), ('3mo', 90), ('6mo', 180), ('ytd', dayofyear({end})),
                 ('1yr', 365)) AS standard(window_label, reach))"""


def join_windows(levels: str = ENRICHED_LEVELS, time_windows: str = windows()) -> str:
    """Join each level to every window that contains its observation time."""
    return f"(FROM {levels} JOIN {time_windows} ON obs_time BETWEEN window_start AND window_end)"


WINDOWED_LEVELS = join_windows()

ROSTER_ENTRIES = r"""(
    SELECT line_no,
           regexp_replace(line_text, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS station
    FROM roster_lines WHERE line_text NOT LIKE '#%' AND station <> '')"""
ROSTER = f"(SELECT DISTINCT station FROM {ROSTER_ENTRIES})"


def _parse_text(start: int, end: int) -> str:
    return f"nullif(trim(line_text[{start}:{end}], ' ' || chr(9)), '')"


def _parse_decimal(start: int, end: int) -> str:
    return rf"try_cast(regexp_extract({_parse_text(start, end)}, '^[+-]?(\d+\.?\d*|\.\d+)$') AS DOUBLE)"


def _parse_integer(start: int, end: int) -> str:
    return rf"try_cast(regexp_extract({_parse_text(start, end)}, '^[+-]?\d+$') AS INT)"


INVENTORY = f"""(
    SELECT line_no, {_parse_text(1, 11)} AS stnid, {_parse_decimal(12, 20)} AS lat, {_parse_decimal(21, 30)} AS lon,
           {_parse_decimal(31, 37)} AS elev, {_parse_text(38, 40)} AS state, {_parse_text(41, 70)} AS city,
           {_parse_integer(71, 76)} AS start_year, {_parse_integer(77, 81)} AS end_year,
           {_parse_integer(82, 89)}::BIGINT AS data
    FROM (FROM inventory_lines ORDER BY line_no OFFSET 3)
    WHERE trim(line_text, ' ' || chr(9)) <> '')"""
ACTIVE_STATIONS = f"""(
    SELECT stnid AS station FROM {INVENTORY}
    WHERE regexp_matches(stnid, '^(US|RQM|GQM)') AND end_year = 2025)"""
LATEST_INVENTORY = f"""(
    SELECT stnid AS station, lat, lon, state FROM {INVENTORY} WHERE stnid IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY stnid ORDER BY line_no) = 1)"""
GEOLOCATED_STATIONS = (
    f"(FROM {LATEST_INVENTORY} WHERE abs(lat) <= 90 AND abs(lon) <= 180)"
)
DISTANCE_KM = """2 * 6371 * asin(sqrt(least(1, pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2))))"""


def distances(origins: str, targets: str) -> str:
    """Compute the haversine distance for every origin-target pair, excluding self-pairs."""
    return f"""(
    SELECT a.station, b.station AS neighbour, {DISTANCE_KM} AS distance_km
    FROM {origins} a JOIN {targets} b ON a.station <> b.station)"""


def nearest_neighbours(origins: str, targets: str, k: int) -> str:
    """Select the ``k`` nearest targets for each origin."""
    return f"""(
    SELECT station,
           row_number() OVER (PARTITION BY station ORDER BY round(distance_km, 9), neighbour)::INT
               AS neighbour_no,
           neighbour, distance_km
    FROM {distances(origins, targets)} QUALIFY neighbour_no <= {k})"""


_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\d[ T]\d\d:[0-5]\d:[0-5]\d(Z|[+-]\d\d:[0-5]\d)?"
NORMALIZED_LEVELS = f"""(
    SELECT level_id, run_end, station,
           CASE WHEN regexp_full_match(date_text, '{_TIMESTAMP_PATTERN}') AND date_text[1:4] <> '0000'
                     AND date_text[12:13] <= '23' AND date_text[21:25] <= '18:00'
                THEN try_cast(date_text AS TIMESTAMPTZ) END AS obs_time,
           {number("pressure")} AS pressure,
           coalesce({number("geopotential_height")}, {number("height")}) AS gph,
           {number("temperature")} AS t, {number("dewpoint")} AS td,
           {number("speed")} AS wspd, {number("direction")} AS wdir,
           date_text IS NOT NULL AND obs_time IS NULL AS unreadable,
           coalesce(hour(obs_time) IN (0, 12), false) AS synoptic,
           obs_time BETWEEN run_end - INTERVAL 400 DAY AND run_end AS in_range
    FROM raw_levels)"""
USABLE_LEVELS = f"""(
    FROM {NORMALIZED_LEVELS}
    QUALIFY NOT bool_or(unreadable) OVER (PARTITION BY station, run_end)
            AND obs_time IS NOT NULL)"""
PREPARED_LEVELS = f"""(
    FROM {USABLE_LEVELS} WHERE synoptic AND in_range
    QUALIFY level_id = min(level_id) OVER (PARTITION BY run_end, station, obs_time, pressure))"""


def deduplicate_by_key(levels: str, order_by: str = "run_end DESC, level_id") -> str:
    """Keep the first row for each level key, ordered by ``order_by``."""
    return f"""(
    SELECT {LEVEL_COLUMNS} FROM {levels}
    QUALIFY row_number() OVER (PARTITION BY station, obs_time, pressure ORDER BY {order_by}) = 1)"""


def ingest_batch(roster: str = ROSTER) -> str:
    """Select the deduplicated batch of levels that the scheduled ingest upserts."""
    return deduplicate_by_key(f"(FROM {PREPARED_LEVELS} WHERE station IN {roster})")


def upsert_levels(batch: str) -> str:
    """Select the stored levels as they would be after upserting ``batch``."""
    return f"""(
    WITH batch AS MATERIALIZED {batch}
    SELECT a.* FROM soundings a ANTI JOIN batch b ON {LEVEL_KEY_JOIN_CONDITION} UNION ALL FROM batch)"""


FILE_LINES = r"""(
    WITH split AS (
        SELECT file_id, split_part(file_name, '-', 1) AS station,
               regexp_split_to_array(coalesce(file_text, ''), '\r?\n') AS lines
        FROM archive_files),
    numbered AS (
        SELECT file_id, station, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
        FROM split),
    placed AS (
        SELECT *, line LIKE '#%' AS is_header, trim(line, ' ') = '' AS blank,
               max(line_no) FILTER (line LIKE '#%') OVER (PARTITION BY file_id ORDER BY line_no)
                   AS header_no,
               try_cast(concat_ws('-', line[14:17], line[19:20], line[22:23]) AS DATE) AS day
        FROM numbered),
    checked AS (
        SELECT *, CASE
            WHEN blank THEN false
            WHEN is_header THEN NOT (
                regexp_full_match(line[14:17] || line[19:20] || line[22:23] || line[25:26],
                                  '\d{8}([01]\d|2[0-3]|99)')
                AND day IS NOT NULL AND line[14:17] <> '0000')
            ELSE header_no IS NULL OR length(line) < 51 OR NOT regexp_full_match(
                concat_ws(',', line[10:15], line[17:21], line[23:27], line[35:39], line[41:45],
                          line[47:51], ''), '( *-?\d+,){6}')
            END AS bad
        FROM placed)
    SELECT *, bool_or(bad) OVER (PARTITION BY file_id) AS corrupt FROM checked)"""


def _parse_measure(start: int, end: int) -> str:
    return (
        f"nullif(nullif(try_cast(l.line[{start}:{end}] AS INT), -9999), -8888)::DOUBLE"
    )


def decode_level_lines(lines: str) -> str:
    """Parse levels from a subset of ``FILE_LINES``, which must have no blank or malformed lines."""
    return f"""(
    WITH lines AS MATERIALIZED ({lines})
    SELECT l.file_id, l.line_no, l.station,
           (h.day + to_hours(try_cast(h.line[25:26] AS INT)))::TIMESTAMPTZ AS obs_time,
           {_parse_measure(10, 15)} / 100 AS pressure, {_parse_measure(17, 21)} AS gph,
           {_parse_measure(23, 27)} / 10 AS t, ({_parse_measure(23, 27)} - {_parse_measure(35, 39)}) / 10 AS td,
           {_parse_measure(47, 51)} / 10 AS wspd, {_parse_measure(41, 45)} AS wdir
    FROM lines l JOIN lines h ON l.file_id = h.file_id AND l.header_no = h.line_no
    WHERE NOT l.is_header AND h.line[25:26] <> '99')"""


FILE_LEVELS = decode_level_lines(f"FROM {FILE_LINES} WHERE NOT corrupt AND NOT blank")
