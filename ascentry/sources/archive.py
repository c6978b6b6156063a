"""Parse fixed-width station files: a header line per launch, followed by one line per level.

A level takes its timestamp from the preceding header, so line order matters. Each file is therefore
one row, ``(file_id, file_name, file_text)``, which array functions split into launches without a
shuffle. A large file may instead span several line-aligned rows, each with the ``piece`` column
described in ``sources.pieces``. All functions here return the same result for either form.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_prepend,
    bool_or,
    coalesce,
    col,
    concat,
    concat_ws,
    equal_null,
    format_string,
    get,
    inline_outer,
    instr,
    isnotnull,
    left,
    lit,
    ltrim,
    nullif,
    posexplode_outer,
    regexp_count,
    regexp_replace,
    size,
    split,
    struct,
    substring_index,
    timestamp_seconds,
    transform,
    unix_date,
    when,
)

from ascentry.functions.text import Span, extract_span, parse_field
from ascentry.functions.values import evaluate_once
from ascentry.sources.scratch import materialize

# First and last character position of the fields in a header line and in a level line.
HEADER_STATION = (2, 12)
HEADER_TIME = {"year": (14, 17), "month": (19, 20), "day": (22, 23), "hour": (25, 26)}
HEADER_RELEASE = (28, 31)
HEADER_LEVEL_COUNT = (33, 36)
HEADER_POSITION = {"lat": (56, 62), "lon": (64, 71)}
HEADER_WIDTH = 71
LEVEL_FIELDS = {
    "pascals": (10, 15),
    "metres": (17, 21),
    "t_tenths": (23, 27),
    "depression_tenths": (35, 39),
    "degrees": (41, 45),
    "speed_tenths": (47, 51),
}
# Sentinel values for a missing level field and for an unknown launch hour.
MISSING_CODES = (-9999, -8888)
UNKNOWN_HOUR = 99
POSITION_SCALE_FACTOR = 10_000

# Valid calendar dates, as alternative (year, month, day) regex patterns.
YEAR_PATTERN = r"(?!0000)\d{4}"
LEAP_YEAR_PATTERN = (
    r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:0[48]|[2468][048]|[13579][26])00"
)
VALID_DATE_PATTERNS = (
    (YEAR_PATTERN, "0[1-9]|1[0-2]", r"0[1-9]|1\d|2[0-8]"),
    (YEAR_PATTERN, "0[13-9]|1[0-2]", "29|30"),
    (YEAR_PATTERN, "0[13578]|1[02]", "31"),
    (LEAP_YEAR_PATTERN, "02", "29"),
)
VALID_HOUR_PATTERN = rf"[01]\d|2[0-3]|{UNKNOWN_HOUR}"
BLANK_LINE_PATTERN = r" *(?:\r?\n|\z)"


def add_station_column(files: DataFrame) -> DataFrame:
    """Add a ``station`` column derived from the file name, regardless of the file's headers."""
    return files.withColumn("station", substring_index("file_name", "-", 1))


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file's ``station``, validation ``outcome``, ``bad_lines`` and ``first_bad_line``.

    The outcome is 'corrupt' if any line is bad, 'empty' if all lines are blank, otherwise 'ok'.
    """
    is_corrupt, has_header = F.sum("bad_lines") > 0, bool_or(
        col("file_text").contains("#")
    )
    return (
        with_bad_lines(add_station_column(files))
        .groupBy("file_id", "file_name", "station")
        .agg(
            when(is_corrupt, "corrupt")
            .when(has_header, "ok")
            .otherwise("empty")
            .alias("outcome"),
            F.sum("bad_lines").alias("bad_lines"),
            F.min("first_bad_line").alias("first_bad_line"),
        )
    )


def audit_files(files: DataFrame) -> DataFrame:
    """Return each file's outcome, flagging its station as rejected if it has any corrupt file."""
    columns = ["file_id", "station", "outcome", "bad_lines", "first_bad_line"]
    validated_df = materialize(validate_files(files).select(*columns))
    rejected_df = (
        validated_df.filter("outcome = 'corrupt'").select("station").distinct()
    )
    return validated_df.join(
        rejected_df.withColumn("rejected", lit(True)), "station", "left"
    ).select(*columns, col("rejected").isNotNull().alias("station_rejected"))


def aggregate_bad_lines(partial_counts_df: DataFrame) -> DataFrame:
    """Aggregate partial ``bad_lines`` and ``first_bad_line`` values to one row per file."""
    return partial_counts_df.groupBy("station", "file_id", "file_name").agg(
        F.sum("bad_lines").alias("bad_lines"),
        F.min("first_bad_line").alias("first_bad_line"),
    )


def get_corrupt_files(validated_df: DataFrame) -> DataFrame:
    """Return the files that failed validation, each with a human-readable ``reason``."""
    reason = format_string(
        "%d bad line(s), the first at line %d", "bad_lines", "first_bad_line"
    )
    return validated_df.filter("bad_lines > 0").select(
        "station", "file_id", "file_name", reason.alias("reason")
    )


def validate_and_decode(
    files: DataFrame, wanted: Column
) -> tuple[DataFrame, DataFrame]:
    """Return the levels matching ``wanted`` and the ``get_corrupt_files`` report in a single scan.

    The scan runs eagerly. Levels from the valid pieces of a corrupt file are included, since the
    caller decides how much data to reject because of that file. Each level includes its
    ``file_name`` for that purpose.
    """
    is_corrupt = col("bad_lines") > 0
    validated_df = with_bad_lines(files).withColumns(
        {
            "fault": when(is_corrupt, struct("bad_lines", "first_bad_line")),
            "file_text": when(~is_corrupt, col("file_text")),
        }
    )
    decoded_df = materialize(
        decode_levels(validated_df).filter(wanted | _has_error(validated_df))
    )
    errors_df = aggregate_bad_lines(
        decoded_df.filter(_has_error(decoded_df)).select("*", "fault.*")
    )
    return decoded_df.filter(~_has_error(decoded_df)).drop("fault"), get_corrupt_files(
        errors_df
    )


def filter_valid_files(files: DataFrame) -> DataFrame:
    """Keep the rows of files with no bad lines. Unsplit files need no separate validation pass."""
    if "piece" not in files.columns:
        return with_bad_lines(files).filter("bad_lines = 0").select(files.columns)
    pieces_df = files.filter("piece is not null")
    unsplit_df = files.filter("piece is null").drop("piece")
    valid_pieces_df = exclude_files(
        pieces_df, materialize(get_corrupt_files(validate_files(pieces_df)))
    )
    return valid_pieces_df.unionByName(
        filter_valid_files(unsplit_df), allowMissingColumns=True
    )


def exclude_files(files: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop the rows of the files listed in ``excluded_df``."""
    return files.join(excluded_df, ["file_id", "file_name"], "left_anti")


def decode_levels(files: DataFrame, skipping: DataFrame | None = None) -> DataFrame:
    """Decode one row per level line. The files must have no bad lines outside of ``skipping``.

    ``skipping`` lists launches to exclude, keyed by file and header ``line_no``. Launches with an
    unknown hour have no timestamp and are also skipped. An input row with a ``fault`` instead of
    text is passed through as a single row with no level data.
    """
    epoch_hours = unix_date("launch_date").cast("bigint") * 24 + col("launch_hour")
    launches_df = (
        _parse_launches(files)
        .filter(col("launch_hour").isNotNull() | _has_error(files))
        .withColumn("obs_time", timestamp_seconds(epoch_hours * 3600))
    )
    if skipping is not None:
        launches_df = launches_df.join(
            skipping, ["file_id", "file_name", "line_no"], "left_anti"
        )
    line = col("line")
    fields_df = (
        launches_df.select("*", posexplode_outer("following").alias("place", "line"))
        .filter(~_is_blank(line) | _has_error(files))
        .withColumns(
            {
                n: extract_span(line, span).try_cast("int")
                for n, span in LEVEL_FIELDS.items()
            }
        )
    )

    def missing_to_null(name: str) -> Column:
        return when(~col(name).isin(*MISSING_CODES), col(name).cast("double"))

    # Divide the integer values last so the result is the closest double to the decimal reading.
    return fields_df.select(
        "file_id",
        (col("lines_above") + col("place") + 1).alias("line_no"),
        "station",
        "obs_time",
        (missing_to_null("pascals") / 100).alias("pressure"),
        missing_to_null("metres").alias("gph"),
        (missing_to_null("t_tenths") / 10).alias("t"),
        (
            (missing_to_null("t_tenths") - missing_to_null("depression_tenths")) / 10
        ).alias("td"),
        (missing_to_null("speed_tenths") / 10).alias("wspd"),
        missing_to_null("degrees").alias("wdir"),
        *_get_validation_columns(files),
    )


def scan_levels(files: DataFrame) -> DataFrame:
    """Return the levels of all valid files. Corrupt files are skipped without affecting others."""
    return decode_levels(filter_valid_files(files))


def scan_launches(files: DataFrame) -> DataFrame:
    """Return one row per header in the valid files, with its declared and actual level counts."""
    header = col("header")
    level_count = size(F.filter("following", lambda line: ~_is_blank(line)))
    launches_df = _parse_launches(filter_valid_files(files)).withColumn(
        "found_levels", level_count
    )
    if "piece" in files.columns:
        group_keys = (
            "file_id file_name station line_no header launch_date launch_hour".split()
        )
        total_levels = F.sum("found_levels").cast("int").alias("found_levels")
        launches_df = launches_df.groupBy(group_keys).agg(total_levels)
    counts_df = launches_df.select(
        "file_id",
        "line_no",
        "station",
        extract_span(header, HEADER_STATION).alias("header_station"),
        "launch_date",
        "launch_hour",
        parse_field(header, HEADER_LEVEL_COUNT, "int").alias("declared_levels"),
        "found_levels",
    )
    return counts_df.withColumn(
        "count_matches", equal_null("declared_levels", "found_levels")
    )


def scan_releases(files: DataFrame) -> DataFrame:
    """Return one row per header in the valid files, with its release position and minute of day.

    ``release_minute``, ``lat`` and ``lon`` are null when missing from the header.
    """
    header = col("header")
    release_time = extract_span(header, HEADER_RELEASE)
    minute_of_day = release_time.substr(1, 2).try_cast(
        "int"
    ) * 60 + release_time.substr(3, 2).try_cast("int")
    position_columns = [
        (parse_field(header, span, "int") / POSITION_SCALE_FACTOR).alias(name)
        for name, span in HEADER_POSITION.items()
    ]
    launches_df = _parse_launches(filter_valid_files(files)).filter("not continued")
    return launches_df.select(
        "file_id",
        "line_no",
        "station",
        "launch_date",
        "launch_hour",
        when(release_time.rlike(r"([01]\d|2[0-3])[0-5]\d"), minute_of_day).alias(
            "release_minute"
        ),
        *position_columns,
    )


def with_bad_lines(files: DataFrame) -> DataFrame:
    """Add the ``bad_lines`` count and the ``first_bad_line`` number for each row's text."""
    # Prepend a newline so the patterns can match the start of every line, including the first.
    text = concat(lit("\n"), coalesce("file_text", lit("")))
    first_header_pos = instr(text, "\n#")
    preamble = when(isnotnull(_get_piece_field(files, "header")), "")
    preamble = preamble.when(
        first_header_pos > 0, left(text, first_header_pos)
    ).otherwise(text)
    non_blank = rf"\n(?!{BLANK_LINE_PATTERN})"
    malformed = _malformed_line_pattern()

    def count_matches(column: Column, pattern: str) -> Column:
        return regexp_count(column, lit(pattern)).cast("bigint")

    def find_first_line(pattern: str) -> Column:
        return count_matches(split(text, pattern, 2)[0], "\n") + 1

    # Every non-blank line before the first header is bad, even if it is well-formed.
    bad_count = (
        count_matches(text, malformed)
        - count_matches(preamble, malformed)
        + count_matches(preamble, non_blank)
    )
    first_bad = when(preamble.rlike(non_blank), find_first_line(non_blank)).otherwise(
        find_first_line(malformed)
    )
    return files.withColumn("bad_lines", evaluate_once(bad_count)).withColumn(
        "first_bad_line",
        when(col("bad_lines") > 0, _get_line_offset(files) + first_bad),
    )


def split_by_header(files: DataFrame) -> DataFrame:
    """Return one row per header, with its ``line_no`` and the lines ``following`` up to the next.

    Lines before a text's first header form a ``continued`` row, which uses the header carried over
    in ``piece``, if any. ``lines_above`` is the number of lines in the file before ``following``.
    """
    lines = col("lines")
    starts = col("starts")
    carried_header = _get_piece_field(files, "header")
    header_positions = transform(
        lines, lambda line, index: when(line.startswith("#"), index + 1)
    )

    def build_launch(start: Column, index: Column) -> Column:
        next_header = coalesce(get(starts, index + 1), size(lines) + 1)
        is_continued = start == 0
        lines_above = _get_line_offset(files) + start
        header = when(is_continued, carried_header).otherwise(get(lines, start - 1))
        return struct(
            when(is_continued, _get_piece_field(files, "header_line"))
            .otherwise(lines_above)
            .alias("line_no"),
            regexp_replace(header, r"\r\z", "").substr(1, HEADER_WIDTH).alias("header"),
            is_continued.alias("continued"),
            lines_above.alias("lines_above"),
            F.slice(lines, start + 1, next_header - start - 1).alias("following"),
        )

    return (
        add_station_column(files)
        .withColumn("lines", split("file_text", "\n"))
        .withColumn("starts", array_compact(array_prepend(header_positions, 0)))
        .select("*", inline_outer(transform(starts, build_launch)))
        .drop("file_text", "lines", "starts")
    )


def _get_piece_field(files: DataFrame, field: str) -> Column:
    return col("piece")[field] if "piece" in files.columns else lit(None)


def _get_line_offset(files: DataFrame) -> Column:
    return coalesce(_get_piece_field(files, "lines_before"), lit(0).cast("bigint"))


def _get_validation_columns(df: DataFrame) -> list[str]:
    return ["file_name", "fault"] if "fault" in df.columns else []


def _has_error(df: DataFrame) -> Column:
    return isnotnull("fault") if _get_validation_columns(df) else lit(False)


def _parse_launches(files: DataFrame) -> DataFrame:
    """Return ``split_by_header`` rows with a header or a fault, adding the launch date and hour."""
    *date_parts, hour = (
        extract_span(col("header"), span) for span in HEADER_TIME.values()
    )
    return (
        split_by_header(files)
        .filter(isnotnull("header") | _has_error(files))
        .withColumn("launch_date", concat_ws("-", *date_parts).try_cast("date"))
        .withColumn("launch_hour", nullif(hour.try_cast("int"), lit(UNKNOWN_HOUR)))
    )


def _is_blank(line: Column) -> Column:
    return ltrim(line).isin("", "\r")


def _malformed_line_pattern() -> str:
    """Build a regex for the newline before any line that is not a valid level, header or blank."""
    widths = (last - first + 1 for first, last in LEVEL_FIELDS.values())
    level_pattern = _layout_pattern(
        LEVEL_FIELDS.values(), map(_right_aligned_integer_pattern, widths)
    )
    header_patterns = (
        _layout_pattern(HEADER_TIME.values(), (*date, VALID_HOUR_PATTERN))
        for date in VALID_DATE_PATTERNS
    )
    return rf"(?d)\n(?!(?!#){level_pattern}|(?=#)(?:{'|'.join(header_patterns)})|{BLANK_LINE_PATTERN})"


def _right_aligned_integer_pattern(width: int) -> str:
    """Build a regex for exactly ``width`` characters: spaces, an optional minus, then digits."""
    if width == 1:
        return r"\d"
    return rf"(?: {_right_aligned_integer_pattern(width - 1)}|[-\d]\d{{{width - 1}}})"


def _layout_pattern(spans: Iterable[Span], field_patterns: Iterable[str]) -> str:
    """Build a regex that matches each field at its span, allowing any characters in between."""
    pattern, position = "", 1
    for (first, last), field_pattern in zip(spans, field_patterns, strict=True):
        pattern += f".{{{first - position}}}(?:{field_pattern})"
        position = last + 1
    return pattern
