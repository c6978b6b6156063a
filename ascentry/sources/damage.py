"""Diagnose corrupt station files and recover their valid launches.

A single malformed line makes a load reject decades of a station's launches. The bad line report
shows what to fix or download again. Until then, launches with no bad lines can be recovered. This
is safe even if a header is unrecognizable: it then counts as a bad line of the preceding launch,
and its levels are assigned to that launch and dropped with it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    concat_ws,
    count,
    isnull,
    length,
    lit,
    ltrim,
    posexplode,
    replace,
    rtrim,
    when,
)

from ascentry.functions.text import extract_span
from ascentry.sources import archive
from ascentry.sources.scratch import materialize

FILE_KEY = ["file_id", "file_name"]


def bad_lines(files_df: DataFrame) -> DataFrame:
    """Return every bad line with its file, ``station``, ``line_no`` and first ``fault``.

    ``header_line`` identifies the launch, and is null before a file's first header. ``excerpt`` is
    the line truncated to the format's width. Only texts containing a bad line are split into lines.
    """
    corrupt_df = archive.with_bad_lines(files_df).filter("bad_lines > 0")
    corrupt_df = corrupt_df.withColumn(
        "file_text", replace("file_text", lit("\r\n"), lit("\n"))
    )
    launch_lines = array_prepend("following", when(~col("continued"), col("header")))
    lines_df = archive.split_by_header(corrupt_df).select(
        "*", posexplode(launch_lines).alias("place", "line")
    )
    line = col("line")
    error = when(line.startswith("#"), _get_header_error(line)).otherwise(
        _get_level_error(line)
    )
    validated_df = lines_df.filter(ltrim(line) != "").select(
        *FILE_KEY,
        "station",
        (col("lines_above") + col("place")).alias("line_no"),
        col("line_no").alias("header_line"),
        error.alias("fault"),
        rtrim(line.substr(1, archive.HEADER_WIDTH), lit("\r ")).alias("excerpt"),
    )
    return validated_df.filter("fault is not null")


def salvage(
    files_df: DataFrame, only_corrupt: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Return the levels of all valid launches and the ``archive.get_corrupt_files`` report.

    With ``only_corrupt``, levels from valid files are excluded. The files are validated eagerly
    and read a second time to decode their levels.
    """
    first_bad_line = F.min("line_no").alias("first_bad_line")
    bad_launches = bad_lines(files_df).groupBy(*FILE_KEY, "station", "header_line")
    bad_launches = materialize(
        bad_launches.agg(count("*").alias("bad_lines"), first_bad_line)
    )
    corrupt_df = archive.get_corrupt_files(archive.aggregate_bad_lines(bad_launches))
    selected_df = (
        files_df.join(corrupt_df, FILE_KEY, "left_semi") if only_corrupt else files_df
    )
    skipped_launches_df = bad_launches.select(
        *FILE_KEY, col("header_line").alias("line_no")
    )
    return archive.decode_levels(selected_df, skipping=skipped_launches_df), corrupt_df


def _get_header_error(line: Column) -> Column:
    *date_parts, hour = (
        extract_span(line, span) for span in archive.HEADER_TIME.values()
    )
    date_pattern = "|".join(
        "(?:%s) (?:%s) (?:%s)" % parts for parts in archive.VALID_DATE_PATTERNS
    )
    is_invalid_date = ~_full_match(concat_ws(" ", *date_parts), date_pattern)
    return when(is_invalid_date, "no real date").when(
        ~_full_match(hour, archive.VALID_HOUR_PATTERN), "no real hour"
    )


def _get_level_error(line: Column) -> Column:
    min_width = max(last for _, last in archive.LEVEL_FIELDS.values())
    error = when(isnull("header"), "no header above").when(
        length(line) < min_width, "cut short"
    )
    for name, span in archive.LEVEL_FIELDS.items():
        error = error.when(
            ~_full_match(extract_span(line, span), r" *-?\d+"),
            f"{name} is not a number",
        )
    return error


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A(?:{pattern})\z")
