"""The roster: a text list of the stations to load, edited by hand or built from the inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ascentry.functions.text import strip_whitespace
from ascentry.sources.lines import read_lines
from ascentry.sources.tables import Table, is_table


def parse_roster_stations(lines: DataFrame) -> DataFrame:
    """Return one ``station`` row per station line. Downstream operators handle duplicates."""
    return _filter_station_lines(lines).select("station")


def parse_roster_entries(lines: DataFrame) -> DataFrame:
    """Return each station ID with its first line number and occurrence count."""
    return (
        _filter_station_lines(lines)
        .groupBy("station")
        .agg(F.min("line_no").alias("first_line_no"), count("*").alias("times_listed"))
    )


def read_roster(spark: SparkSession, path: str) -> DataFrame:
    """Read stations from a text file, a folder of text files, or a roster table."""
    return parse_roster_stations(read_roster_lines(spark, path))


def read_roster_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every roster line as ``line_text``, including duplicates and comments."""
    return (
        _open_roster_table(spark, path).read()
        if is_table(spark, path)
        else read_lines(spark, path)
    )


def write_roster(stations: DataFrame, path: str) -> None:
    """Overwrite the roster table with one station ID per line and no header."""
    _open_roster_table(stations.sparkSession, path).replace(
        stations.selectExpr("station as line_text")
    )


def _open_roster_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, "line_text string", file_format="text", lineSep="\n")


def _filter_station_lines(lines: DataFrame) -> DataFrame:
    """Drop blanks and comments and add ``station``. A comment's first character must be ``#``."""
    text = col("line_text")
    return (
        lines.filter(~text.startswith("#"))
        .withColumn("station", strip_whitespace(text))
        .filter(col("station") != "")
    )
