"""Read and write text files as rows of ``(line_no, line_text)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id, regexp_replace

from ascentry.sources.scratch import create_writer
from ascentry.sources.sorted_files import add_row_numbers


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or folder as unordered ``line_text`` rows. Lines may end in LF or CRLF."""
    return _scan_lines(spark, path).select("line_text")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read lines with their ``line_no``, numbered across a folder's files in name order."""
    # Within a file split, the generated IDs increase in line order.
    indexed = _scan_lines(spark, path).withColumn(
        "place", monotonically_increasing_id()
    )
    numbered = add_row_numbers(indexed, ["file_path", "file_block_start", "place"])
    return numbered.select(col("row_no").alias("line_no"), "line_text")


def write_lines(lines: DataFrame, path: str) -> None:
    """Write numbered lines to a new folder of text files whose names sort in line order."""
    # Use CRLF so that a trailing CR in the line itself survives a round trip.
    create_writer(lines.orderBy("line_no").select("line_text")).text(
        path, lineSep="\r\n"
    )


def _scan_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n").select(
        regexp_replace("value", r"\r\z", "").alias("line_text"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
