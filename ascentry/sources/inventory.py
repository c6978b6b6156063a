"""Parse the station inventory, a fixed-width list of all active and closed stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ascentry.functions.text import parse_field, trim_to_null
from ascentry.sources.lines import read_numbered_lines

# First and last character position and data type of each field. `data` is the launch count.
INVENTORY_FIELDS = {
    "stnid": ((1, 11), "string"),
    "lat": ((12, 20), "double"),
    "lon": ((21, 30), "double"),
    "elev": ((31, 37), "double"),
    "state": ((38, 40), "string"),
    "city": ((41, 70), "string"),
    "start_year": ((71, 76), "int"),
    "end_year": ((77, 81), "int"),
    "data": ((82, 89), "bigint"),
}
HEADING_LINES = 3


def parse_inventory(lines_df: DataFrame, skip_lines: int = HEADING_LINES) -> DataFrame:
    """Parse each non-blank line after the header into a typed row, keeping its ``line_no``.

    Empty or truncated fields and invalid numbers become null; the line's other fields are kept.
    """
    if skip_lines < 0:
        raise ValueError("the number of lines to skip cannot be negative")
    header_df = lines_df.select("line_no").orderBy("line_no").limit(skip_lines)
    text = col("line_text")
    fields = [
        parse_field(text, *layout).alias(name)
        for name, layout in INVENTORY_FIELDS.items()
    ]
    return (
        lines_df.join(header_df, "line_no", "left_anti")
        .filter(trim_to_null(text).isNotNull())
        .select("line_no", *fields)
    )


def read_inventory(
    spark: SparkSession, path: str, skip_lines: int = HEADING_LINES
) -> DataFrame:
    """Read and parse the inventory from a text file or a folder of part files."""
    return parse_inventory(read_numbered_lines(spark, path), skip_lines)
