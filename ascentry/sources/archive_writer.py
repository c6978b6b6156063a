"""Write levels as zipped fixed-width station files, the format used by the public archive.

Lines are range-partitioned, sorted, formatted and compressed in parallel. The task count scales
with the row count, even when the data is skewed towards one station. Deflate blocks can be
concatenated, so the task that writes a station's archive only copies their bytes.
"""

import math
import struct
import sys
import zlib
from collections.abc import Iterable, Iterator, Mapping
from functools import partial
from itertools import count, groupby, pairwise
from typing import Any, BinaryIO
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.fs
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    day,
    desc,
    floor,
    inline,
    isnull,
    least,
    lit,
    lpad,
    month,
    signum,
    when,
    year,
)

from ascentry.functions.text import Span
from ascentry.functions.times import utc_date, utc_hour
from ascentry.functions.values import evaluate_once, nan_to_null
from ascentry.operators.groups import (
    apply_per_launch,
    repartition_by_keys,
    repartition_by_range,
)
from ascentry.schemas import LAUNCH_KEY, LEVEL_COLUMNS, MEASURES
from ascentry.sources import archive, folders

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Scale factor (quantization steps per unit) for each column in the file format.
STEPS = {"pressure": 100, "gph": 1, "t": 10, "td": 10, "wspd": 10, "wdir": 1}
ALMOST_HALF = math.nextafter(0.5, 0)
STATION_ID = r"\A[A-Z0-9]{11}\z"
MAX_LEVEL_COUNT = UNKNOWN_RELEASE = 9999
# The CRC-32 polynomial used by zip archives, and the empty block that ends a deflate stream.
CRC_POLYNOMIAL = 0xEDB88320
LAST_BLOCK = b"\x03\x00"


def quantize_levels(levels_df: DataFrame) -> DataFrame:
    """Scale levels to the format's integer units, rounding half away from zero. NaN becomes null.

    The format stores the dewpoint as a depression, so it is null whenever the temperature is.
    """
    scaled = {name: nan_to_null(name) * scale for name, scale in STEPS.items()}
    # Equivalent to Spark's round, which converts through decimals and is many times slower.
    rounded = {
        n: signum(x) * floor(F.abs(x) + ALMOST_HALF) + 0.0 for n, x in scaled.items()
    }
    return levels_df.withColumns(
        rounded | {"td": when(rounded["t"].isNotNull(), rounded["td"])}
    )


def split_writable(levels_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the distinct quantized levels that fit the format, and the rest with a ``reason``."""
    error_conditions = {
        "the station id is not 11 capitals or digits": ~col("station").rlike(
            STATION_ID
        ),
        "the year does not fit its field": ~year(utc_date()).between(1, 9999),
    }
    error_conditions = {
        reason: ~condition.eqNullSafe(False)
        for reason, condition in error_conditions.items()
    }
    for name, value in _fields().items():
        first, last = archive.LEVEL_FIELDS[name]
        in_range = value.between(1 - 10 ** (last - first), 10 ** (last - first + 1) - 1)
        error_conditions[f"{name} does not fit its field"] = ~in_range
        error_conditions[f"{name} would read as missing"] = value.isin(
            *archive.MISSING_CODES
        )
    reason = coalesce(
        *[when(condition, reason) for reason, condition in error_conditions.items()]
    )

    def validate_levels(df: DataFrame) -> DataFrame:
        # Inlining the rounding into every check makes the generated code too large to JIT-compile.
        quantized_df = quantize_levels(df.withColumn("given", F.struct(*LEVEL_COLUMNS)))
        evaluated_df = quantized_df.select(
            *LAUNCH_KEY, "given", inline(array(F.struct(*STEPS)))
        )
        return evaluated_df.withColumn("reason", evaluate_once(reason))

    def get_writable_levels(df: DataFrame) -> DataFrame:
        return (
            validate_levels(df)
            .filter("reason is null")
            .select(*LEVEL_COLUMNS)
            .distinct()
        )

    levels_df = levels_df.select(*LEVEL_COLUMNS)
    unwritable_df = (
        validate_levels(levels_df)
        .filter("reason is not null")
        .select("given.*", "reason")
    )
    return apply_per_launch(levels_df, get_writable_levels), unwritable_df


def write_zips(writable: DataFrame, folder: str) -> None:
    """Write ``<station>-data.txt.zip`` for each station of the writable levels, in a new folder.

    Launches follow each other in time, and levels by falling pressure and then by their measures,
    missing values last. An archive gets its name only once it is whole, and a retried task writes
    the same lines again.
    """
    uri = folders.create_folder(writable.sparkSession, folder)
    # Only header rows have a non-null level count.
    headers_df = writable.groupBy(*LAUNCH_KEY).agg(F.count("*").alias("levels"))
    sort_keys = [
        *LAUNCH_KEY,
        desc("levels"),
        desc("pressure"),
        *map(asc_nulls_last, MEASURES),
    ]
    int_levels_df = writable.withColumns(
        {name: col(name).cast("int") for name in STEPS}
    )
    combined_df = int_levels_df.unionByName(headers_df, allowMissingColumns=True)
    row_count = writable.count()
    sorted_df = repartition_by_range(
        combined_df, *sort_keys, size=row_count
    ).sortWithinPartitions(*sort_keys)
    line = (
        when(isnull("levels"), _format_level_line())
        .otherwise(_format_header_line())
        .alias("line")
    )
    blocks_df = sorted_df.select("station", line).mapInArrow(
        _deflate,
        "station string, task long, number long, size long, crc long, data binary",
    )
    partitioned_df = repartition_by_keys(blocks_df, "station", size=row_count)
    sorted_blocks_df = partitioned_df.sortWithinPartitions("station", "task", "number")
    written_df = sorted_blocks_df.mapInArrow(
        partial(_write_station_archives, uri), "station string"
    )
    written_df.write.format("noop").mode("append").save()


def _fields() -> dict[str, Column]:
    return {
        "pascals": col("pressure"),
        "metres": col("gph"),
        "t_tenths": col("t"),
        "depression_tenths": col("t") - col("td"),
        "degrees": col("wdir"),
        "speed_tenths": col("wspd"),
    }


def _format_level_line() -> Column:
    missing_code = lit(archive.MISSING_CODES[0])
    values = {
        name: coalesce(value.cast("int"), missing_code)
        for name, value in _fields().items()
    }
    return _format_fixed_width_line(
        {archive.LEVEL_FIELDS[name]: value for name, value in values.items()}
    )


def _format_header_line() -> Column:
    date = utc_date()
    time_parts = zip(
        archive.HEADER_TIME.values(), (year(date), month(date), day(date), utc_hour())
    )
    fields = {
        span: lpad(part.cast("string"), span[1] - span[0] + 1, "0")
        for span, part in time_parts
    }
    fields[1, 1], fields[archive.HEADER_STATION] = lit("#"), col("station")
    fields[archive.HEADER_RELEASE] = lit(UNKNOWN_RELEASE)
    fields[archive.HEADER_LEVEL_COUNT] = least("levels", lit(MAX_LEVEL_COUNT))
    return _format_fixed_width_line(fields)


def _format_fixed_width_line(fields: Mapping[Span, Column]) -> Column:
    """Right-align each value in its span, pad the gaps with spaces and append a newline."""
    span_pairs = pairwise([(0, 0), *sorted(fields)])
    padded = [
        lpad(fields[span].cast("string"), span[1] - prev[1], " ")
        for prev, span in span_pairs
    ]
    return concat(*padded, lit("\n"))


def _deflate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition_id = TaskContext.get().partitionId()
    block_numbers = count()
    for batch in batches:
        blocks = []
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["station"]).run_ends.to_pylist()]
        ):
            raw_bytes = "".join(
                batch["line"][start:end].to_numpy(zero_copy_only=False)
            ).encode()
            compressor = zlib.compressobj(wbits=-zlib.MAX_WBITS)
            compressed = compressor.compress(raw_bytes) + compressor.flush(
                zlib.Z_SYNC_FLUSH
            )
            station = batch["station"][start].as_py()
            block_key = {
                "station": station,
                "task": partition_id,
                "number": next(block_numbers),
            }
            blocks.append(
                block_key
                | {
                    "size": len(raw_bytes),
                    "crc": zlib.crc32(raw_bytes),
                    "data": compressed,
                }
            )
        yield pa.RecordBatch.from_pylist(blocks)


def _write_station_archives(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = pyarrow.fs.FileSystem.from_uri(uri)
    blocks = (block for batch in batches for block in batch.to_pylist())
    for station, station_blocks in groupby(blocks, lambda block: block["station"]):
        entry_name = f"{station}-data.txt"
        temp_path = f"{root}/.{uuid4().hex}"
        with file_system.open_output_stream(temp_path) as stream:
            _write_zip(stream, entry_name.encode(), station_blocks)
        file_system.move(temp_path, f"{root}/{entry_name}.zip")
        yield pa.record_batch({"station": [station]})


def _write_zip(
    stream: BinaryIO, entry_name: bytes, blocks: Iterable[Mapping[str, Any]]
) -> None:
    """Write a single-entry Zip64 archive. Python's ``zipfile`` cannot take pre-compressed data."""
    zip64_sentinel = 0xFFFFFFFF

    def pack_header(crc: int) -> bytes:
        # Version 4.5, data descriptor flag, deflate, 1980-01-01 00:00, 20-byte extra field.
        return struct.pack(
            "<5H3L2H",
            45,
            8,
            8,
            0,
            33,
            crc,
            zip64_sentinel,
            zip64_sentinel,
            len(entry_name),
            20,
        )

    stream.write(
        b"PK\3\4" + pack_header(0) + entry_name + struct.pack("<2H2Q", 1, 16, 0, 0)
    )
    crc, raw_size, compressed_size = 0, 0, len(LAST_BLOCK)
    for block in blocks:
        compressed_size += stream.write(block["data"])
        crc, raw_size = (
            _shift_crc(crc, block["size"]) ^ block["crc"],
            raw_size + block["size"],
        )
    stream.write(
        LAST_BLOCK + b"PK\7\10" + struct.pack("<L2Q", crc, compressed_size, raw_size)
    )

    directory_offset = stream.tell()
    zip64_extra = struct.pack("<2H2Q", 1, 16, raw_size, compressed_size)
    directory_size = stream.write(
        b"PK\1\2\55\0" + pack_header(crc) + bytes(14) + entry_name + zip64_extra
    )
    stream.write(
        b"PK\6\6"
        + struct.pack(
            "<Q2H2L4Q", 44, 45, 45, 0, 0, 1, 1, directory_size, directory_offset
        )
    )
    stream.write(
        b"PK\6\7" + struct.pack("<LQL", 0, directory_offset + directory_size, 1)
    )
    stream.write(
        b"PK\5\6"
        + struct.pack(
            "<4H2LH",
            0,
            0,
            1,
            1,
            directory_size,
            min(directory_offset, zip64_sentinel),
            0,
        )
    )


def _shift_crc(crc: int, size: int) -> int:
    """Shift a CRC-32 by ``size`` bytes so it can be XORed with the CRC of the appended bytes."""

    def gf2_multiply(a: int, b: int) -> int:
        product = 0
        for bit in reversed(range(32)):
            product ^= b * (a >> bit & 1)
            b = b >> 1 ^ CRC_POLYNOMIAL * (b & 1)
        return product

    # Polynomials store their constant term in the top bit, so this is x^8: a one-byte shift.
    power = 1 << 31 - 8
    while size and crc:
        crc = gf2_multiply(crc, power) if size & 1 else crc
        power = gf2_multiply(power, power)
        size = size >> 1
    return crc
