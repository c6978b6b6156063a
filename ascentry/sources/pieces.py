"""Split station files into size-bounded chunks for parallel validation and decoding.

A chunk holds consecutive whole lines and may start or end in the middle of a launch. Its row
therefore has a ``piece`` struct: the number of ``lines_before`` it in the file, the ``header`` that
applies to its first lines, and that header's ``header_line``. An unsplit file has a null ``piece``.

Results do not depend on size. A launch may span any number of chunks, and very long lines are
only truncated past their last field.
"""

import io
import lzma
import sys
import zipfile
import zlib
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from gzip import BadGzipFile, GzipFile
from typing import Any, BinaryIO, NamedTuple

import pyarrow as pa
import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    last,
    lit,
    octet_length,
    sequence,
    struct,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 8 * 2**20
# Well past the last field of any line, even with four-byte characters.
MAX_LINE_BYTES = 4096
RANGES_PER_TASK = 4
MAX_TASKS = 100_000
CHUNK_POSITION_SCHEMA = "lines_before bigint, header_line bigint, header string"
# Raised for archives that are truncated, corrupt, encrypted or in an unsupported format.
DECOMPRESSION_ERRORS = (
    zipfile.BadZipFile,
    BadGzipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    RuntimeError,
    ValueError,
)

Row = dict[str, Any]


class Place(NamedTuple):
    """A line offset within a file, and the last header before it, if any."""

    lines_before: int = 0
    header_line: int | None = None
    header: str | None = None

    def after(self, text: bytes) -> "Place":
        """Return this position advanced past the lines in ``text``."""
        line_count = self.lines_before + text.count(b"\n") + (text[-1:] not in b"\n")
        start = text.rfind(b"\n#") + 1
        if not text.startswith(b"#", start):
            return self._replace(lines_before=line_count)
        header = (
            text[start : start + MAX_LINE_BYTES]
            .partition(b"\n")[0]
            .decode(errors="replace")
        )
        return Place(
            line_count, self.lines_before + text.count(b"\n", 0, start) + 1, header
        )


def split_large_texts(files: DataFrame, piece_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split oversized ``(file_id, file_name, file_text)`` rows and repartition their chunks.

    Sizes are checked eagerly. If none exceeds ``piece_bytes``, ``files`` is returned unchanged.
    """
    is_large = (octet_length("file_text") > piece_bytes).eqNullSafe(True)
    if files.where(is_large).isEmpty():
        return files

    def split_file(file: Row) -> Iterator[tuple[Place, bytes]]:
        return _split_into_chunks([io.BytesIO(file["file_text"])], piece_bytes)

    large_files = files.where(is_large).withColumn(
        "file_text", col("file_text").cast("binary")
    )
    return files.where(~is_large).unionByName(
        spread(_build_chunks(large_files, split_file)), allowMissingColumns=True
    )


def read_sequentially(files: DataFrame, piece_bytes: int) -> DataFrame:
    """Read plain, gzip or zip files as chunks, streaming each file from its ``uri`` in one task."""
    return _build_chunks(
        files.select("file_id", "file_name", "uri"),
        partial(_decompress_file, piece_bytes),
    )


def read_by_ranges(files: DataFrame, piece_bytes: int, total_bytes: int) -> DataFrame:
    """Read uncompressed files of known ``length`` as chunks in parallel, without shuffling text.

    Each line belongs to the byte range it starts in. The first pass finds each range's line count
    and last header, a window carries both forward, and the second pass produces the chunks.
    """
    cores = files.sparkSession.sparkContext.defaultParallelism
    num_tasks = min(
        max(total_bytes // (RANGES_PER_TASK * piece_bytes), cores), MAX_TASKS
    )
    start_offsets = explode(
        sequence(lit(0), col("length") - 1, lit(piece_bytes))
    ).alias("start")
    ranges = files.select("file_id", "file_name", "uri", start_offsets)

    def summarize_range(byte_range: Row) -> Iterator[Row]:
        line_count, *last_header = Place().after(_read_range(byte_range, piece_bytes))
        yield byte_range | dict(
            zip(("lines", "last_line", "last_header"), (line_count, *last_header))
        )

    def read_chunk(byte_range: Row) -> Iterator[tuple[Place, bytes]]:
        yield Place(*map(byte_range.get, Place._fields)), _read_range(
            byte_range, piece_bytes
        )

    summary_schema = f"{ranges.schema.toNullable().toDDL()}, lines long, last_line long, last_header string"
    preceding = (
        Window.partitionBy("uri")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    positioned_ranges = (
        _map_rows(ranges.repartition(num_tasks), summarize_range, summary_schema)
        .withColumn("lines_before", zeroifnull(F.sum("lines").over(preceding)))
        .withColumn(
            "header_line", F.max(col("lines_before") + col("last_line")).over(preceding)
        )
        .withColumn("header", last("last_header", ignorenulls=True).over(preceding))
    )
    return _build_chunks(
        positioned_ranges.where("lines > 0").repartition(num_tasks), read_chunk
    )


def spread(chunks: DataFrame) -> DataFrame:
    """Repartition so that each file's chunks are distributed across tasks."""
    return chunks.repartition("file_id", "piece.lines_before")


def _build_chunks(
    files: DataFrame, split_file: Callable[[Row], Iterator[tuple[Place, bytes]]]
) -> DataFrame:
    def to_chunk_rows(file: Row) -> Iterator[Row]:
        for position, text in split_file(file):
            yield file | position._asdict() | {
                "file_text": text.decode(errors="replace")
            }

    chunks = _map_rows(
        files,
        to_chunk_rows,
        f"file_id bigint, file_name string, file_text string, {CHUNK_POSITION_SCHEMA}",
    )
    return chunks.withColumn("piece", struct(*Place._fields)).drop(*Place._fields)


def _map_rows(
    df: DataFrame, func: Callable[[Row], Iterator[Row]], ddl: str
) -> DataFrame:
    """Flat-map rows, emitting one Arrow batch per output row since each can be megabytes."""
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield from (
                pa.RecordBatch.from_pylist([result], schema) for result in func(row)
            )

    return df.mapInArrow(map_batches, ddl)


def _open_uri(uri: str) -> BinaryIO:
    file_system, path = pyarrow.fs.FileSystem.from_uri(uri)
    return io.BufferedReader(file_system.open_input_file(path), 2**20)


def _decompress_file(piece_bytes: int, file: Row) -> Iterator[tuple[Place, bytes]]:
    def open_members(stream: BinaryIO) -> Iterator[BinaryIO]:
        if file["uri"].endswith(".zip"):
            archive = zipfile.ZipFile(stream)
            yield from map(archive.open, archive.infolist())
        else:
            yield GzipFile(fileobj=stream) if file["uri"].endswith(".gz") else stream

    with _open_uri(file["uri"]) as stream:
        yield from _split_into_chunks(open_members(stream), piece_bytes)


def _split_into_chunks(
    members: Iterable[BinaryIO], piece_bytes: int
) -> Iterator[tuple[Place, bytes]]:
    """Yield chunks, continuing line numbers across archive members but resetting the header."""
    position = Place()
    try:
        for member in members:
            while text := _read_lines(member, piece_bytes):
                yield position, text
                position = position.after(text)
            position = Place(position.lines_before)
    except DECOMPRESSION_ERRORS as error:
        # Emit the error as an invalid line so the file is reported like any other corrupt file.
        yield Place(position.lines_before), f"cannot be unpacked: {error!r}".encode()
    else:
        if not position.lines_before:
            yield position, b""


def _read_range(byte_range: Row, size: int) -> bytes:
    """Read the lines that begin within ``size`` bytes of the range's ``start`` offset."""
    with _open_uri(byte_range["uri"]) as stream:
        if byte_range["start"]:
            stream.seek(byte_range["start"] - 1)
            size -= len(stream.readline(size + 1)) - 1
        return _read_lines(stream, size)


def _read_lines(stream: BinaryIO, size: int) -> bytes:
    """Read ``size`` bytes plus the rest of the last line, truncating an overlong remainder."""
    text = stream.read(size)
    if text[-1:] in b"\n":
        return text
    segment = stream.readline(MAX_LINE_BYTES)
    text = text + segment.removesuffix(b"\n")
    overflow = b""
    # The overflow only affects whether the line is blank, so two bytes after its spaces suffice.
    while segment[-1:] not in b"\n":
        segment = stream.readline(MAX_LINE_BYTES)
        if content := segment.removesuffix(b"\n"):
            overflow = b" " + (overflow + content).lstrip(b" ")[:2]
    return text + overflow + segment[-1:]
