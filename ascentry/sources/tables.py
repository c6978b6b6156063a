"""Versioned tables with a fixed schema and atomic partition overwrites.

Overwriting a Parquet folder deletes the old files before the new ones are in place, so a job
that fails in between loses data. Instead, Spark writes to a new folder, and a small version
manifest then lists the active folders::

    <table>/write=v7-3fa1c2d0/period=2025-10-01/part-*.parquet
    <table>/_versions/0000000007.json

Until the manifest is committed, readers see the complete previous version. Nothing is ever
deleted: ``superseded`` lists the folders that the storage owner may expire.
"""

import json
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, field
from typing import Any
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ascentry.sources import folders
from ascentry.sources.scratch import create_writer

VERSIONS_FOLDER = "_versions"
WRITE_PREFIX = "write=v"
UNPARTITIONED_KEY = ""
APPENDS_PER_PAGE = 256


@dataclass(frozen=True)
class TableVersion:
    """A manifest of partition folders, plus job metadata (``notes``) committed with the data."""

    number: int = 0
    partitions: Mapping[str, str] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether a table has been committed at ``path``."""
    return folders.exists(spark, f"{path}/{VERSIONS_FOLDER}")


class Table:
    """A snapshot of a table taken when opened, plus the changes made through this object.

    Only one writer is supported at a time. A conflicting commit raises ``FileExistsError``
    instead of overwriting the other writer's changes.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_by: str | None = None,
        file_format: str = "parquet",
        **format_options: str,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema)
        self.partition_by = partition_by
        self.format = {"format": file_format, **format_options}
        self.version = _read_latest_version(spark, self.path)

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been committed."""
        return self.version.number > 0

    def read(
        self,
        partitions: Iterable[str] | None = None,
        prepared: TableVersion | None = None,
    ) -> DataFrame:
        """Read all rows, or only the given partitions. A table not yet written reads as empty.

        Pass ``prepared`` to inspect a version before committing it.
        """
        partition_folders = (prepared or self.version).partitions
        selected = (
            partition_folders.keys()
            if partitions is None
            else partition_folders.keys() & set(partitions)
        )
        if not selected:
            null_columns = [
                lit(None).cast(f.dataType).alias(f.name) for f in self.schema
            ]
            return self.spark.range(1).select(*null_columns).limit(0)
        # Without an explicit schema, a partition value such as 7d would be inferred as a number.
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        paths = [f"{self.path}/{partition_folders[name]}" for name in sorted(selected)]
        return reader.load(paths, **self.format).select(*self.schema.names)

    def replace(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Atomically overwrite the given partitions, or the whole table, with ``df``.

        A listed partition with no rows in ``df`` is cleared. Other partitions are unchanged.
        """
        self.publish(self.prepare(df, partitions, notes))

    def prepare(
        self,
        df: DataFrame,
        partitions: Iterable[str] | None = None,
        notes: Mapping[str, Any] | None = None,
    ) -> TableVersion:
        """Stage the data files, the slow phase of ``replace``. ``publish`` makes them visible."""
        number = self.version.number + 1
        written = self._write(df, self.new_folder())
        retained = {}
        if partitions is not None:
            replaced = set(partitions)
            if unexpected := written.keys() - replaced:
                raise ValueError(
                    f"rows fall outside the partitions to replace: {sorted(unexpected)}"
                )
            retained = {
                k: v for k, v in self.version.partitions.items() if k not in replaced
            }
        return TableVersion(
            number, retained | written, {**self.version.notes, **(notes or {})}
        )

    def new_folder(self) -> str:
        """Return a unique folder name for the next version, relative to the table path."""
        return f"{WRITE_PREFIX}{self.version.number + 1}-{uuid4().hex[:8]}"

    def publish(self, version: TableVersion) -> None:
        """Commit a prepared version, making it visible to readers."""
        path = f"{self.path}/{VERSIONS_FOLDER}/{version.number:010d}.json"
        folders.write_small_file(self.spark, path, json.dumps(asdict(version)))
        self.version = version

    def _write(self, df: DataFrame, folder: str) -> dict[str, str]:
        """Write ``df`` to a new folder and return the relative path of each partition."""
        typed_df = df.selectExpr(
            *[
                f"cast({f.name} as {f.dataType.simpleString()}) as {f.name}"
                for f in self.schema
            ]
        )
        output_path = f"{self.path}/{folder}"
        create_writer(typed_df).save(
            output_path, partitionBy=self.partition_by, **self.format
        )
        if not self.partition_by:
            return {UNPARTITIONED_KEY: folder}
        prefix = f"{self.partition_by}="
        return {
            name.removeprefix(prefix): f"{folder}/{name}"
            for name in folders.list_names(self.spark, output_path)
            if name.startswith(prefix)
        }


class LogTable(Table):
    """A log of job runs, with one or a few rows per run.

    The log is stored in single-file pages. An append rewrites only the last page, so its cost does
    not grow with the log.
    """

    def append(self, entries: list[Mapping[str, Any]]) -> None:
        """Append entries, each a mapping from column names to values."""
        arrow_table = pa.Table.from_pylist(entries, to_arrow_schema(self.schema))
        entries_df = self.spark.createDataFrame(arrow_table, self.schema)
        page = str(self.version.number // APPENDS_PER_PAGE)
        prepared = self.prepare(self.read([page]).unionByName(entries_df).coalesce(1))
        pages = {
            **self.version.partitions,
            page: prepared.partitions[UNPARTITIONED_KEY],
        }
        self.publish(TableVersion(prepared.number, pages, prepared.notes))


def superseded(spark: SparkSession, path: str) -> list[str]:
    """List the folders that the table's latest version no longer references.

    They may be expired once no reader of an older version is running. In-progress writes are
    excluded.
    """
    path = path.rstrip("/")
    version = _read_latest_version(spark, path)
    active_folders = set(version.partitions.values())
    active_roots = {folder.split("/")[0] for folder in active_folders}
    unreferenced = []
    for write_folder in folders.list_names(spark, path):
        if not write_folder.startswith(WRITE_PREFIX) or write_folder in active_folders:
            continue
        if write_folder in active_roots:
            names = folders.list_names(spark, f"{path}/{write_folder}")
            unreferenced += {
                f"{write_folder}/{name}" for name in names if "=" in name
            } - active_folders
        elif (
            int(write_folder.removeprefix(WRITE_PREFIX).split("-")[0]) <= version.number
        ):
            unreferenced.append(write_folder)
    return [f"{path}/{folder}" for folder in sorted(unreferenced)]


def _read_latest_version(spark: SparkSession, path: str) -> TableVersion:
    if name := folders.find_last_name(spark, f"{path}/{VERSIONS_FOLDER}", ".json"):
        return TableVersion(
            **json.loads(
                folders.read_small_file(spark, f"{path}/{VERSIONS_FOLDER}/{name}")
            )
        )
    if any(
        not n.startswith((WRITE_PREFIX, "_", "."))
        for n in folders.list_names(spark, path)
    ):
        raise ValueError(f"{path} holds other files and is not a table")
    return TableVersion()
