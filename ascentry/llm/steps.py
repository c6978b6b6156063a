"""Checkpoint the steps of a long-running job so that it can resume after an interruption.

::

    <folder>/attempt-3fa1c2d0/part-*.parquet
    <folder>/finished.json

Each attempt writes to a new folder, and ``finished.json`` records the attempt that succeeded.
Partial output from failed attempts is neither read nor cleaned up.
"""

import json
import logging
from collections.abc import Callable
from dataclasses import asdict, dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ascentry.sources import folders
from ascentry.sources.scratch import job_scratch, create_writer

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class StepResult:
    """The input path, Parquet output path and output row count of a completed step."""

    source: str
    output: str
    rows: int


def run_once(
    spark: SparkSession, folder: str, source_path: str, compute: Callable[[], DataFrame]
) -> StepResult:
    """Write the result of ``compute()`` under ``folder``, unless a previous attempt succeeded.

    ``source_path`` is the step's input, which must not change between attempts. Raises
    ``ValueError`` if the folder contains a result for a different path. The step's intermediate
    files are deleted as soon as it ends.
    """
    manifest_path = f"{folder}/finished.json"
    if folders.exists(spark, manifest_path):
        result = StepResult(**json.loads(folders.read_small_file(spark, manifest_path)))
        if result.source != source_path:
            raise ValueError(
                f"{folder} was computed from {result.source}, not from {source_path}"
            )
    else:
        output_path = f"{folder}/attempt-{uuid4().hex[:8]}"
        with job_scratch(spark):
            create_writer(compute()).parquet(output_path)
        result = StepResult(
            source_path, output_path, spark.read.parquet(output_path).count()
        )
        folders.write_small_file(spark, manifest_path, json.dumps(asdict(result)))
    log.info("%d rows in %s", result.rows, result.output)
    return result
