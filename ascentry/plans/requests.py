"""Process a queue of metric refresh requests in order and log the outcome of each."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count_if, create_map, lit, max_by, unix_micros

from ascentry.clock import from_micros
from ascentry.functions.times import instant
from ascentry.operators.lookback import (
    MAX_WINDOWS,
    LookbackWindow,
    build_lookback_windows,
)
from ascentry.plans.refresh import refresh_windows
from ascentry.sources.metric_tables import MetricTables
from ascentry.sources.tables import LogTable

REQUEST_LOG_SCHEMA = (
    "request_id bigint, window_label string, window_start timestamp, window_end timestamp, "
    "refusal string"
)
ROW_COUNT_COLUMNS = {
    "launches_by_cycle": "launch_rows",
    "missingness_by_band": "missingness_rows",
    "band_stats_daily": "stats_rows",
    "station_uptime": "uptime_rows",
}


@dataclass(frozen=True)
class Request:
    """A validated request: its lookback windows, or the reason the whole request was rejected."""

    request_id: int
    now: datetime
    windows: tuple[LookbackWindow, ...] = ()
    refusal: str | None = None

    @classmethod
    def check(cls, row: Row) -> "Request":
        """Validate one queue row using the same rules as the metric job's options."""
        now = from_micros(row.requested_at)
        end = now if row.end_stamp is None else row.end_stamp
        try:
            windows = build_lookback_windows(end, row.window_labels, row.look_back_days)
        except ValueError as error:
            return cls(row.request_id, now, refusal=str(error))
        return cls(row.request_id, now, tuple(windows))

    def log_entries(self) -> list[dict[str, Any]]:
        """Return one log entry per window, or a single entry if the request has no windows."""
        entry = {"request_id": self.request_id, "refusal": self.refusal}
        return [
            {
                **entry,
                "window_label": w.label,
                "window_start": w.start,
                "window_end": w.end,
            }
            for w in self.windows
        ] or [entry]


def process_requests(requests: DataFrame, levels_path: str, metrics_path: str) -> None:
    """Process the requests that are not yet in the request log, in ``request_id`` order.

    Consecutive requests with disjoint window labels are independent, so they are batched into one
    scan of the levels, even if their windows end at different times.
    """
    spark = requests.sparkSession
    request_log = _request_log_table(spark, metrics_path)
    pending_df = (
        requests.join(request_log.read(), "request_id", "left_anti")
        .withColumn("requested_at", unix_micros("requested_at"))
        .orderBy("request_id")
    )
    for batch in _batch_independent_requests(
        map(Request.check, pending_df.toLocalIterator())
    ):
        now_by_window = {
            window: request.now for request in batch for window in request.windows
        }
        map_args = [
            arg
            for w, now in now_by_window.items()
            for arg in (lit(w.label), instant(now))
        ]
        now_col = create_map(*map_args)[col("window_label")]
        refresh_windows(spark, levels_path, metrics_path, list(now_by_window), now_col)
        request_log.append(
            [entry for request in batch for entry in request.log_entries()]
        )


def get_rejected_requests(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Return the ``request_id`` and rejection reason (``refusal``) of each rejected request."""
    log_df = _request_log_table(spark, metrics_path).read()
    return log_df.filter("refusal is not null").select("request_id", "refusal")


def get_window_status(spark: SparkSession, metrics_path: str) -> DataFrame:
    """Return the latest request, time range and per-table row counts for each refreshed label."""
    status_columns = ("request_id", "window_start", "window_end")
    latest_df = (
        _request_log_table(spark, metrics_path)
        .read()
        .filter("window_label is not null")
        .groupBy("window_label")
        .agg(*[max_by(name, "request_id").alias(name) for name in status_columns])
    )
    count_exprs = [
        count_if(col("metric_table") == t).alias(c)
        for t, c in ROW_COUNT_COLUMNS.items()
    ]
    counts_df = (
        MetricTables(spark, metrics_path)
        .read_stacked()
        .groupBy("window_label")
        .agg(*count_exprs)
    )
    return latest_df.join(counts_df, "window_label", "left").fillna(0)


def _request_log_table(spark: SparkSession, metrics_path: str) -> LogTable:
    return LogTable(spark, f"{metrics_path}/request_log", REQUEST_LOG_SCHEMA)


def _batch_independent_requests(requests: Iterable[Request]) -> Iterator[list[Request]]:
    """Yield request batches, splitting when a label repeats or ``MAX_WINDOWS`` would be exceeded."""
    batch, batch_labels = [], set()
    for request in requests:
        labels = {window.label for window in request.windows}
        if labels & batch_labels or len(labels | batch_labels) > MAX_WINDOWS:
            yield batch
            batch, batch_labels = [], set()
        batch.append(request)
        batch_labels |= labels
    if batch:
        yield batch
