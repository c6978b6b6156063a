"""Default reporting dates for the queries."""

from datetime import UTC, datetime

# The end of the monitoring windows, the end of the latest ingest run, and the current time.
REPORT_END = datetime(2025, 10, 14, 12, tzinfo=UTC)
LATEST_RUN_END = datetime(2025, 10, 20, 12, tzinfo=UTC)
NOW = datetime(2025, 10, 21, tzinfo=UTC)

# Train/test cutoffs: models are trained on earlier data and evaluated on later data.
DEWPOINT_CUTOFF = datetime(2025, 10, 1, tzinfo=UTC)
FORECAST_START = datetime(2025, 10, 8, tzinfo=UTC)
