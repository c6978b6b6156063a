"""Filter, sort and reshape the metric tables for the monitoring dashboard.

Only the uptime table grows with the number of stations. The others hold a few rows per date, so
window functions over a single window label operate on small partitions.
"""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    dense_rank,
    inline,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from ascentry.functions.bands import BANDS, assign_band
from ascentry.functions.times import format_minute
from ascentry.operators.metrics import band_stats_by_date
from ascentry.sources.sorted_files import add_row_numbers

# Map the display names of measures and statistics to their column name prefixes and suffixes.
MEASURE_PREFIXES = {"temperature": "t", "dewpoint": "td", "wind": "wind"}
STATISTIC_SUFFIXES = {"median": "med", "p95": "p95"}
# Sort keys for displaying each metric table. Bands sort lexicographically, not by height.
DISPLAY_ORDER = {
    "launches_by_cycle": ("cycle",),
    "missingness_by_band": ("date", "band"),
    "band_stats_daily": ("date", "band"),
    "station_uptime": ("days_since_last", "station"),
}


@dataclass(frozen=True)
class ReportFilters:
    """Filters selected by the user on the monitoring dashboard."""

    window: str = "7d"
    bands: Sequence[str] = BANDS
    measure: str = "temperature"
    prefix: str = ""

    def __post_init__(self):
        if self.measure not in MEASURE_PREFIXES:
            raise ValueError(f"choose a measure from {', '.join(MEASURE_PREFIXES)}")
        if not set(self.bands) <= set(BANDS):
            raise ValueError(f"choose bands from {', '.join(BANDS)}")


def filter_window(metric_df: DataFrame, label: str) -> DataFrame:
    """Filter to one lookback window and drop the ``window_label`` column."""
    return metric_df.filter(col("window_label") == label).drop("window_label")


def filter_bands(metric_df: DataFrame, bands: Sequence[str]) -> DataFrame:
    """Filter to the given bands. An empty selection returns no rows."""
    return metric_df.filter(col("band").isin(list(bands)))


def filter_station_prefix(uptime_df: DataFrame, prefix: str) -> DataFrame:
    """Filter to station IDs starting with the literal ``prefix``. An empty prefix matches all."""
    return uptime_df.filter(col("station").startswith(prefix))


def select_measure(stats_df: DataFrame, measure: str) -> DataFrame:
    """Select ``date``, ``band``, and the ``med`` and ``p95`` of one measure."""
    prefix = MEASURE_PREFIXES[measure]
    return stats_df.selectExpr(
        "date", "band", f"{prefix}_med as med", f"{prefix}_p95 as p95"
    )


def available_bands(metric_df: DataFrame) -> DataFrame:
    """Return the distinct bands in one window of a metric table, ordered by first appearance."""
    bands_df = metric_df.groupBy("band").agg(F.min("date").alias("first_date"))
    return bands_df.orderBy("first_date", "band")


def headline_figures(launches_df: DataFrame) -> DataFrame:
    """Return each window's metrics for its ``latest_cycle``, plus a ``cycles_in_window`` count."""
    metric_cols = [
        name for name in launches_df.columns if name not in ("window_label", "cycle")
    ]
    return launches_df.groupBy("window_label").agg(
        F.max("cycle").alias("latest_cycle"),
        *[max_by(name, "cycle").alias(name) for name in metric_cols],
        count("*").alias("cycles_in_window"),
    )


def pivot_presence(presence_df: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Pivot to one row per window and date, with a ``band_<name>`` column per selected band."""
    return _pivot_bands(presence_df, ["window_label", "date"], "pct_present", bands)


def pivot_band_stats(stats_df: DataFrame, bands: Sequence[str] = BANDS) -> DataFrame:
    """Pivot to one row per window, measure, statistic and date, with a column per selected band."""
    series = [
        struct(
            lit(measure).alias("measure"),
            lit(statistic).alias("statistic"),
            col(f"{prefix}_{suffix}").alias("figure"),
        )
        for measure, prefix in MEASURE_PREFIXES.items()
        for statistic, suffix in STATISTIC_SUFFIXES.items()
    ]
    long_df = stats_df.select("window_label", "date", "band", inline(array(*series)))
    return _pivot_bands(
        long_df, ["window_label", "measure", "statistic", "date"], "figure", bands
    )


def chart_series(
    presence_df: DataFrame,
    stats_df: DataFrame,
    measures: Iterable[str],
    bands: Sequence[str] = BANDS,
) -> DataFrame:
    """Return one row per window, ``chart`` and date, where ``chart`` is the source column name."""
    measure_filters = [
        ReportFilters(bands=bands, measure=measure)
        for measure in dict.fromkeys(measures)
    ]
    keys = ["window_label", "date", "band"]
    long_df = presence_df.unpivot(keys, ["pct_present"], "chart", "figure")
    prefixes = [MEASURE_PREFIXES[filters.measure] for filters in measure_filters]
    if stat_cols := [
        f"{p}_{suffix}" for p in prefixes for suffix in STATISTIC_SUFFIXES.values()
    ]:
        long_df = long_df.union(stats_df.unpivot(keys, stat_cols, "chart", "figure"))
    return _pivot_bands(long_df, ["window_label", "chart", "date"], "figure", bands)


def band_series(stats_df: DataFrame, filters: ReportFilters) -> DataFrame:
    """Filter one window's statistics by band and measure, and number the rows in display order."""
    filtered_df = select_measure(filter_bands(stats_df, filters.bands), filters.measure)
    row_no = row_number().over(Window.orderBy(*DISPLAY_ORDER["band_stats_daily"]))
    return filtered_df.withColumn("row_no", row_no)


def band_series_from_levels(levels: DataFrame, filters: ReportFilters) -> DataFrame:
    """Compute ``band_series`` from one window's levels, for only the selected bands and measure."""
    filtered_df = levels.filter(assign_band().isin(list(filters.bands)))
    return band_series(
        band_stats_by_date(filtered_df, [MEASURE_PREFIXES[filters.measure]]), filters
    )


def list_station_uptime(uptime_df: DataFrame, prefix: str = "") -> DataFrame:
    """Filter stations by prefix and number them per window by ascending ``days_since_last``."""
    filtered_df = filter_station_prefix(uptime_df, prefix)
    return add_row_numbers(
        filtered_df, DISPLAY_ORDER["station_uptime"], within=["window_label"]
    )


def build_report_figures(
    tables: Mapping[str, DataFrame], filters: ReportFilters
) -> DataFrame:
    """Return all report values as ``section``, ``item``, ``series``, ``item_no`` and ``figure``."""
    filtered_tables = {
        n: df.filter(col("window_label") == filters.window) for n, df in tables.items()
    }
    launches_df = filtered_tables["launches_by_cycle"]
    headline_df = headline_figures(launches_df).selectExpr(
        "*", "'latest' as item", "1 as item_no"
    )
    cycles_df = _number_items(launches_df, format_minute("cycle"), "cycle")
    date = col("date").cast("string")
    presence_df = _number_items(
        filter_bands(filtered_tables["missingness_by_band"], filters.bands),
        date,
        "date",
    )
    stats_df = _number_items(
        filter_bands(filtered_tables["band_stats_daily"], filters.bands), date, "date"
    )
    uptime_df = list_station_uptime(
        filtered_tables["station_uptime"], filters.prefix
    ).withColumnsRenamed({"station": "item", "row_no": "item_no"})
    band = col("band")
    prefix = MEASURE_PREFIXES[filters.measure]
    reporting_cols = ["stations_reporting", "pct_reporting"]
    sections = [
        _unpivot_figures(
            headline_df,
            [("headline", lit(n), n) for n in (*reporting_cols, "cycles_in_window")],
        ),
        _unpivot_figures(
            cycles_df, [("launches", lit(name), name) for name in reporting_cols]
        ),
        _unpivot_figures(presence_df, [("presence", band, "pct_present")]),
        _unpivot_figures(
            stats_df,
            [(name, band, f"{prefix}_{s}") for name, s in STATISTIC_SUFFIXES.items()],
        ),
        _unpivot_figures(
            uptime_df, [("uptime", lit("days_since_last"), "days_since_last")]
        ),
    ]
    return reduce(DataFrame.unionByName, sections)


def _pivot_bands(
    metric_df: DataFrame, keys: Sequence[str], value_col: str, bands: Sequence[str]
) -> DataFrame:
    band_cols = [
        F.max(when(col("band") == band, col(value_col))).alias(f"band_{band}")
        for band in sorted(set(bands))
    ]
    filtered_df = filter_bands(metric_df, bands)
    return (
        filtered_df.groupBy(*keys).agg(*band_cols)
        if band_cols
        else filtered_df.select(*keys)
    )


def _number_items(metric_df: DataFrame, item: Column, order_by: str) -> DataFrame:
    item_no = dense_rank().over(Window.partitionBy("window_label").orderBy(order_by))
    return metric_df.withColumns({"item": item, "item_no": item_no})


def _unpivot_figures(
    items_df: DataFrame, figure_specs: Sequence[tuple[str, Column, str]]
) -> DataFrame:
    """Unpivot items into one row for each ``(section, series, column)``."""
    structs = [
        struct(
            lit(section).alias("section"),
            series.alias("series"),
            col(column).cast("double").alias("figure"),
        )
        for section, series, column in figure_specs
    ]
    return items_df.select("item", "item_no", inline(array(*structs))).selectExpr(
        "section", "item", "series", "int(item_no) as item_no", "figure"
    )
