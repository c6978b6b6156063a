"""Command-line interface for the jobs. Run ``python -m ascentry <command>`` or use spark-submit."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ascentry.clock import parse_stamp
from ascentry.functions.bands import BANDS
from ascentry.operators.changes import diff_launches
from ascentry.operators.cleaning import ROLLING_DAYS, IngestRange
from ascentry.operators.lookback import WINDOW_DAYS
from ascentry.operators.reports import MEASURE_PREFIXES, ReportFilters
from ascentry.operators.stations import (
    ACTIVE_PREFIXES,
    ACTIVE_YEAR,
    get_located_stations,
)
from ascentry.plans import (
    archives,
    catch_up,
    daily,
    exports,
    ingest,
    maintenance,
    products,
    refresh,
    requests,
    roster,
)
from ascentry.plans.report import read_report
from ascentry.schemas import RAW_LEVELS_SCHEMA, REFRESH_REQUESTS_SCHEMA
from ascentry.session import build_session
from ascentry.sources.damage import bad_lines
from ascentry.sources.downloads import read_station_files, watch_station_files
from ascentry.sources.inventory import HEADING_LINES, read_inventory
from ascentry.sources.levels import Grain, read_levels
from ascentry.sources.scratch import job_scratch, create_writer
from ascentry.sources.tables import superseded
from ascentry.streaming import loading
from ascentry.streaming.feeds import Schedule, watch_raw_levels

Options = argparse.Namespace

CLI_OPTIONS = {
    "inventory": dict(required=True, help="fixed-width station inventory"),
    "roster": dict(required=True, help="text with one station id per line"),
    "pulls": dict(required=True, help="Parquet files of raw levels"),
    "files": dict(required=True, help="folder of fixed-width station files"),
    "queue": dict(required=True, help="Parquet files of refresh requests"),
    "source": dict(required=True, help="Parquet files of levels"),
    "table": dict(required=True, help="level table"),
    "metrics": dict(required=True, help="folder of the metric tables"),
    "rejects": dict(required=True, help="table for the input that is set aside"),
    "log": dict(required=True, help="table with one row per finished run"),
    "home": dict(
        required=True, help="folder for the roster, levels, rejects and metrics"
    ),
    "progress": dict(
        required=True, help="folder in which the stream saves its progress"
    ),
    "output": dict(required=True, help="new folder for the result"),
    "end": dict(
        type=parse_stamp, metavar="yyyyMMddHH", help="end of the period, in UTC"
    ),
    "days": dict(
        type=int, help=f"days to look back (an ingest's default is {ROLLING_DAYS})"
    ),
    "all-hours": dict(
        action="store_true", help="keep launches outside 00 and 12 UTC too"
    ),
    "salvage": dict(
        action="store_true", help="let a bad line reject its launch, not its station"
    ),
    "only-changes": dict(
        action="store_true", help="leave alone what is stored already"
    ),
    "verify": dict(
        action="store_true", help="read the levels back before publishing them"
    ),
    "rollups": dict(
        help="folder of daily roll-ups, which spare a scan of the unchanged days"
    ),
    "labels": dict(
        nargs="*", choices=list(WINDOW_DAYS), help="windows to refresh (default all)"
    ),
    "prefixes": dict(
        nargs="+", default=ACTIVE_PREFIXES, help="beginnings of the ids to keep"
    ),
    "year": dict(type=int, default=ACTIVE_YEAR, help="last year of an active station"),
    "skip-lines": dict(
        type=int, default=HEADING_LINES, help="heading lines of the inventory"
    ),
    "grain": dict(
        type=Grain, choices=list(Grain), help="partition length of a new level table"
    ),
    "max-runs": dict(type=int, help="stop after this many runs"),
    "interval": dict(
        help="such as '10 minutes'; without it, handle what is there and stop"
    ),
    "window": dict(default=ReportFilters.window, help="window label"),
    "bands": dict(nargs="*", choices=BANDS, default=list(BANDS), help="bands to show"),
    "measure": dict(choices=list(MEASURE_PREFIXES), default=ReportFilters.measure),
    "windows": dict(nargs="*", help="window labels (default all that are stored)"),
    "measures": dict(
        nargs="*", choices=list(MEASURE_PREFIXES), default=list(MEASURE_PREFIXES)
    ),
    "format": dict(choices=list(exports.FORMATS), default="csv"),
    "pressure": dict(type=float, default=500.0, help="pressure level to map, in hPa"),
    "release": dict(
        required=True, help="folder for the released levels, quarantine and metrics"
    ),
    "maps": dict(required=True, help="table of gridded maps"),
    "archives": dict(
        required=True, help="folder for the editions of zipped station files"
    ),
    "thinned": dict(required=True, help="table of significant levels"),
    "series": dict(required=True, help="table of unbroken temperature series"),
    "scores": dict(required=True, help="table for the errors of the estimates"),
    "prefix": dict(default="", help="show only stations whose id starts so"),
}
RANGE_OPTIONS = "end days all-hours"
INGEST_OPTIONS = f"roster table grain rejects only-changes {RANGE_OPTIONS}"


def _build_roster(spark: SparkSession, o: Options) -> None:
    """Build the roster of active stations from the inventory."""
    roster.build_roster(spark, o.inventory, o.roster, o.prefixes, o.year, o.skip_lines)


def _import_levels(spark: SparkSession, o: Options) -> None:
    """Overwrite a level table with existing Parquet levels; the default --grain depends on size."""
    maintenance.import_levels(spark, o.source, o.table, o.grain, o.verify)


def _compare_levels(spark: SparkSession, o: Options) -> None:
    """Diff a level table against a source or another table and write differing launches as CSV."""
    diff_df = diff_launches(read_levels(spark, o.source), read_levels(spark, o.table))
    create_writer(diff_df).option("timeZone", "UTC").csv(o.output, header=True)


def _ingest_pulls(spark: SparkSession, o: Options) -> None:
    """Upsert the roster stations' pulls. Without --end, each pull uses its run's end time."""
    raw_df = _read_pulls(spark, o)
    paths = (o.roster, o.table, o.rejects)
    _print_report(
        ingest.ingest_pulls(
            raw_df, *paths, _build_ingest_range(o), o.grain, o.only_changes
        )
    )


def _ingest_files(spark: SparkSession, o: Options) -> None:
    """Upsert the roster stations' files. Without --end, the period ends now."""
    paths = (o.files, o.roster, o.table, o.rejects)
    ingest_range = _build_ingest_range(o, datetime.now(UTC))
    kwargs = {"grain": o.grain, "salvage": o.salvage, "only_changes": o.only_changes}
    _print_report(ingest.ingest_station_files(spark, *paths, ingest_range, **kwargs))


def _export_bad_lines(spark: SparkSession, o: Options) -> None:
    """Write each malformed line in the station files, with its error reason, as CSV."""
    create_writer(bad_lines(read_station_files(spark, o.files))).csv(
        o.output, header=True
    )


def _apply_pending_runs(spark: SparkSession, o: Options) -> None:
    """Apply the runs not yet recorded in the run log, one at a time and in order."""
    raw_df = _read_pulls(spark, o)
    paths = (o.roster, o.table, o.log)
    remaining = catch_up.catch_up(
        raw_df, *paths, _build_ingest_range(o), o.max_runs, o.grain, o.only_changes
    )
    print(f"{remaining} run(s) left")


def _watch_pulls(spark: SparkSession, o: Options) -> None:
    """Run a streaming query that upserts pulls as their files arrive."""
    raw_df = watch_raw_levels(spark, o.pulls)
    schedule = Schedule(o.progress, o.interval)
    query = loading.ingest_levels(
        raw_df, o.roster, o.table, o.rejects, schedule, _build_ingest_range(o), o.grain
    )
    query.awaitTermination()


def _watch_files(spark: SparkSession, o: Options) -> None:
    """Run a streaming query that upserts station files as they arrive."""
    files_df = watch_station_files(spark, o.files)
    schedule = Schedule(o.progress, o.interval)
    loading.ingest_station_files(
        files_df, o.table, o.rejects, schedule, o.grain
    ).awaitTermination()


def _refresh_metrics(spark: SparkSession, o: Options) -> None:
    """Refresh the metric tables. --days adds a custom window; without --end, windows end now."""
    window_args = o.end, o.labels, o.days
    windows = refresh.refresh_metrics(
        spark, o.table, o.metrics, *window_args, rollups_path=o.rollups
    )
    print("refreshed:", *(window.label for window in windows))


def _process_refresh_requests(spark: SparkSession, o: Options) -> None:
    """Process the pending refresh requests."""
    queue_df = spark.read.schema(REFRESH_REQUESTS_SCHEMA).parquet(o.queue)
    requests.process_requests(queue_df, o.table, o.metrics)
    print(
        f"{requests.get_rejected_requests(spark, o.metrics).count()} request(s) refused so far"
    )


def _export_report(spark: SparkSession, o: Options) -> None:
    """Export the monitoring report as CSV."""
    report_df = read_report(
        spark, o.metrics, ReportFilters(o.window, o.bands, o.measure, o.prefix)
    )
    create_writer(report_df.orderBy("section", "item_no", "series")).csv(
        o.output, header=True
    )


def _export_metrics(spark: SparkSession, o: Options) -> None:
    """Export each window of each metric table in display order."""
    exports.export_tables(spark, o.metrics, o.output, o.windows, o.format)


def _export_charts(spark: SparkSession, o: Options) -> None:
    """Export the chart series sorted by date, with one column per band."""
    exports.export_charts(
        spark, o.metrics, o.output, o.windows, o.measures, o.bands, o.format
    )


def _publish_release(spark: SparkSession, o: Options) -> None:
    """Publish the levels that pass all quality checks with their metrics; quarantine the rest."""
    levels_df = read_levels(spark, o.table)
    release_paths = daily.TablePaths(o.release)
    checked_df = products.publish_release(
        levels_df, release_paths, o.end, grain=o.grain or Grain.DAY
    )
    for verdict, row_count in sorted(checked_df.groupBy("verdict").count().collect()):
        print(f"{row_count} {verdict}")


def _build_maps(spark: SparkSession, o: Options) -> None:
    """Publish gridded height and temperature maps for every cycle."""
    stations_df = get_located_stations(read_inventory(spark, o.inventory, o.skip_lines))
    products.publish_maps(read_levels(spark, o.table), stations_df, o.maps, o.pressure)


def _thin_profiles(spark: SparkSession, o: Options) -> None:
    """Publish the significant levels needed to reconstruct each profile."""
    products.publish_significant_levels(read_levels(spark, o.table), o.thinned)


def _fill_gaps(spark: SparkSession, o: Options) -> None:
    """Publish each station's twice-daily temperature series, imputing missed cycles."""
    products.publish_filled_series(read_levels(spark, o.table), o.series, o.scores)


def _run_daily(spark: SparkSession, o: Options) -> None:
    """Build the roster, ingest and refresh. Pass the same --end to resume an interrupted run."""
    raw_df = _read_pulls(spark, o)
    end = o.end or datetime.now(UTC)
    paths = daily.TablePaths(o.home)
    kwargs = {"active_year": o.year, "grain": o.grain, "only_changes": o.only_changes}
    stages = daily.run_daily_update(raw_df, o.inventory, paths, end, **kwargs)
    print("stages run:", *stages)


def _compact_table(spark: SparkSession, o: Options) -> None:
    """Compact a level table, deduplicating it to one row per key."""
    maintenance.compact_levels(spark, o.table)


def _export_levels(spark: SparkSession, o: Options) -> None:
    """Export all levels as Parquet files that are globally sorted when read in file name order."""
    maintenance.export_sorted(read_levels(spark, o.table), o.output)


def _export_files(spark: SparkSession, o: Options) -> None:
    """Publish all levels as zipped fixed-width station files and print the output folder."""
    report = archives.publish_archives(
        read_levels(spark, o.table), o.archives, o.rejects
    )
    level_count = report.levels.count()
    reject_count = report.rejects.count()
    print(f"{level_count} level(s) in {report.folder}, {reject_count} set aside")


def _list_superseded_folders(spark: SparkSession, o: Options) -> None:
    """List the folders that a table's latest version no longer references."""
    for folder in superseded(spark, o.table):
        print(folder)


COMMANDS: dict[str, tuple[Callable[[SparkSession, Options], None], str]] = {
    "roster": (_build_roster, "inventory roster prefixes year skip-lines"),
    "import": (_import_levels, "source table grain verify"),
    "compare": (_compare_levels, "source table output"),
    "ingest": (_ingest_pulls, f"pulls {INGEST_OPTIONS}"),
    "ingest-files": (_ingest_files, f"files salvage {INGEST_OPTIONS}"),
    "bad-lines": (_export_bad_lines, "files output"),
    "catch-up": (
        _apply_pending_runs,
        f"pulls roster table grain log max-runs only-changes {RANGE_OPTIONS}",
    ),
    "watch-pulls": (
        _watch_pulls,
        f"pulls roster table grain rejects progress interval {RANGE_OPTIONS}",
    ),
    "watch-files": (_watch_files, "files table grain rejects progress interval"),
    "refresh": (_refresh_metrics, "table metrics end labels days rollups"),
    "requests": (_process_refresh_requests, "queue table metrics"),
    "report": (_export_report, "metrics output window bands measure prefix"),
    "charts": (_export_charts, "metrics output windows measures bands format"),
    "export-metrics": (_export_metrics, "metrics output windows format"),
    "release": (_publish_release, "table release end grain"),
    "maps": (_build_maps, "table inventory skip-lines maps pressure"),
    "thin": (_thin_profiles, "table thinned"),
    "fill-gaps": (_fill_gaps, "table series scores"),
    "daily": (_run_daily, "inventory pulls home end year grain only-changes"),
    "compact": (_compact_table, "table"),
    "export": (_export_levels, "table output"),
    "export-files": (_export_files, "table archives rejects"),
    "superseded": (_list_superseded_folders, "table"),
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, with one subcommand per job."""
    parser = argparse.ArgumentParser(
        prog="ascentry", description="Jobs on weather-balloon data."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (job, options) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for option in options.split():
            subparser.add_argument(f"--{option}", **CLI_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    parser = build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("ascentry").setLevel(logging.INFO)
    spark = build_session()
    try:
        with job_scratch(spark):
            options.job(spark, options)
    except ValueError as error:
        parser.error(str(error))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.error(error.getMessage())


def _read_pulls(spark: SparkSession, o: Options) -> DataFrame:
    return spark.read.schema(RAW_LEVELS_SCHEMA).parquet(o.pulls)


def _build_ingest_range(o: Options, default_end: datetime | None = None) -> IngestRange:
    days = ROLLING_DAYS if o.days is None else o.days
    return IngestRange(o.end or default_end, days, o.all_hours)


def _print_report(report: ingest.IngestReport) -> None:
    print(
        f"{report.rows_ingested} level(s) ingested, {report.rejects.count()} input(s) rejected"
    )
