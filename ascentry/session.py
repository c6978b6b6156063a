"""Spark session configuration and tuning. These settings never affect query results."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Recording the Python call site of every expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single ingest and refresh overflow Spark's default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
}
# In local mode tasks run in the driver JVM, where throughput matters more than GC pause times.
LOCAL_SETTINGS = {"spark.driver.extraJavaOptions": "-XX:+UseParallelGC"}
OWNED_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Streaming state retains every counted launch and would eventually outgrow the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
TUNING_SETTINGS = {
    # One station can hold a large share of the rows, so handling join skew is worth a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # At about 8 bytes per level, Spark's default minimum split would hold 500,000 rows.
    "spark.sql.files.openCostInBytes": "512k",
    # The default maximum split would hold 16 million rows, enough for sorts and groupings to spill.
    "spark.sql.files.maxPartitionBytes": "16m",
    # Keeping a writer open for each month partition avoids sorting levels before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Spark's default INT96 timestamps have no statistics, so time filters could not skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

_override_lock = RLock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("ascentry").config(map=STARTUP_SETTINGS)
    local_settings = LOCAL_SETTINGS if master and master.startswith("local") else {}
    builder = builder.config(map={**local_settings, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, OWNED_SESSION_SETTINGS | TUNING_SETTINGS)
    return spark


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str] = TUNING_SETTINGS
) -> None:
    """Apply each setting unless it is already explicitly configured on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes; a negative value means disabled."""
    size = (
        spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
        .strip()
        .lower()
        .removesuffix("b")
    )
    if size[-1].isdigit():
        return int(size)
    return int(size[:-1]) * 1024 ** ("kmgtp".index(size[-1]) + 1)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. A lock serializes overrides across threads."""
    with _override_lock:
        original_settings = {key: spark.conf.get(key) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                spark.conf.set(key, value)
