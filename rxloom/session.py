"""Spark session creation and tuning."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# These settings affect performance on large or skewed data, but never the results.
RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Several streams never evict keys, so store their state on disk rather than on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression slows plan building severalfold.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # No job adds jars to a session. A single class loader and a codegen cache large enough for a
    # full load let streams and repeated steps reuse compiled code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.ui.enabled": "false",
}

# Compressed rows expand about 10x in a sort or aggregation, so this uses about 400 MB per task.
MAX_TASK_BYTES = 40 * 2**20

_ADVISORY_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_SKEW_THRESHOLD_SETTING = "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``.

    Omit ``master`` under ``spark-submit``, which supplies it.
    """
    builder = SparkSession.builder.appName("rxloom")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def bounded_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap partition sizes so that wide rows can be sorted in memory.

    By default, Spark splits only join partitions that are several times the median size, so tasks
    grow with the input until they spill. In this context it splits every join partition above
    :data:`MAX_TASK_BYTES`. Lower limits already set on the session are preserved.
    """

    def get_capped_bytes(setting: str, limit: int) -> int:
        number, unit = re.match(
            r"\s*(\d+)([kmgtp]?)", spark.conf.get(setting).lower()
        ).groups()
        return min(int(number) * 1024 ** "bkmgtp".index(unit or "b"), limit)

    task_bytes = get_capped_bytes(_ADVISORY_SIZE_SETTING, MAX_TASK_BYTES)
    settings = {
        _ADVISORY_SIZE_SETTING: task_bytes,
        _SKEW_THRESHOLD_SETTING: get_capped_bytes(_SKEW_THRESHOLD_SETTING, task_bytes),
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 0,
        # Skew handling can't split a single map task's output for a hot key, so cap scans too.
        _MAX_PARTITION_BYTES_SETTING: get_capped_bytes(
            _MAX_PARTITION_BYTES_SETTING, MAX_TASK_BYTES
        ),
    }
    with using_settings(spark, {name: str(value) for name, value in settings.items()}):
        yield
