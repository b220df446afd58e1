"""SparkSession creation and configuration helpers."""

from __future__ import annotations

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_COMMON_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # The jobs share most of their generated code, which overflows the default codegen cache of 100 classes.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # Rendering query plans and capturing call sites adds noticeable overhead to short jobs.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Batch jobs benefit more from GC throughput than from short pauses.
_THROUGHPUT_JVM_OPTIONS = (
    "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:InitialRAMPercentage=12"
    " -XX:MetaspaceSize=400m -XX:ReservedCodeCacheSize=512m"
)

_DEFAULT_CONF_LOCK = threading.RLock()


def get_session(
    local_cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session, in local mode if ``local_cores`` is set and otherwise on the configured master."""
    conf = dict(_COMMON_CONF)
    if local_cores:
        conf |= {
            "spark.master": f"local[{local_cores}]",
            "spark.sql.shuffle.partitions": str(local_cores),
            "spark.sql.files.openCostInBytes": "512k",
            "spark.ui.showConsoleProgress": "false",
            "spark.buffer.pageSize": "4m",
            "spark.driver.extraJavaOptions": _THROUGHPUT_JVM_OPTIONS,
        }
    conf |= settings or {}
    return SparkSession.builder.appName("docktally").config(map=conf).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def set_if_unset(spark: SparkSession, key: str, value: str) -> None:
    """Set a session config value unless it is already set."""
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)


@contextmanager
def temporarily(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session config values within a ``with`` block and restore them on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def by_default(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply defaults for unset session config keys within a short ``with`` block.

    The block holds a lock so that no thread mistakes another's temporary default for a user-set value.
    """
    with _DEFAULT_CONF_LOCK:
        defaults = {
            key: value
            for key, value in settings.items()
            if spark.conf.get(key, None) is None
        }
        with temporarily(spark, defaults):
            yield
