"""Build and configure a Spark session with defaults tuned for the jobs."""

import threading
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

CONTEXT_SETTINGS = {"spark.app.name": "orderloom", "spark.ui.enabled": "false"}

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A load runs many short queries. These three settings reduce per-query planning and codegen overhead.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_settings_lock = threading.RLock()


def build_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The defaults affect only performance, not results.

    ``settings`` take precedence over ``spark-submit`` and ``spark-defaults.conf``, which in turn
    take precedence over the defaults.
    """
    conf = SparkConf().setAll(list((CONTEXT_SETTINGS | (settings or {})).items()))
    active_conf = SparkContext.getOrCreate(conf).getConf()
    defaults = {
        key: value
        for key, value in DEFAULT_SETTINGS.items()
        if not active_conf.contains(key)
    }
    return SparkSession.builder.config(map=defaults).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver JVM."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def changed_settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a block. A lock serializes blocks across threads."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in changes}
        try:
            for key, value in changes.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
