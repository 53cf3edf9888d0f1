"""Helpers to build and share a SparkSession. Jobs give the same results on external sessions."""

from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock
from typing import Any
from weakref import WeakKeyDictionary

from pyspark import SparkConf, inheritable_thread_target
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed partitions in joins and partitioned writes.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # A row can hold a megabyte of JSON, and each column in a batch must stay under 2 GB.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    # Recording a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000

_lock = Lock()
_setting_ref_counts: WeakKeyDictionary[SparkSession, Counter[str]] = WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the value passed to spark-submit."""
    conf = SparkConf().setAppName("tickerlake")
    conf.setAll(list({**SETTINGS, **(settings or {})}.items()))
    if master:
        conf.setMaster(master)
    return SparkSession.builder.config(conf=conf).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL ``settings`` that the user has not explicitly configured.

    The settings are visible to other threads, so they must only affect performance. They are
    reference-counted across overlapping contexts and unset when the last one exits.
    """
    with _lock:
        ref_counts = _setting_ref_counts.setdefault(spark, Counter())
        managed_keys = [
            key
            for key in settings
            if ref_counts[key] or spark.conf.get(key, None) is None
        ]
        for key in managed_keys:
            spark.conf.set(key, settings[key])
        ref_counts.update(managed_keys)
    try:
        yield
    finally:
        with _lock:
            ref_counts.subtract(managed_keys)
            for key in managed_keys:
                if not ref_counts[key]:
                    spark.conf.unset(key)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless a size is already configured.

    Spark's default is tens of times larger, and the JVM and Python each hold several copies of a
    batch. The setting is not restored because it is only read when a plan executes.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, str(_BATCH_BYTES))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs. Wait for all, then raise if any failed."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
    return [future.result() for future in futures]
