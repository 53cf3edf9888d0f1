"""Working space in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tickerlake.session import default_settings
from tickerlake.sources.filesystem import join_path, resolve_hadoop_path

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Shuffle files are not needed after materialization, so clean them up to free executor disk space.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_temporary_root: ContextVar[str | None] = ContextVar("temporary_root", default=None)


def new_scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return join_path(
        _temporary_root.get() or _get_scratch_root(spark),
        f"{prefix}-{uuid.uuid4().hex}",
    )


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, **options: str
) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, using the ``reader`` session if given.

    Unlike a cache, the table survives executor loss. It also truncates the lineage and gives the
    planner accurate size statistics. ``options`` are passed to the Parquet writer.
    """
    spark = reader or rows.sparkSession
    location = new_scratch_location(spark, "rows")
    with default_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        rows.write.options(**options).parquet(location)
    materialized_df = spark.read.schema(rows.schema).parquet(location)
    _materialized_paths[materialized_df] = location
    return materialized_df


def materialize_counted(
    rows: DataFrame, weight: Column | None = None
) -> tuple[DataFrame, int]:
    """Return ``materialize(rows)`` and the row count or ``weight`` sum observed in the write."""
    observation = Observation()
    total = count("*") if weight is None else F.sum(weight)
    return (
        materialize(rows.observe(observation, total.alias("total"))),
        observation.get["total"] or 0,
    )


def materialize_with_metrics(rows: DataFrame, *metrics: Column) -> tuple[Any, ...]:
    """Return ``materialize(rows)`` followed by small aggregates observed during the write."""
    observation = Observation()
    named_metrics = {f"figure_{i}": metric for i, metric in enumerate(metrics)}
    df = materialize(
        rows.observe(
            observation, *(named_metrics[name].alias(name) for name in named_metrics)
        )
    )
    return df, *(observation.get[name] for name in named_metrics)


def scratch_parquet_options(rows: DataFrame) -> dict[str, str]:
    """Return Parquet options that skip numeric dictionary encoding, which is wasted on temp data."""
    numeric_columns = (
        name for name, dtype in rows.dtypes if dtype in ("double", "bigint")
    )
    return {f"parquet.enable.dictionary#{name}": "false" for name in numeric_columns}


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete the files of tables returned by ``materialize``. They must no longer be in use."""
    for table in tables:
        fs, path = resolve_hadoop_path(
            table.sparkSession, _materialized_paths.pop(table)
        )
        fs.delete(path, True)


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Write scratch tables to a temporary directory that is deleted when the context exits.

    Tables created outside this context are kept, because a returned DataFrame may still read them.
    """
    temp_dir = new_scratch_location(spark, "run")
    token = _temporary_root.set(temp_dir)
    try:
        yield
    finally:
        _temporary_root.reset(token)
        fs, path = resolve_hadoop_path(spark, temp_dir)
        fs.delete(path, True)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(_CHECKPOINT_DIR_KEY, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(
            f"Set {_CHECKPOINT_DIR_KEY} to a folder that all executors share."
        )
    return _get_local_temp_dir().name


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    """Return the temporary directory for local mode, which is kept until the process exits."""
    return tempfile.TemporaryDirectory(prefix="tickerlake-", ignore_cleanup_errors=True)
