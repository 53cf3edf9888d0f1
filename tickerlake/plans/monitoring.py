"""Weekly jobs that track the record count of each source."""

import logging
import uuid
from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from tickerlake import schemas
from tickerlake.operators import volumes
from tickerlake.operators.keyed import get_changed_rows, is_update
from tickerlake.sources.connectors import Connector, ExternalTable
from tickerlake.sources.partitioning import Partitioning, month_partitions
from tickerlake.sources.scratch import materialize
from tickerlake.sources.table import Table

log = logging.getLogger(__name__)


class FailedProbeError(RuntimeError):
    """Raised in strict mode when a symbol's latest response is an error."""


@dataclass(frozen=True)
class Measurement:
    """One run's metrics, plus the symbols whose probes failed and the reason for each."""

    run_id: str
    metrics: DataFrame
    failed_probes: DataFrame


def metric_log_table(
    spark: SparkSession, location: str, connector: Connector | None = None
) -> Table:
    """Return the log of all recorded counts and their run IDs, backed by files or a database."""
    schema = f"{schemas.VOLUME_METRICS_SCHEMA}, run_id string"
    field_names = schemas.METRIC_FIELDS
    if connector is None:
        return Table(spark, location, schema)
    return ExternalTable(
        spark, location, schema, connector=connector, field_names=field_names
    )


def failed_probe_table(spark: SparkSession, metrics_location: str) -> Table:
    """Return the table of failed probes from each date's latest run, stored next to the metrics."""
    schema = "reference_date date, symbol string, response_id bigint, status string"
    location = metrics_location.rstrip("/") + "_failed_probes"
    return Table(spark, location, schema, Partitioning.by_value("reference_date"))


def current_metrics_table(spark: SparkSession, location: str) -> Table:
    """Return the table of current counts, keyed by date, source and subject."""
    by_month = Partitioning.by_month("reference_date")
    return Table(
        spark, location, schemas.VOLUME_METRICS_SCHEMA, by_month, volumes.METRIC_KEY
    )


def measure_volumes(
    responses: DataFrame, collection: DataFrame, run_date: date
) -> Measurement:
    """Compute quote and news record counts for a logical run date."""
    probes = materialize(volumes.get_latest_probes(responses))
    failed_probes = probes.filter("failed").select("symbol", "response_id", "status")
    metrics = volumes.compute_quote_volumes(probes, run_date).unionByName(
        volumes.compute_news_volumes(collection, run_date)
    )
    return Measurement(uuid.uuid4().hex, metrics, failed_probes)


def append_volumes(
    responses: DataFrame,
    collection: DataFrame,
    location: str,
    run_date: date,
    strict: bool = False,
    connector: Connector | None = None,
) -> Measurement:
    """Append both sources' counts to the metric log in one write. A rerun appends them again.

    Failed probes are written first. With ``strict``, any failure then raises ``FailedProbeError``.
    """
    run = measure_volumes(responses, collection, run_date)
    _report_failures(run.failed_probes, location, run_date, strict)
    append_metrics(
        metric_log_table(responses.sparkSession, location, connector),
        run.metrics,
        run.run_id,
    )
    return run


def append_metrics(table: Table, metrics: DataFrame, run_id: str) -> None:
    """Append one run's counts to a metric log."""
    table.append(metrics.withColumn("run_id", lit(run_id)).hint("rebalance"))


def upsert_volumes(
    responses: DataFrame,
    collection: DataFrame,
    location: str,
    run_date: date,
    strict: bool = False,
) -> Measurement:
    """Upsert both sources' counts so that a rerun replaces them.

    Only changed metrics are returned, each with its ``action``. A symbol whose probe failed keeps
    any count recorded by an earlier attempt.
    """
    table = current_metrics_table(responses.sparkSession, location)
    run = measure_volumes(responses, collection, run_date)
    _report_failures(run.failed_probes, location, run_date, strict)
    stored = table.read(month_partitions(run_date, run_date))
    changes = materialize(
        get_changed_rows(stored, run.metrics, table.keys, lambda _, new: new)
    )
    table.upsert(changes, is_update())
    return replace(run, metrics=changes)


def _report_failures(
    failed_probes: DataFrame, location: str, run_date: date, strict: bool
) -> None:
    table = failed_probe_table(failed_probes.sparkSession, location)
    partitions = [run_date.isoformat()]
    table.rewrite(
        lambda _: failed_probes.withColumn("reference_date", lit(run_date)), partitions
    )
    count, example = failed_probes.agg(
        F.count("*"), F.min(struct("symbol", "status"))
    ).first()
    if count:
        message = (
            f"{count} quote probes failed, such as {example.symbol} ({example.status}). "
            f"All are listed in {table.location}."
        )
        if strict:
            raise FailedProbeError(message)
        log.warning(message)
