"""Starts the streaming jobs with common settings."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tickerlake.session import default_settings
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.scratch import materialize, temporary_scratch
from tickerlake.sources.table import PARALLEL_WRITE_CONF

# A query keeps the settings with which it was started.
_STREAMING_CONF = {
    # No watermark evicts the state, so store it on disk instead of on the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Lets a small batch of highly compressed documents be parsed by several tasks.
    "spark.sql.files.openCostInBytes": "128k",
    **PARALLEL_WRITE_CONF,
}


def start(
    spark: SparkSession, writer: DataStreamWriter, location: str, every: str | None
) -> StreamingQuery:
    """Start a streaming query, or resume it from its checkpoint under ``location``.

    ``every`` is the processing-time trigger interval, such as "5 minutes". If it is ``None``, the
    query uses the ``availableNow`` trigger and stops after processing all available input.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.trigger(**trigger).option(
        "checkpointLocation", join_path(location, "checkpoint")
    )
    with default_settings(spark, _STREAMING_CONF):
        return writer.start()


def start_foreach_batch(
    df: DataFrame,
    write_batch: Callable[[DataFrame], None],
    location: str,
    every: str | None,
) -> StreamingQuery:
    """Like ``start``, but pass each micro-batch's new or updated rows to ``write_batch``.

    An interrupted batch is replayed after a restart, so ``write_batch`` must be idempotent.
    Each batch is materialized as a scratch table in the caller's session, so it is cheap to reread
    and adaptive query execution, which stateful streams disable, can still split skewed partitions.
    """
    spark = df.sparkSession

    def process_batch(batch: DataFrame, _batch_id: int) -> None:
        with temporary_scratch(spark):
            write_batch(materialize(batch, reader=spark))

    return start(
        spark,
        df.writeStream.outputMode("update").foreachBatch(process_batch),
        location,
        every,
    )
