"""Streaming deduplication."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame


def first_copies(rows: DataFrame, *keys: str) -> DataFrame:
    """Deduplicate a stream, keeping the first row per key across micro-batches and restarts.

    Spark's streaming deduplication shuffles all rows with the same key to one task. Each task
    therefore deduplicates its own Arrow batches first, to limit skew from heavily duplicated keys.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_duplicate = (
                batch.select(keys).to_pandas(integer_object_nulls=True).duplicated()
            )
            yield batch.filter(~is_duplicate.to_numpy())

    return rows.mapInArrow(deduplicate_batches, rows.schema).dropDuplicates(list(keys))
