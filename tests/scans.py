"""Helper for counting the rows a job scans."""

from pyspark import Accumulator
from pyspark.sql import DataFrame


def with_row_counter(df: DataFrame, counter: Accumulator) -> DataFrame:
    """Wrap ``df`` so that each scan adds the number of rows read to ``counter``."""

    def count_rows(batches):
        for batch in batches:
            counter.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count_rows, df.schema)
