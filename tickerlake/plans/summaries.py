"""Job that stores mergeable sketches for approximate distinct counts."""

from pyspark.sql import DataFrame

from tickerlake.operators.sketches import build_link_sketches
from tickerlake.sources.table import Table


def store_link_sketches(news: DataFrame, location: str) -> DataFrame:
    """Overwrite the link sketches per source and week and return the stored table."""
    schema = "source string, week_start date, row_count bigint, sketch binary"
    table = Table(news.sparkSession, location, schema)
    table.overwrite(build_link_sketches(news))
    return table.read()
