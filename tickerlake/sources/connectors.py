"""Access to the document store and metrics database through configurable Spark connectors."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tickerlake import schemas
from tickerlake.sources.table import Partitions, Table


@dataclass(frozen=True)
class Connector:
    """A Spark data source name, such as "mongodb", "jdbc" or "parquet", and its options."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)


@dataclass(frozen=True, kw_only=True)
class ExternalTable(Table):
    """A connector-backed table. ``field_names`` maps internal column names to external ones.

    ``location`` is only used to stage rewrites, which prevents data loss if a job is interrupted
    while overwriting the external store.
    """

    connector: Connector
    field_names: Mapping[str, str]

    def exists(self) -> bool:
        return self._load() is not None or bool(self._unpublished())

    def _published_rows(self, partitions: Partitions) -> DataFrame:
        df = self._load()
        return self._no_rows if df is None else df

    def _write(
        self, rows: DataFrame, mode: str, partitions: Partitions = None, **options: str
    ) -> None:
        writer = self._conform(rows).withColumnsRenamed(dict(self.field_names)).write
        options |= self.connector.options
        writer.options(**options).save(None, self.connector.name, mode)

    def _load(self) -> DataFrame | None:
        """Load the external table, or return None if a file-based source does not exist yet."""
        schema = self._no_rows.withColumnsRenamed(dict(self.field_names)).schema
        reader = self.spark.read.format(self.connector.name).options(
            **self.connector.options
        )
        # JDBC sources provide their own schema and reject a user-specified one.
        if self.connector.name != "jdbc":
            reader.schema(schema)
        try:
            return reader.load().select(schema.names).toDF(*self._no_rows.columns)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None


def append_to_database(
    totals_df: DataFrame, connector: str, options: Mapping[str, str]
) -> None:
    """Append a run's two source totals to a metrics table that has no subject column.

    Spark commits per partition, so coalescing to one writes both rows in a single transaction.
    """
    df = totals_df.select(*schemas.METRIC_FIELDS).withColumnsRenamed(
        schemas.METRIC_FIELDS
    )
    df.coalesce(1).write.format(connector).options(**options).mode("append").save()
