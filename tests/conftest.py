"""Shared fixtures: a Spark session and sample tables extended with edge-case rows."""

from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.compare import assert_same_rows, to_records, get_sample_dir
from tests.odd_rows import EDGE_CASE_ROWS
from tickerlake.queries.catalog import Query
from tickerlake.session import build_session
from tickerlake.sources.inputs import INPUT_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Tests run thousands of tiny jobs: cache generated code and spawn Hadoop's chmod cheaply.
            "spark.sql.codegen.cache.maxEntries": "5000",
            "spark.driver.extraJavaOptions": "-Djdk.lang.Process.launchMechanism=vfork",
            # Use a zone with a large UTC offset and DST to catch timezone-dependent results.
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture
def small_partitions(spark):
    """Disable AQE coalescing so small shuffles span multiple partitions, as they would at scale."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def small_inputs(tmp_path_factory):
    return _write_edge_case_dataset("sf0.001", tmp_path_factory.mktemp("small-inputs"))


@pytest.fixture(scope="session")
def inputs(tmp_path_factory):
    return _write_edge_case_dataset("sf0.01", tmp_path_factory.mktemp("inputs"))


@pytest.fixture(scope="session")
def sql():
    """Provide a helper that runs DuckDB SQL on the input tables and returns an Arrow table."""

    def run_sql(input_dir: str, statement: str) -> pa.Table:
        with duckdb.connect() as connection:
            for name in INPUT_SCHEMAS:
                connection.execute(
                    f"CREATE VIEW {name} AS FROM '{input_dir}/{name}.parquet'"
                )
            return connection.sql(statement).to_arrow_table()

    return run_sql


@pytest.fixture
def expect(spark, tmp_path):
    """Provide a helper that runs a query on input rows and checks it against hand-computed tuples.

    Dates and times use ISO format with zero seconds omitted; doubles are compared with a tolerance.
    """

    def normalize_value(value: object) -> object:
        if isinstance(value, datetime):
            return f"{value.astimezone(UTC):%Y-%m-%dT%H:%M:%S}".removesuffix(":00")
        return value.isoformat() if isinstance(value, date) else value

    def assert_query_result(
        query: Query, expected: list[tuple], where: str = "true", **tables: list[dict]
    ):
        for name, rows in tables.items():
            schema = to_arrow_schema(StructType.fromDDL(INPUT_SCHEMAS[name]))
            pq.write_table(
                pa.Table.from_pylist(rows, schema), tmp_path / f"{name}.parquet"
            )
        result_df = query(spark, str(tmp_path)).where(where)
        assert_same_rows(
            [
                {name: normalize_value(value) for name, value in row.items()}
                for row in to_records(result_df)
            ],
            [dict(zip(result_df.columns, row, strict=True)) for row in expected],
        )

    return assert_query_result


def _write_edge_case_dataset(scale: str, output_dir: Path) -> str:
    sample_dir = Path(get_sample_dir(scale))
    for name in INPUT_SCHEMAS:
        sample = pq.read_table(sample_dir / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(EDGE_CASE_ROWS[name], sample.schema)
        pq.write_table(
            pa.concat_tables([sample, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
