"""File-backed tables with a declared schema, and their read and write operations."""

import json
import random
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, collect_set, concat_ws, lit, some, when

from tickerlake.session import default_settings
from tickerlake.sources import filesystem
from tickerlake.sources.filesystem import join_path
from tickerlake.sources.partitioning import Buckets, Partitioning
from tickerlake.sources.scratch import materialize_with_metrics, scratch_parquet_options

# Partition values as strings, with an optional "/<bucket>" suffix to select a single bucket. The
# list size is bounded by the date range and bucket count. None instead of a list means all data.
Partitions = Sequence[str | None] | None
Transform = Callable[[DataFrame], DataFrame]

# Partitioned writes have per-file overhead, so use all cores even for small data volumes.
PARALLEL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k"}

BUCKET_FACTOR_KEY = "spark.tickerlake.bucketFactor"

_ADAPTIVE_WRITE_KEYS = (
    "spark.sql.adaptive.enabled",
    "spark.sql.optimizer.plannedWrite.enabled",
)
_PARTITION_COUNT_THRESHOLD = 8
_NULL_PARTITION_FOLDER = "__HIVE_DEFAULT_PARTITION__"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_FILE_FORMAT_OPTIONS = {
    "parquet": {},
    "orc": {},
    "json": {
        "mode": "FAILFAST",
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    },
}


@dataclass(frozen=True)
class Table:
    """A table stored as a directory of data files. Concurrent writers are not supported.

    ``overwrite`` and ``append`` support any registered Spark data source format. Methods that
    replace only a subset of rows are intended for plain file formats: Parquet, ORC or JSON.
    """

    spark: SparkSession
    location: str
    schema: str
    partitioning: Partitioning | None = None
    keys: tuple[str, ...] = ()
    format: str = "parquet"
    compression: str | None = None
    # Prevents many small input files from producing just as many small output files.
    always_rebalance: bool = False
    buckets: Buckets | None = None
    # Limits the size of non-splittable files.
    max_rows_per_file: int | None = None

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the given partitions, or all by default. A missing table is read as empty."""
        df = self._published_rows(partitions)
        if manifest := self._unpublished():
            df = df.filter(~self._within(manifest["partitions"])).unionByName(
                self._staged_rows()
            )
        return self._conform(df.filter(self._within(partitions)))

    def read_existing(self) -> DataFrame:
        """Read the whole table as a required input, raising if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(f"There is no table at {self.location}")
        return self.read()

    def exists(self) -> bool:
        """Return whether the table has been written."""
        return filesystem.exists(self.spark, self.location) or bool(self._unpublished())

    def stream(self, **options: object) -> DataFrame:
        """Stream rows from new data files. Rewriting a partition re-emits its rows."""
        reader = self.spark.readStream.schema(self._arrange(self._no_rows).schema)
        options |= {"ignoreMissingFiles": True, **_FILE_FORMAT_OPTIONS[self.format]}
        return reader.load(self.location, self.format, **options).select(
            self._no_rows.columns
        )

    def stored_partitions(self) -> list[str]:
        """List the non-null top-level partition values, including staged partitions."""
        directories = filesystem.list_visible_children(self.spark, self.location)
        values = {directory.partition("=")[2] for directory in directories}
        staged_partitions = (self._unpublished() or {}).get("partitions") or ()
        values |= {
            partition.partition("/")[0] for partition in staged_partitions if partition
        }
        return sorted(values - {"", _NULL_PARTITION_FOLDER})

    def partitions_of(self, rows: DataFrame) -> Partitions:
        """Return the distinct partitions of ``rows``, or None if the table is unpartitioned."""
        if not self._levels:
            return None
        partitions_df = rows.select(
            *(level.value().alias(level.name) for level in self._levels)
        ).distinct()
        partition_key = _concat_partition_values(
            [col(level.name) for level in self._levels]
        )
        return list(
            dict.fromkeys(
                row[0] for row in partitions_df.select(partition_key).collect()
            )
        )

    def partition_list(self, condition: Column | None = None) -> Column:
        """Return ``partitions_of`` as an optionally filtered aggregate, to avoid an extra scan."""
        if not self._levels:
            return lit(None)
        partition = self._partition_of_row()
        return collect_set(
            partition if condition is None else when(condition, partition)
        )

    def overwrite(self, rows: DataFrame) -> None:
        """Overwrite the whole table. ``rows`` must not read from this table."""
        self._finish_stopped_rewrite()
        self._replace_all(rows)

    def computes_before_overwriting(self) -> bool:
        """Return whether ``overwrite`` leaves the table intact if computing its input fails.

        Adaptive execution completes the shuffle of a partitioned write before modifying any files.
        """
        is_adaptive = all(
            self.spark.conf.get(key).lower() == "true" for key in _ADAPTIVE_WRITE_KEYS
        )
        return (
            is_adaptive and bool(self._levels) and self.format in _FILE_FORMAT_OPTIONS
        )

    def overwrite_partitions(self, rows: DataFrame) -> None:
        """Dynamically overwrite the partitions, or individual buckets, present in ``rows``."""
        self._finish_stopped_rewrite()
        self._replace_partitions(rows)

    def clear(self, partitions: Sequence[str | None]) -> None:
        """Truncate the given partitions."""
        self._finish_stopped_rewrite()
        for partition in partitions:
            self._empty_partition(partition)

    def append(self, rows: DataFrame, partitions: Partitions = None) -> None:
        """Append rows in a single Spark write. No rows become visible if the write fails."""
        self._finish_stopped_rewrite()
        # Hadoop commits all task output under an attempt ID, including output left by a killed job.
        attempt_id = str(random.SystemRandom().randrange(1, 2**31))
        self._write(
            rows,
            "append",
            partitions,
            **{"mapreduce.job.application.attempt.id": attempt_id},
        )

    def insert_missing(self, rows: DataFrame) -> None:
        """Deduplicate rows and append those with new keys, without rewriting existing data.

        Rows with the same key must be identical. ``rows`` is evaluated twice.
        """
        rows = self._conform(rows)
        self._finish_stopped_rewrite()
        existing_df = self.read(self.partitions_of(rows))
        self.append(self._join_on_keys(rows.distinct(), existing_df, "left_anti"))

    def rewrite(
        self,
        transform: Transform,
        partitions: Partitions = None,
        all_filled: bool = False,
    ) -> None:
        """Rewrite ``partitions`` using ``transform``, whose output must stay in those partitions.

        File overwrites are not atomic, and the retained rows have no other copy. The result is
        therefore staged next to the table first, with a manifest marking it as unpublished. If the
        job then fails, ``read`` uses the staged rows and the next write publishes them. If all the
        partitions are new, there is no risk of data loss and they are written directly.

        Set ``all_filled`` if the transform leaves at least one row in every partition. This skips
        scanning the result for emptied partitions.
        """
        self._finish_stopped_rewrite()
        if partitions is not None and not partitions:
            return
        transformed_df = transform(self.read(partitions))
        if partitions is not None and not any(map(self._has_partition, partitions)):
            self._replace_partitions(transformed_df, partitions)
            return
        staging_dir = f"rows-{uuid.uuid4().hex}"
        staged_df = self._arrange(transformed_df)
        staged_df.write.options(**scratch_parquet_options(staged_df)).parquet(
            self._staging(staging_dir)
        )
        manifest = {
            "partitions": partitions,
            "rows": staging_dir,
            "all_filled": all_filled,
        }
        self._set_note(json.dumps(manifest))
        self._publish(partitions)
        fs, path = filesystem.resolve_hadoop_path(
            self.spark, self._staging(staging_dir)
        )
        fs.delete(path, True)

    def upsert(
        self,
        rows: DataFrame,
        is_update: Column | None = None,
        touched: Partitions = None,
        rewrite_partitions: Partitions = None,
    ) -> None:
        """Upsert rows, replacing existing rows that have the same keys.

        Only partitions with updates are rewritten; the others are appended to. The optional
        ``is_update`` predicate identifies rows whose key already exists. ``rows`` is evaluated
        several times, so it should be cheap to compute. If the keys do not determine the
        partition, matching them requires a full table scan.

        If already known, pass the partitions of all rows as ``touched`` and those of the rows with
        an existing key as ``rewrite_partitions`` to avoid recomputing them.
        """
        self._finish_stopped_rewrite()
        if not self._levels or any(
            set(level.sources) - set(self.keys) for level in self._levels
        ):
            matched_df = self._join_on_keys(self.read(), rows, "left_semi")
            self._replace_keys(
                rows, self.partitions_of(self._conform(rows).unionByName(matched_df))
            )
            return
        if is_update is not None and rewrite_partitions is None:
            touched = dict(
                rows.groupBy(self._partition_of_row()).agg(some(is_update)).collect()
            )
            rewrite_partitions = [
                partition for partition, has_updates in touched.items() if has_updates
            ]
        if touched is None:
            touched = self.partitions_of(rows)
        if rewrite_partitions is None:
            rewrite_partitions = self.partitions_of(
                self._join_on_keys(self.read(touched), rows, "left_semi")
            )
        needs_rewrite = self._partition_of_row().isin(rewrite_partitions)
        self._replace_keys(
            rows.filter(needs_rewrite), rewrite_partitions, is_update, all_filled=True
        )
        if append_partitions := sorted(set(touched) - set(rewrite_partitions)):
            self.append(rows.filter(~needs_rewrite), append_partitions)

    def upsert_computed(self, rows: DataFrame, is_update: Column) -> DataFrame:
        """Materialize expensive-to-compute rows, upsert them and return the scratch table."""
        rows, touched, rewrite_partitions = materialize_with_metrics(
            rows, self.partition_list(), self.partition_list(is_update)
        )
        self.upsert(rows, is_update, touched, rewrite_partitions)
        return rows

    def upsert_changed(self, rows: DataFrame, touched: Partitions = None) -> None:
        """Upsert only new or changed rows. Useful when many input rows may be unchanged."""
        rows = self._conform(rows)
        existing_df = self.read(
            self.partitions_of(rows) if touched is None else touched
        )
        changed_df, touched = materialize_with_metrics(
            rows.subtract(existing_df), self.partition_list()
        )
        self.upsert(changed_df, touched=touched)

    def delete(self, keys_df: DataFrame) -> None:
        """Delete the rows with the given keys. The keys must determine the partition."""
        self.rewrite(
            lambda df: self._join_on_keys(df, keys_df, "left_anti"),
            self.partitions_of(keys_df),
        )

    def _replace_keys(
        self,
        rows: DataFrame,
        partitions: Partitions,
        is_update: Column | None = None,
        all_filled: bool = False,
    ) -> None:
        updates_df = rows if is_update is None else rows.filter(is_update)

        def merge(existing_df: DataFrame) -> DataFrame:
            return self._join_on_keys(existing_df, updates_df, "left_anti").unionByName(
                self._conform(rows)
            )

        self.rewrite(merge, partitions, all_filled)

    @cached_property
    def _levels(self) -> list[Partitioning]:
        """The partition columns, outermost first."""
        levels = [self.partitioning] if self.partitioning else []
        return levels + (
            [self.buckets.partitioning(self._bucket_count)] if self.buckets else []
        )

    @cached_property
    def _bucket_count(self) -> int:
        stored_count = filesystem.read_text_file(
            self.spark, join_path(self.location, "_buckets")
        )
        return int(
            stored_count
            or self.buckets.count * int(self.spark.conf.get(BUCKET_FACTOR_KEY, "1"))
        )

    def _record_bucket_count(self) -> None:
        metadata_path = join_path(self.location, "_buckets")
        if self.buckets and not filesystem.read_text_file(self.spark, metadata_path):
            filesystem.write_text_file(
                self.spark, metadata_path, str(self._bucket_count)
            )

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(self._no_rows.columns).to(self._no_rows.schema)

    def _arrange(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the table schema and add the partition columns."""
        partition_columns = {level.name: level.value() for level in self._levels}
        return (
            self._conform(rows).withColumns(partition_columns)
            if partition_columns
            else self._conform(rows)
        )

    def _write(
        self, rows: DataFrame, mode: str, partitions: Partitions = None, **options: str
    ) -> None:
        """Write rows, rebalancing to avoid small files and split large partitions across tasks.

        Writes known to target only a few ``partitions`` produce large files without that shuffle.
        """
        options |= _FILE_FORMAT_OPTIONS.get(self.format, {})
        if self.compression:
            options["compression"] = self.compression
        if self.max_rows_per_file:
            options["maxRecordsPerFile"] = str(self.max_rows_per_file)
        rows = self._arrange(rows)
        if not self._levels:
            rows.write.options(**options).save(self.location, self.format, mode)
            return
        partition_columns = [level.name for level in self._levels]
        has_few_partitions = (
            partitions is not None and len(partitions) <= _PARTITION_COUNT_THRESHOLD
        )
        if self.always_rebalance or self.buckets or not has_few_partitions:
            rows = rows.hint("rebalance", *partition_columns)
        with default_settings(self.spark, PARALLEL_WRITE_CONF):
            rows.write.partitionBy(partition_columns).options(**options).save(
                self.location, self.format, mode
            )
        self._record_bucket_count()

    def _replace_all(self, rows: DataFrame) -> None:
        self._write(rows, "overwrite", partitionOverwriteMode="static")

    def _replace_partitions(
        self, rows: DataFrame, partitions: Partitions = None
    ) -> None:
        self._write(rows, "overwrite", partitions, partitionOverwriteMode="dynamic")

    def _publish(self, partitions: Partitions) -> None:
        staged_df = self._staged_rows()
        if partitions is None:
            self._replace_all(staged_df)
        else:
            self._replace_partitions(staged_df, partitions)
            if not self._unpublished().get("all_filled"):
                non_empty_partitions = set(self.partitions_of(staged_df))
                for partition in partitions:
                    if (partition or "") not in non_empty_partitions:
                        self._empty_partition(partition)
        self._set_note("")

    def _empty_partition(self, partition: str | None) -> None:
        """Truncate a partition explicitly, as dynamic overwrite skips those with no input rows."""
        if self._has_partition(partition):
            empty_df = self._no_rows.drop(*(level.name for level in self._levels))
            empty_df.write.save(
                self._partition_folder(partition), self.format, "overwrite"
            )

    def _has_partition(self, partition: str | None) -> bool:
        return filesystem.exists(self.spark, self._partition_folder(partition))

    def _partition_folder(self, partition: str | None) -> str:
        level_values = zip(self._levels, (partition or "").split("/"), strict=False)
        segments = (
            f"{level.name}={value or _NULL_PARTITION_FOLDER}"
            for level, value in level_values
        )
        return join_path(self.location, *segments)

    def _finish_stopped_rewrite(self) -> None:
        if manifest := self._unpublished():
            self._publish(manifest["partitions"])

    def _unpublished(self) -> dict | None:
        manifest_json = filesystem.read_text_file(
            self.spark, self._staging("unpublished.json")
        )
        return json.loads(manifest_json) if manifest_json else None

    def _set_note(self, manifest_json: str) -> None:
        filesystem.write_text_file(
            self.spark, self._staging("unpublished.json"), manifest_json
        )

    def _staging(self, name: str) -> str:
        return join_path(self.location.rstrip("/") + "_staging", name)

    def _staged_rows(self) -> DataFrame:
        schema = self._arrange(self._no_rows).schema
        return self.spark.read.schema(schema).parquet(
            self._staging(self._unpublished()["rows"])
        )

    def _published_rows(self, partitions: Partitions) -> DataFrame:
        """Read published rows, listing files only in the requested partition directories."""
        empty_df = self._arrange(self._no_rows)
        requested_paths = (
            [self.location]
            if partitions is None
            else map(self._partition_folder, partitions)
        )
        existing_paths = filesystem.filter_existing_paths(
            self.spark, self.location, requested_paths
        )
        if not existing_paths:
            return empty_df
        reader = self.spark.read.format(self.format)
        if partitions is not None:
            reader.option("basePath", self.location)
        # Formats with a transaction log store their own schema and reject a user-specified one.
        if self.format in _FILE_FORMAT_OPTIONS:
            reader.schema(empty_df.schema).options(**_FILE_FORMAT_OPTIONS[self.format])
        # By default, Spark launches one task per partition directory just to list its files.
        parallelism = self.spark.sparkContext.defaultParallelism
        with default_settings(self.spark, {_LISTING_PARALLELISM_KEY: str(parallelism)}):
            return reader.load(existing_paths)

    @cached_property
    def _no_rows(self) -> DataFrame:
        return self.spark.createDataFrame([], self.schema).limit(0)

    def _partition_of_row(self) -> Column:
        return _concat_partition_values([level.value() for level in self._levels])

    def _within(self, partitions: Partitions) -> Column:
        """Build a partition filter. Either all or none of ``partitions`` must specify a bucket."""
        if not partitions:
            return lit(partitions is None)
        depth = (partitions[0] or "").count("/") + 1
        partition_key = _concat_partition_values(
            [col(level.name) for level in self._levels[:depth]]
        )
        return partition_key.isin([partition or "" for partition in partitions])

    def _join_on_keys(
        self, rows: DataFrame, other_df: DataFrame, how: str
    ) -> DataFrame:
        join_conditions = [
            col(f"rows.{key}").eqNullSafe(col(f"others.{key}")) for key in self.keys
        ]
        return rows.alias("rows").join(
            other_df.alias("others"), reduce(and_, join_conditions), how
        )


def _concat_partition_values(values: Sequence[Column]) -> Column:
    return concat_ws(
        "/", *(coalesce(value.cast("string"), lit("")) for value in values)
    )
