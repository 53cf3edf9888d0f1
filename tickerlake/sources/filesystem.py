"""Utilities for Hadoop-compatible file systems."""

from collections.abc import Iterable, Iterator
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def join_path(location: str, *segments: str) -> str:
    """Append path segments to a base location."""
    return "/".join((location.rstrip("/"), *segments))


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.exists(path)


def filter_existing_paths(
    spark: SparkSession, root: str, locations: Iterable[str]
) -> list[str]:
    """Return the ``locations`` that exist. All must be at or under ``root``."""
    filesystem, path = resolve_hadoop_path(spark, root)
    if not filesystem.exists(path):
        return []
    path_class = spark._jvm.org.apache.hadoop.fs.Path
    return [
        location for location in locations if filesystem.exists(path_class(location))
    ]


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` is an existing file."""
    filesystem, path = resolve_hadoop_path(spark, location)
    return filesystem.isFile(path)


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given an encoded URI from ``DataFrame.inputFiles``."""
    filesystem, path = resolve_hadoop_path(spark, unquote(uri))
    return filesystem.getFileStatus(path).getLen()


def list_visible_children(spark: SparkSession, location: str) -> Iterator[str]:
    """Yield the entry names visible to Spark readers, or nothing if the directory is missing."""
    filesystem, path = resolve_hadoop_path(spark, location)
    if filesystem.isDirectory(path):
        entries = filesystem.listStatusIterator(path)
        while entries.hasNext():
            name = entries.next().getPath().getName()
            if not name.startswith(("_", ".")):
                yield name


def list_visible_files(spark: SparkSession, location: str) -> Iterator[str]:
    """Recursively yield visible files at or under ``location``, listing directories lazily."""
    if is_file(spark, location):
        yield location
    for name in list_visible_children(spark, location):
        yield from list_visible_files(spark, join_path(location, name))


def list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file, including zero-byte files that the scan skips."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    uris = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(df._jdf.inputFiles())
    dataset = spark._jsparkSession.createDataset(
        uris, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")


def read_text_file(spark: SparkSession, location: str) -> str:
    """Read a small text file, or return an empty string if it does not exist."""
    filesystem, path = resolve_hadoop_path(spark, location)
    if not filesystem.exists(path):
        return ""
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text_file(spark: SparkSession, location: str, text: str) -> None:
    """Create or overwrite a small text file."""
    filesystem, path = resolve_hadoop_path(spark, location)
    stream = filesystem.create(path, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
