"""Helpers for reading corpus tables and joining annotations back to documents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    lit,
    lpad,
    struct,
    unhex,
    xxhash64,
)

from tickerlake.llm.bloom import USEFUL_MEMBERS, BloomFilter
from tickerlake.operators.lookups import fits_broadcast
from tickerlake.session import limit_arrow_batch_size
from tickerlake.sources.filesystem import file_size, is_file
from tickerlake.sources.inputs import input_location

_MIN_BYTES_PER_TASK = 2 << 20
_ROW_GROUP_BYTES = 128 << 20
_BROADCAST_THRESHOLD_FACTOR = 2
_BLOOM_BITS_PER_KEY = 16


def read_corpus_table(
    spark: SparkSession, input_dir: str, table_name: str
) -> DataFrame:
    """Read a corpus table, repartitioning a single file too small to split to use idle cores."""
    path = input_location(input_dir, table_name)
    df = spark.read.parquet(path)
    size_bytes = file_size(spark, path) if is_file(spark, path) else 0
    num_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _MIN_BYTES_PER_TASK
    )
    if num_partitions < 2 or size_bytes > _ROW_GROUP_BYTES:
        return df
    return df.repartition(num_partitions, df.columns[0]).sortWithinPartitions(
        df.columns[0]
    )


def document_key(documents: DataFrame) -> Column:
    """Build a binary join key from a document's text hash and its ID, if not null."""
    parts = (
        xxhash64(coalesce(documents["text"], lit(""))),
        documents["doc_id"].cast("long"),
    )
    return unhex(concat_ws("", *(lpad(F.hex(part), 16, "0") for part in parts)))


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``key``, ``doc_id`` and ``text``, replacing null text with an empty string."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.select(
        document_key(documents).alias("key"),
        col("doc_id").cast("long"),
        coalesce("text", lit("")).alias("text"),
    )


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its files are small, to avoid a shuffle.

    The threshold is above the library default because the other join side is usually full texts.
    """
    return (
        broadcast(materialized_df)
        if fits_broadcast(materialized_df, _BROADCAST_THRESHOLD_FACTOR)
        else materialized_df
    )


def join_annotations(
    texts: DataFrame, annotations: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join full texts to a materialized annotations table with an inner, left, semi or anti join.

    Small tables are broadcast. For larger ones, a Bloom filter prefilters the texts so that only
    candidates are shuffled; left and anti joins read the remaining texts in a second scan. All
    texts are shuffled only if the table would saturate the filter. Every strategy returns the
    same rows.
    """
    if fits_broadcast(annotations, _BROADCAST_THRESHOLD_FACTOR):
        return texts.join(broadcast(annotations), join_key, how)
    if annotations.count() > USEFUL_MEMBERS:
        return texts.join(annotations, join_key, how)
    key_hash = xxhash64(col(join_key).cast(texts.schema[join_key].dataType))
    bloom_filter = BloomFilter.of(
        annotations.select(key_hash.alias("hash")), "hash", _BLOOM_BITS_PER_KEY
    )
    may_match = bloom_filter.may_hold(key_hash)
    joined = texts.filter(may_match).join(annotations, join_key, how)
    if how in ("inner", "semi"):
        return joined
    return joined.unionByName(texts.filter(~may_match), allowMissingColumns=True)


def anti_join_keys(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the documents whose ``key`` is not in the materialized ``keys_df``."""
    return _join_keys(documents, keys_df, "anti").select("document.*")


def select_one_per_key(documents: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one matching document for each ``key`` in the materialized ``keys_df``."""
    return (
        _join_keys(documents, keys_df, "semi")
        .dropDuplicates(["key"])
        .select("document.*")
    )


def _join_keys(documents: DataFrame, keys_df: DataFrame, how: str) -> DataFrame:
    keyed_documents = documents.select(
        document_key(documents).alias("key"), struct("*").alias("document")
    )
    return join_annotations(keyed_documents, keys_df.select("key"), "key", how)
