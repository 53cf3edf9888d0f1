"""Data quality checks for raw files: content validation, schema drift and superseded snapshots."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    explode,
    inline,
    inline_outer,
    lag,
    lit,
    map_values,
    octet_length,
    sha2,
    struct,
    transform,
    unix_date,
    when,
)

from tickerlake.functions.binding import pushdown_barrier
from tickerlake.functions.identifiers import is_in_symbol_partition
from tickerlake.functions.numbers import (
    NON_PRICE_CHAR_PATTERN,
    NON_VOLUME_CHAR_PATTERN,
    clean_price,
    clean_volume,
)
from tickerlake.functions.payloads import trade_dates
from tickerlake.functions.strict_json import (
    array_elements,
    json_type,
    parse_tagged_object,
    tagged_elements,
    tagged_members,
)
from tickerlake.operators.keyed import get_latest_per_key
from tickerlake.operators.news import parse_news_exports
from tickerlake.operators.quotes import (
    BAR_KEY,
    decode_snapshots,
    extract_raw_bars,
    unpivot_series,
)
from tickerlake.schemas import BAR_KEYS, META_KEY, SERIES_KEY
from tickerlake.sources.scratch import materialize

QUOTE_FEED = "quotes"
NEWS_FEED = "news"
FEED_KEY = ("feed", "path", "ingest_date")

_FILE_COLUMNS = ("path", "ingest_date", "landed_at", "content")


def union_feeds(quote_files: DataFrame, news_files: DataFrame) -> DataFrame:
    """Union the quote and news rows, tagging each with its ``feed``."""
    quotes = quote_files.select(lit(QUOTE_FEED).alias("feed"), "*")
    return quotes.unionByName(news_files.select(lit(NEWS_FEED).alias("feed"), "*"))


def validate_files(quote_files: DataFrame, news_files: DataFrame) -> DataFrame:
    """Return each file with its ``record_count`` and a ``verdict`` on whether it can be loaded."""
    payload = col("payload")
    series = col("payload.series")
    record_count = col("record_count")
    bar_count = coalesce(array_size(array_compact(map_values(series))), lit(0))
    quote_verdict = (
        when(payload.isNull(), "corrupt")
        .when(series.isNull(), "no_series")
        .when(record_count == 0, "empty")
        .when(
            ~is_in_symbol_partition(col("path"), payload["symbol"]), "symbol_mismatch"
        )
        .otherwise("ok")
    )
    quotes = (
        decode_snapshots(quote_files, *_FILE_COLUMNS)
        .withColumn("record_count", when(payload.isNotNull(), bar_count).cast("bigint"))
        .select(*_FILE_COLUMNS, record_count, quote_verdict.alias("verdict"))
    )
    doc_count = array_size(array_elements(col("content"))).cast("bigint")
    news = news_files.select(
        *_FILE_COLUMNS, pushdown_barrier(doc_count).alias("record_count")
    ).withColumn(
        "verdict",
        when(record_count.isNull(), "corrupt")
        .when(record_count == 0, "empty")
        .otherwise("ok"),
    )
    return union_feeds(quotes, news)


def fingerprint_files(files: DataFrame) -> DataFrame:
    """Replace each file's content with its ``byte_count`` and ``content_sha256``."""
    digests = {
        "byte_count": octet_length("content").cast("bigint"),
        "content_sha256": sha2("content", 256),
    }
    return files.withColumns(digests).drop("content")


def compute_date_coverage(quote_files: DataFrame) -> DataFrame:
    """Count files, bars and symbols per raw date key, and add the total number of keys."""
    coverage = materialize(
        unpivot_series(quote_files)
        .groupBy("date_key")
        .agg(
            count("*").alias("file_count"),
            count("bar").alias("bar_count"),
            count_distinct("symbol").alias("symbol_count"),
        )
    )
    return coverage.withColumn("total_keys", coverage.agg(count("*")).scalar())


def audit_number_cleaning(quote_files: DataFrame) -> DataFrame:
    """Count clean, altered, unreadable and missing values per ingest date and field."""

    def classify_field(field: str) -> Column:
        text = col("bar")[BAR_KEYS[field]]
        if field == "volume":
            cleaned = clean_volume(text)
            strip_pattern = NON_VOLUME_CHAR_PATTERN
        else:
            cleaned = clean_price(text)
            strip_pattern = NON_PRICE_CHAR_PATTERN
        outcome = (
            when(text.isNull(), "missing")
            .when(cleaned.isNull(), "unreadable")
            .when(text.rlike(strip_pattern), "altered")
            .otherwise("clean")
        )
        return struct(
            lit(field).alias("field"), outcome.alias("outcome"), text.alias("text")
        )

    values = extract_raw_bars(quote_files, "ingest_date").select(
        "ingest_date", inline(array(*map(classify_field, BAR_KEYS)))
    )
    group_keys = ("ingest_date", "field", "outcome")
    dirty_text = when(col("outcome") != "clean", col("text")).alias("text")
    # min() over strings forces a sort aggregate, so pre-aggregate the many clean values first.
    return (
        values.groupBy(*group_keys, dirty_text)
        .count()
        .groupBy(*group_keys)
        .agg(F.sum("count").alias("value_count"), F.min("text").alias("example"))
    )


def detect_schema_drift(quote_files: DataFrame, news_files: DataFrame) -> DataFrame:
    """List the fields and JSON types at each level of both feeds, with first and last seen dates.

    If an object has duplicate keys, the last value is used.
    """

    def tag_level(level: str, fields: Column) -> Column:
        return struct(lit(level).alias("level"), fields.alias("fields"))

    def select_root(files: DataFrame, root: Column) -> DataFrame:
        return files.select("path", "ingest_date", pushdown_barrier(root).alias("root"))

    root, content = col("root"), col("content")
    bars = coalesce(map_values(parse_tagged_object(root[SERIES_KEY])), array())
    quote_objects = concat(
        array(
            tag_level("payload", root),
            tag_level("meta", parse_tagged_object(root[META_KEY])),
        ),
        transform(bars, lambda bar: tag_level("bar", parse_tagged_object(bar))),
    )
    news_objects = transform(
        root, lambda document: tag_level("document", parse_tagged_object(document))
    )
    quotes = select_root(quote_files, tagged_members(content)).withColumn(
        "objects", quote_objects
    )
    news = select_root(news_files, tagged_elements(content)).withColumn(
        "objects", news_objects
    )
    return (
        quotes.drop("root")
        .unionByName(news.drop("root"))
        .select("path", "ingest_date", inline_outer("objects"))
        .select(
            "path", "ingest_date", "level", explode("fields").alias("field", "value")
        )
        .withColumn("json_type", json_type(col("value")))
        .groupBy("path", "ingest_date", "level", "field", "json_type")
        .count()
        .groupBy("level", "field", "json_type")
        .agg(
            F.sum("count").alias("occurrences"),
            count("*").alias("file_count"),
            F.min("ingest_date").alias("first_day"),
            F.max("ingest_date").alias("last_day"),
        )
    )


def find_superseded_snapshots(quote_files: DataFrame) -> DataFrame:
    """Count each file's trade dates and how many of them no later file supersedes."""
    file_order = ("ingest_date", "path")
    dates = trade_dates(col("payload.series"))
    snapshots = materialize(
        decode_snapshots(quote_files, *file_order).select(
            *file_order,
            "payload.symbol",
            when(col("payload.symbol").isNotNull(), dates).alias("dates"),
        )
    )
    days = snapshots.select(*file_order, "symbol", explode("dates").alias("trade_date"))
    latest_counts = (
        get_latest_per_key(days, BAR_KEY, file_order).groupBy("path").count()
    )
    days_held = coalesce(array_size("dates"), lit(0)).cast("bigint")
    days_owned = coalesce("count", lit(0))
    state = when(days_held == 0, "unusable").when(days_owned == 0, "superseded")
    return snapshots.join(latest_counts, "path", "left").select(
        "path",
        "ingest_date",
        days_held.alias("days_held"),
        days_owned.alias("days_owned"),
        state.otherwise("needed").alias("state"),
    )


def diff_daily_exports(news_files: DataFrame) -> DataFrame:
    """Compare each source's daily export with its previous one.

    To avoid collecting a whole export in one task, a window finds the date each link and id was
    last seen. It was carried over only if that is the date of the source's previous export.
    """
    export_key = ("source", "ingest_date")
    documents = parse_news_exports(news_files, "ingest_date").dropna(
        subset=["source", "link"]
    )
    members = documents.unpivot(export_key, ["link", "news_id"], "kind", "member")
    member_window = Window.partitionBy("source", "kind", "member").orderBy(
        "ingest_date"
    )
    prior_exports_window = (
        Window.partitionBy("source")
        .orderBy(unix_date("ingest_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    counts = (
        members.dropna(subset=["member"])
        .distinct()
        .withColumn("last_seen", lag("ingest_date").over(member_window))
        .groupBy(*export_key, "kind", "last_seen")
        .count()
        .withColumn("previous_date", F.max("ingest_date").over(prior_exports_window))
    )

    def sum_counts_if(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    is_link = col("kind") == "link"
    is_new = col("last_seen").isNull() | (col("last_seen") != col("previous_date"))
    exports = counts.groupBy(*export_key, "previous_date").agg(
        sum_counts_if(is_link).alias("link_count"),
        sum_counts_if(is_link & is_new).alias("added"),
        sum_counts_if(~is_link & is_new).alias("new_ids"),
    )
    previous_link_count = lag("link_count", 1, 0).over(
        Window.partitionBy("source").orderBy("ingest_date")
    )
    return exports.select(
        *export_key,
        "previous_date",
        "link_count",
        "added",
        (previous_link_count - (col("link_count") - col("added"))).alias("removed"),
        (col("previous_date").isNotNull() & (col("new_ids") == 0)).alias("stale"),
    )
