"""Explicit Spark DDL schemas. Avoiding inference keeps plan size independent of the data."""

# Keys of the quote API's JSON payload.
META_KEY = "Meta Data"
SYMBOL_KEY = "2. Symbol"
SERIES_KEY = "Time Series (Daily)"
ERROR_KEY = "Error Message"
BAR_KEYS = {
    "open": "1. open",
    "high": "2. high",
    "low": "3. low",
    "close": "4. close",
    "volume": "5. volume",
}

# Mappings from internal column names to document store and metrics database field names.
DOCUMENT_FIELDS = {
    "news_id": "_id",
    "title": "titulo",
    "link": "link",
    "category": "categoria",
    "source": "fonte",
    "collected_at": "data_coleta",
}
METRIC_FIELDS = {
    "reference_date": "data_referencia",
    "source": "fonte",
    "record_count": "volumetria_registros",
}

PRICE_COLUMNS = ("open", "high", "low", "close")
VALUE_COLUMNS = (*PRICE_COLUMNS, "volume")

# Wire formats. Trading days are map keys, and all bar values are read as strings.
RAW_META_SCHEMA = f"struct<`{SYMBOL_KEY}`: string>"
RAW_BAR_SCHEMA = (
    "struct<" + ", ".join(f"`{key}`: string" for key in BAR_KEYS.values()) + ">"
)
QUOTE_PAYLOAD_SCHEMA = f"struct<`{META_KEY}`: {RAW_META_SCHEMA}, `{SERIES_KEY}`: map<string, {RAW_BAR_SCHEMA}>>"
NEWS_DOCUMENT_SCHEMA = (
    "_id struct<`$oid`: string>, titulo string, link string, categoria string, fonte string, "
    "data_coleta struct<`$date`: string>"
)
STORED_DOCUMENT_SCHEMA = "_id string, titulo string, link string, categoria string, fonte string, data_coleta timestamp"

# Raw responses captured by the fetchers. A null http_status means no response was received.
QUOTE_RESPONSES_SCHEMA = (
    "response_id bigint, symbol string, ingest_date date, fetched_at timestamp, "
    "http_status int, body string"
)
LISTING_PAGES_SCHEMA = "page_id bigint, source string, url string, fetched_at timestamp, http_status int, html string"

# Bronze: one row per raw JSON file.
RAW_FILES_SCHEMA = "path string, ingest_date date, landed_at timestamp, content string"

# Silver.
BAR_SCHEMA = (
    "symbol string, trade_date date, "
    "open double, high double, low double, close double, volume bigint"
)
QUOTE_HISTORY_SCHEMA = f"bar_id bigint, {BAR_SCHEMA}, ingest_date date"
NEWS_SCHEMA = (
    "news_id string, title string, link string, category string, source string, "
    "collected_at timestamp"
)

# Gold.
WEEKLY_QUOTES_SCHEMA = (
    "symbol string, year int, week int, avg_close double, total_volume bigint"
)
DAILY_NEWS_SCHEMA = "partition_day string, category string, news_count bigint"
SYMBOL_STATS_SCHEMA = (
    "symbol string, day_count bigint, revised_days bigint, trade_date date, close double, "
    "daily_return double, sma_50 double, volatility_20 double, rsi_14 double, max_drawdown double"
)

VOLUME_METRICS_SCHEMA = (
    "reference_date date, source string, subject string, record_count bigint"
)
WATCHLIST_SCHEMA = "symbol string, company string, sector string, industry string"
TONE_LABELS_SCHEMA = (
    "label_id bigint, title string, symbol string, tone int, labelled_at timestamp"
)
