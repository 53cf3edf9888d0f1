"""DuckDB common table expressions (CTEs) shared by multiple queries."""

SERIES_PATH = """'$."Time Series (Daily)"'"""
SYMBOL_PATH = """'$."Meta Data"."2. Symbol"'"""

CLASSIFIED_CTE = f"""
answers AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM quote_responses
),
classified AS (
    SELECT response_id, symbol, ingest_date, fetched_at, body,
        CASE
            WHEN http_status IS NULL OR http_status >= 400 THEN 'http_error'
            WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
            WHEN json_exists(doc, '$."Error Message"') THEN 'api_error'
            WHEN len(json_keys(doc)) = 0 THEN 'empty'
            WHEN NOT json_exists(doc, {SERIES_PATH}) THEN 'no_series'
            ELSE 'ok'
        END AS status,
        status IN ('ok', 'no_series') AS admitted,
        CASE WHEN admitted OR status = 'empty'
            THEN coalesce(len(json_keys(doc, {SERIES_PATH})), 0)::INT END AS series_days
    FROM answers
)"""

LANDED = f"""
{CLASSIFIED_CTE},
landed AS (
    SELECT *,
        'stock_data/symbol=' || symbol || '/' || symbol || '_' || ingest_date || '.json' AS path
    FROM classified
    WHERE admitted
    QUALIFY row_number() OVER (
        PARTITION BY symbol, ingest_date ORDER BY fetched_at DESC, response_id DESC) = 1
)"""

CURRENT_BARS_CTE = """
current_bars AS (
    SELECT * FROM quote_history
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY ingest_date DESC, bar_id DESC) = 1
)"""

PRICED_BARS_CTE = f"""
{CURRENT_BARS_CTE},
priced_bars AS (
    SELECT *, close / lag(close) OVER (PARTITION BY symbol ORDER BY trade_date) - 1 AS daily_return
    FROM current_bars
    WHERE isfinite(close) AND close > 0
)"""

ARTICLES_CTE = """
articles AS (
    SELECT *, (collected_at AT TIME ZONE 'UTC')::DATE AS news_day FROM news_history
    WHERE link IS NOT NULL AND collected_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY link ORDER BY collected_at, news_id) = 1
)"""

TERMS_EXPR = r"regexp_extract_all(lower(nfc_normalize(title)), '\p{L}{3,}')"


def build_mentions_cte(source_table: str) -> str:
    """Build the ``mentions`` CTE: one row per source row and watchlist symbol in its title."""
    return f"""
mentions AS (
    SELECT * FROM (
        SELECT *,
            unnest(list_distinct(regexp_extract_all(title, '[A-Za-z0-9]+'))) || '.SA' AS symbol
        FROM {source_table}
    ) WHERE symbol IN (SELECT symbol FROM watchlist)
)"""


def build_bars_cte(source_table: str) -> str:
    """Build ``payloads``, ``series_entries`` and typed ``bars`` CTEs over a quote file table."""
    return rf"""
payloads AS (
    SELECT * EXCLUDE (content), CASE WHEN json_valid(content) THEN content::JSON END AS doc
    FROM {source_table}
),
series_entries AS (
    SELECT * EXCLUDE (doc), doc ->> {SYMBOL_PATH} AS symbol,
        unnest(json_keys(doc, {SERIES_PATH})) AS date_key,
        unnest(json_extract(doc, '$."Time Series (Daily)".*')) AS bar
    FROM payloads
),
bars AS (
    SELECT * EXCLUDE (bar),
        try_cast(regexp_extract(date_key, '^(\d{{4}}-\d\d-\d\d)([ T]|$)', 1) AS DATE) AS trade_date,
        try_cast(regexp_replace(bar ->> '$."1. open"', '[^0-9.]', '', 'g') AS DOUBLE) AS open,
        try_cast(regexp_replace(bar ->> '$."2. high"', '[^0-9.]', '', 'g') AS DOUBLE) AS high,
        try_cast(regexp_replace(bar ->> '$."3. low"', '[^0-9.]', '', 'g') AS DOUBLE) AS low,
        try_cast(regexp_replace(bar ->> '$."4. close"', '[^0-9.]', '', 'g') AS DOUBLE) AS close,
        try_cast(regexp_replace(bar ->> '$."5. volume"', '[^0-9]', '', 'g') AS BIGINT) AS volume
    FROM series_entries
    WHERE json_type(bar) <> 'NULL'
)"""


DOCUMENTS_CTE = """
exports AS (
    SELECT * EXCLUDE (content), CASE WHEN json_valid(content) THEN content::JSON END AS doc
    FROM news_files
),
elements AS (SELECT path, ingest_date, unnest(json_extract(doc, '$[*]')) AS element FROM exports),
documents AS (
    SELECT ingest_date, element ->> '$._id."$oid"' AS news_id, element ->> 'titulo' AS title,
        element ->> 'link' AS link, element ->> 'categoria' AS category,
        element ->> 'fonte' AS source,
        try_cast(element ->> '$.data_coleta."$date"' AS TIMESTAMPTZ) AS collected_at,
        (collected_at AT TIME ZONE 'UTC')::DATE::VARCHAR AS partition_day
    FROM elements
)"""
