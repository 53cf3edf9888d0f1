"""Builders for test input rows. All symbols, sites and headlines are synthetic."""

import json
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickerlake.sources.inputs import INPUT_SCHEMAS

ORIGIN = "https://news.example"
NOTICE = '{"Note": "request limit reached"}'

day = date.fromisoformat


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def frame(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from rows; ``schema`` is a DDL string or an input table name."""
    spark_schema = StructType.fromDDL(INPUT_SCHEMAS.get(schema, schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(spark_schema)), spark_schema
    )


def make_raw_bar(close: object, volume: object = "100") -> dict:
    return {"4. close": close, "5. volume": volume}


def payload(symbol: object, time_series: object) -> str:
    return json.dumps(
        {"Meta Data": {"2. Symbol": symbol}, "Time Series (Daily)": time_series},
        indent=4,
    )


def make_response(
    response_id: int, symbol: str, fetched_at: str, body: str | None, status=200
) -> dict:
    return {
        "response_id": response_id,
        "symbol": symbol,
        "ingest_date": utc_timestamp(fetched_at).date(),
        "fetched_at": utc_timestamp(fetched_at),
        "http_status": status,
        "body": body,
    }


def make_raw_file(path: str, ingest_date: str, content: str) -> dict:
    return {
        "path": path,
        "ingest_date": day(ingest_date),
        "landed_at": utc_timestamp(ingest_date),
        "content": content,
    }


def make_quote_file(symbol: str, ingest_date: str, content: str) -> dict:
    return make_raw_file(
        f"stock_data/symbol={symbol}/{symbol}_{ingest_date}.json", ingest_date, content
    )


def make_news_file(prefix: str, ingest_date: str, content: str) -> dict:
    return make_raw_file(
        f"news_data/{prefix}_news_{ingest_date}.json", ingest_date, content
    )


def write_files(root: Path, *files: dict) -> None:
    for file in files:
        path = root / file["path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"].encode())


def document(number: int, collection_time: object, **overrides: object) -> dict:
    return {
        "_id": {"$oid": f"{number:024x}"},
        "titulo": f"Ações sobem {number}",
        "link": f"{ORIGIN}/{number}",
        "categoria": "Mercados",
        "fonte": "Example",
        "data_coleta": {"$date": collection_time},
        **overrides,
    }


def bar(
    bar_id: int,
    symbol: str | None,
    trade_date_str: str | None,
    close: float | None,
    **overrides,
) -> dict:
    return {
        "bar_id": bar_id,
        "symbol": symbol,
        "trade_date": trade_date_str and day(trade_date_str),
        **dict.fromkeys(("open", "high", "low", "close"), close),
        "volume": 100,
        "ingest_date": day("2025-12-22"),
        **overrides,
    }


def series(
    first_id: int, symbol: str, closes: list, start: str = "2025-01-01"
) -> list[dict]:
    """Build price bars for consecutive calendar days."""
    return [
        bar(first_id + index, symbol, str(day(start) + timedelta(index)), close)
        for index, close in enumerate(closes)
    ]


def news(
    number: int, title: str | None, collection_time: str | None, **overrides: object
) -> dict:
    return {
        "news_id": f"{number:024x}",
        "title": title,
        "link": f"{ORIGIN}/{number}",
        "category": "Mercados",
        "source": "Example",
        "collected_at": collection_time and utc_timestamp(collection_time),
        **overrides,
    }


def card(title: str, href: str = "/a", category: str = "Mercados") -> str:
    return f"""<div class="basis-1/4 px-6 md:px-0">
  <div class="x line-clamp-1"><div class="y !text-wl-brand-text"> {category} </div></div>
  <div class="md:line-clamp-3"><h2><a href="{href}"> {title} </a></h2></div>
</div>"""


def make_page(
    page_id: int, source: str, fetched_at: str, html: str | None, status=200
) -> dict:
    return {
        "page_id": page_id,
        "source": source,
        "url": f"{ORIGIN}/latest?page=1",
        "fetched_at": utc_timestamp(fetched_at),
        "http_status": status,
        "html": html,
    }


def make_tone_label(
    label_id: int, title: str | None, tone: int | None, symbol="ODD3.SA"
) -> dict:
    labelled_at = utc_timestamp("2025-10-01")
    return dict(
        label_id=label_id,
        title=title,
        symbol=symbol,
        tone=tone,
        labelled_at=labelled_at,
    )


def make_metric(
    run_date: str, subject: str, count: int, source: str = "api_acoes"
) -> dict:
    return {
        "reference_date": day(run_date),
        "source": source,
        "subject": subject,
        "record_count": count,
    }
