"""Check that streams match batch results with shuffled input, a crash and a restart."""

import os
import random
import re
from collections import defaultdict
from contextlib import nullcontext
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.builders import (
    utc_timestamp,
    frame,
    news,
    payload,
    make_raw_bar,
    make_response,
)
from tests.compare import assert_same_rows, read_input_records, values
from tests.stops import list_data_files, stop_while_publishing
from tests.tree_scraper import scrape_pages
from tickerlake.commands import STREAMS
from tickerlake.queries import streams
from tickerlake.queries.shared_sql import LANDED
from tickerlake.sources.inputs import read_input, stream_input
from tickerlake.streaming.mentions import MentionBurstStream


def write_stream_input(input_dir, name: str, rows: pa.Table):
    table_dir = input_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    pq.write_table(rows, table_dir / f"{file_index}.parquet")
    # Backdate each file a month before the previous one, since moved files can have old mtimes.
    mtime = (utc_timestamp("2026-01-01") - timedelta(days=30 * file_index)).timestamp()
    os.utime(table_dir / f"{file_index}.parquet", (mtime, mtime))


@pytest.fixture
def replay(spark, small_inputs, tmp_path):
    """Run a job on three shuffled input batches, injecting a failure while it writes the second."""

    def run(job_name, stop=stop_while_publishing):
        job_class, input_names = STREAMS[job_name]
        job = job_class(spark, str(tmp_path / "job"))
        input_dir = tmp_path / "arriving"
        for batch_index in range(3):
            input_dfs = []
            for name in input_names:
                if name == "watchlist":
                    input_dfs.append(read_input(spark, small_inputs, name))
                    continue
                rows = pq.read_table(f"{small_inputs}/{name}.parquet")
                shuffled_indices = random.Random(3).sample(range(len(rows)), len(rows))
                write_stream_input(
                    input_dir, name, rows.take(shuffled_indices[batch_index::3])
                )
                input_dfs.append(stream_input(spark, str(input_dir), name))
            with stop() if batch_index == 1 else nullcontext():
                job.start(*input_dfs).awaitTermination()
        return job

    return run


def expected_sightings(input_dir):
    sightings = defaultdict(list)
    for page in scrape_pages(input_dir):
        for headline in page["headlines"]:
            sightings[page["source"], headline["link"]].append(
                {**headline, "time": page["fetched_at"]}
            )
    return [
        {
            "source": source,
            "link": link,
            "first_seen": rows[0]["time"],
            "last_seen": rows[-1]["time"],
            "page_count": len({row["page_id"] for row in rows}),
            "best_position": min(row["position"] for row in rows),
            "latest_title": rows[-1]["title"],
        }
        for (source, link), rows in sightings.items()
    ]


def expected_next_quotes(input_dir, sql):
    ok_responses = sql(input_dir, f"WITH {LANDED} FROM classified WHERE status = 'ok'")
    responses = values(ok_responses, "fetched_at", "response_id", "symbol")
    watchlist_symbols = {
        row["symbol"] for row in read_input_records(input_dir, "watchlist")
    }
    pairs = []
    for page in scrape_pages(input_dir):
        seen_at = page["fetched_at"]
        in_window = [
            row
            for row in responses
            if seen_at <= row[0] <= seen_at + timedelta(hours=24)
        ]
        for headline in page["headlines"]:
            tokens = re.findall("[A-Za-z0-9]+", headline["title"])
            for symbol in watchlist_symbols & {f"{token}.SA" for token in tokens}:
                quoted_at, response_id, _ = next(
                    (row for row in in_window if row[2] == symbol), [None] * 3
                )
                pair = {"page_id": page["page_id"], "position": headline["position"]}
                pair |= {"symbol": symbol, "link": headline["link"], "seen_at": seen_at}
                pairs.append(
                    pair | {"response_id": response_id, "quoted_at": quoted_at}
                )
    return pairs


@pytest.mark.parametrize(
    "job_name",
    ["current-quotes", "weekly-gold", "daily-news", "api-health", "mention-bursts"],
)
def test_stream_matches_reference_sql(replay, small_inputs, sql, job_name):
    statement = getattr(streams, f"STREAM_{job_name.upper().replace('-', '_')}_SQL")
    assert_same_rows(replay(job_name).read(), sql(small_inputs, statement))


def test_landing_stores_deduplicated_payloads_and_quarantines_rejects(
    replay, small_inputs, sql
):
    job = replay("land-quotes")
    assert_same_rows(job.read(), sql(small_inputs, streams.STREAM_LAND_QUOTES_SQL))
    expected_snapshots = sql(
        small_inputs, f"WITH {LANDED} SELECT path, body AS content FROM landed"
    )
    assert_same_rows(job.snapshots.read().select("path", "content"), expected_snapshots)
    expected_rejected = sql(
        small_inputs, f"WITH {LANDED} FROM classified WHERE NOT admitted"
    )
    columns = ("response_id", "status", "body")
    assert values(job.rejected.read(), *columns) == values(expected_rejected, *columns)


def test_silver_append_is_idempotent_on_batch_replay(
    spark, replay, small_inputs, sql, tmp_path
):
    job = replay("silver-quotes", stop=nullcontext)
    files_before = list_data_files(job.table.location)
    # Simulate a crash between writing the last batch and committing it to the checkpoint.
    for commit_file in (tmp_path / "job/checkpoint/commits").glob("*2*"):
        commit_file.unlink()
    job.start(
        stream_input(spark, str(tmp_path / "arriving"), "quote_files")
    ).awaitTermination()
    assert list_data_files(job.table.location) == files_before
    assert_same_rows(job.read(), sql(small_inputs, streams.STREAM_SILVER_QUOTES_SQL))


def test_sightings(spark, replay, small_inputs, inputs):
    assert_same_rows(replay("sightings").read(), expected_sightings(small_inputs))
    assert_same_rows(
        streams.stream_headline_sightings(spark, inputs), expected_sightings(inputs)
    )


def test_next_quotes(spark, replay, small_inputs, inputs, sql):
    assert_same_rows(
        replay("next-quote").read(), expected_next_quotes(small_inputs, sql)
    )
    single_run_df = streams.stream_headline_next_quote(spark, inputs)
    assert_same_rows(single_run_df, expected_next_quotes(inputs, sql))


@pytest.mark.parametrize(
    ("job_name", "table"), [("current-quotes", "bars"), ("land-quotes", "stock_data")]
)
def test_batch_rewrites_only_changed_bucket(spark, tmp_path, job_name, table):
    job = STREAMS[job_name][0](spark, str(tmp_path / "job"))

    def run_batch(*rows):
        write_stream_input(
            tmp_path,
            "quote_responses",
            frame(spark, "quote_responses", list(rows)).toArrow(),
        )
        job.start(
            stream_input(spark, str(tmp_path), "quote_responses")
        ).awaitTermination()
        return list_data_files(tmp_path / "job" / table)

    def make_quote_response(response_id, symbol, fetched_at):
        return make_response(
            response_id,
            symbol,
            fetched_at,
            payload(symbol, {"2026-01-02": make_raw_bar(str(response_id))}),
        )

    initial_files = run_batch(
        *(make_quote_response(i, f"S{i}", "2026-01-05T10:00") for i in range(40))
    )
    assert len(initial_files) == 8
    duplicate = make_quote_response(3, "S3", "2026-01-05T10:00")
    stale = make_quote_response(50, "S4", "2026-01-05T09:00")
    assert run_batch(duplicate, stale) == initial_files
    updated_files = run_batch(make_quote_response(51, "S3", "2026-01-05T11:00"))
    assert len(initial_files - updated_files) == len(updated_files - initial_files) == 1
    assert updated_files < run_batch(make_quote_response(52, "NEW", "2026-01-05T11:00"))


def test_late_document_merges_bursts_across_month_boundary(spark, tmp_path):
    job = MentionBurstStream(spark, str(tmp_path / "job"))
    watchlist_df = frame(spark, "watchlist", [{"symbol": "AAAA3.SA"}])

    def run_batch(*rows):
        write_stream_input(
            tmp_path, "news_history", frame(spark, "news_history", list(rows)).toArrow()
        )
        job.start(
            stream_input(spark, str(tmp_path), "news_history"), watchlist_df
        ).awaitTermination()
        return values(job.read(), "burst_start", "burst_end", "document_count")

    separate_bursts = run_batch(
        news(1, "AAAA3", "2025-10-31T20:00"), news(2, "AAAA3", "2025-11-01T08:00")
    )
    assert len(separate_bursts) == 2
    merged_bursts = run_batch(news(3, "AAAA3", "2025-11-01T02:00"))
    assert merged_bursts == [
        (utc_timestamp("2025-10-31T20:00"), utc_timestamp("2025-11-01T08:00"), 3)
    ]
    assert run_batch(news(4, "Nobody is named", "2025-11-01T03:00")) == merged_bursts
