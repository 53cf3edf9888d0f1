"""End-to-end pipeline tests on the sample corpus with synthetic test cases injected."""

import re
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.compare import to_records, get_sample_dir
from tests.llm.corpora import make_edge_case_rows, random_text, read_sample_rows
from tickerlake.sources.scratch import materialize

LETTERS = "bfgjkvwxyz"
CLEAN_TEXT = random_text("clean", 200, LETTERS)


def write_corpus(output_dir: Path, transform) -> str:
    sample_dir = Path(get_sample_dir("sf0.01"))
    for name in ("labels", "benchmark"):
        shutil.copyfile(sample_dir / f"{name}.parquet", output_dir / f"{name}.parquet")
    pq.write_table(
        transform(pq.read_table(sample_dir / "documents.parquet")),
        output_dir / "documents.parquet",
    )
    return str(output_dir)


@pytest.fixture
def planted(tmp_path):
    benchmark_text = read_sample_rows("sf0.01", "benchmark", "item_id")[0][1]
    rows = [
        (5001, CLEAN_TEXT),
        (
            5002,
            f"{random_text(2, 100, LETTERS)} stupid idiot, pathetic loser, worthless moron",
        ),
        (5003, f"{CLEAN_TEXT} again"),
        (5004, f"{random_text(4, 200, LETTERS)} {benchmark_text}"),
        (5005, f"{random_text(5, 200, LETTERS)} kim@example.org"),
        *make_edge_case_rows(),
    ]

    def add_rows(documents):
        extra_rows = [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
        combined = pa.concat_tables(
            [documents, pa.Table.from_pylist(extra_rows, documents.schema)]
        )
        return combined.append_column("key", pa.repeat("extra", len(combined)))

    return write_corpus(tmp_path, add_rows)


def test_each_stage_transforms_previous_stage_output(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    expected_dtypes, ids_by_stage = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage_input, docs = to_records(docs), materialize(stage(spark, docs, planted))
        ids_by_stage[name] = {row["doc_id"] for row in to_records(docs)} & set(
            range(5001, 5006)
        )
    assert ids_by_stage == {
        "toxicity": {5001, 5003, 5004, 5005},
        "near_duplicates": {5001, 5004, 5005},
        "decontamination": {5001, 5005},
        "personal_data": {5001, 5005},
        "packing": {5001, 5005},
    }
    redacted = {row["doc_id"]: row for row in stage_input}
    assert redacted[5001]["text"] == CLEAN_TEXT and len(redacted) > 600
    assert redacted[5005]["n_chars"] == len(redacted[5005]["text"])
    assert not any(re.search(r"\w@\w+\.\w", row["text"] or "") for row in stage_input)
    assert {row["doc_id"] for row in to_records(docs)} == set(redacted)


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    input_dir = write_corpus(tmp_path, lambda documents: documents.slice(0, 0))
    assert corpus_pipeline.run(spark, input_dir).count() == 0
