"""Test resuming a multi-stage pipeline from checkpoints."""

from pathlib import Path

import pytest
from pyspark.sql.functions import raise_error

from tests.compare import get_sample_dir, values
from tests.llm.corpora import read_sample_rows
from tickerlake.llm.stages import run_with_checkpoints
from tickerlake.sources.scratch import materialize


def make_filter_stage(name, condition, calls):
    def stage(spark, docs, input_dir):
        calls.append(name)
        return materialize(docs).filter(condition)

    return name, stage


def test_rerun_resumes_from_failed_stage(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    calls = []
    initial_entries = set(checkpoint_dir.iterdir())
    paths = (get_sample_dir("sf0.001"), str(tmp_path))
    even_stage = make_filter_stage("even", "doc_id % 2 = 0", calls)
    failing_stage = make_filter_stage(
        "thirds", raise_error("stopped").cast("boolean"), calls
    )
    with pytest.raises(Exception, match="stopped"):
        run_with_checkpoints(spark, [even_stage, failing_stage], *paths)
    stages = [even_stage, make_filter_stage("thirds", "doc_id % 3 = 0", calls)]
    results = run_with_checkpoints(spark, stages, *paths)
    assert run_with_checkpoints(spark, stages, *paths) == results
    assert calls == ["even", "thirds", "thirds"]
    expected = sorted(
        (doc_id,) for doc_id, _ in read_sample_rows("sf0.001") if doc_id % 6 == 0
    )
    assert values(spark.read.parquet(results[-1].location), "doc_id") == expected
    assert results[-1].rows == len(expected)
    assert set(checkpoint_dir.iterdir()) == initial_entries


def test_stage_reruns_when_its_source_changes(spark, tmp_path):
    calls = []
    paths = (get_sample_dir("sf0.001"), str(tmp_path))
    last_stage = make_filter_stage("all", "true", calls)
    assert run_with_checkpoints(spark, [last_stage], *paths)[-1].rows > 0
    assert (
        run_with_checkpoints(
            spark, [make_filter_stage("none", "false", calls), last_stage], *paths
        )[-1].rows
        == 0
    )
    assert calls == ["all", "none", "all"]
