"""Tests for the corpus job CLI."""

from pathlib import Path

from tests.compare import get_sample_dir, values
from tests.llm.corpora import read_sample_rows
from tickerlake.llm.__main__ import main


def test_job_writes_output_and_cleans_up_scratch_tables(spark, tmp_path):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    main(
        [
            "benchmark-overlap",
            f"--inputs={get_sample_dir('sf0.001')}",
            f"--output={tmp_path}/out",
        ]
    )
    expected = sorted((doc_id,) for doc_id, _ in read_sample_rows("sf0.001"))
    assert values(spark.read.parquet(f"{tmp_path}/out"), "doc_id") == expected
    assert set(checkpoint_dir.iterdir()) == paths_before
