"""Run corpus pipeline stages with checkpoints, so an interrupted run loses only its current stage."""

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession

from tickerlake.llm.corpus import read_corpus_table
from tickerlake.sources.filesystem import join_path, read_text_file, write_text_file
from tickerlake.sources.scratch import temporary_scratch

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


@dataclass(frozen=True)
class StageCheckpoint:
    """Metadata for a completed ``stage``: its ``source`` path, output ``location`` and row count."""

    stage: str
    source: str
    location: str
    rows: int


def run_with_checkpoints(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    input_dir: str,
    output_dir: str,
) -> list[StageCheckpoint]:
    """Run the named stages on the ``documents`` in ``input_dir``, writing each result as Parquet.

    Each stage attempt writes a new directory under ``output_dir``, followed by a ``NAME.json``
    checkpoint. A stage is skipped if its checkpoint matches its current source, so rerunning one
    stage also reruns all downstream stages. Sources are compared by path, not by content.

    Only scratch tables are cleaned up. Output from failed attempts is left in place, but no
    checkpoint references it.
    """
    documents = read_corpus_table(spark, input_dir, "documents")
    source = input_dir
    checkpoints = []
    for name, stage in stages:
        checkpoint_path = join_path(output_dir, f"{name}.json")
        checkpoint_json = read_text_file(spark, checkpoint_path)
        checkpoint = (
            StageCheckpoint(**json.loads(checkpoint_json)) if checkpoint_json else None
        )
        if checkpoint is None or checkpoint.source != source:
            location = join_path(output_dir, f"{name}-{uuid.uuid4().hex}")
            with temporary_scratch(spark):
                stage(spark, documents, input_dir).write.parquet(location)
            checkpoint = StageCheckpoint(
                name, source, location, spark.read.parquet(location).count()
            )
            write_text_file(spark, checkpoint_path, json.dumps(asdict(checkpoint)))
        documents = spark.read.parquet(checkpoint.location)
        source = checkpoint.location
        checkpoints.append(checkpoint)
    return checkpoints
