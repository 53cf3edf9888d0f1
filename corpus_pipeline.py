"""Five-stage pipeline that transforms a raw corpus into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the directory containing the
other corpus tables. All stages except the last preserve the ``documents`` schema.

Running ``python corpus_pipeline.py --inputs IN --output OUT`` checkpoints each stage's output and
resumes after the last completed stage on restart.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tickerlake.llm.corpus import read_corpus_table
from tickerlake.llm.decontamination import drop_contaminated
from tickerlake.llm.near_duplicates import drop_near_duplicates
from tickerlake.llm.pii import REDACTION_MARKER, redact_pii
from tickerlake.llm.queries import read_training_labels, build_training_sequences
from tickerlake.llm.stages import run_with_checkpoints
from tickerlake.llm.toxicity import drop_toxic, train_toxicity_classifier
from tickerlake.session import build_session
from tickerlake.sources.scratch import drop_scratch_tables, materialize


def filter_toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop documents predicted toxic."""
    return drop_toxic(
        docs, train_toxicity_classifier(docs, read_training_labels(spark, sf_dir))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate group, using five-word shingles."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain ten consecutive words from a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a redaction marker and recompute ``n_chars`` for redacted documents."""
    n_chars = when(col("text").contains(REDACTION_MARKER), length("text")).otherwise(
        col("n_chars")
    )
    return redact_pii(docs).withColumn("n_chars", n_chars)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences, returning one row per piece with its token IDs."""
    return build_training_sequences(docs)


STAGES = [
    ("toxicity", filter_toxicity),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_tables = ()
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
        drop_scratch_tables(*previous_tables)
        previous_tables = (docs,)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run or resume the pipeline and print each stage's row count and output location."""
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument("--inputs", required=True, help="the folder of corpus tables")
    parser.add_argument(
        "--output", required=True, help="the folder for the stages' results"
    )
    args = parser.parse_args(argv)
    for checkpoint in run_with_checkpoints(
        build_session(), STAGES, args.inputs, args.output
    ):
        print(checkpoint.stage, checkpoint.rows, checkpoint.location, sep="\t")


if __name__ == "__main__":
    main()
