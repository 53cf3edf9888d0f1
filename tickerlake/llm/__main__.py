"""CLI for the corpus jobs: ``python -m tickerlake.llm JOB --inputs IN --output OUT``."""

import argparse
from collections.abc import Sequence

from tickerlake.llm import queries
from tickerlake.session import build_session
from tickerlake.sources.scratch import temporary_scratch

JOBS = (
    queries.quality_scores,
    queries.benchmark_overlap,
    queries.document_languages,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.quality_rule_verdicts,
    queries.near_duplicate_groups,
    queries.packed_sequences,
    queries.url_verdicts,
    queries.repeated_span_removal,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, write its result as Parquet and clean up its scratch tables."""
    parser = argparse.ArgumentParser(prog="tickerlake.llm")
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__
        )
        subparser.add_argument(
            "--inputs", required=True, help="the folder of corpus tables"
        )
        subparser.add_argument(
            "--output", required=True, help="a location that is still free"
        )
        subparser.set_defaults(job=job)
    args = parser.parse_args(argv)
    spark = build_session()
    with temporary_scratch(spark):
        args.job(spark, args.inputs).write.parquet(args.output)


if __name__ == "__main__":
    main()
