"""Command-line interface for the corpus jobs: ``python -m tillflow.llm JOB --input FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from tillflow.folders import cleanup_scratch
from tillflow.llm import jobs
from tillflow.session import build_session

_JOBS = [
    jobs.page_texts,
    jobs.divergence_rules,
    jobs.quality_scores,
    jobs.document_fingerprints,
    jobs.simhash_classes,
    jobs.suffix_array_dedup,
    jobs.curriculum_mix,
    jobs.shuffled_shards,
    jobs.bpe_round_trip,
    jobs.packed_tokens,
]


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillflow.llm", description="Run one job over a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=inspect.getdoc(job).replace("``", "")
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--input",
            dest="data_dir",
            required=True,
            help="folder of the corpus tables",
        )
        if "output_dir" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output",
                dest="output_dir",
                required=True,
                help="new folder for the files",
            )
        subparser.add_argument(
            "--save",
            metavar="FOLDER",
            help="new folder to write the result to, as Parquet",
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job, save or show its result, and clean up its scratch space."""
    args = vars(build_parser().parse_args(argv))
    job, save_path = args.pop("job"), args.pop("save")
    spark = build_session(f"tillflow {job.__name__}")
    result_df = job(spark, **args)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show(truncate=40)
    cleanup_scratch(spark)


if __name__ == "__main__":
    main()
