"""Run one corpus job from the command line, and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from tallyhouse.llm import jobs
from tallyhouse.session import start_session

JOBS = (
    jobs.archived_pages,
    jobs.page_texts,
    jobs.document_licenses,
    jobs.toxicity_scores,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.piece_ids,
    jobs.packed_documents,
)


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.job(start_session(args.master), args.corpus).write.parquet(args.to)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="python -m tallyhouse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        job_parser.set_defaults(job=job)
        job_parser.add_argument(
            "--master", help="the Spark master, unless spark-submit names it"
        )
        job_parser.add_argument(
            "--corpus",
            required=True,
            help="the folder of the documents, pages and labels",
        )
        job_parser.add_argument(
            "--to",
            required=True,
            help="the folder for the result, which must not exist yet",
        )
    return parser
