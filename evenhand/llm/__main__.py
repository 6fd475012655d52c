"""Run a corpus job on a directory of tables and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from evenhand.llm import jobs
from evenhand.session import build_session
from evenhand.sources.sinks import write_table

JOBS = (
    jobs.page_texts,
    jobs.quality_verdicts,
    jobs.near_duplicates,
    jobs.repeated_passages,
    jobs.personal_data,
    jobs.license_mentions,
    jobs.token_counts,
    jobs.source_mix,
    jobs.token_round_trip,
    jobs.piece_round_trip,
    jobs.nearest_neighbours,
    jobs.ranked_documents,
    jobs.conversation_trie,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job, write its result to ``<output>/<job name>`` and print the row count."""
    args = _build_parser().parse_args(argv)
    result = args.job(build_session(args.local_cores), args.data)
    name = args.job.__name__
    print(
        f"{write_table(result, args.output, name).count()} rows in {args.output}/{name}"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="evenhand.llm", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="folder to store the result in"
        )
        subparser.add_argument(
            "--local-cores", type=int, help="run on this many local cores"
        )
        subparser.set_defaults(job=job)
    return parser


if __name__ == "__main__":
    main()
