"""Run a corpus job on a data directory and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from faremart.llm import queries
from faremart.session import build_session

_JOBS = (
    queries.archive_revisits,
    queries.page_texts,
    queries.quality_scores,
    queries.jaccard_components,
    queries.substring_dedup,
    queries.benchmark_contamination,
    queries.pseudonymized_texts,
    queries.bpe_round_trip,
    queries.document_shards,
    queries.embedding_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job specified on the command line."""
    parser = argparse.ArgumentParser(prog="python -m faremart.llm", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True)
    for job in _JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir")
        subparser.add_argument("output", help="a new folder for the result")
    options = parser.parse_args(argv)
    options.job(build_session(options.master), options.data_dir).write.parquet(
        options.output
    )


if __name__ == "__main__":
    main()
