"""Command-line interface for the corpus jobs: ``python -m loanloom.llm <job> --tables <folder>``."""

import argparse
from collections.abc import Sequence

from loanloom.llm import jobs
from loanloom.session import build_session

JOBS = {
    job.__name__: job
    for job in (
        jobs.similar_documents,
        jobs.secret_findings,
        jobs.licence_findings,
        jobs.near_duplicate_groups,
        jobs.language_predictions,
        jobs.quality_scores,
        jobs.token_digests,
        jobs.benchmark_overlap,
        jobs.toxicity_scores,
        jobs.token_budgets,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="loanloom.llm", description="Run one operator over a text corpus."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--tables",
        required=True,
        help="a folder with documents, labels and benchmark as Parquet",
    )
    parser.add_argument(
        "--output",
        help="a new folder for the result; by default its first rows are shown",
    )
    arguments = parser.parse_args(argv)
    result_df = JOBS[arguments.job](build_session(), arguments.tables)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=False)


if __name__ == "__main__":
    main()
