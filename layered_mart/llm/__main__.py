"""Run one of the built-in corpus jobs: ``python -m layered_mart.llm JOB DATA_DIR [--output FOLDER]``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from layered_mart.llm import jobs
from layered_mart.session import build_session

JOBS = (
    jobs.quality_verdicts,
    jobs.url_verdicts,
    jobs.simhash_groups,
    jobs.repeated_passages,
    jobs.benchmark_overlap,
    jobs.surrogate_texts,
    jobs.token_counts,
    jobs.packing_plan,
    jobs.token_file_index,
    jobs.formatted_chats,
)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="python -m layered_mart.llm", description=jobs.__doc__
    )
    parser.add_argument("job", choices=list(jobs_by_name))
    parser.add_argument("data_dir", help="the folder of the corpus tables")
    parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    args = parser.parse_args(argv)
    result_df = jobs_by_name[args.job](spark or build_session(), args.data_dir)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=80)


if __name__ == "__main__":
    main()
