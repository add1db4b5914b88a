"""Run a corpus job over stored tables and write its result as Parquet."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tabwright.llm import jobs

JOBS = {
    job.__name__: job
    for job in (
        jobs.filter_urls,
        jobs.extract_main_text,
        jobs.scan_secrets,
        jobs.score_toxicity,
        jobs.group_exact_copies,
        jobs.group_near_copies,
        jobs.flag_benchmark_leaks,
        jobs.count_redacted_tokens,
        jobs.pack_documents,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    summaries = (
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in JOBS.items()
    )
    parser = argparse.ArgumentParser(
        prog="tabwright.llm",
        description=__doc__,
        epilog="\n".join(summaries),
        formatter_class=argparse.RawTextHelpFormatter,
    )
    parser.add_argument("job", choices=JOBS, metavar="job")
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    builder = SparkSession.builder.appName(f"tabwright {args.job}")
    spark = builder.config("spark.ui.enabled", "false").getOrCreate()
    JOBS[args.job](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
