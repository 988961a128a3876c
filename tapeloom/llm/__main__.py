"""Run a built-in corpus job: ``python -m tapeloom.llm --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tapeloom.llm.jobs import JOBS
from tapeloom.session import build_session
from tapeloom.storage.scratch import scratch_scope


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and write its full result as Parquet."""
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="tapeloom.llm",
        epilog="\n".join(f"{name:24}{job.__doc__}" for name, job in jobs.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="job", help="one of the jobs below"
    )
    parser.add_argument("data_dir", help="the corpus folder")
    parser.add_argument("output_dir", help="a new folder for the result")
    options = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        jobs[options.job](spark, options.data_dir).write.parquet(options.output_dir)


if __name__ == "__main__":
    main()
