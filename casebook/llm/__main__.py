"""Run one corpus job on a directory of tables and write its result."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from casebook.catalog import discover_jobs
from casebook.llm import queries
from casebook.session import build_session
from casebook.sources.outputs import JobOutputs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in ``argv`` and show the first rows of its result."""
    jobs = discover_jobs(queries)
    parser = argparse.ArgumentParser(prog="casebook.llm", description=__doc__)
    parser.add_argument("job", choices=jobs)
    parser.add_argument("data_dir", help="the folder that holds the Parquet tables")
    parser.add_argument("output_dir", help="where the table 'result' is written")
    args = parser.parse_args(argv)
    spark = build_session()
    JobOutputs(spark, args.output_dir).write(
        "result", jobs[args.job](spark, args.data_dir)
    ).show()


if __name__ == "__main__":
    main()
