"""Run an operator on a directory of tables and write its report as Parquet."""

import argparse
from collections.abc import Sequence

from quotemill.llm.queries import REPORTS
from quotemill.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(
        prog="python -m quotemill.llm", description=__doc__
    )
    parser.add_argument("report", choices=reports)
    parser.add_argument("--data", required=True, help="folder that holds the tables")
    parser.add_argument("--output", required=True, help="new folder for the report")
    args = parser.parse_args(argv)
    reports[args.report](session_builder().getOrCreate(), args.data).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
