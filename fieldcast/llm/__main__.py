"""Run a ready-made corpus report over a folder of Parquet tables."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from fieldcast.llm import queries
from fieldcast.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Preview the selected report, or write the full result to a new folder."""
    parser = ArgumentParser(prog="fieldcast.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for name, report in inspect.getmembers(queries, _is_report):
        subparser = subparsers.add_parser(
            name, help=report.__doc__, description=report.__doc__
        )
        subparser.set_defaults(report=report)
        subparser.add_argument("data_dir")
        subparser.add_argument("--output", help="a new folder for the whole result")

    args = parser.parse_args(argv)
    report_df = args.report(start_session(), args.data_dir)
    if args.output:
        report_df.write.parquet(args.output)
    else:
        report_df.show()


def _is_report(member: object) -> bool:
    is_query_function = (
        inspect.isfunction(member) and member.__module__ == queries.__name__
    )
    return is_query_function and "data_dir" in inspect.signature(member).parameters


if __name__ == "__main__":
    main()
