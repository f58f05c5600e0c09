"""Run a corpus query on a data directory: ``python -m shelfrank.llm QUERY DATA_DIR``."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from shelfrank.llm.queries import QUERIES
from shelfrank.session import build_session, build_local_session
from shelfrank.sources.workspace import temporary_scratch


def main(argv: Sequence[str] | None = None) -> None:
    """Show or save the result of a query, then clean up its scratch directories."""
    parser = ArgumentParser(
        prog="shelfrank.llm", description="Prepare a text corpus for training."
    )
    parser.add_argument(
        "--local",
        metavar="CORES",
        help="run on this machine, with this many cores or *",
    )
    subparsers = parser.add_subparsers(required=True, metavar="QUERY")
    for query in QUERIES:
        subparser = subparsers.add_parser(query.__name__, help=inspect.getdoc(query))
        subparser.set_defaults(query=query)
        subparser.add_argument("data_dir")
        subparser.add_argument(
            "--save", help="write the whole result to this new Parquet folder"
        )
    args = parser.parse_args(argv)

    spark = build_local_session(args.local) if args.local else build_session()
    with temporary_scratch(spark):
        result = args.query(spark, args.data_dir)
        if args.save:
            result.write.parquet(args.save)
        else:
            result.show(truncate=60)


if __name__ == "__main__":
    main()
