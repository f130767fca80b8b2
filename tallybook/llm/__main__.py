"""Run a corpus operator on the tables in a data directory."""

import argparse
import inspect
from collections.abc import Sequence

from tallybook.catalog import discover_queries, writes_output
from tallybook.llm import queries
from tallybook.session import build_session, local_settings


def main(argv: Sequence[str] | None = None) -> None:
    """Run one query, and print or save its result."""
    registry = discover_queries(queries)
    parser = argparse.ArgumentParser(
        prog="tallybook.llm",
        description=__doc__,
        epilog="\n".join(
            f"{name:24}{inspect.getdoc(query)}" for name, query in registry.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=registry, metavar="query", help="one of those listed below"
    )
    parser.add_argument("data_dir")
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    parser.add_argument("--output-dir", help="where token files are kept")
    parser.add_argument("--save", help="write the result to this new Parquet folder")
    args = parser.parse_args(argv)

    spark = build_session(extra=local_settings(args.cores) if args.cores else None)
    query = registry[args.query]
    output_kwargs = {"output_dir": args.output_dir} if writes_output(query) else {}
    result = query(spark, args.data_dir, **output_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


if __name__ == "__main__":
    main()
