"""Run cricket reports and ledger jobs on Spark."""

import argparse
import functools
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tallybook import catalog
from tallybook.plans.cricket import csv_jobs
from tallybook.plans.ledger.books import Books, load_master_puts
from tallybook.plans.ledger.file_posting import post_landing_folder
from tallybook.plans.ledger.posting_job import PostingJob
from tallybook.session import build_session, local_settings
from tallybook.sources import schemas
from tallybook.sources.csv_files import read_csv
from tallybook.sources.landing import open_files, stream_notifications
from tallybook.sources.scorecards import open_scorecards
from tallybook.streaming import postings


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a query on the tables in a data directory."""
    query = catalog.get_all_queries()[args.query]
    output_kwargs = (
        {"output_dir": args.output_dir} if catalog.writes_output(query) else {}
    )
    result = query(spark, args.data_dir, **output_kwargs)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show()


def _print_century_report(spark: SparkSession, args: Namespace) -> None:
    """Print a year's fastest centuries from the two CSV exports."""
    team_codes = (
        read_csv(spark, args.team_codes, schemas.TEAM_CODES)
        if args.team_codes
        else None
    )
    paths = (args.deliveries, args.matches)
    csv_jobs.report_centuries(spark, *paths, args.year, team_codes, args.multiline)


def _print_season_leaderboard(spark: SparkSession, args: Namespace) -> None:
    """Print a season's batting leaderboard from the two CSV exports."""
    paths = (args.deliveries, args.matches)
    csv_jobs.report_season_batting(spark, *paths, args.season, args.multiline)


def _export_seasons(spark: SparkSession, args: Namespace) -> None:
    """Write every season's reports from the two CSV exports."""
    paths = (args.deliveries, args.matches)
    store = csv_jobs.export_season_reports(
        spark, *paths, args.output_dir, args.multiline
    )
    for folder in store.season_folders().values():
        print(folder)


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Query the two CSV exports as ball_by_ball and match_list."""
    open_scorecards(spark, args.deliveries, args.matches, args.multiline)
    spark.sql(args.statement).show()


def _profile(spark: SparkSession, args: Namespace) -> None:
    """Print the type, null count and range of every column in the two CSV exports."""
    profile = csv_jobs.profile_exports(
        spark, args.deliveries, args.matches, args.multiline
    )
    profile.orderBy("relation_name", "column_no").show(profile.count())


def _setup_ledger_tables(spark: SparkSession, args: Namespace) -> None:
    """Create and seed the keyed tables, and optionally load additional master items."""
    books = Books(spark, args.books)
    books.create()
    if args.puts:
        load_master_puts(
            books, spark.read.schema(schemas.MASTER_PUTS).parquet(args.puts)
        )


def _post_file(spark: SparkSession, args: Namespace) -> None:
    """Post one transaction file to the ledger."""
    job = PostingJob.for_books(
        Books(spark, args.books), args.output_dir or args.location
    )
    job.post_file(args.location, args.key, args.format).raise_if_failed()


def _post_folder(spark: SparkSession, args: Namespace) -> None:
    """Post all unposted files in a landing directory and print file counts by status."""
    files = post_landing_folder(Books(spark, args.books), args.landing)
    files.groupBy("status").count().orderBy("status").show()


def _replay_dead_letter(spark: SparkSession, args: Namespace) -> None:
    """Replay the dead-letter lines that are still missing from the ledger."""
    job = PostingJob.for_books(Books(spark, args.books), args.books)
    print(f"Stored {job.replay(args.dead_letter)} lines")


def _post_new_files(spark: SparkSession, args: Namespace) -> None:
    """Post every new file in a landing directory exactly once."""
    books = Books(spark, args.books)
    if args.notifications:
        events = stream_notifications(spark, args.notifications, args.json)
        fetch_files = functools.partial(open_files, args.landing)
        job = postings.post_announced_files(events, fetch_files, books)
    else:
        job = postings.post_landed_files(args.landing, books)
    job.start(args.every).awaitTermination()


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the ledger's commits into one directory and list the superseded directories."""
    ledger = Books(spark, args.books).ledger
    ledger.compact()
    for commit in ledger.commits.superseded():
        print(commit.path)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallybook", description=__doc__)
    parser.add_argument(
        "--cores", type=int, help="run on this machine, with so many cores"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    commands.add_parser("list", help="List the queries.").set_defaults(action=None)

    def add_command(
        name: str, action: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(name, help=action.__doc__, description=action.__doc__)
        sub.set_defaults(action=action)
        for argument in arguments:
            sub.add_argument(argument)
        return sub

    def add_csv_command(
        name: str, action: Callable, *arguments: str
    ) -> argparse.ArgumentParser:
        sub = add_command(name, action, "deliveries", "matches", *arguments)
        sub.add_argument(
            "--multiline", action="store_true", help="values may hold line breaks"
        )
        return sub

    run = add_command("run", _run_query)
    run.add_argument("query", choices=catalog.get_all_queries(), metavar="query")
    run.add_argument("data_dir")
    run.add_argument(
        "--output-dir", help="where a job keeps its tables and checkpoints"
    )
    run.add_argument("--save", help="write the result to this new Parquet folder")

    centuries = add_csv_command("century-report", _print_century_report)
    centuries.add_argument("year", type=int)
    centuries.add_argument("--team-codes", help="CSV file of team_name,team_code")
    add_csv_command("season-leaderboard", _print_season_leaderboard, "season")
    add_csv_command("export-seasons", _export_seasons, "output_dir")
    add_csv_command("sql", _run_sql, "statement")
    add_csv_command("profile", _profile)

    setup = add_command("setup-books", _setup_ledger_tables, "books")
    setup.add_argument("--puts", help="Parquet table of typed master items")
    post = add_command("post-file", _post_file, "books", "location", "key", "format")
    post.add_argument(
        "--output-dir", help="where rejects and dead letters go (default: location)"
    )
    add_command("post-folder", _post_folder, "books", "landing")
    add_command("replay", _replay_dead_letter, "books", "dead_letter")
    arrivals = add_command("post-arrivals", _post_new_files, "books", "landing")
    arrivals.add_argument(
        "--notifications", help="post only files announced in this folder"
    )
    arrivals.add_argument(
        "--json", action="store_true", help="notifications are JSON lines"
    )
    arrivals.add_argument(
        "--every", help='keep running at this interval, such as "1 minute"'
    )
    add_command("compact", _compact, "books")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.action is None:
        for name, query in catalog.get_all_queries().items():
            print(f"{name:34}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tallybook").setLevel(logging.INFO)
    spark = build_session(extra=local_settings(args.cores) if args.cores else None)
    args.action(spark, args)
