"""Command-line interface: ``python -m plaudit COMMAND``."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from plaudit import schemas
from plaudit.dataset import Dataset
from plaudit.filesystem import require_paths_absent
from plaudit.jobs import ingest, merges, ranking
from plaudit.jobs.cleaning import run_cleaning_job
from plaudit.jobs.exports import export_statistics
from plaudit.jobs.history import run_history_job
from plaudit.jobs.join import run_join_job
from plaudit.jobs.statistics import run_local_statistics_job, run_statistics_job
from plaudit.operators.businesses import cast_business_columns
from plaudit.operators.reviews import parse_review_dates
from plaudit.queries import catalog
from plaudit.session import build_session
from plaudit.sources import exports
from plaudit.streaming import alerts, enrichment, lateness, sessions, totals
from plaudit.streaming.runner import read_parquet_stream

Handler = Callable[[SparkSession, argparse.Namespace], None]

_INGEST_FEEDS = {
    "reviews": ingest.REVIEW_FEED,
    "businesses": ingest.BUSINESS_FEED,
    "friendships": ingest.FRIENDSHIP_FEED,
}

# Job name -> (merge function, input tables, ``Dataset`` attributes passed as extra arguments).
_MERGE_JOBS = {
    "catalog": (merges.upsert_catalog, ("businesses", "business_lines"), ()),
    "reviews": (merges.upsert_review_archive, ("reviews", "review_lines"), ()),
    "sentiment": (
        merges.merge_sentiment_totals,
        ("reviews", "review_lines"),
        ("scorer",),
    ),
    "friendships": (merges.merge_friendships, ("friendships", "friendship_lines"), ()),
}

# Job name -> (streaming function, input schema, ``Dataset`` attributes passed as extra arguments).
_STREAMING_JOBS = {
    "sentiment": (totals.keep_business_sentiment, schemas.REVIEWS, ("scorer",)),
    "months": (totals.keep_monthly_counts, schemas.REVIEWS, ()),
    "degrees": (totals.keep_node_degrees, schemas.FRIENDSHIPS, ()),
    "enrichment": (
        enrichment.append_enriched_reviews,
        schemas.REVIEWS,
        ("businesses", "scorer"),
    ),
    "sessions": (sessions.keep_sessions, schemas.REVIEWS, ()),
    "alerts": (alerts.keep_negative_alerts, schemas.REVIEWS, ("scorer",)),
    "lateness": (lateness.route_reviews, schemas.DELIVERED_LINES, ()),
}


def _handle_rank(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank businesses by the sentiment of their reviews."""
    paths = (args.reviews, args.lexicon, args.stopwords, args.output)
    if args.matched:
        ranking.run_matched_ranking_job(spark, *paths, single_file=not args.parts)
    else:
        ranking.run_ranking_job(spark, *paths, k=args.k, single_file=not args.parts)


def _handle_statistics(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write and print the report on reviews, businesses and friendships."""
    input_paths = (args.reviews, args.businesses, args.friendships)
    job = run_local_statistics_job if args.years else run_statistics_job
    job(spark, *input_paths, args.output, args.time_zone)
    report_path = f"{args.output}/report" if args.years else args.output
    print(spark.read.text(report_path, wholetext=True).first().value)


def _handle_join(spark: SparkSession, args: argparse.Namespace) -> None:
    """Join reviews to businesses and report the most active users."""
    run_join_job(spark, args.reviews, args.businesses, args.output).show(10)


def _handle_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export yearly review counts, city ratings and postal centroids as tab-separated files."""
    reviews = exports.read_export(spark, args.reviews, exports.REVIEWS, quoted=False)
    businesses = exports.read_export(
        spark, args.businesses, exports.BUSINESSES, quoted=False
    )
    dated_reviews = parse_review_dates(reviews, args.time_zone)
    export_statistics(
        dated_reviews,
        cast_business_columns(businesses),
        args.output,
        single_file=not args.parts,
    )


def _handle_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new files from a directory into a typed table and quarantine invalid lines."""
    ingested_df = ingest.ingest_files(
        spark, _INGEST_FEEDS[args.feed], args.inbox, args.output
    )
    ingested_df.groupBy("status").count().orderBy("status").show()


def _handle_word_lists(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate lexicon and stop-word files and store them as tables."""
    ingest.load_word_lists(spark, args.lexicon, args.stopwords, args.output)


def _handle_merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the delivered batches in a dataset directory into a target table."""
    merge_job, table_names, attr_names = _MERGE_JOBS[args.table]
    dataset = Dataset(spark, args.data)
    merge_job(
        *map(dataset.table, table_names),
        *(getattr(dataset, attr) for attr in attr_names),
        args.output,
    )


def _handle_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the business version history and a point-in-time join of reviews to it."""
    table_names = ("businesses", "business_lines", "reviews", "review_lines")
    run_history_job(*map(Dataset(spark, args.data).table, table_names), args.output)


def _handle_clean(spark: SparkSession, args: argparse.Namespace) -> None:
    """Correct city spellings and coordinates in the business catalog and log each correction."""
    businesses = exports.read_export(spark, args.businesses, exports.BUSINESSES)
    run_cleaning_job(businesses, args.output).groupBy("location").count().orderBy(
        "location"
    ).show()


def _handle_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a directory."""
    job, schema, attr_names = _STREAMING_JOBS[args.job]
    if attr_names and not args.data:
        raise SystemExit(f"the {args.job} stream needs --data for its static tables")
    dataset = Dataset(spark, args.data)
    stream_df = read_parquet_stream(spark, args.inbox, schema)
    job(
        stream_df,
        *(getattr(dataset, attr) for attr in attr_names),
        args.output,
        every=args.every,
    )


def _handle_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a named query on a dataset directory."""
    query = catalog()[args.name]
    if args.output:
        require_paths_absent(spark, args.output)
        query(spark, args.data).write.parquet(args.output)
    else:
        query(spark, args.data).show(args.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="plaudit",
        description="Analytics for reviews, businesses and friendships.",
        epilog="An input path that ends in .parquet is read as Parquet, any other as text.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(
        name: str, handler: Handler, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in path_options:
            subparser.add_argument(f"--{option}", required=True, metavar="PATH")
        return subparser

    parts_kwargs = {
        "action": "store_true",
        "help": "write ordered parts in parallel, not one file",
    }
    time_zone_kwargs = {"default": "UTC", "help": "the zone of times and years"}
    rank_parser = add_command(
        "rank", _handle_rank, "reviews", "lexicon", "stopwords", "output"
    )
    rank_parser.add_argument(
        "-k", type=int, default=10, help="how many businesses to print"
    )
    rank_parser.add_argument(
        "--matched", action="store_true", help="only businesses with a lexicon hit"
    )
    rank_parser.add_argument("--parts", **parts_kwargs)
    stats_parser = add_command(
        "statistics",
        _handle_statistics,
        "reviews",
        "businesses",
        "friendships",
        "output",
    )
    stats_parser.add_argument("--time-zone", **time_zone_kwargs)
    stats_parser.add_argument(
        "--years", action="store_true", help="also export the yearly counts"
    )
    add_command("join", _handle_join, "reviews", "businesses", "output")
    export_parser = add_command(
        "export", _handle_export, "reviews", "businesses", "output"
    )
    export_parser.add_argument("--parts", **parts_kwargs)
    export_parser.add_argument("--time-zone", **time_zone_kwargs)
    add_command("ingest", _handle_ingest, "inbox", "output").add_argument(
        "feed", choices=_INGEST_FEEDS
    )
    add_command("word-lists", _handle_word_lists, "lexicon", "stopwords", "output")
    add_command("merge", _handle_merge, "data", "output").add_argument(
        "table", choices=_MERGE_JOBS
    )
    add_command("history", _handle_history, "data", "output")
    add_command("clean", _handle_clean, "businesses", "output")
    stream_parser = add_command("stream", _handle_stream, "inbox", "output")
    stream_parser.add_argument("job", choices=_STREAMING_JOBS)
    stream_parser.add_argument(
        "--data", metavar="PATH", help="dataset with the word lists and catalog"
    )
    stream_parser.add_argument(
        "--every", help="keep running and look this often, such as '1 minute'"
    )
    query_parser = add_command("query", _handle_query, "data")
    query_parser.add_argument("name", choices=sorted(catalog()), metavar="NAME")
    query_parser.add_argument(
        "--output", metavar="PATH", help="write all rows here as Parquet"
    )
    query_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show otherwise"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in sorted(catalog().items()):
            print(f"{name:<34}{inspect.getdoc(query)}")
    else:
        args.handler(build_session(f"plaudit {args.command}", args.master), args)
