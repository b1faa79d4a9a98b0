"""Find popular repositories and mine their histories for commits whose messages match patterns."""

import logging
import os
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from commitsift import schemas
from commitsift.functions.default_patterns import default_pattern_sets
from commitsift.functions.patterns import PatternSets
from commitsift.jobs import catalogs, discovery, histories, mining, results
from commitsift.jobs.study import run_study
from commitsift.operators.mining import DEFAULT_CANDIDATE_FILTER, CommitGate
from commitsift.operators.search import DEFAULT_SEARCH, Forks, ResultLimit, Search
from commitsift.plans import all_plans
from commitsift.session import build_session
from commitsift.sinks.csv import DEFAULT_SIZE_CAP
from commitsift.sinks.tables import publish_table, read_table
from commitsift.sinks.versions import resolve_location
from commitsift.sources.catalogs import read_catalog, read_catalog_text
from commitsift.sources.csv_files import read_csv_file_stream, read_input_folder
from commitsift.sources.git.repositories import (
    DEFAULT_FETCH_POLICY,
    FetchPolicy,
    unpack_bundles,
)
from commitsift.sources.patterns import load_pattern_files, read_pattern_files
from commitsift.sources.search_pages import read_page_files
from commitsift.sources.tables import read_parquet_stream
from commitsift.streaming.commits import (
    start_commit_counts,
    start_daily_totals,
    start_mining,
)
from commitsift.streaming.deliveries import start_consolidating, start_repo_updates
from commitsift.streaming.sinks import await_all


def _build_search(args: Namespace) -> Search:
    return Search(
        args.language, args.stars, args.forks, args.last_commit, fork_status=args.forked
    )


def _build_result_limit(args: Namespace) -> ResultLimit:
    return ResultLimit(args.result_limit, not args.limit_overall, args.whole_pages)


def _build_fetch_policy(args: Namespace) -> FetchPolicy:
    return FetchPolicy(tuple(args.protocols), args.attempts)


def _build_commit_filter(args: Namespace) -> CommitGate:
    return CommitGate(tuple(args.suffixes), args.file_limit)


def _load_patterns(spark: SparkSession, args: Namespace) -> PatternSets:
    if not args.patterns:
        return default_pattern_sets()
    return load_pattern_files(
        read_pattern_files(spark, dict(args.patterns)), skip_unusable=False
    )


def _read_commits(spark: SparkSession, args: Namespace) -> DataFrame:
    return read_table(spark, args.commits, schemas.COMMITS)


def update(spark: SparkSession, args: Namespace) -> str:
    """Merge landed search answers into a repository table, creating it if need be."""
    if args.pages:
        pages = read_table(spark, args.pages, schemas.SEARCH_PAGES)
    else:
        pages = read_page_files(spark, args.page_files)
    discovery.upsert_repos(pages, args.repos, f"{args.repos.rstrip('/')}.quarantine")
    return args.repos


def discover(spark: SparkSession, args: Namespace) -> str:
    """Search repository metadata and write a numbered CSV catalog."""
    search = _build_search(args)
    limit = _build_result_limit(args)
    repos = read_table(spark, args.repos, schemas.REPOS)
    discovery.discover(repos, args.output, args.run_time.date(), search, limit)
    return f"{args.output}/{discovery.run_name(search, args.run_time.date())}"


def merge(spark: SparkSession, args: Namespace) -> str:
    """Fold a folder of CSV catalogs into one that lists each repository once."""
    files = read_input_folder(spark, args.catalogs, args.output)
    catalogs.merge_files(files, f"{args.output}/catalog", f"{args.output}/quarantine")
    return f"{args.output}/catalog"


def enrich(spark: SparkSession, args: Namespace) -> str:
    """Add commit counts to a CSV catalog."""
    return catalogs.enrich_in_place(args.catalog, _read_commits(spark, args), args.cap)


def shard(spark: SparkSession, args: Namespace) -> str:
    """Cut a CSV catalog into work lists."""
    catalog, headers = read_catalog_text(spark, args.catalog)
    if args.commits:
        commits = _read_commits(spark, args)
        catalogs.write_balanced_shards(
            catalog, commits, args.shards, args.output, headers
        )
    else:
        catalogs.write_equal_shards(catalog, args.shards, args.output, headers)
    return args.output


def mirror(spark: SparkSession, args: Namespace) -> str:
    """Clone or update the listed repositories in a folder mounted on all executors."""
    mirror_dir = os.path.abspath(args.output)
    histories.mirror(
        read_catalog(spark, args.catalog), mirror_dir, _build_fetch_policy(args)
    )
    return f"file:{mirror_dir}/histories"


def scan(spark: SparkSession, args: Namespace) -> str:
    """Add the commits of mirrors or of stored bundles to a commit table."""
    if args.mirrors:
        found = read_table(spark, f"file:{os.path.abspath(args.mirrors)}/histories")
    else:
        found = unpack_bundles(read_table(spark, args.bundles, schemas.REPO_BUNDLES))
    histories.scan_commits(found, args.output, args.run_time)
    return f"{args.output}/commits"


def mine(spark: SparkSession, args: Namespace) -> str:
    """Find the listed repositories' matching commits, in a commit table or by fetching them."""
    patterns = _load_patterns(spark, args)
    gate = _build_commit_filter(args)
    run_date = args.run_time.date()
    if args.mirrors:
        places = (args.catalog, os.path.abspath(args.mirrors), args.output)
        histories.mine_remotes(
            spark, *places, run_date, patterns, gate, _build_fetch_policy(args)
        )
    else:
        catalog = read_catalog(spark, args.catalog)
        mining.mine(
            catalog, _read_commits(spark, args), patterns, args.output, run_date, gate
        )
    return f"{args.output}/{mining.result_name(run_date)}"


def follow(spark: SparkSession, args: Namespace) -> str:
    """Keep a table current as files arrive in a folder."""
    table = args.output.rstrip("/")
    interval = args.interval
    quarantine = f"{table}.quarantine"
    if args.table == "results":
        files = read_csv_file_stream(spark, args.arriving)
        queries = start_consolidating(files, table, quarantine, interval)
    elif args.table == "repos":
        pages = read_parquet_stream(spark, args.arriving, schemas.SEARCH_PAGES)
        queries = start_repo_updates(pages, table, quarantine, interval)
    elif args.table == "commit-counts":
        commits = read_parquet_stream(spark, args.arriving, schemas.COMMITS)
        queries = [start_commit_counts(commits, table, interval)]
    else:
        commits = read_parquet_stream(spark, args.arriving, schemas.COMMITS)
        start = start_mining if args.table == "matches" else start_daily_totals
        queries = [
            start(
                commits,
                _load_patterns(spark, args),
                table,
                _build_commit_filter(args),
                interval,
            )
        ]
    await_all(queries)
    return table


def consolidate(spark: SparkSession, args: Namespace) -> str:
    """Merge a folder of result files into one de-duplicated, size-capped dataset."""
    if args.per_file:
        results.merge_per_file(
            read_input_folder(spark, args.results, args.output), args.output
        )
        return args.output
    results.consolidate_folder(
        spark, args.results, args.output, args.run_time, args.size_cap
    )
    return f"{args.output}/{results.merged_name(args.run_time)}"


def study(spark: SparkSession, args: Namespace) -> str:
    """Discover, enrich, shard, mine and consolidate in one resumable run."""
    search = _build_search(args)
    run_date = args.run_time.date()
    run_study(
        read_table(spark, args.repos, schemas.REPOS),
        _read_commits(spark, args),
        _load_patterns(spark, args),
        search,
        args.output,
        run_date,
        shards=args.shards,
        gate=_build_commit_filter(args),
        size_cap=args.size_cap,
        limit=_build_result_limit(args),
    )
    return f"{args.output}/{discovery.run_name(search, run_date)}"


def query(spark: SparkSession, args: Namespace) -> str:
    """Run a ready-made plan over a data folder and store its result as a table."""
    publish_table(all_plans()[args.plan](spark, args.data), args.output)
    return args.output


_PATH_ARGUMENT_HELP = {
    "repos": "Parquet table of repository metadata",
    "catalog": "CSV catalog: a file or a folder",
    "catalogs": "folder of CSV catalogs",
    "commits": "Parquet table of commits",
    "results": "folder of result CSV files",
    "arriving": "folder of Parquet commits or search answers, or of result CSV files",
    "data": "folder that holds the input tables as NAME.parquet",
    "output": "where to write",
}


def _utc_time(text: str) -> datetime:
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC) if moment.tzinfo else moment.replace(tzinfo=UTC)


def _named_file(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if not name or not path:
        raise ArgumentTypeError(f"expected SET=FILE, not {text!r}")
    return name, path


def _add_search_options(parser: ArgumentParser) -> None:
    add, default = parser.add_argument, DEFAULT_SEARCH
    add("--language", default=default.language, help="empty for all (%(default)s)")
    add(
        "--stars", type=int, default=default.stars, help="stars to exceed (%(default)s)"
    )
    add(
        "--forks", type=int, default=default.forks, help="forks to exceed (%(default)s)"
    )
    add(
        "--last-commit",
        type=date.fromisoformat,
        default=default.pushed_after,
        help="day after which the last push must lie (%(default)s)",
    )
    add(
        "--forked",
        type=Forks,
        choices=list(Forks),
        default=default.fork_status,
        help="what to do with repositories that are forks (%(default)s)",
    )
    add("--result-limit", type=int, help="repositories per creation window")
    add("--limit-overall", action="store_true", help="limit the total instead")
    add("--whole-pages", action="store_true", help="raise it to a full 100")


def _add_mining_options(parser: ArgumentParser) -> None:
    add = parser.add_argument
    add(
        "--patterns",
        type=_named_file,
        nargs="+",
        metavar="SET=FILE",
        help="pattern CSV files",
    )
    add(
        "--suffixes",
        nargs="+",
        default=DEFAULT_CANDIDATE_FILTER.suffixes,
        help="endings of source files",
    )
    add(
        "--file-limit",
        type=int,
        default=DEFAULT_CANDIDATE_FILTER.file_limit,
        help="commits must change fewer files (%(default)s)",
    )


def build_parser() -> ArgumentParser:
    """The parser for all commands."""
    parser = ArgumentParser(prog="commitsift", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[SparkSession, Namespace], str], *locations: str
    ) -> ArgumentParser:
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in locations:
            options.add_argument(
                f"--{name}", required=True, help=_PATH_ARGUMENT_HELP[name]
            )
        return options

    answers = command(update, "repos").add_mutually_exclusive_group(required=True)
    answers.add_argument("--pages", help="Parquet table of search answers")
    answers.add_argument("--page-files", help="folder with one JSON file per answer")

    discovering = command(discover, "repos", "output")
    command(merge, "catalogs", "output")
    enriching = command(enrich, "catalog", "commits")
    enriching.add_argument("--cap", type=int, help="greatest count to report")

    sharding = command(shard, "catalog", "output")
    sharding.add_argument(
        "--commits", help="balance by the commits in this table, not by rows"
    )

    mirroring = command(mirror, "catalog", "output")
    scanning = command(scan, "output")
    source = scanning.add_mutually_exclusive_group(required=True)
    source.add_argument("--mirrors", help="output folder of the mirror command")
    source.add_argument("--bundles", help="Parquet table of git bundles")

    batch_mining = command(mine, "catalog", "output")
    source = batch_mining.add_mutually_exclusive_group(required=True)
    source.add_argument("--commits", help=_PATH_ARGUMENT_HELP["commits"])
    source.add_argument(
        "--mirrors", help="mounted folder in which to keep fetched repositories"
    )

    following = command(follow, "arriving", "output")
    tables = ["matches", "daily-totals", "commit-counts", "repos", "results"]
    following.add_argument("table", choices=tables, help="what to keep current")
    following.add_argument(
        "--interval", help="keep polling, for example every '1 minute'"
    )

    consolidating = command(consolidate, "results", "output")
    consolidating.add_argument(
        "--per-file",
        action="store_true",
        help="keep repeats across files, in a Parquet table",
    )

    studying = command(study, "repos", "commits", "output")
    querying = command(query, "data", "output")
    querying.add_argument(
        "plan", choices=sorted(all_plans()), metavar="PLAN", help="%(choices)s"
    )

    for options in (discovering, studying):
        _add_search_options(options)
    for options in (batch_mining, following, studying):
        _add_mining_options(options)
    for options in (mirroring, batch_mining):
        policy = DEFAULT_FETCH_POLICY
        options.add_argument(
            "--protocols", nargs="+", default=policy.protocols, help="allow-list"
        )
        options.add_argument(
            "--attempts", type=int, default=policy.attempts, help="per repository"
        )
    for options in (sharding, studying):
        options.add_argument(
            "--shards", type=int, default=9, help="how many (%(default)s)"
        )
    for options in (consolidating, studying):
        options.add_argument(
            "--size-cap", type=int, default=DEFAULT_SIZE_CAP, help="in bytes"
        )
    for options in (discovering, scanning, batch_mining, consolidating, studying):
        now = datetime.now(UTC)
        options.add_argument(
            "--run-time", type=_utc_time, default=now, help="ISO date or time"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print where its output is."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    print(resolve_location(spark, args.run(spark, args)))
