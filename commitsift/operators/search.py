"""Search repository metadata and rank the hits into a numbered catalog."""

import calendar
import math
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from enum import StrEnum
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    least,
    lit,
    lower,
    pmod,
)

from commitsift.functions.dates import to_utc_date, utc_midnight
from commitsift.functions.logic import all_of, any_of, matching_labels
from commitsift.operators.ordering import (
    greatest_per_group,
    top_per_group,
    with_position,
)
from commitsift.schemas import CATALOG_COLUMNS

PAGE_SIZE = 100
FIRST_DAY = date(2010, 1, 1)

# Maps the hosting service's field names to catalog column names.
CATALOG_COLUMN_MAPPING = {
    "stargazers_count": "stars",
    "forks_count": "forks",
    "pushed_at": "last_commit",
    "html_url": "repo_url",
}

_ONE_DAY = timedelta(days=1)


class Forks(StrEnum):
    """How a search handles repositories that are forks."""

    INCLUDED = "included"
    EXCLUDED = "excluded"
    ONLY = "only"


def _created_between(first_day: date, last_day: date) -> Column:
    created_at = col("created_at")
    return (created_at >= utc_midnight(first_day)) & (
        created_at < utc_midnight(last_day + _ONE_DAY)
    )


@dataclass(frozen=True)
class Search:
    """Repository search criteria. Unset filters are skipped, and null values fail their filter.

    ``stars`` and ``forks`` are exclusive lower bounds. Dates are whole UTC days, and a creation
    date range with only one bound is ignored.
    """

    language: str | None = None
    stars: int | None = None
    forks: int | None = None
    pushed_after: date | None = None
    created_from: date | None = None
    created_to: date | None = None
    fork_status: Forks = Forks.INCLUDED

    def filters(self) -> dict[str, Column]:
        """Return the condition of each active filter, keyed by name."""
        filters = {}
        if self.fork_status != Forks.INCLUDED:
            filters["fork_status"] = col("fork") == (self.fork_status == Forks.ONLY)
        if self.stars is not None:
            filters["stars"] = col("stargazers_count") > self.stars
        if self.forks is not None:
            filters["forks"] = col("forks_count") > self.forks
        if self.pushed_after:
            filters["pushed"] = col("pushed_at") >= utc_midnight(
                self.pushed_after + _ONE_DAY
            )
        if self.created_from and self.created_to:
            filters["created"] = _created_between(self.created_from, self.created_to)
        if self.language:
            filters["language"] = lower("language") == self.language.lower()
        return filters

    def condition(self) -> Column:
        """Return whether a repository passes every filter."""
        return all_of(self.filters().values())


DEFAULT_SEARCH = Search(
    language="Python",
    stars=20,
    forks=0,
    pushed_after=FIRST_DAY,
    fork_status=Forks.EXCLUDED,
)


@dataclass(frozen=True)
class CreationWindows:
    """Tumbling windows of creation dates from ``start`` (inclusive) to ``horizon`` (exclusive).

    Any remaining days before the horizon form a final, shorter window only if ``include_partial``
    is set.
    """

    horizon: date
    start: date = FIRST_DAY
    days: int = 15
    include_partial: bool = False

    @classmethod
    def for_run(cls, run_date: date, min_age_months: int = 6) -> Self:
        """Create the windows for a run, excluding repositories too new to have gained stars."""
        year, month_index = divmod(
            run_date.year * 12 + run_date.month - 1 - min_age_months, 12
        )
        _, month_length = calendar.monthrange(year, month_index + 1)
        return cls(date(year, month_index + 1, min(run_date.day, month_length)))

    @property
    def count(self) -> int:
        """The number of windows."""
        num_windows = max(0, (self.horizon - self.start).days) / self.days
        return (
            math.ceil(num_windows) if self.include_partial else math.floor(num_windows)
        )

    @property
    def last_day(self) -> date:
        """The last day of the last window."""
        return (
            min(self.start + timedelta(days=self.count * self.days), self.horizon)
            - _ONE_DAY
        )

    def covers(self) -> Column:
        """Return whether a repository was created within any window."""
        return _created_between(self.start, self.last_day)

    def window_start(self) -> Column:
        """Compute the first day of a repository's window arithmetically, avoiding a range join."""
        day = to_utc_date("created_at")
        return date_sub(day, pmod(datediff(day, lit(self.start)), lit(self.days)))

    def assign(self, repos: DataFrame) -> DataFrame:
        """Keep the repositories created within a window and add its ``window_start``."""
        return repos.filter(self.covers()).withColumn(
            "window_start", self.window_start()
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return one row per window, with its inclusive start and end dates."""
        window_no = col("id").cast("int")
        first_day = date_add(lit(self.start), window_no * self.days)
        full_window_end = date_add(first_day, self.days - 1)
        return spark.range(0, self.count, numPartitions=1).select(
            window_no.alias("window_no"),
            first_day.alias("window_start"),
            least(full_window_end, lit(self.last_day)).alias("window_end"),
            (full_window_end > lit(self.last_day)).alias("is_partial"),
        )


@dataclass(frozen=True)
class ResultLimit:
    """Limit on the repositories a discovery run keeps: all for None or 0, and none if negative.

    The limit applies to each creation window unless ``per_window`` is false. ``whole_pages``
    rounds it up to a multiple of the page size, matching what a paginated crawl would fetch.
    """

    count: int | None = None
    per_window: bool = True
    whole_pages: bool = False

    @property
    def rows(self) -> int | None:
        """The number of rows to keep, or None for all."""
        if not self.count:
            return None
        count = max(self.count, 0)
        return math.ceil(count / PAGE_SIZE) * PAGE_SIZE if self.whole_pages else count


NO_LIMIT = ResultLimit()


def _star_order() -> list[Column | str]:
    return [desc("stargazers_count"), "html_url", "repo_id"]


def top_repos_by_stars(repos: DataFrame, limit: int, within: list[str]) -> DataFrame:
    """Return the ``limit`` most-starred repositories of each group, with their ``star_rank``."""
    return top_per_group(repos, limit, "star_rank", _star_order(), within)


def rank_by_stars(repos: DataFrame, within: list[str]) -> DataFrame:
    """Add every repository's ``star_rank`` within its group, breaking ties by URL and ID."""
    return with_position(repos, "star_rank", _star_order(), within)


def number_hits(
    repos: DataFrame,
    search: Search,
    windows: CreationWindows,
    limit: ResultLimit = NO_LIMIT,
) -> DataFrame:
    """Return the search hits with a ``serial_no`` ordered by window, then by stars descending."""
    hits = windows.assign(repos.filter(search.condition()))
    if limit.rows is not None:
        hits = top_repos_by_stars(
            hits, limit.rows, ["window_start"] if limit.per_window else []
        )
    projected = hits.drop("language", "created_at", "fork", "fetched_at")
    numbered = with_position(projected, "serial_no", ["window_start", *_star_order()])
    return numbered.withColumnsRenamed(CATALOG_COLUMN_MAPPING)


def build_catalog(
    repos: DataFrame,
    search: Search,
    windows: CreationWindows,
    limit: ResultLimit = NO_LIMIT,
) -> DataFrame:
    """Build the catalog for a search, sorted by ``serial_no``, with each row's ``window_start``."""
    return number_hits(repos, search, windows, limit).select(
        *CATALOG_COLUMNS, "window_start"
    )


def run_searches(repos: DataFrame, searches: Mapping[str, Search]) -> DataFrame:
    """Run several named searches in one scan, returning one row per ``search_name`` and hit."""
    conditions = {name: search.condition() for name, search in searches.items()}
    hits = repos.filter(any_of(list(conditions.values())))
    return hits.select(
        explode(matching_labels(conditions, "string")).alias("search_name"), "*"
    )


def deduplicate_by_url(repos: DataFrame) -> DataFrame:
    """Deduplicate by ``html_url``, keeping the highest ``repo_id`` when a URL was reused."""
    return greatest_per_group(repos, ["html_url"], ["repo_id"])
