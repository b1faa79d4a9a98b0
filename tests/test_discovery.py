from datetime import date
from pathlib import Path

import pytest

from commitsift.jobs.discovery import publish_crawl_catalogs, discover, upsert_repos
from commitsift.operators.search import (
    DEFAULT_SEARCH,
    CreationWindows,
    ResultLimit,
    Search,
    build_catalog,
)
from commitsift.schemas import CATALOG_HEADERS
from commitsift.sinks.tables import read_table
from commitsift.sources.catalogs import read_catalog
from commitsift.sources.search_pages import explode_page_items, parse_pages
from tests import odd_rows
from tests.odd_rows import page
from tests.support import (
    assert_same_rows,
    parse_utc,
    collect_sorted_column,
    list_csv_paths,
    read_csv_rows,
    repo,
    table,
)

RUN_DATE = date(2024, 3, 31)
HEADER = list(CATALOG_HEADERS.values())


@pytest.mark.parametrize(
    ("run_date", "horizon"),
    [
        ("2024-03-31", "2023-09-30"),
        ("2024-08-31", "2024-02-29"),
        ("2024-06-15", "2023-12-15"),
    ],
)
def test_horizon_is_six_calendar_months_before_run_date(run_date, horizon):
    assert (
        CreationWindows.for_run(date.fromisoformat(run_date)).horizon.isoformat()
        == horizon
    )


def test_partial_windows_are_excluded_by_default():
    horizon = date(2010, 2, 14)
    complete_only = CreationWindows(horizon)
    with_partial = CreationWindows(horizon, include_partial=True)
    assert (complete_only.count, complete_only.last_day) == (2, date(2010, 1, 30))
    assert (with_partial.count, with_partial.last_day) == (3, date(2010, 2, 13))


def test_search_ignores_unset_filters_and_incomplete_creation_range(spark):
    repos = table(spark, "repos", odd_rows.REPOS)
    search = Search(language="", created_from=date(2030, 1, 1))
    assert repos.filter(search.condition()).count() == len(odd_rows.REPOS)


@pytest.mark.parametrize(
    ("limit", "kept_per_window"),
    [
        (ResultLimit(), [250, 5]),
        (ResultLimit(0), [250, 5]),
        (ResultLimit(-1), [0, 0]),
        (ResultLimit(120), [120, 5]),
        (ResultLimit(120, whole_pages=True), [200, 5]),
        (ResultLimit(120, per_window=False), [115, 5]),
    ],
)
def test_result_limits(spark, limit, kept_per_window):
    stars = [range(300, 50, -1), range(905, 900, -1)]
    days = [parse_utc("2010-01-01"), parse_utc("2010-01-16")]
    repos = [
        repo(n, stargazers_count=n, created_at=day)
        for counts, day in zip(stars, days)
        for n in counts
    ]
    windows = CreationWindows.for_run(RUN_DATE)
    catalog = build_catalog(
        table(spark, "repos", repos), DEFAULT_SEARCH, windows, limit
    )
    expected = [
        n for counts, top_n in zip(stars, kept_per_window) for n in counts[:top_n]
    ]
    assert sorted(catalog.select("serial_no", "stars").collect()) == list(
        enumerate(expected, 1)
    )


def test_discovery_writes_sorted_catalog_and_overwrites_on_rerun(
    spark, tmp_path, as_if_large
):
    repos = table(
        spark, "repos", [repo(n, stargazers_count=100 + n) for n in range(40)]
    )
    location = tmp_path / "repositories_Python_03312024"
    discover(repos, str(tmp_path), RUN_DATE)
    files = [read_csv_rows(path) for path in list_csv_paths(location)]
    assert len(files) > 1 and all(rows[0] == HEADER for rows in files)
    assert [int(row[0]) for rows in files for row in rows[1:]] == list(range(1, 41))
    assert files[0][1][3:6] == ["139", "1", "2020-01-01T00:00:00Z"]

    discover(repos, str(tmp_path), RUN_DATE, Search("Python", stars=1_000))
    assert [read_csv_rows(path) for path in list_csv_paths(location)] == [[HEADER]]


def test_rerun_overwrites_only_crawl_partitions_in_input(spark, tmp_path):
    output = str(tmp_path / "catalogs")
    quarantine = str(tmp_path / "quarantine")
    failed_page = page(3, None, crawl_id=3, status_code=502)
    initial_pages = [
        page(1, [{"name": "old"}]),
        page(2, [{"name": "other"}], crawl_id=2),
        failed_page,
    ]
    for pages in (
        initial_pages,
        initial_pages,
        [page(4, [{"name": "new"}]), failed_page],
    ):
        publish_crawl_catalogs(table(spark, "search_pages", pages), output, quarantine)

    def read_names(crawl_id):
        folder = Path(output, f"crawl_id={crawl_id}")
        return [row[1] for path in folder.glob("*.csv") for row in read_csv_rows(path)]

    assert [read_names(n) for n in (1, 2, 3)] == [
        ["Name", "new"],
        ["Name", "other"],
        ["Name"],
    ]
    assert collect_sorted_column(read_catalog(spark, output), "name") == [
        "new",
        "other",
    ]
    assert read_table(spark, quarantine).select("page_id", "error_kind").collect() == [
        (3, "http")
    ]


def test_fail_fast_raises_on_malformed_page(spark):
    valid_page = page(1, [{"id": 1}])
    truncated_page = page(2, '{"items": [')
    assert (
        explode_page_items(
            parse_pages(table(spark, "search_pages", [valid_page]), True)
        ).count()
        == 1
    )
    with pytest.raises(Exception, match="Search page 2 is bad: json"):
        explode_page_items(
            parse_pages(
                table(spark, "search_pages", [valid_page, truncated_page]), True
            )
        ).collect()


def test_upsert_repos_is_idempotent(spark, tmp_path):
    pages = table(spark, "search_pages", odd_rows.SEARCH_PAGES)
    repos = table(spark, "repos", odd_rows.REPOS)
    first_run, second_run = (
        upsert_repos(
            pages, str(tmp_path / "repos"), str(tmp_path / "quarantine"), initial=repos
        )
        for _ in range(2)
    )
    assert_same_rows(second_run.drop("outcome"), first_run.drop("outcome"))
    assert "inserted" in collect_sorted_column(
        first_run, "outcome"
    ) and "inserted" not in collect_sorted_column(second_run, "outcome")
