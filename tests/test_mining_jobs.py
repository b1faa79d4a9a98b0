from datetime import date

import pytest

from commitsift.functions.patterns import PatternSets
from commitsift.jobs import mining, study
from commitsift.operators.mining import CommitGate, build_match_records
from commitsift.operators.search import ResultLimit, Search
from commitsift.schemas import RESULT_HEADERS
from commitsift.sinks.tables import read_table
from commitsift.sources.csv_files import read_csv_files
from tests import odd_rows
from tests.odd_rows import link
from tests.support import (
    REPO_URL,
    parse_utc,
    collect_sorted_column,
    commit,
    list_csv_paths,
    read_csv_records,
    read_csv_rows,
    entry,
    repo,
    sha,
    table,
)

RUN_DATE = date(2024, 3, 31)


@pytest.fixture
def patterns():
    return PatternSets.of({"p1": ["lazy"], "p2": ["faster"], "p3": []})


@pytest.fixture
def catalog(spark):
    return table(spark, "repo_catalog", [{"serial_no": 1, "repo_url": REPO_URL}])


def test_mine_writes_full_records_and_supports_reruns(
    spark, tmp_path, catalog, patterns
):
    first_commit = commit(
        1, "lazy, faster", files=[entry("a.c", 5, 2), entry("README", 1, None)]
    )
    rows = [first_commit, commit(2, "faster", repo_url="unlisted")]
    for batch in (rows, [*rows, commit(3, "faster")]):
        commits = table(spark, "commits", batch)
        run = mining.mine(catalog, commits, patterns, str(tmp_path), RUN_DATE)
    assert run.counts == {"p1": 1, "p2": 2, "p3": 0}
    assert read_table(spark, str(tmp_path / "matches")).count() == 3
    p1_path = list_csv_paths(tmp_path / "result_03312024")[0]
    assert p1_path.parent.name == "pattern_set=p1"
    assert read_csv_rows(p1_path) == [
        list(RESULT_HEADERS.values()),
        [
            "repo",
            link(1),
            sha(1),
            "lazy, faster",
            "2020-01-01T00:00:00Z",
            "Ada",
            *"6282",
        ],
    ]


def test_suffixes_and_file_limit_are_configurable(spark, patterns):
    rows = [
        commit(1, "lazy", ["a.rs"]),
        commit(2, "lazy", ["a.rs", "b.rs"]),
        commit(3, "lazy"),
    ]
    candidate_filter = CommitGate(suffixes=(".rs",), file_limit=2)
    matches = build_match_records(
        table(spark, "commits", rows), patterns, gate=candidate_filter
    )
    assert collect_sorted_column(matches, "commit_hash") == [sha(1)]


def test_skipped_patterns_and_listings_are_reported(spark, tmp_path, caplog):
    names = ["catalog_files", "pattern_files", "commits"]
    mining.mine_from_lists(
        *(table(spark, n, odd_rows.TABLES[n]) for n in names), str(tmp_path)
    )
    assert "Skipping malformed pattern '(wide{1' (0.csv, record 3)" in caplog.messages
    assert read_table(spark, str(tmp_path / "skipped_patterns")).count() == 4
    assert collect_sorted_column(
        read_table(spark, str(tmp_path / "skipped_listings")), "record"
    ) == ["5,short"]


def test_incremental_run_skips_previously_mined_commits(
    spark, tmp_path, catalog, patterns
):
    existing_file = tmp_path / "result_01012024_a_p1.csv"
    existing_file.write_text(f"repo,{link(1)},1,0,1,1\n")
    commits = table(
        spark, "commits", [commit(1, "faster"), commit(2, 'faster\r\n"x", y')]
    )

    def run_job():
        files = read_csv_files(spark, str(tmp_path))
        matches = mining.mine_new_commits(
            catalog, commits, patterns, files, str(tmp_path), RUN_DATE
        )
        return collect_sorted_column(matches, "commit_hash")

    assert [run_job(), run_job()] == [[sha(2)], []]
    assert existing_file.read_text() == f"repo,{link(1)},1,0,1,1\n"


def test_overlapping_daily_loads_leave_earlier_partitions_unchanged(
    spark, tmp_path, patterns
):
    rows = [
        commit(n, "lazy", ingested_at=parse_utc(f"2024-03-0{n // 2 + 1} 23:30"))
        for n in range(6)
    ]
    location = tmp_path / "matches"
    mining.append_daily_runs(table(spark, "commits", rows[:3]), patterns, str(location))
    day1_files = sorted((location / "run_date=2024-03-01").rglob("*"))
    stored_df = mining.append_daily_runs(
        table(spark, "commits", rows), patterns, str(location)
    )
    assert collect_sorted_column(stored_df, "commit_hash") == sorted(map(sha, range(6)))
    assert (
        day1_files
        and sorted((location / "run_date=2024-03-01").rglob("*")) == day1_files
    )


def test_reload_appends_only_new_commits(spark, tmp_path):
    rows = [commit(1, paths=["a.c", "a.c"]), commit(2, paths=[]), commit(3)]
    for batch in (rows[:2] * 2, rows, rows):
        changes = mining.load_commits(table(spark, "commits", batch), str(tmp_path))
    assert changes.count() == read_table(spark, str(tmp_path / "commits")).count() == 3


def test_load_commits_rejects_schema_mismatch(spark, tmp_path):
    batch_df = table(spark, "commits", []).drop("parents")
    batch_df = batch_df.withColumn("commit_date", batch_df.commit_date.cast("string"))
    with pytest.raises(ValueError, match="parents is absent.*commit_date is string"):
        mining.load_commits(batch_df, str(tmp_path))


def test_skipped_source_files_are_reported_with_a_reason(spark, tmp_path, patterns):
    commits = table(spark, "commits", [commit(2, "lazy", ["a.c", "b.c", "c.md"])])
    versions = table(spark, "file_versions", odd_rows.TABLES["file_versions"])
    mining.export_source_pairs(commits, patterns, versions, str(tmp_path))
    skipped_df = read_table(spark, str(tmp_path / "skipped")).select(
        "path", "skip_reason"
    )
    assert dict(skipped_df.collect()) == {"a.c": "unreadable", "b.c": "missing"}


def test_review_sheet_contains_link_and_message(spark, tmp_path, patterns):
    commits = table(spark, "commits", [commit(1, "lazy\nloading")])
    mining.write_review_sheet(
        commits, patterns, table(spark, "commit_reviews", []), str(tmp_path)
    )
    (sheet_path,) = list_csv_paths(tmp_path)
    assert read_csv_rows(sheet_path)[1:] == [["1", "1", link(1), "lazy\nloading", ""]]


def test_failed_study_resumes_from_first_incomplete_stage(spark, tmp_path, patterns):
    repos = table(spark, "repos", [repo(1, html_url=REPO_URL), repo(2)])
    commits = table(
        spark, "commits", [commit(1, "lazy, faster"), commit(2, "lazy"), commit(3)]
    )
    settings = (patterns, Search("Python"), str(tmp_path), RUN_DATE)
    with pytest.raises(ValueError, match="number of shards"):
        study.run_study(repos, commits, *settings, shards=0)

    resumed = study.run_study(repos.limit(0), commits, *settings)
    assert list(resumed.stage_rows.values()) == [2, 2, 2, 3, 3]
    assert collect_sorted_column(resumed.matches, "commit_number") == [3, 3, 3]
    (root,) = tmp_path.iterdir()
    assert not [*root.glob("*/version-000002-*"), *root.glob(".*.replaced-*")]
    assert (
        sum(
            len(read_csv_rows(path)) - 1
            for path in list_csv_paths(root / "consolidated")
        )
        == 3
    )
    assert read_csv_rows(list_csv_paths(root / "shards")[0])[0][-1] == "CommitNumber"


def test_study_recomputes_when_settings_change(spark, tmp_path, patterns):
    repos = table(
        spark, "repos", [repo(1, html_url=REPO_URL, stargazers_count=30), repo(2)]
    )
    commits = table(spark, "commits", [commit(1, "lazy"), commit(2, "eager")])

    def run_job(patterns, search=Search("Python"), **options):
        run = study.run_study(
            repos, commits, patterns, search, str(tmp_path), RUN_DATE, **options
        )
        records = read_csv_records(
            tmp_path / "repositories_Python_03312024" / "consolidated"
        )
        assert [row[3] for row in records] == collect_sorted_column(
            run.matches, "message"
        )
        return run.stage_rows["discover"], collect_sorted_column(run.matches, "message")

    assert run_job(patterns) == (2, ["lazy"])
    assert run_job(PatternSets.of({"p1": ["eager"]})) == (2, ["eager"])
    assert run_job(patterns, limit=ResultLimit(1)) == (1, ["lazy"])
    assert run_job(patterns, Search("Python", stars=50)) == (0, [])


def test_mine_rejects_same_run_date_with_different_settings(
    spark, tmp_path, catalog, patterns
):
    commits = table(spark, "commits", [commit(1, "lazy")])
    output = str(tmp_path)
    new_patterns = PatternSets.of({"p1": ["eager"]})
    mining.mine(catalog, commits, patterns, output, RUN_DATE)
    for pattern_sets, candidate_filter in (
        (new_patterns, CommitGate()),
        (patterns, CommitGate(file_limit=3)),
    ):
        with pytest.raises(ValueError, match="other patterns"):
            mining.mine(
                catalog, commits, pattern_sets, output, RUN_DATE, candidate_filter
            )
    assert mining.mine(
        catalog, commits, new_patterns, output, date(2024, 4, 1)
    ).counts == {"p1": 0}
