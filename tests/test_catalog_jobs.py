import random
from collections import Counter
from datetime import date

import pytest

from commitsift.jobs import catalogs
from commitsift.operators.catalog import assign_balanced_shards
from commitsift.sinks.csv import publish_catalog
from commitsift.sinks.tables import read_table
from commitsift.sources.catalogs import read_catalog
from tests import odd_rows
from tests.odd_rows import CATALOG_HEADER
from tests.support import (
    REPO_URL,
    assert_same_rows,
    collect_sorted_column,
    commit,
    list_csv_paths,
    read_csv_rows,
    table,
)


def listings(spark, urls):
    rows = [{"serial_no": 7 * n + 1, "repo_url": url} for n, url in enumerate(urls)]
    return table(spark, "repo_catalog", rows)


def test_enrich_in_place_keeps_extra_columns_and_writes_one_count_column(
    spark, tmp_path
):
    path = tmp_path / "list.csv"
    original = (
        f"{CATALOG_HEADER},CommitNumber,Notes v1.0,CommitNumber\r\n"
        '10,b,,many,0,,nowhere,1,"keep, me",2\r\n'
        f"9,a, x ,007,0,,{REPO_URL},1,,2\r\n"
    ).encode()
    path.write_bytes(original)
    for count in (2, 3):
        catalogs.enrich_in_place(
            str(path), table(spark, "commits", [*map(commit, range(count))])
        )
        assert read_csv_rows(path) == [
            [*CATALOG_HEADER.split(","), "Notes v1.0", "CommitNumber"],
            ["9", "a", " x ", "007", "0", "", REPO_URL, "", str(count)],
            ["10", "b", "", "many", "0", "", "nowhere", "keep, me", ""],
        ]
    assert collect_sorted_column(
        read_catalog(spark, str(path)).dropna(subset="commit_number"), "serial_no"
    ) == [9]
    assert original in [
        backup.read_bytes() for backup in tmp_path.glob(".list.csv.replaced-*")
    ]

    with path.open("a") as file:
        file.write("11,added by hand,,1,1,,elsewhere,,\n")
    assert collect_sorted_column(read_catalog(spark, str(path)), "serial_no") == [
        9,
        10,
        11,
    ]


def test_catalog_directory_is_enriched_in_place_and_remains_editable(spark, tmp_path):
    folder = publish_catalog(listings(spark, [REPO_URL]), str(tmp_path / "list"))
    catalogs.enrich_in_place(folder, table(spark, "commits", [commit(1)]))
    (path,) = list_csv_paths(folder)
    assert [row[-1] for row in read_csv_rows(path)] == ["CommitNumber", "1"]
    path.write_text(path.read_text() + "2,added by hand,,1,1,,elsewhere,\n")
    assert collect_sorted_column(read_catalog(spark, folder), "repo_url") == [
        "elsewhere",
        REPO_URL,
    ]


def test_enrich_in_place_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text(CATALOG_HEADER)
    (tmp_path / "b.csv").write_text(f"{CATALOG_HEADER},Notes")
    with pytest.raises(ValueError, match="same header"):
        catalogs.enrich_in_place(str(tmp_path), table(spark, "commits", []))


def test_equal_shards_have_one_file_each_and_are_overwritten_on_rerun(
    spark, tmp_path, as_if_large
):
    def read_serial_numbers():
        rows_by_shard = {
            path.parent.name: read_csv_rows(path)[1:]
            for path in list_csv_paths(tmp_path)
        }
        assert len(rows_by_shard) == len(list_csv_paths(tmp_path))
        return [[int(row[0]) for row in rows] for rows in rows_by_shard.values()]

    catalogs.write_equal_shards(listings(spark, "abcdefghij"), 3, str(tmp_path))
    assert read_serial_numbers() == [[1, 8, 15, 22], [29, 36, 43], [50, 57, 64]]
    catalogs.write_equal_shards(listings(spark, [None, None]), 3, str(tmp_path))
    assert read_serial_numbers() == [[1], [8]]


@pytest.mark.parametrize(
    "sizes",
    [
        [5, 0, 2],
        [10] * 9 + [9] * 9,
        [0] * 19,
        [900] + [3] * 40,
        [int(random.Random(seed).paretovariate(1.1)) for seed in range(200)],
    ],
    ids=["few", "even", "unscanned", "one giant", "long tail"],
)
def test_balanced_shards_stay_within_load_bound(spark, sizes):
    urls = [f"url{index}" for index in range(len(sizes))]
    history = [
        commit(n, repo_url=url) for url, size in zip(urls, sizes) for n in range(size)
    ]
    catalog = listings(spark, [*urls, None, urls[0]])
    commits = table(spark, "commits", history * 2)
    assignments = sorted(assign_balanced_shards(catalog, commits, 9).collect())
    assert [row[:2] for row in assignments] == sorted(
        (u, size + 1) for u, size in zip(urls, sizes)
    )
    shard_loads = Counter()
    for row in assignments:
        shard_loads[row.shard] += row.weight
    weights = sorted((row.weight for row in assignments), reverse=True) + [0] * 9
    assert set(shard_loads) <= set(range(9))
    assert max(shard_loads.values()) <= max(weights[0], sum(weights) / 9 + weights[9])
    assert (
        sorted(assign_balanced_shards(catalog.repartition(3), commits, 9).collect())
        == assignments
    )


def test_balanced_shards_deduplicate_urls(spark, tmp_path):
    catalog = listings(spark, [REPO_URL, "b", REPO_URL, None])
    catalogs.write_balanced_shards(
        catalog, table(spark, "commits", [commit(1)]), 4, str(tmp_path)
    )
    shards = [read_csv_rows(path)[1:] for path in list_csv_paths(tmp_path)]
    assert [[(row[0], row[6]) for row in rows] for rows in shards] == [
        [("1", REPO_URL)],
        [("8", "b")],
    ]


def test_refresh_is_idempotent(spark, tmp_path):
    repos = table(spark, "repos", odd_rows.REPOS)
    catalog = table(spark, "repo_catalog", odd_rows.CATALOG)
    first_run, second_run = (
        catalogs.refresh(repos, str(tmp_path), date(2024, 3, 31), initial=catalog)
        for _ in range(2)
    )
    assert "added" in collect_sorted_column(
        first_run, "outcome"
    ) and "added" not in collect_sorted_column(second_run, "outcome")
    assert_same_rows(second_run.drop("outcome"), first_run.drop("outcome"))


def test_table_export_is_lossless(spark, tmp_path):
    catalog = table(spark, "repo_catalog", odd_rows.CATALOG)
    catalogs.export(catalog, str(tmp_path))
    assert_same_rows(read_table(spark, str(tmp_path / "table")), catalog)


def test_invalid_catalog_records_are_quarantined_verbatim(spark, tmp_path):
    catalogs.validate_files(
        table(spark, "catalog_files", odd_rows.CATALOG_FILES), str(tmp_path)
    )
    assert collect_sorted_column(read_table(spark, str(tmp_path)), "record") == [
        f"2,b,,many,0,,{odd_rows.CLONE_URL}",
        "3,c,,1,1,2020-02-30T08:00:00Z,bad-date",
        "4,d,,1,1,,",
        "5,short",
    ]
