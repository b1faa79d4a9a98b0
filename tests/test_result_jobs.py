import random
from collections import defaultdict

import pytest

from commitsift.jobs import results
from commitsift.plans.results import EXPORT_SIZE_CAP, write_size_capped
from commitsift.plans.statements import build_statement
from commitsift.schemas import MATCH_COLUMNS
from commitsift.sinks.tables import read_table
from commitsift.sources.results import (
    get_invalid_records,
    parse_valid_result_records,
    parse_result_files,
    parse_with_partial_dedup,
)
from tests import odd_rows
from tests.support import (
    assert_same_rows,
    parse_utc,
    list_csv_paths,
    run_sql,
    sha,
    table,
)

RUN_TIME = parse_utc("2024-03-31 08:09:10")


def test_folder_consolidation_matches_table_consolidation_and_round_trips(
    spark, tmp_path
):
    raw = tmp_path / "raw"
    output = tmp_path / "raw-output"
    raw.mkdir()
    for file in odd_rows.RESULT_FILES:
        (raw / file["file_name"]).write_bytes(file["content"].encode())
    original_paths = sorted(raw.rglob("*"))
    files = table(spark, "result_files", odd_rows.RESULT_FILES)
    expected = results.consolidate(files, str(tmp_path / "expected"), RUN_TIME)

    for _ in range(2):
        merged_df = results.consolidate_folder(
            spark, str(raw), str(output), RUN_TIME, size_cap=500
        )
        assert_same_rows(merged_df, expected)
    assert sorted(raw.rglob("*")) == original_paths

    merged_dir = output / "merged_20240331080910"
    assert all(path.stat().st_size <= 500 for path in list_csv_paths(merged_dir))
    round_trip_df = results.consolidate_folder(
        spark, str(merged_dir), str(tmp_path / "again"), RUN_TIME
    )
    assert_same_rows(round_trip_df, expected)
    quarantine_df = read_table(spark, f"{merged_dir}.quarantine")
    assert ("result_01012024_b_p2.csv", "a log line") in quarantine_df.select(
        "file_name", "record"
    ).collect()


def result_files(spark, contents: list[str]):
    rows = [
        {
            "file_id": file_id,
            "file_name": f"result_{file_id}_p{file_id % 2}.csv",
            "content": content,
        }
        for file_id, content in enumerate(contents)
    ]
    return table(spark, "result_files", rows)


def test_duplicate_valid_records_are_parsed_once(spark):
    url = f"https://example.org/a/b/commit/{sha(1)}"
    valid_records = [
        f'b,{url},h,"two,\nlines",,me,1,2,3,4',
        f"b,{url},1,2,3,4",
        f"b,{url},1,2,3,4,,,,",
    ]
    files = result_files(spark, ["\n".join([*valid_records, "a log line"] * 50)] * 4)
    layout_counts = dict(
        parse_with_partial_dedup(files).groupBy("layout").count().collect()
    )
    assert layout_counts == {"full": 2, "legacy": 4, "bad": 200}


def test_deduplication_preserves_distinct_records_and_lineage(spark, tmp_path):
    # The records are synthetic and deliberately corrupted.
    rng, url = random.Random(0), f"u/commit/{sha(1)}"
    layouts = [
        ["p", url, *fields]
        for fields in ("hmda1234", "1234", [*"1234", "", "", "", ""])
    ]
    mutations = [
        '"{}"',
        '"{}',
        '{}"',
        '"{},"',
        '""{}',
        '"{}"",',
        "{},",
        "{}\r",
        "",
        "9" * 19,
    ]

    def generate_record() -> str:
        templates = ["{}"] * 60 + mutations
        return ",".join(
            rng.choice(templates).format(field) for field in rng.choice(layouts)
        )

    files = result_files(
        spark, ["\n".join(generate_record() for _ in range(5)) for _ in range(2_000)]
    )
    merged_df = results.consolidate(files, str(tmp_path), RUN_TIME)
    assert_same_rows(
        merged_df, parse_valid_result_records(files).select(MATCH_COLUMNS).distinct()
    )
    quarantine_df = read_table(
        spark, f"{tmp_path}/{results.merged_name(RUN_TIME)}.quarantine"
    )
    assert_same_rows(quarantine_df, get_invalid_records(parse_result_files(files)))


def test_rejects_output_path_inside_input_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="must lie outside"):
        results.consolidate_folder(
            spark, f"{tmp_path}/", f"file:{tmp_path}/a/../b", RUN_TIME
        )


def test_backfill_is_idempotent(spark, tmp_path):
    files = table(spark, "result_files", odd_rows.RESULT_FILES)
    commits = table(spark, "commits", odd_rows.COMMITS)
    first_df, second_df = (
        results.backfill(files, commits, str(tmp_path)) for _ in range(2)
    )
    assert_same_rows(second_df, first_df)


def test_sample_data_export_respects_size_cap(spark, data_root):
    def get_field_size(value):
        text = "" if value is None else str(value)
        return len(text.encode()) + (
            2 + text.count('"') if set(text) & set(',"\r\n') else 0
        )

    expected = []
    for row in run_sql(
        data_root / "sf0.01", build_statement("project_match_record")
    ).to_pylist():
        row["commit_date"] = f"{row['commit_date']:%Y-%m-%dT%H:%M:%SZ}"
        expected.append(
            (row["commit_url"], sum(map(get_field_size, row.values())) + len(row))
        )

    index = write_size_capped(spark, str(data_root / "sf0.01")).collect()
    record_sizes = [
        (f"{row.repo_url}/commit/{row.commit_hash}", row.record_bytes) for row in index
    ]
    assert sorted(record_sizes) == sorted(expected)
    file_sizes = defaultdict(int)
    for row in index:
        file_sizes[row.file_name] += row.record_bytes
    assert max(file_sizes.values()) + len(odd_rows.RESULT_HEADER) + 1 <= EXPORT_SIZE_CAP
    assert len(file_sizes) <= 1 + 3 * sum(file_sizes.values()) / EXPORT_SIZE_CAP
