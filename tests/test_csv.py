"""Test CSV parsing and writing against Python's csv module. Malformed inputs are synthetic."""

import csv as python_csv
import io
import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import transform

from commitsift.frames import create_literal_df
from commitsift.functions import csv
from commitsift.reports.audits import audit_result_files
from commitsift.sinks.csv import publish_size_capped
from commitsift.sources import csv_files
from commitsift.sources.catalogs import read_catalog
from tests.odd_rows import CATALOG_HEADER
from tests.support import assert_same_rows, list_csv_paths, read_csv_rows

CELL_FRAGMENTS = [
    "a",
    " ",
    ",",
    '"',
    '""',
    "\n",
    "\r\n",
    "\\",
    "#",
    "é",
    "\u2028",
    "\t",
    "null",
]
HEADERS = {"first": "First", "id": "Id", "last": "Last cell"}
SCHEMA = "first string, id bigint, last string"


def parse(spark, texts):
    df = create_literal_df(spark, list(enumerate(texts)), "id int, text string")
    parsed = df.select("id", transform(csv.records("text"), csv.cells))
    return [records for _, records in sorted(parsed.collect())]


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(CELL_FRAGMENTS), max_size=25).map("".join), min_size=30
    )
)
def test_parsing_matches_stdlib_csv_reader(spark, texts):
    expected = [
        list(filter(None, python_csv.reader(io.StringIO(t, newline="")))) for t in texts
    ]
    assert parse(spark, texts) == expected


def test_bare_carriage_return_is_not_a_record_delimiter(spark):
    assert parse(spark, ["a\rb,c\r\r\nd\r"]) == [[["a\rb", "c\r"], ["d\r"]]]


def test_long_inputs_do_not_overflow_stack(spark):
    many_quotes = '"' + 'x""\n' * 200_000 + '"'
    many_cells = '"a",' * 100_000
    (single_cell_row,), (wide_row,) = parse(spark, [many_quotes, many_cells])
    assert single_cell_row == ['x"\n' * 200_000]
    assert len(wide_row) == 100_001


def generate_random_rows(count, longest):
    rng = random.Random(5)

    def generate_text():
        return "".join(
            rng.choices([*CELL_FRAGMENTS, "\r", "🚀", "\0"], k=rng.randint(0, longest))
        )

    return [
        (generate_text(), row_id, rng.choice([generate_text(), None]))
        for row_id in range(count)
    ]


def to_csv_cells(rows):
    return sorted([first, str(row_id), last or ""] for first, row_id, last in rows)


def test_writer_uses_minimal_quoting(spark, tmp_path):
    rows = generate_random_rows(2_000, longest=3)
    publish_size_capped(
        create_literal_df(spark, rows, SCHEMA), str(tmp_path), headers=HEADERS
    )
    (path,) = list_csv_paths(tmp_path)
    file_rows = read_csv_rows(path)
    assert sorted(file_rows[1:]) == to_csv_cells(rows)

    def quote(cell):
        return (
            '"' + cell.replace('"', '""') + '"' if set(cell) & set(',"\r\n') else cell
        )

    assert path.read_bytes().decode() == "".join(
        ",".join(map(quote, r)) + "\n" for r in file_rows
    )


def test_writer_respects_size_limit_without_excess_files(spark, tmp_path, as_if_large):
    max_bytes = 4_096
    large_rows = [("w" * size, -size, None) for size in (2_000, 2_100, 4_000, 20_000)]
    rows = generate_random_rows(1_500, longest=60) + large_rows
    publish_size_capped(
        create_literal_df(spark, rows, SCHEMA),
        str(tmp_path),
        max_bytes,
        headers=HEADERS,
    )
    files = {path: read_csv_rows(path) for path in list_csv_paths(tmp_path)}
    assert sorted(
        row for file_rows in files.values() for row in file_rows[1:]
    ) == to_csv_cells(rows)
    for path, file_rows in files.items():
        assert file_rows[0] == list(HEADERS.values())
        assert path.stat().st_size <= max_bytes or len(file_rows) == 2
    assert len(files) <= 1.5 * sum(path.stat().st_size for path in files) / max_bytes


def test_writer_rejects_size_limit_smaller_than_header(spark, tmp_path):
    with pytest.raises(ValueError, match="no room"):
        publish_size_capped(
            create_literal_df(spark, [], SCHEMA), str(tmp_path), 10, headers=HEADERS
        )


def test_chunked_read_matches_whole_file_read(spark, tmp_path, monkeypatch):
    rng = random.Random(8)
    folder = tmp_path / "C++ 100% results"
    folder.mkdir()
    for index, size in enumerate([0, 20, 3_000, 9_000]):
        random_text = "".join(rng.choices(CELL_FRAGMENTS, k=size))
        (folder / f"{index}.csv").write_bytes(
            f"{random_text}\n".encode() if size else b""
        )
    monkeypatch.setattr(csv_files, "_LINES_PER_BLOCK", 3)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    try:
        chunks = csv_files.read_csv_files(spark, str(folder), whole_file_bytes=500)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    whole_files = csv_files.read_csv_files(spark, str(folder))
    assert whole_files.count() == 4 and chunks.count() > 100
    assert_same_rows(
        csv_files.split_records(chunks), csv_files.split_records(whole_files)
    )
    assert_same_rows(audit_result_files(chunks), audit_result_files(whole_files))
    assert ("0.csv", 0) in audit_result_files(whole_files).select(
        "file_name", "size_bytes"
    ).collect()


def test_chunked_catalog_read_applies_header_to_all_chunks(
    spark, tmp_path, monkeypatch
):
    records = "".join(f'{n},a,"two\nlines",1,1,,url,note,{2 * n}\n' for n in range(200))
    (tmp_path / "list.csv").write_text(
        f"{CATALOG_HEADER},Notes,CommitNumber\n{records}"
    )
    monkeypatch.setattr(csv_files, "_LINES_PER_BLOCK", 7)
    monkeypatch.setitem(
        csv_files.read_csv_files.__kwdefaults__, "whole_file_bytes", 100
    )
    catalog = read_catalog(spark, str(tmp_path)).select("serial_no", "commit_number")
    assert sorted(catalog.collect()) == [(n, 2 * n) for n in range(200)]
