"""Synthetic input tables covering edge cases. Malformed text is intentional."""

import json

from commitsift.schemas import CATALOG_HEADERS, RESULT_HEADERS
from tests.support import HOST, REPO_URL, parse_utc, commit, entry, repo, sha

CLONE_URL = f"{HOST}/other/repo.git"
TRAILING_SLASH_URL = f"{HOST}/owner/repo/"
CATALOG_HEADER = ",".join(CATALOG_HEADERS.values())
RESULT_HEADER = ",".join(RESULT_HEADERS.values())
SPECIAL_CHARS_TEXT = ' "quoted", back\\slash\r\nsecond\rline 高速化 🚀 '


def link(name, repo_url=REPO_URL) -> str:
    return f"{repo_url}/commit/{sha(name)}"


def page(page_id, body, page_no=1, crawl_id=1, **overrides) -> dict:
    return {
        "page_id": page_id,
        "crawl_id": crawl_id,
        "language": "C",
        "window_start": parse_utc("2010-01-01").date(),
        "page_no": page_no,
        "fetched_at": parse_utc("2024-03-01"),
        "status_code": 200,
        "has_next": True,
        "body": (
            json.dumps({"items": body}, indent=1) if isinstance(body, list) else body
        ),
    } | overrides


def make_result_file(file_id, file_name, *records, collected_at="2024-01-01") -> dict:
    content = "\r\n".join(records)
    return {
        "file_id": file_id,
        "file_name": file_name,
        "collected_at": parse_utc(collected_at),
        "content": content,
    }


def make_catalog_file(file_id, date_stamp, *records, folder="lists") -> dict:
    return {
        "file_id": file_id,
        "folder": folder,
        "file_name": f"repositories_C++_{date_stamp}.csv",
        "content": "\n".join([CATALOG_HEADER, *records]),
    }


def make_file_version(name, path, source_before, source_after, read_error=None) -> dict:
    return {
        "repo_url": REPO_URL,
        "commit_hash": sha(name),
        "path": path,
        "source_before": source_before,
        "source_after": source_after,
        "read_error": read_error,
    }


def make_review(name, is_performance, category=None) -> dict:
    return {
        "repo_url": REPO_URL,
        "commit_hash": sha(name),
        "is_performance": is_performance,
        "category": category,
    }


REPOS = [
    repo(1, description=SPECIAL_CHARS_TEXT),
    repo(2, stargazers_count=20),
    repo(3, forks_count=0),
    repo(4, fork=True),
    repo(5, pushed_at=parse_utc("2010-01-01 23:59:59.999999")),
    repo(6, pushed_at=parse_utc("2010-01-02"), description=""),
    repo(7, pushed_at=None, language=None),
    repo(8, language="PYTHON", created_at=parse_utc("2010-01-15 23:59:59")),
    repo(9, language=" Python"),
    repo(10, created_at=parse_utc("2009-12-31 23:59:59")),
    repo(11, created_at=parse_utc("2010-01-16")),
    repo(12, created_at=parse_utc("2023-09-19 23:59:59")),
    repo(13, created_at=parse_utc("2023-09-20")),
    repo(14, created_at=parse_utc("2023-09-30")),
    repo(15, html_url=f"{HOST}/owner/repo1"),
    repo(16, html_url=f"{HOST}/owner/\uff5e"),
    repo(17, html_url=f"{HOST}/owner/🚀"),
    repo(18, html_url=f"{HOST}/owner/repo11", stargazers_count=3, language="Unknown"),
    repo(20, html_url=REPO_URL, language="Cuda", stargazers_count=1001),
    repo(
        21,
        html_url=REPO_URL,
        language="CUDA",
        created_at=parse_utc("2020-04-07 23:59:59"),
    ),
    repo(22, html_url=CLONE_URL, language="cuda", stargazers_count=1001),
]

_URLS = [
    *(
        REPO_URL,
        None,
        REPO_URL,
        TRAILING_SLASH_URL,
        CLONE_URL,
        "",
        "to be added",
        f"{REPO_URL} ",
        f"{REPO_URL}?tab=a/b#top",
    ),
    *(
        "http://old.example.org:8080//owner/repo",
        f"{HOST}/owner//repo",
        f"{HOST}/owner",
    ),
    *(
        f"{REPO_URL}/tree/main",
        "git@git.example.com:owner/repo.git",
        f"{HOST}/Owner/Repo",
    ),
    *(f"{HOST}/owner/repo7", f"{REPO_URL}\n"),
]
_TEXTS = [
    SPECIAL_CHARS_TEXT,
    "",
    None,
    "null",
    "NA",
    "#hash",
    '"',
    '""',
    "\\",
    "\n",
    " ",
]
CATALOG = [
    {
        "serial_no": 3 * index - 2,
        "name": _TEXTS[-index % len(_TEXTS)],
        "description": _TEXTS[index % len(_TEXTS)],
        "stars": [None, -1, 2**63 - 1][index % 3],
        "forks": index,
        "last_commit": [parse_utc("2021-03-14 02:30:00.999"), None][index % 2],
        "repo_url": url,
    }
    for index, url in enumerate(_URLS)
]

_NINE_FILE_PATHS = [f"doc{index}.md" for index in range(8)] + ["a.c"]
_REVERT_MESSAGE = f"This reverts commit {sha(1)[:7]}.\nThis reverts commit {sha(1)}"
COMMITS = [
    *[
        commit(
            1,
            "cut the latency; fix data race",
            files=[entry("a.c", 3, 9), entry("a.c")],
        )
    ]
    * 3,
    commit(
        1, "cut the latency; fix data race", repo_url=CLONE_URL, author_name=" ADA "
    ),
    commit(1, "cut the latency", repo_url=TRAILING_SLASH_URL, author_name="ÄDA"),
    commit(
        2,
        "🚀🚀🚀\r\ncut\r\x85\u2028latency\r\nx",
        _NINE_FILE_PATHS,
        [1],
        author_name=None,
    ),
    commit(
        3,
        "cut latency",
        [*_NINE_FILE_PATHS, "b.h"],
        [2, 1],
        commit_date=parse_utc("2020-01-31"),
    ),
    commit(
        4,
        None,
        ["a.c"],
        [3, "gone", None],
        commit_date=parse_utc("2020-01-31 00:00:01"),
    ),
    commit(5, "", parents=[4], files=None, commit_date=parse_utc("1970-01-01")),
    commit(6, "cut latency", [], [5], commit_date=parse_utc("2091-01-01")),
    commit(7, "cut latency", ["a.cc", "a.C", "a.h.in", "x.c/y", "a.c\n"], [6]),
    commit(
        8,
        "perf: lazy",
        files=[None, entry(None), entry("i.cu", None, None)],
        author_name="",
    ),
    commit(
        9, "first\nperf: not at the start", commit_date=parse_utc("2024-02-29 00:00:00")
    ),
    commit(10, "CUT Latency"),
    commit(11, "cut\nlatency"),
    commit(12, "Cut\nlatency İİİ"),
    commit(13, _REVERT_MESSAGE, commit_date=parse_utc("2019-12-31 23:59:00")),
    commit(14, f"This reverts commit {sha(1)}0 This reverts commit {sha(2)[:6]}"),
    commit(
        15, f"lazy. This reverts commit {sha(15)} This reverts commit {sha(1)[:12]}"
    ),
    commit(
        16, "move", files=[entry("b.py", old_path="a.c"), entry("0.c", old_path="b.py")]
    ),
    commit(17, "cut latency", files=[entry("a.c", 0, 0, "0.c"), entry("b.py", 0, 0)]),
    commit(
        18, "cut latency", repo_url="/", ingested_at=parse_utc("2024-03-02 23:59:59")
    ),
    commit(19, "x" * 50_000 + " lazy", commit_date=parse_utc("2020-12-01")),
    commit(20, "lazy", commit_date=parse_utc("2024-02-29"), repo_url=CLONE_URL),
    commit(
        20, "lazy", commit_date=parse_utc("2024-02-29"), repo_url=f"{HOST}/third/#party"
    ),
]

_SEARCH_ITEM = {
    "id": 1,
    "name": 'a "b"\n',
    "pushed_at": "2020-01-31T08:00:00Z",
    "topics": ["x"],
}
SEARCH_PAGES = [
    page(
        1,
        [
            _SEARCH_ITEM,
            {"id": 1, "name": "again", "fork": True},
            {"name": "no id"},
            None,
        ],
    ),
    page(2, json.dumps({"items": [_SEARCH_ITEM, _SEARCH_ITEM]})[:-20], page_no=2),
    page(3, [{"id": 100, "stargazers_count": 5}], page_no=2),
    page(4, [{"id": 100, "stargazers_count": 6}], page_no=2),
    page(5, [{"id": 101}], page_no=2, status_code=403),
    page(
        6,
        [{"id": 2, "name": "stale"}],
        page_no=4,
        has_next=False,
        fetched_at=parse_utc("2024-02-01"),
    ),
    page(7, None, crawl_id=2, status_code=None),
    page(8, "<html>", crawl_id=2),
    page(9, '[{"items": []}]', crawl_id=2),
    page(10, '{"items": [{"id": 5}]} trailing', crawl_id=2),
    page(11, '{"items": [{"id": 5}, {"id": oops}, {"id": 6}], "a": {}}', crawl_id=2),
    page(12, "", crawl_id=2),
    page(13, None, crawl_id=2),
    page(14, "null", crawl_id=2),
    page(15, " {}\n", crawl_id=3),
    page(16, '{"items": null}', crawl_id=3, page_no=2),
    page(17, [], crawl_id=3, page_no=3, has_next=False),
    page(18, [{"id": 102, "forks_count": "many"}, 7], crawl_id=3, page_no=4),
    page(19, '{"items": {"id": 9}}', crawl_id=4, page_no=2),
    page(20, '{"items":[{"id":1}]},"total_count":5', crawl_id=2),
    page(21, '{"items":[{"id":1}]},"is_closed":true} and more', crawl_id=2),
]

_FULL_RESULT_RECORD = (
    f'repo,{link(1)},x,"two\r\nlines, ""quoted""",2020-01-31T08:00:00Z, Ada ,1,2,3,4'
)
RESULT_FILES = [
    make_result_file(
        1,
        "result_01012024_a_p2.csv",
        RESULT_HEADER,
        f"repo,{link(1)},1,2,3,4",
        "",
        _FULL_RESULT_RECORD,
    ),
    make_result_file(
        2,
        "result_01012024_b_p2.csv",
        _FULL_RESULT_RECORD,
        RESULT_HEADER,
        _FULL_RESULT_RECORD,
        "a log line",
        " ",
    ),
    make_result_file(
        3,
        "deduplicated_result_01012024_a_p10.csv",
        f"repo,{link(2)},1,2,3,4,,,,",
        f"repo,{link(2)},01,2,3,4",
        f",{link(2)},5,6,7,8",
        f"repo,{link('unknown')},1,2,3,4",
        f"#repo,{link(3, CLONE_URL)},,,2020-02-30T08:00:00Z,,1,2,3,4",
        f"repo,{link(8)},many,2,3,4",
        f"repo,{link(8)},-1,2,3,4",
        f"repo,{link(8)},1,2,3,{'9' * 19}",
        f"repo,{link(8).upper()},1,2,3,4",
        f"repo,{link(8)},1,2,3,4,",
        f'repo,"{link(8)}\n",1,2,3,4',
    ),
    make_result_file(
        4,
        "merged_20240101000000_2.csv",
        _FULL_RESULT_RECORD,
        f'repo,{link(4)},x,"cut off\n1,2',
    ),
    make_result_file(5, "result_01012024_c_p1.csv"),
    make_result_file(6, "result_01012024_d_p1.csv", '"Project Name",other'),
    make_result_file(
        7,
        "result_01012023_a_p10.csv",
        f"r,{link(2)},9,9,9,9",
        collected_at="2023-01-01",
    ),
]

CATALOG_FILES = [
    make_catalog_file(
        1,
        "01022024",
        f"1,a,,6,0,,{REPO_URL},5,6",
        f"2,b,,1,0,,{REPO_URL}",
        "3,c,,1,1,,new",
    ),
    make_catalog_file(
        2,
        "12312023",
        f'1,null," two\nlines, ""quoted""",5,0,2020-01-31T08:00:00Z,{REPO_URL}\r',
        f"2,b,,many,0,,{CLONE_URL}",
        "3,c,,1,1,2020-02-30T08:00:00Z,bad-date",
        "4,d,,1,1,,",
        "5,short",
        "6,e,,1,1,,dropped",
    ),
    make_catalog_file(3, "01022024"),
    make_catalog_file(4, "02302024", "1,e,,1,1,,dropped", "2,f,,0,0,,undated"),
    make_catalog_file(5, "01012024", f"1,z,,9,9,,{TRAILING_SLASH_URL}", folder="alone"),
    {"file_id": 6, "folder": "empty", "file_name": "notes.csv", "content": ""},
]

_PATTERNS = [
    ("p1", "lazy"),
    ("p2", "(cut|reduce).*latency"),
    ("p2", r"^perf(\([a-z]+\))?:"),
    ("p2", "the latency"),
    ("p3", "data race|deadlock"),
    ("p3", "data race|deadlock"),
    ("p4", "never hits "),
]
_PATTERN_DRAFTS = [
    (
        "mixed",
        'lazy\r\n\r\n"x{2,3}"\n(wide{1,2})\n#[0-9]+\n,remark\n*stalls\n[open\n latency',
    ),
    ("mixed", "lazy\nLazy"),
    ("unused", ""),
]

TABLES = {
    "repos": REPOS,
    "repo_catalog": CATALOG,
    "commits": COMMITS,
    "search_pages": SEARCH_PAGES,
    "result_files": RESULT_FILES,
    "catalog_files": CATALOG_FILES,
    "message_patterns": [
        {"pattern_id": 10 * index, "pattern_set": name, "pattern": pattern}
        for index, (name, pattern) in enumerate(_PATTERNS)
    ],
    "pattern_files": [
        {
            "file_id": index,
            "pattern_set": name,
            "file_name": f"{index}.csv",
            "content": content,
        }
        for index, (name, content) in enumerate(_PATTERN_DRAFTS)
    ],
    "repo_bundles": [
        {"bundle_id": 1, "repo_url": f"{HOST}/only/null-bundle", "bundle": None},
        {"bundle_id": 2, "repo_url": f"{HOST}/owner/repo7", "bundle": b"not a bundle"},
    ],
    "file_versions": [
        *[
            make_file_version(
                1, "a.c", "a\r\nMutex\nb\nb\n\n", "b\na\nthread\nthread\r\r\n\r"
            )
        ]
        * 2,
        make_file_version(1, "b.h", None, "ATOMIC\n \n"),
        make_file_version(1, "c.py", None, "thread"),
        make_file_version(2, "a.c", "x", None, read_error="unreadable"),
        make_file_version(8, "i.cu", None, None),
    ],
    "commit_reviews": [
        *(
            make_review(1, True, "io"),
            make_review(1, True, "gpu"),
            make_review(1, False),
            make_review(1, None),
        ),
        *(
            make_review(2, True),
            make_review(2, False),
            make_review(3, False),
            make_review(4, True, "loop"),
        ),
        *(make_review(8, None), make_review("unknown", True, "memory")),
    ],
}
