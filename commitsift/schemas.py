"""Schemas of the tables and headers of the CSV files that the jobs exchange."""

REPOS = """
    repo_id bigint, name string, description string, stargazers_count bigint, forks_count bigint,
    pushed_at timestamp, html_url string, language string, created_at timestamp, fork boolean,
    fetched_at timestamp
"""
SEARCH_PAGES = """
    page_id bigint, crawl_id bigint, language string, window_start date, page_no int,
    fetched_at timestamp, status_code int, has_next boolean, body string
"""
CATALOG = """
    serial_no bigint, name string, description string, stars bigint, forks bigint,
    last_commit timestamp, repo_url string
"""
CHANGED_FILES = """
    array<struct<
        path: string, old_path: string, change_type: string, additions: bigint, deletions: bigint
    >>
"""
COMMITS = f"""
    repo_url string, commit_hash string, parents array<string>, message string,
    commit_date timestamp, author_name string, files {CHANGED_FILES}, ingested_at timestamp
"""
MATCHES = """
    pattern_set string, repo_url string, commit_hash string, project_name string,
    commit_url string, message string, commit_date timestamp, author_name string,
    additions bigint, deletions bigint, lines_changed bigint, files_changed bigint
"""
REPO_BUNDLES = "bundle_id bigint, repo_url string, bundle binary"
FILE_VERSIONS = """
    repo_url string, commit_hash string, path string, source_before string, source_after string,
    read_error string
"""
COMMIT_REVIEWS = (
    "repo_url string, commit_hash string, is_performance boolean, category string"
)
MESSAGE_PATTERNS = "pattern_id bigint, pattern_set string, pattern string"
CATALOG_FILES = "file_id bigint, folder string, file_name string, content string"
PATTERN_FILES = "file_id bigint, pattern_set string, file_name string, content string"
RESULT_FILES = (
    "file_id bigint, file_name string, collected_at timestamp, content string"
)

# One hash in two repositories is two commits.
COMMIT_KEY = ["repo_url", "commit_hash"]
MATCH_KEY = ["pattern_set", *COMMIT_KEY]
FILE_KEY = [*COMMIT_KEY, "path"]

# The commit key for joins and groupings. Sorts compare the first bytes of the first key before
# anything else, and those are the same in all URLs.
HASH_FIRST_KEY = ["commit_hash", "repo_url"]

CHANGE_METRICS = ["additions", "deletions", "lines_changed", "files_changed"]

# Display headers of catalog files and result files, by column, in file order.
CATALOG_HEADERS = {
    "serial_no": "Serial No",
    "name": "Name",
    "description": "Description",
    "stars": "Stars",
    "forks": "Forks",
    "last_commit": "Last Commit",
    "repo_url": "Repository URL",
}
ENRICHED_CATALOG_HEADERS = {**CATALOG_HEADERS, "commit_number": "CommitNumber"}
RESULT_HEADERS = {
    "project_name": "Project Name",
    "commit_url": "Commit URL",
    "commit_hash": "Commit Hash",
    "message": "Message",
    "commit_date": "Commit Date",
    "author_name": "Author Name",
    "additions": "Additions",
    "deletions": "Deletions",
    "lines_changed": "Lines changed",
    "files_changed": "Files Changed",
}

CATALOG_COLUMNS = list(CATALOG_HEADERS)
MATCH_COLUMNS = [
    *MATCH_KEY,
    *(name for name in RESULT_HEADERS if name not in MATCH_KEY),
]
