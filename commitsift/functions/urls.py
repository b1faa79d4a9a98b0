"""Parse repository URLs and derive commit URLs and project names from them."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract,
    regexp_replace,
    right,
    rtrim,
    substring_index,
)

from commitsift.functions.text import empty_to_null

_COMMIT_INFIX = "/commit/"
_HASH_LENGTH = 40
COMMIT_URL_ENDING = rf"{_COMMIT_INFIX}[0-9a-f]{{{_HASH_LENGTH}}}"
_SEGMENT = r"(?>[^/?#]+)"
_REPOSITORY_URL = (
    r"(?U)\A(?=(?>\S*)\z)"
    rf"[A-Za-z][A-Za-z0-9+.-]*://{_SEGMENT}/++({_SEGMENT}/{_SEGMENT})/*+(?:[?#]|\z)"
)


def repo_slug(url: Column | str) -> Column:
    """Extract ``owner/repository`` from a ``scheme://host/owner/repository`` URL; otherwise null.

    The scheme, host, query, fragment and surrounding slashes are dropped. Case and a trailing
    ``.git`` are preserved.
    """
    return empty_to_null(regexp_extract(url, _REPOSITORY_URL, 1))


def project_name(url: Column | str) -> Column:
    """Return the last non-empty segment of a URL, without a trailing ``.git``."""
    return regexp_replace(
        substring_index(rtrim(url, lit("/")), "/", -1), r"\.git\z", ""
    )


def commit_url(
    url: Column | str = "repo_url", commit_hash: Column | str = "commit_hash"
) -> Column:
    """Build a commit URL. The repository URL is not normalized, so it can be extracted again."""
    return concat(url, lit(_COMMIT_INFIX), commit_hash)


def is_commit_url(url: Column) -> Column:
    """Check whether a URL ends with ``/commit/`` followed by a full lowercase hash."""
    return url.rlike(rf"{COMMIT_URL_ENDING}\z")


def extract_repo_url(url: Column) -> Column:
    """Extract the repository URL from a commit URL."""
    return left(url, length(url) - len(_COMMIT_INFIX) - _HASH_LENGTH)


def extract_commit_hash(url: Column) -> Column:
    """Extract the commit hash from a commit URL."""
    return right(url, lit(_HASH_LENGTH))
