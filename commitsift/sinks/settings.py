"""Track the settings used to produce an output, so reruns never mix incompatible results."""

import hashlib

from pyspark.sql import SparkSession

from commitsift import storage

_MARKER_PREFIX = "_SETTINGS-"


def settings_marker(*settings: object) -> str:
    """Return the marker file name for ``settings``, based on a hash of their ``repr``."""
    return _MARKER_PREFIX + hashlib.sha256(repr(settings).encode()).hexdigest()[:16]


def require_same_settings(spark: SparkSession, path: str, *settings: object) -> None:
    """Write a settings marker under ``path`` on the first run; raise if later settings differ."""
    marker = settings_marker(*settings)
    existing = storage.list_names(spark, path, f"{_MARKER_PREFIX}*")
    if not existing:
        storage.touch(spark, f"{path}/{marker}")
    elif existing != [marker]:
        raise ValueError(
            f"{path} belongs to a run with other patterns, suffixes or file limit; "
            "write this run somewhere else"
        )
