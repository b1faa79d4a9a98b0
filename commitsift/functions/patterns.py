"""Named sets of commit-message patterns."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from commitsift import schemas
from commitsift.frames import create_literal_df
from commitsift.functions import regex
from commitsift.functions.logic import any_of, matching_labels

PERFORMANCE_SET = "p2"


@dataclass(frozen=True, order=True)
class Pattern:
    """A case-sensitive regular expression that can match anywhere in a message."""

    pattern_id: int
    pattern_set: str
    text: str

    @cached_property
    def hit(self) -> Column:
        """Whether the pattern matches the ``message`` column."""
        return regex.occurs(col("message"), self.text)


class PatternSets:
    """Validated patterns, grouped into independent sets, as expressions over ``message``.

    The patterns become literals in the query plan: each is compiled once per task, and all sets
    are evaluated in a single pass with no join. ``names`` may add empty sets, which match nothing
    but still appear in reports.
    """

    def __init__(self, patterns: Iterable[Pattern], names: Iterable[str] = ()):
        self.patterns = sorted(patterns)
        self.names = sorted(
            {*names, *(pattern.pattern_set for pattern in self.patterns)}
        )
        errors = [
            f"{pattern.text!r} in set {pattern.pattern_set} is {reason}"
            for pattern in self.patterns
            if (reason := regex.problem(pattern.text))
        ]
        if errors:
            raise ValueError("Unusable patterns: " + "; ".join(errors))

    def __repr__(self) -> str:
        regexes_by_set = {
            name: sorted({pattern.text for pattern in self.members(name)})
            for name in self.names
        }
        return f"PatternSets.of({regexes_by_set})"

    @classmethod
    def of(cls, regexes_by_set: Mapping[str, Sequence[str]]) -> Self:
        """Build sets from regex strings, assigning pattern IDs from 1 in input order."""
        pairs = [
            (name, text) for name, regexes in regexes_by_set.items() for text in regexes
        ]
        return cls(
            (Pattern(pattern_id, *pair) for pattern_id, pair in enumerate(pairs, 1)),
            regexes_by_set,
        )

    def members(self, name: str) -> list[Pattern]:
        """Return the patterns in the given set, ordered by ID."""
        return [pattern for pattern in self.patterns if pattern.pattern_set == name]

    def matches(self, name: str) -> Column:
        """Check whether any pattern in the given set matches."""
        return any_of([pattern.hit for pattern in self.members(name)])

    def matches_any(self) -> Column:
        """Check whether any pattern in any set matches."""
        return any_of([pattern.hit for pattern in self.patterns])

    def matched_sets(self) -> Column:
        """Return the sorted names of the matching sets."""
        return matching_labels(
            {name: self.matches(name) for name in self.names}, "string"
        )

    def hit_ids(self, name: str | None = None) -> Column:
        """Return the sorted IDs of the matching patterns, optionally restricted to one set."""
        patterns = self.patterns if name is None else self.members(name)
        return matching_labels(
            {pattern.pattern_id: pattern.hit for pattern in patterns}, "bigint"
        )

    def all_names(self) -> Column:
        """Return all set names as an array literal."""
        return lit(self.names).cast("array<string>")

    def names_frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``pattern_set`` row per set."""
        return create_literal_df(
            spark, [(name,) for name in self.names], "pattern_set string"
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with one ``pattern_id, pattern_set, pattern`` row per pattern."""
        rows = [
            (pattern.pattern_id, pattern.pattern_set, pattern.text)
            for pattern in self.patterns
        ]
        return create_literal_df(spark, rows, schemas.MESSAGE_PATTERNS)
