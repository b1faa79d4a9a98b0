"""Helpers for combining any number of boolean conditions."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import array, array_except, lit, when


def any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR; false if empty. The expression tree is balanced to limit depth."""
    if len(conditions) <= 1:
        return conditions[0] if conditions else lit(False)
    middle = len(conditions) // 2
    return any_of(conditions[:middle]) | any_of(conditions[middle:])


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if empty."""
    return reduce(operator.and_, conditions, lit(True))


def matching_labels(conditions: Mapping[str | int, Column], label_type: str) -> Column:
    """Return an array of the labels whose conditions are true, in input order."""
    labels = array(*(when(condition, label) for label, condition in conditions.items()))
    # array_compact would give the same result, but disables codegen for its argument.
    return array_except(labels.cast(f"array<{label_type}>"), lit([None]))
