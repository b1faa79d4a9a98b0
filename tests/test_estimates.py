"""Test approximate and iterative reports against exact results computed locally."""

import re
from collections import defaultdict

import pytest

from commitsift.plans import patterns
from commitsift.plans.statements import build_statement
from tests.support import run_sql


@pytest.fixture
def data_dir(data_root):
    return data_root / "sf0.01"


def exact(data_dir, query_name):
    return run_sql(data_dir, build_statement(query_name)).to_pylist()


def compute_true_rates(data_dir):
    messages = [row["message"] for row in exact(data_dir, "select_candidate_commits")]
    valid_patterns = defaultdict(list)
    for row in exact(data_dir, "scan_pattern_files"):
        if row["pattern_status"] == "ok":
            valid_patterns[row["pattern_set"]].append(row["pattern"])

    def compute_match_rate(regexes):
        matches = (
            m is not None and any(re.search(regex, m) for regex in regexes)
            for m in messages
        )
        return sum(matches) / len(messages)

    return {
        name: (len(regexes), compute_match_rate(regexes))
        for name, regexes in valid_patterns.items()
    }


def test_estimated_rates_match_exact_rates(spark, data_root):
    data_dir = data_root / "sf0.1"
    expected = compute_true_rates(data_dir)
    estimates = patterns.estimate_pattern_rates(spark, str(data_dir)).collect()
    assert {row.pattern_set for row in estimates} > expected.keys()
    for name, *metrics in estimates:
        assert metrics == pytest.approx(expected.get(name, (0, 0)))
