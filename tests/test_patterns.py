import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from commitsift.frames import create_literal_df
from commitsift.functions import regex, text
from commitsift.functions.default_patterns import default_pattern_sets
from commitsift.functions.patterns import PatternSets
from commitsift.operators.mining import build_match_records
from commitsift.reports.patterns import explain_matches, near_misses
from commitsift.sources.patterns import load_pattern_files, read_pattern_files
from tests.support import collect_sorted_column, commit, sha, table

PATTERN_FRAGMENTS = [
    *"aabbB. ^$|?*+(){}-é🚀",
    *(
        "{2}",
        "{1,2}",
        "{,2}",
        r"\.",
        r"\(",
        r"\w",
        r"\b",
        r"\Z",
        r"\x61",
        "(?:",
        "(?!",
        "(?P<n>",
    ),
    *("[ab]", "[^a]", "[[]", "[]a]", "[a&&b]", "[A-Z]", r"[\]|]"),
]
MESSAGE_FRAGMENTS = [*"aaabbAB .(){}[]&-éÉ🚀", "\n", "\r", "\x85", "\u2028"]


def make_text_strategy(fragments, max_size):
    return st.lists(st.sampled_from(fragments), max_size=max_size).map("".join)


@pytest.fixture(scope="module")
def samples():
    rng = random.Random(6)
    candidates = (
        "".join(rng.choices(PATTERN_FRAGMENTS, k=rng.randint(1, 5))) for _ in range(700)
    )
    patterns = sorted({pattern for pattern in candidates if not regex.problem(pattern)})
    quantified = (
        f"({pattern}|b){rng.choice(['*a', '+', '{2,}'])}" for pattern in patterns[::3]
    )
    patterns += [pattern for pattern in quantified if not regex.problem(pattern)]
    messages = {
        "".join(rng.choices(MESSAGE_FRAGMENTS, k=rng.randint(0, 10)))
        for _ in range(300)
    }
    return patterns, sorted(messages)


def evaluate_expression(spark, messages, expression):
    df = create_literal_df(
        spark, [(message,) for message in messages], "message string"
    )
    return dict(df.select("message", expression).collect())


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_pattern_matches_agree_with_python_re(spark, samples):
    patterns, messages = samples
    hits = evaluate_expression(
        spark, messages, PatternSets.of({"all": patterns}).hit_ids()
    )
    for message in messages:
        expected = [pattern for pattern in patterns if re.search(pattern, message)]
        assert [
            patterns[pattern_id - 1] for pattern_id in hits[message]
        ] == expected, message


@pytest.mark.filterwarnings("ignore::FutureWarning")
def test_case_insensitive_matching_is_ascii_only(spark, samples):
    patterns, messages = samples
    patterns = [pattern for pattern in patterns if not re.search(r"\\[wb]", pattern)]
    lowercased = text.ascii_lower("message")
    match_flags = array(
        *(regex.occurs_in_any_case(lowercased, pattern) for pattern in patterns)
    )
    for message, hits in evaluate_expression(spark, messages, match_flags).items():
        expected = [
            p for p in patterns if re.search(p, message, re.IGNORECASE | re.ASCII)
        ]
        assert [
            pattern for pattern, hit in zip(patterns, hits) if hit
        ] == expected, message


@pytest.mark.filterwarnings("ignore::FutureWarning")
@settings(max_examples=2_000, deadline=None, database=None)
@given(
    make_text_strategy(PATTERN_FRAGMENTS, 6), make_text_strategy(MESSAGE_FRAGMENTS, 8)
)
def test_substring_prefilter_has_no_false_negatives(pattern, message):
    if not regex.problem(pattern) and re.search(pattern, message):
        literals = regex.required_literals(pattern)
        assert not literals or any(literal in message for literal in literals)


@pytest.mark.parametrize(
    ("pattern", "literals"),
    [
        ("(cut|reduce).*latency", ["latency"]),
        ("data race|deadlock", ["data race", "deadlock"]),
        (r"saves? [0-9]+\.5", ["save"]),
        ("fast|[0-9]+", []),
        ("(?i)fast", []),
    ],
)
def test_required_literals(pattern, literals):
    assert regex.required_literals(pattern) == literals


@pytest.mark.parametrize(
    "pattern", ["(a", "a)", "[a", "a]", "*a", "a|+b", "(?)", "{2}a", "^*"]
)
def test_malformed_pattern_error_includes_pattern_and_set_name(pattern):
    with pytest.raises(
        ValueError, match=re.escape(f"{pattern!r} in set bad is malformed")
    ):
        PatternSets.of({"good": ["fine"], "bad": [pattern]})


def test_backreference_numbering_is_preserved(spark):
    pattern_sets = PatternSets.of({"twice": ["(x)y", r"(ab)\1"], "none": []})
    matches = evaluate_expression(
        spark, ["abab", "abx", None], pattern_sets.matched_sets()
    )
    assert matches == {"abab": ["twice"], "abx": [], None: []}


def test_default_pattern_sets(spark):
    expected = {
        "use delayed shape evaluation": ["p1"],
        "lazy evaluation is more efficient": ["p1", "p2"],
        "add call-by-need thunks": ["p1"],
        "observed a 2x speed-up": ["p2"],
        "vectorized loop improves decode": ["p2"],
        "fixed the fast path": ["p2"],
        "improved performance": ["p2"],
        "more\refficient": ["p2"],
        "Improve Performance": [],
        "improve docs\n\nperformance unchanged": [],
        "fixes the fast path": [],
        "efficient and more": [],
    }
    pattern_sets = default_pattern_sets()
    assert [len(pattern_sets.members(name)) for name in pattern_sets.names] == [3, 16]
    assert evaluate_expression(spark, expected, pattern_sets.matched_sets()) == expected


def test_loads_pattern_files_from_disk(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'"x{1,3}"\r\n\r\n#z ,remark\n(open\n#z ')
    (tmp_path / "b.csv").touch()
    files = read_pattern_files(
        spark, {name: str(tmp_path / f"{name}.csv") for name in "ab"}
    )
    pattern_sets = load_pattern_files(files)
    assert pattern_sets.names == ["a", "b"]
    assert [pattern.text for pattern in pattern_sets.patterns] == ["x{1,3}", "#z "]
    with pytest.raises(ValueError, match="malformed"):
        load_pattern_files(files, skip_unusable=False)


@pytest.mark.parametrize(
    "pattern",
    [
        "cut([a-z]| )*latency",
        "cut( [a-z]+)+ latency",
        r"cut(\w| ){2,}latency",
        "cut.{9,99999}cy",
    ],
)
def test_repeated_groups_on_very_long_messages(spark, pattern):
    line = "cut" + " the" * 24_000 + " latency"
    messages = [
        "é\n" + line,
        line.upper(),
        line.replace(" ", "\n", 1),
        "latency cut",
        None,
    ]
    commits = table(
        spark, "commits", [commit(n, message) for n, message in enumerate(messages)]
    )
    pattern_sets = PatternSets.of({"p": [pattern]})
    assert collect_sorted_column(
        build_match_records(commits, pattern_sets), "commit_hash"
    ) == [sha(0)]
    assert explain_matches(commits, pattern_sets).select(
        "line_no", "line_text"
    ).collect() == [(2, line)]
    reasons = dict(
        near_misses(commits, pattern_sets).select("commit_hash", "reason").collect()
    )
    assert reasons == {sha(1): "case", sha(2): "line_break"}
