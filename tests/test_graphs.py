"""Test generations, connected components and follow-ups against brute force, using small blocks."""

import random
from datetime import timedelta
from graphlib import TopologicalSorter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from commitsift.frames import create_literal_df
from commitsift.operators import follow_ups as follow_up_module
from commitsift.operators.components import connected_components
from commitsift.operators.follow_ups import follow_ups
from commitsift.operators.generations import compute_generations
from commitsift.storage import materialize
from tests import odd_rows
from tests.support import HOST, parse_utc, commit, collect_dicts, table

START_TIME = parse_utc("2020-01-01")


def key(row):
    return row["repo_url"], row["commit_hash"]


def brute_force_generations(commits):
    commit_keys = {key(row) for row in commits}
    parents = {
        key(row): {(row["repo_url"], p) for p in row["parents"]} & commit_keys
        for row in commits
    }
    generations = {}
    for node in TopologicalSorter(parents).static_order():
        generations[node] = 1 + max(
            (generations[parent] for parent in parents[node]), default=0
        )
    return generations


def history(size, get_parents, get_hour_offset=lambda index: index):
    return [
        commit(
            n,
            parents=get_parents(n),
            commit_date=START_TIME + timedelta(hours=get_hour_offset(n)),
        )
        for n in range(size)
    ]


def build_commit_histories():
    rng = random.Random(2)
    return {
        "odd rows": (odd_rows.COMMITS, 3),
        "chain": (history(1_500, lambda n: [n - 1]), 20),
        "chain with random clocks": (
            history(250, lambda n: [n - 1], lambda _: rng.random()),
            60,
        ),
        "criss-cross merges": (history(600, lambda n: [n - 2, n - 3, "missing"]), 50),
        "one parent of all": (history(300, lambda n: [0] if n else []), 20),
        "very wide": (
            history(240, lambda n: [n - rng.randint(1, 40) for _ in range(4)]),
            100,
        ),
    }


@pytest.mark.parametrize("shape", build_commit_histories())
def test_generations_match_brute_force(spark, shape):
    commits, block_size = build_commit_histories()[shape]
    actual = collect_dicts(
        compute_generations(table(spark, "commits", commits), block_size)
    )
    expected = brute_force_generations(commits)
    assert sorted((key(row), row["generation"]) for row in actual) == sorted(
        expected.items()
    )


def brute_force_components(edges):
    labels = {
        (scope, node): node
        for scope, *endpoints in edges
        if len(set(endpoints)) == 2
        for node in endpoints
    }
    changed = True
    while changed:
        changed = False
        for scope, src, dst in edges:
            if labels.get((scope, src)) != labels.get((scope, dst)):
                min_label = min(labels[scope, src], labels[scope, dst])
                labels[scope, src] = labels[scope, dst] = min_label
                changed = True
    return sorted((*node, label) for node, label in labels.items())


@pytest.mark.parametrize("block_size", [60, 10_000])
def test_connected_components_match_brute_force(spark, block_size):
    rng = random.Random(3)
    nodes = [f"n{node_id}" for node_id in rng.sample(range(1_000), 200)]
    edges = [("path", src, dst) for src, dst in zip(nodes, nodes[1:])]
    edges += [("star", "zz", node) for node in nodes]
    edges += [("sparse", rng.choice(nodes), rng.choice(nodes)) for _ in range(120)]
    edges += [("odd", "self", "self"), ("odd", "🚀", "～"), ("odd", "～", "🚀")]
    df = create_literal_df(spark, edges, "scope string, one string, other string")
    actual = connected_components(df, block_size).collect()
    assert sorted(actual) == brute_force_components(edges)


def brute_force_follow_ups(commits, hours):
    def get_paths(row):
        return {file["path"] for file in row["files"]}

    for target in (row for row in commits if row["message"] == "watch"):
        matches = sorted(
            (
                int((row["commit_date"] - target["commit_date"]).total_seconds()),
                row["commit_hash"],
            )
            for row in commits
            if row["repo_url"] == target["repo_url"]
            and get_paths(row) & get_paths(target)
            and timedelta(0)
            < row["commit_date"] - target["commit_date"]
            <= timedelta(hours=hours)
        )
        delay_seconds, first_hash = matches[0] if matches else (None, None)
        yield *key(target), len(matches), first_hash, delay_seconds


@pytest.mark.parametrize(
    "busy_touches", [0, 12, 10_000], ids=["all busy", "mixed", "all quiet"]
)
def test_follow_ups_match_brute_force(spark, busy_touches):
    rng = random.Random(4)
    files = [f"f{index}.c" for index in range(16)]
    weights = [1 / rank**2 for rank in range(1, len(files) + 1)]
    commits = [
        commit(
            index,
            "bulk" if index % 25 == 0 else rng.choice(["watch", "other"]),
            (
                files[:13]
                if index % 25 == 0
                else rng.choices(files, weights, k=rng.randint(1, 5))
            ),
            repo_url=f"{HOST}/owner/{index % 2}",
            commit_date=parse_utc("1970-01-01") + timedelta(hours=rng.randint(-60, 60)),
        )
        for index in range(400)
    ]
    actual = follow_ups(
        table(spark, "commits", commits + commits[:50]),
        col("files.path"),
        col("message") == "watch",
        hours=24,
        busy_touches=busy_touches,
    )
    assert sorted(actual.collect()) == sorted(brute_force_follow_ups(commits, 24))


def test_follow_ups_avoid_row_explosion_on_hot_files(spark, monkeypatch):
    files = [f"f{index}.c" for index in range(14)]
    row_counts = []
    commits = [
        commit(
            index,
            *(("watch", files[index % 6 :][:9]) if index % 2 else ("bulk", files)),
            commit_date=START_TIME + timedelta(minutes=index),
        )
        for index in range(1_200)
    ]

    def track_row_count(func):
        def wrapper(*args):
            row_counts.append((result := func(*args)).count())
            return result

        return wrapper

    monkeypatch.setattr(follow_up_module, "materialize", track_row_count(materialize))
    monkeypatch.setattr(
        follow_up_module, "_paired", track_row_count(follow_up_module._paired)
    )
    df = table(spark, "commits", commits)
    is_target = col("message") == "watch"
    actual = follow_ups(df, col("files.path"), is_target, hours=24)
    assert sorted(actual.collect()) == sorted(brute_force_follow_ups(commits, 24))
    assert max(row_counts) < 20 * len(commits)
