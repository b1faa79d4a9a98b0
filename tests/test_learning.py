"""Tests for the ML models, evaluated on held-out data."""

import re

import numpy as np
import pytest

from commitsift.learning.categories import categorize_commits, categorize_matches
from commitsift.learning.performance import classify_commits, is_held_out, score_commits
from commitsift.learning.repo_yield import predict_yield, score_repos
from commitsift.operators.reviews import categories, compute_majority_verdicts
from commitsift.sources.tables import Tables
from tests import odd_rows
from tests.support import assert_same_rows, read_csv_records, sha, table


@pytest.fixture
def tables(spark, data_root):
    return Tables(spark, str(data_root / "sf0.1"))


def pairwise_auc(scores, label_col):
    held_out = (
        scores.filter("held_out")
        .dropna(subset=label_col)
        .select(label_col, "score")
        .collect()
    )
    pos, neg = (
        np.array([s for label, s in held_out if label == x]) for x in (True, False)
    )
    return (np.sign(pos[:, None] - neg[None, :]).mean() + 1) / 2


def test_reviews_are_resolved_by_majority_vote(spark):
    reviews = table(spark, "commit_reviews", odd_rows.TABLES["commit_reviews"])
    verdicts = dict(compute_majority_verdicts(reviews).drop("repo_url").collect())
    assert verdicts == {sha(1): True, sha(3): False, sha(4): True, sha("unknown"): True}
    assert dict(categories(reviews).drop("repo_url").collect())[sha(1)] == "gpu"


def test_classifier_meets_auc_threshold_and_can_be_reloaded(tables, tmp_path):
    scores, auc = classify_commits(
        tables["commits"], tables["commit_reviews"], str(tmp_path)
    )
    assert auc == pytest.approx(pairwise_auc(scores, "verdict"), abs=1e-3)
    assert auc >= 0.85
    rescored = score_commits(tables["commits"], str(tmp_path))
    assert_same_rows(rescored, scores.drop("held_out", "verdict"))


def test_held_out_reviews_do_not_affect_scores(spark, data_root, tmp_path):
    tables = Tables(spark, str(data_root / "sf0.01"))
    with_holdout, without_holdout = (
        classify_commits(tables["commits"], reviews, str(tmp_path))
        for reviews in (
            tables["commit_reviews"],
            tables["commit_reviews"].filter(~is_held_out()),
        )
    )
    assert with_holdout.held_out_auc >= 0.8 and without_holdout.held_out_auc is None
    assert_same_rows(
        with_holdout.scores.drop("verdict"), without_holdout.scores.drop("verdict")
    )


def test_category_model_meets_accuracy_threshold_on_held_out_matches(tables, tmp_path):
    matches, accuracy = categorize_matches(
        tables["commits"], tables.patterns(), tables["commit_reviews"], str(tmp_path)
    )
    rows = matches.collect()
    held_out = [row for row in rows if row.held_out and row.reviewed_category]
    assert len(held_out) >= 50
    assert (
        np.mean([row.predicted_category == row.reviewed_category for row in held_out])
        >= 0.75
    )
    assert {row.predicted_category for row in rows} == accuracy.keys()
    predictions = categorize_commits(tables["commits"], str(tmp_path)).collect()
    assert set(predictions) >= {(*row[:2], row.predicted_category) for row in rows}


def test_yield_model_meets_auc_threshold_and_ranks_unscanned_repos(
    spark, tables, tmp_path
):
    patterns = tables.patterns()
    scores, auc = predict_yield(
        tables["repos"], tables["commits"], patterns, str(tmp_path)
    )
    assert auc == pytest.approx(pairwise_auc(scores, "has_match"), abs=1e-3)
    assert auc >= 0.65
    work_list = read_csv_records(tmp_path / "work_list")
    unscanned_scores = [row.score for row in scores.collect() if row.has_match is None]
    assert [float(row[-1]) for row in work_list] == sorted(
        unscanned_scores, reverse=True
    )
    rescored = score_repos(tables["repos"], str(tmp_path))
    assert_same_rows(
        rescored.select("repo_id", "score"), scores.select("repo_id", "score")
    )
