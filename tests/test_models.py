"""Test that the models beat their baselines on held-out data, without data leakage."""

from collections import Counter, defaultdict
from math import isfinite
from statistics import mean

import pandas as pd
import pytest
from pyspark.sql import functions as F

from peerlake import School
from peerlake.models.check_failure import predict_check_failure
from peerlake.models.dropout import predict_dropout
from peerlake.models.suggestions import suggest_reviewers
from peerlake.models.visitors import forecast_campus_visitors
from peerlake.plans import estimates
from peerlake.plans.estimates import FIRST_FORECAST_DAY, TRAINING_CUTOFF
from peerlake.plans.shared_sql import OUTCOMES_CTE
from tests.support.results import run_query
from tests.support.tables import assert_rows, make_df, read_folder, run_sql

SCHOOLS = ["large", "sample", "messy", "empty"]


@pytest.fixture
def folder(request, folders, sample_data):
    return folders.get(request.param, str(sample_data / "sf0.1"))


def area_under_roc(rows):
    """Compute the ROC AUC from (key, outcome, probability) rows."""
    df = pd.DataFrame(rows, columns=["key", "outcome", "probability"])
    positives = df.outcome.sum()
    negatives = (~df.outcome).sum()
    rank_sum = df.probability.rank()[df.outcome].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def scores(predictions):
    return {row[0]: row[-1] for row in predictions.collect()}


@pytest.mark.parametrize("folder", SCHOOLS, indirect=True)
def test_check_failure_meets_auc_and_calibration_thresholds(spark, folder):
    result = run_query(estimates.predict_check_failure, spark, folder)
    sql = f"""WITH {OUTCOMES_CTE} SELECT id, failed FROM outcomes
              WHERE (succeeded OR failed) AND check_date >= '{TRAINING_CUTOFF}'"""
    assert_rows(result.select("check_id", "failed"), run_sql(folder, sql)[1])
    rows = result.collect()
    assert all(0 <= row.failure_probability <= 1 for row in rows)
    if len(rows) >= 1_000:
        assert area_under_roc(rows) >= 0.6
        assert abs(mean(row.failure_probability - row.failed for row in rows)) <= 0.08


def test_check_failure_ignores_labels_of_scored_checks(spark, folders):
    school = School.read(spark, folders["sample"])
    scored = school.checks.where(F.col("check_date") >= TRAINING_CUTOFF)
    failures = scored.selectExpr("-id", "id", "'Failure'", "0")
    altered = school.with_tables(verter=school.verter.union(failures))
    before, after = (
        scores(predict_check_failure(s, TRAINING_CUTOFF)) for s in (school, altered)
    )
    assert {check_id: after[check_id] for check_id in before} == pytest.approx(before)


@pytest.mark.parametrize("folder", SCHOOLS, indirect=True)
def test_dropout_meets_auc_threshold(spark, folder):
    result = run_query(estimates.predict_dropout, spark, folder)
    sql = f"""
        SELECT peer, NOT bool_or(day BETWEEN 0 AND 59) FROM (
            SELECT peer, check_date - DATE '{TRAINING_CUTOFF}' AS day FROM checks UNION
            SELECT peer, visit_date - DATE '{TRAINING_CUTOFF}' FROM time_tracking WHERE state = 1
        ) GROUP BY peer HAVING bool_or(day BETWEEN -60 AND -1)
    """
    assert_rows(result.select("peer", "dropped_out"), run_sql(folder, sql)[1])
    rows = result.collect()
    assert all(0 <= row.dropout_probability <= 1 for row in rows)
    assert len(rows) < 500 or area_under_roc(rows) >= 0.7


def test_dropout_ignores_data_after_the_cutoff(spark, folders):
    school = School.read(spark, folders["sample"])
    pre_cutoff = school.with_tables(
        checks=school.checks.where(F.col("check_date") < TRAINING_CUTOFF),
        time_tracking=school.time_tracking.where(F.col("visit_date") < TRAINING_CUTOFF),
    )
    before, after = (
        scores(predict_dropout(s, TRAINING_CUTOFF)) for s in (school, pre_cutoff)
    )
    assert after == pytest.approx(before)


@pytest.mark.parametrize("folder", SCHOOLS, indirect=True)
def test_forecast_beats_trailing_mean_baseline(spark, folder):
    sql = f"""SELECT visit_date - DATE '{FIRST_FORECAST_DAY}', count(DISTINCT peer)
              FROM time_tracking WHERE state = 1 GROUP BY ALL"""
    visitors = Counter(dict(run_sql(folder, sql)[1]))
    rows = run_query(estimates.forecast_campus_visitors, spark, folder).collect()
    daily_counts = [
        ((row.visit_date - FIRST_FORECAST_DAY).days, row.visitors) for row in rows
    ]
    assert daily_counts == [(day, visitors[day]) for day in range(14)]
    assert all(isfinite(row.forecast) and row.forecast >= 0 for row in rows)
    baseline = mean(visitors[day] for day in range(-28, 0))
    if baseline >= 30:
        mae = mean(abs(row.forecast - row.visitors) for row in rows)
        assert mae <= 0.8 * mean(abs(baseline - row.visitors) for row in rows)


def test_forecast_ignores_data_in_the_forecast_horizon(spark, folders):
    school = School.read(spark, folders["sample"])
    swipes = school.time_tracking.where(F.col("visit_date") < FIRST_FORECAST_DAY)
    before, after = (
        scores(forecast_campus_visitors(s, FIRST_FORECAST_DAY))
        for s in (school, school.with_tables(time_tracking=swipes))
    )
    assert after == pytest.approx(before)


def split_recommendations(tables):
    """Return each peer's training recommendations and the set of held-out pairs."""
    peers = {peer.nickname for peer in tables["peers"]}
    train = defaultdict(list)
    for _, peer, reviewer in sorted(tables["recommendations"]):
        if (
            peer != reviewer
            and {peer, reviewer} <= peers
            and reviewer not in train[peer]
        ):
            train[peer].append(reviewer)
    return train, {
        (peer, reviewers.pop())
        for peer, reviewers in train.items()
        if len(reviewers) >= 3
    }


@pytest.mark.parametrize("folder", SCHOOLS, indirect=True)
def test_suggestions_are_complete_and_beat_popularity_baseline(spark, folder):
    tables = read_folder(folder)
    peers = {peer.nickname for peer in tables["peers"]}
    train, held_out = split_recommendations(tables)
    suggestions = defaultdict(list)
    for row in sorted(
        run_query(estimates.learn_reviewer_suggestions, spark, folder).collect()
    ):
        suggestions[row.peer].append(row)

    assert suggestions.keys() == train.keys()
    for peer, rows in suggestions.items():
        _, ranks, names, values = zip(*rows)
        assert ranks == tuple(range(1, min(5, len(peers) - 1 - len(train[peer])) + 1))
        assert len(
            {name for name in names if name in peers} - {peer, *train[peer]}
        ) == len(rows)
        assert all(map(isfinite, values)) and sorted(values, reverse=True) == list(
            values
        )

    if len(held_out) >= 100:
        counts = Counter(
            reviewer for reviewers in train.values() for reviewer in reviewers
        )
        popular = sorted(counts, key=lambda name: (-counts[name], name))[:100]
        baseline_hits = sum(
            reviewer
            in [name for name in popular if name not in (peer, *train[peer])][:5]
            for peer, reviewer in held_out
        )
        suggested_pairs = {
            (row.peer, row.suggested_peer)
            for rows in suggestions.values()
            for row in rows
        }
        assert len(suggested_pairs & held_out) > 2 * baseline_hits


def test_suggestions_ignore_held_out_recommendations(spark, folders):
    tables = read_folder(folders["messy"])
    school = School.read(spark, folders["messy"])
    _, held_out = split_recommendations(tables)
    train_rows = [row for row in tables["recommendations"] if row[1:] not in held_out]
    train_school = school.with_tables(
        recommendations=make_df(spark, train_rows, "recommendations")
    )
    expected = suggest_reviewers(train_school).drop("score").collect()
    assert_rows(suggest_reviewers(school, hold_out=True).drop("score"), expected)
