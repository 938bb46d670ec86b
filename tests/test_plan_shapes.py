"""Scalability checks on the physical plans of the expensive jobs."""

import re

import pytest

from thinfile.plans import (
    evaluation,
    features,
    monitoring,
    scorecards,
    scoring,
    series,
    statements,
)

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

JOBS_WITHOUT_MODEL = [
    features.model_matrix,
    features.leave_fair_consistency,
    features.detect_income_gaps,
    features.tax_liability,
    series.category_trends,
    series.spending_ratios,
    scorecards.ledger_indicators,
    statements.categorize_by_keyword,
    evaluation.roc_auc,
]
JOBS_WITH_MODEL = [
    scoring.score_borrowers,
    scoring.explain_scores,
    scoring.top_reasons,
    monitoring.risk_trajectory,
]


@pytest.fixture
def plan_of(spark, small, capsys):
    def explain_job(job, mode="simple"):
        job(spark, small).explain(mode)
        return capsys.readouterr().out

    return explain_job


@pytest.mark.parametrize(
    "job", JOBS_WITHOUT_MODEL + JOBS_WITH_MODEL, ids=lambda job: job.__name__
)
def test_no_cross_joins_broadcasts_global_windows_or_non_model_udfs(plan_of, job):
    plan = plan_of(job)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BroadcastExchange|BatchEvalPython", plan
    )
    assert not re.search(
        r"windowspecdefinition\((specifiedwindowframe|[^,]* (ASC|DESC) )", plan
    )
    assert plan.count("ArrowEvalPython") == (1 if job in JOBS_WITH_MODEL else 0)


@pytest.mark.parametrize(
    ("job", "shuffles"),
    [
        (scorecards.risk_bands, 0),
        (statements.categorize_by_keyword, 0),
        (series.monthly_panel, 1),
        (series.category_trends, 2),
        (scorecards.ledger_indicators, 2),
    ],
)
def test_shuffle_count(plan_of, job, shuffles):
    assert plan_of(job).count("Exchange ") == shuffles


def test_unused_windows_and_columns_are_pruned(plan_of):
    plan = plan_of(series.category_stats)
    assert "Window" not in plan
    assert not re.search("txn_type|txn_date|received_at", plan)


@pytest.mark.parametrize(
    "job", [features.detect_income_gaps, features.cohort_income_transactions]
)
def test_filters_are_pushed_down_to_scan(plan_of, job):
    assert re.search(
        r"PushedFilters: \[[^\]]*EqualTo\(txn_type,CREDIT\)", plan_of(job, "formatted")
    )
