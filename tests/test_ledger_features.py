"""Tests for behaviour and time-series features on small ledgers with hand-computed expected results."""

import json
from dataclasses import asdict

import pytest
from pyspark.errors import PySparkException

from tests.helpers import assert_same_rows, collect_by_key, make_df, write_tables
from tests.odd_tables import TAXONOMY
from thinfile import schemas
from thinfile.errors import InvalidInputError, MissingInputError
from thinfile.operators import behavior, ledger, summaries, timeseries
from thinfile.plans import features, scorecards, series
from thinfile.sources.store import Store


def make_transaction(user_id, month, description, amount, txn_type="DEBIT", on_leave=0):
    return {
        "user_id": user_id,
        "month_no": month,
        "description": description,
        "amount": amount,
        "txn_type": txn_type,
        "on_maternity_leave": on_leave,
    }


def make_salary_credit(user_id, month, amount):
    return make_transaction(user_id, month, "Salary Credit", amount, "CREDIT")


def categorize_rows(spark, rows):
    return ledger.categorize(
        make_df(spark, schemas.LEDGER_SCHEMA, rows),
        make_df(spark, schemas.TAXONOMY_SCHEMA, TAXONOMY),
    )


@pytest.fixture(scope="module")
def four_users(tmp_path_factory):
    """Write input tables for four users: stable income, one month of leave, debits only, and no transactions."""
    rows = [
        *(make_salary_credit(1, month, 1000) for month in (1, 2, 3)),
        *(make_transaction(1, month, "Loan EMI Payment", 200) for month in (1, 2, 3)),
        make_transaction(1, 1, "Kettle", 30),
        make_transaction(1, 2, "Kettle", 60),
        make_transaction(1, 1, "Kettle Films", 30),
        make_transaction(1, 3, "BNPL Repayment", 30),
        make_salary_credit(2, 1, 1000),
        make_transaction(2, 2, "No Salary", 0, "CREDIT", on_leave=1),
        make_salary_credit(2, 3, 1000),
        make_transaction(3, 1, "Wheels", 100),
    ]
    profiles = [{"user_id": user_id, "age": 20 + user_id} for user_id in (1, 2, 3, 4)]
    input_dir = tmp_path_factory.mktemp("four")
    return write_tables(
        input_dir,
        credit_data=profiles,
        upi_transactions=rows,
        merchant_categories=TAXONOMY,
    )


@pytest.mark.parametrize(
    ("job", "scores"),
    [
        (features.behavior_features_paid, [32.375, 1.5, 0, 0]),
        (features.behavior_features_gaps, [32.375, 0.803848, -12.5, 0]),
        (features.behavior_features_leave_excused, [32.375, 1.5, -12.5, 0]),
    ],
)
def test_behavior_scores(spark, four_users, job, scores):
    rows = job(spark, four_users).orderBy("user_id").collect()
    assert [row.behavior_score for row in rows] == pytest.approx(scores, abs=1e-6)
    assert [(row.total_income, row.total_debits) for row in rows] == [
        (3000, 750),
        (2000, 0),
        (0, 100),
        (0, 0),
    ]


def test_rerun_with_new_weights_overwrites_table(spark, four_users, tmp_path):
    weights_file = tmp_path / "weights.json"
    weights_file.write_text(
        json.dumps(
            dict.fromkeys(asdict(behavior.BehaviorWeights()), 0)
            | {"food_spending_weight": 1}
        )
    )
    features.behavior_features_paid(spark, four_users, tmp_path / "out")
    features.behavior_features_paid(spark, four_users, tmp_path / "out", weights_file)
    output_df = Store(spark, tmp_path / "out").read("ml_training_data")
    assert sorted(row.behavior_score for row in output_df.collect()) == [0, 0, 0, 30]


@pytest.mark.parametrize("content", ["{", "[]", '{"food_spending_weight": 1}'])
def test_rejects_invalid_weights_file(spark, four_users, tmp_path, content):
    (tmp_path / "weights.json").write_text(content)
    with pytest.raises(InvalidInputError, match="weights.json"):
        features.behavior_features_paid(
            spark, four_users, weights_file=tmp_path / "weights.json"
        )


def test_missing_input_error_includes_input_name(spark, four_users, tmp_path):
    with pytest.raises(MissingInputError, match="upi_transactions"):
        features.behavior_features_paid(spark, tmp_path)
    with pytest.raises(MissingInputError, match="absent.json"):
        features.behavior_features_paid(
            spark, four_users, weights_file=tmp_path / "absent.json"
        )


def test_income_consistency_ignores_small_variation(spark):
    incomes = {
        1: [1000],
        2: [1000, 1040, 960],
        3: [1000, 1100, 900],
        4: [950, 1000, 1050],
        5: [9e9 + 0.01] * 3,
    }
    rows = [
        make_salary_credit(user_id, month, amount)
        for user_id, amounts in incomes.items()
        for month, amount in enumerate(amounts, 1)
    ]
    actual = (
        behavior.paid_month_features(categorize_rows(spark, rows))
        .orderBy("user_id")
        .collect()
    )
    assert [row.income_consistency_score for row in actual] == pytest.approx(
        [1, 1, 1 / 1.1, 1 / 1.05, 1]
    )


def test_zero_income_streaks_count_rows_and_skip_missing_months(spark):
    rows = [
        *(make_salary_credit(1, month, 0) for month in range(1, 8)),
        *(make_salary_credit(2, month, 0) for month in (1, 1, 1, 4, 4, 9, 12, 12)),
        make_salary_credit(2, 12, 50),
        *(
            make_salary_credit(3, month, amount)
            for month, amount in [(1, 0), (2, None), (2, 0), (3, 0)]
        ),
    ]
    profiles_df = make_df(
        spark,
        schemas.PROFILE_SCHEMA,
        [{"user_id": user_id} for user_id in (1, 2, 3, 4)],
    )
    gaps_df = behavior.income_gaps(
        profiles_df, make_df(spark, schemas.LEDGER_SCHEMA, rows)
    )
    assert_same_rows(
        gaps_df.collect(), [(1, 7, False), (2, 8, True), (3, 2, False), (4, 0, False)]
    )


def test_time_series_stats_use_row_position_not_month_number(spark):
    incomes = {
        1: {1: 100, 2: 200, 9: 300},
        2: dict(enumerate([0, 0, 5, 0, 0, 0], 1)),
        3: {1: 1000, 2: 800, 5: 600, 6: 600},
    }
    rows = [
        make_salary_credit(user_id, month, amount)
        for user_id, amounts in incomes.items()
        for month, amount in amounts.items()
    ]
    aggregates = timeseries.trend_stats("income") | timeseries.build_streak_aggregates()
    actual = collect_by_key(
        timeseries.per_user(
            ledger.monthly_panel(categorize_rows(spark, rows)), aggregates
        ),
        "user_id",
    )
    assert (actual[1].trend, actual[1].last_month_shock) == pytest.approx((100, 0.5))
    assert actual[2].consecutive_zero_months == 3
    assert actual[3].consecutive_months_decreasing_income == 2


def test_cohort_and_filters_are_configurable(spark, four_users):
    cohort_df = features.cohort_income_transactions(
        spark, four_users, "age >= 22", None, None, None, exclude_leave=False
    )
    assert sorted(row.amount for row in cohort_df.collect()) == [0, 100, 1000, 1000]


def test_income_gaps_can_be_filled_with_zero(spark, four_users):
    user_on_leave = collect_by_key(
        features.income_by_month(spark, four_users, gaps_as_zero=True), "user_id"
    )[2]
    assert (
        user_on_leave.month_1,
        user_on_leave.month_2,
        user_on_leave.paid_months,
    ) == (1000, 0, 2)


def test_rejects_income_outside_month_range(spark, tmp_path):
    source = write_tables(
        tmp_path,
        upi_transactions=[make_salary_credit(1, 2, 10), make_salary_credit(1, 14, 20)],
    )
    assert features.income_by_month(spark, source, months=14).first()[-2:] == (20, 2)
    with pytest.raises(PySparkException, match="pay in month 14"):
        features.income_by_month(spark, source).collect()


def test_scorecard_outputs_share_next_available_suffix(spark, four_users, tmp_path):
    for months in (12, 1):
        scorecards.ledger_scorecard_compact(
            spark, four_users, tmp_path, months, "scored"
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == ["scored", "scored_1"]
    second_run = Store(spark, tmp_path / "scored_1")
    assert (
        second_run.read("scored_profiles").count(),
        second_run.read("upi_transactions").count(),
    ) == (4, 14)
    assert_same_rows(second_run.read("debt_risk_counts").collect(), [(0, 4)])


def test_category_reach_is_invariant_to_duplicates_and_row_order(spark):
    df = spark.range(0, 30_000, 1, 1).selectExpr(
        "id AS user_id", "1 AS month_no", "'food' AS category"
    )
    variants = (
        df,
        df.sortWithinPartitions(df.user_id.desc()),
        df.union(df).repartition(5),
    )
    [user_count] = {
        summaries.estimate_category_reach(variant).first().users for variant in variants
    }
    assert user_count == pytest.approx(30_000, rel=0.03)
