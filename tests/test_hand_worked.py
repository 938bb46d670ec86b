"""Job tests on three synthetic borrowers and a two-stump model, with hand-computed expected results."""

import json
import math
from datetime import datetime

import pytest

from tests.helpers import assert_same_rows, collect_by_key, write_tables
from tests.odd_tables import TAXONOMY
from thinfile.models.training import BoostingConfig
from thinfile.operators.instalments import build_instalment_features
from thinfile.plans import (
    applications,
    audits,
    evaluation,
    forecasts,
    monitoring,
    scorecards,
    scoring,
    series,
)
from thinfile.sources.store import Store


def sigmoid(log_odds):
    return 1 / (1 + math.exp(-log_odds))


def make_stump(tree_id, feature, threshold, left_value, right_value):
    root = {
        "feature": feature,
        "threshold": threshold,
        "left_child": 1,
        "right_child": 2,
        "cover": 2.0,
    }
    return {
        "tree_id": tree_id,
        "nodes": [
            root,
            *({"leaf_value": leaf, "cover": 1.0} for leaf in (left_value, right_value)),
        ],
    }


def entry(user_id, month, description, amount, received_in=None):
    txn_type = "CREDIT" if "Salary" in description else "DEBIT"
    row = {
        "user_id": user_id,
        "month_no": month,
        "description": description,
        "amount": amount,
        "txn_type": txn_type,
    }
    return {**row, "received_at": datetime(2025, received_in or month, 1)}


LOW_RISK_FEATURES = {
    "income_tier": 2,
    "device_tier": 0,
    "app_diversity": 30,
    "clickstream_volatility": 0.1,
    "peer_default_exposure": 0.1,
    "financial_coping_ability": 5,
    "asset_diversity": 5,
    "earner_density": 2,
    "urbanization_score": 0.9,
    "local_unemployment_rate": 0.05,
    "bnpl_repayment_rate": 1.0,
    "tax_payment_timeliness": 1.0,
}


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    """Write the input tables for three borrowers.

    Borrower 1 pays an instalment in both months, borrower 2 only in the first, and borrower 3 has no transactions.

    The first stump outputs -1 if repayment consistency is at least 0.75 and 1 otherwise. The second outputs 0.5 for
    gender 'Male' and -0.5 otherwise. The log-odds are therefore -1.5, 1.5 and 0.5, and each stump's contribution
    equals its leaf value.
    """
    submissions = [
        (1, "form", {"gender": "Male"}),
        (2, "advisor", {}),
        (3, "scorecard", {}),
        (4, "form", {"gender": "x"}),
    ]
    return write_tables(
        tmp_path_factory.mktemp("three"),
        credit_data=[
            {**LOW_RISK_FEATURES, "user_id": n, "gender": gender}
            for n, gender in [(1, "Female"), (2, "Male"), (3, None)]
        ],
        upi_transactions=[
            *(
                entry(user_id, month, "Salary Credit", 1000)
                for user_id in (1, 2)
                for month in (1, 2)
            ),
            entry(1, 1, "Loan EMI Payment", 100),
            entry(1, 2, "Loan EMI Payment", 300),
            entry(1, 1, "Bazaar", 100),
            entry(1, 2, "Bazaar", 100),
            entry(1, 2, "Course", 50),
            entry(1, 2, "Gas Bill", 100),
            entry(2, 1, "Loan EMI Payment", 900),
            entry(2, 1, "Bazaar", 600, received_in=3),
            entry(2, 2, "Medical", 200),
        ],
        merchant_categories=TAXONOMY,
        digital_footprint=[
            {
                "user_id": 1,
                "avg_daily_screen_time_mins": screen_mins,
                "minutes_finance": finance_mins,
            }
            for screen_mins, finance_mins in [(100, 10), (0, 2)]
        ],
        model_trees=[
            make_stump(0, "loan_repayment_consistency", 0.75, 1, -1),
            make_stump(1, "gender_Male", 0.5, -0.5, 0.5),
        ],
        loan_book=[
            {"loan_id": 1, "user_id": 1, "start_month": 2, "loan_repaid": 1},
            {"loan_id": 2, "user_id": 2, "start_month": 3, "loan_repaid": 0},
            {"loan_id": 3, "user_id": 3, "start_month": 1, "loan_repaid": 1},
            {"loan_id": 4, "user_id": 2, "start_month": 1, "origination_prob": 0.3},
        ],
        loan_applications=[
            {
                "application_id": application_id,
                "channel": channel,
                "submitted_at": datetime(2025, 5, 1),
                "payload": json.dumps({"monthly_income_rs": 30_000, **fields}),
            }
            for application_id, channel, fields in submissions
        ],
    )


def test_spending_ratios(spark, source):
    # The essentials-to-shopping ratio rises from 1 to 4, and instalments average 200 on an income of 1,000.
    assert collect_by_key(series.spending_ratios(spark, source), "user_id")[1][
        1:
    ] == pytest.approx((0, 0.1, 0.2, 0.25, 3, 0.2))


def test_peer_benchmark(spark, source):
    benchmarks = collect_by_key(series.peer_benchmark(spark, source), "user_id")
    assert (
        benchmarks[3].peer_avg_shopping_pct,
        benchmarks[3].peer_avg_medical_pct,
    ) == pytest.approx((0.2, 0.05))
    assert [
        benchmarks[n].shopping_spend_vs_peer_ratio for n in (1, 2)
    ] == pytest.approx([0.5, 1.5], rel=1e-4)
    assert benchmarks[3].shopping_spend_vs_peer_ratio is None


def test_digital_features(spark, source):
    assert_same_rows(
        series.digital_features(spark, source).collect(), [(1, 50.0, (0.1 + 2) / 2)]
    )


def test_wide_features(spark, source):
    features_by_user = collect_by_key(series.wide_features(spark, source), "user_id")
    columns = (
        "loan_emi_avg_monthly",
        "loan_emi_trend",
        "loan_emi_consecutive_zero_months",
        "debt_burden_ratio",
    )
    for user_id, expected in {
        1: (200, 200, 0, 0.2),
        2: (900, -900, 1, 0.9),
        3: (0, 0, 0, 0),
    }.items():
        assert [
            features_by_user[user_id][column] for column in columns
        ] == pytest.approx(expected)


def test_ledger_indicators(spark, source):
    expected = [
        (1, 1.0, 0.25, 0.2, 0, 0, 0),
        (2, 1.0, 0.0, 0.45, 0, 0, 0),
        (3, 0.0, 0.0, 0.0, 0, 0, 0),
    ]
    assert_same_rows(scorecards.ledger_indicators(spark, source).collect(), expected)


def test_scorecard_reasons(spark, source):
    expected = [
        *((user_id, 1, "utility_risk", 2, 2.6) for user_id in (1, 2, 3)),
        (2, 2, "debt_risk", 1, 1.3),
    ]
    assert_same_rows(scorecards.scorecard_reasons(spark, source).collect(), expected)


def test_scorecard_backtest(spark, source):
    # The behaviour scores are 2.5625, 0.375 and 0, so the defaulter ranks as riskier than one of the two non-defaulters.
    expected = [
        ("full", 3, 1, 1.0),
        ("compact", 3, 1, 1.0),
        ("behavior", 3, 1, 0.5),
        ("model", 3, 1, 1.0),
    ]
    assert_same_rows(evaluation.scorecard_backtest(spark, source).collect(), expected)


def test_top_reasons(spark, source):
    expected = [
        (3, "towards", 1, "loan_repayment_consistency", 0.0, 1.0),
        (3, "away", 1, "gender_Male", 0.0, -0.5),
    ]
    assert_same_rows(
        scoring.top_reasons(spark, source).where("user_id = 3").collect(), expected
    )


def test_feature_effects(spark, source):
    effects = collect_by_key(scoring.feature_effects(spark, source), "feature")
    assert effects["gender_Male"][1:] == pytest.approx((-0.5, 0.5, 1 / 3, 1))
    assert effects["loan_repayment_consistency"][1:] == pytest.approx(
        (-1, 1, 2 / 3, -math.sqrt(3) / 2)
    )
    assert effects["age"][1:] == (0, 0, 0, None)


def test_risk_trajectory(spark, source):
    monthly_risks = [(1, sigmoid(-0.5), False), (2, sigmoid(1.5), True)]
    expected = [
        (4, month, risk, risk - 0.3, alert, alert)
        for month, risk, alert in monthly_risks
    ]
    assert_same_rows(monitoring.risk_trajectory(spark, source).collect(), expected)


def test_risk_alert_is_attributed_to_missed_instalment(spark, source):
    top_reason, *other_reasons = (
        monitoring.explain_risk_alerts(spark, source).orderBy("rank_no").collect()
    )
    assert_same_rows(
        [top_reason],
        [
            (
                4,
                "loan_repayment_consistency",
                2,
                sigmoid(-0.5),
                sigmoid(1.5),
                1.0,
                0.5,
                2.0,
                1,
            )
        ],
    )
    assert [(row.rank_no, row.shift) for row in other_reasons] == [
        (rank, 0) for rank in range(2, 24)
    ]
    assert [row.feature for row in other_reasons] == sorted(
        row.feature for row in other_reasons
    )


def test_one_hot_encode(spark, source):
    encoded_df = applications.one_hot_encode(spark, source)
    assert sorted(encoded_df.collect()) == [
        (1, "gender_Male", 1, 1),
        (4, "gender_Male", 1, 0),
    ]


def test_missing_fields_are_filled_with_channel_defaults(spark, source):
    shared = {
        "peer_default_exposure": 0.3,
        "financial_coping_ability": 3,
        "urbanization_score": 0.7,
    }
    shared |= {
        "local_unemployment_rate": 0.15,
        "ott_spending_tier": 1,
        "food_delivery_tier": 1,
        "ride_hailing_tier": 1,
    }
    form = {
        "device_tier": 1,
        "earner_density": 4,
        "total_income": 896_794,
        "total_debits": 385_089,
        "income_tier": 2,
    }
    form |= {"avg_monthly_food": 4_503, "avg_monthly_ott": 316}
    advisor = {
        **shared,
        "device_tier": 3,
        "app_diversity": 25,
        "clickstream_volatility": 0.5,
        "earner_density": 2,
    }
    advisor |= {
        "bnpl_repayment_rate": 0.9,
        "tax_payment_timeliness": 0.85,
        "utility_payment_ratio": 0.9,
    }
    advisor |= {
        "skill_spend": 0,
        "transaction_to_income_ratio": 0.7,
        "income_tax_paid": 36_000,
        "income_tier": 2,
    }
    scorecard = {
        **shared,
        "device_tier": 1,
        "app_diversity": 20,
        "clickstream_volatility": 0.4,
        "earner_density": 1.8,
    }
    scorecard |= {"bnpl_repayment_rate": 0.7, "income_tier": 1}
    applicants = collect_by_key(
        applications.complete_applicants(spark, source), "application_id"
    )
    for application_id, defaults in enumerate([form, advisor, scorecard], 1):
        non_null_fields = {
            name: value
            for name, value in applicants[application_id].asDict().items()
            if value is not None
        }
        assert non_null_fields == {
            **defaults,
            "asset_diversity": 2,
            "application_id": application_id,
            "monthly_income_rs": 30_000,
        }


def test_fairness_audit_when_gender_flips_decision(spark, source):
    # At 0.7, borrower 2 (0.82) is declined and borrower 3 (0.62) is approved; flipping gender reverses both decisions.
    groups = collect_by_key(
        audits.fairness_audit(spark, source, threshold=0.7), "attribute", "group_name"
    )
    assert groups["all", "all"][2:] == pytest.approx((3, 1 / 3, 1, 2, 3, 1, 0, 0, 1))
    assert groups["gender", "Male"][2:] == (1, 1, 0, 1, 1, 1, None, 0, None)
    assert groups["gender", "unknown"][2:] == (1, 0, 1.5, 1, 1, 0, 0, None, None)


def test_calibration_keeps_empty_bands(spark, source):
    bands = (
        audits.score_calibration(spark, source, bands=4).orderBy("band_no").collect()
    )
    assert bands[1] == (2, 0.25, 0.5, 0, 0, 0, None, None, None, None)
    assert bands[3] == pytest.approx(
        (4, 0.75, 1, 1, 1, 1, sigmoid(1.5), 1, -sigmoid(-1.5), sigmoid(-1.5) ** 2)
    )


def test_population_stability(spark, source, tmp_path):
    def compute_psi(actual_counts, expected_counts):
        shares = [
            [(count + 0.5) / (sum(counts) + len(counts) / 2) for count in counts]
            for counts in (actual_counts, expected_counts)
        ]
        return sum((a - b) * math.log(a / b) for a, b in zip(*shares))

    actual = collect_by_key(
        audits.population_stability(spark, source, tmp_path), "measure"
    )
    assert len(actual) == 24 and {
        (row.month_index, row.applicants) for row in actual.values()
    } == {(2025 * 12 + 5, 2)}
    assert actual["gender_Male"].psi == pytest.approx(compute_psi([1, 1, 0], [2, 1, 0]))
    assert actual["total_income"].psi == pytest.approx(
        compute_psi([0, 0, 2], [1, 2, 0])
    )
    assert actual["probability"].psi == pytest.approx(
        compute_psi([0, 1, 1, 0], [1, 1, 1, 0])
    )
    bins_df = (
        Store(spark, tmp_path)
        .read("stability_bins")
        .where("measure = 'total_income'")
        .orderBy("bin_no")
    )
    assert bins_df.select("lower_edge", "upper_edge").collect() == [
        (None, 0),
        (0, 2000),
        (2000, None),
    ]


def test_inferred_leave_changes_decision(spark, tmp_path):
    salary_by_month = {1: 1000, 2: 0, 3: 0, 4: 1000}
    input_dir = write_tables(
        tmp_path,
        credit_data=[
            {"user_id": 1, "gender": "Female"},
            {"user_id": 2, "gender": "Male"},
        ],
        upi_transactions=[
            entry(user_id, month, "Salary Credit", salary_by_month[month])
            for user_id in (1, 2)
            for month in salary_by_month
        ],
        merchant_categories=TAXONOMY,
        model_trees=[make_stump(0, "income_consistency_score", 0.9, 1, -1)],
    )
    unadjusted_score = 1 / (1 + 2 / math.sqrt(3))
    assert_same_rows(
        audits.rescore_inferred_leave(
            spark, input_dir, tmp_path / "out", min_run=2
        ).collect(),
        [
            (
                1,
                True,
                unadjusted_score,
                1.0,
                1.5,
                sigmoid(1),
                sigmoid(-1),
                "Low Risk",
                True,
            ),
            (
                2,
                False,
                unadjusted_score,
                unadjusted_score,
                1.5 * unadjusted_score,
                sigmoid(1),
                sigmoid(1),
                "High Risk",
                False,
            ),
        ],
    )
    assert len(Store(spark, tmp_path / "out").read("ml_training_data").columns) == 24


def test_backtest_features_exclude_future_months_and_late_arriving_rows(spark, source):
    loans_df = forecasts.backtest_out_of_time(
        spark, source, last_train_month=2, boosting=BoostingConfig(trees=1)
    )
    columns = (
        "loan_id",
        "split",
        "history_months",
        "total_income",
        "total_debits",
        "loan_repayment_consistency",
    )
    expected = [
        (1, "train", 1, 1000, 200, 1),
        (2, "test", 2, 2000, 1100, 0.5),
        (3, "train", 0, 0, 0, 0),
    ]
    assert sorted(loans_df.select(*columns).collect()) == expected


def test_missing_month_counts_as_missed_instalment(spark, tmp_path):
    rows = [
        entry(1, 1, "Bazaar", 5),
        *(entry(1, month, "Loan EMI Payment", 9) for month in (2, 3, 6)),
    ]
    panel_df = series.monthly_panel(
        spark,
        write_tables(tmp_path, upi_transactions=rows, merchant_categories=TAXONOMY),
    )
    actual = (
        build_instalment_features(panel_df)
        .select("month_no", "missed_next", "past_miss_rate")
        .collect()
    )
    assert sorted(actual) == [(2, 0, 0), (3, 1, 0), (6, 1, 0.4)]
