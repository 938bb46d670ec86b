"""Tests for column expressions on edge cases with hand-computed expected values."""

import json
import random
import statistics
from datetime import date

import pytest
from pyspark.sql.functions import lit

from tests.helpers import INF, NAN, evaluate
from tests.odd_tables import NO_BREAK
from thinfile.errors import InvalidInputError
from thinfile.functions import bands, dates, decisions, draws, money, numeric, text


def evaluate_on_doubles(spark, expression, *inputs):
    return evaluate(spark, expression, "x double", inputs)


def evaluate_on_strings(spark, expression, *inputs):
    return evaluate(spark, expression, "x string", inputs)


def test_age_group_upper_bound_is_inclusive(spark):
    actual = evaluate_on_doubles(
        spark, bands.age_group("x"), 17, 18, 25, 26, 66, 67, None
    )
    assert actual == [None, "18-25", "18-25", "26-35", "51+", None, None]


def test_income_tiers(spark):
    incomes = (-1, 0, 20000, 20001, 50000, 50001, INF, NAN)
    assert evaluate_on_doubles(spark, bands.income_tier("x"), *incomes) == [
        None,
        0,
        0,
        1,
        1,
        2,
        None,
        None,
    ]
    assert evaluate_on_doubles(
        spark, bands.income_tier("x", "persona"), 30000, 30001, 70001
    ) == [1, 2, 3]


def test_risk_band_lower_bound_is_inclusive(spark):
    assert evaluate_on_doubles(
        spark, bands.risk_band("x", 0.4, 0.6), 0.39, 0.4, 0.6, NAN, -INF
    ) == [0, 1, 2, None, None]
    assert evaluate_on_doubles(
        spark, bands.risk_band("x", 0.6, 0.9, rising=False), 0.59, 0.6, 0.9
    ) == [2, 1, 0]


def test_null_or_non_finite_debt_maps_to_highest_risk_level(spark):
    actual = evaluate_on_doubles(
        spark, bands.granular_debt_risk("x"), 0.4, 0.6, 0.9, 1.5, 1.51, None, -INF
    )
    assert actual == [0, 1, 2, 3, 4, 4, 4]


def test_contextual_risk_compares_spending_tier_to_income_tier(spark):
    tiers = [(spending, income) for spending in range(3) for income in range(3)] + [
        (3, 1),
        (0, None),
        (1.5, 1),
    ]
    actual = evaluate(
        spark, bands.contextual_risk("s", "i"), "s double, i double", tiers
    )
    assert actual == [0, 0, 0, 2, 1, 0, 2, 2, 1, None, None, None]


def test_bucketize_requires_ascending_edges(spark):
    with pytest.raises(InvalidInputError):
        bands.bucketize("x", (2, 1), ("only",))


def test_default_probability(spark):
    actual = evaluate_on_doubles(spark, bands.default_probability("x"), 0, 20, 32.4)
    assert actual == pytest.approx([0.006693, 0.5, 0.956893], abs=1e-6)


def test_tenure_is_capped_and_rounded_half_to_even(spark):
    cases = [(100.0, 20), (5.0, 17), (0.25, 40), (0.75, 40), (INF, 40), (5.0, None)]
    assert evaluate(spark, bands.cap_tenure("t", "a"), "t double, a int", cases) == [
        24.0,
        0.0,
        0.2,
        0.8,
        None,
        None,
    ]


def test_progressive_tax(spark):
    incomes = (
        300_000,
        600_000,
        900_000,
        1_200_000,
        1_500_000,
        2_000_000,
        300_000.10,
        300_000.30,
        None,
    )
    actual = evaluate_on_doubles(spark, money.progressive_tax("x"), *incomes)
    assert actual == [0, 15_000, 45_000, 90_000, 150_000, 300_000, 0.0, 0.02, None]


def test_paise_sum_exactly_and_preserve_fractional_amounts(spark):
    assert evaluate_on_doubles(spark, money.paise("x"), 0.07, 1234.56, 0.001) == [
        7.0,
        123456.0,
        0.1,
    ]
    paise_df = spark.range(10).select(money.paise(lit(0.1)).alias("paise"))
    assert paise_df.agg(money.sum_rupees(lit(True))).first()[0] == 1.0


def test_clip_preserves_null(spark):
    assert evaluate_on_doubles(
        spark, numeric.clip("x", 0.0, 1.0), -1, 0.5, 2, None
    ) == [0.0, 0.5, 1.0, None]


def test_score_equal_to_threshold_is_low_risk(spark):
    assert evaluate_on_doubles(
        spark, decisions.classify_risk("x", 0.4), 0.4, 0.41, None
    ) == ["Low Risk", "High Risk", None]
    assert evaluate_on_doubles(
        spark, decisions.format_four_decimals("x"), 0.031, 1e-9, -1.23456
    ) == ["0.0310", "0.0000", "-1.2346"]


def test_malformed_or_invalid_dates_parse_to_null(spark):
    actual = evaluate_on_strings(
        spark,
        dates.parse_ledger_date("x"),
        "2025-01-5",
        "2024-02-29",
        "2025-02-29",
        "2025-1-5",
        "2025-01-05\n",
    )
    assert actual == [date(2025, 1, 5), date(2024, 2, 29), None, None, None]
    actual = evaluate_on_strings(
        spark,
        dates.parse_statement_date("x"),
        "05-01-2025",
        "31-04-2025",
        "05-01-2025,",
        "05-01-0000",
    )
    assert actual == [date(2025, 1, 5), None, None, None]


def test_payment_identifiers_are_scrubbed(spark):
    actual = evaluate_on_strings(
        spark,
        text.scrub_description("x"),
        "UPI:12:shop@bank order",
        "a @x b",
        "upi:1:a@",
        "@é_9",
    )
    assert actual == ["shop order", "a  b", "upi:1:a@", ""]


def test_replies_are_trimmed_before_quotes_are_removed(spark):
    actual = evaluate_on_strings(
        spark,
        text.normalize_category("x"),
        f"{NO_BREAK}'Food'\n",
        "' food'",
        "groceries",
        None,
    )
    assert actual == ["food", None, None, None]


def test_random_draws_match_expected_distribution_and_are_uncorrelated(spark):
    columns = (
        draws.uniform("id", "one"),
        draws.uniform("id", "two"),
        draws.uniform("id", "one", 1),
        draws.normal("id", "one"),
    )
    first, second, reseeded, normal = zip(
        *spark.range(20_000).select(*columns).collect()
    )
    assert 0 <= min(first) and max(first) < 1
    assert statistics.quantiles(first, n=4) == pytest.approx(
        [0.25, 0.5, 0.75], abs=0.015
    )
    assert (statistics.fmean(normal), statistics.stdev(normal)) == pytest.approx(
        (0, 1), abs=0.03
    )
    for other in (second, reseeded, normal, range(20_000)):
        assert abs(statistics.correlation(first, other)) < 0.03


def reference_parse_payload(payload):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(payload, parse_constant=reject_constant, parse_int=float)
    except (TypeError, ValueError):
        return None
    if not isinstance(document, dict):
        return None
    income = document.get("monthly_income_rs")
    gender = document.get("gender")
    return income if isinstance(income, float) else None, (
        gender if isinstance(gender, str) else None
    )
