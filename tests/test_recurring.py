"""Tests for recurring payment detection, with hand-computed expected results."""

from unittest.mock import Mock

import pytest

from tests import odd_tables
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    get_executed_plan_nodes,
    make_df,
    write_tables,
)
from thinfile.operators import recurring
from thinfile.plans.series import recurring_payments
from thinfile.plans.series_sql import RECURRING_PAYMENTS_SQL
from thinfile.schemas import LEDGER_SCHEMA

COLUMNS = ("month_no", "txn_date", "description", "amount", "txn_type")
ROWS = [
    (1, "2025-01-1", "Landlord", 0.0, "DEBIT"),
    (2, "2025-02-1", "Landlord", 100.0, "DEBIT"),
    (2, "2025-02-01", "Landlord", 100.0, "DEBIT"),
    (3, "2025-03-1", "Landlord", 100.0, "DEBIT"),
    (5, "2025-05-1", "Landlord", 100.0, "DEBIT"),
    (6, "2025-06-31", "Landlord", 150.0, "DEBIT"),
    (7, "2025-07-1", "landlord", 100.0, "DEBIT"),
    (9, None, None, None, "REVERSAL"),
    *((month, None, "Salary Credit", 900.0, "CREDIT") for month in (3, 5)),
]


def test_cycles_count_only_months_with_user_activity(spark, tmp_path):
    transactions = [{"user_id": 1, **dict(zip(COLUMNS, row))} for row in ROWS] + [
        {"user_id": 2, "month_no": 4}
    ]
    source = write_tables(
        tmp_path, upi_transactions=transactions, merchant_categories=odd_tables.TAXONOMY
    )
    expected_rent = (
        1,
        "DEBIT",
        "Landlord",
        "misc",
        4,
        2,
        6,
        6,
        2,
        4 / 6,
        110.0,
        500**0.5,
        (28 + 61) / 2,
    )
    expected_salary = (
        1,
        "CREDIT",
        "Salary Credit",
        "income",
        2,
        3,
        5,
        5,
        3,
        2 / 5,
        900.0,
        0.0,
        None,
    )
    assert_same_rows(
        recurring_payments(spark, source, tmp_path / "out", min_months=2).collect(),
        [expected_rent, expected_salary],
    )
    assert_same_rows(
        recurring_payments(spark, source, tmp_path / "out").collect(), [expected_rent]
    )


def test_excludes_null_keys_and_blank_descriptions_but_counts_duplicates(
    spark, tmp_path
):
    rent_rows = [(1, "2025-01-1", "Landlord", 100.0, "DEBIT")] * 2 + [
        (None, "2025-01-11", "Landlord", 400.0, "DEBIT")
    ]
    invalid_rows = [
        (2, "", "", 5.0, "DEBIT"),
        (3, None, None, 5.0, "DEBIT"),
        (4, "2025-04-1", "Landlord", 5.0, None),
    ]
    transactions = [
        {"user_id": user_id, **dict(zip(COLUMNS, row))}
        for user_id in (1, None)
        for row in rent_rows + invalid_rows
    ] + [{}]
    source = write_tables(
        tmp_path, upi_transactions=transactions, merchant_categories=odd_tables.TAXONOMY
    )
    expected = (
        1,
        "DEBIT",
        "Landlord",
        "misc",
        1,
        1,
        1,
        4,
        3,
        1 / 4,
        200.0,
        30_000**0.5,
        10.0,
    )
    assert_same_rows(
        recurring_payments(spark, source, min_months=1).collect(), [expected]
    )


def test_empty_ledger_returns_no_recurring_payments(spark, tmp_path):
    source = write_tables(
        tmp_path, upi_transactions=[], merchant_categories=odd_tables.TAXONOMY
    )
    assert recurring_payments(spark, source).collect() == []


@pytest.fixture
def small_partitions(spark):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "8k")
    yield
    spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")


def test_rebalances_before_aggregation_and_splits_skewed_partition(
    spark, tmp_path, monkeypatch, small_partitions
):
    def make_payment(n):
        row = (
            n % 7 + 1,
            f"2025-{n % 7 + 1:02d}-{n % 23 + 1}",
            "Payout",
            n / 4,
            "CREDIT",
        )
        return {"user_id": n % 200 if n % 2 else 0, **dict(zip(COLUMNS, row))}

    source = write_tables(tmp_path, merchant_categories=odd_tables.TAXONOMY)
    ledger_df = make_df(spark, LEDGER_SCHEMA, map(make_payment, range(10_000)))
    ledger_df.repartition(40).write.parquet(f"{source}/upi_transactions.parquet")
    monkeypatch.setattr(
        recurring, "checkpoint", checkpoint_spy := Mock(wraps=recurring.checkpoint)
    )
    assert_matches_sql(
        recurring_payments(spark, source), source, RECURRING_PAYMENTS_SQL
    )

    nodes = get_executed_plan_nodes(checkpoint_spy.call_args.args[0])
    first_aggregate_index = max(
        index for index, (node, _) in enumerate(nodes) if "Aggregate" in node
    )
    assert (
        sum(
            metrics.get("numSkewedSplits", 0)
            for _, metrics in nodes[first_aggregate_index:]
        )
        > 1
    )
