"""Tests for running-balance reconciliation on synthetic, deliberately corrupted bank statements."""

from tests.helpers import assert_same_rows, write_tables
from thinfile.plans.statements import reconcile_statements
from thinfile.sources.store import Store

STATEMENT_LINES = [
    "Name\nTest Holder",
    "01-01-2025 opening - - 1,000.10",
    "02-01-2025 rent 400.20 - 599.90",
    "31-02-2025 refund -0.10 - 600.00Cr",
    "04-01-2025 salary - 50.00 650.005",
    "05-01-2025 pending 9.00 - -",
]


def test_quarantines_statements_with_missing_duplicate_or_altered_lines(
    spark, tmp_path
):
    altered_lines = [line.replace("599.90", "699.90") for line in STATEMENT_LINES]
    variants = [
        STATEMENT_LINES,
        STATEMENT_LINES[:2] + STATEMENT_LINES[3:],
        STATEMENT_LINES[:3] + STATEMENT_LINES[2:],
        altered_lines,
        STATEMENT_LINES[:2],
        [],
        None,
    ]
    statements = [
        {"statement_id": n, "pages": lines and ["\n".join(lines)]}
        for n, lines in enumerate(variants)
    ]
    reconciliation_df = reconcile_statements(
        spark, write_tables(tmp_path, bank_statements=statements), tmp_path / "out"
    )
    expected = [
        (0, 5, 2, 0, None, 0.0, "balanced"),
        (1, 4, 1, 1, 5, 400.195, "broken"),
        (2, 6, 3, 1, 5, 400.2, "broken"),
        (3, 5, 2, 2, 4, 199.995, "broken"),
        (4, 1, 0, 0, None, 0.0, "unchecked"),
        (5, 0, 0, 0, None, 0.0, "unchecked"),
        (6, 0, 0, 0, None, 0.0, "unreadable"),
    ]
    assert_same_rows(reconciliation_df.drop("user_id").collect(), expected)

    output_store = Store(spark, tmp_path / "out")
    assert [
        row.statement_id for row in output_store.read("balanced_transactions").collect()
    ] == [0] * 5
    assert_same_rows(
        output_store.read("statements_for_review").drop("user_id").collect(),
        expected[1:],
    )
    expected_breaks = [
        (1, 5, 1050.2, 650.005),
        (2, 5, 199.7, 599.9),
        (3, 4, 599.9, 699.9),
        (3, 6, 750.0, 650.005),
    ]
    assert_same_rows(output_store.read("balance_breaks").collect(), expected_breaks)
