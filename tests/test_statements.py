"""Tests for statement jobs: file ingestion, PII and external classifiers. The holder and account are fictitious."""

from collections import Counter
from datetime import date, datetime

import pytest

from tests import odd_tables
from tests.helpers import write_tables
from thinfile.errors import MissingInputError
from thinfile.operators import categorization
from thinfile.operators.statements import parse_transactions
from thinfile.plans import statements
from thinfile.plans.series import monthly_panel
from thinfile.sources.store import Store

STATEMENT = """Name
Test Holder
Account Number 000111222
IFSC Code
TEST0000001
05-01-2024 UPI:123456:kettle@testbank order 250.00 0.00 9750.00
06-01-2024 10.00
07-01-2024 kettle order 1.00 2.00 9751.00
08-01-2024 corner stall 5.00 - 9746.00
Closing balance 9746.00"""


@pytest.fixture(scope="module")
def ingested(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("ingested")
    uploads = [
        {"statement_id": n, "pages": pages}
        for n, pages in enumerate([[STATEMENT[:70], STATEMENT[70:]], None, [" "]])
    ]
    source = write_tables(base_dir / "in", bank_statements=uploads)
    for _ in range(2):
        statements.statement_ingest(
            spark, source, base_dir / "out", base_dir / "private"
        )
    return base_dir


def test_ingest_isolates_pii_and_is_idempotent(spark, ingested):
    output_store = Store(spark, ingested / "out")
    assert sorted(output_store.read("cleaned_transactions").collect())[:2] == [
        (0, 6, date(2024, 1, 5), "kettle order", 250.0, 0.0, 9750.0),
        (0, 7, date(2024, 1, 6), "", None, None, None),
    ]
    assert sorted(output_store.read("unreadable_statements").collect()) == [
        (1, "unreadable"),
        (2, "blank"),
    ]
    [holder] = Store(spark, ingested / "private").read("sensitive_info").collect()
    assert holder[2:] == ("Test Holder", "000111222", "TEST0000001")
    output_bytes = b"".join(
        path.read_bytes() for path in (ingested / "out").rglob("*") if path.is_file()
    )
    assert not any(
        pii.encode() in output_bytes for pii in (*holder[2:], "testbank", "123456")
    )


def test_classifies_each_description_once_and_retries_only_failures(
    spark, ingested, tmp_path
):
    call_log = tmp_path / "calls.txt"

    def classify(description):
        with open(call_log, "a") as log:
            log.write(f"{description}\n")
        return {"kettle order": " 'Food'\n", "": "no idea"}[description]

    for _ in range(2):
        classifier = categorization.make_remote_classifier(classify)
        df = statements.categorize_transactions(
            spark, ingested / "out/cleaned_transactions", classifier, tmp_path
        )
        assert {row.line_no: row.category for row in df.collect()} == {
            6: "food",
            7: "misc_debit",
            8: "food",
            9: "misc_debit",
        }
    assert Counter(call_log.read_text().splitlines()) == {
        "kettle order": 1,
        "": 1,
        "corner stall": 2,
    }


def test_language_model_call_is_retried_after_error(spark, ingested):
    seen_prompts = set()

    # Fake client that times out on the first call for each prompt.
    def complete(prompt):
        if prompt not in seen_prompts:
            seen_prompts.add(prompt)
            raise TimeoutError
        return (
            "FOOD"
            if "ride_hailing" in prompt and prompt.endswith("corner stall")
            else "misc_debit"
        )

    df = statements.categorize_with_language_model(
        spark, ingested / "out/cleaned_transactions", complete
    )
    assert [row.description for row in df.collect() if row.category == "food"] == [
        "corner stall"
    ]


def test_categorization_requires_cleaned_transactions(spark, tmp_path):
    with pytest.raises(MissingInputError):
        statements.categorize_transactions(
            spark, tmp_path / "absent", categorization.make_remote_classifier(str)
        )


def test_reading_text_files_preserves_all_characters_except_form_feeds(spark, tmp_path):
    (tmp_path / "in").mkdir()
    contents = {
        1: "a\r\nb\fé\f".encode(),
        2: b"\f",
        3: b"caf\xe9",
        4: "a\r\nb\fé\f".encode(),
    }
    for statement_id, content in contents.items():
        (tmp_path / "in" / f"{statement_id}.txt").write_bytes(content)
    df = statements.read_statement_files(spark, tmp_path / "in", tmp_path / "out")
    assert sorted(df.collect()) == [
        (1, "a\r\nbé", False),
        (2, "", False),
        (3, None, True),
        (4, "a\r\nbé", False),
    ]
    [failure] = Store(spark, tmp_path / "out").read("failed_files").collect()
    assert failure.path.endswith("3.txt") and failure.error == "not valid UTF-8"


def test_empty_and_hidden_files_each_produce_a_row(spark, tmp_path):
    (tmp_path / "in" / "a b%" / "user-7").mkdir(parents=True)
    files = {
        "1.txt": "x",
        "2.txt": "",
        "_3.txt": "x",
        "a b%/user-7/4.txt": "",
        "a b%/user-7/.5.txt": "x",
    }
    for name, content in {**files, "a b%/6.txt": "y", "_SUCCESS": ""}.items():
        (tmp_path / "in" / name).write_text(content)
    df = statements.read_statement_files(spark, tmp_path / "in", tmp_path / "out")
    assert sorted(row[:2] for row in df.where("NOT failed").collect()) == [
        (1, "x"),
        (2, ""),
        (4, ""),
        (6, "y"),
    ]
    failures = Store(spark, tmp_path / "out").read("failed_files").collect()
    assert (
        sorted(row.path[-6:] for row in failures) == [".5.txt", "_3.txt"]
        and df.count() == 6
    )


def test_deduplicates_overlapping_statements_regardless_of_load_order(spark, tmp_path):
    purchase = "03-01-2025 Kettle 5.00 - 95.00\n"
    salary = "04-02-2025 Salary Credit 1.00 50.00 144.00\n"
    uploads = [
        (1, 7, 2, purchase * 3 + salary),
        (2, 7, 1, "top\n" + purchase * 2),
        (3, 8, 1, purchase),
        (4, None, 1, purchase),
        (5, 7, 1, ""),
    ]
    rows = [
        {
            "statement_id": statement_id,
            "user_id": user_id,
            "uploaded_at": datetime(2025, 3, day),
            "pages": [text],
        }
        for statement_id, user_id, day, text in uploads
    ]
    for batch_id, batch in enumerate([rows[:1], rows, rows[1:4]]):
        source = write_tables(
            tmp_path / str(batch_id),
            bank_statements=batch,
            merchant_categories=odd_tables.TAXONOMY,
        )
        ledger_df = statements.statements_to_ledger(
            spark, source, tmp_path / "out", tmp_path / "private"
        )
    assert sorted(
        ledger_df.select(
            "statement_id", "line_no", "txn_type", "category", "amount", "uploads"
        ).collect()
    ) == [
        (1, 3, "DEBIT", "food", 5, 1),
        (1, 4, "CREDIT", "income", 50, 1),
        (1, 4, "DEBIT", "income", 1, 1),
        (2, 2, "DEBIT", "food", 5, 2),
        (2, 3, "DEBIT", "food", 5, 2),
        (3, 1, "DEBIT", "food", 5, 1),
    ]
    unmerged_df = Store(spark, tmp_path / "out").read("unmerged_statements")
    assert sorted(unmerged_df.collect()) == [(4, "no uploader"), (5, "no dated line")]
