"""Tests that streaming and scheduled loads match the batch jobs across restarts and mid-batch failures."""

import json
import os
import random
import time
from datetime import date
from math import fsum
from pathlib import Path
from unittest.mock import Mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.streaming import DataStreamWriter

from tests import odd_tables
from tests.helpers import make_arrow_table, write_tables
from thinfile.plans.statements import statement_to_score
from thinfile.schemas import TABLE_SCHEMAS
from thinfile.sources import filesystem, versions
from thinfile.sources.store import Store
from thinfile.streaming import monitoring, state

START_TIME = time.time() - 60


class SimulatedCrash(Exception):
    pass


@pytest.fixture
def fail_once(monkeypatch):
    """Return a function that makes a table's next write fail after writing its files but before committing."""
    original_write_json = filesystem.write_json

    def inject_failure(table):
        def failing_write_json(spark, path, document):
            if f"/{table}/" in path:
                monkeypatch.setattr(filesystem, "write_json", original_write_json)
                raise SimulatedCrash
            original_write_json(spark, path, document)

        monkeypatch.setattr(filesystem, "write_json", failing_write_json)

    return inject_failure


@pytest.fixture
def state_reports(monkeypatch):
    """Return a function that lists the state store metrics for each micro-batch of queries started after setup."""
    queries = []
    original_start = DataStreamWriter.start
    monkeypatch.setattr(
        DataStreamWriter,
        "start",
        lambda writer: queries.append(original_start(writer)) or queries[-1],
    )
    return lambda: [
        progress.stateOperators[0]
        for query in queries
        for progress in query.recentProgress
    ]


@pytest.fixture
def tables_reread(monkeypatch):
    """Return a function that lists the table name for each read so far that spans multiple versions."""
    monkeypatch.setattr(versions, "read", read_spy := Mock(wraps=versions.read))
    return lambda: [
        Path(call.args[1][0]).parent.name
        for call in read_spy.call_args_list
        if len(call.args[1]) > 1
    ]


def write_to_inbox(inbox, table, rows):
    """Atomically add one file to the inbox by writing a temporary file and renaming it."""
    inbox.mkdir(exist_ok=True)
    temp_file = inbox / ".draft"
    if table == "loan_applications":
        temp_file.write_text("\n".join(json.dumps(row, default=str) for row in rows))
    else:
        pq.write_table(make_arrow_table(TABLE_SCHEMAS[table], rows), temp_file)
    # Spark orders files by modification time in milliseconds, so set it explicitly to avoid ties between quick writes.
    sequence_no = len(list(inbox.iterdir()))
    os.utime(temp_file, (START_TIME + sequence_no, START_TIME + sequence_no))
    temp_file.rename(inbox / f"delivery-{sequence_no}")


def parse_ledger_date(text):
    try:
        year, month, day = text.split("-")
        is_valid_format = (
            len(year) == 4 and len(month) == 2 and len(day) <= 2 and day.isdigit()
        )
        return date(int(year), int(month), int(day)) if is_valid_format else None
    except (AttributeError, ValueError):
        return None


def write_missed_instalment_tables(directory, user_ids):
    """Write input tables with one loan per user, which alerts while more than 25% of months are unpaid."""
    root = {
        "feature": "loan_repayment_consistency",
        "threshold": 0.75,
        "left_child": 1,
        "right_child": 2,
        "cover": 2.0,
    }
    return write_tables(
        directory,
        credit_data=[{"user_id": user_id} for user_id in user_ids],
        merchant_categories=odd_tables.TAXONOMY,
        loan_book=[
            {
                "loan_id": user_id + 6,
                "user_id": user_id,
                "start_month": 1,
                "origination_prob": 0.1,
            }
            for user_id in user_ids
        ],
        model_trees=[
            {
                "tree_id": 0,
                "nodes": [
                    root,
                    {"leaf_value": 2.0, "cover": 1.0},
                    {"leaf_value": -2.0, "cover": 1.0},
                ],
            }
        ],
    )


def test_micro_batch_scans_full_state_only_when_new_month_starts(
    spark, tmp_path, monkeypatch, state_reports, tables_reread
):
    source = write_missed_instalment_tables(tmp_path / "in", range(30_000))
    monkeypatch.setattr(
        state, "all_groups", all_groups_spy := Mock(wraps=state.all_groups)
    )
    batches = [(range(30_000), 1), ([0], 2), (range(10_000), 2), ([0], 3)]
    for user_ids, month in batches:
        rows = [
            {"user_id": user_id, "month_no": month, "description": "Loan EMI Payment"}
            for user_id in user_ids
        ]
        write_to_inbox(tmp_path / "inbox", "upi_transactions", rows)
    scores_df = monitoring.monitor_borrowers_stream(
        spark, source, tmp_path / "inbox", tmp_path / "out", files_per_batch=1
    )

    assert [call.args[-1] for call in all_groups_spy.call_args_list] == [0, 1, 3]
    late_batch_metrics = state_reports()[2]
    assert (late_batch_metrics.numRowsUpdated, late_batch_metrics.numRowsTotal) == (
        10_000,
        30_000,
    )
    assert late_batch_metrics.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    assert tables_reread() == ["last_crossings", "last_crossings", "loan_scores"]
    # All users except user 0 miss month 2. A third of them pay it late, then alert again when they miss month 3.
    alert_counts_df = (
        Store(spark, tmp_path / "out").read("alerts").groupBy("batch_id").count()
    )
    assert (
        dict(alert_counts_df.collect()) == {1: 29_999, 3: 9_999}
        and scores_df.where("alert").count() == 29_999
    )


def test_new_month_rescores_inactive_borrower_and_alerts_once(spark, tmp_path):
    source = write_missed_instalment_tables(tmp_path / "in", [1])
    alert_flags = []
    inbox = tmp_path / "inbox"
    payments = [
        (1, 1, "Loan EMI Payment"),
        (2, 2, "Kettle"),
        (1, 1, "Kettle"),
        (1, 2, "Loan EMI Payment"),
    ]
    for user_id, month, description in payments:
        write_to_inbox(
            inbox,
            "upi_transactions",
            [{"user_id": user_id, "month_no": month, "description": description}],
        )
        if month == 2:
            scores_df = monitoring.monitor_borrowers_stream(
                spark, source, inbox, tmp_path / "out", files_per_batch=1
            )
            alert_flags.append(scores_df.first().alert)
    assert alert_flags == [True, False]
    assert Store(spark, tmp_path / "out").read("alerts").select(
        "loan_id", "batch_id"
    ).collect() == [(7, 1)]
