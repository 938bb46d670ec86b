"""Tests that imported and published datasets contain exactly their input rows."""

import csv
import sqlite3
from contextlib import closing
from datetime import date

import pytest
from pyspark.sql.functions import spark_partition_id
from tests.helpers import assert_same_rows, write_tables
from thinfile.errors import MissingInputError
from thinfile.plans import datasets
from thinfile.schemas import TABLE_SCHEMAS
from thinfile.sources.sqlite import read_sqlite
from thinfile.sources.store import Store


def write_database(path, tables):
    with closing(sqlite3.connect(path)) as connection, connection:
        for name, rows in tables.items():
            columns = TABLE_SCHEMAS[name].names
            values = [
                [str(row[c]) if c == "received_at" else row[c] for c in columns]
                for row in rows
            ]
            connection.execute(f"CREATE TABLE {name} ({', '.join(columns)})")
            connection.executemany(
                f"INSERT INTO {name} VALUES ({', '.join('?' * len(columns))})", values
            )


def run_script(path, script):
    with closing(sqlite3.connect(path)) as connection:
        connection.executescript(script)
    return str(path)


def test_import_with_missing_inputs_fails_without_writing_output(spark, tmp_path):
    with pytest.raises(MissingInputError, match="no folder"):
        datasets.import_raw_databases(spark, tmp_path / "absent")
    with pytest.raises(MissingInputError, match="no raw .db files"):
        datasets.import_raw_databases(spark, tmp_path)
    write_database(tmp_path / "old.db", {"credit_data": [], "upi_transactions": []})
    with pytest.raises(
        MissingInputError, match="old.db: there is no table digital_footprint"
    ):
        datasets.import_raw_databases(spark, tmp_path, tmp_path / "out")
    assert not (tmp_path / "out").exists()


def test_sqlite_read_is_partitioned_even_with_sparse_keys(spark, tmp_path):
    keys = [-(2**63), -1, 0, 5, 2**40, 2**62, 2**63 - 1]
    values = ", ".join(f"({key})" for key in keys)
    path = run_script(
        tmp_path / "one.db",
        f"CREATE TABLE t (id INTEGER PRIMARY KEY); INSERT INTO t VALUES {values}",
    )
    df = read_sqlite(spark, [path], "t", rows_per_range=2)
    rows = df.select("id", spark_partition_id().alias("task")).collect()
    assert sorted(row.id for row in rows) == keys
    assert len({row.task for row in rows}) > 2


def test_sqlite_table_without_rowid_is_read_in_full(spark, tmp_path):
    script = "CREATE TABLE t (name TEXT PRIMARY KEY, x REAL) WITHOUT ROWID; INSERT INTO t VALUES ('', 1), ('b', NULL)"
    assert sorted(
        Store(spark, run_script(tmp_path / "one.db", script)).read("t").collect()
    ) == [("", 1.0), ("b", None)]


def test_store_reads_database_with_legacy_schema(spark, tmp_path):
    script = """CREATE TABLE upi_transactions
                    (user_id INTEGER, month INTEGER, description TEXT, amount REAL, type TEXT);
                INSERT INTO upi_transactions VALUES (1, 2, 'Salary Credit', 10, 'CREDIT')"""
    ledger_df = Store(spark, run_script(tmp_path / "old.db", script)).read(
        "upi_transactions"
    )
    assert ledger_df.collect() == [
        (1, 2, "Salary Credit", 10.0, "CREDIT", None, None, None)
    ]


def test_csv_ledger_is_partitioned_by_month_with_separate_undated_partition(
    spark, tmp_path
):
    csv_rows = [
        ("user_id", "date", "description", "amount", "type"),
        (1, "2024-12-5", ' a "b",\nc\\ ', 1.5, "DEBIT"),
        (1, "2025-01-05", "", None, "NULL"),
        (2, "2025-02-30", None, 3.0, "CREDIT"),
    ]
    with open(tmp_path / "old.csv", "w", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_NOTNULL, lineterminator="\n").writerows(
            csv_rows
        )
    for _ in range(2):
        stored_df = datasets.import_ledger_csv(
            spark, tmp_path / "old.csv", tmp_path / "out"
        )

    expected_date_fields = [
        (date(2024, 12, 5), 24300),
        (date(2025, 1, 5), 24301),
        (None, None),
    ]
    assert_same_rows(
        stored_df.collect(),
        [
            (row[0], *date_fields, *row[2:])
            for row, date_fields in zip(csv_rows[1:], expected_date_fields)
        ],
    )
    assert (
        len(list(tmp_path.glob("out/ledger_history/v00000002-replace/month_index=*")))
        == 3
    )
    assert Store(spark, tmp_path / "out").read("undated_rows").collect() == [(1,)]


def test_csv_ledger_with_mismatched_header_is_rejected(spark, tmp_path):
    (tmp_path / "old.csv").write_text(
        "user_id,description,date,amount,type\n1,Cab,2025-01-05,5,DEBIT\n"
    )
    with pytest.raises(Exception, match="CSV header does not conform"):
        datasets.import_ledger_csv(
            spark, tmp_path / "old.csv", tmp_path, multiline=False
        )
    assert not Store(spark, tmp_path).holds("ledger_history")


def test_publish_keeps_all_rows_of_two_year_ledger(spark, tmp_path):
    ledger_rows = [{"user_id": 1, "month_no": month} for month in range(1, 25)]
    source = write_tables(
        tmp_path / "in",
        upi_transactions=ledger_rows,
        credit_data=[],
        digital_footprint=[],
    )
    version_path = datasets.publish_dataset(spark, source, tmp_path / "out")
    assert Store(spark, version_path).read("upi_transactions").count() == 24
