"""Tests that the SQLite source partitions any table by key range and pushes down filters without changing results."""

import sqlite3
from contextlib import closing

import pytest
from pyspark.sql import datasource
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tests.helpers import assert_same_rows, get_executed_plan_nodes
from thinfile.plans import datasets
from thinfile.sources.sqlite import SqliteSource, read_sqlite

PAYMENTS = [
    (f"shop {number % 7}", number, number / 4 if number % 5 else None)
    for number in range(1_000)
]


def write_table(path, table_ddl, rows, setup_sql=""):
    with closing(sqlite3.connect(path)) as conn, conn:
        conn.executescript(f"{setup_sql}; CREATE TABLE t {table_ddl}")
        conn.executemany(
            f"INSERT INTO t VALUES ({', '.join('?' * len(rows[0]))})", rows
        )
    return str(path)


def make_reader(path, schema=None, filters=(), **options):
    source = SqliteSource(
        {"path": path, "table": "t", "pushFilters": "true", **options}
    )
    reader = source.reader(schema or source.schema())
    reader.pushFilters(list(filters))
    return reader


def read_rows_by_partition(reader):
    return [
        [row for batch in reader.read(part) for row in batch.to_pylist()]
        for part in reader.partitions()
    ]


@pytest.fixture
def payments(tmp_path):
    table_ddl = "(payee TEXT, number INTEGER, amount REAL, PRIMARY KEY (payee, number)) WITHOUT ROWID"
    return write_table(tmp_path / "payments.db", table_ddl, PAYMENTS)


def test_without_rowid_table_is_read_in_multiple_partitions(spark, payments):
    rows = (
        read_sqlite(spark, [payments], "t", rows_per_range=300)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert_same_rows([row[:3] for row in rows], PAYMENTS)
    assert [sum(row.task == task for row in rows) for task in range(4)] == [
        300,
        300,
        300,
        100,
    ]


@pytest.mark.parametrize(
    "declaration",
    [
        "(key, number INTEGER, PRIMARY KEY (key)) WITHOUT ROWID",
        "(key, number INTEGER, PRIMARY KEY (number DESC, key)) WITHOUT ROWID",
        "(key COLLATE NOCASE, number INTEGER, PRIMARY KEY (key COLLATE BINARY)) WITHOUT ROWID",
        "(rowid, number INTEGER)",
    ],
)
@pytest.mark.parametrize("rows_per_range", [1, 3])
def test_partitions_cover_each_row_exactly_once_for_any_key(
    tmp_path, declaration, rows_per_range
):
    keys = [
        -(2**63),
        0,
        0.1,
        2**63 - 1,
        float("inf"),
        "",
        "a",
        "A",
        "a\0b",
        "it's",
        "é",
        b"",
        b"\0\xff",
    ]
    path = write_table(
        tmp_path / "t.db",
        declaration,
        [(key, number) for number, key in enumerate(keys)],
    )
    ranges = read_rows_by_partition(
        make_reader(
            path, StructType().add("number", "long"), rowsPerRange=rows_per_range
        )
    )
    assert (
        sorted(row["number"] for rows in ranges for row in rows)
        == list(range(len(keys)))
        and len(ranges) > 3
    )


def test_filters_are_pushed_down_to_sqlite(spark, payments):
    df = read_sqlite(
        spark,
        [payments],
        "t",
        where="payee IN ('shop 1', 'x') AND amount >= 200 AND number % 2 = 0",
    )
    scanned_rows = [
        row for row in PAYMENTS if row[0] == "shop 1" and (row[2] or 0) >= 200
    ]
    assert_same_rows(df.collect(), [row for row in scanned_rows if row[1] % 2 == 0])
    [scan] = [
        metrics
        for description, metrics in get_executed_plan_nodes(df)
        if description.startswith("BatchScan")
    ]
    assert scan["numOutputRows"] == len(scanned_rows)


def test_pushed_filter_uses_primary_key_index(payments):
    reader = make_reader(payments, filters=[datasource.EqualTo(("payee",), "shop 1")])
    with closing(sqlite3.connect(payments)) as conn:
        query, params = reader.query(conn, *reader.partitions())
        assert (
            "USING PRIMARY KEY (payee=?)"
            in conn.execute(f"EXPLAIN QUERY PLAN {query}", params).fetchone()[-1]
        )


@pytest.mark.parametrize(
    ("declared", "stored", "read_as", "pushed"),
    [
        ("", "7", "long", datasource.EqualTo(("x",), 7)),
        ("TEXT", "10", "long", datasource.GreaterThan(("x",), 9)),
        ("", 7, "string", datasource.In(("x",), ("7", "8"))),
        ("TEXT", "ā", "string", datasource.GreaterThan(("x",), "z")),
        ("REAL", 1.5, "double", datasource.LessThan(("x",), float("nan"))),
        (
            "TEXT COLLATE NOCASE",
            "a",
            "string",
            datasource.Not(datasource.EqualTo(("x",), "A")),
        ),
        ("TEXT", None, "string", datasource.IsNull(("x",))),
    ],
)
def test_pushdown_keeps_rows_that_match_in_spark(
    tmp_path, declared, stored, read_as, pushed
):
    path = write_table(
        tmp_path / "t.db",
        f"(x {declared})",
        [(stored,)],
        "PRAGMA encoding = 'UTF-16le'",
    )
    assert (
        len(
            read_rows_by_partition(
                make_reader(path, StructType().add("x", read_as), [pushed])
            )[0]
        )
        == 1
    )


@pytest.mark.parametrize("where", [None, "number < 500"])
def test_dataframe_can_be_reused_with_different_filters(spark, payments, where):
    df = read_sqlite(spark, [payments], "t", where=where)
    assert sorted(
        row.number
        for row in df.where("number = 1").union(df.where("number = 2")).collect()
    ) == [1, 2]
    assert df.count() == (500 if where else 1_000)


def test_registered_source_works_with_dataframe_reader(spark, payments):
    spark.dataSource.register(SqliteSource)
    assert_same_rows(
        spark.read.format("sqlite").option("table", "t").load(payments).collect(),
        PAYMENTS,
    )


def test_imports_selected_months_from_legacy_schema(spark, tmp_path):
    script = """CREATE TABLE upi_transactions (user_id INT, month INT, description TEXT, amount REAL, type TEXT);
                INSERT INTO upi_transactions VALUES (1, 2, 'a', 10, 'CREDIT'), (1, 3, 'b', 20, 'DEBIT')"""
    with closing(sqlite3.connect(tmp_path / "old.db")) as conn:
        conn.executescript(script)
    df = datasets.import_database_rows(
        spark, tmp_path, "upi_transactions", "month_no > 2 AND txn_date IS NULL"
    )
    assert df.collect() == [(1, 3, "b", 20.0, "DEBIT", None, None, None)]
