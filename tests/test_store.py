"""Tests for the table store: lossless round trips, idempotent writes and error handling."""

import random
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from tests.helpers import assert_same_rows, make_df
from tests.odd_tables import EDGE_CASE_TEXTS
from thinfile import session
from thinfile.errors import InvalidInputError, MissingInputError
from thinfile.schemas import LEDGER_SCHEMA
from thinfile.sources import filesystem, store
from thinfile.sources.store import Store, read_path


@pytest.fixture
def tables(spark, tmp_path):
    return Store(spark, tmp_path)


@pytest.fixture
def rows(spark):
    columns = "id, CAST(n AS BIGINT) AS n, CAST(note AS STRING) AS note"
    return lambda *values: spark.sql(
        f"SELECT {columns} FROM VALUES {', '.join(values)} AS t(id, n, note)"
    )


@pytest.mark.parametrize("fmt", ["parquet", "csv", "json"])
def test_round_trip_is_lossless_in_every_format(spark, tables, fmt):
    rng = random.Random(5)
    alphabet = '",\\\n\r \t#aé\0\x1a\x85\N{LINE SEPARATOR}\N{BYTE ORDER MARK}'
    fuzz_texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(2_000)
    ]
    edge_values = {
        "user_id": 2**63 - 1,
        "amount": 0.1 + 0.2,
        "received_at": datetime(2025, 3, 30, 2, 30, 0, 123456),
    }
    df = make_df(
        spark,
        LEDGER_SCHEMA,
        [
            {},
            *(
                {**edge_values, "description": text}
                for text in EDGE_CASE_TEXTS + fuzz_texts
            ),
        ],
    )
    tables.replace("ledger", df, fmt)
    assert_same_rows(tables.read("ledger").collect(), df.collect())


def test_replace_retains_and_can_read_from_previous_version(tables, rows):
    previous_df = tables.replace("t", rows("(1, 1, 'a')", "(2, 1, 'b')"))
    tables.replace("t", previous_df.where("id = 2"))
    assert (tables.read("t").count(), previous_df.count()) == (1, 2)
    assert [Path(path).name for path in tables.superseded("t")] == ["v00000001-replace"]


def test_failed_write_leaves_table_unchanged(tables, rows):
    tables.append("t", rows("(1, 1, 'a')"), batch=0)
    rows("(9, 9, 'half written')").write.parquet(tables.path("t/v00000002-append-1"))
    assert not tables.holds("t", 1) and tables.read("t").count() == 1
    tables.append("t", rows("(2, 1, 'b')"), batch=1)
    assert sorted(row.id for row in tables.read("t").collect()) == [1, 2]


def test_read_raises_when_table_has_no_committed_write(tables, rows):
    rows("(9, 9, 'half written')").write.parquet(tables.path("t/v00000001-replace"))
    with pytest.raises(MissingInputError, match="has finished"):
        tables.read("t")


@pytest.mark.parametrize("upserts_per_compaction", [2, 100])
def test_upsert_merges_by_key_and_skips_replayed_batches(
    tables, rows, monkeypatch, upserts_per_compaction
):
    monkeypatch.setattr(store, "CHANGES_PER_COMPACTION", upserts_per_compaction)
    batches = [
        rows("(1, 1, 'a')", "(2, 10, 'b')"),
        rows("(1, 2, 'c')"),
        rows("(3, 5, 'd')"),
        rows("(2, 20, NULL)"),
    ]
    for batch_id in (0, 1, 1, 2, 3, 0):
        tables.upsert("t", batches[batch_id], ["id"], batch_id, {"n": "sum"})
    assert sorted(tables.read("t").collect()) == [
        (1, 3, "c"),
        (2, 30, None),
        (3, 5, "d"),
    ]
    assert bool(tables.superseded("t")) == (upserts_per_compaction == 2)


def test_filesystem_calls_per_batch_do_not_grow_with_table_history(
    spark, tables, rows, monkeypatch
):
    monkeypatch.setattr(store, "CHANGES_PER_COMPACTION", 3)
    writer = Store(spark, tables.location, sole_writer=True)
    writer.append("t", rows("(0, 0, 'a')"), 0)
    with monkeypatch.context() as patch:
        patch.setattr(filesystem, "glob", glob_spy := Mock(wraps=filesystem.glob))
        patch.setattr(
            filesystem, "_resolve", resolve_spy := Mock(wraps=filesystem._resolve)
        )
        call_counts = []
        for batch_id in range(1, 14):
            resolve_spy.reset_mock()
            assert not writer.holds("t", batch_id)
            writer.append("t", rows(f"({batch_id}, 0, 'a')"), batch_id)
            assert (
                len({Path(file).parent for file in writer.read("t").inputFiles()}) <= 4
            )
            call_counts.append(resolve_spy.call_count)
    assert glob_spy.call_count == 0 and len(set(call_counts[::3])) == 1
    assert tables.holds("t", 2) and sorted(
        row.id for row in tables.read("t").collect()
    ) == list(range(14))


def test_compaction_merges_small_deltas_without_rewriting_large_base(
    spark, tables, rows, monkeypatch
):
    monkeypatch.setattr(store, "CHANGES_PER_COMPACTION", 2)
    tables.replace(
        "t",
        spark.range(5_000).selectExpr(
            "int(id) AS id", "id AS n", "md5(string(id)) AS note"
        ),
    )
    for batch_id in range(5):
        tables.upsert(
            "t", rows(f"(7, 1, '{batch_id}')"), ["id"], batch_id, {"n": "sum"}
        )
    assert (
        tables.read("t").where("id = 7").collect() == [(7, 12, "4")]
        and tables.read("t").count() == 5_000
    )
    assert len(tables.superseded("t")) == 5 and not any(
        "replace" in Path(path).name for path in tables.superseded("t")
    )


def test_append_to_unversioned_files_requires_compaction(tables, rows):
    rows("(1, 1, 'a')").write.parquet(tables.path("t"))
    with pytest.raises(InvalidInputError, match="plain files"):
        tables.append("t", rows("(2, 1, 'b')"))
    tables.compact("t")
    tables.append("t", rows("(2, 1, 'b')"))
    assert sorted(row.id for row in tables.read("t").collect()) == [1, 2]


def test_append_rejects_format_or_schema_mismatch(tables, rows):
    tables.replace("report", rows("(1, 1, 'a')"), "csv")
    tables.append("log", rows("(1, 1, 'a')").drop("note"))
    for table_name in ("report", "log"):
        with pytest.raises(InvalidInputError, match="another format or other columns"):
            tables.append(table_name, rows("(2, 1, 'b')"))


def test_append_rejects_path_traversal_in_batch_id(tables, rows):
    with pytest.raises(InvalidInputError):
        tables.append("t", rows("(1, 1, 'a')"), batch="../elsewhere")


def test_numbered_store_uses_first_available_directory_name(tables, tmp_path):
    (tmp_path / "results_1").mkdir()
    assert [Path(tables.numbered("results").location).name for _ in range(2)] == [
        "results",
        "results_2",
    ]


def test_legacy_export_columns_are_resolved_by_name(tables, tmp_path):
    (tmp_path / "upi_transactions.csv").write_text(
        "amount,type,extra,month,description,user_id\n5.5,DEBIT,x,3.0,Cab,7\n"
    )
    assert tables.read("upi_transactions").collect() == [
        (7, 3, "Cab", 5.5, "DEBIT", None, None, None)
    ]


def test_missing_required_column_raises_instead_of_filling_nulls(tables, tmp_path):
    (tmp_path / "upi_transactions.csv").write_text(
        "user_id,month_no,description,value,txn_type\n7,3,Cab,5.5,DEBIT\n"
    )
    with pytest.raises(InvalidInputError, match="lacks the columns amount"):
        tables.read("upi_transactions")


def test_types_are_inferred_without_a_schema(spark, tmp_path):
    (tmp_path / "any.csv").write_text("a,b\n1,2.5\n")
    assert read_path(spark, tmp_path / "any.csv").dtypes == [
        ("a", "int"),
        ("b", "double"),
    ]


def test_default_store_and_checkpoints_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert (
        Store(spark).location.startswith(checkpoint_dir)
        and checkpoint_dir in spark.sparkContext.getCheckpointDir()
    )


def test_running_on_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidInputError, match="spark.checkpoint.dir"):
        session.get_working_dir(SimpleNamespace(conf={}, sparkContext=context))
