"""Tests that large CSV files are split across tasks whenever splitting does not change the parsed rows."""

import csv
import random

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import StructType

from tests.helpers import assert_same_rows, get_executed_plan_nodes
from thinfile.sources import formats
from thinfile.sources.store import Store, read_path

SCHEMA = StructType().add("id", "integer").add("note", "string")

READERS = {
    "declared": lambda spark, path: formats.read_csv(spark, path, SCHEMA),
    "matched by name": lambda spark, path: read_path(spark, path, SCHEMA),
    "inferred": read_path,
}


@pytest.fixture(autouse=True)
def small_splits(spark, monkeypatch):
    monkeypatch.setattr(formats, "SMALL_CSV_BYTES", 4_000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 4_000)
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def notes(ids, alphabet='",\\ \t#aé\x85\N{LINE SEPARATOR}'):
    rng = random.Random(3)
    return [
        (
            n,
            (
                None
                if n % 50 == 0
                else "".join(rng.choices(alphabet, k=rng.randint(0, 8)))
            ),
        )
        for n in ids
    ]


def write_csv(path, rows, line_end="\n", header=SCHEMA.names):
    with open(path, "w", newline="") as file:
        csv.writer(file, quoting=csv.QUOTE_STRINGS, lineterminator=line_end).writerows(
            [header, *rows]
        )


def count_matching_partitions(df, condition="true"):
    return df.where(condition).select(spark_partition_id()).distinct().count()


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("reader", READERS)
def test_large_file_without_multiline_records_is_split(
    spark, tmp_path, reader, line_end
):
    write_csv(tmp_path / "t.csv", notes(range(2_000)), line_end)
    result_df = READERS[reader](spark, tmp_path / "t.csv")
    assert_same_rows(result_df.collect(), notes(range(2_000)))
    assert count_matching_partitions(result_df) > 4


@pytest.mark.parametrize("reader", READERS)
def test_only_multiline_files_are_read_unsplit(spark, tmp_path, reader):
    rows_by_file = {
        "plain.csv": notes(range(2_000)),
        "one break%.csv": [*notes(range(2_000, 3_999)), (3_999, 'a "b"\r"c"')],
        "small.csv": notes(range(4_000, 4_050), '"\n,a'),
    }
    for name, rows in rows_by_file.items():
        write_csv(tmp_path / name, rows)
    rows = READERS[reader](spark, tmp_path)
    assert_same_rows(rows.collect(), sum(rows_by_file.values(), []))
    assert (
        count_matching_partitions(rows, "id < 2000") > 4
        and count_matching_partitions(rows, "id BETWEEN 2000 AND 3999") == 1
    )


def test_stored_csv_table_is_split(spark, tmp_path):
    stored_df = Store(spark, tmp_path).replace(
        "t", spark.createDataFrame(notes(range(2_000)), SCHEMA).coalesce(1), "csv"
    )
    assert_same_rows(stored_df.collect(), notes(range(2_000)))
    assert count_matching_partitions(Store(spark, tmp_path).read("t")) > 4


def test_whitespace_only_record_is_preserved(spark, tmp_path):
    (tmp_path / "t.csv").write_text("note\n" + "text\n" * 2_000 + " \t\n")
    assert read_path(spark, tmp_path / "t.csv").where("note != 'text'").collect() == [
        (" \t",)
    ]


@pytest.fixture
def full_searches(spark, monkeypatch):
    """Limit each task's head sample to 20 lines and return a list that records the lines read by each full scan."""
    monkeypatch.setattr(formats, "HEAD_LINES", 20, raising=False)
    scanned_line_counts = []

    def spy_take(df, limit):
        rows = df.collect()
        scanned_line_counts.extend(
            metrics["numOutputRows"]
            for node, metrics in get_executed_plan_nodes(df)
            if "FileScan text" in node
        )
        return rows[:limit]

    monkeypatch.setattr(type(spark.range(0)), "take", spy_take)
    return scanned_line_counts


def test_files_with_early_multiline_records_skip_full_scan(
    spark, tmp_path, full_searches
):
    # Synthetic strings with many quotes and newlines, including nulls and empty strings. Both files have the same rows.
    rows = notes(range(2_000), '"\n,a') + [(None, None)]
    for name in ("a.csv", "b.csv"):
        write_csv(tmp_path / name, rows)
    result_df = formats.read_csv(spark, tmp_path, SCHEMA)
    assert_same_rows(result_df.collect(), rows * 2)
    assert full_searches == []
    assert (
        sum("FileScan csv" in node for node, _ in get_executed_plan_nodes(result_df))
        == 1
    )


def test_files_without_early_multiline_records_are_fully_scanned(
    spark, tmp_path, full_searches
):
    rows_by_file = {
        "early.csv": notes(range(2_000), '"\n,a'),
        "small.csv": notes(range(2_000, 2_050), '"\n,a'),
        "late.csv": [*((n, "a") for n in range(3_000, 3_800)), (3_800, "a\nb")],
    }
    for name, rows in rows_by_file.items():
        write_csv(tmp_path / name, rows)
    # Only the line-based reader handles a file whose header and records use different line endings.
    (tmp_path / "mixed endings.csv").write_bytes(
        b"id,note\n" + b"4000,text\r\n" * 2_000
    )
    result_df = formats.read_csv(spark, tmp_path, SCHEMA)
    assert_same_rows(
        result_df.collect(), sum(rows_by_file.values(), [(4_000, "text")] * 2_000)
    )
    assert count_matching_partitions(result_df, "id = 4000") > 4
    assert full_searches == [803 + 2_001]


def count_completed_tasks(spark, job_group):
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return sum(
        tracker.getStageInfo(stage_id).numCompletedTasks for stage_id in stage_ids
    )


def test_small_file_scan_stops_at_first_multiline_record(spark, tmp_path):
    # Synthetic strings with many quotes and newlines, plus null keys and null or empty strings. All files are the same.
    rows = [*notes(range(50), '"\n,a'), (None, None), (None, "a\nb"), (1, "")]
    for file_index in range(40):
        write_csv(tmp_path / f"{file_index}.csv", rows)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", "small files")
    try:
        result_df = formats.read_csv(spark, tmp_path, SCHEMA)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert count_completed_tasks(spark, "small files") == 1
    assert_same_rows(result_df.collect(), rows * 40)


@pytest.mark.parametrize(
    "last, rows", [(b"2,b\r\n", [(2, "b")]), (b'2,"b\nc"\n', [(2, "b\nc")])]
)
def test_small_file_scan_continues_until_multiline_record_is_found(
    spark, tmp_path, last, rows
):
    for file_index in range(40):
        (tmp_path / f"{file_index}.csv").write_bytes(b"id,note\n" + b"1,text\n" * 50)
    # The smallest file is scanned last. One case needs the line-based reader and the other needs the multiline reader.
    (tmp_path / "last.csv").write_bytes(b"id,note\n" + last)
    assert_same_rows(
        formats.read_csv(spark, tmp_path, SCHEMA).collect(),
        [(1, "text")] * 2_000 + rows,
    )


def test_folder_with_only_hidden_or_empty_files_returns_no_rows(spark, tmp_path):
    (tmp_path / "_hidden").write_bytes(b" " * 5_000)
    (tmp_path / "empty.csv").touch()
    assert formats.read_csv(spark, tmp_path, SCHEMA).collect() == []
