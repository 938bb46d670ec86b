"""Tests for recursive folder reads: one row per file, with the listing done on the executors."""

import gzip
import os

import pytest
from pyarrow.fs import LocalFileSystem, SubTreeFileSystem
from pyspark.sql.functions import spark_partition_id, substring_index

from tests.helpers import assert_same_rows, collect_by_key
from thinfile.errors import MissingInputError
from thinfile.sources import filesystem, folders

FILES = {
    "1.txt": b"one",
    "empty.txt": b"",
    "_hidden.txt": b"x",
    "a b%/é/2.txt.gz": gzip.compress(b"two"),
    **{
        f"user-{user}/2025/{month}.txt": bytes([month])
        for user in range(12)
        for month in range(3)
    },
}


@pytest.fixture
def uploads(tmp_path):
    root = tmp_path / "up loads"
    for name, content in {**FILES, "_SUCCESS": b""}.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
    (root / "nothing").mkdir()
    return root


def test_file_paths_are_not_collected_to_driver(spark, uploads, monkeypatch):
    df_class = type(spark.range(0))
    collect_results = []
    original_collect = df_class.collect
    with monkeypatch.context() as patch:
        patch.setattr(
            df_class,
            "collect",
            lambda df: collect_results.append(original_collect(df))
            or collect_results[-1],
        )
        for target, name in [
            (df_class, "inputFiles"),
            (df_class, "toLocalIterator"),
            (filesystem, "hidden_files"),
        ]:
            patch.setattr(target, name, None)
        files_df = folders.read_folder(spark, uploads)
    assert all(
        isinstance(value, int)
        for rows in collect_results
        for row in rows
        for value in row
    )

    rows_by_path = {
        path.removeprefix(f"file:{uploads}/"): row
        for path, row in collect_by_key(files_df, "path").items()
    }
    assert {name: row.content for name, row in rows_by_path.items()} == {
        **FILES,
        "_hidden.txt": None,
    }
    assert [name for name, row in rows_by_path.items() if row.error] == ["_hidden.txt"]
    assert rows_by_path["1.txt"].modified_at.timestamp() == pytest.approx(
        (uploads / "1.txt").stat().st_mtime, abs=0.001
    )


def test_object_store_listing_is_distributed_across_tasks(spark, uploads):
    tree = folders.DirectoryTree(
        SubTreeFileSystem(str(uploads.parent), LocalFileSystem()),
        uploads.name,
        "[01].txt",
    )
    listed_files = (
        folders.list_files(spark, tree)
        .select("name", spark_partition_id().alias("task"))
        .collect()
    )
    assert sorted(row.name for row in listed_files) == sorted(
        f"/{name}" for name in FILES if name[-5:] in ("0.txt", "1.txt")
    )
    assert len({row.task for row in listed_files}) > 4


def test_unreadable_files_populate_error_column(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(folders, "MAX_FILE_BYTES", 5)
    for name in ("fine", "too large", "gone"):
        (tmp_path / name).write_text(name)
    (tmp_path / "link").symlink_to(tmp_path / "nowhere")
    os.mkfifo(tmp_path / "pipe")
    files_df = folders.read_folder(spark, tmp_path)
    (tmp_path / "gone").unlink()
    errors = {
        filesystem.base_name(row.path): (row.error or "")[:7]
        for row in files_df.collect()
    }
    assert errors == {
        "fine": "",
        "too large": "larger ",
        "gone": "FileNot",
        "link": "neither",
        "pipe": "neither",
    }


def test_hadoop_only_filesystem_falls_back_to_driver_listing_with_same_rows(
    spark, uploads, caplog
):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.mounts.link./in", uploads.parent.as_uri()
    )
    relative_path = substring_index("path", "/up loads/", -1)
    expected = (
        folders.read_folder(spark, uploads).withColumn("path", relative_path).collect()
    )
    actual = (
        folders.read_folder(spark, "viewfs://mounts/in/up loads")
        .withColumn("path", relative_path)
        .collect()
    )
    assert_same_rows(actual, expected)
    assert caplog.text.count("the driver lists its files") == 1


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert folders.read_folder(spark, tmp_path).collect() == []
    with pytest.raises(MissingInputError, match="no folder"):
        folders.read_folder(spark, tmp_path / "absent")
