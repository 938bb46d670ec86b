"""Recursive directory reads with file listing distributed across the executors.

Spark's built-in file scans list all files on the driver and skip empty ones. This module traverses the tree
breadth-first, distributing each level's directories across tasks, then repartitions the files for reading. The driver
collects only counts. Tasks access files through Arrow: mounted volumes, HDFS, S3, Google Cloud Storage and Azure.
"""

import itertools
import logging
import math
import os
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from fnmatch import fnmatchcase
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    input_file_name,
    lit,
    timestamp_millis,
    zeroifnull,
)
from pyspark.sql.pandas.types import from_arrow_schema

from thinfile.errors import MissingInputError
from thinfile.session import checkpoint
from thinfile.sources import filesystem as fs

log = logging.getLogger(__name__)

HIDDEN_FILE_ERROR = "the name starts with '_' or '.', which marks a hidden or unfinished file; rename it"

# Larger files are reported as errors, so that one oversized upload cannot exhaust a task's memory.
MAX_FILE_BYTES = 1 << 28

# Target input size per task, adding ``_FILE_OPEN_COST_BYTES`` for each file. Tasks emit their output in batches.
BYTES_PER_TASK = 1 << 27
_FILE_OPEN_COST_BYTES = 1 << 16
_BATCH_BYTES = 1 << 23
_MAX_CONCURRENT_READS = 8
_ENTRIES_PER_BATCH = 10_000

# Maps Hadoop URI schemes to their Arrow equivalents where they differ.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

_FILE_FIELDS = [
    ("name", pa.string()),
    ("modified_ms", pa.int64()),
    ("error", pa.string()),
]
_ENTRY_SCHEMA = pa.schema(
    [*_FILE_FIELDS, ("size", pa.int64()), ("is_folder", pa.bool_())]
)
_CONTENT_SCHEMA = pa.schema([*_FILE_FIELDS, ("content", pa.binary())])


def _iter_mounted_entries(folder: str) -> Iterator[dict]:
    """Lazily yield the entries of a directory on a mounted volume, without loading the full listing."""
    with os.scandir(folder) as entries:
        for entry in entries:
            is_file_or_dir = entry.is_dir() or entry.is_file()
            status = entry.stat(follow_symlinks=is_file_or_dir)
            yield {
                "name": os.fsencode(entry.name).decode(errors="replace"),
                "modified_ms": status.st_mtime_ns // 1_000_000,
                "error": None if is_file_or_dir else "neither a file nor a folder",
                "size": status.st_size if is_file_or_dir else 0,
                "is_folder": entry.is_dir(),
            }


@dataclass(frozen=True)
class DirectoryTree:
    """Executor-side view of a directory. Entry names are paths relative to ``root``, with a leading slash."""

    system: FileSystem
    root: str
    pattern: str = "*"

    def _entries(self, folder: str) -> Iterator[dict]:
        if isinstance(self.system, LocalFileSystem):
            yield from _iter_mounted_entries(self.root + folder)
            return
        for info in self.system.get_file_info(FileSelector(self.root + folder)):
            modified_ms = (info.mtime_ns or 0) // 1_000_000
            is_folder = info.type == FileType.Directory
            yield {
                "name": info.base_name,
                "modified_ms": modified_ms,
                "size": info.size,
                "is_folder": is_folder,
            }

    def _wanted(self, folder: dict) -> Iterator[dict]:
        """Yield the subdirectories and matching files of ``folder``, or an error entry if it cannot be listed."""
        try:
            for entry in self._entries(folder["name"]):
                name, is_file = entry["name"], not entry["is_folder"]
                if is_file and (
                    name == "_SUCCESS" or not fnmatchcase(name, self.pattern)
                ):
                    continue
                if is_file and name.startswith(("_", ".")):
                    entry["error"] = HIDDEN_FILE_ERROR
                elif is_file and entry["size"] > MAX_FILE_BYTES:
                    entry["error"] = f"larger than {MAX_FILE_BYTES:,} bytes"
                yield {
                    **entry,
                    "name": f"{folder['name']}/{name}",
                    "size": 0 if entry.get("error") else entry["size"],
                }
        except (FileNotFoundError, PermissionError) as error:
            yield {**folder, "error": repr(error), "size": 0, "is_folder": False}

    def list_folders(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """List the direct children of the given directories. Runs on executors."""
        entries = (
            entry
            for batch in batches
            for folder in batch.to_pylist()
            for entry in self._wanted(folder)
        )
        while chunk := list(itertools.islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _ENTRY_SCHEMA)

    def _with_content(self, file: dict) -> dict:
        """Read a file, recording not-found and permission errors.

        Other errors may be transient, so they fail the task and Spark retries it.
        """
        if file["error"]:
            return file
        try:
            with self.system.open_input_stream(
                self.root + file["name"], compression=None
            ) as stream:
                return {**file, "content": stream.read()}
        except (FileNotFoundError, PermissionError) as error:
            return {**file, "error": repr(error)}

    def read_files(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the given file entries with their content. Runs on executors."""
        with ThreadPoolExecutor(_MAX_CONCURRENT_READS) as pool:
            for batch in batches:
                files_with_chunk_id = zip(
                    batch["size"].to_numpy().cumsum() // _BATCH_BYTES, batch.to_pylist()
                )
                for _, chunk in itertools.groupby(
                    files_with_chunk_id, lambda pair: pair[0]
                ):
                    contents = pool.map(self._with_content, [file for _, file in chunk])
                    yield pa.RecordBatch.from_pylist(list(contents), _CONTENT_SCHEMA)


def list_files(spark: SparkSession, tree: DirectoryTree) -> DataFrame:
    """List files recursively as checkpointed rows of ``name``, ``modified_ms``, ``size`` and a nullable ``error``."""
    schema = from_arrow_schema(_ENTRY_SCHEMA)
    max_tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    entries_df = level_df = spark.createDataFrame(
        pa.Table.from_pylist([{"name": "", "is_folder": True}], _ENTRY_SCHEMA)
    )
    while num_folders := level_df.where("is_folder").count():
        folders_df = level_df.where("is_folder").repartition(
            min(num_folders, max_tasks)
        )
        level_df = checkpoint(folders_df.mapInArrow(tree.list_folders, schema))
        entries_df = entries_df.union(level_df)
    return entries_df.where(~col("is_folder")).drop("is_folder")


def _read_tree(spark: SparkSession, tree: DirectoryTree, shown_as: str) -> DataFrame:
    files_df = list_files(spark, tree)
    num_files, cost_bytes = files_df.agg(
        count("*"), zeroifnull(F.sum(col("size") + _FILE_OPEN_COST_BYTES))
    ).first()
    num_tasks = max(
        1,
        min(num_files, spark.sparkContext.defaultParallelism),
        math.ceil(cost_bytes / BYTES_PER_TASK),
    )
    contents_df = files_df.repartition(num_tasks, "name").mapInArrow(
        tree.read_files, from_arrow_schema(_CONTENT_SCHEMA)
    )
    path = concat(lit(shown_as), "name").alias("path")
    return contents_df.select(
        path, timestamp_millis("modified_ms").alias("modified_at"), "content", "error"
    )


def _open_tree(qualified_path: str, pattern: str) -> DirectoryTree | None:
    """Open the directory at a fully qualified Hadoop path, or return None if Arrow cannot access it."""
    scheme, _, remainder = qualified_path.partition(":")
    try:
        arrow_fs, root = FileSystem.from_uri(
            f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(remainder, safe='/:@')}"
        )
        return (
            DirectoryTree(arrow_fs, root, pattern)
            if arrow_fs.get_file_info(root).type == FileType.Directory
            else None
        )
    except (OSError, pa.ArrowException):
        return None


def _scan_with_hadoop(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Run Spark's ``binaryFile`` scan and add the files it skips: empty ones (listed, not opened) and hidden ones."""
    scan_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter=pattern, recursiveFileLookup="true")
        .load(folder)
    )
    listed_df = spark.createDataFrame(
        pa.table({"uri": pa.array(scan_df.inputFiles(), pa.string())})
    )
    empty_files = listed_df.join(
        scan_df.select(input_file_name().alias("uri")), "uri", "left_anti"
    ).toLocalIterator()
    rows = [
        (*fs.get_file_status(spark, unquote(row.uri)), b"", None) for row in empty_files
    ]
    for path in fs.hidden_files(spark, folder):
        if fs.base_name(path) != "_SUCCESS" and fnmatchcase(
            fs.base_name(path), pattern
        ):
            rows.append((*fs.get_file_status(spark, path), None, HIDDEN_FILE_ERROR))
    skipped_df = spark.createDataFrame(
        rows, "path string, modified_at long, content binary, error string"
    )
    skipped_df = skipped_df.limit(len(rows)).withColumn(
        "modified_at", timestamp_millis("modified_at")
    )
    return skipped_df.union(
        scan_df.select("path", "modificationTime", "content", lit(None))
    )


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return ``path``, ``modified_at`` and either ``content`` or ``error`` for each file name matching ``pattern``.

    ``error`` is set for files that are hidden, too large or deleted before being read, and for files or directories
    with permission errors. If only Hadoop can access ``folder``, listing falls back to the driver and logs a warning.
    """
    if not fs.is_folder(spark, folder):
        raise MissingInputError(f"There is no folder {folder}")
    qualified_path = fs.qualify_path(spark, folder)
    if tree := _open_tree(qualified_path, pattern):
        return _read_tree(spark, tree, qualified_path.rstrip("/"))
    log.warning("Arrow cannot open %s, so the driver lists its files", qualified_path)
    return _scan_with_hadoop(spark, qualified_path, pattern)
