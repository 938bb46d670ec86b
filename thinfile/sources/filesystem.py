"""Lightweight metadata operations using the Hadoop FileSystem API, so paths resolve the same way as in Spark."""

import itertools
import json
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from typing import Any

from pyspark.sql import SparkSession

from thinfile.errors import InvalidInputError, MissingInputError


def join(folder: str, *parts: str) -> str:
    """Join path components onto ``folder``."""
    return "/".join([str(folder).rstrip("/"), *parts])


def base_name(path: str) -> str:
    """Return the last component of a path."""
    return str(path).rstrip("/").rpartition("/")[2]


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path as Spark reports it: absolute and including the scheme."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return hadoop_fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return hadoop_fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a directory."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return hadoop_fs.isDirectory(hadoop_path)


def size(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    return hadoop_fs.getContentSummary(hadoop_path).getLength()


def glob(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``, relative to ``folder``."""
    hadoop_fs, hadoop_path = _resolve(spark, join(folder, pattern))
    depth = pattern.count("/") + 1
    matches = hadoop_fs.globStatus(hadoop_path) or []
    return sorted(
        "/".join(match.getPath().toString().split("/")[-depth:]) for match in matches
    )


def find_first_data_file(spark: SparkSession, folder: str) -> str | None:
    """Return the name of the first file found under ``folder`` that Spark would read, without a full listing."""
    hadoop_fs, hadoop_path = _resolve(spark, folder)
    entries = hadoop_fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        entry = entries.next()
        name = entry.getPath().getName()
        if name.startswith(("_", ".")):
            continue
        data_file = (
            name if entry.isFile() else find_first_data_file(spark, join(folder, name))
        )
        if data_file:
            return data_file
    return None


def hidden_files(spark: SparkSession, folder: str) -> Iterator[str]:
    """Recursively yield the files under ``folder`` whose names start with '_' or '.', which Spark scans ignore."""
    for depth in itertools.count():
        hadoop_fs, level_glob = _resolve(spark, join(folder, *["*"] * depth))
        if not hadoop_fs.globStatus(level_glob):
            return
        matches = hadoop_fs.globStatus(level_glob.suffix("/[_.]*")) or []
        yield from (match.getPath().toString() for match in matches if match.isFile())


def get_file_status(spark: SparkSession, path: str) -> tuple[str, int]:
    """Return a file's fully qualified path and its modification time in epoch milliseconds."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    status = hadoop_fs.getFileStatus(hadoop_path)
    return status.getPath().toString(), status.getModificationTime()


def read_json(spark: SparkSession, path: str) -> Any:
    """Read one small JSON document, such as a manifest or a weights file."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    if not hadoop_fs.isFile(hadoop_path):
        raise MissingInputError(f"There is no file {path}")
    with closing(hadoop_fs.open(hadoop_path)) as stream:
        content = stream.readAllBytes()
    try:
        return json.loads(content)
    except ValueError as error:
        raise InvalidInputError(f"{path} is not valid JSON: {error}") from error


def write_json(spark: SparkSession, path: str, document: Any) -> None:
    """Write a new JSON document to a temporary file and rename it, so readers never see a partial write."""
    hadoop_fs, hadoop_path = _resolve(spark, path)
    temp_path = hadoop_path.suffix(".draft")
    if hadoop_fs.exists(hadoop_path):
        raise FileExistsError(path)
    with closing(hadoop_fs.create(temp_path, False)) as stream:
        stream.write(json.dumps(document, indent=2).encode())
    if not hadoop_fs.rename(temp_path, hadoop_path):
        raise OSError(f"Could not finish writing {path}")


def reserve_numbered_folder(spark: SparkSession, location: str, base: str) -> str:
    """Reserve the first unused directory among ``base``, ``base_1``, ``base_2`` and so on, and return its path."""
    for number in itertools.count():
        folder = join(location, f"{base}_{number}" if number else base)
        hadoop_fs, marker_path = _resolve(spark, join(folder, "_CLAIMED"))
        if not hadoop_fs.exists(marker_path.getParent()) and hadoop_fs.createNewFile(
            marker_path
        ):
            return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a uniquely named directory under ``parent`` and delete it on exit."""
    folder = join(parent, f"temporary-{uuid.uuid4().hex}")
    hadoop_fs, hadoop_path = _resolve(spark, folder)
    hadoop_fs.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        hadoop_fs.delete(hadoop_path, True)
