"""Versioned table storage: one directory per write, named like ``v00000007-upsert-<batch id>``.

Each directory contains regular Spark output and a manifest with its format and schema. The manifest is written last
as the commit marker, and directories without one are ignored, so a failed job leaves the table unchanged. A table's
current snapshot is its last full version plus all later appends or upserts. A compacted version such as
``v00000040-merge-8`` supersedes the earlier versions from number 8 onward.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, max_by
from pyspark.sql.types import StructType

from thinfile.errors import InvalidInputError, MissingInputError
from thinfile.sources import filesystem as fs
from thinfile.sources.formats import read_files, write_files

REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"
MERGE = "merge"
MANIFEST = "_table.json"

# The column that stores the version number of each upserted row.
ORDER = "_version"

_VERSION_DIR_GLOB = f"v[0-9]*-{{{REPLACE},{APPEND},{UPSERT},{MERGE}}}*"
_MERGE_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}


class Version(NamedTuple):
    """A single write to the table stored at the path ``table``."""

    table: str
    number: int
    kind: str
    batch: str | None = None

    @property
    def path(self) -> str:
        """The directory of this version."""
        return fs.join(
            self.table,
            "-".join(filter(None, (f"v{self.number:08d}", self.kind, self.batch))),
        )


def _glob_versions(spark: SparkSession, table: str, pattern: str) -> list[Version]:
    name_parts = (
        path.split("/")[0].split("-", 2) for path in fs.glob(spark, table, pattern)
    )
    return [Version(table, int(number[1:]), *rest) for number, *rest in name_parts]


def list_all_versions(spark: SparkSession, table: str) -> list[Version]:
    """List all versions, including uncommitted ones, oldest first."""
    return _glob_versions(spark, table, _VERSION_DIR_GLOB)


def list_committed_versions(spark: SparkSession, table: str) -> list[Version]:
    """List the versions that have a manifest, oldest first."""
    return _glob_versions(spark, table, f"{_VERSION_DIR_GLOB}/{MANIFEST}")


class TableHistory:
    """A snapshot of a table's version history. A sole writer can update it in memory instead of listing again."""

    def __init__(self, spark: SparkSession, table: str):
        self.table = table
        self.live = []
        self.batches = {}
        self.last_number = max(
            (version.number for version in list_all_versions(spark, table)), default=0
        )
        for version in list_committed_versions(spark, table):
            self.add(version)

    def add(self, version: Version) -> None:
        """Record a committed version."""
        if version.kind in (REPLACE, MERGE):
            self.live = [
                existing
                for existing in self.live
                if version.kind == MERGE and existing.number < int(version.batch)
            ]
        elif version.batch is not None:
            self.batches[version.batch] = version
        self.live.append(version)

    def paths(self) -> list[str]:
        """Return the directories of the last full version and all later changes."""
        if not self.live:
            raise MissingInputError(f"No write to the table {self.table} has finished")
        return [version.path for version in self.live]

    def upcoming(self, kind: str, batch: str | None = None) -> Version:
        """Allocate the next version. The directory of a failed write is never reused."""
        if batch is not None and not re.fullmatch(r"[A-Za-z0-9_.-]+", batch):
            raise InvalidInputError(
                f"The batch id {batch!r} may hold only letters, digits, '_', '.' and '-'"
            )
        self.last_number += 1
        return Version(self.table, self.last_number, kind, batch)


def check_compatible(df: DataFrame, version: Version) -> None:
    """Raise unless ``version`` is stored as Parquet and has the same column names and types as ``df``."""
    manifest = fs.read_json(df.sparkSession, fs.join(version.path, MANIFEST))
    stored_fields = {
        field.simpleString()
        for field in StructType.fromJson(manifest["schema"])
        if field.name != ORDER
    }
    if manifest["format"] != "parquet" or stored_fields != {
        field.simpleString() for field in df.schema
    }:
        raise InvalidInputError(
            f"The table {version.table} has another format or other columns than the new rows"
        )


def write(
    df: DataFrame,
    path: str,
    fmt: str = "parquet",
    partition_by: Sequence[str] = (),
    **merge_rule,
) -> None:
    """Write ``df`` to a new directory, then commit it by writing the manifest."""
    write_files(df, path, fmt, partition_by)
    write_manifest(df, path, fmt, **merge_rule)


def write_manifest(df: DataFrame, path: str, fmt: str, **notes) -> None:
    """Write the manifest for a directory that already contains all rows of ``df``."""
    fs.write_json(
        df.sparkSession,
        fs.join(path, MANIFEST),
        {"format": fmt, "schema": df.schema.jsonValue(), **notes},
    )


def read(
    spark: SparkSession,
    paths: Sequence[str],
    narrow: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Read committed versions, merging by key if the last is an upsert. ``narrow`` filters keys before the merge."""
    manifest = fs.read_json(spark, fs.join(paths[-1], MANIFEST))
    schema = StructType.fromJson(manifest["schema"])
    df = read_files(spark, paths, manifest["format"], schema)
    df = narrow(df) if narrow else df
    columns = [name for name in schema.names if name != ORDER]
    if "keys" in manifest and len(paths) > 1:
        keys = manifest["keys"]
        combine = manifest["combine"]
        version_col = coalesce(ORDER, lit(0))
        agg_exprs = [
            (
                _MERGE_AGGREGATES[combine[name]](name)
                if name in combine
                else max_by(name, version_col)
            ).alias(name)
            for name in columns
            if name not in keys
        ]
        df = (
            df.groupBy(*keys).agg(*agg_exprs)
            if agg_exprs
            else df.select(*keys).distinct()
        )
    return df if df.columns == columns else df.select(*columns)
