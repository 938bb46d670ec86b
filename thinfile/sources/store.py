"""A directory-based store of named tables.

A table is either external files written by another system (``name.parquet``, ``name.csv``, a directory ``name``) or
a directory of numbered versions written by this module. Files are never overwritten or deleted, so a failed job loses
no data and a job can read a table while writing its next version. Each table supports one writer at a time.
"""

import logging
import re
from collections.abc import Callable, Collection, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from thinfile.errors import InvalidInputError, MissingInputError
from thinfile.schemas import OPTIONAL_COLUMNS, TABLE_SCHEMAS
from thinfile.session import run_concurrently, make_temp_path
from thinfile.sources import filesystem as fs
from thinfile.sources import formats, versions
from thinfile.sources.sqlite import read_sqlite

log = logging.getLogger(__name__)

CHANGES_PER_COMPACTION = 32
MAX_LOGGED_REPORT_ROWS = 50


def _read_external(
    spark: SparkSession, path: str, schema: StructType | None, table: str | None
) -> DataFrame:
    sample_file = (
        fs.find_first_data_file(spark, path)
        if fs.is_folder(spark, path)
        else fs.base_name(path)
    )
    if sample_file is None:
        raise MissingInputError(f"There are no files in {path}")
    fmt = formats.infer_format(sample_file) or formats.infer_format(fs.base_name(path))
    if fmt is None:
        raise InvalidInputError(
            f"Unknown file type of {path}; expected one of {', '.join(formats.FORMAT_BY_EXTENSION)}"
        )
    if fmt == "sqlite":
        return read_sqlite(spark, [path], table, schema)
    return formats.read_external(spark, path, fmt, schema)


def read_path(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    table: str | None = None,
    optional: Collection[str] = OPTIONAL_COLUMNS,
) -> DataFrame:
    """Read a stored table, a file or a directory of files, and conform it to ``schema`` if one is given.

    The format is inferred from the file names. ``table`` selects the table to read from a SQLite file.
    """
    path = str(path)
    if not fs.exists(spark, path):
        raise MissingInputError(f"There is no table or file {path}")
    is_folder = fs.is_folder(spark, path)
    if is_folder and fs.exists(spark, fs.join(path, versions.MANIFEST)):
        df = versions.read(spark, [path])
    elif is_folder and versions.list_all_versions(spark, path):
        df = versions.read(spark, versions.TableHistory(spark, path).paths())
    else:
        df = _read_external(spark, path, schema, table)
    return formats.conform_to_schema(df, schema, path, optional) if schema else df


class Store:
    """Reads and writes the tables at one location: a directory, or a read-only SQLite file.

    The location defaults to a new directory under the cluster's shared working directory.

    ``append`` and ``upsert`` take an optional batch id and skip batches that are already committed, which makes
    micro-batch replays and repeated loads idempotent. Each write returns the written rows, read back from storage,
    so that downstream steps do not recompute them.

    Set ``sole_writer`` when no other process modifies the tables, as in a streaming job. Each table's version
    listing is then cached, so the cost of a write does not grow with the number of earlier writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        sole_writer: bool = False,
    ):
        self.spark = spark
        self._sole_writer = sole_writer
        self._histories = {}
        self.location = str(location) if location else make_temp_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path for ``name`` in this store, whether or not it exists."""
        return fs.join(self.location, name)

    def locate(self, name: str) -> str:
        """Return the path of an existing table."""
        if formats.infer_format(
            fs.base_name(self.location)
        ) == "sqlite" and not fs.is_folder(self.spark, self.location):
            return self.location
        for candidate in (
            name,
            *(f"{name}.{extension}" for extension in formats.FORMAT_BY_EXTENSION),
        ):
            if fs.exists(self.spark, self.path(candidate)):
                return self.path(candidate)
        raise MissingInputError(f"There is no table {name} in {self.location}")

    def read(self, name: str, unneeded: Collection[str] = ()) -> DataFrame:
        """Read a table's current snapshot. Input tables must have their declared columns, except ``unneeded`` ones."""
        if self._sole_writer:
            return versions.read(self.spark, self._history(name).paths())
        optional_columns = OPTIONAL_COLUMNS.union(unneeded)
        return read_path(
            self.spark,
            self.locate(name),
            TABLE_SCHEMAS.get(name),
            table=name,
            optional=optional_columns,
        )

    def read_part(
        self, name: str, key_filter: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read a subset of an upserted table. ``key_filter`` runs before the merge and may use only key columns."""
        return versions.read(self.spark, self._history(name).paths(), key_filter)

    def holds(self, name: str, batch: int | str | None = None) -> bool:
        """Return whether the table has any committed write or, if ``batch`` is given, whether it is committed."""
        history = self._history(name)
        return bool(history.live) if batch is None else str(batch) in history.batches

    def superseded(self, name: str) -> list[str]:
        """List the version directories that new readers no longer use and a storage retention policy can expire.

        Keep their manifests: they record which batches were applied.
        """
        live_versions = self._history(name).live
        return [
            version.path
            for version in versions.list_committed_versions(self.spark, self.path(name))
            if version not in live_versions
        ]

    def replace(
        self,
        name: str,
        df: DataFrame,
        fmt: str = "parquet",
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Replace the table's contents with ``df``."""
        return self._write(
            self._history(name),
            df,
            versions.REPLACE,
            None,
            fmt=fmt,
            partition_by=partition_by,
        )

    def append(
        self, name: str, df: DataFrame, batch: int | str | None = None
    ) -> DataFrame:
        """Append rows to the table, creating it if needed."""
        return self._change(name, df, versions.APPEND, batch)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        batch: int | str | None = None,
        combine: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Insert or update one row per key. The cost scales with ``df`` rather than with the table size.

        A new value replaces the stored one, unless ``combine`` maps its column to 'sum', 'min' or 'max'.
        """
        return self._change(
            name,
            df,
            versions.UPSERT,
            batch,
            keys=list(keys),
            combine=dict(combine or {}),
        )

    def compact(self, name: str) -> DataFrame:
        """Rewrite the table as one full version that any Parquet reader can use. Also converts unversioned files."""
        return self.replace(name, self.read(name))

    def report(self, name: str, df: DataFrame) -> DataFrame:
        """Write a small summary as CSV and log it."""
        written_df = self.replace(name, df, "csv")
        log_report(name, written_df)
        return written_df

    def numbered(self, prefix: str) -> "Store":
        """Create a store in the first unused directory among ``prefix``, ``prefix_1``, ``prefix_2`` and so on."""
        return Store(
            self.spark, fs.reserve_numbered_folder(self.spark, self.location, prefix)
        )

    def all_numbered(self, prefix: str, marker_file: str) -> list["Store"]:
        """Return a store for each numbered ``prefix`` directory that contains ``marker_file``, in ascending order."""
        folders = [
            path.split("/")[0]
            for path in fs.glob(self.spark, self.location, f"{prefix}*/{marker_file}")
        ]
        numbered_folders = [
            folder
            for folder in folders
            if re.fullmatch(rf"{re.escape(prefix)}(_[0-9]+)?", folder)
        ]
        return [
            Store(self.spark, self.path(folder))
            for folder in sorted(numbered_folders, key=len)
        ]

    def publish(self, tables: Mapping[str, DataFrame], fmt: str = "parquet") -> None:
        """Write immutable tables concurrently, each as an unversioned directory of files."""
        run_concurrently(
            self.spark,
            [
                partial(versions.write, df, self.path(name), fmt)
                for name, df in tables.items()
            ],
        )

    def _history(self, name: str) -> versions.TableHistory:
        if not (self._sole_writer and name in self._histories):
            self._histories[name] = versions.TableHistory(self.spark, self.path(name))
        return self._histories[name]

    def _write(
        self,
        history: versions.TableHistory,
        df: DataFrame,
        kind: str,
        batch: str | None,
        **layout,
    ) -> DataFrame:
        version = history.upcoming(kind, batch)
        if "keys" in layout:
            df = df.withColumn(versions.ORDER, lit(version.number))
        versions.write(df, version.path, **layout)
        history.add(version)
        log.info("Wrote %s", version.path)
        return versions.read(self.spark, [version.path])

    def _change(
        self, name: str, df: DataFrame, kind: str, batch: int | str | None, **merge_rule
    ) -> DataFrame:
        history = self._history(name)
        batch = None if batch is None else str(batch)
        if batch in history.batches:
            return versions.read(self.spark, [history.batches[batch].path])
        if history.live:
            versions.check_compatible(df, history.live[-1])
        elif not history.last_number and self._has_plain_files(name):
            raise InvalidInputError(
                f"{self.path(name)} has plain files that new rows would hide; compact it first"
            )
        written_df = self._write(history, df, kind, batch, **merge_rule)
        if (
            sum(version.kind == kind for version in history.live)
            >= CHANGES_PER_COMPACTION
        ):
            self._merge_changes(history, kind, merge_rule)
        return written_df

    def _has_plain_files(self, name: str) -> bool:
        if fs.is_folder(self.spark, self.path(name)):
            return fs.find_first_data_file(self.spark, self.path(name)) is not None
        return any(
            fs.exists(self.spark, self.path(f"{name}.{extension}"))
            for extension in formats.FORMAT_BY_EXTENSION
        )

    def _merge_changes(
        self,
        history: versions.TableHistory,
        kind: str,
        merge_rule: Mapping[str, object],
    ) -> None:
        """Compact the latest changes, adding older versions while each is no larger than all newer ones combined.

        After n writes, a table has about log n directories and each row has been rewritten about log n times. Upserted
        rows are sorted by key so that selective reads benefit from data skipping.
        """
        versions_to_merge, total_size = [], 0
        for version in reversed(history.live):
            version_size = fs.size(self.spark, version.path)
            if version.kind != kind and version_size > total_size:
                break
            versions_to_merge, total_size = [
                version,
                *versions_to_merge,
            ], total_size + version_size
        merged_df = versions.read(
            self.spark, [version.path for version in versions_to_merge]
        )
        output_df = (
            merged_df.orderBy(*merge_rule["keys"])
            if merge_rule
            else merged_df.hint("rebalance")
        )
        self._write(
            history,
            output_df,
            versions.MERGE,
            str(versions_to_merge[0].number),
            **merge_rule,
        )


def log_report(title: str, summary_df: DataFrame) -> None:
    """Log the first rows of a summary. No Spark job runs unless the log level is INFO or lower."""
    if log.isEnabledFor(logging.INFO):
        log.info(
            "%s\n%s",
            title,
            summary_df.limit(MAX_LOGGED_REPORT_ROWS).toPandas().to_string(index=False),
        )
