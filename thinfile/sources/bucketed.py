"""Append-only tables with one row per key and efficient lookups of existing keys.

Files use Spark's bucketed table layout, sorted by key and with a Parquet Bloom filter on the key column. Small lookups
use bucket pruning and read only the row groups whose Bloom filter matches. Large lookups use a bucketed join, so the
stored keys are never shuffled. Any ``Store`` can read these tables.
"""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from thinfile.operators.joins import filter_by_keys
from thinfile.session import checkpoint
from thinfile.sources import filesystem as fs
from thinfile.sources import versions
from thinfile.sources.store import Store

ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS, MAX_BUCKETS = 8, 100_000
ROWS_PER_GROUP = 100_000

# A lookup probes each filter with up to ``MAX_INLINE_ROWS`` keys, and one false positive forces a row group read.
BLOOM_FILTER_FPP = 1e-6


def _compute_num_buckets(row_count: int) -> int:
    return min(max(MIN_BUCKETS, math.ceil(row_count / ROWS_PER_BUCKET)), MAX_BUCKETS)


def _parquet_options(key: str) -> dict[str, object]:
    """Return write options that cap row group size and give each an adaptively sized Bloom filter (2 kB to 1 MB)."""
    return {
        "parquet.block.row.count.limit": ROWS_PER_GROUP,
        f"parquet.enable.dictionary#{key}": False,
        f"parquet.bloom.filter.enabled#{key}": True,
        f"parquet.bloom.filter.fpp#{key}": BLOOM_FILTER_FPP,
        "parquet.bloom.filter.adaptive.enabled": True,
        f"parquet.bloom.filter.candidates.number#{key}": 10,
    }


class BucketedStore(Store):
    """A store whose tables are bucketed by the column ``key``.

    The bucket count is recomputed on every full rewrite, which happens each time a table roughly doubles in size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        key: str,
        sole_writer: bool = False,
    ):
        super().__init__(spark, location, sole_writer)
        self.key = key

    def append_new(self, name: str, df: DataFrame) -> None:
        """Append rows whose key is not yet in the table. ``df`` must be unique by key; only keys are checkpointed."""
        if not self.holds(name):
            self.append(name, df)
            return
        incoming_keys = checkpoint(df.select(self.key))
        with self.stored_keys(name) as table_keys:
            existing_keys = checkpoint(
                filter_by_keys(table_keys, incoming_keys, self.key)
            )
        new_df = df.join(existing_keys, self.key, "left_anti").select(*df.columns)
        if self._buckets(self._history(name)) >= _compute_num_buckets(
            incoming_keys.count()
        ):
            self.append(name, new_df)
        else:
            self.replace(name, self.read(name).unionByName(new_df))

    @contextmanager
    def stored_keys(self, name: str) -> Iterator[DataFrame]:
        """Yield the table's keys as a bucket-aware scan that is valid only inside the ``with`` block.

        Spark gets bucketing metadata only from its catalog, so the table is registered with one partition per version.
        """
        history = self._history(name)
        keys_df = self.read(name).select(self.key)
        if not (num_buckets := self._buckets(history)):
            yield keys_df
            return
        partitions = (
            f"PARTITION (_part = {version.number}) {self._located(version.path)}"
            for version in history.live
        )
        with self._catalog_entry() as table:
            self.spark.sql(
                f"""CREATE TABLE {table} ({keys_df.schema.toDDL()}, _part INT) USING parquet PARTITIONED BY (_part)
                    CLUSTERED BY (`{self.key}`) INTO {num_buckets} BUCKETS {self._located(history.table)}"""
            )
            self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(partitions)}")
            yield self.spark.table(table).select(self.key)

    def _located(self, path: str) -> str:
        escaped = (
            fs.qualify_path(self.spark, path).replace("\\", "\\\\").replace("'", "\\'")
        )
        return f"LOCATION '{escaped}'"

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a unique name for an external table and drop the table on exit, leaving its files in place."""
        table = f"thinfile_{uuid.uuid4().hex}"
        try:
            yield table
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table}")

    def _buckets(self, history: versions.TableHistory) -> int:
        """Return the bucket count shared by all live versions, or 0 if any was written by an unbucketed store."""
        manifests = (
            fs.read_json(self.spark, fs.join(path, versions.MANIFEST))
            for path in history.paths()
        )
        return min(manifest.get("buckets", 0) for manifest in manifests)

    def _write(
        self,
        history: versions.TableHistory,
        df: DataFrame,
        kind: str,
        batch: str | None,
        **layout,
    ) -> DataFrame:
        is_full_merge = kind == versions.MERGE and int(batch) == history.live[0].number
        is_full_write = not history.live or kind == versions.REPLACE or is_full_merge
        num_buckets = (
            _compute_num_buckets(df.count())
            if is_full_write
            else self._buckets(history)
        )
        version = history.upcoming(kind, batch)
        writer = (
            df.repartition(num_buckets, self.key)
            .write.format("parquet")
            .bucketBy(num_buckets, self.key)
            .sortBy(self.key)
        )
        with self._catalog_entry() as table:
            writer.options(
                path=fs.qualify_path(self.spark, version.path),
                **_parquet_options(self.key),
            ).saveAsTable(table)
        versions.write_manifest(df, version.path, "parquet", buckets=num_buckets)
        history.add(version)
        return versions.read(self.spark, [version.path])
