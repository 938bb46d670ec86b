"""Shared Spark helpers for the text operators: Arrow UDFs, scratch tables, and joining results back to documents."""

import itertools
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thinfile.errors import InvalidInputError
from thinfile.llm.arrays import run_start_mask, runs
from thinfile.operators.joins import fits_broadcast
from thinfile.session import get_working_dir
from thinfile.sources import filesystem as fs
from thinfile.sources.formats import read_files

# Vectorized code uses tens of bytes of memory per byte of text, so batches are processed in slices of about this size.
SLICE_BYTES = 1 << 19

ColumnBatch = Mapping[str, object]
MaterializeFn = Callable[[DataFrame], DataFrame]

_ROW_BYTES = 64
_ROWS_PER_FILE = 500_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def require_positive(**parameters: float) -> None:
    """Raise ``InvalidInputError`` unless every keyword argument is greater than 0."""
    for name, value in parameters.items():
        if not value > 0:
            raise InvalidInputError(f"{name} must be above 0, not {value}")


def batch_builder(schema: str) -> Callable[[ColumnBatch], pa.RecordBatch]:
    """Return an executor-side function that converts named arrays or lists to a record batch with DDL ``schema``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return lambda columns: pa.RecordBatch.from_pydict(dict(columns), arrow_schema)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield slices of about ``slice_bytes`` that cover the batch without splitting any text."""
    return runs(
        pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_BYTES, slice_bytes
    )


def text_udf(
    function: Callable[..., ColumnBatch], schema: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Create a struct-valued Arrow UDF that calls ``function`` on slices of its columns. The first must be text."""
    build_batch = batch_builder(schema)

    def apply(*columns):
        results = (
            function(*(column[chunk] for column in columns))
            for chunk in iter_text_slices(columns[0], slice_bytes)
        )
        return pa.concat_arrays(
            [build_batch(result).to_struct_array() for result in results]
        )

    # Mark as nondeterministic so that Spark does not evaluate the UDF a second time for a filter on its result.
    return arrow_udf(apply, StructType.fromDDL(schema)).asNondeterministic()


def map_texts(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to slices of ``rows``, sized by the ``text`` column. It may return any number of rows."""
    build_batch = batch_builder(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_batch(function(batch[chunk]))
            for batch in batches
            for chunk in iter_text_slices(batch["text"], slice_bytes)
        )

    return rows.mapInArrow(apply, schema)


def _iter_complete_groups(
    batches: Iterator[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    pending = []
    for batch in batches:
        batch = pa.concat_batches([*pending, batch])
        group_starts = np.flatnonzero(run_start_mask(batch[key].to_numpy()))
        for chunk in runs(
            np.diff(group_starts), max(1, len(batch) * SLICE_BYTES // batch.nbytes)
        ):
            yield batch[group_starts[chunk.start] : group_starts[chunk.stop]]
        pending = [batch[group_starts[-1] :]]
    yield from pending


def map_groups(
    rows: DataFrame,
    key: str,
    sort_cols: Sequence[str],
    function: Callable[[pa.RecordBatch], ColumnBatch],
    schema: str,
) -> DataFrame:
    """Apply ``function`` to many complete, sorted groups per call. Like ``applyInArrow``, for millions of small groups.

    ``key`` must be a non-null bigint column. The caller is responsible for bounding the group size.
    """
    build_batch = batch_builder(schema)
    sorted_df = rows.repartition(key).sortWithinPartitions(key, *sort_cols)
    return sorted_df.mapInArrow(
        lambda batches: map(
            build_batch, map(function, _iter_complete_groups(batches, key))
        ),
        schema,
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[MaterializeFn]:
    """Yield a function that materializes a DataFrame in the shared working directory, where it survives executor loss.

    A table's shuffle files are cleaned up as soon as it is written, and the tables are deleted when the context exits.
    Any result used outside the ``with`` block must therefore be checkpointed.
    """
    table_ids = itertools.count()
    original_conf = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None)
    with fs.temporary_folder(spark, get_working_dir(spark)) as temp_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = fs.join(temp_dir, f"table-{next(table_ids)}")
            # These tables are mostly hashes and ids, which do not benefit from dictionary encoding.
            df.write.option("parquet.enable.dictionary", "false").parquet(path)
            return read_files(spark, [path], "parquet", df.schema)

        spark.conf.set(_SHUFFLE_CLEANUP_CONF, original_conf or "true")
        try:
            yield materialize
        finally:
            if original_conf is None:
                spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def with_file_compaction(
    materialize: MaterializeFn, reference_df: DataFrame
) -> MaterializeFn:
    """Wrap ``materialize`` to size the file count for narrow tables with a few numbers per row of ``reference_df``.

    The session's shuffle partition count is tuned for the text data and would write such a table as many small files.
    """
    num_files = max(
        reference_df.sparkSession.sparkContext.defaultParallelism,
        reference_df.count() // _ROWS_PER_FILE,
    )
    return lambda df: materialize(df.repartition(num_files))


def aggregate_by_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Compute ``groupBy(key).agg(...)`` so that the result can be joined back to a table with skewed keys.

    AQE only splits a skewed key if both join sides come directly from a shuffle. Returning the key as an aggregate
    forces the planner to reshuffle this side instead of running the join in the aggregation's stage.
    """
    return (
        df.groupBy(col(key).alias("grouped"))
        .agg(F.max(key).alias(key), *aggregates)
        .drop("grouped")
    )


def doc_key() -> Column:
    """Return the composite key ``doc``, which identifies and orders documents even with null or duplicate ids."""
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("doc")


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    return prefix + "_" * max(map(len, df.columns))


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, overwriting any columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    return struct_df.withColumns(
        {
            field: col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def join_doc_results(
    docs: DataFrame, results: DataFrame, derive_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left join ``results`` to ``docs`` and add the fields of the struct returned by ``derive_fields``.

    ``derive_fields`` receives the matching result row as a struct, or null if there is none. ``results`` must have at
    most one row per ``doc`` key (see ``doc_key``).
    """
    key_col = unique_column_name(docs, "key")
    result_col = unique_column_name(docs, "found")
    result_structs = results.select(
        col("doc").alias(key_col),
        F.struct(*results.drop("doc").columns).alias(result_col),
    )
    joined = docs.withColumn(key_col, doc_key()).join(result_structs, key_col, "left")
    return with_struct_fields(joined, derive_fields(col(result_col))).drop(
        key_col, result_col
    )


def prefilter_by_doc_ids(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """Filter to ``doc_ids`` to avoid shuffling other texts. Returns all of ``docs`` if the ids cannot be broadcast."""
    for ids_df in (doc_ids.toDF("wanted"), doc_ids.toDF("wanted").distinct()):
        if fits_broadcast(ids_df):
            return docs.join(
                broadcast(ids_df),
                docs["doc_id"].eqNullSafe(ids_df["wanted"]),
                "left_semi",
            )
    return docs


def bounded_sample(rows: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` distinct training rows by content hash, independent of row order and partitioning."""
    require_positive(max_rows=max_rows)
    uniform_hash = xxhash64(*rows.columns) / 2.0**64 + 0.5
    return (
        rows.where(uniform_hash <= max_rows / max(rows.count(), 1))
        .distinct()
        .orderBy(uniform_hash)
        .limit(max_rows)
    )
