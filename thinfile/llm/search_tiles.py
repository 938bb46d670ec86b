"""Exact search of a set of queries against a whole corpus, in tiles of bounded size.

The corpus is partitioned into shards and the queries into blocks. Each task searches one tile (a shard and a block)
and returns the local top-k per query; merging those gives the global top-k. Both sides are hash-partitioned, so
frequent labels, terms or duplicates do not skew tile sizes.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from thinfile.llm.frames import ColumnBatch

# Takes a non-empty corpus shard and a non-empty query block, and yields zero or more result batches.
TileSearch = Callable[[pa.Table, pa.Table], Iterator[ColumnBatch]]


def search_tiles(
    corpus: DataFrame,
    n_shards: float,
    queries: DataFrame,
    n_blocks: float,
    search_fn: TileSearch,
    schema: str,
) -> DataFrame:
    """Run ``search_fn`` on every tile and return the combined results.

    Each input is hash-partitioned on its first column, into at least ``n_shards`` and ``n_blocks`` parts respectively.
    """
    n_blocks = max(1, math.ceil(n_blocks))
    n_shards = max(
        math.ceil(n_shards),
        math.ceil(corpus.sparkSession.sparkContext.defaultParallelism / n_blocks),
    )
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def assign_tiles(
        df: DataFrame,
        n_parts: int,
        part_stride: int,
        n_replicas: int,
        replica_stride: int,
    ) -> DataFrame:
        first_tile = (pmod(xxhash64(df.columns[0]), lit(n_parts)) * part_stride).cast(
            "int"
        )
        tiles = sequence(
            first_tile,
            first_tile + (n_replicas - 1) * replica_stride,
            lit(replica_stride),
        )
        return df.withColumn("tile", explode(tiles)).repartitionById(
            n_shards * n_blocks, "tile"
        )

    def search_tile(shard: pa.Table, block: pa.Table) -> pa.Table:
        batches = search_fn(shard, block) if len(shard) and len(block) else ()
        return pa.Table.from_batches(
            [pa.RecordBatch.from_pydict(batch, arrow_schema) for batch in batches],
            arrow_schema,
        ).combine_chunks()

    shards = assign_tiles(corpus, n_shards, n_blocks, n_blocks, 1)
    blocks = assign_tiles(queries, n_blocks, 1, n_shards, n_blocks)
    return (
        shards.groupBy("tile")
        .cogroup(blocks.groupBy("tile"))
        .applyInArrow(search_tile, schema)
    )


def top_k_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with a 1-based ``rank``. Spark prunes the other rows before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= k)
