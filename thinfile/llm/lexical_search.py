"""Top-k document retrieval for each item in a query set, using integer BM25 scores and a K^2-treap.

A single pass over the texts builds inverted index segments, from which Spark aggregates corpus-wide statistics. Each
shard of segments is then loaded into a term-document matrix and searched for every item's top documents. Document text
is never shuffled, and a term's postings are never collected into a single partition.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    asc_nulls_last,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    floor,
    inline,
    log,
    monotonically_increasing_id,
    octet_length,
    size,
    struct,
    zeroifnull,
)

from thinfile.errors import InvalidInputError
from thinfile.llm.arrays import SPACE, Ragged, ragged_indices, from_binary, word_bounds
from thinfile.llm.frames import (
    ColumnBatch,
    map_texts,
    aggregate_by_key,
    require_positive,
    scratch_tables,
)
from thinfile.llm.k2_treap import K2Treap
from thinfile.llm.search_tiles import top_k_per_key, search_tiles
from thinfile.session import checkpoint

# Target number of postings per shard and of terms per block of items.
SHARD_POSTINGS = 1 << 21
BLOCK_TERMS = 1 << 17

# If the distinct query terms fit in this many bytes, they are broadcast and only those terms are indexed.
BROADCAST_TERM_BYTES = 1 << 22

_SEGMENT_BYTES = 1 << 22
_POSTING_DTYPE = np.dtype([("doc", "<i4"), ("tf", "<i4")])
_SEGMENT_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<binary>, counts array<long>, postings binary"
_HITS_SCHEMA = "item long, item_id long, doc_id long, score long"

# Byte lookup table for tokenization: lowercases A-Z and maps non-alphanumeric ASCII to a space.
_TERM_BYTE_TABLE = np.uint8(
    [
        byte if byte > 0x7F or chr(byte).isalnum() else SPACE
        for byte in bytes(range(256)).lower()
    ]
)


class CorpusStats(NamedTuple):
    """The number of documents with at least one term, and their total term count."""

    documents: int
    terms: int


@dataclass(frozen=True)
class BM25:
    """BM25 parameters: term frequency saturation (k1, in tenths) and document length normalisation (b, in percent)."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise InvalidInputError(
                "k1_tenths must not be negative, and b_percent must lie between 0 and 100"
            )

    @staticmethod
    def weight(doc_freq: Column, corpus: CorpusStats) -> Column:
        """Return the inverse document frequency of a term found in ``doc_freq`` documents, in thousandths."""
        return floor(1000 * log((2 * corpus.documents + 2) / (2 * doc_freq + 1)))

    def length_factors(self, lengths: np.ndarray, corpus: CorpusStats) -> np.ndarray:
        """Return each document's length normalisation factor, in percent. The intermediate product may exceed 64 bits."""
        relative_lengths = (
            lengths.astype(object) * (self.b_percent * corpus.documents) // corpus.terms
        )
        return 100 - self.b_percent + relative_lengths.astype(np.int64)

    def impacts(self, tf: np.ndarray, length_factors: np.ndarray) -> np.ndarray:
        """Return each posting's score contribution per unit of term weight, in millionths."""
        return 1_000_000_000 * tf // (1000 * tf + self.k1_tenths * length_factors)


def _build_inverted_index(
    texts: pa.Array, wanted: pa.Array | None = None
) -> tuple[np.ndarray, pa.Array, Ragged]:
    """Return each text's token count, the distinct terms (limited to ``wanted`` if given), and their posting lists."""
    text_bytes = from_binary(texts)
    normalized = _TERM_BYTE_TABLE[text_bytes.values]
    starts, ends = word_bounds(Ragged(normalized, text_bytes.offsets))
    tokens = Ragged.of_sizes(
        normalized[normalized != SPACE], ends - starts.values
    ).to_binary()
    vocabulary = pc.unique(tokens) if wanted is None else wanted
    term_idx = pc.index_in(tokens, vocabulary).fill_null(-1).to_numpy().astype(np.int64)
    term_doc_keys, tf = np.unique(
        (term_idx << 32 | np.repeat(np.arange(len(texts)), starts.sizes))[
            term_idx >= 0
        ],
        return_counts=True,
    )
    postings = np.empty(len(term_doc_keys), _POSTING_DTYPE)
    postings["doc"], postings["tf"] = term_doc_keys & 0xFFFFFFFF, tf
    matched_idx, doc_freqs = np.unique(term_doc_keys >> 32, return_counts=True)
    return (
        starts.sizes,
        vocabulary.take(matched_idx),
        Ragged.of_sizes(postings, doc_freqs),
    )


def _extract_item_terms(items: pa.RecordBatch) -> ColumnBatch:
    _, terms, postings = _build_inverted_index(items["text"])
    item_keys = items.select(["item", "item_id"]).take(postings.values["doc"])
    posting_terms = terms.take(ragged_indices(postings.sizes)[0])
    return {
        "item": item_keys["item"],
        "item_id": item_keys["item_id"],
        "term": posting_terms,
        "repeats": postings.values["tf"],
    }


def _build_segment(wanted: Broadcast, docs: pa.RecordBatch) -> ColumnBatch:
    """Index a batch of documents into a single segment row."""
    lengths, terms, postings = _build_inverted_index(docs["text"], wanted.value)
    arrays = {
        "doc_ids": docs["doc_id"],
        "lengths": lengths,
        "terms": terms.cast(pa.binary()),
        "counts": postings.sizes,
    }
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in arrays.items()
    }
    return {**list_columns, "postings": [postings.values.tobytes()]}


def _sort_ranks(*keys: np.ndarray) -> np.ndarray:
    """Return each element's rank when sorted lexicographically by ``keys``."""
    return np.argsort(np.lexsort(keys[::-1]))


def _grid_layout(
    term_idx: np.ndarray, doc_idx: np.ndarray, tf: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Assign a row to each term and a column to each document. Clustering similar ones tightens the score bounds.

    Terms are sorted by descending document frequency, and documents by their most frequent term and then by their
    number of distinct terms.
    """
    top_term_keys = np.zeros(doc_idx.max() + 1, np.int64)
    np.maximum.at(top_term_keys, doc_idx, tf << 32 | term_idx)
    return _sort_ranks(-np.bincount(term_idx)), _sort_ranks(
        top_term_keys & 0xFFFFFFFF, np.bincount(doc_idx)
    )


def _search_shard(
    bm25: BM25, corpus: CorpusStats, count: int, segments: pa.Table, items: pa.Table
) -> Iterator[ColumnBatch]:
    query_terms = pc.list_flatten(items["terms"]).combine_chunks()
    shard_terms = pc.list_flatten(segments["terms"])
    vocabulary = pc.unique(
        shard_terms.filter(pc.is_in(shard_terms, query_terms.field("term")))
    )
    if not len(vocabulary):
        return
    postings = from_binary(segments["postings"].combine_chunks(), _POSTING_DTYPE)
    segment_sizes = pc.list_value_length(segments["doc_ids"]).to_numpy()
    term_idx = np.repeat(
        pc.index_in(shard_terms, vocabulary).fill_null(-1),
        pc.list_flatten(segments["counts"]),
    )
    doc_idx = postings.values["doc"] + np.repeat(
        np.cumsum(segment_sizes) - segment_sizes, postings.sizes
    )
    term_idx, doc_idx, tf = (
        term_idx[term_idx >= 0],
        doc_idx[term_idx >= 0],
        postings.values["tf"][term_idx >= 0].astype(np.int64),
    )
    length_factors = bm25.length_factors(
        pc.list_flatten(segments["lengths"]).to_numpy(), corpus
    )
    term_to_row, doc_to_column = _grid_layout(term_idx, doc_idx, tf)
    treap = K2Treap(
        term_to_row[term_idx],
        doc_to_column[doc_idx],
        bm25.impacts(tf, length_factors[doc_idx]),
    )

    doc_ids = (
        pc.list_flatten(segments["doc_ids"])
        .combine_chunks()
        .take(np.argsort(doc_to_column))
    )
    doc_id_ranks = pc.rank(doc_ids).to_numpy()
    query_term_idx = (
        pc.index_in(query_terms.field("term"), vocabulary).fill_null(-1).to_numpy()
    )
    weights = query_terms.field("weight")
    positions_by_item = Ragged.of_sizes(
        np.arange(len(query_terms)), pc.list_value_length(items["terms"])
    ).where(query_term_idx >= 0)
    for item, item_id, positions in zip(
        items["item"].to_pylist(), items["item_id"].to_pylist(), positions_by_item
    ):
        if len(positions):
            columns, scores, _ = treap.top_columns(
                term_to_row[query_term_idx[positions]],
                weights.to_numpy()[positions],
                count,
            )
            top_k = np.lexsort((doc_id_ranks[columns], -scores))[:count]
            hits = {"doc_id": doc_ids.take(columns[top_k]), "score": scores[top_k]}
            yield {
                "item": [item] * len(top_k),
                "item_id": [item_id] * len(top_k),
                **hits,
            }


def _collect_broadcast_terms(item_terms_df: DataFrame) -> pa.Array | None:
    """Collect the distinct terms of all items, or return ``None`` if they are too large to broadcast."""
    terms_df = item_terms_df.select("term").distinct()
    if (
        terms_df.agg(F.sum(octet_length("term") + 8)).first()[0] or 0
    ) > BROADCAST_TERM_BYTES:
        return None
    return terms_df.toArrow()["term"].combine_chunks().cast(pa.large_binary())


def _weight_item_terms(
    item_terms_df: DataFrame, segments: DataFrame, corpus: CorpusStats
) -> DataFrame:
    """Return each item with its ``terms`` that occur in the corpus, weighted by IDF times query term frequency."""
    doc_freqs_df = segments.select(inline(arrays_zip("terms", "counts"))).toDF(
        "term", "count"
    )
    idf_df = aggregate_by_key(
        doc_freqs_df, "term", BM25.weight(F.sum("count"), corpus).alias("weight")
    )
    weighted_term = struct("term", (col("weight") * col("repeats")).alias("weight"))
    return (
        item_terms_df.join(idf_df, "term")
        .groupBy("item", "item_id")
        .agg(collect_list(weighted_term).alias("terms"))
    )


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    count: int = 20,
    bm25: BM25 = BM25(),
    shard_postings: int = SHARD_POSTINGS,
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return the top ``count`` documents for each item's ``text`` as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    A term is a maximal run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The score is the sum
    of weight times impact over the item's terms, including repeats. Only positive scores are returned, and ties are
    broken by ascending ``doc_id``. ``shard_postings`` and ``block_terms`` bound per-task memory and do not affect the
    result.

    Texts are never truncated. Null texts and texts without terms match nothing and are excluded from corpus statistics.
    Duplicate documents are counted separately, and a null ``doc_id`` sorts last among ties. Duplicate items are
    deduplicated, while items with the same id but different text are ranked separately. Other columns are ignored, and
    empty input yields no rows.
    """
    require_positive(
        count=count, shard_postings=shard_postings, block_terms=block_terms
    )
    spark = docs.sparkSession
    with scratch_tables(spark) as materialize:
        distinct_items_df = items.select(col("item_id").cast("long"), "text").distinct()
        keyed_items_df = materialize(
            distinct_items_df.withColumn("item", monotonically_increasing_id())
        )
        item_terms_df = materialize(
            map_texts(
                keyed_items_df,
                _extract_item_terms,
                "item long, item_id long, term binary, repeats long",
            )
        )
        index_batch = partial(
            _build_segment,
            spark.sparkContext.broadcast(_collect_broadcast_terms(item_terms_df)),
        )
        segments_df = map_texts(
            docs.select(col("doc_id").cast("long"), "text"),
            index_batch,
            _SEGMENT_SCHEMA,
            _SEGMENT_BYTES,
        )
        segments_df = materialize(
            segments_df.select(monotonically_increasing_id().alias("segment"), "*")
        )

        lengths_df = segments_df.select(explode("lengths").alias("length"))
        corpus = CorpusStats(
            *lengths_df.agg(
                count_if(col("length") > 0), zeroifnull(F.sum("length"))
            ).first()
        )
        entry_count = aggregate(
            "counts", size("lengths").cast("long"), lambda acc, x: acc + x
        )
        num_shards = (
            segments_df.agg(F.sum(entry_count)).first()[0] or 0
        ) / shard_postings
        queries_df = materialize(_weight_item_terms(item_terms_df, segments_df, corpus))
        num_blocks = item_terms_df.count() / block_terms
        hits_df = search_tiles(
            segments_df,
            num_shards,
            queries_df,
            num_blocks,
            partial(_search_shard, bm25, corpus, count),
            _HITS_SCHEMA,
        )
        ranked_df = top_k_per_key(
            hits_df, ["item"], [desc("score"), asc_nulls_last("doc_id")], count
        )
        return checkpoint(ranked_df.select("item_id", "rank", "doc_id", "score"))
