"""Count tokens without materialising token ids, by tokenizing each distinct pre-token in the corpus only once.

A pre-token here is a word with its leading whitespace. BPE tokenizers never merge across such a boundary, so a text's
token count is the sum of frequency times subword count over its pre-tokens. Everything inside a pre-token, such as
normalisation, punctuation and special tokens, is handled by the tokenizer itself.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    floor,
    inline,
    length,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)
from tokenizers import Tokenizer

from thinfile.errors import InvalidInputError, MissingInputError
from thinfile.llm.arrays import (
    Ragged,
    run_start_mask,
    from_binary,
    whitespace_mask,
    decode_strings,
)
from thinfile.llm.frames import ColumnBatch, map_texts, scratch_tables
from thinfile.session import checkpoint

# The most frequent pre-tokens are joined map-side. Their number and length are capped to bound the broadcast size.
BROADCAST_PRE_TOKENS = 500_000
_BROADCAST_BYTES_PER_PRE_TOKEN = 64

_SLICE_BYTES = 1 << 22

# The last two UTF-8 bytes of every non-ASCII whitespace character, used to avoid splitting a run of whitespace.
_MULTIBYTE_SPACE_SUFFIXES = [
    int.from_bytes(space.encode()[-2:])
    for space in map(chr, range(0x80, 0x3001))
    if space.isspace()
]

# A supported tokenizer gives the same count for this text whether it is encoded whole or split into pre-tokens.
_PROBE_TEXT = "It's one of the 12 tests,  isn't it?\n\n\tYes:\u00a0 in the end \r\n"


def _pre_tokenize(texts: Ragged) -> tuple[pa.Array, np.ndarray]:
    """Return the pre-tokens of all texts in order, and the index of the text each one came from."""
    data = texts.values
    is_space = whitespace_mask(texts.values)
    is_boundary = np.concatenate([[False], is_space[1:] & ~is_space[:-1], [False]])
    after_multibyte = np.flatnonzero(is_boundary[2:-1] & (data[1:-1] >= 0x80)) + 2
    suffixes = (
        data[after_multibyte - 2].astype(np.int64) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, _MULTIBYTE_SPACE_SUFFIXES)]] = False
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    counts_per_text = np.diff(np.searchsorted(boundaries, texts.offsets))
    return Ragged(data, boundaries).to_binary(), np.repeat(
        np.arange(len(counts_per_text)), counts_per_text
    )


def _count_subwords(tokenizer: Tokenizer, texts: pa.Array) -> list[int]:
    return [
        len(tokenizer.encode(text, add_special_tokens=False))
        for text in decode_strings(texts)
    ]


def load_tokenizer(name: str, folder: str | None = None) -> Tokenizer:
    """Load a ``tokenizers`` JSON file from ``folder``, which defaults to ``$TOKENIZER_DIR``.

    The file only needs to exist on the driver.
    """
    path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), name)
    if not path.is_file():
        raise MissingInputError(
            f"There is no tokenizer file {path}; pass its folder or set TOKENIZER_DIR"
        )
    return Tokenizer.from_file(str(path))


def _serialize_tokenizer(tokenizer: Tokenizer) -> str:
    """Serialise the tokenizer to JSON with truncation and padding disabled, checking that its counts are additive."""
    tokenizer_copy = Tokenizer.from_str(tokenizer.to_str())
    probe = pa.array([_PROBE_TEXT])
    tokenizer_copy.no_truncation()
    tokenizer_copy.no_padding()
    if sum(
        _count_subwords(tokenizer_copy, _pre_tokenize(from_binary(probe))[0])
    ) != sum(_count_subwords(tokenizer_copy, probe)):
        raise InvalidInputError(
            "This tokenizer looks across white space, so its counts do not add up word by word"
        )
    return tokenizer_copy.to_str()


def _count_pre_tokens(docs: pa.RecordBatch) -> ColumnBatch:
    counts = pc.value_counts(_pre_tokenize(from_binary(docs["text"]))[0])
    return {"pre_token": counts.field("values"), "occurrences": counts.field("counts")}


def _subword_count_column(tokenizer_json: Broadcast, pre_token_col: str) -> Column:
    @arrow_udf("long")
    def count_subwords_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokenizer = Tokenizer.from_str(tokenizer_json.value)
        return (
            pa.array(_count_subwords(tokenizer, batch), pa.int64()) for batch in batches
        )

    return count_subwords_udf(pre_token_col)


def _collect_frequent_pre_tokens(vocabulary_df: DataFrame, limit: int) -> pa.Table:
    """Collect up to ``limit`` frequent, short pre-tokens with their subword counts, using a histogram to avoid a sort."""
    short_df = vocabulary_df.where(
        length("pre_token") <= _BROADCAST_BYTES_PER_PRE_TOKEN
    )
    bucket = floor(4 * log2("occurrences"))
    histogram = sorted(short_df.groupBy(bucket).count().collect(), reverse=True)
    num_buckets = np.searchsorted(
        np.cumsum([count for _, count in histogram]), limit, "right"
    )
    return (
        short_df.where(bucket.isin([row[0] for row in histogram[:num_buckets]]))
        .select("pre_token", "pieces")
        .toArrow()
    )


def _count_partial_tokens(frequent: Broadcast, docs: pa.RecordBatch) -> ColumnBatch:
    """Return each document's token count from frequent pre-tokens, and the frequency of each of its rare pre-tokens."""
    texts = from_binary(docs["text"])
    pre_tokens, doc_idx = _pre_tokenize(texts)
    encoded = pre_tokens.dictionary_encode()
    pairs = np.sort(doc_idx << 32 | encoded.indices.to_numpy())
    run_starts = np.flatnonzero(run_start_mask(pairs))
    dict_idx = pairs[run_starts] & 0xFFFFFFFF
    frequency = np.diff(run_starts, append=len(pairs))
    offsets = np.searchsorted(pairs[run_starts] >> 32, np.arange(len(docs) + 1))

    dictionary = encoded.dictionary.cast(pa.binary())
    frequent_idx = pc.index_in(dictionary, frequent.value["pre_token"])
    subword_counts = frequent.value["pieces"].take(frequent_idx).fill_null(0).to_numpy()
    rare = Ragged(np.arange(len(dict_idx)), offsets).where(
        frequent_idx.is_null().to_numpy(zero_copy_only=False)[dict_idx]
    )
    fields = [dictionary.take(dict_idx[rare.values]), frequency[rare.values]]
    return {
        "doc_id": docs["doc_id"],
        "n_bytes": texts.sizes,
        "frequent_tokens": Ragged(frequency * subword_counts[dict_idx], offsets).reduce(
            np.add
        ),
        "rare": pa.ListArray.from_arrays(
            rare.offsets, pa.StructArray.from_arrays(fields, ["pre_token", "frequency"])
        ),
    }


def count_tokens(
    docs: DataFrame,
    tokenizer: Tokenizer,
    broadcast_pre_tokens: int = BROADCAST_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each row of ``docs``.

    The count matches ``tokenizer.encode`` on the whole text, without added special tokens, truncation or padding.
    Null text is treated as empty. Rows with a null or duplicate id are counted separately. Other columns are ignored,
    and empty input returns no rows.

    Frequent pre-tokens would be hot keys, so they use a broadcast join while the rest use a shuffle join.
    ``broadcast_pre_tokens`` only controls that split and does not change the result.
    """
    spark = docs.sparkSession
    texts_df = docs.select(col("doc_id").cast("long"), "text")
    tokenizer_json = spark.sparkContext.broadcast(_serialize_tokenizer(tokenizer))
    with scratch_tables(spark) as materialize:
        batch_counts_df = map_texts(
            texts_df.select("text"),
            _count_pre_tokens,
            "pre_token binary, occurrences long",
            _SLICE_BYTES,
        )
        occurrences_df = batch_counts_df.groupBy("pre_token").agg(
            F.sum("occurrences").alias("occurrences")
        )
        vocabulary_df = materialize(
            occurrences_df.withColumn(
                "pieces", _subword_count_column(tokenizer_json, "pre_token")
            )
        )

        frequent = spark.sparkContext.broadcast(
            _collect_frequent_pre_tokens(
                vocabulary_df, broadcast_pre_tokens
            ).combine_chunks()
        )
        schema = "doc_id long, n_bytes long, frequent_tokens long, rare array<struct<pre_token binary, frequency long>>"
        partial_counts_df = map_texts(
            texts_df, partial(_count_partial_tokens, frequent), schema, _SLICE_BYTES
        )
        partial_counts_df = materialize(
            partial_counts_df.withColumn("row_no", monotonically_increasing_id())
        )

        rare_df = partial_counts_df.select("row_no", inline("rare")).join(
            vocabulary_df, "pre_token"
        )
        rare_counts_df = rare_df.groupBy("row_no").agg(
            F.sum(col("frequency") * col("pieces")).alias("rare_tokens")
        )
        n_tokens = (col("frequent_tokens") + zeroifnull("rare_tokens")).alias(
            "n_tokens"
        )
        return checkpoint(
            partial_counts_df.join(rare_counts_df, "row_no", "left").select(
                "doc_id", "n_bytes", n_tokens
            )
        )
