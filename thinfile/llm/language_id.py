"""Language identification with hyperdimensional profiles.

Based on Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing" (2016). Each letter maps to a random
bit-packed vector of +1 and -1. A trigram's vector is the element-wise product of its letter vectors, each rotated by
its position. A profile is the sum of the trigram vectors of a text or language, and each text is assigned the language
whose profile has the highest cosine similarity to its own. Trigrams are weighted by the square root of their count so
that repeated words do not dominate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import posexplode

from thinfile.errors import InvalidInputError
from thinfile.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    run_start_mask,
    normalize_texts,
    mix64,
    decode_strings,
)
from thinfile.llm.frames import (
    ColumnBatch,
    batch_builder,
    map_texts,
    scratch_tables,
    text_udf,
    with_struct_fields,
)
from thinfile.session import collect_bounded

UNDETERMINED = "und"
MAX_LANGUAGES = 2_000

_NGRAM_SIZE = 3
_CODE_POINT_BITS = 21

# Bits are summed in uint8, so a larger batch could overflow.
_ROW_BATCH_SIZE = 255


def _extract_ngrams(texts: list[str]) -> Ragged:
    """Extract each text's trigrams of letters and word boundaries, packing three code points into one integer."""
    letters = normalize_texts(texts, "LM")
    code_points = letters.values.astype(np.int64)
    ngrams = 0
    is_complete = np.ones(len(code_points), bool)
    for position in range(_NGRAM_SIZE):
        ngrams = ngrams | np.roll(code_points, -position) << (
            _CODE_POINT_BITS * position
        )
    for offset_from_end in range(1, _NGRAM_SIZE):
        is_complete[np.maximum(letters.offsets[1:] - offset_from_end, 0)] = False
    return Ragged(ngrams, letters.offsets).where(is_complete)


def _count_ngrams(ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    ngrams = np.sort(ngrams)
    run_starts = np.flatnonzero(run_start_mask(ngrams))
    return (
        ngrams[run_starts],
        np.append(run_starts[1:], len(ngrams))[: len(run_starts)] - run_starts,
    )


@dataclass(frozen=True)
class HypervectorSpace:
    """Random letter vectors derived from the seed, so no lookup table has to be stored or broadcast."""

    dimensions: int = 1024
    seed: int = 42

    def __post_init__(self) -> None:
        if self.dimensions % 64 or self.dimensions < 64 * _NGRAM_SIZE:
            raise InvalidInputError(
                f"dimensions must be a multiple of 64 from {64 * _NGRAM_SIZE} up, not {self.dimensions}"
            )

    def profiles(self, ngram_counts: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
        """Compute one profile vector for each (distinct trigrams, counts) pair."""
        ngrams = Ragged.of_sizes(
            np.concatenate([keys for keys, _ in ngram_counts]),
            [len(keys) for keys, _ in ngram_counts],
        )
        code_points = ngrams.values >> (
            _CODE_POINT_BITS * np.arange(_NGRAM_SIZE)[:, None]
        ) & ((1 << _CODE_POINT_BITS) - 1)
        is_present = np.bincount(code_points.ravel()) > 0
        letter_ids = (np.cumsum(is_present) - 1)[code_points]
        hash_inputs = np.flatnonzero(is_present)[:, None] * self.dimensions + np.arange(
            self.dimensions // 64
        )
        letter_vectors = mix64(
            hash_inputs.view(np.uint64) * GOLDEN_GAMMA + np.uint64(self.seed)
        )
        rotated = [
            np.roll(letter_vectors, position, axis=1) for position in range(_NGRAM_SIZE)
        ]

        profiles = np.zeros((len(ngram_counts), self.dimensions), np.int64)
        for profile, start, (_, counts) in zip(profiles, ngrams.offsets, ngram_counts):
            weights = np.rint(np.sqrt(counts)).astype(np.int64)
            order = np.argsort(weights, kind="stable")
            is_batch_start = run_start_mask(weights[order])
            is_batch_start[::_ROW_BATCH_SIZE] = True
            for batch in Ragged(
                order, np.append(np.flatnonzero(is_batch_start), len(order))
            ):
                first, second, third = (
                    table.take(ids, 0)
                    for table, ids in zip(rotated, letter_ids[:, start + batch])
                )
                bits = np.unpackbits((first ^ second ^ third).view(np.uint8)).reshape(
                    len(batch), -1
                )
                profile -= 2 * weights[batch[0]] * bits.sum(axis=0, dtype=np.uint8)
            profile += weights.sum()
        return profiles


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class LanguageProfiles:
    """A fitted model: the languages in code-point order, each with a unit-length prototype vector."""

    space: HypervectorSpace
    languages: tuple[str, ...]
    prototypes: np.ndarray

    def predict(self, texts: pa.Array) -> ColumnBatch:
        """Return the nearest language for each text and its cosine similarity, clipped below at 0."""
        texts = decode_strings(texts)
        profiles = self.space.profiles(
            [_count_ngrams(ngrams) for ngrams in _extract_ngrams(texts)]
        )
        similarities = np.round(_l2_normalize(profiles) @ self.prototypes.T, 9)
        is_classifiable = np.array(
            [bool(self.languages) and any(map(str.isalpha, text)) for text in texts]
        )
        predictions = [
            self.languages[row.argmax()] if valid else UNDETERMINED
            for row, valid in zip(similarities, is_classifiable)
        ]
        return {
            "lang_pred": predictions,
            "score": similarities.max(axis=1, initial=0) * is_classifiable,
        }


def _count_by_language(docs: pa.RecordBatch) -> ColumnBatch:
    ngrams = _extract_ngrams(decode_strings(docs["text"]))
    languages = docs["lang"].dictionary_encode()
    lang_ids = np.repeat(languages.indices.to_numpy(), ngrams.sizes)
    distinct_ngrams, counts = zip(
        *(
            _count_ngrams(ngrams.values[lang_ids == i])
            for i in range(len(languages.dictionary))
        )
    )
    lang_names = languages.dictionary.take(
        np.repeat(np.arange(len(counts)), list(map(len, counts)))
    )
    return {
        "lang": lang_names,
        "ngram": np.concatenate(distinct_ngrams),
        "count": np.concatenate(counts),
    }


def fit_language_profiles(
    docs: DataFrame, space: HypervectorSpace = HypervectorSpace()
) -> LanguageProfiles:
    """Fit one profile per ``lang`` from the trigrams of its texts. Rows with no language or no letters are ignored.

    Counts are grouped by (language, trigram) and reduced to partial profiles within each partition, so a dominant
    language does not become a hot key.
    """
    schema = "lang string, profile array<long>"
    build_batch = batch_builder(schema)

    def compute_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded_langs = batch["lang"].dictionary_encode()
            ngrams, counts = batch["ngram"].to_numpy(), batch["count"].to_numpy()
            lang_masks = [
                encoded_langs.indices.to_numpy() == i
                for i in range(len(encoded_langs.dictionary))
            ]
            profiles = space.profiles(
                [(ngrams[mask], counts[mask]) for mask in lang_masks]
            )
            yield build_batch(
                {"lang": encoded_langs.dictionary, "profile": list(profiles)}
            )

    labelled_df = docs.select("lang", "text").dropna()
    with scratch_tables(docs.sparkSession) as materialize:
        counts_df = map_texts(
            labelled_df, _count_by_language, "lang string, ngram long, count long"
        )
        totals_df = materialize(
            counts_df.groupBy("lang", "ngram").agg(F.sum("count").alias("count"))
        )
        lang_rows = collect_bounded(
            totals_df.select("lang").distinct(), MAX_LANGUAGES, "languages"
        )
        languages = sorted(row.lang for row in lang_rows)
        exploded_df = totals_df.mapInArrow(compute_partial_profiles, schema).select(
            "lang", posexplode("profile").alias("dimension", "value")
        )
        sums = (
            exploded_df.groupBy("lang", "dimension")
            .agg(F.sum("value").alias("value"))
            .toArrow()
        )
    sorted_values = sums.sort_by([("lang", "ascending"), ("dimension", "ascending")])[
        "value"
    ].to_numpy()
    return LanguageProfiles(
        space,
        tuple(languages),
        _l2_normalize(sorted_values.reshape(len(languages), space.dimensions)),
    )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` (0 to 1) to each row, computed from the full ``text`` column only.

    Ties resolve to the first language in code-point order. Null texts and texts without letters get 'und' with score 0,
    as do all texts if the model has no languages. Duplicate rows get the same prediction, empty input yields empty
    output, and existing columns with the same names are overwritten.
    """
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    predict_udf = text_udf(
        lambda texts: broadcast_profiles.value.predict(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(docs, predict_udf("text"))
