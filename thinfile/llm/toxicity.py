"""Toxicity scoring with a subsequence string-kernel SVM trained on labelled sentences.

The SVM scores a sliding window over each sentence, including spaces, and the sentence takes its highest window score.
With document-level labels, every sentence of a clean document is clean, but only some sentences of a toxic one are
toxic. Training therefore uses multiple-instance learning (Andrews et al., 2002) and alternates two steps: Spark scores
the sentences and selects those that explain their document's toxic label, then the SVM is refitted on them and on the
hard negatives. The initial scores come from character n-grams that are typical of toxic documents.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exp,
    explode,
    first,
    greatest,
    lit,
    percentile,
    regexp_extract_all,
    row_number,
    xxhash64,
)

from thinfile.llm.arrays import (
    SPACE,
    Ragged,
    run_start_mask,
    normalize_texts,
    from_code_points,
    decode_strings,
)
from thinfile.llm.frames import (
    ColumnBatch,
    bounded_sample,
    require_positive,
    scratch_tables,
    text_udf,
    unique_column_name,
)
from thinfile.llm.rarity import aggregate_counters
from thinfile.llm.string_kernel import (
    CenterNgramScorer,
    SubsequenceKernel,
    WindowScorer,
    fit_svm,
)
from thinfile.operators.joins import broadcast_or_salted_join
from thinfile.session import checkpoint

THRESHOLD = 0.3

# Slope of the sigmoid that maps margins to scores.
_SIGMOID_STEEPNESS = 3.0

# A training sentence ends at terminal punctuation, at a newline, or after 32 words.
_SENTENCE_PATTERN = r"(?:\S{1,100}+(?<![.!?])[ \t]){0,31}\S{1,100}+"

# Initial scorer: the n-gram lengths, the cap on one document's contribution, and the smoothing prior for rare n-grams.
_RUN_LENGTHS, _RUN_SLOT_BITS = (4, 6, 8), 22
_MAX_SEED_SENTENCES_PER_DOCUMENT = 4
_PRIOR_COUNT = 20
_NEAR_MEDIAN, _NEAR_OWN_WORST = 0.35, 0.55

# Later passes: the minimum margin of a toxic sentence, and the clean-document quantile that any sentence other than
# its document's top one must also exceed.
_LIKELY_MARGIN, _CLEAN_SHARE = 0.4, 0.9

# Private-use code points never appear in normalised text, so they act as wildcards in training windows.
_NOISE_CODE_POINTS = range(0xF0000, 0xFFFFE)
_PADDING = "\0"

# Total weight of the augmented windows, as a multiple of the total weight of the original toxic windows.
_AUGMENTATION_WEIGHT = 2

_WINDOW_BATCH_SIZE = 1 << 13


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Training reads at most ``max_documents`` per label, and each pass collects at most ``max_sentences`` per label
    from them. ``disguises`` is the total number of perturbed toxic windows added as data augmentation.
    """

    max_documents: int = 4_000
    max_sentences: int = 3_000
    disguises: int = 3_000
    landmarks: int = 1_024
    passes: int = 3
    cost: float = 4.0
    kernel: SubsequenceKernel = SubsequenceKernel()

    def __post_init__(self) -> None:
        require_positive(
            **{name: value for name, value in vars(self).items() if name != "kernel"}
        )


def readable(texts: Sequence[str], window: int) -> Ragged:
    """Normalise each text to case-folded letters and digits, padded to fill at least one window.

    Spaced-out letters ("o u t") are joined, and runs of one character are truncated to two. Longer runs, or repeated
    padding, would put the same subsequence into a window many times and amplify whatever weight its hash slot has.
    """
    normalized = normalize_texts(texts, "LMN")
    pad_width = window // 2
    chars = np.insert(
        normalized.values,
        np.repeat([normalized.offsets[:-1], normalized.offsets[1:]], pad_width),
        ord(_PADDING),
    )
    is_space = chars == SPACE
    is_isolated = ~is_space & np.roll(is_space, 1) & np.roll(is_space, -1)
    padded = Ragged.of_sizes(chars, normalized.sizes + 2 * pad_width)
    joined = padded.where(~(np.roll(is_isolated, 1) & np.roll(is_isolated, -1)))
    is_repeat = ~run_start_mask(joined.values) & (joined.values > SPACE)
    return joined.where(~(is_repeat & np.roll(is_repeat, 1)))


def compute_text_margins(scorer: WindowScorer, texts: Sequence[str]) -> ColumnBatch:
    """Return each text's highest-scoring ``window``, its ``margin`` and the ``second`` highest margin.

    ``second`` only considers windows that do not overlap the top one, and is floored at 0. A text with no letters or
    digits has a margin of negative infinity.
    """
    window_size = scorer.kernel.window
    chars = readable(texts, window_size)
    margins = Ragged(np.empty(len(chars.values), np.float32), chars.offsets)
    for start in range(0, len(chars.values) - window_size + 1, _WINDOW_BATCH_SIZE):
        batch_margins = scorer.margins(
            chars.values[start : start + _WINDOW_BATCH_SIZE + window_size - 1]
        )
        margins.values[start : start + len(batch_margins)] = batch_margins
    margins.values[chars.offsets[1:, None] - np.arange(1, window_size)] = -np.inf
    max_margins = margins.reduce(np.maximum)
    peaks = np.flatnonzero(margins.values == np.repeat(max_margins, chars.sizes))
    peaks = peaks[np.searchsorted(peaks, chars.offsets[:-1]), None]
    margins.values[peaks + np.arange(1 - window_size, window_size)] = 0
    return {
        "margin": np.where(chars.reduce(np.maximum) > SPACE, max_margins, -np.inf),
        "second": margins.reduce(np.maximum),
        "window": list(
            map(from_code_points, chars.values[peaks + np.arange(window_size)])
        ),
    }


def _text_margins_column(spark: SparkSession, scorer: WindowScorer) -> Column:
    broadcast_scorer = spark.sparkContext.broadcast(scorer)
    schema = "margin float, second float, window string"
    return text_udf(
        lambda texts: compute_text_margins(
            broadcast_scorer.value, decode_strings(texts)
        ),
        schema,
    )("text")


def _count_char_ngrams(
    runs: SubsequenceKernel, docs: pa.RecordBatch, counters: np.ndarray
) -> None:
    """Add character n-gram counts to ``counters``: clean documents in the first half, toxic ones in the second."""
    for chars, label in zip(
        readable(decode_strings(docs["text"]), runs.window), docs["toxic"].to_pylist()
    ):
        slots, counts = np.unique(
            np.concatenate([slots for slots, _ in runs.slots(chars)]),
            return_counts=True,
        )
        counters.reshape(2, -1)[label, slots] += np.minimum(
            counts, _MAX_SEED_SENTENCES_PER_DOCUMENT
        ).astype(counters.dtype)


def _fit_ngram_scorer(sample: DataFrame, window: int) -> WindowScorer:
    """Fit the initial scorer, which weights each n-gram by how far its toxic rate exceeds the overall rate.

    Ordinary text therefore scores near 0 regardless of class balance. Weights of rare n-grams are shrunk towards 0.
    """
    lengths = tuple(min(length, window) for length in _RUN_LENGTHS)
    ngram_kernel = SubsequenceKernel(
        lengths, max_gaps=0, window=window, slot_bits=_RUN_SLOT_BITS
    )
    clean, toxic = aggregate_counters(
        sample,
        partial(_count_char_ngrams, ngram_kernel),
        ngram_kernel.slot_bits + 1,
        np.float32,
    ).reshape(2, -1)
    total = np.add(clean, toxic, out=clean)
    toxic -= toxic.sum() / max(total.sum(), 1) * total
    total += _PRIOR_COUNT
    return CenterNgramScorer(ngram_kernel, toxic / total)


def _replace_padding(window: str, rng: Random) -> str:
    """Replace padding with random noise characters, so that sentence boundaries are not learned as a toxicity signal."""
    return re.sub(_PADDING, lambda _: chr(rng.choice(_NOISE_CODE_POINTS)), window)


def _perturb_window(window: str, rng: Random) -> str:
    position = rng.randrange(2, len(window) - 1)
    inserted_char = rng.choice([" ", chr(rng.choice(_NOISE_CODE_POINTS))])
    extended = window[:position] + inserted_char + window[position:]
    return rng.choice([extended[1:], extended[:-1]])


def fit_window_scorer(
    toxic: Sequence[str], clean: Sequence[str], config: TrainingConfig
) -> WindowScorer:
    """Fit the SVM on the top-scoring windows of toxic and clean sentences, using the first of each as landmarks.

    Toxic windows are augmented by inserting a character, which makes the model robust to that kind of obfuscation.
    """
    rng = Random(0)
    toxic, clean = (
        [_replace_padding(window, rng) for window in windows]
        for windows in (toxic, clean)
    )
    augmented = [
        _perturb_window(rng.choice(toxic), rng)
        for _ in range(config.disguises)
        if toxic
    ]
    sizes = [len(toxic), len(augmented), len(clean)]
    augmented_weight = _AUGMENTATION_WEIGHT * len(toxic) / config.disguises
    signs = np.repeat([1, 1, -1], sizes)
    costs = np.repeat([1, augmented_weight, 1], sizes)
    landmarks = [
        *toxic[: config.landmarks // 4],
        *augmented[: config.landmarks // 2],
        *clean,
    ][: config.landmarks]
    return fit_svm(
        config.kernel,
        [*toxic, *augmented, *clean],
        signs,
        config.cost * costs,
        landmarks,
    )


def _label_sentences(
    scored_df: DataFrame, is_first_pass: bool, max_sentences: int
) -> tuple[list[str], list[str]]:
    """Return the top windows of the sentences now labelled toxic, and the hard negatives by descending margin.

    The first pass selects only the top few sentences of each toxic document, provided they come close to the maximum
    margin of both that document and the median toxic document. In later passes, every sentence but the top one must
    also outscore most clean documents, so that labelling errors do not reinforce themselves.
    """

    def max_margin_quantile(label: int, quantile: float) -> float:
        max_margins_df = (
            scored_df.where(col("toxic") == label)
            .groupBy("doc")
            .agg(F.max("margin").alias("margin"))
        )
        return max_margins_df.agg(percentile("margin", quantile)).first()[0] or 0.0

    scored_df, margin = scored_df.where(col("margin") > -np.inf), col("margin")
    rank_window = Window.partitionBy("doc", "toxic").orderBy(desc("margin"), "window")
    ranked_df = scored_df.withColumns(
        {
            "place": row_number().over(rank_window),
            "top": first(margin).over(rank_window),
        }
    )
    if is_first_pass:
        min_margin = greatest(
            _NEAR_OWN_WORST * col("top"),
            lit(max(_NEAR_MEDIAN * max_margin_quantile(1, 0.5), 0.0)),
        )
        candidates_df = ranked_df.where(
            (col("place") <= _MAX_SEED_SENTENCES_PER_DOCUMENT) & (margin > min_margin)
        )
    else:
        candidates_df = ranked_df.where(
            (margin > _LIKELY_MARGIN)
            & ((col("place") == 1) | (margin > max_margin_quantile(0, _CLEAN_SHARE)))
        )
    positives_df = bounded_sample(
        candidates_df.where("toxic = 1").select("doc", "window").distinct(),
        max_sentences,
    )
    clean_df = scored_df.where("toxic = 0")
    hard_negatives_df = (
        clean_df.select("margin", "window")
        .distinct()
        .orderBy(desc("margin"), "window")
        .limit(max_sentences)
    )
    return [row.window for row in positives_df.collect()], [
        row.window for row in hard_negatives_df.collect()
    ]


def _sample_per_label(df: DataFrame, config: TrainingConfig) -> DataFrame:
    clean_df, toxic_df = (
        bounded_sample(df.where(col("toxic") == label), config.max_documents)
        for label in (0, 1)
    )
    return clean_df.union(toxic_df)


def sample_labelled_documents(
    docs: DataFrame, labels_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Sample ``text`` and ``toxic`` rows for training. Labels are sampled before the join to avoid shuffling unused text."""
    sampled_labels_df = checkpoint(
        _sample_per_label(labels_df.select("doc_id", col("toxic").cast("int")), config)
    )
    return broadcast_or_salted_join(
        docs.select("doc_id", "text"), sampled_labels_df, "doc_id", "inner"
    )


def fit_toxicity_model(
    labelled_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> WindowScorer:
    """Fit the SVM on rows of ``text`` (a sentence or a whole document) and ``toxic`` (1 or 0).

    Rows with a null text or with a null or invalid label are ignored, and duplicate rows count once. With no toxic
    sentences to learn from, for example on empty input, the model predicts nothing as toxic.
    """
    spark = labelled_df.sparkSession
    with scratch_tables(spark) as materialize:
        labelled_df = materialize(
            labelled_df.select("text", col("toxic").cast("int")).dropna()
        )
        sample_df = materialize(
            _sample_per_label(labelled_df, config).repartition(
                spark.sparkContext.defaultParallelism
            )
        )
        sentence = explode(regexp_extract_all("text", lit(_SENTENCE_PATTERN), 0))
        sentences_df = materialize(
            sample_df.withColumn("doc", xxhash64("text")).withColumn("text", sentence)
        )
        scorer, negative_ranks = _fit_ngram_scorer(sample_df, config.kernel.window), {}
        for pass_idx in range(config.passes):
            scored_df = sentences_df.withColumn(
                "judged", _text_margins_column(spark, scorer)
            ).select("doc", "toxic", "judged.*")
            positives, hard_negatives = _label_sentences(
                materialize(scored_df), pass_idx == 0, config.max_sentences
            )
            negative_ranks |= {
                window: min(rank, negative_ranks.get(window, rank))
                for rank, window in enumerate(hard_negatives)
            }
            scorer = fit_window_scorer(
                positives, sorted(negative_ranks, key=negative_ranks.get), config
            )
    return scorer


def score_toxicity(
    docs: DataFrame, scorer: WindowScorer, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``predicted``, which is 1 if the score is at least ``threshold`` and 0 otherwise.

    The score depends only on the full, untruncated ``text``, so duplicate rows get the same score. It is 0.5 when the
    top two non-overlapping margins sum to 1: one clear insult is enough, while a borderline one needs a second match.
    Null text or text without words scores 0. Empty input returns no rows, and existing columns with these names are
    overwritten.
    """
    temp_col = unique_column_name(docs, "judged")
    score = 1 / (
        1
        + exp(
            _SIGMOID_STEEPNESS * (1 - col(temp_col)["margin"] - col(temp_col)["second"])
        )
    )
    scored_df = docs.withColumn(
        temp_col, _text_margins_column(docs.sparkSession, scorer)
    )
    return scored_df.withColumns(
        {"score": score, "predicted": (score >= threshold).cast("int")}
    ).drop(temp_col)
