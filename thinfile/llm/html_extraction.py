"""Main-text extraction from web pages with a recurrent block labeller.

Based on Leonhardt, Anand and Khosla, "Boilerplate Removal using a Neural Sequence Labeling Model" (2020). A
bidirectional LSTM takes the tag path and hashed words of every leaf block in a page and classifies each block as
article content or boilerplate, using the rest of the page as context.
"""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from thinfile.llm import lstm
from thinfile.llm.arrays import Ragged, decode_strings
from thinfile.llm.frames import (
    ColumnBatch,
    bounded_sample,
    require_positive,
    text_udf,
    with_struct_fields,
)
from thinfile.llm.html_blocks import (
    NUM_FEATURES,
    featurize_blocks,
    join_block_text,
    parse_blocks,
)
from thinfile.llm.html_labels import generate_labelled_page, label_by_markup


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters and input limits. Training reads at most ``max_pages`` pages of up to ``max_page_bytes`` each."""

    max_pages: int = 300
    max_page_bytes: int = 200_000
    layouts: int = 2_500
    steps: int = 450
    batch_pages: int = 32
    rate: float = 0.02
    embedding: int = 48
    hidden: int = 24
    seed: int = 42

    def __post_init__(self) -> None:
        require_positive(
            **{name: value for name, value in vars(self).items() if name != "seed"}
        )


def fit_labeller(htmls: Sequence[str], config: TrainingConfig) -> lstm.Weights:
    """Fit the model on the pages that can be labelled from markup, plus synthetic pages built from the input words."""
    rng = Random(config.seed)
    pages = [parse_blocks(html) for html in htmls]
    words = (word for page in pages for block in page for word in block.text.split())
    filler_words = list(filter(str.isalpha, words)) or ["text"]
    labelled_pages = [*filter(None, map(label_by_markup, pages))]
    labelled_pages += [
        generate_labelled_page(filler_words, rng) for _ in range(config.layouts)
    ]
    features = featurize_blocks([blocks for blocks, _ in labelled_pages])
    examples = [
        (rows, np.float32(labels))
        for rows, (_, labels) in zip(features, labelled_pages)
        if labels
    ]

    def sample_batches() -> Iterator[tuple[Ragged, np.ndarray]]:
        while examples:
            rows, labels = zip(*rng.choices(examples, k=config.batch_pages))
            yield Ragged.of_sizes(
                np.concatenate(rows), list(map(len, rows))
            ), np.concatenate(labels)

    weights = lstm.initial_weights(
        NUM_FEATURES,
        config.embedding,
        config.hidden,
        np.random.default_rng(config.seed),
    )
    return lstm.train(
        weights,
        sample_batches(),
        np.linspace(config.rate, 0, config.steps, endpoint=False).tolist(),
    )


def train_labeller(
    pages_df: DataFrame, config: TrainingConfig = TrainingConfig()
) -> lstm.Weights:
    """Fit the model on a bounded sample of the ``html`` column. Empty input trains on synthetic pages only."""
    eligible_df = pages_df.select("html").where(
        octet_length("html") <= config.max_page_bytes
    )
    return fit_labeller(
        [row.html for row in bounded_sample(eligible_df, config.max_pages).collect()],
        config,
    )


def main_texts(weights: lstm.Weights, htmls: pa.Array) -> ColumnBatch:
    """Return the joined text of the blocks classified as article content in each page, and its length."""
    pages = [parse_blocks(html) for html in decode_strings(htmls)]
    features = featurize_blocks(pages)
    is_article = Ragged(lstm.logits(weights, features) > 0, features.offsets)
    texts = [
        join_block_text(itertools.compress(page, mask))
        for page, mask in zip(pages, is_article)
    ]
    return {"text": texts, "n_chars": list(map(len, texts))}


def extract_main_text(pages_df: DataFrame, weights: lstm.Weights) -> DataFrame:
    """Add ``text``, the article extracted from the full ``html``, and ``n_chars``, its length in code points.

    Character references are decoded, whitespace within a block collapses to one space, and blocks are joined with
    newlines in page order. Null pages and pages without an article yield an empty string. Malformed, deeply nested and
    very long markup is supported. Rows are processed independently with no shuffle, so other columns and duplicate rows
    do not affect the result. Empty input yields empty output, and existing columns with the same names are overwritten.
    """
    return with_struct_fields(
        pages_df,
        text_udf(partial(main_texts, weights), "text string, n_chars long")("html"),
    )
