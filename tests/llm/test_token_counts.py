"""Tests comparing token counts with the result of tokenizing each full text directly."""

from random import Random

import pyarrow.parquet as pq
import pytest
from tokenizers import normalizers

from tests.helpers import assert_same_rows
from tests.llm.texts import EDGE_CASE_TEXTS, documents
from thinfile.errors import InvalidInputError, MissingInputError
from thinfile.llm import queries
from thinfile.llm.token_counts import count_tokens, load_tokenizer

TEXT_FRAGMENTS = [
    *"  \n\t\r\x0b\x1c\x85\xa0\u2003\u3000\u0301\u200b'.<|12Σİß日🙂",
    "the",
    "'s",
    "n't",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|ENDOFTEXT|>"]


def whole(tokenizer, rows):
    texts = [(doc_id, text or "") for doc_id, text in rows]
    return [
        (
            doc_id,
            len(text.encode()),
            len(tokenizer.encode(text, add_special_tokens=False)),
        )
        for doc_id, text in texts
    ]


@pytest.mark.parametrize(
    ("name", "broadcast"), [("word_bpe_49k.json", 40), ("byte_bpe_50k.json", 0)]
)
def test_edge_case_counts_match_tokenizer(spark, name, broadcast):
    rng, tokenizer = Random(5), load_tokenizer(name)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 40)))
            for _ in range(2_000)
        ),
    ]
    rows = [
        *enumerate(texts),
        (1, "a repeated id"),
        (1, "a repeated id"),
        (None, "no id"),
    ]
    expected = whole(tokenizer, rows)
    tokenizer.enable_truncation(3)
    assert_same_rows(
        count_tokens(documents(spark, rows), tokenizer, broadcast).collect(), expected
    )


def test_sample_document_counts_match_tokenizer(spark, small):
    table = pq.read_table(f"{small}/documents.parquet").to_pydict()
    expected = whole(
        load_tokenizer("word_bpe_49k.json"), zip(table["doc_id"], table["text"])
    )
    assert_same_rows(
        queries.document_token_counts(spark, small).collect(),
        [(*row, row[2] > 2048) for row in expected],
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_empty_input_and_null_or_empty_texts(spark, rows):
    results = count_tokens(
        documents(spark, rows), load_tokenizer("word_bpe_49k.json")
    ).collect()
    assert_same_rows(results, [(doc_id, 0, 0) for doc_id, _ in rows])


def test_rejects_missing_or_unsupported_tokenizers(spark, tmp_path):
    with pytest.raises(MissingInputError):
        load_tokenizer("absent.json", str(tmp_path))
    tokenizer = load_tokenizer("byte_bpe_50k.json")
    tokenizer.normalizer = normalizers.Prepend("start")
    with pytest.raises(InvalidInputError):
        count_tokens(documents(spark, []), tokenizer)
