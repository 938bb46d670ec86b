"""Tests for the corpus pipeline stages, using injected synthetic documents."""

import functools
import shutil
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.helpers import assert_same_rows
from tests.llm.texts import CONFLICTING_COLUMNS, EDGE_CASE_TEXTS, documents, words
from thinfile.llm import queries
from thinfile.sources.store import Store

EXTRA_COLUMNS = (*CONFLICTING_COLUMNS, "score", "predicted", "removed_lines", "kept")


def test_each_stage_drops_expected_injected_documents(spark, medium, tmp_path):
    rng = Random(6)
    for name in ("labels", "benchmark"):
        shutil.copyfile(f"{medium}/{name}.parquet", tmp_path / f"{name}.parquet")
    benchmark_text = pq.read_table(tmp_path / "benchmark.parquet")["text"][0].as_py()
    text_a, text_b, text_c = (
        " ".join(str(rng.randrange(10**9)) for _ in range(200)) for _ in range(3)
    )
    injected = {
        5_000: text_a,
        5_001: "what a worthless idiot",
        5_002: text_a,
        5_003: f"{text_a} 1\n{text_b}",
        5_004: text_a.replace(" ", "\n", 100),
        5_005: f"{text_c} {benchmark_text}",
        **dict(enumerate([*EDGE_CASE_TEXTS[:4], EDGE_CASE_TEXTS[-1]], 6_000)),
        None: "77 88 99",
    }
    rows = [
        {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
        for doc_id, text in injected.items()
    ]
    rows = pq.read_table(f"{medium}/documents.parquet").to_pylist() + rows
    rows = [{**row, **dict.fromkeys(EXTRA_COLUMNS, "extra")} for row in rows]
    pq.write_table(pa.Table.from_pylist(rows), tmp_path / "documents.parquet")

    blocks = corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "out")).collect()

    remaining_ids, dropped_ids = set(injected), {}
    for name, _ in corpus_pipeline.STAGES[:-1]:
        docs = Store(spark, tmp_path / "out").read(name)
        assert docs.dtypes == Store(spark, tmp_path).read("documents").dtypes
        rows_by_id = {row.doc_id: row for row in docs.collect()}
        assert all(row.n_chars == len(row.text or "") for row in rows_by_id.values())
        assert {
            row[column] for row in rows_by_id.values() for column in EXTRA_COLUMNS
        } == {"extra"}
        dropped_ids[name], remaining_ids = remaining_ids - set(
            rows_by_id
        ), remaining_ids & set(rows_by_id)
    assert dropped_ids == {
        "toxicity": {5_001},
        "line_dedup": {5_002},
        "near_dedup": {5_004},
        "decontamination": {5_005},
    }
    assert rows_by_id[5_003].text == text_b and len(rows_by_id) > 700
    assert (
        {5_000}
        < {doc_id for block in blocks for doc_id in block.doc_ids}
        <= set(rows_by_id)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_empty_input_and_duplicate_edge_case_rows(
    spark, medium, monkeypatch, name, stage
):
    monkeypatch.setattr(
        queries, "toxicity_model", functools.cache(queries.toxicity_model)
    )
    assert stage(spark, documents(spark, [], "source"), medium).collect() == []

    long_text = "\n".join(
        " ".join(map(str, range(start, start + 20))) for start in range(0, 60_000, 20)
    )
    rows = [
        (doc_id or None, text, None)
        for doc_id, text in enumerate([*EDGE_CASE_TEXTS, long_text])
    ] * 2
    docs = documents(spark, rows, "source")
    results = stage(spark, docs, medium).collect()
    if name == "mixing":
        assert sum(block.n_words for block in results) == sum(
            len(words(text)) for _, text, _ in rows
        )
    else:
        assert_same_rows(results, docs.collect())
