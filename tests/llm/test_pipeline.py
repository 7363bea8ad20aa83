"""Tests for the corpus pipeline on a synthetic corpus. The insults are made-up test data."""

import random

import pytest

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    preserves_colliding_columns,
    make_random_words,
    with_colliding_columns,
)
from tests.support.tables import create_dataframe, collect_dicts

BANNER = "Subscribe to our newsletter"
TOXIC_DOC_IDS = range(0, 200, 10)
NEAR_COPY = 300
EXACT_COPY = 301
NULL_TEXT = 302
LONG = 303


def make_synthetic_corpus():
    rng = random.Random(1)
    vocabulary = make_random_words(rng, 400)
    texts = {}
    for doc_id in range(200):
        words = rng.choices(vocabulary, k=80) + ["nitwit", "blockhead"] * (
            doc_id in TOXIC_DOC_IDS
        )
        texts[doc_id] = f"{BANNER}\n{' '.join(rng.sample(words, len(words)))}"
    texts |= {NEAR_COPY: f"{texts[2]} more", EXACT_COPY: texts[3], NULL_TEXT: None}
    texts[LONG] = " ".join(rng.choices(vocabulary, k=20_000))
    sources = {
        doc_id: ("rare", None)[doc_id % 2] if doc_id < 20 else "web" for doc_id in texts
    }
    rows = [
        (doc_id, text, None, sources[doc_id], text and len(text))
        for doc_id, text in texts.items()
    ]
    return [*rows, rows[5], (None, "no id", "en", "web", 5)]


@pytest.mark.side_by_side
@pytest.mark.parametrize("rows", [make_synthetic_corpus(), []], ids=["planted", "none"])
def test_each_stage_transforms_previous_stage_output(spark, tmp_path, rows):
    data_dir = tmp_path / str(len(rows))
    labels = [(doc_id, int(doc_id in TOXIC_DOC_IDS)) for doc_id in range(200)]
    create_dataframe(spark, "doc_id bigint, toxic int", labels).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    docs = with_colliding_columns(
        create_dataframe(spark, DOCUMENT_SCHEMA, rows),
        "whole",
        "n_dropped",
        "size",
        "toxicity",
    )
    input_dtypes, results = docs.dtypes, []
    for stage_name, run_stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        run_stage(spark, docs, str(data_dir)).write.parquet(f"{data_dir}/{stage_name}")
        docs = spark.read.parquet(f"{data_dir}/{stage_name}")
        results.append(collect_dicts(docs))
    if not rows:
        assert results == [[]] * len(results)
        return

    ids_by_stage = [{row["doc_id"] for row in result} for result in results]
    assert {row[0] for row in rows} - ids_by_stage[0] == set(TOXIC_DOC_IDS)
    assert [row["doc_id"] for row in results[1] if BANNER in (row["text"] or "")] == [1]
    assert all(
        row["n_chars"] == len(row["text"])
        for row in results[1]
        if row["text"] is not None
    )
    assert [row["text"] for row in results[1] if row["doc_id"] == EXACT_COPY] == [""]
    assert ids_by_stage[1] - ids_by_stage[2] == {NEAR_COPY, None} and len(
        results[2]
    ) == len(ids_by_stage[2])
    rare_source_counts = [
        sum(row["source"] == "rare" for row in result) for result in results
    ]
    assert rare_source_counts[3] == 3 * rare_source_counts[
        2
    ] and preserves_colliding_columns(results[3])
    assert len(results[4]) == len(results[3])
    assert all(
        row["round_trips"] and row["n_tokens"] == len(row["token_ids"])
        for row in results[4]
    )


def test_run_chains_stages_over_documents(spark, tmp_path, monkeypatch):
    spark.range(10).write.parquet(f"{tmp_path}/documents.parquet")
    stages = [
        (predicate, lambda _, docs, __, predicate=predicate: docs.where(predicate))
        for predicate in ("id>6", "id<8")
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    assert collect_dicts(corpus_pipeline.run(spark, str(tmp_path))) == [{"id": 7}]
