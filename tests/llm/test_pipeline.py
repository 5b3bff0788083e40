"""Test the pipeline end to end on a synthetic corpus with one test case for each stage."""

import random

import pytest

import corpus_pipeline
from tests.builders import create_df
from tests.llm.corpora import create_documents_df, random_text
from turnout.sources.scratch import materialize


def write_corpus(spark, directory, rows, labels, benchmark_items):
    tables = {
        "documents": create_documents_df(spark, rows, "lang string", "source string"),
        "labels": create_df(spark, "doc_id long, toxic int", labels),
        "benchmark": create_df(spark, "item_id long, text string", benchmark_items),
    }
    for name, df in tables.items():
        df.write.parquet(f"{directory}/{name}.parquet")
    return str(directory)


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(1)
    question = random_text(rng, 20)
    long_text = random_text(rng, 100_000)
    texts = {n: random_text(rng, 50) for n in range(30)} | {30: long_text, 31: None}
    texts |= {n: f"{random_text(rng, 50)} zorg zorg zorg" for n in range(100, 110)}
    texts |= {200: texts[1].replace(" ", ""), 201: "", 300: f"{long_text} end"}
    texts |= {
        400: f"{random_text(rng, 50)} {question.upper()}",
        None: random_text(rng, 50),
    }
    rows = [
        (n, text, None, ["web", "books", None][(n or 0) % 3])
        for n, text in texts.items()
    ]
    labels = [(n, int(n >= 100)) for n in (*range(30), *range(100, 109))] + [
        (None, 1),
        (2, None),
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows + rows[:2], labels, [(1, question)])

    docs, remaining_ids = spark.read.parquet(f"{corpus_dir}/documents.parquet"), set(
        texts
    )
    input_dtypes = docs.dtypes
    removed_by_stage = [set(range(100, 110)), {200, 201}, {300}, {400}]
    for (_, stage), removed_ids in zip(
        corpus_pipeline.STAGES[:-1], removed_by_stage, strict=True
    ):
        docs, remaining_ids = (
            materialize(stage(spark, docs, corpus_dir), "stage"),
            remaining_ids - removed_ids,
        )
        assert docs.dtypes == input_dtypes
        assert {row.doc_id for row in docs.select("doc_id").collect()} == remaining_ids
    assert docs.count() == len(remaining_ids)

    placement_cols = ["doc_id", "epoch", "shard", "position"]
    stepwise_rows = (
        corpus_pipeline.mix(spark, docs, corpus_dir).select(placement_cols).collect()
    )
    assert max(row.epoch for row in stepwise_rows) == 2
    assert set(
        corpus_pipeline.run(spark, corpus_dir).select(placement_cols).collect()
    ) == set(stepwise_rows)


@pytest.mark.parametrize("rows", [[], [(None, None, None, None)]])
def test_corpus_without_words_produces_empty_mix(spark, tmp_path, rows):
    assert corpus_pipeline.run(
        spark, write_corpus(spark, tmp_path, rows, [], [])
    ).isEmpty()
