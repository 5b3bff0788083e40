"""Test the corpus jobs on sample data, against reference SQL or by held-out accuracy."""

import html
import json
import os
import re
import zlib
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from tests.compare import assert_same_rows
from tests.llm.corpora import write_edge_case_corpus
from turnout.definitions import get_sql_definition
from turnout.llm import jobs
from turnout.llm.corpus import read
from turnout.llm.simhash import simhash


def reference_fold(doc_id, n_folds):
    return zlib.crc32(str(doc_id).encode()) % n_folds


@pytest.mark.parametrize("job", [jobs.exact_duplicates, jobs.benchmark_overlap])
def test_job_matches_reference_sql(spark, sample_source, job):
    result_df = job(spark, sample_source)
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_source}/{table}.parquet").create_view(
                table
            )
        expected = connection.sql(get_sql_definition(job))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_each_source_is_within_half_a_document_of_its_target(spark, sample_source):
    usage = jobs.source_mix(spark, sample_source).toPandas()
    sources = usage.groupby("source").agg(
        {"target": "first", "taken": "sum", "size": "max"}
    )
    assert sources.target.sum() == pytest.approx(usage["size"].sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
    assert (usage.taken <= 3 * usage["size"]).all()


def test_language_id_held_out_accuracy(spark, sample_source):
    docs = read(spark, sample_source, "documents").select("doc_id", "lang")
    rows = jobs.languages(spark, sample_source).join(docs, "doc_id").collect()
    assert all(row.held_out == (reference_fold(row.doc_id, 4) == 2) for row in rows)
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert sum(is_correct) >= 0.98 * len(is_correct) > 0


def test_toxicity_held_out_accuracy(spark, sample_source):
    labels = read(spark, sample_source, "labels")
    rows = jobs.toxicity_scores(spark, sample_source).join(labels, "doc_id").collect()
    assert all(row.held_out == (reference_fold(row.doc_id, 5) == 0) for row in rows)
    is_correct = [row.predicted == row.toxic for row in rows if row.held_out]
    assert sum(is_correct) >= 0.96 * len(is_correct) > 0


def test_fingerprints_are_formatted_as_16_hex_digits(spark, sample_source):
    docs = read(spark, sample_source, "documents")
    for row in (
        jobs.near_duplicates(spark, sample_source).join(docs, "doc_id").collect()
    ):
        assert row.fingerprint == f"{simhash(row.text.encode()) % 2**64:016x}"
        assert row.component_id <= row.doc_id


def test_model_beats_unigram_baseline_on_held_out_documents(spark, sample_source):
    held_out_df = jobs.likelihood_scores(spark, sample_source).where("held_out")
    baseline_score, model_score = held_out_df.agg(
        F.sum("base_score"), F.sum("score")
    ).first()
    assert 0.96 * baseline_score < model_score < 0


def test_page_texts_match_article_content(spark, sample_source):
    def extract_article_text(page_html):
        markup = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", markup)
        )
        return "\n".join(filter(None, blocks))

    pages = read(spark, sample_source, "pages").collect()
    texts = jobs.page_texts(spark, sample_source).select("page_id", "text").collect()
    assert dict(texts) == {
        page.page_id: extract_article_text(page.html) for page in pages
    }


def test_chats_round_trip(spark, sample_source):
    turns = defaultdict(list)
    for row in read(spark, sample_source, "conversations").orderBy("turn").collect():
        turns[row.conv_id].append({"role": row.role, "content": row.text})
    records = jobs.formatted_chats(spark, sample_source).collect()
    assert {
        record.conv_id: json.loads(record.json)["messages"] for record in records
    } == turns


def test_token_totals_match_reference_tokenizer_and_are_idempotent(
    spark, sample_source, tmp_path
):
    bpe = Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/{jobs.BPE_VOCABULARY}.json"
    )
    texts = [row.text for row in read(spark, sample_source, "documents").collect()]
    expected = {
        "words": sum(len(text.encode().split()) for text in texts),
        jobs.BPE_VOCABULARY: sum(
            len(bpe.encode(text, add_special_tokens=False)) for text in texts
        ),
    }
    for _ in range(2):
        totals_df = jobs.token_totals(spark, sample_source, target=str(tmp_path))
        assert (
            dict(totals_df.groupBy("tokenizer").sum("n_tokens").collect()) == expected
        )


@pytest.mark.parametrize("empty", [True, False])
def test_all_jobs_handle_empty_tables_and_nulls_in_any_column(spark, tmp_path, empty):
    corpus_dir = write_edge_case_corpus(spark, tmp_path, empty)
    per_document_jobs = (
        jobs.likelihood_scores,
        jobs.source_mix,
        jobs.exact_duplicates,
        jobs.languages,
        jobs.toxicity_scores,
        jobs.near_duplicates,
        jobs.benchmark_overlap,
        jobs.importance_draw,
    )
    expected = {
        corpus_pipeline.run: None,
        **dict.fromkeys(per_document_jobs, 64),
        **dict.fromkeys((jobs.near_vectors, jobs.page_texts), 16),
        jobs.token_totals: 8,
        jobs.formatted_chats: 2,
        jobs.whitened_components: 0,
    }

    def count_output_rows(job):
        return len(job(spark.newSession(), corpus_dir).collect())

    with ThreadPoolExecutor(max_workers=6) as pool:
        counts = dict(zip(expected, pool.map(count_output_rows, expected)))
    assert bool(counts.pop(corpus_pipeline.run)) != empty
    assert counts == {job: 0 if empty else expected[job] for job in counts}
