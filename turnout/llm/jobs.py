"""Jobs that run the operators on full tables in a corpus folder, using production settings."""

import os
from collections.abc import Mapping
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from turnout.llm.corpus import in_fold, read
from turnout.llm.decontamination import find_contamination
from turnout.llm.exact_dedup import find_duplicates
from turnout.llm.importance import rank_by_importance
from turnout.llm.language_id import identify_languages, build_specimens
from turnout.llm.lm_scoring import score_documents
from turnout.llm.mixing import mix_sources
from turnout.llm.simhash import find_near_duplicates
from turnout.llm.sorted_projections import SearchConfig, find_near_vectors
from turnout.llm.style_tree import extract_main_text
from turnout.llm.texts import word_count
from turnout.llm.token_rollups import TokenRollup
from turnout.llm.tokenizers import bpe_token_count
from turnout.llm.tool_arguments import Schema
from turnout.llm.tool_calls import format_conversations
from turnout.llm.toxicity import learn_lexicon, score_toxicity
from turnout.llm.vectors import all_abs_below
from turnout.llm.whitening import fit_whitening, identity_error
from turnout.sources.scratch import materialize, new_scratch_path

# Mixing weights, assigned cyclically to the sources in name order.
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
BENCHMARK_WINDOW_WORDS = 10
BPE_VOCABULARY = "byte_bpe_50k"
MIN_COSINE = 0.9
DRAWN_PERCENT = 25
DRAWN_MIN_WORDS = 20
DRAW_SEED = 7
WHITENED_COMPONENTS = 8

# Before whitening, each vector element c is quantized to the integer floor(steps * c) + origin.
GRID_STEPS, GRID_ORIGIN = 1_024, 100_000


def exact_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's duplicate group, ignoring whitespace, and which document is kept."""
    return find_duplicates(read(spark, corpus, "documents")).drop("row_key")


def formatted_chats(
    spark: SparkSession, corpus: str, schemas: Mapping[str, Schema] | None = None
) -> DataFrame:
    """Format each conversation as canonical JSON, validating tool calls against their schemas."""
    return format_conversations(read(spark, corpus, "conversations"), schemas or {})


def source_mix(spark: SparkSession, corpus: str) -> DataFrame:
    """Return the words used from each document in a weighted source mix the size of the corpus."""
    docs = read(spark, corpus, "documents")
    return mix_sources(docs, SOURCE_WEIGHTS, max_epochs=MAX_EPOCHS).usage()


def languages(spark: SparkSession, corpus: str) -> DataFrame:
    """Identify the language of each document, training on 75% of the documents."""
    held_out = in_fold(2, n_folds=4).alias("held_out")
    docs = read(spark, corpus, "documents").select("doc_id", held_out, "text", "lang")
    specimens = build_specimens(docs.filter(~F.col("held_out")))
    return identify_languages(docs, specimens).drop("text", "lang")


def toxicity_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Score the toxicity of each document using a lexicon trained on 80% of the labels."""
    held_out = in_fold(0, n_folds=5)
    docs = read(spark, corpus, "documents")
    labels = read(spark, corpus, "labels")
    scored = score_toxicity(docs, learn_lexicon(docs, labels.filter(~held_out)))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicates(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the first document id in its cluster."""
    groups = find_near_duplicates(
        read(spark, corpus, "documents"), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", fingerprint_hex.alias("fingerprint"), "component_id")


def build_token_counters(
    spark: SparkSession, folder: str | None = None
) -> dict[str, Column]:
    """Return word and BPE token count columns by version. ``folder`` defaults to $TOKENIZER_DIR."""
    ranks_file = Path(
        folder or os.environ["TOKENIZER_DIR"], f"{BPE_VOCABULARY}.tiktoken"
    )
    return {"words": word_count(), BPE_VOCABULARY: bpe_token_count(spark, ranks_file)}


def token_totals(
    spark: SparkSession,
    corpus: str,
    target: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Commit the corpus once; return document and token counts by source, language and tokenizer.

    The corpus is a single batch, identified by its folder. Its documents are upserted by id.

    Args:
        target: Path where the totals are persisted between runs. Defaults to a new scratch folder.
    """
    changes = read(spark, corpus, "documents").withColumn("change", F.lit("insert"))
    rollup = TokenRollup(spark, target or new_scratch_path(spark, "token-totals"))
    rollup.commit(corpus, changes, build_token_counters(spark, tokenizer_folder))
    return rollup.totals()


def benchmark_overlap(spark: SparkSession, corpus: str) -> DataFrame:
    """Report benchmark contamination per document: overlapping words and matched items."""
    docs = read(spark, corpus, "documents")
    benchmark = read(spark, corpus, "benchmark")
    return find_contamination(docs, benchmark, BENCHMARK_WINDOW_WORDS).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def likelihood_scores(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's log10 probability under a model trained on 90% of the documents."""
    return score_documents(
        read(spark, corpus, "documents"), held_out=in_fold(0, n_folds=10)
    )


def page_texts(spark: SparkSession, corpus: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(
        read(spark, corpus, "pages").select("page_id", "url", "html")
    )


def near_vectors(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each embedding's near-neighbor count and the first vector id in its cluster."""
    return find_near_vectors(
        read(spark, corpus, "embeddings"), SearchConfig(MIN_COSINE)
    )


def importance_draw(spark: SparkSession, corpus: str) -> DataFrame:
    """Return each document's importance weight against the benchmark, and its rank if sampled."""
    docs = read(spark, corpus, "documents")
    target = read(spark, corpus, "benchmark")
    ranked = rank_by_importance(docs, target, DRAWN_PERCENT, DRAWN_MIN_WORDS, DRAW_SEED)
    return ranked.drop("row_key")


def whitened_components(spark: SparkSession, corpus: str) -> DataFrame:
    """Project each valid embedding onto the top whitened components, with fit diagnostics.

    Vectors are quantized first, and any with an element too large to quantize are dropped. This
    makes ``deviation``, a vector's squared distance from the mean times ``n`` squared, an exact
    integer, or null if it overflows a long. ``identity_error`` is computed on the whitened output.
    """
    quantized = F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * GRID_STEPS) + GRID_ORIGIN
    )
    valid = read(spark, corpus, "embeddings").filter(
        all_abs_below("embedding", 2.0**62 / GRID_STEPS)
    )
    vectors = materialize(
        valid.select("vec_id", quantized.alias("embedding")), "grid-vectors"
    )
    model = fit_whitening(vectors, WHITENED_COMPONENTS)
    whitened = model.apply(vectors.filter(F.size("embedding") == len(model.mean)))

    elements = whitened.select(F.posexplode("embedding"))
    sums = [
        total
        for _, total in sorted(elements.groupBy("pos").agg(F.try_sum("col")).collect())
    ]
    with_deviation = whitened.withColumn(
        "deviation", _sum_squared_deviations(model.n_rows, sums)
    )
    return with_deviation.select(
        "vec_id", "deviation", F.posexplode("whitened")
    ).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(model.n_rows).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.get(F.lit(model.explained), "pos").alias("explained"),
        F.lit(identity_error(whitened)).alias("identity_error"),
    )


def _sum_squared_deviations(n_rows: int, sums: list[int | None]) -> Column:
    deviations = F.zip_with(
        "embedding",
        F.lit(sums).cast("array<long>"),
        lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(n_rows)), total),
    )
    zero = F.lit(0).cast("long")
    return F.aggregate(
        deviations, zero, lambda acc, x: F.try_add(acc, F.try_multiply(x, x))
    )
