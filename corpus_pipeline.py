"""From raw documents to a shuffled training mix.

Each stage takes a SparkSession, the previous stage's output and the corpus directory. All stages
except the last preserve the input schema, including extra columns. Texts are never truncated,
null texts are treated as empty, and null IDs sort last. The second stage reduces duplicate rows
to one. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from turnout.llm import jobs
from turnout.llm.corpus import read
from turnout.llm.decontamination import drop_contaminated
from turnout.llm.exact_dedup import drop_duplicates
from turnout.llm.mixing import mix_sources
from turnout.llm.simhash import drop_near_duplicates
from turnout.llm.toxicity import drop_toxic, learn_lexicon
from turnout.session import session_builder
from turnout.sources.scratch import materialize, release


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a lexicon learned from the corpus labels. Empty texts are kept."""
    lexicon = learn_lexicon(
        read(spark, sf_dir, "documents"), read(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, lexicon)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace. Keep the longest, breaking ties by smallest ID."""
    return drop_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID in each connected component of SimHash near-duplicates."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a passage with the corpus benchmark. Empty texts are kept."""
    return drop_contaminated(
        docs, read(spark, sf_dir, "benchmark"), jobs.BENCHMARK_WINDOW_WORDS
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its weight; set ``shard``, ``position``, ``epoch``."""
    return mix_sources(docs, jobs.SOURCE_WEIGHTS, max_epochs=jobs.MAX_EPOCHS).rows()


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("decontamination", remove_contaminated),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus documents, materializing each stage's output as Parquet."""
    docs = read(spark, sf_dir, "documents")
    previous_outputs = []
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(*previous_outputs)
        previous_outputs = [docs]
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new Parquet folder for the mix")
    args = parser.parse_args()
    mixed = run(session_builder("corpus pipeline").getOrCreate(), args.corpus)
    mixed.sortWithinPartitions("shard", "position").write.partitionBy("shard").parquet(
        args.output
    )
