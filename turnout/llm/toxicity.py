"""Score toxicity with a weighted lexicon, and learn the lexicon from labelled texts.

Scoring is a single pass with no shuffle. Training counts words and stems in Spark, selects terms
that cover the toxic texts, allowlists harmless words that share a stem, and fits the threshold.
"""

import heapq
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from turnout.llm.lexicon import (
    ENGLISH_INSULTS,
    Lexicon,
    LexiconMatcher,
    tokenize_normalized,
)
from turnout.llm.rows import sample_per_label
from turnout.llm.texts import (
    map_texts,
    chunk_texts,
    text_as_bytes,
    with_struct_fields,
    word_count,
)
from turnout.sources.scratch import materialize, release

_STEM_LENGTHS = range(3, 9)

# Minimum document frequency: in toxic texts for a term, and in clean texts for an exception.
_MIN_TEXTS = 2

# Minimum fraction of toxic texts that a term must help cover. Filters out spurious terms.
_MIN_SHARE = 0.005

# A weight is the log ratio of a term's toxic to clean frequency; this is a ratio of about 12.
_MIN_WEIGHT = 2.5

# A toxic text is fully covered once this many of its words are matched.
_SATURATION_MATCHES = 3


def score_toxicity(docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS) -> DataFrame:
    """Add ``score`` (0 to 1), ``predicted`` (1 if score >= 0.5) and the distinct matched ``terms``.

    The score depends only on the row's full, untruncated ``text``, so duplicate rows score the same
    and other columns may be null. Null and empty texts score 0. Existing columns with these three
    names are overwritten. Empty input gives empty output.
    """
    scored = with_struct_fields(docs, _toxicity_scores(lexicon), "score", "terms")
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def drop_toxic(docs: DataFrame, lexicon: Lexicon = ENGLISH_INSULTS) -> DataFrame:
    """Return the rows that score below 0.5, with their columns unchanged."""
    return docs.filter(_toxicity_scores(lexicon)["score"] < 0.5)


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    base: Lexicon = ENGLISH_INSULTS,
    sample_rows: int = 4_000,
) -> Lexicon:
    """Extend a lexicon from labelled documents, and fit its threshold.

    Rows with a null id, text or label are ignored. Conflicting labels resolve to toxic, and ids and
    texts are deduplicated. Returns ``base`` unless both classes have examples.

    Args:
        labels: ``doc_id`` and ``toxic``, 0 or 1.
        sample_rows: Maximum number of labels to sample per class. Every discriminative word and
            stem in the sampled texts is considered, so this also bounds the work on the driver.
    """
    sample = _sample_labelled_docs(docs, labels, sample_rows)
    n_words = F.sum(word_count() + 1).alias("n_words")
    sample_weight = (F.max("population") / F.count("*")).alias("stands_for")
    class_stats = {
        row.label: row
        for row in sample.groupBy("label").agg(n_words, sample_weight).collect()
    }
    if len(class_stats) < 2:
        release(sample)
        return base

    term_stats = materialize(
        _compute_term_stats(
            sample, class_stats[True].n_words / class_stats[False].n_words
        ),
        "terms",
    )
    weights = _select_covering_terms(sample, _select_candidate_terms(term_stats))
    exceptions = _find_allowlist_words(term_stats, weights)
    lexicon = Lexicon({**base.weights, **weights}, (*base.exceptions, *exceptions))
    threshold = _fit_threshold(sample, lexicon, class_stats) or base.threshold
    release(sample, term_stats)
    return replace(lexicon, threshold=threshold)


def _sample_labelled_docs(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` ids per class, then broadcast-join to avoid shuffling the corpus."""
    deduped_labels = labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    ids = sample_per_label(deduped_labels, "doc_id", F.col("toxic") != 0, limit)
    joined = docs.select("doc_id", "text").dropna().join(F.broadcast(ids), "doc_id")
    texts = joined.groupBy(*ids.columns).agg(F.min("text").alias("text")).drop("doc_id")
    n_partitions = docs.sparkSession.sparkContext.defaultParallelism
    sample = materialize(texts.distinct().repartition(n_partitions), "sample")
    release(ids)
    return sample


def _tokenize(text: bytes) -> list[str]:
    return tokenize_normalized(text.decode(errors="replace"))


def _toxicity_scores(lexicon: Lexicon) -> Column:
    matcher = LexiconMatcher(lexicon.weights, lexicon.exceptions)

    def score_words(words: list[str]) -> tuple[float, float, list[str]]:
        terms, n_words = matcher.terms(words), len(words)
        return (
            lexicon.score(terms, n_words),
            lexicon.density(terms, n_words),
            sorted(set(terms)),
        )

    return map_texts(
        lambda texts: [score_words(_tokenize(text)) for text in texts],
        "score double, density double, terms array<string>",
    )


def _compute_term_stats(sample: DataFrame, toxic_word_ratio: float) -> DataFrame:
    """Compute each word and stem's ``weight`` and ``toxic`` and ``clean`` document frequencies.

    ``uses`` counts distinct (word, text) pairs, so repetition within a text adds no weight.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in (
            batch[chunk] for batch in batches for chunk in chunk_texts(batch["text"])
        ):
            doc_freqs, term_freqs = defaultdict(Counter), defaultdict(Counter)
            for row in rows.to_pylist():
                words = set(_tokenize(row["text"]))
                terms = [
                    f"{word[:n]}*"
                    for n in _STEM_LENGTHS
                    for word in words
                    if len(word) >= n
                ]
                terms += words
                term_freqs[row["label"]].update(terms)
                doc_freqs[row["label"]].update(set(terms))
            for label, freqs in doc_freqs.items():
                columns = [[label] * len(freqs), list(freqs), list(freqs.values())]
                columns.append([term_freqs[label][term] for term in freqs])
                yield pa.record_batch(columns, ["label", "term", "texts", "uses"])

    def sum_for_label(name: str, label: bool) -> Column:
        return F.sum(F.when(F.col("label") == label, F.col(name)).otherwise(0))

    counts = sample.select("label", text_as_bytes().alias("text")).mapInArrow(
        count_terms, "label boolean, term string, texts long, uses long"
    )
    expected = (sum_for_label("uses", False) + 1) * toxic_word_ratio
    term_stats = counts.groupBy("term").agg(
        sum_for_label("texts", True).alias("toxic"),
        sum_for_label("texts", False).alias("clean"),
        F.log((sum_for_label("uses", True) + toxic_word_ratio) / expected).alias(
            "weight"
        ),
    )
    return term_stats.filter(F.greatest("toxic", "clean") >= _MIN_TEXTS)


def _select_candidate_terms(term_stats: DataFrame) -> dict[str, float]:
    candidates = term_stats.filter(
        (F.col("toxic") >= _MIN_TEXTS) & (F.col("weight") >= _MIN_WEIGHT)
    )
    return dict(sorted(candidates.select("term", "weight").collect()))


def _select_covering_terms(
    sample: DataFrame, candidates: dict[str, float]
) -> dict[str, float]:
    """Select candidate terms by greedy set cover over the toxic texts.

    Near-duplicates of a toxic text make all its rare words look toxic. Those words are skipped,
    because the text is already covered by the time they are considered.
    """
    matcher = LexiconMatcher(candidates)

    def find_first_matches(text: bytes) -> list[tuple[str, list[int]]]:
        positions = defaultdict(list)
        for position, term in matcher.matches(_tokenize(text)):
            positions[term].append(position)
        return [
            (term, indices[:_SATURATION_MATCHES]) for term, indices in positions.items()
        ]

    matches = map_texts(
        lambda texts: [find_first_matches(text) for text in texts],
        "array<struct<term: string, places: array<int>>>",
    )
    toxic_texts = sample.filter("label").select(matches).collect()
    min_support = max(_MIN_TEXTS, _MIN_SHARE * len(toxic_texts))
    postings = defaultdict(dict)
    for text_id, (text_matches,) in enumerate(toxic_texts):
        for term, positions in text_matches:
            postings[term][text_id] = set(positions)

    covered = defaultdict(set)

    def marginal_gain(term: str) -> float:
        new_matches = [
            min(
                len(positions - covered[text_id]),
                _SATURATION_MATCHES - len(covered[text_id]),
            )
            for text_id, positions in postings[term].items()
        ]
        new_matches = [n for n in new_matches if n > 0]
        return (
            sum(new_matches) * candidates[term] ** 2
            if len(new_matches) >= min_support
            else 0.0
        )

    # Lazy greedy: gains never increase, so a term still on top after re-evaluation is the best.
    # Ties go to the most specific term.
    heap = sorted(
        (-marginal_gain(term), term.endswith("*"), -len(term), term)
        for term in candidates
    )
    selected = {}
    while heap:
        priority, *tiebreakers, term = heapq.heappop(heap)
        if (gain := marginal_gain(term)) == 0:
            continue
        if gain < -priority:
            heapq.heappush(heap, (-gain, *tiebreakers, term))
            continue
        selected[term] = candidates[term]
        for text_id, positions in postings[term].items():
            covered[text_id] |= positions
    return selected


def _find_allowlist_words(term_stats: DataFrame, terms: dict[str, float]) -> list[str]:
    """Return whole words that start with a learned stem but occur mostly in clean texts."""
    stems = [term.removesuffix("*") for term in terms if term.endswith("*")]
    prefixes = F.array(*(F.substring("term", 1, length) for length in _STEM_LENGTHS))
    allowlist = term_stats.filter(
        ~F.col("term").endswith("*")
        & F.exists(prefixes, lambda prefix: prefix.isin(stems))
        & (F.col("clean") >= _MIN_TEXTS)
        & (F.col("weight") < _MIN_WEIGHT / 2)
    )
    return sorted(row.term for row in allowlist.select("term").collect())


def _fit_threshold(
    sample: DataFrame, lexicon: Lexicon, class_stats: dict[bool, Row]
) -> float | None:
    """Return the midpoint between adjacent densities that minimises weighted misclassifications."""
    scored = sample.select(
        "label", _toxicity_scores(lexicon)["density"].alias("density")
    ).toArrow()
    densities, bin_indices = np.unique(
        np.append(scored["density"].to_numpy(), 0), return_inverse=True
    )
    if len(densities) < 2:
        return None
    is_toxic = scored["label"].to_numpy()
    error_deltas = np.where(
        is_toxic, class_stats[True].stands_for, -class_stats[False].stands_for
    )
    errors = np.bincount(bin_indices[:-1], error_deltas, len(densities)).cumsum()
    best_split = errors[:-1].round(6).argmin()
    return float(densities[best_split : best_split + 2].mean())
