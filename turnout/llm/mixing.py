"""Mixing sources to target weights, with built-in functions only.

A hash puts each source's documents in a random order and into blocks of about equal size. The
source's target becomes an exact quota of blocks: some whole passes over it, then the first blocks
of one more. ``splitting_tree`` deals the quotas out to shards, each shard draws its own blocks
from a permutation of them, and its documents are shuffled locally. Documents are grouped only by
block and by shard, so one large source is no burden. Nor are many small ones.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.functions.numbers import zero_if_null
from turnout.llm.rows import uniform
from turnout.llm.splitting_tree import split_quotas
from turnout.llm.texts import word_count
from turnout.operators.sequences import top_n_per_group, with_exclusive_cumsum
from turnout.sources.literals import literal_dataframe
from turnout.sources.scratch import materialize, release

# A weight per source (None is the null source), or a pattern repeated over the sorted sources.
Weights = Mapping[str | None, float] | Sequence[float]

# The end of a source's last pass is found in steps, each narrowing it down to one of so many cells.
_HISTOGRAM_BINS = 128

# The last pass skips a document that would take its source this far beyond its target. A document
# is long if it has over twice as much; with a shorter one, the nearer side is always within reach.
_TARGET_TOLERANCE = 0.005

# The last pass is offered a source's long documents this many at a time.
_OFFERED = 512

# A prime above any quota, so that multiplying by it permutes the block numbers.
_STRIDE = 2**31 - 1


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. ``sources`` has each source's ``source_size``, ``target`` and ``quota``."""

    docs: DataFrame
    sizes: DataFrame
    sources: DataFrame
    blocks: DataFrame
    n_shards: int
    seed: int

    def rows(self) -> DataFrame:
        """A row per document and pass over it. Each shard is one partition, in its final order.

        ``shard``, ``position`` and ``epoch`` all count from 0, and replace columns of those names.
        """
        packed = self.docs.select(
            *_sampling_key_columns(self.seed), F.struct("*").alias("row")
        )
        row = F.col("row")
        for name in ("shard", "position", "epoch"):
            row = row.withField(name, F.col(name))
        # A word takes two bytes with its space, so few texts need counting to know they are short.
        limit = F.col("long_size")
        is_long = (F.octet_length("row.text") >= 2 * limit - 1) & (
            word_count("row.text") > limit
        )
        return self._arrange(packed, is_long).select(row.alias("row")).select("row.*")

    def usage(self) -> DataFrame:
        """What ``rows`` does with every input row, found without moving its text.

        ``taken`` is its ``size`` in words times its copies. ``shard`` and ``position`` are those of
        the first copy, and null if there is none.
        """
        key = ["origin", "draw"]
        copies = (
            self._arrange(self.sizes, _is_long_document())
            .groupBy(*key)
            .agg(
                F.size(F.collect_set("epoch")).alias("n_copies"),
                F.min(F.struct("shard", "position")).alias("first"),
            )
        )
        rows = self.sizes.join(self.sources, "origin").join(copies, key, "left")
        taken = (F.col("size") * F.ifnull("n_copies", F.lit(0))).alias("taken")
        return rows.select(
            "doc_id", "size", "source_size", "target", taken, "origin.*", "first.*"
        )

    def _arrange(self, rows: DataFrame, is_long: Column) -> DataFrame:
        """Send each row to the shards that drew its block, and shuffle every shard."""
        draw = F.col("draw")
        in_last_pass = F.array_contains("picked", draw) | (
            (draw <= F.col("last_draw")) & ~is_long
        )
        in_blocks = rows.join(self.sources, "origin").withColumns(
            {"block": _block_index(draw), "in_last_pass": in_last_pass}
        )
        drawn = in_blocks.join(self.blocks, ["source_no", "block"]).filter(
            (F.col("epoch") < F.col("full_epochs")) | F.col("in_last_pass")
        )
        shuffled = Window.partitionBy("shard").orderBy(
            F.xxhash64("draw", "epoch", "source_no")
        )
        sharded = drawn.repartitionById(self.n_shards, "shard")
        return sharded.withColumn("position", F.row_number().over(shuffled) - 1)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    block_words: int = 2**16,
    shard_blocks: int = 64,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of whole documents in which each ``source`` has its weight's part of the words.

    No document is cut. Where a long one would overshoot its source's target, the last pass takes
    others instead, so a source misses its target by little, and never by over half a document.

    The plan depends on the rows and the seed alone. A null text has no words, a null source is a
    source of its own, and a source without a weight or without words gives nothing. Rows with the
    same id (or none), text and source all count, but are taken or left together, like one document.
    Other columns play no part, and no rows give an empty mix.

    Args:
        weights: By source, or a pattern that repeats over the sources by code point, null last.
        share: The size of the mix, as a multiple of all words.
        max_epochs: No source is read more often. The excess goes to the others by weight.
        block_words: About how many words, and at most about how many rows, travel together.
        shard_blocks: The most blocks in a shard.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if (
        not values
        or min(*values, share) < 0
        or min(max_epochs, block_words, shard_blocks) < 1
    ):
        raise ValueError(
            "a mix needs weights and a share of 0 or more, and positive limits"
        )
    size = word_count().alias("size")
    sizes = materialize(
        docs.select("doc_id", *_sampling_key_columns(seed), size), "sizes"
    )

    amounts = F.sum("size").alias("source_size"), F.count("*").alias("n_rows")
    totals = materialize(sizes.groupBy("origin").agg(*amounts), "mix")
    weighted = materialize(_with_weights(totals, weights), "mix")
    targets = _with_targets(weighted, share, max_epochs)
    sources = materialize(_with_quotas(targets, sizes, block_words), "mix")
    release(totals, weighted)

    n_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    if n_blocks >= _STRIDE:
        raise ValueError(f"{n_blocks} blocks are too many; raise block_words")
    n_shards = max(1, math.ceil(n_blocks / shard_blocks))
    ranges = split_quotas(sources, n_shards, seed)
    blocks = materialize(
        _sample_blocks(ranges.join(sources, "source_no"), seed), "blocks"
    )
    return MixPlan(docs, sizes, sources, blocks, n_shards, seed)


def _sampling_key_columns(seed: int) -> list[Column]:
    """A document's source, wrapped so that null joins to null, and its place within the source."""
    draw = uniform(F.lit(seed), "doc_id", "text")
    return [F.struct("source").alias("origin"), draw.alias("draw")]


def _block_index(draw: Column) -> Column:
    return F.floor(draw * F.col("n_blocks"))


def _is_long_document() -> Column:
    return F.col("size") > F.col("long_size")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    by_name = [F.asc_nulls_last("origin.source")]
    numbered = with_exclusive_cumsum(sources, by_name, "source_no", F.lit(1))
    if not isinstance(weights, Mapping):
        pattern = F.lit([float(weight) for weight in weights])
        return numbered.withColumn("weight", pattern[F.col("source_no") % len(weights)])
    rows = [(source, float(weight)) for source, weight in weights.items()]
    named = literal_dataframe(
        sources.sparkSession, rows, "source string, weight double"
    )
    named = named.select(F.struct("source").alias("origin"), "weight")
    return numbered.join(named, "origin", "left").fillna({"weight": 0.0})


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Share the words out by weight, under each source's ceiling, in closed form.

    Take the sources in the order in which they reach their ceilings. Supposing that those before
    one are full gives a number of words per unit of weight, and the largest of these is right.
    """
    ceiling = max_epochs * F.col("source_size")
    weight = F.col("weight")
    n_words, all_weight = sources.agg(
        zero_if_null(F.sum("source_size")), zero_if_null(F.sum(weight))
    ).first()
    filling = [ceiling / weight, "source_no"]
    queue = with_exclusive_cumsum(
        sources.filter(weight > 0), filling, "full_words", ceiling
    )
    queue = with_exclusive_cumsum(queue, filling, "full_weight", weight)
    rates = F.try_divide(
        share * n_words - F.col("full_words"), all_weight - F.col("full_weight")
    )
    rate = queue.agg(F.max(rates)).first()[0] or 0.0
    return sources.withColumn("target", F.least(ceiling, weight * rate))


def _with_quotas(targets: DataFrame, sizes: DataFrame, block_words: int) -> DataFrame:
    """Turn each target into whole passes, a part of one more, and a block ``quota``.

    That part is the long documents whose draws are ``picked``, and the others up to ``last_draw``.
    """
    source_size = F.col("source_size")
    full_epochs = F.col("full_epochs")
    wanted = F.col("wanted")
    passes = targets.withColumns(
        {
            "full_epochs": F.ifnull(
                F.floor(F.try_divide("target", source_size)), F.lit(0)
            ),
            "n_blocks": F.ceil(F.greatest(source_size, "n_rows") / block_words),
            "long_size": 2 * _TARGET_TOLERANCE * F.col("target"),
        }
    )
    rest = passes.withColumn("wanted", F.col("target") - full_epochs * source_size)
    rest = rest.filter(wanted > 0).select(
        "origin", "source_size", "long_size", "wanted"
    )
    contenders = sizes.join(rest.select("origin", "long_size"), "origin")
    long_docs = contenders.filter(_is_long_document()).groupBy("origin", "draw")
    picks = _select_long_documents(
        materialize(long_docs.agg(F.sum("size").alias("size")), "mix"), rest
    )
    ends = _find_sampling_cutoffs(
        contenders.filter(~_is_long_document()), picks.drop("picked").filter(wanted > 0)
    )

    last_passes = picks.drop("wanted").join(ends, "origin", "left")
    last_block = _block_index(F.greatest("last_draw", F.array_max("picked")))
    quota = full_epochs * F.col("n_blocks") + F.ifnull(last_block + 1, F.lit(0))
    return passes.join(last_passes, "origin", "left").withColumn("quota", quota)


def _select_long_documents(long_docs: DataFrame, rest: DataFrame) -> DataFrame:
    """Per source, the draws of the long documents ``picked``, and the words ``wanted`` of others.

    They come up in the order of their draws, with the short documents' words spread evenly between
    them, and each is taken if it fits. By their size, at most about a hundred can.
    """
    wanted = F.col("wanted")
    short_words = F.col("short_words")
    doc = F.struct("draw", "size")

    def fits(one: Column, left: Column) -> Column:
        return one["size"] <= left - short_words * one["draw"] + F.col("long_size") / 2

    def taking(state: Column, one: Column, condition: Column) -> Column:
        picked = F.array_append(state["picked"], one["draw"]).alias("picked")
        taken = F.struct((state["wanted"] - one["size"]).alias("wanted"), picked)
        return F.when(condition, taken).otherwise(state)

    long_words = long_docs.groupBy("origin").agg(F.sum("size").alias("long_words"))
    sources = rest.join(long_words, "origin", "left").select(
        "origin",
        "long_size",
        (F.col("source_size") - zero_if_null("long_words")).alias("short_words"),
        F.struct(wanted, F.array().cast("array<double>").alias("picked")).alias(
            "state"
        ),
    )
    state = F.col("state")
    is_picked = F.array_contains(state.picked, doc.draw)
    after = F.aggregate(
        "offers", state, lambda own, one: taking(own, one, fits(one, own.wanted))
    )
    while True:
        unpicked = long_docs.join(sources, "origin").filter(~is_picked)
        # What did not fit once never will, so these all lie behind the documents offered before.
        fitting = unpicked.filter(fits(doc, state.wanted))
        if fitting.isEmpty():
            break
        first = top_n_per_group(fitting, ["origin"], ["draw"], _OFFERED)
        offers = first.groupBy("origin").agg(
            F.sort_array(F.collect_list(doc)).alias("offers")
        )
        offered = sources.join(offers, "origin", "left").withColumn(
            "state", F.ifnull(after, state)
        )
        sources = materialize(offered.drop("offers"), "mix")

    # If the short documents run out, the shortest misfit may still bring the source nearer.
    misfits = unpicked.groupBy("origin").agg(
        F.min(F.struct("size", "draw")).alias("misfit")
    )
    nearer = F.col("misfit.size") < 2 * (state.wanted - short_words)
    final = taking(state, F.col("misfit"), nearer)
    left = F.least(final.wanted, short_words).alias("wanted")
    picks = sources.join(misfits, "origin", "left")
    return materialize(
        picks.select("origin", left, final.picked.alias("picked")), "mix"
    )


def _find_sampling_cutoffs(sizes: DataFrame, rest: DataFrame) -> DataFrame:
    """Per source, the draw up to which its documents have most nearly the ``wanted`` words."""
    size, wanted = F.col("size"), F.col("wanted")
    ends, n_cells, n_rows = (
        rest.withColumn("cell", F.lit(0).cast("long")),
        1,
        sizes.count(),
    )

    def parts_of_last_cell(part: Column) -> DataFrame:
        """The ``size`` of each part, and the words still ``wanted`` when it is reached."""
        in_cells = sizes.withColumn("cell", F.floor(F.col("draw") * n_cells))
        inside = in_cells.join(ends, ["origin", "cell"])
        parts = inside.groupBy(*ends.columns, part.alias("part")).agg(
            F.sum(size).alias("size")
        )
        before = F.sum(size).over(Window.partitionBy("origin").orderBy("part")) - size
        return parts.withColumn("wanted", wanted - before)

    while n_rows > _HISTOGRAM_BINS * n_cells:
        parts = parts_of_last_cell(F.floor(F.col("draw") * (_HISTOGRAM_BINS * n_cells)))
        last = parts.filter((wanted > 0) & (wanted <= size))
        ends = materialize(
            last.select("origin", wanted, F.col("part").alias("cell")), "mix"
        )
        n_cells *= _HISTOGRAM_BINS

    reach = F.when(size / 2 <= wanted, F.col("part")).otherwise(F.col("cell") / n_cells)
    return (
        parts_of_last_cell(F.col("draw"))
        .groupBy("origin")
        .agg(F.max(reach).alias("last_draw"))
    )


def _sample_blocks(ranges: DataFrame, seed: int) -> DataFrame:
    """Send each shard's range through its source's permutation, to blocks of some pass."""
    first = F.col("first")
    quota = F.col("quota")
    n_blocks = F.col("n_blocks")
    ranks = ranges.withColumn(
        "rank", F.explode(F.sequence(first, first + F.col("count") - 1))
    )
    slot = (
        F.col("rank") * _STRIDE + F.pmod(F.xxhash64(F.lit(seed), "origin"), quota)
    ) % quota
    epoch = F.floor(slot / n_blocks).cast("int").alias("epoch")
    return ranks.select("source_no", (slot % n_blocks).alias("block"), epoch, "shard")
