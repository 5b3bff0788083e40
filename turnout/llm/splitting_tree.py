"""Dealing exact quotas out to shards with a tree of multivariate hypergeometric draws.

The root holds every source's quota. Each node draws, without replacement, what its left half of
the shards has room for, and leaves the rest to the right half. The shards end up as if all items
had been shuffled and cut into equal parts, but only counts are ever handled, and only by built-in
functions.

To keep rows small, a node has one for each bundle of sources. The bundles are the leaves of a
binary tree of their own, and a draw is divided along its forks before it is divided among sources.
A row therefore also holds one share for each branch that its bundle's path passes by. Rows on both
sides of a fork repeat the same draw there, so they agree without ever meeting.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.rows import uniform
from turnout.operators.skew import get_shuffle_partitions

# The sources in a row. Their number affects which outcome a seed gives, but never its chance.
_BUNDLE_SOURCES = 256

# Branch n of the tree of bundles forks into 2n and 2n + 1, and bundles lie this deep.
_BUNDLE_DEPTH = 40

# By Hoeffding's bound, a draw of n is further than 6 sqrt(n) from its mean less than once in 1e30.
_TAIL_CUTOFF = 6

# One task expands a node by this many levels before the nodes are spread out again.
_LEVELS_PER_TASK = 8


def split_quotas(quotas: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Deal each ``source_no``'s ``quota`` out to shards whose totals differ by at most one.

    Returns:
        ``shard``, ``source_no``, ``first`` and ``count``, where the count is not 0. A source's
        ranges from ``first`` on are disjoint and together cover 0 to its quota.
    """
    nodes = _build_root_nodes(quotas).withColumns(
        {"shard": F.lit(0), "width": F.lit(n_shards)}
    )
    for level in range((n_shards - 1).bit_length()):
        if level % _LEVELS_PER_TASK == 0:
            nodes = nodes.repartition(get_shuffle_partitions(nodes), "bundle", "shard")
        nodes = _split_nodes(nodes, seed)
    return nodes.select("shard", F.inline("shares")).filter(F.col("source_no") >= 0)


def _build_root_nodes(quotas: DataFrame) -> DataFrame:
    """Each bundle's ``shares``: the branches beside its path, numbered below 0, then sources."""

    def shares(source_no: Column, order: str) -> Column:
        first = F.lit(0).cast("long").alias("first")
        count = F.col("count").cast("long")
        share = F.struct(
            source_no.cast("long").alias("source_no"), first, count.alias("count")
        )
        return F.sort_array(F.collect_list(F.struct(order, share.alias("share"))))[
            "share"
        ]

    source_no = F.col("source_no")
    branch = F.col("branch")
    bundle = F.floor(source_no / _BUNDLE_SOURCES) + 2**_BUNDLE_DEPTH
    counts = quotas.select(
        source_no, bundle.alias("bundle"), F.col("quota").alias("count")
    )
    bundles = counts.groupBy("bundle").agg(
        shares(source_no, "source_no").alias("own"), F.sum("count").alias("n_items")
    )
    path = F.array(*(F.shiftright("bundle", height) for height in range(_BUNDLE_DEPTH)))
    paths = bundles.select("bundle", "n_items", F.explode(path).alias("branch"))
    branches = paths.groupBy("branch").agg(F.sum("n_items").alias("count"))
    beside = paths.select("bundle", branch.bitwiseXOR(1).alias("branch")).join(
        branches, "branch"
    )
    passed = beside.groupBy("bundle").agg(shares(-branch, "branch").alias("passed"))
    both = F.ifnull(F.concat("passed", "own"), "own")
    return bundles.join(passed, "bundle", "left").select(
        "bundle", _nonempty_shares(both)
    )


def sample_hypergeometric(
    population: Column, marked: Column, draws: Column, key: Column
) -> Column:
    """How many marked items are among ``draws`` taken without replacement, decided by ``key``.

    Each outcome's log probability follows from its predecessor's. The outcome that is largest
    after adding Gumbel noise is an exact draw, and no normalising constant is needed.
    """
    mean = marked.cast("double") * draws / population
    reach = _TAIL_CUTOFF * F.sqrt(F.least(marked, draws))
    lowest = F.greatest(F.lit(0), draws - (population - marked), F.floor(mean - reach))
    highest = F.least(marked, draws, F.ceil(mean + reach))

    def state(log_odds: Column, best: Column) -> Column:
        return F.struct(log_odds.alias("log_odds"), best.alias("best"))

    def entrant(score: Column, outcome: Column) -> Column:
        return F.struct(score.alias("score"), outcome.alias("outcome"))

    def step(before: Column, k: Column) -> Column:
        ratio = (
            (marked - k + 1) / k * (draws - k + 1) / (population - marked - draws + k)
        )
        log_odds = F.when(k > lowest, before["log_odds"] + F.log(ratio)).otherwise(0.0)
        score = log_odds - F.log(-F.log(uniform(key, k)))
        return state(log_odds, F.greatest(before["best"], entrant(score, k)))

    start = state(F.lit(0.0), entrant(F.lit(float("-inf")), lowest))
    return F.aggregate(F.sequence(lowest, highest), start, step)["best"]["outcome"]


def _split_nodes(nodes: DataFrame, seed: int) -> DataFrame:
    """Split each node, which covers ``width`` shards from ``shard`` on. Leaves pass through."""
    shard = F.col("shard")
    width = F.col("width")
    shares = F.col("shares")
    half = F.shiftright(width, 1)
    total = F.aggregate(
        shares["count"], F.lit(0).cast("long"), lambda so_far, n: so_far + n
    )

    def urn(items: Column, wanted: Column, drawn: Column) -> Column:
        return F.struct(
            items.alias("items"), wanted.alias("wanted"), drawn.alias("drawn")
        )

    def draw(before: Column, share: Column) -> Column:
        number = share["source_no"]
        count = share["count"]
        wanted = before["wanted"]
        items = before["items"] - count
        # At a fork it is always the even branch that is drawn for, and the odd one gets the rest.
        key = F.when(number < 0, -F.shiftright(-number, 1)).otherwise(number)
        is_odd_branch = number % 2 == -1
        marked = F.when(is_odd_branch, items).otherwise(count)
        drawn = sample_hypergeometric(
            before["items"], marked, wanted, F.xxhash64(F.lit(seed), shard, width, key)
        )

        def after(n: Column) -> Column:
            own = F.when(is_odd_branch, wanted - n).otherwise(n)
            return urn(items, wanted - own, F.array_append(before["drawn"], own))

        # An array of one element names the outcome, so that it is computed once.
        return F.transform(F.array(drawn), after)[0]

    def left(share: Column, n: Column) -> Column:
        return share.withField("count", n)

    def right(share: Column, n: Column) -> Column:
        return share.withField("first", share["first"] + n).withField(
            "count", share["count"] - n
        )

    def child(first_shard: Column, n_shards: Column, own: Column) -> Column:
        return F.struct(
            first_shard.alias("shard"), n_shards.alias("width"), _nonempty_shares(own)
        )

    room = F.call_function("div", total, width) * half + F.least(total % width, half)
    full = urn(total, room, F.array().cast("array<long>"))
    decided = nodes.withColumn("drawn", F.aggregate(shares, full, draw)["drawn"])
    halves = F.array(
        child(shard, half, F.zip_with(shares, "drawn", left)),
        child(shard + half, width - half, F.zip_with(shares, "drawn", right)),
    )
    with_sources = F.filter(
        halves, lambda own: F.array_max(own["shares"]["source_no"]) >= 0
    )
    return decided.select("bundle", F.inline(with_sources))


def _nonempty_shares(shares: Column) -> Column:
    return F.filter(shares, lambda share: share["count"] > 0).alias("shares")
