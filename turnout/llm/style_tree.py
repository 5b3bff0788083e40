"""Main-text extraction with a site style tree.

Implements Yi, Liu and Li, "Eliminating Noisy Information in Web Pages for Data Mining" (2003). The
pages of a host are merged node by node. A node with the same layout and text on many pages is
template; one that varies is content. Variation in both is measured by entropy, and low-importance
subtrees are then pruned from each page.

Entropy alone would keep rotating ads and reader comments, which vary as much as articles do. Links
therefore add nothing to a node's importance, and boilerplate-like markup lowers it. This is only a
prior: an element that contains most of a page's novel prose is treated as a wrapper.

The merged tree is a table of counts per node, so no task holds an entire site. A host's common
nodes are joined to all its pages as one bounded map; rare nodes only to the pages containing them.
"""

from collections.abc import Container, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from turnout.llm.dom import PROBABLY, Node, read_page, stable_hash
from turnout.llm.texts import map_texts, chunk_texts
from turnout.operators.joins import lookup_join
from turnout.operators.skew import SkewedKey
from turnout.sources.scratch import materialize, release

# Weight of presentation in a subtree's importance. Content gets the remaining weight.
_PRESENTATION_WEIGHT = 0.2

# Score multiplier for text outside the article, when the markup identifies one.
_OUTSIDE_ARTICLE_WEIGHT = 0.02

# Less novel prose than this is weak evidence of an article: counters and dates are novel too.
_PARAGRAPH_CHARS = 100

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]]*\]|[^/?#:\s]+)"

_OUTLINE_SCHEMA = (
    "styles array<struct<path: long, style: long>>,"
    " blocks array<struct<path: long, block: long, n_chars: int>>"
)

# Maps a node path to (presentation importance, text novelty).
SiteTree = Mapping[int, tuple[float, float]]


def extract_main_text(
    pages: DataFrame, threshold: float = 0.3, min_support: float = 0.02
) -> DataFrame:
    """Replace ``html`` with its main ``text`` (one line per block) and ``n_chars`` in code points.

    Null or empty ``html`` yields empty text. A page is scored on its own markup alone if its
    ``url`` is null or has no host, or if it is the host's only page. Duplicate pages count once
    towards their site and get the same text. Pages are parsed in full regardless of length or
    depth. Other columns pass through, but existing ``text`` and ``n_chars`` columns are
    overwritten. Empty input yields empty output.

    Args:
        threshold: Importance, from 0 to 1, below which a subtree is pruned.
        min_support: Minimum fraction of a host's pages a node must appear on to be included in the
            host's map. This bounds the map at 1 / ``min_support`` times the average page size. It
            affects performance only, never the result.
    """
    outlines = _extract_outlines(pages)
    nodes = _merge_outlines(outlines)
    is_common = F.col("n_pages") >= min_support * F.col("host_pages")
    site_trees = materialize(
        _collect_node_maps(nodes.filter(is_common), "host", "common"), "sites"
    )
    page_trees = _build_page_trees(outlines, nodes.filter(~is_common))
    release(outlines, nodes)

    @F.arrow_udf("string")
    def prune_pages(sources: pa.Array, trees: pa.Array) -> pa.Array:
        texts = []
        for chunk in chunk_texts(sources):
            for source, entries in zip(
                sources[chunk].to_pylist(), trees[chunk].to_pylist()
            ):
                tree = {path: tuple(values.values()) for path, values in entries or []}
                texts.append(
                    main_text(source.decode(errors="replace"), tree, threshold)
                )
        return pa.array(texts, pa.string())

    source = F.ifnull("html", F.lit("")).cast("binary").alias("source")
    passthrough = F.struct("*").dropFields("html").alias("page")
    packed = pages.select(_host(), _page_key(), source, passthrough)
    joined = lookup_join(
        lookup_join(packed, page_trees, "page_key"),
        site_trees,
        SkewedKey(packed, "host"),
    )
    tree = F.coalesce(F.map_concat("common", "rare"), "common", "rare")
    extracted = joined.withColumn("text", prune_pages("source", tree))
    page = F.col("page").withField("text", F.col("text"))
    page = page.withField("n_chars", F.length("text").cast("long"))
    return extracted.select(page.alias("page")).select("page.*")


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Return merged nodes by ``host`` and ``path``, with ``n_pages`` and two entropy measures.

    ``presentation`` is the entropy of the node's styles, from 0 for a single style to 1 for a
    different style on every page. ``novelty`` is 1 minus the length-weighted mean entropy of its
    blocks across pages: 0 if every page has all of them, and 1 if no two pages share any.

    Includes every node that appears on at least two of its host's pages.
    """
    outlines = _extract_outlines(pages)
    nodes = _merge_outlines(outlines)
    release(outlines)
    return nodes.drop("host_pages")


def _extract_outlines(pages: DataFrame) -> DataFrame:
    """Extract the outline (node styles and text blocks) of every page that has a host."""
    outline = map_texts(
        lambda sources: [_extract_styles_and_blocks(source) for source in sources],
        _OUTLINE_SCHEMA,
    )
    keyed_pages = pages.select(_host(), _page_key(), F.col("html").alias("text"))
    outlines = keyed_pages.dropna(subset=["host", "text"]).withColumn(
        "outline", outline
    )
    return materialize(
        outlines.select("host", "page_key", "outline.*"), "page-outlines"
    )


def _merge_outlines(page_outlines: DataFrame) -> DataFrame:
    """Return the nodes of ``build_site_style_trees`` with each host's distinct page count."""
    outlines = materialize(page_outlines.drop("page_key").distinct(), "outlines")

    node_keys = ["host", "path"]
    n = F.col("count")
    n_pages = F.col("n_pages")
    styles = (
        outlines.select("host", F.inline("styles")).groupBy(*node_keys, "style").count()
    )
    style_stats = styles.groupBy(*node_keys).agg(
        F.sum(n).alias("n_pages"), (F.sum(n * F.log(n)) / F.sum(n)).alias("same_style")
    )
    blocks = (
        outlines.select("host", F.inline("blocks"))
        .groupBy(*node_keys, "block", "n_chars")
        .count()
    )
    weight = n * F.col("n_chars")
    text_stats = blocks.groupBy(*node_keys).agg(
        (F.sum(weight * F.log(n)) / F.sum(weight)).alias("same_text")
    )

    host_counts = materialize(outlines.groupBy("host").count(), "hosts")
    shared_nodes = lookup_join(style_stats, host_counts, "host").filter(n_pages >= 2)
    merged = shared_nodes.join(text_stats, node_keys, "left").select(
        *node_keys,
        n_pages,
        n.alias("host_pages"),
        F.round(1 - F.col("same_style") / F.log(n_pages), 9).alias("presentation"),
        F.round(1 - F.ifnull("same_text", F.lit(0.0)) / F.log(n_pages), 9).alias(
            "novelty"
        ),
    )
    trees = materialize(merged, "style-trees")
    release(outlines, host_counts)
    return trees


def _build_page_trees(outlines: DataFrame, nodes: DataFrame) -> DataFrame:
    """For each ``page_key``, collect the given nodes found on that page into the map ``rare``."""
    join_key = F.concat_ws(" ", "host", "path").alias("node")
    keyed_nodes = materialize(
        nodes.select(join_key, "n_pages", "presentation", "novelty"), "rare-nodes"
    )
    paths = outlines.select("host", "page_key", F.explode("styles.path").alias("path"))
    matched = lookup_join(
        paths.select("page_key", "path", join_key), keyed_nodes, "node", "inner"
    )
    trees = materialize(_collect_node_maps(matched, "page_key", "rare"), "sections")
    release(keyed_nodes)
    return trees


def _collect_node_maps(nodes: DataFrame, group_key: str, output_col: str) -> DataFrame:
    # Text shared by only a few pages may not be template: they could be versions of one article.
    novelty = F.col("novelty") + (1 - F.col("novelty")) / F.pow("n_pages", 2)
    entry = F.struct("path", F.struct("presentation", novelty.alias("novelty")))
    return nodes.groupBy(group_key).agg(
        F.map_from_entries(F.collect_set(entry)).alias(output_col)
    )


def main_text(source: str, tree: SiteTree, threshold: float = 0.3) -> str:
    """Return a page's text with low-importance subtrees pruned.

    The main content node, which has the most novel prose, is always kept. The markup priors of its
    ancestors are ignored, and the novelty of other nodes is measured relative to its own.
    """
    nodes, blocks = read_page(source)
    presentation, novelty = zip(*(tree.get(node.path, (1.0, 1.0)) for node in nodes))
    own_chars = [0] * len(nodes)
    novel_prose = [0.0] * len(nodes)
    for node, text, prose in blocks:
        own_chars[node] += len(text)
        novel_prose[node] += prose * novelty[node]
    if (main_node := _find_main_content_node(nodes, novel_prose)) is None:
        return ""

    main_path = {node := main_node}
    while node:
        main_path.add(node := nodes[node].parent)
    priors = _cumulative_priors(
        nodes,
        main_path,
        _OUTSIDE_ARTICLE_WEIGHT if nodes[main_node].in_article else 1.0,
    )
    relative_prose = (
        chars / max(node_novelty, novelty[main_node])
        for chars, node_novelty in zip(novel_prose, novelty)
    )
    own_scores = [prior * chars for prior, chars in zip(priors, relative_prose)]
    subtree_chars = own_chars.copy()
    subtree_scores = own_scores.copy()
    for node in reversed(range(1, len(nodes))):
        subtree_chars[nodes[node].parent] += subtree_chars[node]
        subtree_scores[nodes[node].parent] += subtree_scores[node]

    def meets_threshold(node: int, score: float, n_chars: int) -> bool:
        content = score / max(n_chars, 1)
        return (
            content + _PRESENTATION_WEIGHT * (presentation[node] - content) >= threshold
        )

    keep_node = []
    for i, node in enumerate(nodes):
        keep_node.append(
            i in main_path
            or (
                keep_node[node.parent]
                and meets_threshold(i, subtree_scores[i], subtree_chars[i])
            )
        )
    keep_text = [
        keep_node[i] and meets_threshold(i, own_scores[i], own_chars[i])
        for i in range(len(nodes))
    ]
    return "\n".join(
        text for node, text, _ in blocks if keep_text[node] or node == main_node
    )


def _cumulative_priors(
    nodes: list[Node], exempt_nodes: Container[int], outside_weight: float
) -> list[float]:
    """Multiply each node's prior by its ancestors', and by ``outside_weight`` if in no article."""
    priors = [1.0]
    for index, node in enumerate(nodes[1:], start=1):
        priors.append(
            1.0 if index in exempt_nodes else priors[node.parent] * node.prior
        )
    return [
        prior if node.in_article else prior * outside_weight
        for prior, node in zip(priors, nodes)
    ]


def _find_main_content_node(nodes: list[Node], novel_prose: list[float]) -> int | None:
    """Return the node whose own text is most likely the article, or None if all is boilerplate.

    Nodes marked up as boilerplate are candidates only if the page has no article markup. The more
    clearly a node is marked as boilerplate, the more novel prose it needs.
    """
    has_article = any(node.in_article for node in nodes)
    scores = {}
    for index, (prior, novel_chars) in enumerate(
        zip(_cumulative_priors(nodes, (), 1.0), novel_prose)
    ):
        overrides_prior = (
            not has_article and prior * novel_chars >= PROBABLY * _PARAGRAPH_CHARS
        )
        if nodes[index].in_article and novel_chars > 0:
            scores[index] = prior * novel_chars
        elif overrides_prior or (prior > PROBABLY and novel_chars >= 1):
            scores[index] = (
                _OUTSIDE_ARTICLE_WEIGHT
                * prior
                * novel_chars
                * min(1, novel_chars / _PARAGRAPH_CHARS)
            )
    return max(scores, key=scores.get, default=None)


def _host() -> Column:
    return F.nullif(
        F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit("")
    ).alias("host")


def _page_key() -> Column:
    """Hash the host and HTML into a page key, since IDs and URLs may be duplicated or null."""
    host, source = (F.ifnull(column, F.lit("")) for column in (_host(), F.col("html")))
    return F.sha2(F.concat_ws(" ", host, source), 256).alias("page_key")


def _extract_styles_and_blocks(source: bytes) -> tuple[list[tuple], list[tuple]]:
    """Return hashes of each node's style and of its distinct text blocks."""
    nodes, blocks = read_page(source.decode(errors="replace"))
    styles = [(node.path, stable_hash(" ".join(node.style))) for node in nodes]
    hashed_blocks = (
        (nodes[node].path, stable_hash(text), len(text)) for node, text, _ in blocks
    )
    return styles, list(dict.fromkeys(hashed_blocks))
