"""Parse HTML, including malformed pages, into a tree of layout nodes and text blocks."""

import html
import re
from collections import defaultdict
from dataclasses import dataclass, field
from typing import NamedTuple

import xxhash

# Matches a comment, an element whose content is not page text, a tag, or a declaration.
_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1[^>]*+>?|\Z)
      | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_NAME_TOKEN_PATTERN = re.compile("[a-z]+")

# Void elements, elements with non-text content, and elements excluded from the layout tree.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "annotation annotation-xml button canvas object select svg template video".split()
)
_IGNORED_TAGS = {"html", "head", "body"}

# Block-level elements. Lists and tables count as body text only inside an article.
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _HEADING_TAGS | set("p li dt dd blockquote pre figcaption".split())
_LIST_AND_TABLE_TAGS = set(
    "ul ol dl table caption thead tbody tfoot tr td th figure".split()
)
_BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
_BLOCK_TAGS = {
    *_TEXT_BLOCK_TAGS,
    *_LIST_AND_TABLE_TAGS,
    *_BOILERPLATE_TAGS,
    "address",
    "article",
    "center",
    "details",
    "div",
    "fieldset",
    "main",
    "section",
    "summary",
}

# The open elements that each start tag implicitly closes. Every block also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Words in a class, id or role that indicate boilerplate, and modifiers that cancel the signal
# because the name only describes a wrapper, as in "has-sidebar".
_BOILERPLATE_WORDS = {
    "ad",
    "ads",
    "advert",
    "advertisement",
    "banner",
    "breadcrumb",
    "breadcrumbs",
    "comment",
    "comments",
    "complementary",
    "consent",
    "contentinfo",
    "cookie",
    "cookies",
    "footer",
    "header",
    "masthead",
    "menu",
    "nav",
    "navbar",
    "navigation",
    "newsletter",
    "notice",
    "pagination",
    "popup",
    "promo",
    "related",
    "share",
    "sidebar",
    "social",
    "sponsor",
    "sponsored",
    "subscribe",
}
_MODIFIER_WORDS = {"category", "has", "no", "tag", "with", "without"}

# Generic words that keep a boilerplate name unambiguous, as in "ad-slot" or "related-posts". With
# any other word, the name may describe a topic instead, as in "share-price" or "related-work".
_LAYOUT_WORDS = set(
    """area article articles author bar block body bottom box btn button buttons container content
    entry form icon icons inline inner item items left link links list main media mobile page panel
    post posts primary reader right secondary section signup site slot sticky stories text thread
    title tools top unit user widget wrap wrapper""".split()
)

# Content score multipliers for markup that is clearly, probably or possibly boilerplate.
PLAINLY, PROBABLY, PERHAPS = 0.005, 0.05, 0.7


@dataclass(slots=True)
class Node:
    """A layout element. Equivalent elements on the site's other pages share the same ``path``.

    Attributes:
        parent: Index of the parent node, which is lower than the node's own. The root is 0.
        prior: 1, or less if its own markup suggests boilerplate such as a menu or an advert.
        in_article: Whether the markup declares it to be part of the main content.
        style: The tags of its children, with consecutive duplicates removed.
        children: The number of children of each kind.
    """

    path: int = 0
    parent: int = 0
    prior: float = 1.0
    in_article: bool = False
    style: list[str] = field(default_factory=list)
    children: dict[str, int] = field(default_factory=dict)


class Block(NamedTuple):
    """A node's text block. ``prose`` counts non-link characters, or all characters in a title."""

    node: int
    text: str
    prose: int


class _OpenElement(NamedTuple):
    """An open element, with the index of the node that owns its text and its block's depth."""

    tag: str
    node: int = 0
    block: int = 0
    linked: bool = False
    mute: bool = False


def stable_hash(text: str, seed: int = 0) -> int:
    """Return a deterministic hash that fits in a signed 64-bit column."""
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def read_page(source: str) -> tuple[list[Node], list[Block]]:
    """Parse a page into its nodes and decoded text blocks, both in document order."""
    parser = _PageParser()
    parts = _MARKUP_PATTERN.split(source)
    parser.add_text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
        parser.add_text(text)
    parser.end_block()
    return parser.nodes, parser.blocks


class _PageParser:
    """Parser that tracks the stack of open elements and buffers the current block's text."""

    def __init__(self) -> None:
        self.nodes = [Node()]
        self.blocks: list[Block] = []
        self._stack = [_OpenElement("")]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._text: list[str] = []
        self._n_linked = 0

    def add_text(self, text: str) -> None:
        if text and not self._stack[-1].mute:
            self._text.append(html.unescape(text))
            self._n_linked += len(self._text[-1]) * self._stack[-1].linked

    def end_block(self) -> None:
        if text := " ".join("".join(self._text).split()):
            node_idx = self._stack[-1].node
            tag = self._stack[self._stack[-1].block].tag
            is_title = tag == "h1" or (
                tag in _HEADING_TAGS and self.nodes[node_idx].in_article
            )
            n_prose_chars = (
                len(text) if is_title else max(0, len(text) - self._n_linked)
            )
            self.blocks.append(Block(node_idx, text, n_prose_chars))
        self._text, self._n_linked = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag in ("br", "hr"):
            self.end_block()
        if tag in _BLOCK_TAGS:
            tags_to_close = ("p", *_IMPLIED_END_TAGS.get(tag, ()))
            while self._stack[self._stack[-1].block].tag in tags_to_close:
                self._pop_to(self._stack[-1].block)
        parent = self._stack[-1]
        child_tags = self.nodes[parent.node].style
        if child_tags[-1:] != [tag]:
            child_tags.append(tag)
        if (
            tag in _VOID_TAGS
            or tag in _IGNORED_TAGS
            or (tag in _NON_TEXT_TAGS and attributes.endswith("/"))
        ):
            return

        names, is_hidden = _parse_attributes(attributes) if attributes else ([], False)
        node_idx = parent.node
        block_depth = parent.block
        skip_text = parent.mute or is_hidden or tag in _NON_TEXT_TAGS
        if tag in _BLOCK_TAGS:
            node_idx = self._node_for(tag, names, parent.node)
            block_depth = len(self._stack)
        elif names and not (self._depths["pre"] or self._depths["code"]):
            skip_text = (
                skip_text
                or _content_prior(tag, names, self.nodes[node_idx].in_article)
                == PLAINLY
            )
        self._depths[tag].append(len(self._stack))
        self._stack.append(
            _OpenElement(
                tag, node_idx, block_depth, parent.linked or tag == "a", skip_text
            )
        )

    def close(self, tag: str) -> None:
        if not self._depths[tag]:
            return
        if tag in _BLOCK_TAGS:
            self.end_block()
        # A misplaced inline end tag cannot close elements outside its enclosing block.
        depth = self._depths[tag][-1]
        if tag in _BLOCK_TAGS or tag in _NON_TEXT_TAGS or depth > self._stack[-1].block:
            self._pop_to(depth)

    def _pop_to(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _node_for(self, tag: str, names: list[list[str]], parent_idx: int) -> int:
        """Create a node and return its index, or return the parent's index for plain body text."""
        parent = self.nodes[parent_idx]
        if not names and (
            tag in _TEXT_BLOCK_TAGS
            or (tag in _LIST_AND_TABLE_TAGS and parent.in_article)
        ):
            return parent_idx
        is_main = tag == "main" or ["main"] in names
        in_article = parent.in_article or is_main or tag == "article"
        prior = 1.0 if is_main else _content_prior(tag, names, in_article)
        if tag in _HEADING_TAGS and prior >= PERHAPS:
            return parent_idx

        kind = f"{tag}{names[:1]}"
        parent.children[kind] = parent.children.get(kind, 0) + 1
        path = stable_hash(f"{kind}{parent.children[kind]} {prior}", parent.path)
        self.nodes.append(Node(path, parent_idx, prior, in_article))
        return len(self.nodes) - 1


def _parse_attributes(attributes: str) -> tuple[list[list[str]], bool]:
    """Return the words in each of an element's roles, classes and id, and whether it is hidden."""
    values = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes.lower())
    }
    names = " ".join(values.get(name, "") for name in ("role", "class", "id")).split()
    is_hidden = "hidden" in values or bool(
        _HIDDEN_STYLE_PATTERN.search(values.get("style", ""))
    )
    return [_NAME_TOKEN_PATTERN.findall(name) for name in names], is_hidden


def _content_prior(tag: str, names: list[list[str]], in_article: bool) -> float:
    """Return an element's content score multiplier, based on its own tag and names.

    A header inside an article holds the title, so it is not penalized.
    """
    exempt = {"header"} if in_article else set()
    if tag in _BOILERPLATE_TAGS - exempt:
        return PROBABLY if tag == "form" else PLAINLY
    candidate_names = (
        set(words) for words in names if _MODIFIER_WORDS.isdisjoint(words)
    )
    boilerplate_names = [
        words for words in candidate_names if (words & _BOILERPLATE_WORDS) - exempt
    ]
    if any(words - _BOILERPLATE_WORDS <= _LAYOUT_WORDS for words in boilerplate_names):
        return PLAINLY
    is_body_text = in_article or tag in _TEXT_BLOCK_TAGS or tag == "section"
    return 1.0 if not boilerplate_names else PERHAPS if is_body_text else PROBABLY
