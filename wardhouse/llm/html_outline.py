"""Lenient HTML parsing of a web page into text blocks and the branches that contain them.

A branch is a layout element, such as a `div`, a list or a table cell, identified by its path from
the site root. Headings and paragraphs are not branches; they belong to the nearest enclosing one.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import takewhile
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags grouped by their role in a page.
TEXT_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LAYOUT_TAGS = frozenset(
    """article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu nav
    ol search section table tbody td tfoot th thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
ARTICLE_TAGS = frozenset("article main".split())
# Open elements that each start tag implicitly closes.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Keywords in class, id and role attributes that commonly indicate boilerplate or article content.
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies copyright discussion footer masthead menu modal nav navbar
    navigation newsletter notice pagination popup promo related replies reply share sidebar social sponsor sponsored
    subscribe toolbar topbar widget""".split()
)
ARTICLE_WORDS = frozenset("article content entry main post story".split())
# After one of these words, a class name describes the element's state or topic ("has-sidebar"), not its role.
QUALIFIER_WORDS = frozenset("category has no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"""<(?:!--.*?(?:-->|\Z)
    |(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
    |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
    |[!?/][^>]*>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{64,};?")


@dataclass(slots=True)
class _Form:
    holds_title: bool = False


@dataclass(slots=True, eq=False)
class Branch:
    """A layout element. `node` is a hash of its path and is stable across pages of the same site.

    `kind` is a hash of the path that ignores position among siblings with the same label.
    `named_furniture` counts the elements on the path that are marked as boilerplate, such as menus and forms.
    `texts` holds its direct text blocks. The page's blocks in [`start`, `stop`) are inside it, at any depth.
    """

    node: int
    kind: int = 0
    named_furniture: int = 0
    in_article: bool = False
    parent: "Branch | None" = field(default=None, repr=False)
    form: "_Form | None" = None
    start: int = 0
    stop: float = math.inf
    children: list[str] = field(default_factory=list)
    siblings: dict[str, int] = field(default_factory=dict)
    texts: list[str] = field(default_factory=list)
    link_chars: int = 0

    @property
    def furniture(self) -> int:
        """The boilerplate nesting depth of this branch.

        A form that contains the title is not counted, because some sites wrap the whole page in a form.
        """
        return self.named_furniture - bool(self.form and self.form.holds_title)

    def encloses(self, other: "Branch") -> bool:
        return self.start <= other.start and other.stop <= self.stop

    def has_title(self) -> bool:
        return any(label.partition(".")[0] == "h1" for label in self.children)


class _OpenElement(NamedTuple):
    tag: str
    block_tag: str
    branch: Branch
    is_muted: bool
    is_link: bool


def _tokenize_name(name: str) -> Iterator[str]:
    return takewhile(
        lambda token: token not in QUALIFIER_WORDS,
        map(str.lower, _NAME_TOKEN_PATTERN.findall(name)),
    )


def _parse_element_attributes(tag: str, attributes: str) -> tuple[list[str], bool]:
    """Return the tokens in an element's class, id and role attributes, and whether the element is hidden."""
    parsed = {
        name.lower(): value for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading ids, which are usually generated from the heading text.
    label_attributes = (
        ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    )
    names = " ".join(
        parsed[name] for name in label_attributes if name in parsed
    ).split()
    is_hidden = "hidden" in parsed or (
        "style" in parsed and bool(_HIDDEN_STYLE_PATTERN.search(parsed["style"]))
    )
    return [token for name in names for token in _tokenize_name(name)], is_hidden


def _hash_node(name: str, parent_hash: int = 0) -> int:
    return xxh3_64_intdigest(name.encode(), parent_hash) >> 1


class _BlockParser:
    def __init__(self, site: str):
        self.blocks: list[tuple[Branch, str]] = []
        self._stack = [_OpenElement("", "", Branch(_hash_node(site)), False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pending: list[str] = []

    def text(self, raw_text: str) -> None:
        current = self._stack[-1]
        if not current.is_muted:
            text = (
                unescape(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", raw_text))
                if "&" in raw_text
                else raw_text
            )
            self._pending.append(text)
            if current.is_link:
                current.branch.link_chars += len(text.strip())

    def end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                branch = self._stack[-1].branch
                branch.texts.append(text)
                self.blocks.append((branch, text))
            self._pending.clear()

    def end_tag(self, tag: str) -> None:
        is_block = tag in TEXT_TAGS or tag in LAYOUT_TAGS
        if is_block:
            self.end_block()
        # Closing an inline element never closes a block element opened inside it.
        while self._open_tags[tag] and (
            is_block or self._stack[-1].tag != self._stack[-1].block_tag
        ):
            closed = self._stack.pop()
            self._open_tags[closed.tag] -= 1
            if closed.branch is not self._stack[-1].branch:
                closed.branch.stop = len(self.blocks)
            if closed.tag == tag:
                return

    def start_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in TEXT_TAGS or tag in LAYOUT_TAGS
        if is_block or tag == "hr":
            self.end_tag("p")
            while self._stack[-1].block_tag in IMPLIED_END_TAGS.get(tag, ()):
                self.end_tag(self._stack[-1].block_tag)
        elif tag == "br":
            self._pending.append(" ")
        if tag in VOID_TAGS or (tag in SKIPPED_TAGS and attributes.endswith("/")):
            return
        _, block_tag, branch, is_skipped, is_link = self._stack[-1]
        tokens, is_hidden = (
            _parse_element_attributes(tag, attributes) if attributes else ([], False)
        )
        if is_block:
            block_tag = tag
            branch = self._branch(branch, tag, tokens)
        elif not BOILERPLATE_WORDS.isdisjoint(tokens):
            # Inside code, a class such as "comment" is only used for syntax highlighting.
            is_hidden = is_hidden or not (
                self._open_tags["pre"] or self._open_tags["code"]
            )
        is_skipped = is_skipped or is_hidden or tag in SKIPPED_TAGS
        self._stack.append(
            _OpenElement(
                tag,
                block_tag,
                branch,
                is_skipped,
                is_link or (tag == "a" and "href" in attributes),
            )
        )
        self._open_tags[tag] += 1

    def _branch(self, parent: Branch, tag: str, tokens: list[str]) -> Branch:
        """Register a block element under `parent` and return the branch that its text belongs to."""
        label = ".".join([tag, *tokens])
        parent.children.append(label)
        if tag == "h1" and parent.form:
            parent.form.holds_title = True
        is_article_header = tag == "header" and parent.in_article
        is_boilerplate = (
            tag in BOILERPLATE_TAGS and not is_article_header
        ) or not BOILERPLATE_WORDS.isdisjoint(tokens)
        if tag in TEXT_TAGS and not is_boilerplate:
            return parent
        ordinal = parent.siblings[label] = parent.siblings.get(label, 0) + 1
        is_article = tag in ARTICLE_TAGS or not ARTICLE_WORDS.isdisjoint(tokens)
        in_article = (parent.in_article or is_article) and not is_boilerplate
        node_hash, kind_hash = _hash_node(
            f"{label}#{ordinal}", parent.node
        ), _hash_node(label, parent.kind)
        form = _Form() if tag == "form" and not parent.form else parent.form
        return Branch(
            node_hash,
            kind_hash,
            parent.named_furniture + is_boilerplate,
            in_article,
            parent,
            form,
            len(self.blocks),
        )


def extract_text_blocks(site: str, html: str) -> list[tuple[Branch, str]]:
    """Return the page's visible text blocks as (branch, text) pairs in document order.

    Character references are decoded and whitespace is collapsed. Scripts, styles, controls and
    hidden elements are skipped. Runs in linear time without recursion, regardless of nesting depth.
    """
    parser, position = _BlockParser(site), 0
    for markup in _MARKUP_PATTERN.finditer(html):
        start, end = markup.span()
        if start > position:
            parser.text(html[position:start])
        position = end
        _, is_end_tag, tag, attributes = markup.groups()
        if is_end_tag:
            parser.end_tag(tag.lower())
        elif tag:
            parser.start_tag(tag.lower(), attributes)
    parser.text(html[position:])
    parser.end_block()
    return parser.blocks
