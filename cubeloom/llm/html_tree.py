"""Lenient HTML parser that builds the block tree used to compute text density.

Python's built-in parser fails on some malformed declarations and takes quadratic time on unclosed
tags, so tags are matched with a single non-backtracking regex.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from itertools import takewhile

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Standard HTML elements, grouped by their role in a page.
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_IGNORED_TAGS = _RAW_TEXT_TAGS.union(
    "audio button canvas datalist object select svg template video".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = HEADINGS.union(
    _BOILERPLATE_TAGS,
    "address article blockquote caption center dd details div dl dt fieldset figcaption figure "
    "hgroup legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# Open elements that each start tag implicitly closes, since their end tags are optional in HTML.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(HEADINGS, HEADINGS),
}

# Keywords in a class, id, role or custom tag name that indicate boilerplate.
COMMENT_WORDS = frozenset("comment commentlist comments disqus replies".split())
_PROMOTION_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement adverts promo share sponsor sponsored".split()
)
_BOILERPLATE_WORDS = COMMENT_WORDS.union(
    _PROMOTION_WORDS,
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies "
    "copyright dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup related sidebar social subscribe widget".split(),
)

# Keywords that identify the article itself, and qualifiers after which the rest of a name describes
# the element rather than identifying it, as in "has-sidebar" or "tag-social".
_ARTICLE_WORDS = frozenset("article entry post story".split())
_QUALIFIERS = frozenset("category has no tag with without".split())

_MARKUP = re.compile(
    r"""<(?: (/?) ([A-Za-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ) )
           | [!?/] [^>]*+ >? )""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}[\s/>]", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Node:
    """A block element, or a text run (tag None) between block boundaries.

    Its subtree spans the node indices [``number``, ``end``). Inline formatting such as ``b`` does
    not create a node; links are counted on the enclosing text run. ``marks`` holds the keywords
    that flag the node as boilerplate.
    """

    tag: str | None
    parent: "Node | None"
    number: int
    end: int
    classes: str = ""
    marks: frozenset[str] = frozenset()
    text: str = ""
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0
    children: list["Node"] = field(default_factory=list)


def parse_blocks(html: str) -> list[Node]:
    """Parse a page into nodes in document order, starting with a synthetic body node."""
    builder = _TreeBuilder()
    position = 0
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    while markup := _MARKUP.search(html, position):
        builder.add_text(html[position : markup.start()])
        (is_end_tag, tag, attributes), position = markup.groups(), markup.end()
        if tag is None:
            continue
        tag = tag.lower()
        if not is_end_tag:
            builder.open(tag, attributes)
        if is_end_tag or tag in _IGNORED_TAGS and attributes.endswith("/"):
            builder.close(tag)
        elif tag in _RAW_TEXT_TAGS:
            end_match = _RAW_TEXT_ENDS[tag].search(html, position)
            position = end_match.start() if end_match else len(html)
    builder.add_text(html[position:])
    builder.end_run()
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node("body", None, 0, 1)]
        self._block = self.nodes[0]
        self._open: list[tuple[str, bool]] = []
        self._open_counts = Counter()
        self._is_unseen = False
        self._pieces = []
        self._link_chars = 0
        self._links = 0

    def open(self, tag: str, raw_attributes: str) -> None:
        """Open an element and parse its raw attribute string."""
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            if tag in ("br", "hr") and not self._is_unseen:
                self.end_run()
            return
        if tag == "a":
            self.close("a")
            self._links += 1
        while tag in _BLOCK_TAGS and (implied_end_tag := self._ended_by(tag)):
            self.close(implied_end_tag)
        attributes = {
            name.lower(): x.strip("\"'")
            for name, x in _ATTRIBUTE.findall(raw_attributes)
        }
        tokens = _tokenize_names(
            " ".join(attributes.get(x, "") for x in ("class", "id", "role"))
        )
        self._open.append((tag, self._is_unseen))
        self._open_counts[tag] += 1
        self._is_unseen = (
            self._is_unseen or tag in _IGNORED_TAGS or _is_hidden(attributes)
        )
        if not _is_block(tag):
            self._is_unseen = self._is_unseen or bool(tokens & _PROMOTION_WORDS)
        elif not self._is_unseen:
            self.end_run()
            self._block = self._add(tag)
            self._block.classes = attributes.get("class", "")
            self._block.marks = self._marks(tag, tokens)

    def close(self, tag: str) -> None:
        """Close an element and its open descendants. Do nothing if the element is not open."""
        closed_tag = None
        while closed_tag != tag and self._open_counts[tag]:
            closed_tag, was_hidden = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if _is_block(closed_tag) and not self._is_unseen:
                self.end_run()
                self._block = self._block.parent
            self._is_unseen = was_hidden

    def add_text(self, raw_text: str) -> None:
        """Unescape visible text and append it to the current text run."""
        if raw_text and not self._is_unseen:
            # Truncate numeric character references: Python rejects integers with thousands of
            # digits, and eight digits already exceed the Unicode range.
            self._pieces.append(unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", raw_text)))
            if self._open_counts["a"]:
                self._link_chars += len(" ".join(self._pieces[-1].split()))

    def end_run(self) -> None:
        """Flush the text buffered since the last block boundary into a text node."""
        if text := " ".join("".join(self._pieces).split()):
            node = self._add(None)
            node.text, node.chars = text, len(text)
            node.link_chars, node.links, node.tags = (
                self._link_chars,
                self._links,
                self._links,
            )
        self._pieces, self._link_chars, self._links = [], 0, 0

    def _add(self, tag: str | None) -> Node:
        self.nodes.append(Node(tag, self._block, len(self.nodes), len(self.nodes) + 1))
        self._block.children.append(self.nodes[-1])
        return self.nodes[-1]

    def _ended_by(self, tag: str) -> str | None:
        current = self._open[-1][0] if self._is_unseen else self._block.tag
        return (
            current
            if current == "p" or current in _IMPLIED_END_TAGS.get(tag, ())
            else None
        )

    def _marks(self, tag: str, tokens: frozenset[str]) -> frozenset[str]:
        """Return the new block's boilerplate marks. An article's own header is not boilerplate."""
        marks = (_BOILERPLATE_TAGS & {tag}) | (
            _BOILERPLATE_WORDS & (tokens | _tokenize_names(tag))
        )
        in_article = self._open_counts["article"] or self._open_counts["main"]
        if in_article or _ARTICLE_WORDS & (
            tokens | _tokenize_names(self._block.parent.classes)
        ):
            return marks - {"header"}
        return marks


@lru_cache(maxsize=256)
def _tokenize_names(names: str) -> frozenset[str]:
    """Split names into lowercase words, truncating each name at its first qualifier."""
    tokenized = (map(str.lower, _NAME_WORD.findall(name)) for name in names.split())
    return frozenset(
        x
        for words in tokenized
        for x in takewhile(lambda x: x not in _QUALIFIERS, words)
    )


def _is_block(tag: str) -> bool:
    """Check for a block tag or a custom element with a boilerplate name, like ``cookie-banner``."""
    return (
        tag in _BLOCK_TAGS
        or "-" in tag
        and bool(_tokenize_names(tag) & _BOILERPLATE_WORDS)
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    style = attributes.get("style")
    return "hidden" in attributes or bool(style and _HIDDEN_STYLE.search(style))
