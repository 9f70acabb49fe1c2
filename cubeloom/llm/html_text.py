"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, discounted by its proportion of links. Articles have
many dense children, so the node with the highest sum of child densities is the page's main node.
The minimum density on the path from the body to the main node is the threshold that other nodes
must reach to count as content.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from cubeloom.llm.batches import map_slices, text_or_empty
from cubeloom.llm.html_tree import COMMENT_WORDS, HEADINGS, Node, parse_blocks

_PROSE_TAGS = HEADINGS | {
    None,
    "blockquote",
    "dl",
    "figure",
    "ol",
    "p",
    "pre",
    "table",
    "ul",
}
_PROSE_CHILD_TAGS = {"dd", "dt", "figcaption", "li"}
_TITLE_TAGS = HEADINGS | {"header", "hgroup"}

# Minimum fractions of the highest density sum for a continuation and for the headline's article.
_MIN_CONTINUATION_RATIO = 1 / 3
_MIN_ARTICLE_RATIO = 1 / 5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return page_id, url, the main ``text`` and its length ``n_chars`` for each row of ``pages``.

    Blocks are emitted in document order, one per line, with character references decoded and
    whitespace collapsed; ``br`` ends a block. Scripts, styles, hidden elements, link lists and
    anything marked as a menu, header, footer, sidebar, notice, ad, form or comment are removed.

    Null pages and pages with no main text produce empty text. Malformed HTML is parsed best-effort,
    with no length or depth limit, and ties for the main node go to the first. Duplicate rows and
    null ids or urls are preserved. Other columns are ignored, and empty input returns no rows.
    """

    def extract_batch(batch: pa.RecordBatch) -> list:
        return [
            batch["page_id"],
            batch["url"],
            list(map(main_text, batch["html"].to_pylist())),
        ]

    raw = pages.select("page_id", "url", text_or_empty("html"))
    texts = map_slices(
        raw, extract_batch, "page_id long, url string, text string", column="html"
    )
    return texts.withColumn("n_chars", length("text").cast("long"))


def main_text(html: str) -> str:
    """Extract the main text from a single page."""
    nodes = parse_blocks(html)
    for node in reversed(nodes[1:]):
        node.parent.end = max(node.parent.end, node.end)
    _mark_comment_sections(nodes)
    _unmark_wrappers(nodes)
    _compute_densities(nodes)
    path = list(
        _path_to_root(_find_main_node(list(_iter_content_nodes(nodes, nodes[0], 0.0))))
    )
    threshold = min(node.density for node in path)
    roots = sorted(_iter_article_nodes(path, threshold), key=lambda node: node.number)
    content_nodes = (
        node for root in roots for node in _iter_content_nodes(nodes, root, threshold)
    )
    return "\n".join(node.text for node in content_nodes if node.text)


def composite_density(node: Node, body: Node) -> float:
    """Return characters per tag, log-weighted by how sparse links are relative to the body."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    link_chars = max(node.link_chars, 1)
    link_penalty = node.chars / max(node.chars - node.link_chars, 1) * link_chars
    log_base = math.log(
        link_penalty + body.link_chars / max(body.chars, 1) * node.chars + math.e
    )
    inverse_link_ratio = node.chars / link_chars * tags / max(node.links, 1)
    return node.chars / tags * math.log(max(inverse_link_ratio, 1), log_base)


def _path_to_root(node: Node | None) -> Iterator[Node]:
    while node:
        yield node
        node = node.parent


def _subtree_sums(values: Iterable[int]) -> Callable[[Node], int]:
    """Return a function summing ``values`` (one per node, in document order) over a subtree."""
    prefix_sums = list(accumulate(values, initial=0))
    return lambda node: prefix_sums[node.end] - prefix_sums[node.number]


def _mark_comment_sections(nodes: list[Node]) -> None:
    """Mark a section of nested articles as comments if it follows an article's paragraphs."""
    for article in (node for node in nodes if node.tag == "article"):
        follows_prose = False
        for child in article.children:
            nested_tags = (
                {grandchild.tag for grandchild in child.children} - HEADINGS - {"form"}
            )
            if follows_prose and nested_tags == {"article"}:
                child.marks |= {"comments"}
            follows_prose |= child.tag == "p"


def _unmark_wrappers(nodes: list[Node]) -> None:
    """Clear boilerplate marks on wrappers, such as a page-wide form or ``class="sidebar-left"``.

    A wrapper contains either ``main``, or both a headline and most of the non-comment text. For a
    form, a nested ``nav`` or ``article`` can substitute for the headline.
    """
    count_main_tags = _subtree_sums(node.tag == "main" for node in nodes)
    count_headlines = _subtree_sums(node.tag == "h1" for node in nodes)
    count_landmarks = _subtree_sums(node.tag in ("article", "nav") for node in nodes)
    content_chars, comments_end = [], 0
    for node in nodes:
        if node.marks & COMMENT_WORDS and not count_headlines(node):
            comments_end = max(comments_end, node.end)
        content_chars.append(
            0 if node.number < comments_end else node.chars - node.link_chars
        )
    count_chars = _subtree_sums(content_chars)
    for node in (x for x in nodes if x.marks):
        may_be_wrapper = (
            count_headlines(node)
            and node.tag != "header"
            or node.tag == "form"
            and count_landmarks(node)
        )
        if (
            count_main_tags(node)
            or may_be_wrapper
            and 2 * count_chars(node) > count_chars(nodes[0])
        ):
            node.marks = frozenset()


def _compute_densities(nodes: list[Node]) -> None:
    for node in reversed(nodes[1:]):
        node.parent.chars += node.chars
        node.parent.link_chars += node.link_chars
        node.parent.links += node.links
        node.parent.tags += node.tags + (node.tag is not None)
    for node in nodes:
        node.density = composite_density(node, nodes[0])
        if node.parent and not node.marks:
            node.parent.density_sum += node.density


def _iter_content_nodes(
    nodes: list[Node], root: Node, threshold: float
) -> Iterator[Node]:
    """Traverse a subtree, skipping boilerplate and link lists at or below the density threshold."""
    index = root.number
    while index < root.end:
        node = nodes[index]
        is_link_list = node.links > 1 and 3 * node.link_chars > 2 * node.chars
        if node.marks or node.parent and is_link_list and node.density <= threshold:
            index = node.end
        else:
            yield node
            index += 1


def _find_main_node(candidates: list[Node]) -> Node:
    """Return the node with the highest density sum, or the article it merely wraps or follows.

    A layout wrapper or a long thread of unmarked comments can outscore a short article. The article
    either encloses the headline or lies between the headline and a thread of entries with links.
    """
    best = max(candidates, key=lambda node: node.density_sum)
    headline = next((node for node in candidates if node.tag == "h1"), None)
    if headline is None:
        return best
    article = next(
        node
        for node in _path_to_root(headline.parent)
        if node.tag not in ("header", "hgroup")
    )
    article_candidates = [article]
    if best.parent is article and best.links >= len(best.children):
        article_candidates += [
            x for x in article.children if headline.end <= x.number < best.number
        ]
    article = next(
        (node for node in article_candidates if _is_article(node, headline)), None
    )
    if article is None or article in _path_to_root(best):
        return best
    is_wrapper = (
        best in _path_to_root(article) or 2 * _count_prose_chars(best) < best.chars
    )
    return (
        article
        if is_wrapper and article.density_sum >= _MIN_ARTICLE_RATIO * best.density_sum
        else best
    )


def _is_article(node: Node, headline: Node) -> bool:
    return not node.marks and (
        node.tag == "article" or _count_prose_chars(node) > 2 * headline.chars
    )


def _count_prose_chars(node: Node) -> int:
    return sum(child.chars for child in node.children if child.tag in _PROSE_TAGS)


def _iter_article_nodes(path: list[Node], threshold: float) -> Iterator[Node]:
    """Yield the article root, plus siblings along ``path`` that are titles or dense continuations.

    If the main node is a single paragraph, list or quotation, its enclosing element is the root.
    If it is inside an ``article`` element, that element is the root.
    """
    root = next(
        node for node in path if node.tag not in _PROSE_TAGS | _PROSE_CHILD_TAGS
    )
    root = next((node for node in path if node.tag == "article"), root)
    yield root
    lacks_title = root.tag != "article" and not any(
        x.tag in _TITLE_TAGS for x in root.children[:1]
    )
    for ancestor in path[path.index(root) : -1]:
        siblings = [
            sibling for sibling in ancestor.parent.children if sibling is not ancestor
        ]
        in_article = ancestor.parent.tag == "main" and any(
            sibling.tag == "h1" for sibling in siblings
        )
        for sibling in siblings:
            same_tag_and_classes = (sibling.tag, sibling.classes) == (
                ancestor.tag,
                ancestor.classes,
            )
            is_continuation = same_tag_and_classes and sibling.density >= threshold
            if (
                ancestor.tag != "section"
                and not ancestor.classes
                or ancestor.tag == "article"
            ):
                is_dense = (
                    sibling.density_sum >= _MIN_CONTINUATION_RATIO * path[0].density_sum
                )
                is_continuation &= in_article or is_dense and len(sibling.children) > 1
                is_continuation &= 2 * _count_prose_chars(sibling) > sibling.chars
            is_title = (
                lacks_title
                and sibling.tag in _TITLE_TAGS
                and sibling.end == root.number
            )
            if (
                is_continuation
                or is_title
                or sibling.tag == "h1"
                and sibling.number < ancestor.number
            ):
                yield sibling
