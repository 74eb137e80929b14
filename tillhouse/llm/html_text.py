"""Extract the main text of web pages using composite text density (Sun, Song and Liao 2011).

An article has many characters per tag and few of them in links. Each node is scored by its link-adjusted density, and
the container with the highest sum of child densities is the main content node. The lowest density on the path from
that node to the body is the threshold that any additional content region must meet.
"""

import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, length, make_valid_utf8

from tillhouse.llm.html_tree import HEADING_TAGS, Node, parse_page

# Additional regions need this fraction of the highest density sum, which excludes isolated notices and captions.
_REGION_SHARE = 0.3
# A block with multiple links is treated as a menu if its link character ratio exceeds this, regardless of position.
_MENU_SHARE = 0.7


def extract_main_text(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """Add the main ``text`` of each full page and its ``n_chars``. Rows are independent, so there is no shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks and line breaks
    are joined by one newline in document order. A null page or one without an article yields an empty string.
    Malformed markup is parsed best-effort, at any nesting depth. Existing columns with these names are overwritten.
    """

    @arrow_udf("string")
    def extract(markup: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article(page.as_py() or "") for page in markup], pa.string()
        )

    extracted = pages.withColumn("text", extract(make_valid_utf8(html_col)))
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_article(html: str) -> str:
    """Extract the article text from a single page."""
    nodes = parse_page(html)
    _compute_node_counts(nodes)
    _mark_boilerplate(nodes)
    _compute_densities(nodes)
    return _render_text(nodes, _select_content_nodes(nodes))


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, weighted to favour few link characters and link tags. A zero divisor counts as 1."""
    chars = node.chars
    link_chars = node.link_chars
    tags = max(node.tags, 1)
    if chars == link_chars:
        return 0.0
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_ratio * chars + math.e
    )
    return (
        chars
        / tags
        * math.log(chars / max(link_chars, 1) * tags / max(node.link_tags, 1), base)
    )


def _compute_node_counts(nodes: list[Node]) -> None:
    for node in nodes[:0:-1]:
        parent = node.parent
        parent.stop = max(parent.stop, node.stop)
        if node.text:
            node.chars = len(node.text.strip())
        elif node.tag == "a":
            node.link_chars = node.chars
        if not node.unseen:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + bool(node.tag)
            parent.link_tags += node.link_tags + (node.tag == "a")
            parent.holds_title |= node.holds_title or node.tag in ("h1", "main")


def _mark_boilerplate(nodes: list[Node]) -> None:
    """Flag boilerplate nodes, ignoring markers on a wrapper that contains the title and most of the non-link text."""
    non_link_chars = nodes[0].chars - nodes[0].link_chars
    for node in nodes[1:]:
        parent = node.parent
        if (
            node.holds_title
            and node.tag != "header"
            and 2 * (node.chars - node.link_chars) > non_link_chars
        ):
            node.furniture = parent.furniture
        elif (
            node.tag in HEADING_TAGS
            and parent.furniture
            and parent.parent.tag == "article"
        ):
            node.furniture = parent.parent.furniture or not (
                parent.tag == "header" or node.tag == "h1"
            )
        else:
            is_menu = (
                node.link_tags > 1
                and node.link_chars > _MENU_SHARE * node.chars
                and node.tag != "p"
            )
            node.furniture |= parent.furniture or (
                is_menu and 2 * (node.chars - node.link_chars) <= non_link_chars
            )


def _compute_densities(nodes: list[Node]) -> None:
    page_link_ratio = max(nodes[0].link_chars, 1) / max(nodes[0].chars, 1)
    for node in nodes:
        if not node.furniture:
            node.density = composite_density(node, page_link_ratio)
            if node.parent:
                node.parent.density_sum += node.density


def _select_content_nodes(nodes: list[Node]) -> list[Node]:
    """Return the roots of the subtrees that make up the article."""
    best_in_subtree = {node: node for node in nodes if node.is_container}
    for node in nodes[:0:-1]:
        best = best_in_subtree.get(node)
        parent_best = best_in_subtree.get(node.parent)
        if best and (not parent_best or best.density_sum >= parent_best.density_sum):
            best_in_subtree[node.parent] = best
    main_node = best_in_subtree[nodes[0]]
    path = [main_node]
    while path[-1].parent:
        path.append(path[-1].parent)

    # Prefer explicit <article> boundaries around or within the main node to a density-based estimate.
    articles = [
        node
        for node in nodes[main_node.index : main_node.stop]
        if node.tag == "article" and node.density
    ]
    explicit_regions = [node for node in path if node.tag == "article"][:1] or [
        node for node in articles if node.holds_title
    ]
    if explicit_regions:
        return explicit_regions

    threshold = min(node.density for node in path)
    regions = [main_node]
    index = 0
    while index < len(nodes):
        node = nodes[index]
        best = best_in_subtree.get(node)
        if (
            best
            and node.density >= threshold
            and best.density_sum >= _REGION_SHARE * main_node.density_sum
        ):
            regions.append(best)
            index += 1
        else:
            index = node.stop
    titles = [
        node
        for node in nodes[: main_node.index]
        if node.tag == "h1" and not node.furniture
    ]
    return regions if main_node.holds_title else regions + titles[-1:]


def _render_text(nodes: list[Node], regions: list[Node]) -> str:
    selected = set(regions)
    block_by_node = {}
    lines = []
    current_block = None
    for node in nodes:
        if node.parent in selected:
            selected.add(node)
        if node.is_block:
            block_by_node[node], current_block = node, None
            continue
        block_by_node[node] = block_by_node[node.parent]
        if node.text and node in selected and not node.furniture:
            if block_by_node[node] is not current_block:
                current_block = block_by_node[node]
                lines.append([])
            lines[-1].append(node.text)
    return "\n".join(filter(None, (" ".join("".join(line).split()) for line in lines)))
