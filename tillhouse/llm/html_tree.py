"""A lenient HTML parser that builds an element tree with the counters needed for text density."""

import re
from html.parser import HTMLParser

# Tag names grouped by how the HTML standard treats them.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q rp rt ruby s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd dl dt figcaption figure li ol p pre th ul".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}

# Boilerplate markers: tag names, ARIA roles, and keywords in a class or id.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright disclaimer foot footer gdpr header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing side sidebar social sponsor sponsored subscribe "
    "widget".split()
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_LAYOUT_MODIFIER = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node:
    """An element, or a text node if ``text`` is set. Its subtree is ``nodes[index:stop]`` in the page's node list."""

    text = ""
    chars = link_chars = tags = link_tags = 0
    density = density_sum = 0.0
    furniture = unseen = holds_title = False

    def __init__(self, tag: str, parent: "Node | None", index: int):
        self.tag = tag
        self.parent = parent
        self.index = index
        self.stop = index + 1

    @property
    def is_block(self) -> bool:
        return bool(self.tag) and self.tag not in _INLINE_TAGS and not self.unseen

    @property
    def is_container(self) -> bool:
        """Whether this node can contain a whole article rather than a single text block."""
        return self.is_block and self.tag not in _TEXT_BLOCK_TAGS


def parse_page(html: str) -> list[Node]:
    """Parse HTML into nodes in document order, starting with the body. Unclosed elements end with their parents."""
    builder = _TreeBuilder()
    # HTMLParser rejects unknown marked sections and overlong numeric character references, which browsers tolerate.
    builder.feed(_OVERLONG_CHAR_REF.sub(r"&#\1", html).replace("<![", "<!-["))
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("body", None, 0)]
        self._open = self.nodes[:]
        self._depths: dict[str, list[int]] = {}

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if (
            tag not in _INLINE_TAGS
            and tag not in _NON_CONTENT_TAGS
            and tag not in _VOID_TAGS
        ):
            self._close(self._depth("p"))
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(map(self._depth, tags), default=0)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            self._close(close_depth if close_depth > scope_depth else 0)
        node = self._add(tag)
        node.unseen = node.parent.unseen or tag in _NON_CONTENT_TAGS
        node.furniture = tag in _BOILERPLATE_TAGS
        for name, value in attrs:
            _apply_attribute(node, name, value or "")
        if tag not in _VOID_TAGS:
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(node)

    def handle_endtag(self, tag: str) -> None:
        self._close(
            max(map(self._depth, HEADING_TAGS))
            if tag in HEADING_TAGS
            else self._depth(tag)
        )

    def handle_data(self, data: str) -> None:
        if not self._open[-1].unseen:
            self._add("").text = data

    def _add(self, tag: str) -> Node:
        self.nodes.append(Node(tag, self._open[-1], len(self.nodes)))
        return self.nodes[-1]

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths.get(tag)
        return depths[-1] if depths else 0

    def _close(self, depth: int) -> None:
        while depth and len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _apply_attribute(node: Node, name: str, value: str) -> None:
    if name == "class" or (name == "id" and node.tag not in HEADING_TAGS):
        words = map(str.lower, _NAME_WORD.findall(_LAYOUT_MODIFIER.sub("", value)))
        node.furniture |= (
            node.tag not in _INLINE_TAGS and not _BOILERPLATE_KEYWORDS.isdisjoint(words)
        )
    elif name == "role":
        node.furniture |= value.lower() in _BOILERPLATE_ROLES
    elif name == "hidden" or (name == "style" and _INVISIBLE_STYLE.search(value)):
        node.unseen = True
