"""Convert HTML to one line per text block, with blank line counts that mark layout boundaries.

Boilerplate such as menus and forms contributes only blank lines, unless a form wraps the whole page, including its
navigation or article. Missing and unmatched end tags are tolerated.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html.parser import HTMLParser
from typing import NamedTuple

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = set(
    "article aside body center div footer form header main nav section".split()
)
_BLOCK_TAGS = _CONTAINER_TAGS | set(
    "address blockquote br caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr li ol p pre "
    "summary table td th tr ul".split()
)
_IMPLICITLY_CLOSED_TAGS = set("a dd dt li option td th tr".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_NON_CONTENT_TAGS = set(
    "aside audio button canvas dialog footer iframe menu nav noscript object script select style svg template "
    "textarea title video".split()
)

# Keywords in a class, id or role that indicate boilerplate, with their optional prefixes and suffixes.
_BOILERPLATE_RE = re.compile(
    r"(?<![a-z])(bottom|left|main|page|post|reader|right|site|top|user)?"
    r"(ads?|adsbygoogle|advert[a-z]*|alert|banner|breadcrumbs?|comments?|complementary|consent|contentinfo"
    r"|cookies?|copyright|dialog|disqus|foot|footer|gdpr|menu|modal|nav|navigation|newsletter|notice|pager"
    r"|pagination|popup|promo|related|replies|reply|share|sharing|side|sidebar|signup|social|sponsor[a-z]*"
    r"|subscribe|toolbar|topbar|widget)"
    r"(area|banner|bar|block|box|container|form|links|list|notice|posts|section|slot|unit|wrap|wrapper)?(?![a-z])"
)
# Modifier classes such as "has-sidebar" or "category-social" describe an element but do not identify its role.
_MODIFIER_CLASS_RE = re.compile(
    r"(?<![a-z])(has|with|without|no)[-_]\S*|(?<!\S)(category|tag|topic)[-_]\S*|content-sidebar"
)
_HEADER_RE = re.compile(r"(?<![a-z])(header|logo|masthead|banner)(?![a-z])")
_HIDDEN_STYLE_RE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_CAMEL_CASE_BOUNDARY_RE = re.compile(r"(?<=[a-z])(?=[A-Z])")


@dataclass(eq=False, repr=False, slots=True)
class Element:
    """An HTML element and the state it inherits from its ancestors.

    ``box`` is the nearest layout container, ``kind`` is a hash shared by containers with the same layout, and
    ``furniture`` flags boilerplate.
    """

    tag: str = ""
    names: str = ""
    parent: "Element | None" = None
    block: "Element | None" = None
    table: "Element | None" = None
    article: "Element | None" = None
    box: "Element | None" = None
    kind: int = 0
    in_main: bool = False
    in_link: bool = False
    in_header: bool = False
    in_code: bool = False
    hidden: bool = False
    furniture: bool = False
    wraps_content: bool = False
    lays_out: bool = False

    @property
    def in_headline(self) -> bool:
        """Whether the element is in an ``h1`` outside the site header, or an ``h1`` or ``h2`` in an article header."""
        if self.in_header and self.article is not None and not self.article.in_header:
            return self.block.tag in ("h1", "h2")
        return self.block.tag == "h1" and (
            not self.in_header or self.in_main or self.article is not None
        )


class Line(NamedTuple):
    """A block's text, with its ``length`` excluding links, preceding blank line count and block index (``number``)."""

    text: str
    length: int
    blanks_before: int
    element: Element
    number: int

    @property
    def mostly_links(self) -> bool:
        """Whether more than 80% of the line is link text."""
        return 5 * self.length < len(self.text)


@lru_cache(maxsize=4096)
def _classify_element(names: str) -> tuple[bool, bool]:
    """Return ``(is_header, is_boilerplate)`` based on an element's class, id and role."""
    normalized = _MODIFIER_CLASS_RE.sub(
        "", _CAMEL_CASE_BOUNDARY_RE.sub("-", names).lower()
    )
    return bool(_HEADER_RE.search(normalized)), bool(_BOILERPLATE_RE.search(normalized))


class _PageParser(HTMLParser):
    """Collects each block's text fragments, along with the element that opened (1) or closed (2) just before it."""

    def __init__(self):
        super().__init__()
        root = Element()
        root.block = root.box = root
        self.elements = [root]
        self._open = [root]
        self._open_tags = Counter()
        self._form = root
        self.blocks: list[tuple[Element, int, list[tuple[str, Element]]]] = [
            (root, 0, [])
        ]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and tag != "br" and self._open[-1].block.tag == "p":
            self.handle_endtag("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].tag == tag:
            self.handle_endtag(tag)
        element = self._element(tag, {name: value or "" for name, value in attrs})
        if tag in _BLOCK_TAGS:
            self.blocks.append((element, 1, []))
        if tag not in _VOID_TAGS:
            self.elements.append(element)
            self._open.append(element)
            self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_depth = self._open_tags[tag] - 1
        while 0 <= target_depth < self._open_tags[tag]:
            closed = self._open.pop()
            self._open_tags[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS:
                self.blocks.append((closed, 2, []))

    def handle_data(self, data: str) -> None:
        if not self._open[-1].hidden:
            self.blocks[-1][2].append((data, self._open[-1]))

    def _element(self, tag: str, attrs: dict[str, str]) -> Element:
        parent = self._open[-1]
        # Skip misleading attributes: heading ids derive from the heading text, and classes in code highlight syntax.
        if tag in ("html", "body") or parent.in_code:
            name_attrs = ()
        elif tag in _HEADING_TAGS or (
            tag == "section" and attrs.get("id", "").count("-") > 2
        ):
            name_attrs = ("class", "role")
        else:
            name_attrs = ("class", "id", "role")
        names = " ".join(attrs[name] for name in name_attrs if name in attrs)
        has_header_name, has_boilerplate_name = _classify_element(names)
        is_main = tag == "main" or attrs.get("role") == "main"
        element = Element(tag, attrs.get("class") or names, parent)
        element.block = element if tag in _BLOCK_TAGS else parent.block
        element.table = element if tag == "table" else parent.table
        element.article = parent.article or (element if tag == "article" else None)
        element.in_main = parent.in_main or is_main
        element.in_link = parent.in_link or (tag == "a" and "href" in attrs)
        is_header = tag == "header" or (tag == "div" and has_header_name)
        element.in_header = (parent.in_header or is_header) and not is_main
        is_hidden = "hidden" in attrs or bool(
            _HIDDEN_STYLE_RE.search(attrs.get("style", ""))
        )
        element.hidden = parent.hidden or tag in _NON_CONTENT_TAGS or is_hidden
        element.furniture = tag == "form" or has_boilerplate_name
        element.in_code = parent.in_code or tag in ("pre", "code")
        element.wraps_content = is_main
        if tag in ("article", "nav") and self._open_tags["form"]:
            self._form.furniture = False
        if tag == "form":
            self._form = element
        if tag in _BLOCK_TAGS and parent.block.tag == "td" and parent.table:
            parent.table.lays_out = True
        return element

    def _headlines(self) -> list[Element]:
        """Return the visible headlines nested in the fewest boilerplate elements."""
        boilerplate_depth = {None: 0}
        for element in self.elements:
            boilerplate_depth[element] = (
                boilerplate_depth[element.parent] + element.furniture
            )
        headings = [
            elem
            for elem in self.elements
            if elem.block is elem and elem.in_headline and not elem.hidden
        ]
        min_depth = min((boilerplate_depth[heading] for heading in headings), default=0)
        return [
            heading for heading in headings if boilerplate_depth[heading] == min_depth
        ]

    def finish(self) -> None:
        """Resolve state that depends on later markup. Ancestors of the headline are never treated as boilerplate."""
        self.close()
        for headline in self._headlines():
            headline.wraps_content = True
        for element in self.elements[:0:-1]:
            element.parent.wraps_content |= element.wraps_content
        for element in self.elements[1:]:
            parent = element.parent
            element.furniture = parent.furniture or (
                element.furniture and not element.wraps_content
            )
            is_container = element.tag in _CONTAINER_TAGS or (
                element.tag == "td" and element.table and element.table.lays_out
            )
            element.box = element if is_container else parent.box
            element.kind = (
                hash((parent.kind, element.tag, element.names))
                if is_container
                else parent.kind
            )


def extract_content_lines(html: str) -> Iterator[Line]:
    """Yield the page's lines, excluding boilerplate. Link-heavy lines do not reset the blank line count."""
    parser = _PageParser()
    # The parser rejects unknown marked sections, while browsers skip them as comments.
    parser.feed(html.replace("<![", "<! ["))
    parser.finish()
    blank_count = 0
    for block_idx, (boundary, weight, fragments) in enumerate(parser.blocks):
        blank_count += weight * (boundary.box is boundary)
        content = [
            (data, elem)
            for data, elem in fragments
            if not elem.furniture and (not elem.in_header or elem.in_headline)
        ]
        if content and (text := " ".join("".join(data for data, _ in content).split())):
            unlinked = [
                data for data, elem in content if elem.in_headline or not elem.in_link
            ]
            has_links = len(unlinked) < len(content)
            length = (
                sum(len(data.strip(" \t\r\n|·•›»/,")) for data in unlinked)
                if has_links
                else len(text)
            )
            yield (line := Line(text, length, blank_count, content[0][1], block_idx))
            if not line.mostly_links:
                blank_count = 0
