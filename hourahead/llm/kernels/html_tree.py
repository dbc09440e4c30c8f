"""A lenient HTML parser that builds a tree in linear time and without recursion."""

import html
import re
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field

# Groups of element names from the HTML standard.
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
BLOCKS = HEADINGS | set(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search section
    summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_FORMATTING_TAGS = {"b", "em", "font", "i", "strong", "u"}
_IMPLIED_TAGS = {"html", "head", "body"}
# A start tag closes an open element from the first list, unless one from the second is in between.
_AUTO_CLOSE_RULES = {
    "a": (["a"], []),
    "li": (["li"], ["ul", "ol", "menu"]),
    "tr": (["tr"], ["table"]),
    **dict.fromkeys(["dt", "dd"], (["dt", "dd"], ["dl"])),
    **dict.fromkeys(["td", "th"], (["td", "th"], ["table"])),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<name>[a-zA-Z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+)>?
      | <[!?/][^>]*+>?
      | <\Z""",
    re.VERBOSE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_END_TAG_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])|\Z", re.IGNORECASE)
    for name in _RAW_TEXT_TAGS
}
# Python cannot parse integers with thousands of digits; eight already exceed the Unicode range.
_LONG_REFERENCE = re.compile(r"&#0*(\d{8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. `block` is the nearest enclosing block-level element, possibly itself."""

    name: str
    attributes: dict[str, str]
    parent: "Element | None"
    block: "Element | None" = None
    depth: int = 0


@dataclass(slots=True)
class TextRun:
    """A span of text containing no tags. Runs with the same `paragraph` form one text block."""

    text: str
    element: Element
    paragraph: int
    is_link: bool


@dataclass
class Page:
    """A parsed page: its elements (root first) and text runs, both in document order."""

    elements: list[Element] = field(default_factory=list)
    runs: list[TextRun] = field(default_factory=list)

    @property
    def root(self) -> Element:
        """The root element of the tree."""
        return self.elements[0]

    def totals(self, values: Iterable[tuple[Element, int]]) -> Counter:
        """Sum the values over each element's subtree, including the element itself."""
        totals = Counter()
        for element, value in values:
            totals[element] += value
        for element in self.elements[:0:-1]:
            if element in totals:
                totals[element.parent] += totals[element]
        return totals

    def count(self, predicate: Callable[[Element], bool]) -> Counter:
        """Count the matches for `predicate` in each element's subtree, including the element."""
        return self.totals((element, 1) for element in filter(predicate, self.elements))

    def within(self, elements: Iterable[Element]) -> set[Element]:
        """Return the given elements and all their descendants."""
        found = set(elements)
        for element in self.elements:
            if element.parent in found:
                found.add(element)
        return found


def parse(source: str) -> Page:
    """Parse any text as HTML, inferring missing end tags and ignoring unmatched or truncated tags."""
    builder, position = _TreeBuilder(), 0
    while markup := _MARKUP.search(source, position):
        builder.text(source[position : markup.start()])
        position = markup.end()
        name = (markup["name"] or "").lower()
        if not name or name in _IMPLIED_TAGS:
            continue
        if name == "br":
            builder.text(" ")
        elif markup["end"]:
            builder.end(name)
        elif name not in _END_TAG_PATTERNS:
            builder.start(name, markup["attributes"])
        elif not markup["attributes"].endswith("/"):
            position = _END_TAG_PATTERNS[name].search(source, position).start()
    builder.text(source[position:])
    return builder.page


class _TreeBuilder:
    def __init__(self):
        root = Element("body", {}, None)
        root.block = self._current = root
        self.page = Page([root])
        self._open = defaultdict(list)
        self._paragraph = 0

    def text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        if text:
            is_link = any("href" in anchor.attributes for anchor in self._open["a"])
            self.page.runs.append(
                TextRun(text, self._current, self._paragraph, is_link)
            )

    def start(self, name: str, attribute_text: str) -> None:
        if name in BLOCKS:
            self._close_nearest(
                ["p", *HEADINGS] if name == "p" or name in HEADINGS else ["p"]
            )
            self._paragraph += 1
        if name in _AUTO_CLOSE_RULES:
            self._close_nearest(*_AUTO_CLOSE_RULES[name])
        if (
            name in _VOID_TAGS
            or name not in BLOCKS
            and name != "a"
            and attribute_text.endswith("/")
        ):
            return
        pairs = _ATTRIBUTE.findall(attribute_text)
        attributes = {key.lower(): value.strip("\"'") for key, value in pairs}
        element = Element(
            name, attributes, self._current, depth=self._current.depth + 1
        )
        element.block = element if name in BLOCKS else self._current.block
        self.page.elements.append(element)
        self._open[name].append(element)
        self._current = element

    def end(self, name: str) -> None:
        # In `<b><p>bold</b> plain</p>`, the misnested `</b>` must not close the paragraph.
        if (
            name in _FORMATTING_TAGS
            and self._depth_of_nearest([name]) < self._current.block.depth
        ):
            return
        self._close_nearest(HEADINGS if name in HEADINGS else [name])
        self._paragraph += name == "p"

    def _close_nearest(self, names, scope_boundaries=()) -> None:
        depth = self._depth_of_nearest(names)
        if depth > self._depth_of_nearest(scope_boundaries):
            while self._current.depth >= depth:
                self._open[self._current.name].pop()
                self._paragraph += self._current.name in BLOCKS
                self._current = self._current.parent

    def _depth_of_nearest(self, names) -> int:
        return max(
            [self._open[name][-1].depth for name in names if self._open[name]],
            default=0,
        )
