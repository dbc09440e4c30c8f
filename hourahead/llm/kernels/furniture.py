"""HTML boilerplate detection based on tag names, ARIA roles, classes and ids.

Boilerplate is everything that surrounds an article. Its markers are unreliable on their own,
because some sites wrap the whole page in a form, or name a layout container after its sidebar.
"""

import re
from collections import Counter
from functools import cached_property

from hourahead.llm.kernels.html_tree import HEADINGS, Element, Page

# Tags, ARIA roles, and class or id words that indicate boilerplate.
_BOILERPLATE_TAGS = set(
    """aside audio button canvas dialog footer form header label menu nav object search select svg
    template video""".split()
)
_BOILERPLATE_ROLES = set(
    """alert alertdialog banner complementary contentinfo dialog form menu menubar navigation
    search""".split()
)
_BOILERPLATE_WORDS = set(
    """ad ads adsbygoogle advert advertisement advertising adverts banner breadcrumb breadcrumbs
    comment commentlist comments consent cookie cookies copyright disclaimer discussion disqus foot
    footer gdpr header login masthead menu modal nav navbar navigation newsletter notice pager
    pagination paywall popup promo recommended related replies reply respond responses share
    sharing sidebar signup social sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Markers that are unambiguous even as substrings, as in `rightsidebar`.
_BOILERPLATE_SUBSTRING = re.compile(
    "(breadcrumb|cookie|footer|navbar|newsletter|sidebar)"
)
# Markers that can also appear on an article's wrapper, by design or due to a missing end tag.
_LAYOUT_MARKERS = {"form", "header", "menu", "nav", "navbar", "sidebar", "widget"}
# Words too ambiguous to remove an element, but enough to stop it merging with an adjacent article.
_SIDEBAR_WORDS = set(
    "alert announcement aside notification rail secondary side".split()
)
# Words that indicate an article, words that indicate any content, and prefixes of state classes.
_STORY_WORDS = {"article", "entry", "post", "story"}
_CONTENT_WORDS = _STORY_WORDS | {"body", "content", "main", "text"}
_STATE_WORDS = set("category has is no tag with without".split())

_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Text longer than this many characters is treated as prose rather than a label.
PROSE_CHARS = 100


def find_boilerplate(page: Page) -> list[Element]:
    """Return hidden elements, plus marked elements that neither belong to nor wrap the article."""
    in_code = page.within(e for e in page.elements if e.name in ("pre", "code"))
    candidates = {
        e: markers
        for e in page.elements
        if (markers := _boilerplate_markers(e, e.parent in in_code))
    }
    hidden = list(filter(_is_hidden, page.elements))
    outline = _PageOutline(page, {*candidates, *hidden})
    return hidden + [
        element
        for element, markers in candidates.items()
        if not (
            outline.is_part_of_article(element, markers)
            or outline.wraps_article(element, markers)
        )
    ]


class _PageOutline:
    """An index of a page's text, titles and articles, used to classify boilerplate candidates."""

    def __init__(self, page: Page, candidates: set[Element]):
        lengths = (
            (run.element, len(run.text.strip())) for run in page.runs if not run.is_link
        )
        self.page = page
        self.suspects = candidates
        self.chars = page.totals(lengths)
        self.titles = page.count(lambda element: element.name == "h1")
        self.bodies = page.count(lambda element: element.name == "p")
        self.mains = page.count(is_main)

    def is_part_of_article(self, element: Element, markers: set[str]) -> bool:
        """Return whether the element is an article or table header, or a quote or figure footer."""
        if markers == {"footer"}:
            return element.parent.name in ("blockquote", "figure")
        if markers != {"header"}:
            return False
        is_title = self.titles[element] > 0 and element in self.in_story
        return is_title or element in self.in_article or element in self.table_heads

    def wraps_article(self, element: Element, markers: set[str]) -> bool:
        """Return whether removing the element would also remove the article."""
        has_title = self.titles[element] > 0
        n_paragraphs = self.bodies[element]
        if (
            self.mains[element]
            or has_title
            and (is_article(element) or _has_story_hint(element))
        ):
            return True
        if (
            has_title
            and n_paragraphs > 1
            and 2 * self.chars[element] > self.chars[self.page.root]
        ):
            return True
        if not n_paragraphs or not markers <= _LAYOUT_MARKERS or self.has_other_text:
            return False
        return (
            self.contents[element] > 0
            or markers == {"widget"}
            and element in self.in_story
        )

    @cached_property
    def has_other_text(self) -> bool:
        """Whether the page has prose, rather than just labels, outside all candidates."""
        excluded = self.page.within(self.suspects)
        other_runs = [
            run
            for run in self.page.runs
            if not run.is_link and run.element not in excluded
        ]
        in_paragraph = any(
            run.element.block.name == "p" and run.text.strip() for run in other_runs
        )
        return (
            in_paragraph
            or 2 * sum(len(run.text.strip()) for run in other_runs) > PROSE_CHARS
        )

    @cached_property
    def contents(self) -> Counter:
        """The number of content elements in each subtree, excluding boilerplate candidates."""
        content_elements = (
            e for e in self.chars if is_article(e) or has_content_hint(e)
        )
        return self.page.totals(
            (e, 1) for e in content_elements if e not in self.suspects
        )

    @cached_property
    def in_article(self) -> set[Element]:
        return self.page.within(filter(is_article, self.page.elements))

    @cached_property
    def in_story(self) -> set[Element]:
        stories = (e for e in self.page.elements if is_main(e) or _has_story_hint(e))
        return self.page.within(stories) | self.in_article

    @cached_property
    def table_heads(self) -> set[Element]:
        cells = [element for element in self.page.elements if element.name == "th"]
        rows = [cell.parent for cell in cells if cell.parent.name == "tr"]
        return {
            *cells,
            *rows,
            *(row.parent for row in rows if row.parent.name == "thead"),
        }


def is_main(element: Element) -> bool:
    """Return whether the element's tag or ARIA role is `main`."""
    return element.name == "main" or element.attributes.get("role") == "main"


def is_article(element: Element) -> bool:
    """Return whether the element's tag or ARIA role is `article`."""
    return element.name == "article" or element.attributes.get("role") == "article"


def has_content_hint(element: Element) -> bool:
    """Return whether the element's classes or id suggest body text."""
    return not _CONTENT_WORDS.isdisjoint(_words(element))


def has_sidebar_hint(element: Element) -> bool:
    """Return whether the element's classes or id suggest a sidebar or other secondary content."""
    return not _SIDEBAR_WORDS.isdisjoint(_words(element))


def _has_story_hint(element: Element) -> bool:
    return not _STORY_WORDS.isdisjoint(_words(element))


def _boilerplate_markers(element: Element, is_code: bool) -> set[str]:
    """Return the tag, role, and class or id words that mark the element as boilerplate.

    Classes and ids are ignored on headings, and in code blocks, where a class such as `comment` is
    only syntax highlighting.
    """
    markers = {element.name} & _BOILERPLATE_TAGS | {
        element.attributes.get("role")
    } & _BOILERPLATE_ROLES
    if is_code or element.name in HEADINGS:
        return markers
    return markers | _words(element) & _BOILERPLATE_WORDS


def _is_hidden(element: Element) -> bool:
    attributes = element.attributes
    if "hidden" in attributes or attributes.get("aria-hidden") == "true":
        return True
    return "style" in attributes and bool(_HIDDEN_STYLE.search(attributes["style"]))


def _words(element: Element) -> set[str]:
    """Split each class and id into words, stopping at a state word such as `has` in `has-menu`."""
    words = set()
    for name in element.attributes.keys() & {"class", "id"}:
        for value in element.attributes[name].split():
            for word in map(str.lower, _NAME_WORD.findall(value)):
                parts = _BOILERPLATE_SUBSTRING.split(word)
                if parts[0] in _STATE_WORDS:
                    break
                words.update([word], parts[1::2])
    return words
