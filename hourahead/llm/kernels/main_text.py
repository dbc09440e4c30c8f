"""Extract a page's main content by scoring its element tree.

Explicitly marked boilerplate is removed first. Each remaining paragraph is scored by length and
comma count. Scores propagate to its ancestors, whose totals are penalized by link density.
The top-scoring container is kept, along with any siblings that appear to be part of the article.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from itertools import groupby, takewhile

import pyarrow as pa

from hourahead.llm.kernels.furniture import (
    PROSE_CHARS,
    find_boilerplate,
    has_content_hint,
    has_sidebar_hint,
    is_article,
    is_main,
)
from hourahead.llm.kernels.html_tree import (
    BLOCKS,
    HEADINGS,
    Element,
    Page,
    TextRun,
    parse,
)

# Comment section headings in English, German, French and Spanish.
_COMMENTS_HEADING = re.compile(
    r"\W*(\d+ )?(reader )?(comments?|kommentare|commentaires|comentarios)[\W\d]*"
    r"|(\d+|reader) (responses|replies)|(responses|replies) \(\d+\)|leave a (comment|reply)",
    re.IGNORECASE,
)
_COPYRIGHT_NOTICE = re.compile(r"©|copyright\b|all rights reserved", re.IGNORECASE)
_COMMAS = ",،、，"
_SENTENCE_TERMINATORS = (".", "!", "?", "。")
# Elements that structure text within an article, and so are never the article container.
_TEXT_TAGS = HEADINGS | set(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)

# The fraction of a paragraph's score added to its container, the container's parent, and so on.
_ANCESTOR_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
_FULL_PARAGRAPH_CHARS = 25
# Score multipliers for containers marked up as an article, or with a name that hints at content.
_DECLARED_BONUS, _HINTED_BONUS = 3, 1.5
_SIBLING_SCORE_RATIO = 0.2
# Comments, teasers and anything outside an explicitly marked article keep this fraction of their
# score, so that they are selected only if the page has almost no other content.
_OUTSIDE_SCORE_RATIO = 0.02
_MAX_BYLINES = 3
# Without a shared class, this many entries are needed to distinguish them from layout elements.
_MIN_UNNAMED_ENTRIES = 3
_MENU_LINK_DENSITY = 0.6


@dataclass(slots=True)
class _Paragraph:
    text: str
    element: Element
    link_chars: int
    number: int


def extract_article_texts(sources: pa.Array) -> pa.Array:
    """Extract the main text of each page."""
    return pa.array(
        [extract_article_text(source) for source in sources.to_pylist()], pa.string()
    )


def extract_article_text(source: str) -> str:
    """Return the article's text blocks in document order, separated by blank lines ("" if none)."""
    page = parse(source)
    boilerplate = page.within(find_boilerplate(page))
    paragraphs = _build_paragraphs(
        run for run in page.runs if run.element not in boilerplate
    )
    tree = _ScoredTree(page, _drop_comment_sections(page, paragraphs))
    article = page.within(tree.article())
    content = article - page.within([*tree.menus(), *tree.replies(article)])
    return "\n\n".join(
        paragraph.text for paragraph in tree.paragraphs if paragraph.element in content
    )


class _ScoredTree:
    def __init__(self, page: Page, paragraphs: list[_Paragraph]):
        self.page, self.paragraphs = page, paragraphs
        self.chars = page.totals((p.element, len(p.text)) for p in paragraphs)
        self.link_chars = page.totals((p.element, p.link_chars) for p in paragraphs)
        self.n_paragraphs = page.totals((p.element, 1) for p in paragraphs)
        self.small_print = {p.element for p in paragraphs if _is_copyright_notice(p)}
        self.titles = page.totals((e, 1) for e in self.chars if e.name == "h1")
        self.openings = _first_paragraph_by_element(paragraphs)
        self.entries = self._entries()

        # Treat a wrapper and the child that holds all of its text as a single container.
        outermost = {}
        self.innermost = {}
        multipliers = Counter()
        for element in filter(self.chars.get, page.elements):
            is_wrapped = self.chars[element] == self.chars[element.parent]
            outer = outermost[element] = (
                outermost[element.parent] if is_wrapped else element
            )
            self.innermost[outer], multipliers[outer] = element, max(
                multipliers[outer], _score_multiplier(element)
            )

        raw_scores = Counter()
        for paragraph, score in self._earnings():
            container = self._container_of(paragraph)
            for weight in _ANCESTOR_WEIGHTS:
                raw_scores[outermost[container]] += weight * score
                if (container := outermost[container].parent) is None:
                    break
        self.scores = Counter(
            {
                e: raw * (1 - self._link_density(e)) * multipliers[e]
                for e, raw in raw_scores.items()
            }
        )

    def article(self) -> list[Element]:
        """Return the top-scoring container and the siblings that are part of the same article."""
        best = max(self.scores, key=self.scores.get, default=None)
        if best is None or self.scores[best] <= 0:
            return []
        threshold = _SIBLING_SCORE_RATIO * self.scores[best]
        ancestors, best = list(_self_and_ancestors(self.innermost[best])), self._widen(
            best
        )
        main_elements = (
            e for e in ancestors if is_main(e) and self.chars[e] <= self.chars[best]
        )
        semantic_container = next(filter(is_article, ancestors), None) or next(
            main_elements, None
        )
        best = semantic_container or best
        siblings = [
            e for e in self.page.elements if e.parent is best.parent and self.chars[e]
        ]
        if semantic_container:
            titles = [e for e in siblings[: siblings.index(best)] if e.name == "h1"]
            sections = [
                e
                for e in siblings
                if _are_similar_sections(e, best) and self.scores[e] >= threshold
            ]
            return [best, *titles, *sections]
        parts = [e for e in siblings if e is best or self._belongs(e, best, threshold)]
        between = siblings[siblings.index(parts[0]) : siblings.index(parts[-1])]
        return [*parts, *(element for element in between if element.name == "table")]

    def menus(self) -> list[Element]:
        """Return the blocks with high link density and no prose."""
        n_links = self.page.count(lambda element: element.name == "a")
        prose_counts = self.page.totals(
            (p.element, 1) for p in filter(_is_prose, self.paragraphs)
        )
        link_only_blocks = (
            p.element for p in self.paragraphs if p.link_chars == len(p.text)
        )
        buttons = {
            e for e in link_only_blocks if e.name == "div" and self.n_paragraphs[e] == 1
        }
        return [
            element
            for element, count in n_links.items()
            if element.name in BLOCKS
            and (element in buttons or count >= (3 if element.name == "p" else 2))
            and self._link_density(element) > _MENU_LINK_DENSITY
            and not prose_counts[element]
            and not is_article(element)
        ]

    def replies(self, article: set[Element]) -> list[Element]:
        """Return reader comments, even within `article`: attributed entries that follow its body."""
        entry_elements = self.page.within(self.entries)
        prose = [p for p in self.paragraphs if _is_prose(p)]
        prose_counts = self.page.totals((p.element, 1) for p in prose)
        body = [
            p for p in prose if p.element not in entry_elements and p.element in article
        ]
        if sum(len(paragraph.text) for paragraph in body) <= PROSE_CHARS:
            return []

        def is_reply(entry: Element) -> bool:
            first = self.openings[entry]
            has_author_link = first.link_chars > 0 and first.element.name not in (
                *HEADINGS,
                "td",
            )
            return first.number > body[-1].number and (
                has_author_link or is_article(entry)
            )

        return [
            entry for entry in self.entries if prose_counts[entry] and is_reply(entry)
        ]

    def _earnings(self) -> Iterable[tuple[_Paragraph, float]]:
        """Yield each paragraph with its score, penalized by link density and location in the page."""
        semantic_containers = [
            element for element in self.chars if is_article(element) or is_main(element)
        ]
        prose_counts = self.page.totals(
            (p.element, 1) for p in filter(_is_prose, self.paragraphs)
        )
        article = self.page.within(
            e for e in semantic_containers if self.titles[e] and prose_counts[e]
        )
        semantic_content = self.page.within(semantic_containers)
        entry_elements = self.page.within(self.entries)
        for paragraph in self.paragraphs:
            element = paragraph.element
            if element in semantic_content or not _is_copyright_notice(paragraph):
                score = _score_text(paragraph.text) * (
                    1 - paragraph.link_chars / len(paragraph.text)
                )
                is_outside_article = (
                    element in entry_elements or article and element not in article
                )
                yield paragraph, score * (
                    _OUTSIDE_SCORE_RATIO if is_outside_article else 1
                )

    def _entries(self) -> list[Element]:
        """Find similar siblings that each have a byline or linked title, e.g. comments and teasers.

        Comments follow the article, so only linked titles count before the first prose paragraph.
        """
        byline_counts = self.page.totals(
            (p.element, 1) for p in self.paragraphs if _is_byline(p)
        )
        first_prose_index = next(
            (p.number for p in self.paragraphs if _is_prose(p)), math.inf
        )
        sibling_groups = defaultdict(list)
        for element in (e for e, count in self.n_paragraphs.items() if count > 1):
            is_named = "class" in element.attributes or element.name in (
                "article",
                "li",
            )
            if is_named or _is_byline(self.openings[element]):
                signature = (
                    element.parent,
                    element.name,
                    element.attributes.get("class"),
                )
                sibling_groups[
                    signature, 2 if is_named else _MIN_UNNAMED_ENTRIES
                ].append(element)

        def is_entry(element: Element) -> bool:
            first = self.openings[element]
            is_candidate = first.number > first_prose_index or first.link_chars > 0
            return is_candidate and 0 < byline_counts[element] <= _MAX_BYLINES

        return [
            element
            for (_, min_size), group in sibling_groups.items()
            if len(group) >= min_size and all(map(is_entry, group))
            for element in group
            if not self.titles[element]
        ]

    def _container_of(self, paragraph: _Paragraph) -> Element:
        element = paragraph.element
        is_container = (
            self.n_paragraphs[element] > 1
            or _score_multiplier(element) > 1
            and element.name != "p"
        )
        return element if is_container or element.parent is None else element.parent

    def _widen(self, best: Element) -> Element:
        """Walk up past lists, quotes and wrappers to the first container with sibling text."""
        while best.parent is not None:
            is_text_or_inline = best.name in _TEXT_TAGS or best.name not in BLOCKS
            if not is_text_or_inline and self.chars[best.parent] > self.chars[best]:
                break
            best = best.parent
        return best

    def _belongs(self, sibling: Element, best: Element, threshold: float) -> bool:
        if sibling in self.small_print or has_sidebar_hint(sibling):
            return False
        is_title = (
            self.n_paragraphs[sibling] == 1
            and self.openings[sibling].element.name == "h1"
        )
        is_header = (
            sibling.name in ("header", "hgroup")
            or is_title
            and has_content_hint(sibling)
        )
        if is_header or sibling.name in _TEXT_TAGS:
            return self._link_density(sibling) < _MENU_LINK_DENSITY
        if self._link_density(sibling) > _MENU_LINK_DENSITY / 2:
            return False
        is_similar = _are_similar_sections(sibling, best) or self._open_alike(
            sibling, best
        )
        return is_similar or self.scores[sibling] >= threshold

    def _open_alike(self, left: Element, right: Element) -> bool:
        """Return whether both have the same tag, attributes and leading subheading level."""
        signatures = [
            (e.name, e.attributes, self.openings[e].element.name) for e in (left, right)
        ]
        return signatures[0] == signatures[1] and signatures[0][2] in HEADINGS - {"h1"}

    def _link_density(self, element: Element) -> float:
        return self.link_chars[element] / max(1, self.chars[element])


def _score_text(text: str) -> float:
    score = 1 + sum(map(text.count, _COMMAS)) + min(len(text) / 100, 3)
    return score * min(1, len(text) / _FULL_PARAGRAPH_CHARS)


def _is_prose(paragraph: _Paragraph) -> bool:
    """Return whether the paragraph has enough non-link text; sentences have a lower threshold."""
    non_link_chars = len(paragraph.text) - paragraph.link_chars
    is_sentence = (
        paragraph.text.endswith(_SENTENCE_TERMINATORS)
        and paragraph.element.name not in HEADINGS
    )
    return non_link_chars > (PROSE_CHARS // 10 if is_sentence else PROSE_CHARS)


def _is_byline(paragraph: _Paragraph) -> bool:
    is_label = (
        paragraph.element.name not in _TEXT_TAGS
        and 2 * len(paragraph.text) < PROSE_CHARS
    )
    return is_label or 2 * paragraph.link_chars > len(paragraph.text)


def _is_copyright_notice(paragraph: _Paragraph) -> bool:
    return len(paragraph.text) < 2 * PROSE_CHARS and bool(
        _COPYRIGHT_NOTICE.match(paragraph.text)
    )


def _score_multiplier(element: Element) -> float:
    if is_article(element) or is_main(element):
        return _DECLARED_BONUS
    return _HINTED_BONUS if has_content_hint(element) else 1


def _are_similar_sections(left: Element, right: Element) -> bool:
    """Return whether both are sections with the same tag and class, as in a split article."""
    signatures = [
        (element.name, element.attributes.get("class")) for element in (left, right)
    ]
    return signatures[0] == signatures[1] and (
        left.name in ("article", "section") or bool(signatures[0][1])
    )


def _build_paragraphs(runs: Iterable[TextRun]) -> list[_Paragraph]:
    paragraphs = []
    for _, group in groupby(runs, lambda run: run.paragraph):
        parts = list(group)
        if text := " ".join("".join(run.text for run in parts).split()):
            link_text = " ".join(
                " ".join(run.text for run in parts if run.is_link).split()
            )
            link_chars = min(len(link_text), len(text))
            paragraphs.append(
                _Paragraph(text, parts[0].element.block, link_chars, len(paragraphs))
            )
    return paragraphs


def _first_paragraph_by_element(
    paragraphs: list[_Paragraph],
) -> dict[Element, _Paragraph]:
    """Map each element that contains text to its first paragraph."""
    first = {}
    for paragraph in paragraphs:
        for element in takewhile(
            lambda e: e not in first, _self_and_ancestors(paragraph.element)
        ):
            first[element] = paragraph
    return first


def _drop_comment_sections(
    page: Page, paragraphs: list[_Paragraph]
) -> list[_Paragraph]:
    """Leave out a heading such as "3 comments" and all that follows it in the same container."""
    last_index = defaultdict(int)
    for index, paragraph in enumerate(paragraphs):
        last_index[paragraph.element] = index
    for element in reversed(page.elements):
        last_index[element.parent] = max(
            last_index[element.parent], last_index[element]
        )

    filtered, skip_through = [], -1
    for index, paragraph in enumerate(paragraphs):
        is_subheading = (
            paragraph.element.name in HEADINGS and paragraph.element.name != "h1"
        )
        if is_subheading and _COMMENTS_HEADING.fullmatch(paragraph.text):
            skip_through = max(skip_through, last_index[paragraph.element.parent])
        if index > skip_through:
            filtered.append(paragraph)
    return filtered


def _self_and_ancestors(element: Element | None) -> Iterable[Element]:
    while element is not None:
        yield element
        element = element.parent
