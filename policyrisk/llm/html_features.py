"""Per-block features for the main text classifier.

The base features are the word count and link density of a block and its two neighbours (Kohlschütter,
Fankhauser and Nejdl, 2010). These cannot distinguish a short paragraph from a notice, or a user comment
from the article, so they are combined with structural features from the surrounding markup.
"""

import re
from bisect import bisect_left
from collections import Counter
from itertools import accumulate

import numpy as np

from policyrisk.llm.html_blocks import CONTAINER_TAGS, HEADINGS, Element, Page

FEATURES = (
    "words",
    "link_density",
    "words_before",
    "link_density_before",
    "words_after",
    "link_density_after",
    "in_furniture",
    "in_story",
    "in_marked_article",
    "story_is_whole_page",
    "is_headline",
    "after_discussion_starts",
    "is_paragraph",
    "is_heading",
)

# Tags, ARIA roles and class or id tokens that indicate boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav search".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
DISCUSSION_WORDS = frozenset(
    "comment commentlist comments discussion disqus replies reply respond".split()
)
BOILERPLATE_WORDS = DISCUSSION_WORDS | frozenset(
    """ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb breadcrumbs
    byline consent cookie cookies copyright disclaimer foot footer gdpr header login masthead menu meta modal
    nav navbar navigation newsletter notice pager pagination paywall popular popup promo recommended related
    search share sharing side sidebar signup skip social sponsor sponsored subscribe tags toolbar topbar
    trending widget""".split()
)
# Tokens that indicate a content container, and prefixes of modifier classes, which are ignored.
CONTENT_WORDS = frozenset("article content entry main post story".split())
MODIFIER_CLASS_PREFIXES = ("has-", "with-", "no-", "category-", "tag-")

NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
DISCUSSION_TITLE_PATTERN = re.compile(
    r"(\d+ )?(readers?'? |user )?(comments?|responses|replies|kommentare|commentaires|comentarios)"
    r"( \(\d+\))?:?|(leave|add|post) a (comment|reply)",
    re.IGNORECASE,
)

# Maximum distance in blocks from a headline to the main content, allowing for e.g. a byline and a date.
MAX_HEADLINE_DISTANCE = 3

# Minimum number of non-link words for a section to count as body text.
SECTION_WORDS = 40


def extract_block_features(page: Page) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per block."""
    blocks, layout = page.blocks, _Layout(page)
    content = layout.find_story()
    headline_idx = layout.headline_of(content)
    discussion_start = layout.discussion_in(content)
    content_indices = layout.blocks_of(content, headline_idx)
    is_article = _is_article(content)
    is_whole_page = content.parent is None
    text_features = [
        (0, 0.0),
        *((block.n_words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    rows = []
    for i, block in enumerate(blocks):
        in_content = i in content_indices
        tag = block.element.tag
        context_features = (
            block.element in layout.furniture,
            in_content,
            in_content and is_article,
            is_whole_page,
        )
        role_features = (
            i == headline_idx,
            i >= discussion_start,
            tag == "p",
            tag in HEADINGS,
        )
        rows.append(
            text_features[i + 1]
            + text_features[i]
            + text_features[i + 2]
            + context_features
            + role_features
        )
    return np.array(rows, np.float64).reshape(-1, len(FEATURES))


class _Layout:
    """Identifies a page's boilerplate elements and its main content container."""

    def __init__(self, page: Page):
        self.page = page
        self.words = [block.n_words * (1 - block.link_density) for block in page.blocks]
        self.words_before = [0, *accumulate(self.words)]
        self.titles = [
            i for i, block in enumerate(page.blocks) if block.element.tag == "h1"
        ]
        self.names = {element: self._name_words(element) for element in page.elements}
        self.has_menu = any(block.link_density == 1 for block in page.blocks)

        self.around_article = set()
        self.around_hint = set()
        for element in reversed(page.elements):
            is_lead_article = _is_article(element) and self._has_title(element)
            if element in self.around_article or _is_main(element) or is_lead_article:
                self.around_article.update((element, element.parent))
            has_content_hint = _is_article(element) or (
                self.names[element] and self.names[element] <= CONTENT_WORDS
            )
            if element in self.around_hint or has_content_hint:
                self.around_hint.add(element.parent)
        self.furniture, self.article = set(), {None: None}
        for element in page.elements:
            current_article = element if _is_article(element) else None
            self.article[element] = self.article[element.parent] or current_article
            if (
                element.parent in self.furniture
                or self._is_furniture(element)
                or self._is_reply(element)
            ):
                self.furniture.add(element)

    def _name_words(self, element: Element) -> set[str]:
        if not element.attributes:
            return set()
        names = element.attributes.get("class", "").split()
        if "id" in element.attributes and not self._is_anchor(element):
            names.append(element.attributes["id"])
        return _tokenize_name(
            " ".join(
                name for name in names if not name.startswith(MODIFIER_CLASS_PREFIXES)
            )
        )

    def _is_anchor(self, element: Element) -> bool:
        """Return whether the id, such as ``related-work``, is just a slug of the element's leading heading."""
        if element.tag != "section" or element.first == element.end:
            return element.tag in HEADINGS
        first_block = self.page.blocks[element.first]
        id_tokens = _tokenize_name(element.attributes["id"])
        has_heading = (
            first_block.element.tag in HEADINGS
            and first_block.element.parent is element
        )
        is_topic = not (id_tokens <= BOILERPLATE_WORDS or id_tokens & DISCUSSION_WORDS)
        n_words = self.words_before[element.end] - self.words_before[element.first + 1]
        return (
            has_heading
            and is_topic
            and n_words >= SECTION_WORDS
            and id_tokens == _tokenize_name(first_block.text)
        )

    def _is_reply(self, element: Element) -> bool:
        """Detect a comment (per the HTML standard) or teaser: an article starting well into another article."""
        outer = self.article[element.parent]
        if (
            element.tag != "article"
            or outer is None
            or CONTENT_WORDS & self.names[element]
        ):
            return False
        n_words = self.words_before[element.first] - self.words_before[outer.first]
        follows_body_text = (
            element.first - outer.first > MAX_HEADLINE_DISTANCE
            and n_words >= SECTION_WORDS
        )
        return (
            follows_body_text
            and self._has_title(outer)
            and not self._has_title(element)
        )

    def _has_title(self, element: Element, lookback: int = 0) -> bool:
        return bisect_left(self.titles, element.first - lookback) < bisect_left(
            self.titles, element.end
        )

    def _is_furniture(self, element: Element) -> bool:
        """Detect boilerplate, ignoring forms and classes such as ``sidebar-layout`` that wrap the whole page."""
        is_landmark = (
            element.tag in BOILERPLATE_TAGS
            or element.attributes.get("role") in BOILERPLATE_ROLES
        )
        if not (
            is_landmark
            or element.tag == "form"
            or BOILERPLATE_WORDS & self.names[element]
        ):
            return False
        n_words = self.words_before[element.end] - self.words_before[element.first]
        has_most_words = 2 * n_words > self.words_before[-1]
        if is_landmark:
            return not (element in self.around_article and has_most_words)
        contains_content_hint = (
            element in self.around_hint and not DISCUSSION_WORDS & self.names[element]
        )
        has_all_blocks = element.end - element.first == len(self.words)
        is_page_form = (
            element.tag == "form"
            and has_all_blocks
            and self.has_menu
            and n_words >= SECTION_WORDS
        )
        is_wrapper = has_most_words and (
            contains_content_hint or is_page_form or self._has_title(element)
        )
        return not (element in self.around_article or is_wrapper)

    def find_story(self) -> Element:
        """Find the container with the most body text in its nearest descendants, or its enclosing article."""
        root = self.page.elements[0]
        containers = {root: root}
        for element in self.page.elements[1:]:
            is_semantic = _is_article(element) or _is_main(element)
            is_container = is_semantic or (
                element.tag in CONTAINER_TAGS and element.end - element.first > 1
            )
            containers[element] = (
                element if is_container else containers[element.parent]
            )

        word_counts = Counter()
        for block, n_words in zip(self.page.blocks, self.words):
            if block.element not in self.furniture:
                word_counts[
                    self.article[block.element] or containers[block.element]
                ] += n_words
        scores = word_counts.copy()
        for element, n_words in word_counts.items():
            if element is not root:
                scores[containers[element.parent]] += n_words * (
                    1 if element.tag == "section" else 0.5
                )

        def score_candidate(element: Element) -> tuple[float, int]:
            has_title = (
                self._has_title(element, MAX_HEADLINE_DISTANCE) and element is not root
            )
            has_content_hint = _is_main(element) or bool(
                CONTENT_WORDS & self.names[element]
            )
            boost_exponent = (
                has_title
                + has_content_hint
                + _is_article(element) * (2 + 2 * has_title)
            )
            return scores[element] * 3**boost_exponent, element.first - element.end

        return max(scores, key=score_candidate, default=root)

    def headline_of(self, content: Element) -> int | None:
        """Return the index of the content's first ``h1``, its leading heading, or an ``h1`` shortly before it."""
        title_idx = bisect_left(self.titles, content.first)
        if self._has_title(content):
            candidates = self.titles[title_idx : bisect_left(self.titles, content.end)]
            non_boilerplate = [
                i
                for i in candidates
                if self.page.blocks[i].element not in self.furniture
            ]
            return (
                non_boilerplate[0]
                if non_boilerplate
                else candidates[0] if content.parent else None
            )
        if (
            content.parent
            and self.page.blocks[content.first].element.tag in HEADINGS
            and _is_article(content)
        ):
            return content.first
        if self._has_title(content, MAX_HEADLINE_DISTANCE):
            title = self.page.blocks[self.titles[title_idx - 1]].element
            return None if title in self.furniture else self.titles[title_idx - 1]
        return None

    def blocks_of(self, content: Element, headline_idx: int | None) -> set[int]:
        """Return content block indices from the headline on, including matching siblings that share a headline."""
        indices = set(range(content.first, content.end))
        if headline_idx is not None:
            indices.update(range(headline_idx, content.first))
        shares_headline = any(
            self.page.blocks[i].element.parent is content.parent for i in self.titles
        )
        if shares_headline and content.attributes and not _is_article(content):
            signature = (content.parent, content.tag, content.attributes)
            for element in self.page.elements:
                if (element.parent, element.tag, element.attributes) == signature:
                    indices.update(range(element.first, element.end))
        return indices

    def discussion_in(self, content: Element) -> int:
        """Return the index of a heading like "3 comments" after the content starts, or the block count if none."""
        blocks = self.page.blocks
        start = content.first + MAX_HEADLINE_DISTANCE
        heading_indices = (
            i for i in range(start, len(blocks)) if blocks[i].element.tag in HEADINGS
        )
        candidates = (
            i for i in heading_indices if blocks[i].element not in self.furniture
        )
        return next(
            (
                i
                for i in candidates
                if DISCUSSION_TITLE_PATTERN.fullmatch(blocks[i].text)
            ),
            len(blocks),
        )


def _tokenize_name(name: str) -> set[str]:
    return {word.lower() for word in NAME_WORD_PATTERN.findall(name)}


def _is_article(element: Element) -> bool:
    if not (attributes := element.attributes):
        return element.tag == "article"
    return (
        "article" in (element.tag, attributes.get("role"))
        or attributes.get("itemprop") == "articleBody"
    )


def _is_main(element: Element) -> bool:
    return "main" in (element.tag, element.attributes.get("role"))
