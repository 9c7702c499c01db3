"""Compute classifier features from a block's text, markup and position in the page."""

import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

from citydesk.llm.html_blocks import Block, Element

# A block of this many characters counts as a full paragraph.
_PARAGRAPH_CHARS = 400

_SENTENCE_ENDS = tuple('.!?…。"”»')

# Comment section headings in English, French, German and Spanish. Those in the first capture
# group are ambiguous, as they can also be section headings in an article.
_COMMENTS_HEADING = re.compile(
    r"(replies|responses)|[\d ]*(?:reader |user )?(?:comments?|replies|responses"
    r"|leave a (?:comment|reply)|commentaires?|kommentare?|comentarios?)[\d ():]*",
    re.I,
)
_SUBHEADINGS = ("h2", "h3", "h4", "h5", "h6")

# Contribution to the comments hint when no section with the same heading level follows.
_LAST_SECTION_HINT = 0.3

# Minimum weight of text when scoring the main container, however strong its boilerplate hints.
_MIN_CONTAINER_WEIGHT = 0.02

# Score multipliers for the container of the first sentence after the headline, and for elements
# marked up as an article.
_LEAD_BONUS = 5
_ARTICLE_MARKUP_BONUS = 3


class Features(NamedTuple):
    """A block's features, each between 0 and 1, or a model's weights for them."""

    bias: float
    in_furniture_tag: float
    container_name: float
    paragraph_name: float
    under_comments_heading: float
    in_main_container: float
    is_headline: float
    length: float
    ends_sentence: float
    link_share: float


class _BoilerplateHints(NamedTuple):
    """Boilerplate signals from the markup around a block."""

    in_furniture_tag: float = 0
    container_name: float = 0
    paragraph_name: float = 0
    under_comments_heading: float = 0


def _normalized_length(n_chars: int) -> float:
    return min(n_chars / _PARAGRAPH_CHARS, 1)


def _with_descendants(roots: set[Element], elements: list[Element]) -> set[Element]:
    subtree_elements = set(roots)
    for element in elements:
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _find_container(block: Block) -> Element:
    """Return the nearest enclosing element that is marked as an article or contains other text."""
    element = block.element
    while (
        element.parent and not element.is_article and element.n_chars == len(block.text)
    ):
        element = element.parent
    return element


def _element_hints(
    elements: list[Element], has_subheading_for_headline: bool
) -> dict[Element, _BoilerplateHints]:
    """Compute each element's boilerplate hints from its own and its ancestors' tags and names.

    Hints are ignored on elements that wrap the main content, as some layouts and forms do.
    """

    def is_wrapper(element: Element) -> bool:
        is_content_candidate = (
            element.may_hold_article or 2 * element.n_chars > elements[0].n_chars
        )
        is_page_container = element.holds_main or element.tag in ("html", "body")
        has_fallback_headline = has_subheading_for_headline and element.holds_subheading
        return is_page_container or (
            is_content_candidate and (element.holds_headline or has_fallback_headline)
        )

    hints = {None: _BoilerplateHints()}
    for element in elements:
        hints[element] = parent_hints = hints[element.parent]
        if element.tag == "p" and element.name_hint:
            hints[element] = parent_hints._replace(paragraph_name=element.name_hint)
        elif (element.is_furniture or element.name_hint) and not is_wrapper(element):
            in_boilerplate_tag = parent_hints.in_furniture_tag or element.is_furniture
            hints[element] = _BoilerplateHints(
                in_boilerplate_tag, max(parent_hints.container_name, element.name_hint)
            )
    return hints


def _comments_hints(blocks: list[Block]) -> Iterator[float]:
    """Yield each block's likelihood of being a user comment, based on the preceding heading."""
    hint, end = 0, 0
    for i, block in enumerate(blocks):
        tag = block.element.tag
        if (
            i >= end
            and tag in _SUBHEADINGS
            and (match := _COMMENTS_HEADING.fullmatch(block.text))
        ):
            depth = _find_container(block).depth
            end = i + 1
            is_last = True
            while end < len(blocks) and blocks[end].shared_depth >= depth:
                if not (is_last := blocks[end].element.tag != tag):
                    break
                end += 1
            hint = (1 - _LAST_SECTION_HINT) * (
                not match[1]
            ) + _LAST_SECTION_HINT * is_last
        yield hint if i < end else 0


def _block_hints(
    blocks: list[Block], elements: list[Element]
) -> list[_BoilerplateHints]:
    hints = _element_hints(elements, has_subheading_for_headline=False)
    if all(
        any(hints[block.element])
        for block in blocks
        if block.element.tag in ("h1", "h2")
    ):
        hints = _element_hints(elements, has_subheading_for_headline=True)

    def combine_hints(block: Block, comments_hint: float) -> _BoilerplateHints:
        """Combine a block's hints, downweighting the paragraph name hint for longer text."""
        in_boilerplate_tag, container_hint, paragraph_hint, _ = hints[block.element]
        length_decay = (1 - _normalized_length(len(block.text))) ** 2
        return _BoilerplateHints(
            in_boilerplate_tag,
            container_hint,
            paragraph_hint * length_decay,
            comments_hint,
        )

    return list(map(combine_hints, blocks, _comments_hints(blocks)))


def _find_lead_container(blocks: list[Block]) -> Element | None:
    """Return the container of the first sentence with low link density after the headline."""
    tags = [block.element.tag for block in blocks]
    headline_index = next(
        (tags.index(tag) for tag in ("h1", "h2") if tag in tags), len(tags)
    )
    sentences = (
        block
        for block in blocks[headline_index + 1 :]
        if block.text.endswith(_SENTENCE_ENDS)
    )
    return next(
        (_find_container(block) for block in sentences if block.link_share < 0.5), None
    )


def _main_container_elements(
    blocks: list[Block], block_hints: list[_BoilerplateHints], elements: list[Element]
) -> set[Element]:
    """Return the elements in the highest-scoring text container and its similar siblings."""
    text_scores = Counter()
    lead_container = _find_lead_container(
        [block for block, hints in zip(blocks, block_hints) if max(hints) < 1]
    )
    for block, hints in zip(blocks, block_hints):
        weight = max(1 - max(hints), _MIN_CONTAINER_WEIGHT) * (1 - block.link_share)
        weighted_chars = len(block.text) * weight
        container = _find_container(block)
        text_scores[container] += weighted_chars
        if container.parent:
            text_scores[container.parent] += weighted_chars / 2
    if not text_scores:
        return set()

    def score_container(element: Element) -> float:
        has_article_markup = element.is_article or element.in_article
        return (
            text_scores[element]
            * _LEAD_BONUS ** (element is lead_container)
            * _ARTICLE_MARKUP_BONUS**has_article_markup
        )

    best = article = max(text_scores, key=score_container)
    while article and article.tag != "article":
        article = article.parent
    if article or not (best.classes or best.tag == "section"):
        return _with_descendants({article or best}, elements)
    sibling_key = (best.parent, best.tag, best.classes)
    siblings = (
        elem
        for elem in elements
        if (elem.parent, elem.tag, elem.classes) == sibling_key
    )
    text_containers = {
        elem
        for elem in siblings
        if elem in text_scores or elem.n_chars >= _PARAGRAPH_CHARS / 4
    }
    return _with_descendants(text_containers, elements)


def block_features(blocks: list[Block], elements: list[Element]) -> list[Features]:
    """Return the features of every block, followed by inset features for blocks with insets."""
    block_hints = _block_hints(blocks, elements)
    main_elements = _main_container_elements(blocks, block_hints, elements)
    features_per_block = [
        Features(
            1,
            *hints,
            in_main_container=block.element in main_elements,
            is_headline=block.element.tag == "h1",
            length=_normalized_length(len(block.text)),
            ends_sentence=block.text.endswith(_SENTENCE_ENDS),
            link_share=block.link_share,
        )
        for block, hints in zip(blocks, block_hints)
    ]
    return features_per_block + [
        features._replace(
            container_name=max(features.container_name, block.inset_hint),
            length=_normalized_length(len(block.text) - len(block.bare_text)),
        )
        for block, features in zip(blocks, features_per_block)
        if block.inset_hint
    ]
