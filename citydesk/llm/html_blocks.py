"""Segment possibly malformed HTML into blocks of visible text and their enclosing elements."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag groups: block-level elements, void elements, elements with no readable text, and the
# open elements that each start tag implicitly closes.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol "
    "p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
CLOSED_BY = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags and class, id or role keywords that indicate boilerplate or main content.
BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert alertdialog aside banner "
    "breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo cookie "
    "cookies copyright dialog disclaimer discussion disqus foot footer gdpr header legal login "
    "masthead menu menubar modal nav navbar navigation newsletter notice overlay pager pagination "
    "paywall popup promo rail recommended related replies reply respond search share sharing side "
    "sidebar signup social sponsor sponsored subscribe toolbar topbar trending widget".split()
)
ARTICLE_TAGS = frozenset(["article", "main"])
ARTICLE_WORDS = frozenset("article articlebody content entry main post story".split())

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.I)
# Class names such as "has-sidebar" or "tag-social" describe an element's contents, not its role.
_DESCRIPTIVE_NAME = re.compile(r"(?<!\S)(?:category|has|no|tag|with|without)[-_]\S*")
# A character reference far outside the Unicode range, too long for the standard library to parse.
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_COMMENT = re.compile(r"<!--(?:-?>|.*?--!?>)", re.S)


@dataclass(eq=False)
class Element:
    """An HTML element. `n_chars` and the `holds_*` flags include all descendants.

    `is_furniture` flags a boilerplate tag. `name_hint` is the highest squared fraction of
    boilerplate words in any of its names: 1 for `cookie-notice`, 0.25 for `social-history`.
    `may_hold_article` allows for mixed signals, as in the class `post-header`. `inset_hint` is the
    boilerplate hint for inline markup.
    """

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    depth: int = 0
    is_furniture: bool = False
    name_hint: float = 0
    inset_hint: float = 0
    is_article: bool = False
    may_hold_article: bool = False
    in_article: bool = False
    in_link: bool = False
    is_unseen: bool = False
    n_chars: int = 0
    holds_headline: bool = False
    holds_subheading: bool = False
    holds_main: bool = False


@dataclass
class Block:
    """A text block, its element, and the depth of its common ancestor with the previous block.

    Insets are inline elements with a `name_hint`. They can be removed, leaving `bare_text`.
    """

    text: str
    element: Element
    link_share: float
    shared_depth: int
    bare_text: str
    inset_hint: float

    @property
    def depth(self) -> int:
        """Tree depth, one level deeper if the element also contains other blocks."""
        return self.element.depth + (self.element.n_chars > len(self.text))


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element
) -> Element:
    names = " ".join(
        attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
    )
    words_per_name = [
        {word.lower() for word in _NAME_WORD.findall(name)}
        for name in _DESCRIPTIVE_NAME.sub("", names).split()
    ]
    words = set().union(*words_per_name)
    boilerplate_markers = (words & BOILERPLATE_WORDS) | ({tag} & BOILERPLATE_TAGS)
    is_hidden = "hidden" in attributes or bool(
        _HIDDEN_STYLE.search(attributes.get("style") or "")
    )
    is_article = tag in ARTICLE_TAGS or not words.isdisjoint(ARTICLE_WORDS)
    is_article_header = boilerplate_markers == {"header"} and (
        parent.is_article or parent.in_article
    )
    boilerplate_ratios = (
        len(tokens & BOILERPLATE_WORDS) / len(tokens)
        for tokens in words_per_name
        if tokens
    )
    name_hint = 0 if is_article_header else max(boilerplate_ratios, default=0) ** 2
    return Element(
        tag,
        parent,
        classes=attributes.get("class") or "",
        depth=parent.depth + (tag in BLOCK_TAGS),
        is_furniture=tag in BOILERPLATE_TAGS and not is_article_header,
        name_hint=name_hint,
        inset_hint=0 if tag in BLOCK_TAGS else max(name_hint, parent.inset_hint),
        is_article=(
            name_hint < 1
            if tag in ARTICLE_TAGS
            else is_article and not boilerplate_markers
        ),
        may_hold_article=is_article and "main" not in words,
        in_article=parent.in_article or tag in ARTICLE_TAGS,
        in_link=parent.in_link or (tag == "a" and "href" in attributes),
        is_unseen=parent.is_unseen or is_hidden or tag in NON_TEXT_TAGS,
        holds_headline=tag == "h1",
        holds_subheading=tag == "h2",
        holds_main=tag == "main",
    )


class _Segmenter(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements, self.blocks = [Element("")], []
        self._open, self._open_blocks = self.elements[:], self.elements[:]
        self._n_open = Counter()
        self._least_depth = 0
        self._begin_block()

    def _begin_block(self) -> None:
        self._parts, self._insets, self._n_linked, self._after_break = [], {}, 0, False

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open_blocks[-1]
            link_density = min(self._n_linked / len(text), 1)
            bare_text = text
            inset_hint = max(self._insets.values(), default=0)
            if inset_hint:
                parts = (
                    part
                    for i, part in enumerate(self._parts)
                    if self._insets.get(i) != inset_hint
                )
                bare_text = " ".join("".join(parts).split())
            self.blocks.append(
                Block(
                    text,
                    element,
                    link_density,
                    self._least_depth,
                    bare_text,
                    inset_hint,
                )
            )
            element.n_chars += len(text)
            self._least_depth = element.depth
        self._begin_block()

    def _close(self, tag: str) -> None:
        """Close the innermost open `tag` and any elements still open inside it."""
        while self._open[-1].parent:
            element = self._open.pop()
            if element.tag in BLOCK_TAGS:
                self._end_block()
                self._open_blocks.pop()
                self._least_depth = min(self._least_depth, element.depth - 1)
            self._n_open[element.tag] -= 1
            element.parent.n_chars += element.n_chars
            element.parent.holds_headline |= element.holds_headline
            element.parent.holds_subheading |= element.holds_subheading
            element.parent.holds_main |= element.holds_main
            if element.tag == tag:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            if self._after_break:
                self._end_block()
            self._parts.append(" ")
            self._after_break = True
        elif (
            tag in BLOCK_TAGS
            and self._open[-1].is_unseen == self._open_blocks[-1].is_unseen
        ):
            self._end_block()
            while self._open_blocks[-1].tag in ("p", *CLOSED_BY.get(tag, ())):
                self._close(self._open_blocks[-1].tag)
        if tag not in VOID_TAGS:
            self.elements.append(
                element := _build_element(tag, dict(attrs), self._open[-1])
            )
            self._open.append(element)
            self._n_open[tag] += 1
            if tag in BLOCK_TAGS:
                self._open_blocks.append(element)

    def handle_endtag(self, tag):
        if self._n_open[tag]:
            self._close(tag)

    def handle_data(self, data):
        element = self._open[-1]
        if not element.is_unseen:
            if element.inset_hint and not (self._n_open["pre"] or self._n_open["code"]):
                self._insets[len(self._parts)] = element.inset_hint
            self._parts.append(data)
            self._after_break &= data.isspace()
            if element.in_link:
                self._n_linked += len(data.strip())

    def parse_comment(self, i, report=1):
        """Parse a comment as browsers do: `--!>` also ends it, and `<!-->` and `<!--->` are empty."""
        comment = _COMMENT.match(self.rawdata, i)
        return comment.end() if comment else -1

    def parse_marked_section(self, i, report=1):
        """Treat `<![...>` as a comment, like browsers; the standard library raises on unknown ones."""
        return self.parse_bogus_comment(i, report)

    def close(self):
        """Drop an unterminated tag or comment, as browsers do; reparsing it takes quadratic time."""
        if self.rawdata.startswith("<") and self.rawdata != "<":
            self.rawdata = ""
        super().close()
        self._close("")
        self._end_block()


def segment(html: str) -> tuple[list[Block], list[Element]]:
    """Parse a page into its text blocks and elements, both in document order."""
    segmenter = _Segmenter()
    segmenter.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html))
    segmenter.close()
    return segmenter.blocks, segmenter.elements
