"""Normalise obfuscated identifiers in text while tracking offsets into the source."""

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Callable
from typing import NamedTuple

# Cyrillic and Greek letters and a few symbols, mapped to their ASCII lookalikes.
HOMOGLYPHS = {
    **dict(zip("аекморстухѕіјһӏԁԛԝ", "aekmopctyxsijhldqw")),
    **dict(zip("АВЕКМНОРСТУХЅІЈ", "ABEKMHOPCTYXSIJ")),
    **dict(zip("αεικνορτυχ", "aeikvoptux")),
    **dict(zip("ΑΒΕΖΗΙΚΜΝΟΡΤΥΧ", "ABEZHIKMNOPTYX")),
    **dict(zip("ɑɡ。−", "ag.-")),
}

# The names of the digits 0 to 9 in English, French, German and Spanish.
DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)

# TLDs that identify "name at host dot tld" as an email address rather than prose.
TOP_LEVEL_DOMAINS = (
    "app biz com dev edu example gov info int invalid mil net org test "
    "ai au br ca ch cn co cz de dk es eu fi fr gr ie io jp kr me mx nl nz pl pt ru se tv uk us za"
)

# TLDs that can also follow "dot" in ordinary prose, so they match only if no word follows.
AMBIGUOUS_TLDS = "at be in is it no to"

# Words after which "dot" is a noun, as in "at the dot com fair".
DETERMINERS = frozenset(
    "a an another any each every her his its my no one our some that the their these this those "
    "your".split()
)

# Spelled-out symbols and their replacements.
SYMBOLS_BY_NAME = {
    "at": "@",
    "dot": ".",
    "point": ".",
    "dash": "-",
    "hyphen": "-",
    "plus": "+",
}

_DIGITS_BY_NAME = {
    name: str(digit)
    for names in DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_DIGITS_BY_NAME["oh"] = "0"

# Digit names that are also common words, so they match only after another digit name.
_AMBIGUOUS_DIGIT_NAMES = ("un", "oh")

_FOLDING_CANDIDATE = re.compile(r"[^\x00-\x7f\xc0-\u024f]")
_INVISIBLE = re.compile(
    r"[\xad\u200b-\u200f\u202a-\u202e\u2060-\u2064\ufe00-\ufe0f\ufeff]+"
)
_BRACKETED_SYMBOL = re.compile(
    r" ?(?:[\[({<] ?(at|dot|[@.]) ?[\])}>]|_(at|dot)_) ?", re.I | re.A
)
_SPELLED_AT = re.compile(
    r" (at|AT|At|@) (?=((?:[A-Za-z0-9-]++(?:\.| \. | (?i:dot) ))+"
    rf"(?i:{TOP_LEVEL_DOMAINS.replace(' ', '|')}|(?:{AMBIGUOUS_TLDS.replace(' ', '|')})(?! \w)))"
    r"(?![\w/-]))"
)
_PLAIN_WORD_BEFORE = re.compile(r"(?:\A|\s)\W*[^\W\d_]*\W*\Z")
_UNAMBIGUOUS_DIGIT = "|".join(
    name for name in _DIGITS_BY_NAME if name not in _AMBIGUOUS_DIGIT_NAMES
)
_SPELLED_DIGITS = re.compile(
    rf"(?<![^\W\d])(?:{_UNAMBIGUOUS_DIGIT})(?:(?:,? |-)?(?:{'|'.join(_DIGITS_BY_NAME)}))*(?![^\W\d])"
)
_DIGIT_NAME = re.compile("|".join(sorted(_DIGITS_BY_NAME, key=len, reverse=True)))
_LETTERS_FOR_DIGITS = re.compile(
    r"[ol](?:(?<=[0-9].)[ol]*+(?![a-z])|(?<![a-z].)[ol]*+(?=[0-9]))"
)
_SPELLED_SYMBOL = re.compile(
    r" (?<=[a-z0-9] )(dot|dash|hyphen|\.) (?=[a-z0-9])| (?<=[0-9] )(point) (?=[0-9])"
    r"|(plus) ?(?=[0-9])"
)


class _AsciiFoldingTable(dict):
    """Lazy `str.translate` table that maps each character to its ASCII lookalike, if any."""

    def __missing__(self, code_point: int) -> str:
        char = chr(code_point)
        folded = unicodedata.normalize("NFKC", char)
        if char.isdecimal():
            folded = str(int(char))
        elif unicodedata.category(char) == "Pd":
            folded = "-"
        folded = HOMOGLYPHS.get(folded, folded)
        self[code_point] = folded if len(folded) == 1 and folded.isascii() else char
        return self[code_point]


_ASCII_FOLDING_TABLE = _AsciiFoldingTable()


class _Edit(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int


class OffsetMappedText:
    """Text that tracks its rewrites so that offsets can be mapped back to the source."""

    def __init__(self, source: str):
        self.text = source
        self.is_changed = False
        self._steps: list[list[_Edit]] = []

    def fold_homoglyphs(self) -> None:
        if _FOLDING_CANDIDATE.search(self.text):
            self.text, self.is_changed = self.text.translate(_ASCII_FOLDING_TABLE), True

    def fold_case(self) -> None:
        """Lowercase A-Z only, since full case mapping can change the text's length."""
        self.text = self.text.encode().lower().decode()

    def rewrite(self, pattern: re.Pattern, replace: Callable[[re.Match], str]) -> None:
        edits, length_delta = [], 0

        def replace_and_track(match: re.Match) -> str:
            nonlocal length_delta
            if (replacement := replace(match)) != match[0]:
                start = match.start() + length_delta
                edits.append(_Edit(start, start + len(replacement), *match.span()))
                length_delta += len(replacement) - len(match[0])
            return replacement

        self.text = pattern.sub(replace_and_track, self.text)
        if edits:
            self._steps.append(edits)
            self.is_changed = True

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Return the source span that corresponds to `text[start:end]`."""
        for edits in reversed(self._steps):
            start = _source_span(edits, start)[0]
            end = _source_span(edits, end - 1)[1]
        return start, end


def _source_span(edits: list[_Edit], position: int) -> tuple[int, int]:
    """Map the character at `position` to its span before the edits."""
    if n_before := bisect_right(edits, position, key=lambda edit: edit.start):
        edit = edits[n_before - 1]
        if position < edit.end:
            return edit.source_start, edit.source_end
        position += edit.source_end - edit.end
    return position, position + 1


def _replace_bracketed_symbol(match: re.Match) -> str:
    """Return "@" or " dot ". The dot stays spelled out, as it later helps detect a bare "at"."""
    return "@" if match[match.lastindex].lower() in ("at", "@") else " dot "


def _replace_spelled_at(match: re.Match) -> str:
    """Tell "ann at example dot com" and "ann.lee7 at example.com" from "see us at example.com"."""
    at_token, domain = match.groups()
    preceding_text = match.string[max(match.start() - 64, 0) : match.start()]
    is_explicit_at = at_token == "@" or (at_token == "AT" and not domain.isupper())
    is_phrase = domain.lower().partition(" ")[0] in DETERMINERS
    has_email_hint = " " in domain or not _PLAIN_WORD_BEFORE.search(preceding_text)
    is_email = is_explicit_at or (has_email_hint and not is_phrase)
    return "@" if is_email and not domain.lower().startswith("www") else match[0]


def _replace_spelled_digits(match: re.Match) -> str:
    return "".join(_DIGITS_BY_NAME[name] for name in _DIGIT_NAME.findall(match[0]))


def deobfuscate(source: str) -> OffsetMappedText:
    """Normalise homoglyphs, invisible characters, obfuscated "@" and ".", and spelled digits."""
    text = OffsetMappedText(source)
    text.fold_homoglyphs()
    text.rewrite(_INVISIBLE, lambda _: "")
    text.rewrite(_BRACKETED_SYMBOL, _replace_bracketed_symbol)
    text.rewrite(_SPELLED_AT, _replace_spelled_at)
    text.fold_case()
    text.rewrite(_SPELLED_DIGITS, _replace_spelled_digits)
    text.rewrite(
        _LETTERS_FOR_DIGITS, lambda match: match[0].replace("o", "0").replace("l", "1")
    )
    text.rewrite(
        _SPELLED_SYMBOL, lambda match: SYMBOLS_BY_NAME.get(match[match.lastindex], ".")
    )
    return text
