"""Phrases in page text, and the sentences and quotations that they stand in.

Plain Python for use inside Arrow batches: one pass of an automaton finds all
phrases of a list, however long the list is, overlapping ones included.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import ahocorasick

_INLINE = r"</?(?:a|abbr|b|bdi|cite|code|em|font|i|mark|q|s|small|span|strong|sub|sup|u|wbr)\b[^>]*>"
_INLINE_TAG = re.compile(_INLINE, re.IGNORECASE)
_TAG = re.compile(r"^[^<>]*>|<[^>]*(?:>|$)")
_SENTENCE_END = re.compile(r"\x00+|[.!?]+[\"”’»)]*(?=\s+[\"“‘«(]?[^\Wa-z_])")
#: Opening and closing marks; a straight mark opens before a word and closes after one.
_QUOTATION = re.compile(r"“[^“”\x00]*”|«[^«»\x00]*»|„[^„“”\x00]*[“”]|(?<![^\s(\[—–\x00-])\"(?=\S)[^\"\x00]*(?<=\S)\"(?!\w)")
#: "— Jane Doe" or "— Jane, CFO" at the end of a passage names who said it.
_ATTRIBUTION = re.compile(r"[—–]\s*[^\Wa-z_][\w.'’-]*(?:(?:\s+[^\Wa-z_][\w.'’-]*)+(?:\s*,[^\x00]*)?|\s*,[^\x00]*)\s*(?=\x00|$)")


def lower_in_place(text: str) -> str:
    """Lower case with every character at its old position."""
    low = text.lower()
    return low if len(low) == len(text) else "".join(c.lower() if len(c.lower()) == 1 else c for c in text)


def phrase_automaton(phrases: Sequence[str]) -> ahocorasick.Automaton:
    """Finds each phrase in lower-cased text; its values are (length, number of the phrase)."""
    found = ahocorasick.Automaton()
    numbers: dict[str, list[int]] = {}
    for i, phrase in enumerate(phrases):
        if phrase:
            numbers.setdefault(lower_in_place(phrase), []).append(i)
    for phrase, which in numbers.items():
        found.add_word(phrase, (len(phrase), which))
    found.make_automaton()
    return found


def phrase_hits(automaton: ahocorasick.Automaton, text: str) -> Iterator[tuple[int, int]]:
    """(offset, number of the phrase) of every hit."""
    if len(automaton):
        for last, (length, which) in automaton.iter(lower_in_place(text)):
            for i in which:
                yield last - length + 1, i


class Passage:
    """One line of a page: its visible text, character for character, with sentences and quotations."""

    def __init__(self, line: str) -> None:
        blank = lambda mark: lambda tag: mark * len(tag[0])
        self.text = _TAG.sub(blank("\0"), _INLINE_TAG.sub(blank(" "), line))
        self.ends = [m.end() for m in _SENTENCE_END.finditer(self.text)]
        self.quotations = [m.span() for m in _QUOTATION.finditer(self.text)]

    def sentence(self, start: int, end: int) -> str:
        """The sentence around ``start`` to ``end``; a claim that spans two has both."""
        first = max((e for e in self.ends if e <= start), default=0)
        last = min((e for e in self.ends if e >= end), default=len(self.text))
        return " ".join(self.text[first:last].replace("\0", " ").split())

    def quoted(self, start: int, end: int) -> bool:
        """Whether it stands inside a quotation, or in a passage that ends with a speaker's name."""
        if any(a < start and end < b for a, b in self.quotations):
            return True
        block = self.text.rfind("\0", 0, start) + 1
        said = _ATTRIBUTION.search(self.text, end)
        return said is not None and "\0" not in self.text[block:said.start()]
