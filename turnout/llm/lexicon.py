"""Weighted lexicon matching with Aho-Corasick, robust to obfuscated spellings."""

import math
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick

from turnout.llm.texts import LazyTranslationTable

# Cyrillic, Greek and digit homoglyphs, keyed by the Latin letter they resemble. "1" can be
# "i" or "l", so those two letters are also normalized to the same character.
_HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "сϲ",
    "d": "ԁ",
    "e": "еε3",
    "g": "ɡ9",
    "h": "нһΗ",
    "i": "іιıӏl1",
    "j": "ј",
    "k": "кκ",
    "m": "мΜ",
    "n": "ηΝ",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγΥ",
    "z": "Ζ2",
}
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Symbols count as letters only inside a word ("$" also at the start); elsewhere as punctuation.
_SYMBOL_TO_LETTER = str.maketrans("@$!", "asi")
_OBFUSCATION_PATTERN = re.compile(r"[@$!](?<!\W[@!])[@$!]?(?=\w)")

# Added to the word count so that one mild term does not give a very short text a high score.
_SMOOTHING_WORDS = 10


def _normalize_character(character: str) -> str:
    if unicodedata.category(character) == "Cf":
        return ""
    normalized = (
        _HOMOGLYPH_TO_LETTER.get(character)
        or unicodedata.normalize("NFKC", character).lower()
    )
    return "".join(
        (
            _HOMOGLYPH_TO_LETTER.get(char, char)
            if unicodedata.category(char)[0] in "LMN"
            else " "
        )
        for char in normalized
    )


_NORMALIZATION_MAP = LazyTranslationTable(_normalize_character)


def tokenize_normalized(text: str) -> list[str]:
    """Tokenize text, normalizing case and homoglyphs, dropping invisible characters, keeping accents."""
    composed = unicodedata.normalize("NFC", f" {text}")
    deobfuscated = _OBFUSCATION_PATTERN.sub(
        lambda match: match[0].translate(_SYMBOL_TO_LETTER), composed
    )
    return deobfuscated.translate(_NORMALIZATION_MAP).split()


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus exception phrases within which matches are ignored.

    A term or exception consists of one or more whole words. A trailing ``*`` makes it a prefix
    pattern that matches any word ending.

    Attributes:
        threshold: The ``density`` at which a text scores 0.5.
    """

    weights: Mapping[str, float]
    exceptions: tuple[str, ...] = ()
    threshold: float = 0.5

    def density(self, terms: Iterable[str], n_words: int) -> float:
        """Return the total weight of the terms divided by the square root of the smoothed word count.

        Incidental matches increase with length, but dividing by the full length would let a long
        text dilute an entire abusive paragraph.
        """
        return sum(self.weights[term] for term in terms) / math.sqrt(
            n_words + _SMOOTHING_WORDS
        )

    def score(self, terms: Iterable[str], n_words: int) -> float:
        """Map the density to a score from 0 to 1."""
        density = self.density(terms, n_words)
        return density / (density + self.threshold)


class LexiconMatcher:
    """Finds all terms and exceptions in one pass over a text."""

    def __init__(self, terms: Iterable[str], exceptions: Iterable[str] = ()) -> None:
        self._automaton = ahocorasick.Automaton()
        for phrases, is_exception in ((terms, False), (exceptions, True)):
            for phrase in phrases:
                if words := tokenize_normalized(phrase):
                    pattern = (
                        " " + " ".join(words) + ("" if phrase.endswith("*") else " ")
                    )
                    self._automaton.add_word(
                        pattern, (phrase, len(pattern), is_exception)
                    )
        self._automaton.make_automaton()

    def matches(self, words: list[str]) -> list[tuple[int, str]]:
        """Return (offset, term) for each match not covered by an exception, ordered by end offset."""
        if not len(self._automaton):
            return []
        term_spans, exception_spans = [], []
        for end, (phrase, length, is_exception) in self._automaton.iter(
            f" {' '.join(words)} "
        ):
            (exception_spans if is_exception else term_spans).append(
                (end - length, end, phrase)
            )
        exception_spans.sort()
        starts = [start for start, _, _ in exception_spans]
        max_ends = [-1, *accumulate((end for _, end, _ in exception_spans), max)]
        return [
            (start, term)
            for start, end, term in term_spans
            if max_ends[bisect_right(starts, start)] < end
        ]

    def terms(self, words: list[str]) -> list[str]:
        """Return the matched terms, keeping only the longest when several start at the same word."""
        return list(dict(self.matches(words)).values())


# Common English insults, strong and mild, and benign phrases that contain some of them.
ENGLISH_INSULTS = Lexicon(
    weights={
        **dict.fromkeys(
            (
                "asshole*",
                "bastard*",
                "bitch*",
                "cretin*",
                "dickhead*",
                "dimwit*",
                "dumbass*",
                "fuck*",
                "go to hell",
                "halfwit*",
                "idiot*",
                "imbecile*",
                "jackass*",
                "kill yourself",
                "moron*",
                "piece of shit",
                "scum",
                "scumbag*",
                "shithead*",
            ),
            4.0,
        ),
        **dict.fromkeys(
            (
                "clown",
                "creep",
                "disgusting",
                "dumb",
                "fool",
                "freak",
                "jerk",
                "loser",
                "losers",
                "pathetic",
                "shut up",
                "stupid",
                "trash",
                "ugly",
                "useless",
                "worthless",
            ),
            2.0,
        ),
    },
    exceptions=(
        "april fool",
        "circus clown",
        "clown fish",
        "dumb luck",
        "freak accident",
        "idiot proof",
        "jerk chicken",
        "knee jerk",
        "pond scum",
        "scope creep",
        "soap scum",
        "trash bag*",
        "trash bin*",
        "trash can",
        "trash cans",
        "ugly duckling",
    ),
)
