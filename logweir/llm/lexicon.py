"""Weighted lexicon matching that is robust to obfuscated text."""

import re
import unicodedata
from collections.abc import Iterable, Mapping

import ahocorasick

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
_HOMOGLYPHS = {
    "a": "АаΑα",
    "b": "ВвΒβ",
    "c": "Ссς",
    "d": "Ԁԁ",
    "e": "ЕеΕε",
    "h": "НнҺһΗ",
    "i": "ІіӀӏΙιı",
    "j": "Јјϳ",
    "k": "КкΚκ",
    "m": "МмΜ",
    "n": "Νη",
    "o": "ОоΟο",
    "p": "РрΡρ",
    "s": "Ѕѕ",
    "t": "ТтΤτ",
    "u": "υ",
    "v": "ν",
    "w": "Ԝԝω",
    "x": "ХхΧχ",
    "y": "УуΥγ",
    "z": "Ζ",
}
# Digits and symbols used in place of letters. "1" can mean "i" or "l", so both normalize to "i".
_LEETSPEAK_TABLE = str.maketrans("01345789@$!", "oieastbgasi")
_EQUIVALENT_LETTERS = {"l": "i"}
_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}
_LEETSPEAK_PATTERN = re.compile(
    r"[01345789@$!](?:(?<=\d)\d*|(?<=[@$])[@$]?(?=\w)|(?<=\w!)(?=\w))"
)


class _SkeletonTable(dict):
    """A `str.translate` table that computes and caches each character's mapping on first lookup."""

    def __missing__(self, codepoint: int) -> str:
        character = chr(codepoint)
        category = unicodedata.category(character)
        if category == "Cf":
            skeleton = ""
        elif category[0] in "LMN":
            letters = _HOMOGLYPH_TO_LATIN.get(character) or character.casefold()
            skeleton = _EQUIVALENT_LETTERS.get(letters, letters)
        else:
            skeleton = " "
        return self.setdefault(codepoint, skeleton)


_SKELETON_TABLE = _SkeletonTable()


def normalize_words(text: str) -> list[str]:
    """Split a text into words, normalized so that obfuscated and plain spellings compare equal.

    Case, compatibility forms and homoglyphs are normalized, and invisible characters are removed.
    Digits next to a letter, and symbols inside a word, are decoded as leetspeak.
    Accents are preserved because they distinguish words.
    """
    text = _LEETSPEAK_PATTERN.sub(
        _decode_leetspeak, unicodedata.normalize("NFKC", text)
    )
    return text.translate(_SKELETON_TABLE).split()


class LexiconMatcher:
    """Matches all terms and exception phrases with a single Aho-Corasick automaton.

    A term is a word or a phrase, and matches whole words. A trailing ``*`` makes it a stem, which
    matches a word prefix. Matches inside an exception phrase are ignored. If several matches
    start at the same word, only the one with the highest weight counts.
    """

    def __init__(self, weights: Mapping[str, float], exceptions: Iterable[str]):
        self._automaton = ahocorasick.Automaton()
        terms_by_weight = sorted(weights.items(), key=lambda entry: entry[1])
        for entry, weight in [
            *terms_by_weight,
            *((phrase, None) for phrase in exceptions),
        ]:
            if normalized := " ".join(normalize_words(entry)):
                key = f" {normalized}" if entry.endswith("*") else f" {normalized} "
                self._automaton.add_word(key, (len(key), weight))
        self._automaton.make_automaton()

    def hits(self, words: list[str]) -> list[float]:
        """Return the weight of each match in ``words``, the output of `normalize_words`."""
        if not len(self._automaton):
            return []
        max_weights: dict[int, float] = {}
        text = f" {' '.join(words)} "
        exception_start = len(text)
        # Scan right to left, longest first, so an exception is seen before the matches it contains.
        matches = sorted(
            self._automaton.iter(text), key=lambda match: (-match[0], -match[1][0])
        )
        for end, (length, weight) in matches:
            start = end - length
            if weight is None:
                exception_start = min(exception_start, start)
            elif start < exception_start:
                max_weights[start] = max(weight, max_weights.get(start, weight))
        return list(max_weights.values())


def _decode_leetspeak(match: re.Match) -> str:
    text, (start, end) = match.string, match.span()
    has_adjacent_letter = (
        text[start - 1 : start].isalpha() or text[end : end + 1].isalpha()
    )
    return match[0].translate(_LEETSPEAK_TABLE) if has_adjacent_letter else match[0]
