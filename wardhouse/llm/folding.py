"""Normalization of obfuscated spellings used to evade word filters."""

import re
import unicodedata

# Cyrillic and Greek homoglyphs, keyed by the Latin letter they resemble.
HOMOGLYPHS = {
    "a": "аАαΑ",
    "b": "вВβΒ",
    "c": "сС",
    "d": "ԁ",
    "e": "еЕεΕ",
    "h": "нНһΗ",
    "i": "іІιΙı",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "оОοΟ",
    "p": "рРρΡ",
    "s": "ѕЅ",
    "t": "тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУγΥ",
    "z": "Ζ",
}
# Digits and symbols that replace letters in leetspeak.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
}

_HOMOGLYPH_TO_LATIN = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_TRANSLATION_TABLE = str.maketrans(LEET_SUBSTITUTIONS)
_LEET_RUN_PATTERN = re.compile(r"[0-9@$][0-9@$]*")


def _decode_leetspeak(run: re.Match) -> str:
    """Decode leetspeak characters within a word. Standalone numbers and trailing symbols are left unchanged."""
    text, (start, end) = run.string, run.span()
    is_in_word = text[end : end + 1].isalpha() or (
        text[start - 1 : start].isalpha() and run[0].isdigit()
    )
    return run[0].translate(_LEET_TRANSLATION_TABLE) if is_in_word else run[0]


class CharFoldingTable(dict):
    """A translation table that computes and caches each character's folded form on first lookup."""

    def __missing__(self, code_point: int) -> str:
        character = chr(code_point)
        category = unicodedata.category(character)
        if character in _HOMOGLYPH_TO_LATIN:
            folded = _HOMOGLYPH_TO_LATIN[character]
        elif category == "Cf" or unicodedata.combining(character):
            folded = ""
        else:
            folded = character.lower()[0] if category[0] in "LMN" else " "
        self[code_point] = folded
        return folded

    def words(self, text: str) -> list[str]:
        """Tokenize `text` into lowercase words, normalizing homoglyphs, leetspeak and styled forms.

        Invisible characters are removed. Accented letters are preserved because they distinguish
        words in most languages.
        """
        return (
            _LEET_RUN_PATTERN.sub(
                _decode_leetspeak, unicodedata.normalize("NFKC", text)
            )
            .translate(self)
            .split()
        )
