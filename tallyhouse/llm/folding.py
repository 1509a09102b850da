"""Normalization of obfuscated spellings, such as homoglyphs and leetspeak, used to evade word filters."""

import re
import unicodedata

# Lowercase Cyrillic, Greek and other letters that resemble each Latin letter in either upper or lower case.
# "1", "I" and "l" are visually confusable, so all three normalize to "i".
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вβь",
    "c": "сϲ",
    "d": "ԁđ",
    "e": "еεє",
    "g": "ɡ",
    "h": "нһ",
    "i": "lіιıӏł",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "пη",
    "o": "оοσø",
    "p": "рρ",
    "q": "ԛ",
    "s": "ѕ",
    "t": "тτ",
    "u": "υս",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
}
# Digits and symbols used as substitutes for letters.
LEETSPEAK_TABLE = str.maketrans("01345789@$", "oieastbgas")

_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
_LEETSPEAK_CHAR = re.compile(r"[0-9@$]")
_LITERAL_SYMBOLS = re.compile(r"(?<![@$])[@$]++(?!\w)|(?<!\S)@+")
_NUMBER = re.compile(r"(?<!\S)\$?[0-9]++(?!\S)")


class _CharacterFoldCache(dict):
    """Translation table that computes and caches each code point's normalized form on first lookup."""

    def __missing__(self, code_point: int) -> str:
        decomposed = unicodedata.normalize(
            "NFKD", unicodedata.normalize("NFKD", chr(code_point)).casefold()
        )
        self[code_point] = "".join(map(_fold_character, decomposed))
        return self[code_point]


def _fold_character(character: str) -> str:
    if unicodedata.category(character) in ("Mn", "Mc", "Me", "Cf"):
        return ""
    return (
        _HOMOGLYPH_TO_LATIN.get(character, character)
        if character.isalnum() or character in "@$"
        else " "
    )


_FOLD_CACHE = _CharacterFoldCache()


def normalize_words(text: str) -> list[str]:
    """Split text into words, normalizing case, homoglyphs and leetspeak and removing accents and invisible characters.

    Digits are treated as leetspeak only in words that also contain letters. A standalone number becomes "#".
    """
    text = text.translate(_FOLD_CACHE)
    if _LEETSPEAK_CHAR.search(text):
        text = _NUMBER.sub("#", _LITERAL_SYMBOLS.sub(" ", text)).translate(
            LEETSPEAK_TABLE
        )
    return text.split()
