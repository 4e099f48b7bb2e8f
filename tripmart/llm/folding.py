"""Normalize text so that common obfuscations of a word map to the same canonical form (skeleton)."""

import re
import sys
import unicodedata
from functools import cache

import numpy as np

# Lowercase Cyrillic, Greek and extended Latin letters that are confusable with a basic Latin letter. The letter l maps
# to i because I, l and 1 are used interchangeably.
HOMOGLYPHS = {
    "a": "аαɑ",
    "b": "вьβ",
    "c": "с",
    "d": "ԁđ",
    "e": "еєε",
    "g": "ɡ",
    "h": "нһħ",
    "i": "lіӏιıł",
    "j": "ј",
    "k": "кκ",
    "m": "м",
    "n": "пη",
    "o": "оοσø",
    "p": "рρ",
    "q": "ԛ",
    "r": "г",
    "s": "ѕ",
    "t": "тτ",
    "u": "υμ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ",
}

# Leetspeak substitutions: digits and symbols used in place of letters.
SUBSTITUTES = {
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
    "!": "i",
}

_HOMOGLYPH_TABLE = str.maketrans(
    {glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs}
)
_SUBSTITUTE_TABLE = str.maketrans(SUBSTITUTES)
_SUBSTITUTE_RUN = re.compile(r"[0-9@$!][0-9@$!]*")
_SYMBOLS = re.compile(r"[@$!]+")
_TRAILING_SYMBOLS = re.compile(r"(?<![@$!])[@$!]{3,}+\Z")
_INVISIBLE_CATEGORIES = ("Mn", "Me", "Cf")

_SPACE = ord(" ")
_DROPPED = 0
_NOT_SEEN = 0xFFFFFFFF


def fold(text: str) -> str:
    """Return the normalized words of ``text``, separated and surrounded by single spaces.

    Folds case and homoglyphs, and strips accents and invisible characters. Digits and symbols adjacent to a letter are
    decoded as leetspeak, except for trailing punctuation. Standalone numbers are preserved.
    """
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    table = _skeleton_table()
    if (folded := table.take(code_points)).max() == _NOT_SEEN:
        for code_point in np.unique(code_points[folded == _NOT_SEEN]).tolist():
            table[code_point] = _skeleton(chr(code_point))
        folded = table.take(code_points)
    folded = folded[folded != _DROPPED]
    is_space = folded == _SPACE
    is_space[1:] &= is_space[:-1].copy()
    decoded, num_subs = _SUBSTITUTE_RUN.subn(
        _decode_substitutes, " " + folded[~is_space].tobytes().decode("utf-32-le")
    )
    return " ".join(["", *decoded.split(), ""]) if num_subs else decoded


@cache
def _skeleton_table() -> np.ndarray:
    """Return the lazily populated lookup table from code point to skeleton."""
    return np.full(sys.maxunicode + 1, _NOT_SEEN, "<u4")


def _skeleton(char: str) -> int:
    if unicodedata.category(char) in _INVISIBLE_CATEGORIES:
        return _DROPPED
    base_chars = [
        part
        for part in unicodedata.normalize("NFKD", char).lower()
        if not unicodedata.combining(part)
    ]
    folded = (base_chars[0] if len(base_chars) == 1 else char.lower()[0]).translate(
        _HOMOGLYPH_TABLE
    )
    return (
        ord(folded)
        if folded.isalnum()
        or folded in SUBSTITUTES
        or unicodedata.category(folded) == "Mc"
        else _SPACE
    )


def _decode_substitutes(run: re.Match) -> str:
    if run.string[run.end()] != " ":
        is_word_start = run.string[run.start() - 1] == " "
        return (run[0].lstrip("!") if is_word_start else run[0]).translate(
            _SUBSTITUTE_TABLE
        )
    if run.string[run.start() - 1] != " ":
        return _TRAILING_SYMBOLS.sub("", run[0].rstrip("!")).translate(
            _SUBSTITUTE_TABLE
        )
    return _SYMBOLS.sub(" ", run[0])
