"""Split text into words, lines or characters and encode it as ids. Null inputs return null."""

from __future__ import annotations

import string
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from gradframe.functions.arrays import ColumnOrName, to_column

# Alphabets of the name classifier and generator, in id order. The generator's end-of-sequence (EOS)
# token takes the id after its last character.
NAME_ALPHABET = string.ascii_letters + " .,;'"
GENERATOR_ALPHABET = string.ascii_letters + " .,;'-"
EOS_ID = len(GENERATOR_ALPHABET)

# The code points with the Unicode property White_Space, and the four ASCII separators.
WHITESPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x09, 0x0E),
        *range(0x1C, 0x20),
        *(0x20, 0x85, 0xA0, 0x1680),
        *range(0x2000, 0x200B),
        *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
    )
)
LINE_END = r"\r\n|\n|\r"


def words(text: ColumnOrName) -> Column:
    """Split text on ASCII whitespace, preserving case and punctuation."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def split_lines(content: ColumnOrName) -> Column:
    """Trim surrounding whitespace and split the text into lines on LF, CRLF or CR."""
    return F.split(F.btrim(content, F.lit(WHITESPACE)), LINE_END)


def characters(text: ColumnOrName) -> Column:
    """Split text into one string per code point."""
    return F.array_remove(F.split(text, ""), "")


def char_tokens(text: ColumnOrName) -> Column:
    """Remove spaces, lowercase the text and split it into characters."""
    return characters(F.lower(F.replace(text, F.lit(" "))))


def letter_code(character: ColumnOrName) -> Column:
    """Return the code point modulo 32, which maps both a-z and A-Z to 1-26."""
    return F.ascii(character) % 32


def letter_ids(text: ColumnOrName) -> Column:
    """Encode ASCII letters as 0 to 25, ignoring case and dropping all other characters."""
    letters = characters(F.regexp_replace(text, "[^A-Za-z]+", ""))
    return F.transform(letters, lambda letter: letter_code(letter) - 1)


@cache
def _decompositions(alphabet: str) -> tuple[str, str]:
    """Return the characters whose NFD base character is in ``alphabet``, and their bases."""
    composed = (chr(code_point) for code_point in range(0x80, 0xD800))
    bases = {char: unicodedata.normalize("NFD", char)[0] for char in composed}
    translations = {char: base for char, base in bases.items() if base in alphabet}
    return "".join(translations), "".join(translations.values())


def ascii_fold(text: ColumnOrName, alphabet: str = NAME_ALPHABET) -> Column:
    """Strip accents by NFD decomposition and drop characters outside the ASCII ``alphabet``."""
    if not alphabet.isascii():
        raise ValueError("the alphabet must be ASCII")
    disallowed_pattern = (
        "[^" + "".join(f"\\x{ord(char):02x}" for char in alphabet) + "]+"
    )
    return F.regexp_replace(
        F.translate(text, *_decompositions(alphabet)), disallowed_pattern, ""
    )


def char_ids(text: ColumnOrName, alphabet: str = NAME_ALPHABET) -> Column:
    """Encode each character as its index in ``alphabet``, or -1 if it is not found."""
    return F.transform(
        characters(text), lambda char: F.instr(F.lit(alphabet), char) - 1
    )


def next_ids(ids: ColumnOrName, end_mark: int = EOS_ID) -> Column:
    """Build next-token targets by shifting ``ids`` left by one and appending ``end_mark``."""
    return F.slice(F.array_append(ids, end_mark), 2, F.array_size(ids))


def label_from_path(path: ColumnOrName) -> Column:
    """Return the base name of a path, up to its first dot."""
    return F.substring_index(F.substring_index(path, "/", -1), ".", 1)


def minutes_and_seconds(seconds: ColumnOrName) -> Column:
    """Format a duration like ``2m 5s``, rounding down; return null if negative or non-finite."""
    whole_seconds = F.floor(seconds)
    minutes = F.call_function("div", whole_seconds, F.lit(60))
    is_valid = (to_column(seconds) >= 0) & (to_column(seconds) < float("inf"))
    return F.when(is_valid, F.format_string("%dm %ds", minutes, whole_seconds % 60))
