"""Column expressions that turn text into token arrays.

All of them run inside the JVM (Java regular expressions), so tokenizing
stays in whole-stage code generation and never ships rows to Python.

Three tokenizers are offered:

* letter tokens: maximal runs of Unicode letters, lower-cased, runs longer
  than 255 letters cut into pieces of 255;
* standard tokens: Unicode word segments (UAX #29 word boundaries) holding a
  letter or digit, lower-cased, tokens longer than 255 characters dropped,
  usually followed by English stop-word removal;
* split pieces: the pieces between runs of commas, full stops and ASCII white
  space, with the trailing-empty rules of Java's ``String.split``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English stop words removed by the standard analyzer (33 words).
ENGLISH_STOP_WORDS = (
    "a an and are as at be but by for if in into is it no not of on or such "
    "that the their then there these they this to was will with"
).split()

MAX_TOKEN_LENGTH = 255

# A run of 1 to 255 letters; a longer run matches as several pieces of 255.
LETTER_RUN = r"\p{L}{1,255}"

# Letters that join into words; Han and Hiragana characters stand alone.
_LETTER = r"[\p{L}&&[^\p{IsHan}\p{IsHiragana}]]"
# Characters that attach to the preceding letter (combining marks, soft
# hyphen, zero-width non-joiner and joiner).
_ATTACHED = r"\p{M}\u00AD\u200C\u200D"
# Punctuation that joins two letters (UAX #29 MidLetter, MidNumLet and the
# apostrophe): colon, middle dot, Greek ano teleia, Hebrew gershayim,
# hyphenation point, presentation colons, full stop, single quotation marks,
# one dot leader, small and fullwidth full stop and apostrophe.
_MID_LETTER = (r":\u00B7\u0387\u05F4\u2027\uFE13\uFE55\uFF1A"
               r".\u2018\u2019\u2024\uFE52\uFF07\uFF0E'")
# Punctuation that joins two digits (UAX #29 MidNum, MidNumLet and the
# apostrophe): comma, semicolon, Greek question mark, Armenian full stop,
# Arabic comma, date separator and thousands separator, NKo comma, fraction
# slash, presentation and small commas and semicolons, fullwidth comma and
# semicolon, then the MidNumLet characters as above.
_MID_NUMBER = (r",;\u037E\u0589\u060C\u060D\u066C\u07F8\u2044\uFE10\uFE14"
               r"\uFE50\uFE54\uFF0C\uFF1B.\u2018\u2019\u2024\uFE52\uFF07\uFF0E'")
_UNIT = (
    rf"(?:{_LETTER}[{_ATTACHED}\p{{L}}&&[^\p{{IsHan}}\p{{IsHiragana}}]]*+"
    rf"(?:[{_MID_LETTER}]{_LETTER}[{_ATTACHED}\p{{L}}&&[^\p{{IsHan}}\p{{IsHiragana}}]]*+)*+"
    rf"|\p{{Nd}}++(?:[{_MID_NUMBER}]\p{{Nd}}++)*+)"
)
# A word segment: letter and digit units glued together and by underscores
# (UAX #29 ExtendNumLet), or a single ideograph.  Possessive quantifiers keep
# the matcher from deep backtracking on very long runs.
STANDARD_WORD = rf"_*+{_UNIT}(?:{_UNIT}|_)*+|[\p{{IsHan}}\p{{IsHiragana}}]"

# Separators of the split tokenizer: comma, full stop, ASCII white space.
SPLIT_SEPARATORS = r"[,. \t\n\x0B\f\r]+"

# Java lower-cases two capitals with context rules (dotted capital I gains a
# combining dot, capital sigma may become final sigma); mapping them first
# makes lower-casing a simple code point by code point mapping.
_CONTEXT_FREE_FROM = "İΣ"
_CONTEXT_FREE_TO = "iσ"


def fold_case(text: Column) -> Column:
    """Lower-case each code point with the simple one-to-one mapping."""
    return F.lower(F.translate(text, _CONTEXT_FREE_FROM, _CONTEXT_FREE_TO))


def letter_tokens(text: Column) -> Column:
    """Array of lower-cased letter runs; null text gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(fold_case(text), F.lit(LETTER_RUN), 0),
        F.array().cast("array<string>"))


def standard_tokens(text: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Array of lower-cased word segments without stop words.

    Tokens longer than 255 characters are dropped, as the standard analyzer
    skips them.  Pass ``stop_words=()`` to keep stop words.
    """
    words = F.coalesce(
        F.regexp_extract_all(fold_case(text), F.lit(STANDARD_WORD), 0),
        F.array().cast("array<string>"))
    stops = F.array(*[F.lit(w) for w in stop_words]) if stop_words else None

    def keep(word: Column) -> Column:
        short = F.char_length(word) <= MAX_TOKEN_LENGTH
        return short & ~F.array_contains(stops, word) if stops is not None else short

    return F.filter(words, keep)


def split_like_java(text: Column, separator: str) -> Column:
    """Split on a regular expression the way Java's ``String.split`` does.

    Trailing empty pieces are dropped, a leading empty piece is kept, an
    empty string gives one empty piece, and a non-empty string made only of
    separators gives no piece.  Null gives null.
    """
    stripped = F.regexp_replace(text, rf"(?:{separator})+\z", "")
    return (F.when(text == "", F.array(F.lit("")))
            .when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, separator)))


def split_pieces(text: Column) -> Column:
    """Pieces between runs of commas, full stops and ASCII white space."""
    return split_like_java(text, SPLIT_SEPARATORS)


def pipe_list(text: Column) -> Column:
    """Pieces of a pipe-separated list, untrimmed, Java split rules."""
    return split_like_java(text, r"\|")
