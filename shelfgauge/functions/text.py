"""Expressions for cleaning and parsing spreadsheet cells and product names."""

import re
import string
from collections.abc import Sequence

from shelfgauge.functions.sql import literal

# Placeholders that data collectors and spreadsheet tools use for missing values.
MISSING_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

# Removed from a price in this order: currency codes, no-break space, thousands separator.
PRICE_STRIP_TOKENS = ("KES", "KSH", "\N{NO-BREAK SPACE}", ",")

_WHITESPACE = r"\p{IsWhite_Space}"
_NON_WHITESPACE = r"\P{IsWhite_Space}"
_UNCASED = r"([^\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}])"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_PADDED_NUMBER = literal(rf"\A{_WHITESPACE}*+({_DECIMAL}){_WHITESPACE}*+\z")
_PADDING = literal(rf"\A{_WHITESPACE}++|{_WHITESPACE}++\z")


def null_if_missing(cell: str) -> str:
    """Replace missing-value markers with null, leaving other values unchanged."""
    markers = ", ".join(map(literal, MISSING_MARKERS))
    return f"IF(array_contains(array({markers}), {cell}), NULL, {cell})"


def strip_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return f"regexp_replace({text}, {_PADDING}, '')"


def first_word(
    text: str, *, min_length: int = 1, other_than: Sequence[str] = ()
) -> str:
    """Return the first word that has at least `min_length` characters and is not in `other_than`.

    Words are delimited by Unicode whitespace. The result is null if no word matches.
    """
    exclusions = "".join(
        f"(?!{re.escape(word)}(?!{_NON_WHITESPACE}))" for word in other_than
    )
    pattern = f"(?<!{_NON_WHITESPACE}){exclusions}{_NON_WHITESPACE}{{{min_length},}}"
    return f"regexp_substr({text}, {literal(pattern)})"


def title_case(text: str) -> str:
    """Capitalise every run of letters, as in O'Neil and Non-Aromatic."""
    # `initcap` only splits words on spaces, so temporarily add one after each uncased character.
    spaced = f"regexp_replace({text}, {literal(_UNCASED)}, '$1 ')"
    return f"regexp_replace(initcap({spaced}), {literal(_UNCASED + ' ')}, '$1')"


def contains_phrase(text: str, phrase: str) -> str:
    """Check whether `text` contains the literal `phrase`, ignoring the case of ASCII letters."""
    to_lower = f"'{string.ascii_uppercase}', '{string.ascii_lowercase}'"
    return f"contains(translate({text}, {to_lower}), translate({literal(phrase)}, {to_lower}))"


def parse_number(text: str) -> str:
    """Parse `text` as a finite number, or null. A plain cast would accept '12.5f' and 'inf'."""
    number = f"double(get(regexp_extract_all({text}, {_PADDED_NUMBER}, 1), 0))"
    # '1e999' overflows to infinity. Filtering with `array_remove` references the expression only
    # once, whereas a comparison would evaluate the regex twice.
    return f"get(array_remove(array_remove(array({number}), double('inf')), double('-inf')), 0)"


def parse_price(text: str) -> str:
    """Parse a price such as 'KES 1,250.00' as a number, returning null if it is invalid."""
    for token in PRICE_STRIP_TOKENS:
        text = f"replace({text}, {literal(token)})"
    return parse_number(text)
