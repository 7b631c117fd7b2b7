"""Predicates on tokens, which are structs of `surface`, `pos` and `features`.

Predicates evaluate to null on null input, which filters treat as false.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import get, length, octet_length

# Part-of-speech tags: user dictionary term, noun, and the common and proper noun subcategories.
CUSTOM_NOUN = "カスタム名詞"
NOUN = "名詞"
COMMON = "一般"
PROPER = "固有名詞"

# Matches a surface form that is all ASCII letters or all ASCII digits.
PLAIN_WORD_PATTERN = r"\A(?:[a-zA-Z]+|[0-9]+)\z"

TokenPredicate = Callable[[Column], Column]


def is_long(surface: Column) -> Column:
    """Return whether `surface` has at least two UTF-16 code units (a 4-byte character has two)."""
    return (octet_length(surface) >= 4) | (length(surface) >= 2)


def is_noun(token: Column) -> Column:
    """Return whether the analyzer tagged the token as any kind of noun."""
    return get(token["features"], 0) == NOUN


def is_title_term(token: Column) -> Column:
    """Return whether the token is a user dictionary term that passes `is_long`."""
    return (token["pos"] == CUSTOM_NOUN) & is_long(token["surface"])


def is_noun_term(token: Column) -> Column:
    """Return whether the token is a custom, common or proper noun that passes `is_long`."""
    is_common_or_proper = is_noun(token) & get(token["features"], 1).isin(
        COMMON, PROPER
    )
    return is_long(token["surface"]) & (
        (token["pos"] == CUSTOM_NOUN) | is_common_or_proper
    )


def is_japanese_noun_term(token: Column) -> Column:
    """Return whether the token is a noun term other than a plain ASCII word or number."""
    return is_noun_term(token) & ~token["surface"].rlike(PLAIN_WORD_PATTERN)


def is_name(token: Column) -> Column:
    """Return whether the token could name a title: a custom or proper noun passing `is_long`."""
    is_proper = is_noun(token) & (get(token["features"], 1) == PROPER)
    return is_long(token["surface"]) & ((token["pos"] == CUSTOM_NOUN) | is_proper)


# Predicates that select the tokens to count, keyed by the profile name used in job settings.
PROFILES: dict[str, TokenPredicate] = {
    "dictionary": is_title_term,
    "nouns": is_japanese_noun_term,
    "nouns_with_english": is_noun_term,
}


def filter_token_surfaces(tokens: Column | str, keep: TokenPredicate) -> Column:
    """Return the surface forms of the tokens that satisfy `keep`, preserving order."""
    return F.filter(tokens, keep)["surface"]
