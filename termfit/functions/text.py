"""Column helpers for cleaning, tokenizing and filtering text.

Every function here returns a ``Column`` built from Spark's own SQL
functions, so it runs inside whole-stage code generation on the JVM and
needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word token: one Unicode letter or digit, then any letters, digits, '+' or '#'.
TOKEN_PATTERN = r"[\p{L}\p{N}][\p{L}\p{N}+#]*"

# Characters that make a token be dropped whole when they occur anywhere in it:
# ASCII punctuation, the ASCII digits, then full-width punctuation.
BLACKLIST_ASCII = "!\"#$%&'()*+,-./:;<>?@[\\]^_{|}0123456789"
BLACKLIST_WIDE = "“”、。【】！（），．：；"

# Whole tokens that are dropped as well: the empty string, one space and the
# literal text of a mangled no-break space.
DROPPED_TOKENS = ("", " ", "xa0")

QUOTES = "\"'"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _char_class(chars: str) -> str:
    """A Java regex character class matching any of ``chars`` literally."""
    special = set("\\[]^-&")
    return "[" + "".join("\\" + ch if ch in special else ch for ch in chars) + "]"


BLACKLIST_CLASS = _char_class(BLACKLIST_ASCII + BLACKLIST_WIDE)


def clean_text(text: str | Column, drop_leading: int = 1) -> Column:
    """Drop the first ``drop_leading`` code points, then every straight quote.

    Descriptions are stored as stringified lists (``['a', 'b']``); dropping the
    bracket and the quotes leaves the items' text.  Null stays null.
    """
    c = _col(text)
    if drop_leading > 0:
        c = F.substring(c, drop_leading + 1, 1 << 30)
    for quote in QUOTES:  # much faster than translate(), which looks up every character
        c = F.replace(c, F.lit(quote), F.lit(""))
    return c


def tokenize(text: str | Column) -> Column:
    """All non-overlapping word tokens of a spaced-script text, in order.

    Case is kept and nothing is dropped; null text gives null.
    """
    return F.regexp_extract_all(_col(text), F.lit(TOKEN_PATTERN), 0)


def keep_token(token: Column) -> Column:
    """True when a token survives the blacklist filter."""
    return (~token.rlike(BLACKLIST_CLASS)) & (~token.isin(*DROPPED_TOKENS))


def filter_tokens(tokens: str | Column) -> Column:
    """Drop whole tokens holding a blacklisted character, and blank tokens.

    ``C++``, ``3年`` and ``Node.js`` vanish; ``~``, ``？`` and ``=`` stay.
    Order and repeats of the kept tokens are preserved; null stays null.
    """
    return F.filter(_col(tokens), keep_token)


def parse_keyword_list(literal: str | Column) -> Column:
    """Parse a served keyword literal such as ``'a', 'b' , 'c'`` into an array.

    Every ``'`` and ASCII space is removed, then the text is split on commas.
    Trailing empty pieces are dropped (so an empty literal gives ``[]``);
    empty pieces between commas stay as ``""``.  Null gives null.
    """
    squeezed = F.regexp_replace(F.translate(_col(literal), "' ", ""), ",+$", "")
    return F.when(squeezed == "", F.array().cast("array<string>")).otherwise(
        F.split(squeezed, ",", -1)
    )


def unit_hash(salt: str, value: str | Column) -> Column:
    """A reproducible 32-bit hash: the first 8 hex digits of md5(salt:value).

    The value is written in decimal when it is a number.  The result is a
    bigint between 0 and 2**32 - 1, the same on every partitioning.
    """
    text = F.concat(F.lit(salt + ":"), _col(value).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")
