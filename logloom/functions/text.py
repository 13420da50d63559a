"""Column expressions for matching names and parsing message text.

Case-insensitive matching is ASCII-only. Spark's ``lower`` also folds characters such as the Kelvin
sign, which would let a look-alike host name match another host; Java's ``(?i)`` doesn't.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the next ASCII alphanumeric token containing a digit; group 1 captures the preceding text.
# Scanning ahead to a digit and backtracking is faster than attempting a match at every position.
_NUMERIC_TOKEN_PATTERN = r"\G((?:\D*\P{Alnum})?+)\p{Alpha}*\d\p{Alnum}*"


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def equals_any(text: Column, names: Iterable[str]) -> Column:
    """Return whether the text equals any of ``names``, ignoring ASCII case. False for null."""
    alternatives = sorted(re.escape(name) for name in names)
    if not alternatives:
        return F.lit(False)
    return F.coalesce(
        text.rlike(rf"(?i)\A(?:{'|'.join(alternatives)})\z"), F.lit(False)
    )


def contains_text(text: Column, substring: str) -> Column:
    """Return whether the text contains the literal ``substring``, ignoring ASCII case."""
    return text.rlike(f"(?i){re.escape(substring)}")


def matches_glob(text: Column, pattern: str) -> Column:
    """Return whether the entire text matches a glob (``*`` and ``?``), ignoring ASCII case."""
    wildcards = {"*": ".*", "?": "."}
    regex = "".join(wildcards.get(char) or re.escape(char) for char in pattern)
    return text.rlike(rf"(?is)\A{regex}\z")


def to_int32(text: Column) -> Column:
    """Parse a signed decimal integer, allowing surrounding whitespace.

    Returns null on invalid input or overflow.
    """
    return F.when(text.rlike(r"\A\s*+[+-]?\d++\s*+\z"), text.try_cast("int"))


def to_hex(binary: Column | str) -> Column:
    return F.lower(F.hex(binary))


def split_words(text: Column) -> Column:
    """Split on spaces and drop empty tokens. Tabs and other whitespace are not delimiters."""
    return F.array_remove(F.split(text, " "), "")


def field_values(text: Column, *names: str) -> Column:
    """Extract the values of all ``name=value`` tokens for ``names``, including empty values."""
    name_pattern = "|".join(re.escape(name) for name in names)
    return F.regexp_extract_all(
        F.concat(F.lit(" "), text), F.lit(f" (?:{name_pattern})=([^ ]*)"), 1
    )


def field_value(text: Column, name: str) -> Column:
    """Extract the value of the first ``name=value`` token, or null if there is none."""
    return F.get(field_values(text, name), 0)


def non_empty_field_value(text: Column, name: str) -> Column:
    """Like `field_value`, but return null for an empty value."""
    return F.nullif(field_value(text, name), F.lit(""))


def mask_numbers(text: Column) -> Column:
    """A text's template: ``port eth0 at 10.2.3.4`` becomes ``port # at #.#.#.#``."""
    return F.regexp_replace(text, _NUMERIC_TOKEN_PATTERN, "$1#")
