"""Free-text features. Lengths and counts are measured in Unicode code points over the full text."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import greatest, length, lit, regexp_count

# Decimal digits of every script. Java 17 predates the Kawi, Tangsa and Nag Mundari digits.
_DIGITS = r"\p{Nd}\x{11F50}-\x{11F59}\x{16AC0}-\x{16AC9}\x{1E4F0}-\x{1E4F9}"


def escape_regex_chars(characters: Iterable[str]) -> str:
    """Escape characters as code points so they match literally in a Java regex."""
    return "".join(rf"\x{{{ord(character):X}}}" for character in characters)


def digit_ratio(text: Column | str) -> Column:
    """Return the fraction of characters that are decimal digits: 0 if empty, null if null."""
    return _match_ratio(text, f"[{_DIGITS}]")


def punctuation_ratio(
    text: Column | str, characters: Iterable[str] = string.punctuation
) -> Column:
    """Return the fraction of characters in the given literal set: 0 if empty, null if null."""
    escaped = escape_regex_chars(sorted(set(characters)))
    return _match_ratio(text, f"[{escaped}]" if escaped else "(?!)")


def _match_ratio(text: Column | str, pattern: str) -> Column:
    return regexp_count(text, lit(pattern)) / greatest(length(text), lit(1))
