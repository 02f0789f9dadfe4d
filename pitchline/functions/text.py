"""Text normalisation used by the silver cleaners and the club-name key."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_text(c: Column, lower: bool = True) -> Column:
    """Trim leading and trailing U+0020 spaces; lower-case with full Unicode mapping.

    Spark's ``trim`` removes only the ASCII space, and ``lower`` uses Java's full case
    mapping, so 'İ' becomes 'i̇'.  NULL stays NULL.
    """
    trimmed = F.trim(c)
    return F.lower(trimmed) if lower else trimmed


def strip_chars(c: Column, chars: str) -> Column:
    """Delete every listed character; inner spaces are not collapsed."""
    return F.translate(c, chars, "")


def hyphens_to_spaces(c: Column) -> Column:
    """Replace every hyphen with a space ('centre-forward' -> 'centre forward')."""
    return F.translate(c, "-", " ")


def strip_suffix(c: Column, word: str) -> Column:
    """Remove a final whole word and the whitespace before it ('x fc' -> 'x'; 'x afc' stays)."""
    return F.regexp_replace(c, rf"\s+{word}$", "")


def club_name_key(c: Column) -> Column:
    """Comparable club-name key: normalise, drop a final 'fc', delete '&' and '-'."""
    return strip_chars(strip_suffix(normalize_text(c), "fc"), "&-")
