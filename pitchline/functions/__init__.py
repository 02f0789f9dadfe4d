"""Column functions: text cleaning, loose date parsing, exact rounding, record hashing."""

from pitchline.functions.dates import parse_loose_date
from pitchline.functions.hashing import record_hash
from pitchline.functions.numeric import percent, positive_rate, ratio_2dp, whole_number
from pitchline.functions.text import (
    club_name_key,
    hyphens_to_spaces,
    normalize_text,
    strip_chars,
    strip_suffix,
)

__all__ = [
    "club_name_key", "hyphens_to_spaces", "normalize_text", "parse_loose_date", "percent",
    "positive_rate", "ratio_2dp", "record_hash", "strip_chars", "strip_suffix", "whole_number",
]
