"""Reusable DataFrame operators: latest-row picks, change detection, exact sequence
numbering, and slowly changing dimension maintenance."""

from pitchline.operators.relational import (
    any_changed,
    changed_columns,
    earliest_per_key,
    latest_per_key,
    top_n,
    with_nearest_mark,
    with_neighbours,
    with_previous,
    with_sequence_number,
)
from pitchline.operators.scd import scd1_fold, scd2_versions, scd2_versions_of_spans

__all__ = [
    "any_changed", "changed_columns", "earliest_per_key", "latest_per_key", "scd1_fold",
    "scd2_versions", "scd2_versions_of_spans", "top_n", "with_nearest_mark", "with_neighbours",
    "with_previous", "with_sequence_number",
]
