"""Loose date parsing for API date strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_loose_date(c: Column) -> Column:
    """Parse 'yyyy-mm-dd', 'yyyy-mm' (day 1) or 'yyyy' (1 January); anything else is NULL.

    The shape is checked with an ASCII-digit pattern first, and ``try_to_date`` rejects
    impossible values such as month 13 or 30 February without failing the job.
    """
    fmt = "yyyy-MM-dd"
    return (
        F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(c, fmt))
        .when(c.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.try_to_date(F.concat(c, F.lit("-01")), fmt))
        .when(c.rlike(r"^[0-9]{4}$"), F.try_to_date(F.concat(c, F.lit("-01-01")), fmt))
    )
