"""Record hash used to fingerprint dimension rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def record_hash(*cols: Column) -> Column:
    """Lower-case hex SHA-256 of the non-NULL values joined by '||'.

    Ids are rendered in decimal and dates as yyyy-mm-dd (Spark's string cast of both).
    NULLs are skipped by ``concat_ws``, so (x, NULL) and (NULL, x) hash alike: change
    detection therefore compares columns null-safely and keeps the hash for lineage.
    """
    return F.sha2(F.concat_ws("||", *[c.cast(T.StringType()) for c in cols]), 256)
