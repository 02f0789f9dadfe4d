"""Readers of landed feed documents and the versioned warehouse tables."""

from pitchline.sources.documents import distinct_files, numbered_copies, place, read_feed, read_table, without_copies
from pitchline.sources.warehouse import Warehouse

__all__ = [
    "Warehouse", "distinct_files", "numbered_copies", "place", "read_feed", "read_table",
    "without_copies",
]
