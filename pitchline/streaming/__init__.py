"""Structured Streaming jobs over landed feed documents.

Each job reads a feed as a file stream, handles every micro-batch with ``foreachBatch``
and keeps its results in keyed warehouse tables.  State lives in those tables and in
the stream checkpoint, so stopping and restarting resumes without loss, replaying a
micro-batch changes nothing, and a file that lands late still takes the position its
fetch time gives it.
"""

from pitchline.streaming.jobs import (
    incremental_refresh,
    run_feed_stream,
    stream_latest_standings,
    stream_manager_changes,
    stream_raw_to_bronze,
    stream_scorer_upsert,
)

__all__ = [
    "incremental_refresh", "run_feed_stream", "stream_latest_standings", "stream_manager_changes",
    "stream_raw_to_bronze", "stream_scorer_upsert",
]
