"""Running a streaming query to completion from its checkpoint."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything landed so far, then stop; a later call resumes from the checkpoint."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query
