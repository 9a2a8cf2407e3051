"""Runs a stream as a series of loads with deterministic IDs, so that writes are idempotent across restarts."""

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint and trigger settings for a streaming job.

    Attributes:
        checkpoint: Checkpoint directory on shared storage. Restart with the same directory to resume.
        interval: Trigger interval, such as ``"30 seconds"``. If None, the job processes all
            available data and then stops.
    """

    checkpoint: str
    interval: str | None = None


def start_foreach_batch(
    stream_df: DataFrame,
    write_fn: Callable[[DataFrame, str], Any],
    settings: StreamSettings,
) -> StreamingQuery:
    """Start a query that calls ``write_fn(batch_df, load_id)`` for every micro-batch of ``stream_df``.

    After a restart, Spark replays the unfinished batch with the same rows. Its load ID is also the
    same, since it combines the batch ID with the query ID stored in the checkpoint, so tables that
    already committed it skip it. A new checkpoint has a new query ID and cannot collide with older loads.
    """
    query_id: Future[str] = Future()

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Batches are cached for only seconds, so compression is not worth it. This affects only the stream's session.
        batch_df.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", False
        )
        write_fn(batch_df, f"stream-{query_id.result()}-{batch_id}")

    trigger = (
        {"processingTime": settings.interval}
        if settings.interval
        else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.foreachBatch(write_batch)
        .trigger(**trigger)
        .start(checkpointLocation=settings.checkpoint)
    )
    query_id.set_result(query.id)
    return query
