"""Run a streaming query until the input available now is processed."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery


def run_until_idle(writer: DataStreamWriter, trigger: dict | None = None) -> StreamingQuery:
    """Start ``writer``, wait until every input available at this moment is
    processed and committed, then stop it.

    Without ``trigger`` the query uses ``availableNow``: all available input
    in as many batches as the source limits allow, then a clean stop. A live
    deployment passes its schedule instead, e.g.
    ``{"processingTime": "10 seconds"}``.

    Restarting with the same checkpoint resumes after the last committed
    batch, so a stop never loses or repeats input.
    """
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    query = writer.start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
