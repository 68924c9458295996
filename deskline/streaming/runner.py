"""Running a stream to completion over what is available now."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from deskline.sources.store import Store


def run_available(stream: DataFrame, store: Store, name: str,
                  on_batch: Callable[[DataFrame, int], None]) -> None:
    """Process every available input file once, then stop.

    The checkpoint lives next to the store, so a rerun with the same store
    resumes after the last committed micro-batch instead of starting over.
    """
    query = (stream.writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{store.root}/_checkpoints/{name}")
             .trigger(availableNow=True).start())
    query.awaitTermination()
