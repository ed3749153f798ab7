"""Running a stream to the end of the data that has landed."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


#: Landed files keep old times; the file source would skip those far older than the newest one.
NO_AGE_LIMIT = "36500d"


def landed_table(root: str, name: str) -> str:
    """Where a landed table's files are: matches a single file as well as a folder of part files."""
    return f"{root}/{name}.parque[t]"


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str,
                  output_mode: str = "append") -> None:
    """Process everything available now in micro-batches, then stop.

    ``trigger(availableNow=True)`` honours the source's rate limits (for
    example ``maxFilesPerTrigger``) and records progress in ``checkpoint``.
    """
    query = (stream.writeStream
             .outputMode(output_mode)
             .foreachBatch(process)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()


def persisted(process: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Cache each micro-batch while ``process`` uses it more than once."""
    def run(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            process(batch, batch_id)
        finally:
            batch.unpersist()
    return run
