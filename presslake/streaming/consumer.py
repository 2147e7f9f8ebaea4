"""Topic consumption for streaming jobs: starting offsets, triggers and checkpoints."""

import uuid
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from presslake.sources import files
from presslake.sources.keyed_table import KeyedTable
from presslake.sources.scratch import setting
from presslake.sources.topics import EARLIEST, LATEST, Topic

DEFAULT_INTERVAL = "2 minutes"

# Streams keep state for every article seen, so use RocksDB to hold it on disk instead of the heap.
STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class Consumer:
    """A checkpointed topic consumer for a single streaming job.

    ``start`` is ``latest`` or ``earliest`` and applies to the first run only; after that the job
    resumes from its ``checkpoint``, however long it was down. The job triggers a micro-batch every
    ``interval`` until it is stopped or, with ``drain``, terminates once it has caught up.
    """

    spark: SparkSession
    topic: Topic
    checkpoint: str
    start: str = LATEST
    interval: str = DEFAULT_INTERVAL
    drain: bool = False

    def __post_init__(self) -> None:
        if self.start not in (EARLIEST, LATEST):
            raise ValueError(
                f"start must be {EARLIEST} or {LATEST}, not {self.start!r}"
            )

    def run(
        self, build_writer: Callable[[DataFrame], DataStreamWriter]
    ) -> StreamingQuery:
        """Start a streaming query, using ``build_writer`` to turn the message stream into a writer."""
        started_marker = files.join_path(self.checkpoint, "_started")
        if not files.exists(self.spark, started_marker):
            fast_forward_df = (
                self.topic.fast_forward(self.spark) if self.start == LATEST else None
            )
            if fast_forward_df is not None:
                self._start(
                    build_writer(fast_forward_df), drain=True
                ).awaitTermination()
            files.touch(self.spark, started_marker)
        return self._start(
            build_writer(self.topic.stream(self.spark, self.start)), self.drain
        )

    def batch_name(self, batch_id: int) -> str:
        """Return the name identifying a batch in appended output. It is stable across replays.

        Batch IDs start at zero for every checkpoint, so the name includes a per-checkpoint token.
        """
        token_dir = files.join_path(self.checkpoint, "_token")
        token = files.get_last_entry_name(self.spark, token_dir)
        if token is None:
            token = uuid.uuid4().hex
            files.touch(self.spark, files.join_path(token_dir, token))
        return f"{token}-{batch_id}"

    def batch_folder(self, path: str, batch_id: int) -> str:
        """Return the batch's partition directory under ``path``."""
        return files.join_path(path, f"batch={self.batch_name(batch_id)}")

    def _start(self, writer: DataStreamWriter, drain: bool) -> StreamingQuery:
        """Start the query. It copies the session config, so the overrides can then be reverted."""
        trigger = {"availableNow": True} if drain else {"processingTime": self.interval}
        with ExitStack() as stack:
            for key, value in STATE_DEFAULTS.items():
                if self.spark.conf.get(key, None) is None:
                    stack.enter_context(setting(self.spark, key, value))
            return (
                writer.trigger(**trigger)
                .option("checkpointLocation", self.checkpoint)
                .start()
            )


def table_writer(
    stream_df: DataFrame,
    table: KeyedTable,
    merge: Callable[[DataFrame, int], None] | None = None,
) -> DataStreamWriter:
    """Return a writer that applies each batch to ``table`` exactly once, by default as an upsert.

    ``merge`` takes a batch and its ID, and must end by committing to ``table`` at that ID.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_applied(batch_id):
            # Spark's state store only advances if a replayed batch is recomputed.
            batch_df.write.format("noop").mode("overwrite").save()
        else:
            (merge or table.commit)(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
