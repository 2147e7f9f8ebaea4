"""Sessionize each article's appearances on the headline lists."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    make_interval,
    pmod,
    session_window,
    timestamp_micros,
)
from pyspark.sql.streaming import StreamingQuery

from presslake.functions.text import is_non_empty
from presslake.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    duration_micros,
)
from presslake.ingest.messages import decode_messages
from presslake.operators.ranking import first_row_per_group
from presslake.schemas import LONG, TEXT, schema_of
from presslake.sources.keyed_table import REMOVED, KeyedTable
from presslake.sources.scratch import cached
from presslake.streaming.consumer import Consumer, table_writer

DEFAULT_SESSION_GAP = timedelta(minutes=30)

# Store timestamps as ``epoch_micros`` so that a batch can skip files from other days.
_SESSION_SCHEMA = schema_of(url=TEXT, first=LONG, last=LONG, message_count=LONG)


class HeadlineSessions:
    """One row per session: consecutive messages for a URL that are at most ``gap`` apart.

    The table is the job's only state. A streaming session window would emit a session only after
    the watermark closed it, and drop later messages. Here, open sessions are visible, and an
    arbitrarily late message can still extend a session or merge two.
    """

    def __init__(
        self, spark: SparkSession, path: str, gap: timedelta = DEFAULT_SESSION_GAP
    ) -> None:
        self.table = KeyedTable(spark, path, _SESSION_SCHEMA, ["url", "first"])
        self._gap = duration_micros(gap)

    def start(self, consumer: Consumer) -> StreamingQuery:
        """Merge each batch into the sessions it affects."""
        return consumer.run(
            lambda messages: table_writer(messages, self.table, self._merge)
        )

    def read(self) -> DataFrame:
        """Return all sessions as of the latest batch."""
        return self.table.read().select(
            "url",
            from_epoch_micros(col("first")).alias("first_seen"),
            from_epoch_micros(col("last")).alias("last_seen"),
            "message_count",
        )

    def _merge(self, messages: DataFrame, batch_id: int) -> None:
        with cached(self._spans(messages)) as partial_sessions:
            start, end = partial_sessions.agg(
                F.min("first") - self._gap, F.max("last") + self._gap
            ).first()
            sessions_in_range = self.table.read_within(
                (col("last") >= start) & (col("first") <= end)
            )
            existing_sessions = sessions_in_range.join(
                partial_sessions, "url", "left_semi"
            )
            merged_sessions = self._join_up(
                partial_sessions.unionByName(existing_sessions)
            ).withColumn(REMOVED, lit(False))
            # Delete an existing session unless a merged session has the same URL and start time.
            changes = merged_sessions.unionByName(
                existing_sessions.withColumn(REMOVED, lit(True))
            )
            self.table.commit(
                first_row_per_group(changes, self.table.keys, [REMOVED]), batch_id
            )

    def _spans(self, messages: DataFrame) -> DataFrame:
        """Pre-aggregate by URL and ``gap``-sized time bucket, as such messages share a session."""
        event_time = col("time")
        return (
            decode_messages(messages, "url")
            .filter(is_non_empty("url"))
            .select("url", epoch_micros(col("appended_at")).alias("time"))
            .groupBy("url", event_time - pmod(event_time, lit(self._gap)))
            .agg(
                F.min(event_time).alias("first"),
                F.max(event_time).alias("last"),
                count("*").alias("message_count"),
            )
            .select(*_SESSION_SCHEMA.names)
        )

    def _join_up(self, partial_sessions: DataFrame) -> DataFrame:
        window_micros = (col("last") - col("first") + self._gap).cast("decimal(18,0)")
        window_duration = make_interval(secs=window_micros / MICROS_PER_SECOND)
        return (
            partial_sessions.groupBy(
                "url", session_window(timestamp_micros("first"), window_duration)
            )
            .agg(
                F.min("first").alias("first"),
                F.max("last").alias("last"),
                F.sum("message_count").alias("message_count"),
            )
            .select(*_SESSION_SCHEMA.names)
        )
