"""Detect reprints: articles that repeat a headline recently sent by another source."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    stack,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from presslake.functions.text import headline, is_non_empty, tidy
from presslake.functions.times import epoch_micros, duration_micros
from presslake.ingest.messages import decode_messages
from presslake.operators.joins import join_lookup
from presslake.operators.ranking import top_n_per_group
from presslake.schemas import BOOLEAN, LONG, MESSAGE_POSITION, TEXT, schema_of
from presslake.sources.keyed_table import KeyedTable
from presslake.sources.scratch import cached
from presslake.streaming.consumer import Consumer, table_writer

ALERT_SCHEMA = schema_of(MESSAGE_POSITION, headline=TEXT, source=TEXT, url=TEXT)
DEFAULT_LOOKBACK = timedelta(hours=6)

# Store timestamps as ``epoch_micros`` so that a batch can skip files from other periods.
_OCCURRENCE_SCHEMA = schema_of(ALERT_SCHEMA, time=LONG, period=LONG, is_reprint=BOOLEAN)


class ReprintAlerts:
    """Messages that repeat a headline sent by another source within the ``lookback`` window.

    Every headline occurrence is stored with an ``is_reprint`` flag, so a late message can both be
    flagged itself and cause previously processed messages to be flagged.
    """

    def __init__(
        self, spark: SparkSession, path: str, lookback: timedelta = DEFAULT_LOOKBACK
    ) -> None:
        self.table = KeyedTable(spark, path, _OCCURRENCE_SCHEMA, MESSAGE_POSITION.names)
        self._reach = duration_micros(lookback)

    def start(self, consumer: Consumer) -> StreamingQuery:
        """Check each batch against stored occurrences of the same headlines at nearby times."""
        return consumer.run(
            lambda messages: table_writer(messages, self.table, self._merge)
        )

    def read(self) -> DataFrame:
        """Return the reprints detected so far."""
        return self.table.read().filter("is_reprint").select(*ALERT_SCHEMA.names)

    def _merge(self, messages: DataFrame, batch_id: int) -> None:
        with cached(
            _extract_headline_occurrences(messages).select("*", self._period())
        ) as new_occurrences:
            occurrences = new_occurrences.unionByName(
                self._stored_near(new_occurrences), allowMissingColumns=True
            )
            # Stored occurrences that are already flagged cannot change, so skip them.
            is_new = isnull("is_reprint")
            unflagged_df = occurrences.filter(is_new | ~col("is_reprint"))
            evaluated_df = self._flag(
                unflagged_df.withColumn("is_new", is_new), self._witnesses(occurrences)
            )
            self.table.commit(evaluated_df.filter("is_new OR is_reprint"), batch_id)

    def _stored_near(self, new_occurrences: DataFrame) -> DataFrame:
        """Look up stored occurrences of the batch's headlines in the same or adjacent periods."""
        period_offsets = (-self._reach, 0, self._reach)
        nearby_period = explode(
            array(*(col("period") + offset for offset in period_offsets))
        )
        lookup_keys = new_occurrences.select("headline", nearby_period.alias("period"))
        periods = lookup_keys.agg(collect_set("period")).first()[0]
        return self.table.lookup(
            lookup_keys, lookup_keys.columns, col("period").isin(periods)
        )

    def _witnesses(self, occurrences: DataFrame) -> DataFrame:
        """Collect candidate prior occurrences for each headline and ``lookback``-sized period.

        The candidates are the period's first two sources and the previous period's last two. If any
        other source precedes an occurrence within the lookback window, one of these does too. This
        avoids a quadratic self-join on common headlines.
        """
        source_time_ranges = occurrences.groupBy("headline", "period", "source").agg(
            F.min("time").alias("first"), F.max("time").alias("last")
        )
        period = col("period")
        first_seen = col("first")
        last_seen = col("last")
        current_period_row = lit("opens"), period, first_seen, first_seen
        next_period_row = lit("leads into"), period + self._reach, last_seen, -last_seen
        stacked_rows = stack(lit(2), *current_period_row, *next_period_row)
        candidates = source_time_ranges.select(
            "headline", "source", stacked_rows.alias("role", "period", "time", "place")
        )
        return (
            top_n_per_group(
                candidates, ["headline", "period", "role"], ["place", "source"], 2
            )
            .groupBy("headline", "period")
            .agg(collect_list(struct("source", "time")).alias("witnesses"))
            .filter(size(array_distinct("witnesses.source")) > 1)
        )

    def _flag(self, occurrences: DataFrame, candidates: DataFrame) -> DataFrame:
        def is_prior_match(candidate: Column) -> Column:
            elapsed_micros = col("time") - candidate["time"]
            return elapsed_micros.between(1, self._reach) & (
                candidate["source"] != col("source")
            )

        joined_df = join_lookup(occurrences, candidates, ["headline", "period"])
        return joined_df.withColumn(
            "is_reprint", exists("witnesses", is_prior_match).eqNullSafe(True)
        )

    def _period(self) -> Column:
        return (col("time") - pmod("time", lit(self._reach))).alias("period")


def _extract_headline_occurrences(messages: DataFrame) -> DataFrame:
    return (
        decode_messages(messages, "title", "source", "url")
        .withColumns({"headline": headline("title"), "source": tidy("source")})
        .filter(isnotnull("headline") & is_non_empty("source") & is_non_empty("url"))
        .select(*ALERT_SCHEMA.names, epoch_micros(col("appended_at")).alias("time"))
    )
