"""Freshness checks that detect consumer outages and stale sources."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    try_divide,
    unix_date,
    zeroifnull,
)

from presslake.functions.times import interval, period_number
from presslake.operators.sequences import with_nearest
from presslake.sources.scratch import checkpoint, checkpoint_and_measure

MAX_LOAD_GAP = timedelta(hours=1)

# Flag a source as silent when the probability of its inactivity occurring by chance is below this.
SILENCE_PROBABILITY_THRESHOLD = 0.01


def consumer_outages(
    bronze: DataFrame, longest_pause: timedelta = MAX_LOAD_GAP
) -> DataFrame:
    """Find load gaps longer than ``longest_pause``, with the row count for the minute loading resumed.

    High ``catch_up_rows`` indicates that the consumer was down; low indicates that the feed was idle.
    """
    minute = period_number(col("load_timestamp"), timedelta(minutes=1))
    loads = bronze.groupBy(minute.alias("minute")).agg(
        F.min("load_timestamp").alias("resumed_at"),
        F.max("load_timestamp").alias("last_loaded"),
        count("*").alias("catch_up_rows"),
    )
    day = period_number(col("resumed_at"), timedelta(days=1))
    gaps = with_nearest(
        checkpoint(loads),
        "stopped_at",
        col("last_loaded"),
        by=[],
        order=["minute"],
        block=day,
    )
    is_outage = col("resumed_at") > col("stopped_at") + interval(longest_pause)
    return gaps.filter(is_outage).select("stopped_at", "resumed_at", "catch_up_rows")


def outlet_freshness(
    gold: DataFrame, silence_chance: float = SILENCE_PROBABILITY_THRESHOLD
) -> DataFrame:
    """Return the last daily run with an article from each source, and flag unusually long inactivity.

    ``chance`` is the probability that none of the source's active days after its first would fall
    in the current gap, if they were randomly distributed since that first day. A daily source is
    therefore flagged sooner than a monthly one.
    """
    sources, metrics = checkpoint_and_measure(
        gold.select(col("source").alias("source_name"), "processing_date")
        .distinct()
        .groupBy("source_name")
        .agg(
            F.min("processing_date").alias("first_run"),
            F.max("processing_date").alias("last_run"),
            count("*").alias("active_days"),
        ),
        latest=unix_date(F.max("last_run")),
    )
    latest_run_day = lit(metrics["latest"]).cast("int")
    gap_fraction = zeroifnull(
        try_divide("quiet_days", latest_run_day - unix_date("first_run"))
    )
    return (
        sources.filter(isnotnull("source_name"))
        .withColumn("quiet_days", latest_run_day - unix_date("last_run"))
        .withColumn("chance", F.pow(1 - gap_fraction, col("active_days") - 1))
        .withColumn("is_silent", col("chance") < silence_chance)
    )
