"""Retention job: delete old, superseded bronze records that the cleaner would never select."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from presslake.operators.ranking import first_row_per_group
from presslake.refine.silver import LATEST_RECORD
from presslake.sources.layers import TRACED_BRONZE_LAYER

log = logging.getLogger(__name__)


def apply_retention(bronze: DataFrame, cut_off: datetime) -> DataFrame:
    """Keep rows loaded at or after ``cut_off``, plus older rows that are the latest for their ID.

    The latest record is kept even if invalid, because it prevents an older, late-arriving valid
    record from reaching silver. Only the latest records are shuffled.
    """
    is_before_cut_off = col("load_timestamp") < lit(cut_off.isoformat()).cast(
        "timestamp_ntz"
    )
    latest = first_row_per_group(
        bronze, ["article_id"], [*LATEST_RECORD.order(), desc("load_timestamp")]
    )
    return bronze.filter(~is_before_cut_off).unionByName(
        latest.filter(is_before_cut_off)
    )


def expire(spark: SparkSession, bronze_path: str, cut_off: datetime) -> None:
    """Rewrite the bronze layer with the rows kept by ``apply_retention``. Rerun if interrupted.

    Drain and stop the consumer first. It resumes from its checkpoint afterwards.
    """
    rewrite = TRACED_BRONZE_LAYER.removal(spark, bronze_path)
    rewrite.finish()
    rewrite.run(apply_retention(TRACED_BRONZE_LAYER.read(spark, bronze_path), cut_off))
    log.info("expired the superseded deliveries that were loaded before %s", cut_off)
