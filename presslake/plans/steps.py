"""Sequential step runner with a retry and a journal for resuming interrupted runs."""

import json
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from presslake.schemas import INT, LONG, TEXT, schema_of
from presslake.sources import files

log = logging.getLogger(__name__)

JOURNAL = schema_of(step_no=INT, step=TEXT, rows_read=LONG, rows_written=LONG)
RETRY_DELAY = timedelta(minutes=5)


@dataclass(frozen=True)
class Step:
    """An idempotent pipeline step. ``run`` returns ``(rows_read, rows_written)``."""

    name: str
    run: Callable[[], tuple[int, int]]


def run_steps(
    spark: SparkSession,
    steps: Sequence[Step],
    journal_path: str,
    retry_delay: timedelta = RETRY_DELAY,
) -> DataFrame:
    """Run the steps not yet recorded in the journal, and return the journal.

    A failed step is retried once after ``retry_delay``. A second failure aborts the run.
    """
    for step_no, step in enumerate(steps, start=1):
        entry_path = files.join_path(journal_path, f"{step_no}-{step.name}.json")
        if files.exists(spark, entry_path):
            log.info("step %s was already done", step.name)
            continue
        try:
            row_counts = step.run()
        except Exception:
            log.exception("step %s failed; trying again in %s", step.name, retry_delay)
            time.sleep(retry_delay.total_seconds())
            row_counts = step.run()
        entry = dict(zip(JOURNAL.names, (step_no, step.name, *row_counts), strict=True))
        files.write_new_atomically(spark, entry_path, json.dumps(entry).encode())
    return spark.read.schema(JOURNAL).json(journal_path).orderBy("step_no")
