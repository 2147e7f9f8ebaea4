"""The daily job: clean, enrich and sync. Scheduling is left to the caller."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from presslake.plans.steps import RETRY_DELAY, Step, run_steps
from presslake.refine.gold import run_enricher
from presslake.refine.silver import run_cleaner
from presslake.scoring.verdicts import Scorer
from presslake.sources.files import join_path
from presslake.sources.layers import BRONZE_LAYER, SILVER_LAYER
from presslake.sources.stores import Store
from presslake.warehouse.replica import sync_tables


@dataclass(frozen=True)
class Site:
    """Storage locations for one deployment of the pipeline."""

    bronze: str
    silver: str
    gold: str
    control: str
    warehouse: Store
    replica: Store

    @classmethod
    def under(cls, lake_root: str, warehouse: Store, replica: Store) -> "Site":
        """Build the default layout: one directory per layer, plus ``control`` for job state."""
        paths = (
            join_path(lake_root, name)
            for name in ("bronze", "silver", "gold", "control")
        )
        return cls(*paths, warehouse, replica)


def refresh(
    spark: SparkSession,
    site: Site,
    scorer: Scorer,
    run_date: date,
    retry_delay: timedelta = RETRY_DELAY,
) -> DataFrame:
    """Run or resume the refresh for ``run_date`` and return one row per step.

    The sync copies the warehouse's current state. Loading gold and building marts are separate jobs.
    """

    def clean() -> tuple[int, int]:
        report = run_cleaner(
            BRONZE_LAYER.read(spark, site.bronze), site.silver, run_date
        )
        return report.rows_read, report.rows_written

    def enrich() -> tuple[int, int]:
        report = run_enricher(SILVER_LAYER.read(spark, site.silver), site.gold, scorer)
        return report.rows_read, report.rows_written

    def sync() -> tuple[int, int]:
        counts = sync_tables(site.warehouse, site.replica).collect()
        return sum(row.source_rows for row in counts), sum(
            row.replica_rows for row in counts
        )

    steps = (
        Step("clean_bronze_to_silver", clean),
        Step("enrich_silver_to_gold", enrich),
        Step("sync_warehouse_to_replica", sync),
    )
    return run_steps(
        spark,
        steps,
        join_path(site.control, "daily", run_date.isoformat()),
        retry_delay,
    )
