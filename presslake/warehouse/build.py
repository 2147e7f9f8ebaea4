"""Modelling job: build the warehouse models in order, then test the staging view."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from presslake.operators.counting import with_literal_columns, union_all
from presslake.sources.stores import Store, TableName, View
from presslake.warehouse import models, names
from presslake.warehouse.quality import STAGING_TESTS, run_tests

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A view, or a table materialised by calling ``build`` on the relations in ``inputs``."""

    relation: TableName
    inputs: tuple[TableName, ...]
    build: View | Callable[..., DataFrame]


MODELS = (
    Model(names.STAGING_VIEW, (names.RAW_GOLD,), models.STAGING),
    Model(names.DIM_SOURCES, (names.STAGING_VIEW,), models.dim_sources),
    Model(
        names.FACT_ARTICLES,
        (names.STAGING_VIEW, names.DIM_SOURCES),
        models.fact_articles,
    ),
    Model(names.DAILY_TRENDS, (names.FACT_ARTICLES,), models.agg_daily_trends),
)


class BuildError(RuntimeError):
    """One or more models ``failed``, and their downstream models were ``skipped``."""

    def __init__(
        self, failed: dict[TableName, Exception], skipped: list[TableName]
    ) -> None:
        super().__init__(
            f"failed: {list(map(str, failed))}; skipped: {list(map(str, skipped))}"
        )
        self.failed = failed
        self.skipped = skipped


def build_models(warehouse: Store, selected_models: Sequence[Model] = MODELS) -> None:
    """Build models in order, skipping any downstream of a failure. Errors are raised at the end."""
    failed: dict[TableName, Exception] = {}
    skipped: list[TableName] = []
    views = {
        model.relation for model in selected_models if isinstance(model.build, View)
    }
    for model in selected_models:
        if any(upstream in failed or upstream in skipped for upstream in model.inputs):
            skipped.append(model.relation)
            continue
        try:
            _materialise(warehouse, model, views)
        except Exception as error:
            log.exception("model %s failed", model.relation)
            failed[model.relation] = error
    if failed:
        raise BuildError(failed, skipped) from next(iter(failed.values()))


def check_staging(staged: DataFrame) -> list[Row]:
    """Run the staging tests, log every result, and return the tests that failed."""
    results = run_tests(staged, STAGING_TESTS).collect()
    for result in results:
        level = logging.INFO if result.passed else logging.WARNING
        log.log(
            level,
            "%s(%s): %d failures",
            result.test_name,
            result.column_name,
            result.failures,
        )
    return [result for result in results if not result.passed]


def build_and_check(warehouse: Store) -> list[Row]:
    """Build all models and return the staging tests that failed."""
    build_models(warehouse)
    return check_staging(warehouse.read_view(names.STAGING_VIEW))


def get_model_sizes(warehouse: Store) -> DataFrame:
    """Return each model's name, materialisation type and row count in the warehouse."""

    def get_size(model: Model) -> DataFrame:
        relation = model.relation
        if isinstance(model.build, View):
            count_df = warehouse.read_view(relation).agg(count("*").alias("row_count"))
            return with_literal_columns(
                count_df, model=relation.name, materialised="view"
            )
        return with_literal_columns(
            warehouse.count(relation), model=relation.name, materialised="table"
        )

    return union_all([get_size(model) for model in MODELS])


def backlog(warehouse: Store) -> DataFrame:
    """Count staged rows, and those not yet in the fact table, per day and category."""
    per_article = (
        warehouse.read_view(names.STAGING_VIEW)
        .groupBy("article_id", "publish_date", "category")
        .agg(count("*").alias("rows"), F.max("processing_date").alias("last_run"))
    )
    fact_ids = warehouse.read(names.FACT_ARTICLES).select(
        "article_id", lit(True).alias("built")
    )
    return (
        per_article.join(fact_ids.distinct(), "article_id", "left")
        .groupBy("publish_date", "category")
        .agg(
            F.sum("rows").alias("staged_rows"),
            F.sum(when(col("built"), 0).otherwise(col("rows"))).alias("pending_rows"),
            F.max("last_run").alias("last_run"),
        )
    )


def _materialise(warehouse: Store, model: Model, views: set[TableName]) -> None:
    if isinstance(model.build, View):
        warehouse.create_view(model.relation, model.build)
        log.info("built view %s", model.relation)
        return
    inputs = [
        warehouse.read_view(upstream) if upstream in views else warehouse.read(upstream)
        for upstream in model.inputs
    ]
    rows_written = warehouse.write(model.build(*inputs), model.relation)
    log.info("built table %s with %d rows", model.relation, rows_written)
