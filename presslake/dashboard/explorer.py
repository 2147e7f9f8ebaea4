"""Article explorer: category and label filters, and title search.

Within a list of choices, None matches null values. Passing None instead of a list disables that
filter, and an empty list matches no rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat,
    desc,
    explode,
    isnull,
    lit,
    lower,
    transform,
    when,
    zeroifnull,
)

from presslake.operators.joins import join_lookup
from presslake.operators.ranking import top_n_per_group

PAGE_SIZE = 20

# Maps each filterable article column to its array column in the saved filters.
FACETS = {"category": "categories", "sentiment_label": "sentiment_labels"}

_ANY = "any"

Choices = Sequence[str | None] | None


def options(articles: DataFrame) -> DataFrame:
    """Return the distinct values available for each filter, including null."""
    return articles.unpivot([], list(FACETS), "filter_name", "option_value").distinct()


def matches_filter(
    categories: Choices, labels: Choices, search: str | None = None
) -> Column:
    """Build a predicate for the selected categories, labels and case-insensitive title search."""
    cond = _matches_choices("category", categories) & _matches_choices(
        "sentiment_label", labels
    )
    return (
        cond if search is None else cond & lower("title").contains(lower(lit(search)))
    )


def count_shown_and_total(
    facts: DataFrame, cond: Column, weight: Column | None = None
) -> DataFrame:
    """Return one row of matching (``shown``) and ``total`` fact counts, computed in one pass."""
    weight = lit(1) if weight is None else weight
    return facts.agg(
        zeroifnull(F.sum(when(cond, weight))).alias("shown"),
        zeroifnull(F.sum(weight)).alias("total"),
    )


def explore(
    facts: DataFrame,
    categories: Choices = None,
    labels: Choices = None,
    search: str | None = None,
) -> DataFrame:
    """Return the explorer rows that match the filters, sorted by publish date descending."""
    matches = facts.filter(matches_filter(categories, labels, search)).select(
        "title",
        "category",
        "sentiment_label",
        col("sentiment_score").cast("double"),
        "publish_date",
        "source_name",
    )
    # The secondary sort on title lets Spark split a skewed date across partitions.
    return matches.orderBy(desc("publish_date"), "title")


def match_filters(articles: DataFrame, filters: DataFrame) -> DataFrame:
    """Return one row per article and matching saved filter, tagged with its ``filter_id``.

    Implemented as an equi-join. For each facet, a filter's join keys are its choices or the "any"
    wildcard, and an article's are its value and "any", so only matching pairs are joined.
    """
    article_keys = articles.withColumn("lower_title", lower("title"))
    filter_keys = filters.withColumn("lower_search", lower("search_text"))
    for column, choices_col in FACETS.items():
        choice_keys = array_distinct(transform(choices_col, _choice_key))
        value_keys = array(lit(_ANY), _choice_key(col(column)))
        filter_keys = filter_keys.withColumn(
            choices_col, explode(coalesce(choice_keys, array(lit(_ANY))))
        )
        article_keys = article_keys.withColumn(choices_col, explode(value_keys))
    matches_search = isnull("lower_search") | col("lower_title").contains(
        col("lower_search")
    )
    matches = join_lookup(
        article_keys, filter_keys, list(FACETS.values()), "inner"
    ).filter(matches_search)
    return matches.select("filter_id", *articles.columns)


def count_matches_per_filter(
    facts: DataFrame, filters: DataFrame, weight: Column | None = None
) -> DataFrame:
    """Count matching and total fact rows per saved filter, optionally weighted by ``weight``."""
    count_expr = zeroifnull(F.sum(lit(1) if weight is None else weight))
    match_counts = (
        match_filters(facts, filters)
        .groupBy("filter_id")
        .agg(count_expr.alias("shown"))
    )
    return filters.join(match_counts, "filter_id", "left").select(
        "filter_id",
        zeroifnull("shown").alias("shown"),
        facts.agg(count_expr).scalar().alias("total"),
    )


def get_first_pages(
    articles: DataFrame, filters: DataFrame, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return the ``page_size`` most recent matching articles for each saved filter."""
    newest_first = [desc("published_at"), "article_id"]
    pages = top_n_per_group(
        match_filters(articles, filters), ["filter_id"], newest_first, page_size
    )
    return pages.select("filter_id", "rank_no", "article_id", "title", "published_at")


def _matches_choices(column: str, choices: Choices) -> Column:
    if choices is None:
        return lit(True)
    is_selected = col(column).isin([choice for choice in choices if choice is not None])
    return is_selected | isnull(column) if None in choices else is_selected


def _choice_key(value: Column) -> Column:
    return coalesce(concat(lit("="), value), lit("null"))
